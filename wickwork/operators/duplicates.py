"""Deduplicate events, report duplicates and measure their impact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from wickwork.functions.prices import is_finite
from wickwork.functions.times import micros_between
from wickwork.operators.ordering import (
    ROWS_PER_SLICE,
    RangeSlices,
    first_per_key,
    max_of,
    min_of,
    sum_of,
)
from wickwork.schemas import BRONZE_POSITION, LOG_ORDER, SYMBOL_MINUTE
from wickwork.session import shuffle_partitions

_COPIES_PER_CHUNK = 50_000


def deduplicate_events(bronze: DataFrame, keep_unidentified: bool = False) -> DataFrame:
    """Keep the first row for each event id in log order.

    Rows with a null id are treated as one event, unless `keep_unidentified` is set, which keeps them all.
    """
    if not keep_unidentified:
        return first_per_key(bronze, ["event_id"], LOG_ORDER)
    has_null_id = col("event_id").isNull()
    return deduplicate_events(bronze.filter(~has_null_id)).union(
        bronze.filter(has_null_id)
    )


def find_duplicates(
    bronze: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Return each duplicate of an event id with its cause, its delay and the position of the first occurrence.

    The cause is relative to the previous occurrence: `repeated_row` if the same batch wrote it at the
    same position, `replayed` if the writer read that position again, and `resent` otherwise.
    """
    events = bronze.filter(col("event_id").isNotNull()).select("event_id", *LOG_ORDER)
    sort_key = struct(*LOG_ORDER)
    prior_count = col("rows_before")
    copies = col("copies")
    slices = RangeSlices(events, ["event_id"], LOG_ORDER, rows_per_slice)
    duplicates = slices.with_earlier(
        rows_before=sum_of(copies), first=min_of(sort_key), previous=max_of(sort_key)
    )
    duplicates = duplicates.filter(prior_count + copies > 1).withColumn(
        "copy_no", prior_count + 1
    )
    if slices.folded:
        duplicates = _explode_copies(duplicates)

    first = coalesce("first", sort_key)
    same_position = least(
        *[col(f"previous.{name}") == col(name) for name in BRONZE_POSITION]
    )
    cause = (
        when(
            (col("copy_no") > prior_count + 1) | (col("previous") == sort_key),
            "repeated_row",
        )
        .when(same_position, "replayed")
        .otherwise("resent")
    )
    return duplicates.filter(col("copy_no") > 1).select(
        "event_id",
        "copy_no",
        *BRONZE_POSITION,
        first["kafka_partition"].alias("first_partition"),
        first["kafka_offset"].alias("first_offset"),
        cause.alias("cause"),
        micros_between(first["ingestion_timestamp"], "ingestion_timestamp").alias(
            "delay_us"
        ),
    )


def _explode_copies(df: DataFrame) -> DataFrame:
    """Explode to one row per copy, numbered from `copy_no`. Copies are repartitioned in chunks to avoid skew."""
    last_copy = col("copy_no") + col("copies") - 1
    chunk = col("chunk")
    return (
        df.withColumn(
            "chunk", explode(sequence("copy_no", last_copy, lit(_COPIES_PER_CHUNK)))
        )
        .repartition(shuffle_partitions(df.sparkSession), "event_id", "chunk")
        .withColumn(
            "copy_no",
            explode(sequence(chunk, least(chunk + _COPIES_PER_CHUNK - 1, last_copy))),
        )
    )


def find_id_conflicts(bronze: DataFrame) -> DataFrame:
    """Find event ids shared by different ticks, and the volume that deduplicating by id would drop.

    Rows are counted by version and then by id, with partial aggregation before both shuffles.
    """
    versions = (
        bronze.filter(col("event_id").isNotNull())
        .groupBy("event_id", "symbol", "price", "volume", "source_timestamp")
        .agg(count("*").alias("rows"), F.min(struct(*LOG_ORDER)).alias("first_place"))
    )
    price = when(is_finite(col("price")), col("price"))
    volume = zeroifnull("volume").cast("long")
    return (
        versions.groupBy("event_id")
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("version_count"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            (F.sum(volume) - min_by(volume, "first_place")).alias("lost_volume"),
        )
        .filter(col("version_count") > 1)
    )


def measure_deduplication_impact(ticks: DataFrame) -> DataFrame:
    """Compare affected minute candles before and after deduplication. Ticks with a null id are all kept."""
    columns = (*SYMBOL_MINUTE, "price", "volume")
    ticks_with_id = ticks.filter(col("event_id").isNotNull()).select(
        "event_id", *LOG_ORDER, *columns
    )
    deduplicated = first_per_key(ticks_with_id, ["event_id"], LOG_ORDER)
    combined = ticks.select(
        *columns, lit(True).alias("raw"), col("event_id").isNull().alias("kept")
    ).unionByName(
        deduplicated.select(*columns, lit(False).alias("raw"), lit(True).alias("kept"))
    )
    aggregates = [
        agg
        for flag in ("raw", "kept")
        for agg in (
            count_if(flag).alias(f"{flag}_ticks"),
            F.sum(when(col(flag), col("volume")).otherwise(0)).alias(f"{flag}_volume"),
            avg(when(col(flag), col("price"))).alias(f"{flag}_avg_price"),
        )
    ]
    return (
        combined.groupBy(*SYMBOL_MINUTE)
        .agg(*aggregates)
        .filter(col("kept_ticks") < col("raw_ticks"))
    )
