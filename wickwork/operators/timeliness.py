"""Bronze ingestion latency and per-symbol data freshness metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    left,
    lit,
    struct,
    unix_millis,
    when,
    zeroifnull,
)

from wickwork.functions.prices import integer_divide
from wickwork.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    floor_time,
    micros_between,
    parse_iso,
    utc_date,
    format_utc,
)
from wickwork.operators.quantiles import exact_percentiles
from wickwork.sources.scratch import materialize

LATENCY_PERCENTILES = (50, 95, 99)

# A KLL sketch of this size takes about 100 KB and has a rank error below 0.1 percent.
_SKETCH_SIZE = 4_000


def with_latency(bronze: DataFrame) -> DataFrame:
    """Add `latency_ms`, the time from source timestamp to ingestion; null if that timestamp can't be parsed."""
    source_time = parse_iso(col("source_timestamp"))
    return bronze.withColumn(
        "latency_ms", unix_millis("ingestion_timestamp") - unix_millis(source_time)
    )


def latency_by_symbol(bronze: DataFrame) -> DataFrame:
    """Compute latency min, max, mean and exact percentiles per symbol. Negative latencies indicate clock skew."""
    latency = col("latency_ms")
    weight = col("weight")
    latency_counts = (
        with_latency(bronze)
        .groupBy("symbol", latency)
        .agg(count(latency).alias("weight"))
    )
    # Drop unparseable timestamps after aggregating; a row-level filter would parse each timestamp twice.
    histogram = materialize(latency_counts.filter(weight > 0), "latencies")
    symbol_stats = histogram.groupBy("symbol").agg(
        F.sum(weight).alias("tick_count"),
        F.min(latency).alias("min_ms"),
        (F.sum(latency.cast("double") * weight) / F.sum(weight)).alias("avg_ms"),
        F.max(latency).alias("max_ms"),
        F.sum(when(latency < 0, weight).otherwise(0)).alias("negative_count"),
    )
    percent_by_col = {f"p{percent}_ms": percent for percent in LATENCY_PERCENTILES}
    percentiles = exact_percentiles(
        histogram, "symbol", "latency_ms", percent_by_col
    ).withColumnRenamed("symbol", "group")
    return symbol_stats.join(
        percentiles, col("symbol").eqNullSafe(col("group"))
    ).select(
        "symbol",
        "tick_count",
        "min_ms",
        "avg_ms",
        *percent_by_col,
        "max_ms",
        "negative_count",
    )


def latency_by_hour(bronze: DataFrame) -> DataFrame:
    """Estimate latency percentiles per ingestion hour, plus an `all` row from the merged hourly sketches."""
    hourly_sketches = (
        with_latency(bronze)
        .groupBy(floor_time("ingestion_timestamp", HOUR).alias("hour"))
        .agg(
            count("latency_ms").alias("ticks"),
            kll_sketch_agg_bigint("latency_ms", _SKETCH_SIZE).alias("sketch"),
        )
        .filter(col("ticks") > 0)
    )
    period_sketches = (
        hourly_sketches.withColumn(
            "period", explode(array(left(format_utc("hour"), lit(13)), lit("all")))
        )
        .groupBy("period")
        .agg(
            F.sum("ticks").alias("tick_count"),
            kll_merge_agg_bigint("sketch", _SKETCH_SIZE).alias("sketch"),
        )
    )
    percentiles = [
        kll_sketch_get_quantile_bigint("sketch", lit(percent / 100)).alias(
            f"p{percent}_ms"
        )
        for percent in LATENCY_PERCENTILES
    ]
    return period_sketches.select("period", "tick_count", *percentiles)


def symbol_freshness(bronze: DataFrame, listed_symbols: DataFrame) -> DataFrame:
    """Report row count and lag behind the table's latest ingestion, per listed symbol and ingestion date."""
    daily_counts = bronze.groupBy(
        "symbol", utc_date("ingestion_timestamp").alias("ingestion_date")
    ).agg(count("*").alias("rows"), F.max("ingestion_timestamp").alias("latest"))
    daily_stats = materialize(daily_counts, "freshness")
    latest_by_date = daily_stats.groupBy("ingestion_date").agg(
        F.max("latest").alias("table_latest")
    )
    calendar = latest_by_date.agg(
        collect_list(struct("ingestion_date", "table_latest"))
    ).scalar()
    last_seen = F.max("latest").over(
        Window.partitionBy("symbol").orderBy("ingestion_date")
    )
    return (
        listed_symbols.select("symbol", calendar.alias("calendar"))
        .select("symbol", inline("calendar"))
        .join(daily_stats, ["symbol", "ingestion_date"], "left")
        .select(
            "symbol",
            "ingestion_date",
            zeroifnull("rows").alias("row_count"),
            last_seen.alias("last_ingested_at"),
            integer_divide(
                micros_between(last_seen, "table_latest"), MICROS_PER_SECOND
            ).alias("stale_seconds"),
        )
    )
