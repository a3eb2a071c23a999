"""Delivery audits that use lineage columns to reconcile the topic with the bronze table.

Positions (partition and offset) are counted with bitmaps (see `wickwork.functions.offsets`), so neither
a hot partition nor a heavily redelivered message causes task skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    bitwise_not,
    bool_and,
    bool_or,
    coalesce,
    col,
    count_distinct,
    explode,
    getbit,
    lit,
    min_by,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    zeroifnull,
)

from wickwork.functions.offsets import (
    WORD_BITS,
    offset_bit,
    offset_bitmap,
    count_distinct_offsets,
    offset_word,
)
from wickwork.functions.times import DAY, micros_between, window_index
from wickwork.operators.joins import lookup_join
from wickwork.operators.ordering import with_previous
from wickwork.operators.payloads import decode_payloads, payload_bytes
from wickwork.schemas import BRONZE_POSITION, MESSAGE_POSITION
from wickwork.sources.scratch import materialize

_COMPARED_FIELDS = ("symbol", "price", "volume", "event_id")
_OFFSETS_PER_BLOCK_BITS = 20


def count_positions(
    df: DataFrame, keys: Sequence[str], offset: str, min_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the distinct offset count, the offset range and the minimum of each of `min_cols` per key."""
    min_aggs = [F.min(name).alias(name) for name in min_cols]
    word_stats = df.groupBy(*keys, offset_word(offset)).agg(
        count_distinct_offsets(offset).alias("positions"),
        F.min(offset).alias("lowest"),
        F.max(offset).alias("highest"),
        *min_aggs,
    )
    return word_stats.groupBy(*keys).agg(
        F.sum("positions").alias("position_count"),
        F.min("lowest").alias("min_offset"),
        F.max("highest").alias("max_offset"),
        *min_aggs,
    )


def _batch_offset_bitmaps(bronze: DataFrame) -> DataFrame:
    """Build offset bitmaps per batch and word: `bits` (batch), `new_bits` (first seen) and `all_bits` (table)."""
    bitmaps = bronze.groupBy(
        "kafka_partition",
        offset_word("kafka_offset").alias("word"),
        "ingestion_timestamp",
    ).agg(F.count("*").alias("rows"), offset_bitmap("kafka_offset").alias("bits"))
    word_window = Window.partitionBy("kafka_partition", "word").orderBy(
        "ingestion_timestamp"
    )
    seen_bits = zeroifnull(
        bit_or("bits").over(word_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    all_bits = bit_or("bits").over(
        word_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return bitmaps.withColumns(
        {
            "new_bits": col("bits").bitwiseAND(bitwise_not(seen_bits)),
            "all_bits": all_bits,
        }
    )


def batch_stats(bronze: DataFrame) -> DataFrame:
    """Compute the size, replayed positions and time since the previous batch for each committed bronze batch."""
    batches = (
        _batch_offset_bitmaps(bronze)
        .groupBy("ingestion_timestamp")
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("kafka_partition").alias("partition_count"),
            F.sum(bit_count("bits")).alias("position_count"),
            F.sum(bit_count("bits") - bit_count("new_bits")).alias(
                "replayed_positions"
            ),
        )
    )
    ingested_at = col("ingestion_timestamp")
    lagged = with_previous(
        batches, [], "ingestion_timestamp", window_index(ingested_at, DAY), ingested_at
    )
    return lagged.withColumn("gap_us", micros_between("previous", ingested_at)).drop(
        "previous"
    )


def offset_gaps(bronze: DataFrame) -> DataFrame:
    """Find missing offset ranges in each partition, with the ingestion times of the adjacent offsets.

    Only offsets that start or end a run of set bits in their bitmap word can border a gap, so only
    those are sorted.
    """
    all_bits = col("all_bits")
    bit_index = col("place")
    has_prev = shiftleft(all_bits, 1)
    has_next = shiftrightunsigned(all_bits, 1)
    boundaries = (
        _batch_offset_bitmaps(bronze)
        .withColumn(
            "end_bits",
            col("new_bits").bitwiseAND(bitwise_not(has_prev.bitwiseAND(has_next))),
        )
        .filter(col("end_bits") != 0)
        .withColumn("place", explode(sequence(lit(0), lit(WORD_BITS - 1))))
        .filter(getbit("end_bits", bit_index) == 1)
        .select(
            "kafka_partition",
            (col("word") * WORD_BITS + bit_index).alias("offset"),
            "ingestion_timestamp",
            (getbit(has_prev, bit_index) == 0).alias("starts_run"),
        )
    )
    offset = col("offset")
    prev_offset = col("previous.offset")
    block = shiftright(offset, _OFFSETS_PER_BLOCK_BITS)
    lagged = with_previous(
        boundaries,
        ["kafka_partition"],
        "offset",
        block,
        struct(offset, "ingestion_timestamp"),
    )
    return lagged.filter(col("starts_run") & (offset - prev_offset > 1)).select(
        "kafka_partition",
        (prev_offset + 1).alias("gap_start"),
        (offset - 1).alias("gap_end"),
        (offset - prev_offset - 1).alias("missing_count"),
        col("previous.ingestion_timestamp").alias("before_ingested_at"),
        col("ingestion_timestamp").alias("after_ingested_at"),
    )


def partition_load(messages: DataFrame) -> DataFrame:
    """Compute each partition's message, byte and key counts, most frequent key and load relative to the average."""
    key, count = col("msg_key"), col("messages")
    key_stats = (
        messages.select(*MESSAGE_POSITION, key, payload_bytes().alias("bytes"))
        .distinct()
        .groupBy("msg_partition", key)
        .agg(F.count("*").alias("messages"), F.sum("bytes").alias("bytes"))
    )
    partition_stats = key_stats.groupBy("msg_partition").agg(
        F.sum(count).alias("message_count"),
        F.sum("bytes").alias("payload_bytes"),
        F.sum(when(key.isNull(), count).otherwise(0)).alias("keyless_count"),
        F.count(key).alias("key_count"),
        F.hex(min_by(key, when(key.isNotNull(), struct(-count, key)))).alias(
            "top_key_hex"
        ),
        (F.max(when(key.isNotNull(), count).otherwise(0)) / F.sum(count)).alias(
            "top_key_share"
        ),
    )
    partition_stats = materialize(partition_stats, "partitions")
    avg_message_count = partition_stats.agg(avg("message_count")).scalar()
    return partition_stats.withColumn(
        "load_ratio", col("message_count") / avg_message_count
    )


def reconcile(messages: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count each partition's positions by reconciliation status.

    A retained message is `matched` or `differs` if it is in bronze, `lost` if bronze skipped its offset and
    `pending` otherwise. A bronze position that the topic no longer retains is `expired`. Most bronze offsets
    precede the topic's range and many topic offsets follow bronze's, so only the overlap is parsed and compared.
    """
    topic = messages.withColumnsRenamed(dict(zip(MESSAGE_POSITION, BRONZE_POSITION)))
    offset = col("kafka_offset")
    topic_starts = topic.groupBy("kafka_partition").agg(
        F.min(offset).alias("topic_start")
    )
    bronze_ends = bronze.groupBy("kafka_partition").agg(
        F.max(offset).alias("bronze_end")
    )
    overlap_bounds = materialize(
        topic_starts.join(bronze_ends, "kafka_partition"), "overlaps"
    )
    in_overlap = coalesce(
        offset.between(col("topic_start"), col("bronze_end")), lit(False)
    )
    topic, bronze = (
        lookup_join(df, overlap_bounds, ["kafka_partition"], "left")
        for df in (topic, bronze)
    )

    def select_compared_fields(df: DataFrame, in_topic: bool) -> DataFrame:
        tick = struct(*_COMPARED_FIELDS).alias("tick")
        return df.select(*BRONZE_POSITION, tick, lit(in_topic).alias("in_topic"))

    status = (
        when(bool_and("in_topic"), "lost")
        .when(~bool_or("in_topic"), "expired")
        .when(F.min("tick") == F.max("tick"), "matched")
        .otherwise("differs")
    )
    compared = (
        select_compared_fields(decode_payloads(topic.filter(in_overlap)), True)
        .union(select_compared_fields(bronze.filter(in_overlap), False))
        .groupBy(*BRONZE_POSITION)
        .agg(status.alias("status"))
    )
    pending = topic.filter(~in_overlap).select(*BRONZE_POSITION, lit("pending"))
    expired = bronze.filter(~in_overlap).select(*BRONZE_POSITION, lit("expired"))
    return count_positions(
        compared.union(pending).union(expired),
        ["kafka_partition", "status"],
        "kafka_offset",
    )


def _with_known_flag(
    df: DataFrame,
    position_cols: Sequence[str],
    known: DataFrame,
    known_position_cols: Sequence[str],
) -> DataFrame:
    """Add a `known` flag for rows whose partition and offset appear in `known`, using a join to offset bitmaps."""
    (partition, offset), (known_partition, known_offset) = (
        position_cols,
        known_position_cols,
    )
    grouped = known.groupBy(
        col(known_partition).alias(partition), offset_word(known_offset).alias("word")
    )
    bitmaps = grouped.agg(offset_bitmap(known_offset).alias("known_bits"))
    is_known = zeroifnull("known_bits").bitwiseAND(offset_bit(offset)) != 0
    joined = df.withColumn("word", offset_word(offset)).join(
        bitmaps, [partition, "word"], "left"
    )
    return joined.select(*df.columns, is_known.alias("known"))


def exclude_known_offsets(
    messages: DataFrame,
    known: DataFrame,
    position_cols: Sequence[str] = MESSAGE_POSITION,
) -> DataFrame:
    """Return the messages whose partition and offset do not appear in the `position_cols` of `known`."""
    return (
        _with_known_flag(messages, MESSAGE_POSITION, known, position_cols)
        .filter("NOT known")
        .drop("known")
    )


def find_uningested_messages(messages: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the deduplicated messages whose positions are missing from bronze."""
    return exclude_known_offsets(messages.distinct(), bronze, BRONZE_POSITION)


def recovery_report(original: DataFrame, recovered: DataFrame) -> DataFrame:
    """Summarize a recovered bronze table by partition and row origin, compared with the `original` table.

    Rows at existing positions are `stored`. New rows are `refilled` if below the partition's original maximum
    offset and `resumed` otherwise. Rows without a position are `backfill`.
    """
    max_offsets = original.groupBy("kafka_partition").agg(
        F.max("kafka_offset").alias("end")
    )
    rows = recovered.select(*BRONZE_POSITION, "event_id")
    is_from_topic = col("kafka_partition").isNotNull()
    row_counts = rows.filter(is_from_topic).groupBy(rows.columns).count()
    flagged = _with_known_flag(row_counts, BRONZE_POSITION, original, BRONZE_POSITION)
    in_gap = col("kafka_offset") < col("end")
    origin = when(col("known"), "stored").when(in_gap, "refilled").otherwise("resumed")
    return (
        lookup_join(
            flagged, materialize(max_offsets, "ends"), ["kafka_partition"], "left"
        )
        .select(origin.alias("origin"), *rows.columns, "count")
        .union(
            rows.filter(~is_from_topic).select(lit("backfill"), *rows.columns, lit(1))
        )
        .groupBy("origin", "kafka_partition")
        .agg(
            F.sum("count").alias("row_count"),
            count_distinct("event_id").alias("event_count"),
            F.min("kafka_offset").alias("min_offset"),
            F.max("kafka_offset").alias("max_offset"),
        )
    )
