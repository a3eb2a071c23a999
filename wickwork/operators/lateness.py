"""Measure watermark data loss by replaying the topic to find the ticks a streaming job would have dropped.

A tick's watermark is the maximum event time at lower offsets of its partition, minus the delay. The tick
is late if its minute window ends at or before the watermark. Redelivered messages count once.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    max_by,
    min_by,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from wickwork.functions.times import MINUTE, floor_time, micros_between, add_seconds
from wickwork.operators.delivery import count_positions
from wickwork.operators.joins import lookup_join
from wickwork.operators.ordering import ROWS_PER_SLICE, RangeSlices, max_of
from wickwork.operators.ticks import is_usable, message_ticks
from wickwork.schemas import MESSAGE_POSITION, SYMBOL_MINUTE
from wickwork.sources.scratch import materialize

WATERMARK_SECONDS = 10
SWEEP_DELAYS_SECONDS = (0, 5, 10, 30, 60, 300, 3600)


def _materialise_ticks(messages: DataFrame, *value_cols: str) -> DataFrame:
    """Materialize the topic's ticks with the given value columns so payloads are decoded only once."""
    ticks = message_ticks(messages, is_usable()).select(
        *MESSAGE_POSITION, "symbol", "event_time", *value_cols
    )
    return materialize(ticks, "ticks").withColumn(
        "window_start", floor_time("event_time", MINUTE)
    )


def late_ticks(
    messages: DataFrame,
    delay_seconds: int = WATERMARK_SECONDS,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Return the ticks that arrived after the watermark closed their window, and how late they were."""
    slices = RangeSlices(
        _materialise_ticks(messages), ["msg_partition"], ["msg_offset"], rows_per_slice
    )
    window_end = add_seconds("window_start", MINUTE)
    watermark = add_seconds("latest_seen", -delay_seconds)
    # A redelivered tick's watermark includes its own event time, but that can never close its own window.
    return (
        slices.with_earlier(latest_seen=max_of(col("event_time")))
        .filter(window_end <= watermark)
        .select(
            *MESSAGE_POSITION,
            "symbol",
            "event_time",
            window_end.alias("window_end"),
            watermark.alias("watermark_time"),
            micros_between(window_end, watermark).alias("late_by_us"),
        )
        .distinct()
    )


def _with_longest_missed_delay(
    ticks: DataFrame, delays_seconds: Sequence[int]
) -> DataFrame:
    """Add `longest_missed`: the longest delay for which a tick is late, or null if it is never late.

    A window is closed by the first offset whose event time reaches the window end plus the delay. Those
    offsets are computed from one row per partition and time bucket, which avoids sorting the ticks.
    """
    bucket_seconds = math.gcd(MINUTE, *delays_seconds)
    time = col("time")
    first_offsets = (
        ticks.groupBy(
            "msg_partition", floor_time("event_time", bucket_seconds).alias("time")
        )
        .agg(F.min("msg_offset").alias("first_offset"))
        .withColumn("time", explode(array(time, floor_time(time, MINUTE))))
        .groupBy("msg_partition", time)
        .agg(F.min("first_offset").alias("first_offset"))
    )
    descending_window = Window.partitionBy("msg_partition").orderBy(
        unix_seconds(time).desc()
    )
    delays = sorted(delays_seconds, reverse=True)
    frames = [
        descending_window.rangeBetween(Window.unboundedPreceding, -MINUTE - delay)
        for delay in delays
    ]
    closing_offsets = (
        first_offsets.withColumn(
            "closed_by", array(*[F.min("first_offset").over(frame) for frame in frames])
        )
        .filter(time == floor_time(time, MINUTE))
        .select("msg_partition", time.alias("window_start"), "closed_by")
    )
    missed_delays = [
        when(col("msg_offset") > col("closed_by")[i], delay)
        for i, delay in enumerate(delays)
    ]
    joined = lookup_join(
        ticks,
        materialize(closing_offsets, "closings"),
        ["msg_partition", "window_start"],
        "left",
    )
    return joined.withColumn("longest_missed", coalesce(*missed_delays)).drop(
        "closed_by"
    )


def on_time_candles(
    messages: DataFrame, delay_seconds: int = WATERMARK_SECONDS
) -> DataFrame:
    """Build minute candles from on-time ticks, with the count and volume of late ticks dropped from each."""
    ticks = _with_longest_missed_delay(
        _materialise_ticks(messages, "price", "volume"), [delay_seconds]
    )
    is_late = col("longest_missed").isNotNull()
    volume = col("volume")
    price = when(~is_late, col("price"))
    arrival_order = when(~is_late, struct(*MESSAGE_POSITION))
    return (
        ticks.drop("event_time")
        .distinct()
        .groupBy(*SYMBOL_MINUTE)
        .agg(
            min_by(price, arrival_order).alias("open"),
            F.max(price).alias("high"),
            F.min(price).alias("low"),
            max_by(price, arrival_order).alias("close"),
            F.sum(when(is_late, 0).otherwise(volume)).alias("volume"),
            count_if(~is_late).alias("tick_count"),
            count_if(is_late).alias("dropped_ticks"),
            F.sum(when(is_late, volume).otherwise(0)).alias("dropped_volume"),
        )
    )


def sweep_watermark_delays(
    messages: DataFrame, delays_seconds: Sequence[int] = SWEEP_DELAYS_SECONDS
) -> DataFrame:
    """Report late ticks, late volume and affected candles for each candidate watermark delay."""
    ticks = _materialise_ticks(messages, "volume")
    longest_missed = col("longest_missed")
    late = (
        _with_longest_missed_delay(ticks, delays_seconds)
        .filter(longest_missed.isNotNull())
        .distinct()
    )
    candles = (
        late.withColumn("delay", explode(lit(list(delays_seconds))))
        .filter(col("delay") <= longest_missed)
        .groupBy(*SYMBOL_MINUTE, "delay")
        .agg(count("*").alias("ticks"), F.sum("volume").alias("volume"))
    )
    # A global aggregate returns a row even for empty input, so every delay is always reported.
    delay_metrics = [
        struct(
            lit(delay).alias("delay_seconds"),
            zeroifnull(F.sum(when(col("delay") == delay, col("ticks")))).alias(
                "late_ticks"
            ),
            zeroifnull(F.sum(when(col("delay") == delay, col("volume")))).alias(
                "late_volume"
            ),
            count_if(col("delay") == delay).alias("candles_affected"),
        )
        for delay in delays_seconds
    ]
    tick_count = count_positions(ticks, ["msg_partition"], "msg_offset").agg(
        zeroifnull(F.sum("position_count"))
    )
    return (
        candles.agg(array(*delay_metrics).alias("losses"))
        .select(inline("losses"), tick_count.scalar().alias("tick_count"))
        .select(
            "delay_seconds",
            "tick_count",
            "late_ticks",
            "late_volume",
            "candles_affected",
        )
    )


def record_time_differences(messages: DataFrame) -> DataFrame:
    """Return the minute candles that differ between event-time and record-time windowing.

    Duplicates are counted here, as they are in the streaming job.
    """
    time_cols = {"event": "event_time", "record": "msg_timestamp"}
    measures = {"ticks": F.sum, "volume": F.sum, "high": F.max, "low": F.min}
    window_assignments = [
        struct(
            lit(time_type).alias("clock"),
            floor_time(time_col, MINUTE).alias("window_start"),
        )
        for time_type, time_col in time_cols.items()
    ]
    aggregates = [
        agg_func(when(col("clock") == time_type, col(measure))).alias(
            f"{time_type}_{measure}"
        )
        for time_type in time_cols
        for measure, agg_func in measures.items()
    ]
    matches = [
        col(f"event_{measure}").eqNullSafe(col(f"record_{measure}"))
        for measure in measures
    ]
    return (
        message_ticks(messages, is_usable())
        .withColumns({"ticks": lit(1), "high": col("price"), "low": col("price")})
        .select("symbol", *measures, inline(array(*window_assignments)))
        .groupBy(*SYMBOL_MINUTE)
        .agg(*aggregates)
        .filter(~least(*matches))
        .fillna(
            0,
            [
                f"{time_type}_{measure}"
                for time_type in time_cols
                for measure in ("ticks", "volume")
            ],
        )
    )
