"""Sessionize activity into runs of unbounded length, such as trading sessions and alert episodes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, when

from wickwork.functions.times import DAY, MINUTE, window_index, add_seconds
from wickwork.operators import candles

SESSION_GAP_SECONDS = 30


def _merge_overlapping_spans(
    spans: DataFrame, keys: Sequence[str], block: Column, aggs: Sequence[Column]
) -> DataFrame:
    """Merge adjacent or overlapping spans within each key and block."""
    window = Window.partitionBy(*keys, "block").orderBy("start")
    is_run_start = col("start") > lag("end").over(window)
    return (
        spans.withColumn("block", block)
        .withColumn("opens_run", is_run_start)
        .withColumn("run", count_if("opens_run").over(window))
        .groupBy(*keys, "block", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *aggs)
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], aggs: Sequence[Column]
) -> DataFrame:
    """Merge each key's spans (`start`, `end`) into maximal contiguous runs. Spans must not be nested.

    `aggs` must be aggregates that can be reapplied to their own output. Spans are merged per day, and
    then only the first and last run of each day are compared across days, so no task processes a key's
    full history.
    """
    daily_runs = _merge_overlapping_spans(spans, keys, window_index("start", DAY), aggs)
    last_run = F.max("run").over(Window.partitionBy(*keys, "block"))
    inner_block = when((col("run") > 0) & (col("run") < last_run), col("block"))
    return _merge_overlapping_spans(daily_runs, keys, inner_block, aggs).drop(
        "block", "run"
    )


def session_candles(
    ticks: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Build one candle per symbol and session. A session ends after more than `gap_seconds` of inactivity.

    Ticks in the same `gap_seconds` tumbling window always share a session, so they are pre-aggregated into one span.
    """
    spans = ticks.groupBy(window_index("event_time", gap_seconds), "symbol").agg(
        F.min("event_time").alias("start"),
        add_seconds(F.max("event_time"), gap_seconds).alias("end"),
        *candles.ohlcv(),
        *candles.price_totals(),
    )
    aggs = [*candles.merged_ohlcv("start", "start"), *candles.merged_price_totals()]
    return merge_spans(spans, ["symbol"], aggs).select(
        "symbol",
        col("start").alias("session_start"),
        col("end").alias("session_end"),
        *candles.OHLCV,
        candles.avg_price_from_totals(),
    )


def alert_episodes(ticks: DataFrame) -> DataFrame:
    """Merge each symbol's consecutive alert minutes into episodes, so a volatile period triggers one notification."""
    span_cols = {
        "start": col("window_start"),
        "end": add_seconds("window_start", MINUTE),
        "minute_count": lit(1),
        "peak_spread_pct": col("spread_pct"),
    }
    aggs = [
        F.sum("minute_count").cast("int").alias("minute_count"),
        F.sum("tick_count").alias("tick_count"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max("peak_spread_pct").alias("peak_spread_pct"),
    ]
    episodes = merge_spans(
        candles.minute_ranges(ticks).filter("alert").withColumns(span_cols),
        ["symbol"],
        aggs,
    )
    return episodes.withColumnsRenamed({"start": "episode_start", "end": "episode_end"})
