"""Queries that run the streaming jobs over stored data and return their output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wickwork.sources.dataset import Dataset
from wickwork.sources.scratch import create_scratch_dir
from wickwork.streaming import alerts, dedup, live_tables, windows
from wickwork.streaming.guarded import GuardedAlerts
from wickwork.streaming.runner import StreamRun


def _new_run(spark: SparkSession) -> tuple[str, StreamRun]:
    run_dir = create_scratch_dir(spark, "stream")
    return f"{run_dir}/output", StreamRun(f"{run_dir}/checkpoint")


def _run_append_stream(
    spark: SparkSession, data_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    output, run = _new_run(spark)
    return run.append(transform(Dataset(spark, data_dir).topic.stream(spark)), output)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into one-minute candles and flag those whose spread exceeds 3 percent."""
    return alerts.run_price_alerts(
        spark, Dataset(spark, data_dir).topic, *_new_run(spark)
    )


def stream_record_time_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run price alerts windowed by record time, for feeds with unreliable source timestamps."""
    return alerts.run_price_alerts(
        spark, Dataset(spark, data_dir).topic, *_new_run(spark), by_record_time=True
    )


def stream_guarded_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run price alerts on hourly message batches, quarantining future-dated and late ticks."""
    return GuardedAlerts(spark, create_scratch_dir(spark, "guarded")).replay(
        Dataset(spark, data_dir).messages
    )


def stream_spike_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag streaming ticks priced more than 3 percent above the mean of their one-minute window."""
    return alerts.run_spike_alerts(
        spark, Dataset(spark, data_dir).topic, *_new_run(spark)
    )


def stream_sliding_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the spread alert to one-minute sliding windows with a ten-second slide interval."""
    return _run_append_stream(spark, data_dir, windows.sliding_alerts)


def stream_silent_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a symbol has had no ticks for more than five minutes."""
    return _run_append_stream(spark, data_dir, windows.silences)


def stream_dedup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream with bounded state."""
    return dedup.run_tick_deduplication(
        spark, Dataset(spark, data_dir).topic, *_new_run(spark)
    )


def stream_dedup_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute candles from the deduplicated tick stream."""
    return _run_append_stream(spark, data_dir, windows.deduplicated_candles)


def stream_session_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one candle per session window once the symbol has been inactive for over 30 seconds."""
    return _run_append_stream(spark, data_dir, windows.session_candles)


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll streaming minute candles up to hourly candles, counting the minutes that triggered an alert."""
    return _run_append_stream(spark, data_dir, windows.hourly_candles)


def stream_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and count validation rule violations per minute."""
    data = Dataset(spark, data_dir)
    return live_tables.run_quality_metrics(
        spark, data.topic, data.listed, *_new_run(spark)
    )


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of each symbol's latest price."""
    return live_tables.run_latest_prices(
        spark, Dataset(spark, data_dir).topic, *_new_run(spark)
    )


def stream_live_daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream from bronze and incrementally update each symbol's daily candle."""
    return live_tables.run_daily_candles(
        spark, Dataset(spark, data_dir).path("bronze_ticks"), *_new_run(spark)
    )
