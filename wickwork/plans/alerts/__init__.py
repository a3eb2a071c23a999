"""Queries for analyzing and tuning the spread alert and its watermark on historical data."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.operators import alerts, lateness, sessions
from wickwork.operators.ticks import priced_ticks, usable_ticks
from wickwork.sources.dataset import Dataset


def price_alerts_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the minutes that triggered an alert, with the source messages for their high and low prices."""
    return alerts.alerts_with_lineage(usable_ticks(Dataset(spark, data_dir).bronze))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that other window lengths and thresholds would have raised."""
    return alerts.sweep_thresholds(usable_ticks(Dataset(spark, data_dir).bronze))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize alerting minutes into episodes."""
    data = Dataset(spark, data_dir)
    return sessions.alert_episodes(priced_ticks(data.bronze, data.listed))


def post_alert_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns 1, 5 and 30 minutes after each alert."""
    data = Dataset(spark, data_dir)
    return alerts.post_alert_returns(priced_ticks(data.bronze, data.listed))


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ticks that arrived after the 10-second watermark had closed their one-minute window."""
    return lateness.late_ticks(Dataset(spark, data_dir).messages)


def on_time_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the candles of a streaming job that drops late ticks, and report the data loss per candle."""
    return lateness.on_time_candles(Dataset(spark, data_dir).messages)


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much late data each candidate watermark delay would drop."""
    return lateness.sweep_watermark_delays(Dataset(spark, data_dir).messages)


def record_time_candle_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minute candles that change when ticks are windowed by record time."""
    return lateness.record_time_differences(Dataset(spark, data_dir).messages)
