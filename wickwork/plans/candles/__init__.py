"""Candle queries over historical data: time, session, volume and range bars."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.jobs.exports import export_candle_records
from wickwork.operators import candles, sessions, tick_series
from wickwork.operators.range_bars import build_range_bars
from wickwork.operators.ticks import clean_ticks, priced_ticks, usable_ticks
from wickwork.schemas import TIME_ORDER
from wickwork.sources.dataset import Dataset
from wickwork.sources.scratch import materialize, create_scratch_dir


def minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute one-minute candles with spread and alert flag from bronze, including late ticks."""
    return candles.candles(usable_ticks(Dataset(spark, data_dir).bronze))


def candle_record_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export historical minute candles in the streaming alert job's format: a JSON record and a log line each."""
    return export_candle_records(
        Dataset(spark, data_dir).bronze,
        f"{create_scratch_dir(spark, 'export')}/records",
    )


def merge_candle_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge partial aggregates into one final candle per symbol and minute."""
    return candles.merge_fragments(Dataset(spark, data_dir).table("candle_fragments"))


def rollup_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll one-minute fragments up to five-minute, hourly and daily candles."""
    return candles.roll_up(
        candles.minutes_from_fragments(
            Dataset(spark, data_dir).table("candle_fragments")
        )
    )


def daily_candle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine archived fragments and bronze ticks into one series of daily candles per symbol."""
    data = Dataset(spark, data_dir)
    return candles.daily_history(
        data.table("candle_fragments"), usable_ticks(data.bronze)
    )


def session_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one candle per session window, where a gap of over 30 seconds ends the session."""
    return sessions.session_candles(usable_ticks(Dataset(spark, data_dir).bronze))


def gap_filled_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build continuous minute series for charts, forward-filling minutes without ticks with the last close."""
    data = Dataset(spark, data_dir)
    return candles.forward_fill_candles(priced_ticks(data.bronze, data.listed))


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build volume bars, starting a new bar every 50,000 units traded."""
    data = Dataset(spark, data_dir)
    ticks = clean_ticks(data.bronze, data.listed).select(
        "symbol", *TIME_ORDER, "price", "volume"
    )
    return tick_series.volume_bars(materialize(ticks, "ticks"))


def spread_range_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build range bars per symbol and day, closing each bar as soon as its spread exceeds 3 percent."""
    data = Dataset(spark, data_dir)
    return build_range_bars(priced_ticks(data.bronze, data.listed))
