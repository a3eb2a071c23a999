"""Queries for building and maintaining the silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.jobs import gold, silver
from wickwork.jobs.history import EventHistory
from wickwork.operators.ticks import clean_ticks
from wickwork.sources.dataset import Dataset
from wickwork.sources.scratch import create_scratch_dir
from wickwork.streaming.flow import run_medallion_pipeline
from wickwork.streaming.runner import StreamRun


def topic_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the medallion pipeline from the topic through bronze, quarantine and validated silver to daily gold candles."""
    data = Dataset(spark, data_dir)
    output = create_scratch_dir(spark, "flow")
    return run_medallion_pipeline(
        spark, data.topic, data.listed, output, StreamRun(f"{output}/checkpoint")
    )


def silver_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from bronze: validated, deduplicated ticks with a typed event time."""
    data = Dataset(spark, data_dir)
    return silver.build_silver(
        data.bronze, data.listed, create_scratch_dir(spark, "silver")
    ).ticks


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize silver from bronze, then merge in new topic events, deduplicating against the full history."""
    data = Dataset(spark, data_dir)
    history = EventHistory(spark, create_scratch_dir(spark, "silver"))
    silver.initialize_history(data.bronze, data.listed, history)
    merged = silver.merge_messages(data.messages, data.listed, history)
    return merged.drop("time_estimated", "trade_date", "ingestion_timestamp")


def incremental_silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize silver and gold from bronze, merge in topic messages, and report which daily candles changed."""
    data = Dataset(spark, data_dir)
    output = create_scratch_dir(spark, "layers")
    history = EventHistory(spark, f"{output}/silver")
    silver.initialize_history(data.bronze, data.listed, history)
    initial_candles = gold.refresh_daily_candles(history, f"{output}/gold")
    silver.merge_messages(data.messages, data.listed, history)
    updated_candles = gold.refresh_daily_candles(history, f"{output}/gold")
    return gold.with_change_status(updated_candles, initial_candles).drop(
        "avg_price", "spread_pct"
    )


def gold_daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold daily candles per symbol, with VWAP and previous close."""
    data = Dataset(spark, data_dir)
    return gold.build_daily_candles(
        clean_ticks(data.bronze, data.listed), create_scratch_dir(spark, "gold")
    )


def gold_candle_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert minute candles from bronze one day at a time, updating those affected by late ticks."""
    return gold.load_minute_candles(
        Dataset(spark, data_dir).bronze, create_scratch_dir(spark, "minutes")
    )
