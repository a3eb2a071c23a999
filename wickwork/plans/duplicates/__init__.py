"""Queries for deduplicating bronze events and analyzing duplicates."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.operators.duplicates import (
    deduplicate_events,
    find_id_conflicts,
    measure_deduplication_impact,
    find_duplicates,
)
from wickwork.operators.ticks import usable_ticks
from wickwork.sources.dataset import Dataset


def dedup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the full history, keeping the first row per event ID."""
    return deduplicate_events(Dataset(spark, data_dir).bronze)


def duplicate_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every row dropped by deduplication, with the original row, the likely cause and the delay."""
    return find_duplicates(Dataset(spark, data_dir).bronze)


def event_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event ID collisions between different ticks, where deduplication would drop real trades."""
    return find_id_conflicts(Dataset(spark, data_dir).bronze)


def duplicate_impact_on_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the minute candles affected by duplicates before and after deduplication."""
    return measure_deduplication_impact(usable_ticks(Dataset(spark, data_dir).bronze))
