"""Queries for monitoring topic, consumer and ingestion health."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.jobs.event_counts import distinct_event_counts, update_event_sketches
from wickwork.jobs.group_starts import store_start_offsets
from wickwork.operators import consumer_groups, delivery, shifts, timeliness
from wickwork.sources.dataset import Dataset
from wickwork.sources.scratch import create_scratch_dir
from wickwork.sources.tables import VersionedTable


def ingestion_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute source-to-bronze latency statistics per symbol, with exact percentiles."""
    return timeliness.latency_by_symbol(Dataset(spark, data_dir).bronze)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per hour and overall, in bounded memory."""
    return timeliness.latency_by_hour(Dataset(spark, data_dir).bronze)


def symbol_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row count and feed staleness per listed symbol and ingestion date."""
    data = Dataset(spark, data_dir)
    return timeliness.symbol_freshness(data.bronze, data.listed)


def ingestion_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ingestion batch to help detect outages, catch-up bursts and replays."""
    return delivery.batch_stats(Dataset(spark, data_dir).bronze)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that were silently lost during ingestion."""
    return delivery.offset_gaps(Dataset(spark, data_dir).bronze)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lag per consumer group and partition."""
    data = Dataset(spark, data_dir)
    return consumer_groups.consumer_lag(data.table("consumer_commits"), data.messages)


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the commits that rewound a consumer group's offset, which explain downstream reprocessing."""
    return consumer_groups.find_rewinds(
        Dataset(spark, data_dir).table("consumer_commits")
    )


def group_start_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the starting offset for each consumer group and partition."""
    data = Dataset(spark, data_dir)
    table = VersionedTable(spark, create_scratch_dir(spark, "starts"))
    return store_start_offsets(data.table("consumer_commits"), data.messages, table)


def consumer_commit_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure message-to-commit latency per consumer group and hour."""
    data = Dataset(spark, data_dir)
    return consumer_groups.commit_delays(data.table("consumer_commits"), data.messages)


def feed_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's trade size and latency distributions with those of its previous ingestion day."""
    data = Dataset(spark, data_dir)
    return shifts.measure_distribution_shifts(data.bronze, data.listed)


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the topic's partition skew caused by keying messages by symbol."""
    return delivery.partition_load(Dataset(spark, data_dir).messages)


def topic_bronze_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with bronze to identify matching, mismatched, lost and pending messages."""
    data = Dataset(spark, data_dir)
    return delivery.reconcile(data.messages, data.bronze)


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct event counts from compact persisted sketches."""
    table = VersionedTable(spark, create_scratch_dir(spark, "sketches"))
    return distinct_event_counts(
        update_event_sketches(Dataset(spark, data_dir).bronze, table)
    )
