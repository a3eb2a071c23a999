"""Queries for publishing ticks to the topic, consuming them and ingesting them into bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wickwork.jobs import bronze, exports, publish
from wickwork.operators.delivery import recovery_report
from wickwork.operators.payloads import decode_payloads
from wickwork.operators.ticks import message_event_times
from wickwork.schemas import MESSAGE_POSITION
from wickwork.sources.dataset import Dataset
from wickwork.sources.scratch import create_scratch_dir
from wickwork.sources.tables import AppendTable, BronzeTable, read_table
from wickwork.sources.topics import FolderTopic
from wickwork.streaming import consumers
from wickwork.streaming.ingest import ingest_bronze
from wickwork.streaming.recovery import recover_bronze
from wickwork.streaming.runner import StreamRun


def publish_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish feed quotes as JSON ticks keyed by symbol, then read back and decode the messages."""
    topic = FolderTopic(f"{create_scratch_dir(spark, 'publish')}/ticks")
    publish.publish_quotes(Dataset(spark, data_dir).table("feed_quotes"), topic)
    return decode_payloads(topic.read_numbered(spark)).select(
        col("sequence_no").alias("quote_id"),
        col("msg_key").cast("string"),
        col("msg_value").cast("string"),
        "price",
        "volume",
        col("source_timestamp").alias("tick_timestamp"),
        "event_id",
    )


def consume_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic, processing each event once, and return the processed messages."""
    output = create_scratch_dir(spark, "consume")
    return consumers.consume_events(
        spark, Dataset(spark, data_dir).topic, output, StreamRun(f"{output}/checkpoint")
    )


def consume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the analytics consumer group from its committed offsets, and report what it read and its new offsets."""
    data = Dataset(spark, data_dir)
    output = create_scratch_dir(spark, "resume")
    commit_log = AppendTable(
        spark, f"{output}/offsets", base=data.path("consumer_commits")
    )
    return consumers.resume_consumer_group(
        spark, data.topic, commit_log, output, StreamRun(f"{output}/checkpoint")
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a new append-only bronze table, and read it back."""
    output = create_scratch_dir(spark, "ingest")
    return ingest_bronze(
        spark,
        Dataset(spark, data_dir).topic,
        f"{output}/bronze",
        StreamRun(f"{output}/checkpoint"),
    )


def bronze_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten bronze rows with the total row count, and log the schema."""
    return bronze.inspect(Dataset(spark, data_dir).table("bronze_ticks"))


def bronze_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append messages that haven't been ingested yet to a copy of bronze, and return them."""
    data = Dataset(spark, data_dir)
    output = create_scratch_dir(spark, "catch-up")
    return bronze.catch_up(
        data.messages,
        BronzeTable(spark, f"{output}/bronze", base=data.path("bronze_ticks")),
    )


def drifted_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform a backfill with schema drift, merge it into a copy of bronze, and return the inserted events."""
    data = Dataset(spark, data_dir)
    output = create_scratch_dir(spark, "backfill")
    bronze_copy = BronzeTable(spark, f"{output}/bronze", base=data.path("bronze_ticks"))
    return bronze.merge_backfill(
        data.table("drifted_ticks"),
        bronze_copy,
        AppendTable(spark, f"{output}/quarantine"),
    )


def bronze_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps, resume ingestion and backfill a copy of bronze, then count its rows by origin."""
    data = Dataset(spark, data_dir)
    output = create_scratch_dir(spark, "recovery")
    path = f"{output}/bronze"
    run = StreamRun(f"{output}/checkpoint")
    initial_bronze = BronzeTable(spark, path, base=data.path("bronze_ticks")).read()
    recover_bronze(
        spark,
        data.topic,
        path,
        run,
        data.table("drifted_ticks"),
        AppendTable(spark, f"{output}/rejected"),
    )
    return recovery_report(initial_bronze, read_table(spark, path))


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of bronze partitioned by event date, and summarize each partition."""
    return bronze.compact(
        Dataset(spark, data_dir).bronze, create_scratch_dir(spark, "compacted")
    )


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed messages to a dead-letter table, and list them with their failure reasons."""
    table = AppendTable(spark, create_scratch_dir(spark, "dead-letters"))
    dead_letters = exports.store_dead_letters(Dataset(spark, data_dir).messages, table)
    return dead_letters.select(*MESSAGE_POSITION, "reason", "payload_bytes")


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and republish malformed messages that have an unambiguous fix, and list them with the applied repairs."""
    output = create_scratch_dir(spark, "replay")
    tables = AppendTable(spark, f"{output}/replayed"), AppendTable(
        spark, f"{output}/dead-letters"
    )
    return exports.replay_dead_letters(
        Dataset(spark, data_dir).messages, FolderTopic(f"{output}/ticks"), *tables
    )


def tick_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each message's event time from its source timestamp, falling back to the record timestamp."""
    return message_event_times(Dataset(spark, data_dir).messages)
