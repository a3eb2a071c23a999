"""Recover the bronze table after its ingestion checkpoint is lost."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.functions.offsets import start_offset_filter
from wickwork.jobs.bronze import catch_up, merge_backfill, get_next_offsets
from wickwork.sources.tables import AppendTable, open_bronze
from wickwork.sources.topics import Topic
from wickwork.streaming.runner import StreamRun


def recover_bronze(
    spark: SparkSession,
    topic: Topic,
    path: str,
    run: StreamRun,
    backfill: DataFrame,
    quarantine: AppendTable,
) -> None:
    """Fill the gaps below bronze's highest offsets, stream the messages after them, and then merge a backfill.

    Each stage appends only rows still missing from the table, so a redelivered offset is stored once and
    the job can safely be interrupted at any point and rerun.
    """
    bronze = open_bronze(spark, path)
    start_offsets = get_next_offsets(bronze.read())
    catch_up(topic.read(spark).filter(~start_offset_filter(start_offsets)), bronze)
    run.for_each_batch(
        topic.stream(spark, start_offsets),
        lambda batch, _: catch_up(batch, bronze, start_offsets),
    )
    merge_backfill(backfill, bronze, quarantine)
