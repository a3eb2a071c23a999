"""Streaming ingestion from the tick topic into bronze, and incremental bronze reads for downstream jobs."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from wickwork.functions.rules import value_violations
from wickwork.jobs.bronze import get_next_offsets
from wickwork.operators.payloads import to_bronze
from wickwork.schemas import BRONZE_SCHEMA
from wickwork.sources.files import Location, read_parquet_dirs, stream_parquet
from wickwork.sources.tables import BronzeTable, is_delta, get_base_table, read_table
from wickwork.sources.topics import Topic
from wickwork.streaming.runner import BatchHandler, StreamRun


def ingest_bronze(
    spark: SparkSession,
    topic: Topic,
    path: str,
    run: StreamRun,
    keep_record_time: bool = False,
    delta: bool = False,
    after_stored: bool = False,
) -> DataFrame:
    """Append every message to bronze exactly once, parsed but otherwise unchanged, and return the table.

    Nothing is filtered or deduplicated here, so any downstream layer can be rebuilt from bronze. Each
    batch's rule violation counts are reported in the query progress as the observed metric `violations`.

    `delta` writes a Delta table, which requires the Delta package on the classpath.
    `after_stored` resumes after the table's highest offsets, to recover from a lost checkpoint.
    """
    messages = topic.stream(
        spark, get_next_offsets(read_table(spark, path)) if after_stored else None
    )
    violation_counts = [
        count_if(is_violated).alias(rule)
        for rule, is_violated in value_violations().items()
    ]
    bronze_stream = to_bronze(messages, keep_record_time).observe(
        "violations", *violation_counts
    )
    if delta:
        return run.append(bronze_stream, path, "delta")
    bronze = BronzeTable(spark, path)
    run.for_each_batch(bronze_stream, bronze.append)
    return bronze.read(bronze_stream.schema)


def follow_bronze(
    spark: SparkSession,
    path: str,
    run: StreamRun,
    handler: BatchHandler,
    last_load_id: str | None,
) -> None:
    """Pass a bronze table's existing rows to `handler`, followed by newly appended rows.

    Spark's file source would list every historical load on each trigger. If ingestion has numbered the loads,
    a rate source instead drives polling for each date's next part numbers, and the numbers reached form the
    load ID. `last_load_id` identifies the latest load that `handler` has persisted.
    """
    if is_delta(spark, path):
        run.for_each_batch(spark.readStream.load(path, "delta"), handler)
        return
    has_numbered_parts = (
        Location(spark, path).last_name("ingestion_date=*/part=1") is not None
    )
    if not (
        has_numbered_parts
        and BronzeTable(spark, path).is_all_dated()
        and (last_load_id or "{").startswith("{")
    ):
        run.for_each_batch(_stream_files(spark, path), handler)
        return
    log = BronzeTable(spark, path).log
    part_counts = json.loads(last_load_id or "{}")

    def poll_new_parts(*_: object) -> None:
        new_parts, latest_part_counts = log.since(part_counts)
        if new_parts:
            handler(
                read_parquet_dirs(
                    spark, new_parts, BRONZE_SCHEMA, recursiveFileLookup=True
                ),
                json.dumps(latest_part_counts),
            )
            part_counts.update(latest_part_counts)

    if run.continuous:
        run.for_each_batch(
            spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1),
            poll_new_parts,
        )
    else:
        poll_new_parts()


def _stream_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream a bronze table's files, including those of the base table it was cloned from, if any."""
    stream = stream_parquet(spark, path, BRONZE_SCHEMA)
    base_path = get_base_table(Location(spark, path))
    return (
        stream if base_path is None else stream.union(_stream_files(spark, base_path))
    )
