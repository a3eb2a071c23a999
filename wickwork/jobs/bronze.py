"""Bronze table maintenance: inspection, backfills and compaction."""

import logging
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    input_file_name,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from wickwork.functions.offsets import start_offset_filter
from wickwork.functions.times import utc_date
from wickwork.operators.delivery import find_uningested_messages
from wickwork.operators.drift import detect_schema_drift, split_backfill
from wickwork.operators.joins import lookup_join, prefilter_by_keys
from wickwork.operators.payloads import to_bronze
from wickwork.operators.profiling import HEAD_ROWS, describe_schema, first_rows
from wickwork.operators.ticks import with_event_time
from wickwork.schemas import BRONZE_POSITION
from wickwork.sources.tables import AppendTable, DeltaTable, VersionedTable

logger = logging.getLogger(__name__)

# Bounds on the target rows per compacted file. Within them, files are as large as possible while still using all cores.
# The upper bound is about 250 MB.
ROWS_PER_FILE = (250_000, 10_000_000)


def inspect(bronze: DataFrame, num_rows: int = HEAD_ROWS) -> DataFrame:
    """Log the table's schema, and return its first rows together with its row count."""
    logger.info("Bronze schema:\n  %s", "\n  ".join(describe_schema(bronze)))
    return first_rows(bronze, num_rows)


def get_next_offsets(bronze: DataFrame) -> dict[int, int]:
    """Return the next offset to read for each Kafka partition: the highest offset in bronze plus one."""
    kafka_rows = bronze.filter(col("kafka_partition").isNotNull())
    return dict(
        kafka_rows.groupBy("kafka_partition").agg(F.max("kafka_offset") + 1).collect()
    )


def catch_up(
    messages: DataFrame,
    bronze: AppendTable | DeltaTable,
    start_offsets: Mapping[int, int] | None = None,
) -> DataFrame:
    """Append and return messages whose partition and offset are missing from bronze, e.g. after a lost checkpoint.

    Bronze rows before `start_offsets` are skipped, so pass it only if no message precedes its partition's start offset.
    """
    existing = bronze.read().filter(
        start_offset_filter(start_offsets or {}, *BRONZE_POSITION)
    )
    return bronze.append(
        to_bronze(
            find_uningested_messages(messages, existing),
            "kafka_timestamp" in existing.columns,
        )
    )


def merge_backfill(
    backfill: DataFrame, bronze: AppendTable | DeltaTable, quarantine: AppendTable
) -> DataFrame:
    """Append new events from a backfill with schema drift to bronze, and return them.

    Rows that can't be conformed to the bronze schema are appended to `quarantine`. Their load ID is derived from
    the backfill's row count and checksum, so merging the same backfill again is idempotent.
    """
    drift = detect_schema_drift(backfill.schema)
    logger.info(
        "Backfill columns: missing %s, extra %s, retyped %s",
        drift.missing,
        drift.extra,
        drift.retyped,
    )
    events, rejected = split_backfill(backfill)
    row_count, checksum = backfill.agg(
        count("*"), F.sum(xxhash64(struct("*")).cast("decimal(20,0)"))
    ).first()
    quarantine.append(rejected, f"{row_count}-{int(checksum or 0) % 2**64:016x}")

    existing = bronze.read()
    existing_ids = (
        prefilter_by_keys(existing, backfill, "event_id", row_count)
        .select("event_id")
        .distinct()
    )
    return bronze.append(
        events.join(existing_ids, "event_id", "left_anti").to(existing.schema)
    )


def compact(
    bronze: DataFrame, path: str, rows_per_file: tuple[int, int] = ROWS_PER_FILE
) -> DataFrame:
    """Write a compacted copy of bronze, partitioned by event date, and return per-date statistics of the output.

    The copy replaces the previous version only after its row count has been validated.
    """
    dated = with_event_time(bronze).select(
        *bronze.columns, utc_date("event_time").alias("event_date")
    )
    date_counts = dated.groupBy("event_date").count().toArrow()

    def check_row_count(written: DataFrame) -> None:
        expected = sum(date_counts["count"].to_pylist())
        actual = written.count()
        if actual != expected:
            raise RuntimeError(
                f"the compacted copy has {actual} rows instead of {expected}, and was not published"
            )

    table = VersionedTable(bronze.sparkSession, path, partition_by="event_date")
    table.replace(
        _repartition_for_output_files(dated, date_counts, rows_per_file),
        check=check_row_count,
        gather=False,
    )
    return _summarize_by_date(table.read())


def _repartition_for_output_files(
    df: DataFrame, date_counts: pa.Table, rows_per_file: tuple[int, int]
) -> DataFrame:
    """Distribute each date's rows evenly across a number of partitions based on its `count`."""
    spark = df.sparkSession
    counts = date_counts["count"].to_numpy()
    target_rows = np.clip(
        counts.sum() / spark.sparkContext.defaultParallelism, *rows_per_file
    )
    files = np.ceil(counts / target_rows).astype(np.int32)
    layout = pa.table(
        {
            "event_date": date_counts["event_date"],
            "files": files,
            "first_file": files.cumsum() - files,
        }
    )
    # Include the input partition ID in the salt so that identical rows are distributed too.
    salt = F.hash("kafka_offset", "event_id").cast("long") + spark_partition_id()
    return (
        lookup_join(
            df.withColumn("lot", salt),
            spark.createDataFrame(layout),
            ["event_date"],
            "left",
        )
        .repartitionById(
            max(int(files.sum()), 1),
            (col("first_file") + pmod("lot", "files")).cast("int"),
        )
        .select(*df.columns)
    )


def _summarize_by_date(compacted: DataFrame) -> DataFrame:
    file_stats = (
        with_event_time(compacted.withColumn("file", xxhash64(input_file_name())))
        .groupBy("event_date", "symbol", "file")
        .agg(
            count("*").alias("rows"),
            F.sum("volume").alias("volume"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
    return file_stats.groupBy("event_date").agg(
        F.sum("rows").alias("row_count"),
        count_distinct("symbol").alias("symbol_count"),
        zeroifnull(F.sum("volume")).alias("volume"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        count_distinct("file").alias("file_count"),
    )
