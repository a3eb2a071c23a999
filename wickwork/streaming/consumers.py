"""Tick topic consumers that commit offsets only after their output has been persisted.

Each step writes under the batch's load ID, so a batch retried after a failure skips the completed steps
and runs the remaining ones.
"""

import logging
from collections.abc import Mapping
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickwork.functions.offsets import start_offset_filter
from wickwork.functions.records import format_tick_line
from wickwork.jobs.history import EventHistory
from wickwork.operators.consumer_groups import committed_offsets
from wickwork.operators.delivery import exclude_known_offsets
from wickwork.operators.payloads import decode_payloads, payload_bytes
from wickwork.schemas import COMMIT_SCHEMA, MESSAGE_POSITION
from wickwork.sources.files import write_lines_if_absent
from wickwork.sources.scratch import cached
from wickwork.sources.tables import AppendTable
from wickwork.sources.topics import Topic
from wickwork.streaming.runner import StreamRun

logger = logging.getLogger(__name__)

DEFAULT_GROUP = "analytics"

_PROCESSED_COLUMNS = (*MESSAGE_POSITION, "event_id", "symbol", "price", "volume")
_MESSAGE_CONTENT_COLUMNS = ("msg_offset", "msg_timestamp", "msg_key", "msg_value")
_PROGRESS_COLUMNS = "msg_partition int, first_offset long, messages_read long, empty_messages long, next_offset long"


class GroupOffsets:
    """A consumer group's offsets by partition, loaded once from the commit log and updated on each commit."""

    def __init__(self, commit_log: AppendTable, group: str):
        self._log, self._group = commit_log, group
        self._positions: dict[int, int | None] = {}
        self._last_id = 0
        if commit_log.exists():
            commits = commit_log.read(COMMIT_SCHEMA)
            group_offsets = committed_offsets(
                commits.where(col("consumer_group") == group)
            )
            self._positions = dict(
                group_offsets.select("msg_partition", "committed_offset").collect()
            )
            self._last_id = commits.agg(F.max("commit_id")).first()[0] or 0

    def positions(self) -> DataFrame:
        """Return the `committed_offset` of each `msg_partition` that has a commit."""
        return self._as_frame(self._positions).select(
            "msg_partition", col("next_offset").alias("committed_offset")
        )

    def starts(self) -> dict[int, int]:
        """Return the offset to resume from for each partition that has one."""
        return {
            partition: offset
            for partition, offset in self._positions.items()
            if offset is not None
        }

    def commit(self, next_offsets: Mapping[int, int], load_id: str) -> None:
        """Append the next offsets of partitions that have advanced to the commit log. Offsets are never rewound."""
        start_offsets = self.starts()
        advanced_offsets = {
            partition: offset
            for partition, offset in next_offsets.items()
            if offset > start_offsets.get(partition, offset - 1)
        }
        if advanced_offsets:
            self._log.append(self._as_frame(advanced_offsets).coalesce(1), load_id)
            self._positions |= advanced_offsets
            self._last_id += len(advanced_offsets)
            logger.info(
                "Group %s committed its next offsets by partition: %s",
                self._group,
                advanced_offsets,
            )

    def _as_frame(self, offsets: dict[int, int | None]) -> DataFrame:
        commits = [
            dict(
                zip(
                    COMMIT_SCHEMA.names,
                    (commit_id, self._group, partition, offset, datetime.now(UTC)),
                )
            )
            for commit_id, (partition, offset) in enumerate(
                offsets.items(), self._last_id + 1
            )
        ]
        return self._log.spark.createDataFrame(
            pa.Table.from_pylist(commits, to_arrow_schema(COMMIT_SCHEMA))
        )


def consume_events(
    spark: SparkSession,
    topic: Topic,
    output: str,
    run: StreamRun,
    group: str = DEFAULT_GROUP,
) -> DataFrame:
    """Process each event once, however late its duplicates arrive, and return the processed messages.

    The stream starts at the group's committed offsets, or at the earliest offset for partitions without one.
    Payloads that are not JSON objects are ignored, and all messages without an event ID count as one event.
    Under `output`, writes one line per processed tick to `log` and maintains three tables: `processed`, which
    is also the deduplication state, `duplicates` with every skipped duplicate, and `offsets`. Redelivery of
    the same partition and offset changes none of them.
    """
    processed = EventHistory(spark, f"{output}/processed")
    duplicates = AppendTable(spark, f"{output}/duplicates")
    offsets = GroupOffsets(AppendTable(spark, f"{output}/offsets"), group)
    decoded = decode_payloads(topic.stream(spark, offsets.starts())).select(
        *_PROCESSED_COLUMNS, "is_object"
    )

    def process_batch(batch: DataFrame, load_id: str) -> None:
        with cached(batch):
            ticks = batch.where("is_object").drop("is_object")
            new_ticks = processed.insert(ticks, MESSAGE_POSITION, load_id)
            write_lines_if_absent(
                new_ticks.select(format_tick_line()), f"{output}/log/load={load_id}"
            )

            offset_ranges = (
                batch.groupBy("msg_partition")
                .agg(F.min("msg_offset"), F.max("msg_offset"))
                .collect()
            )
            start_offsets = offsets.starts()
            duplicate_ticks = exclude_known_offsets(
                ticks.select(*MESSAGE_POSITION, "event_id"), new_ticks
            ).distinct()
            if any(
                min_offset < start_offsets.get(partition, min_offset)
                for partition, min_offset, _ in offset_ranges
            ):
                stored_duplicates = duplicates.read(duplicate_ticks.schema).where(
                    start_offset_filter({row[0]: row[1] for row in offset_ranges})
                )
                known_offsets = (
                    processed.near(ticks)
                    .select(*duplicate_ticks.columns)
                    .union(stored_duplicates)
                )
                duplicate_ticks = exclude_known_offsets(duplicate_ticks, known_offsets)
            duplicates.append(duplicate_ticks, load_id)
            offsets.commit(
                {
                    partition: max_offset + 1
                    for partition, _, max_offset in offset_ranges
                },
                load_id,
            )

    run.for_each_batch(decoded, process_batch)
    return processed.read(decoded.drop("is_object").schema)


def resume_consumer_group(
    spark: SparkSession,
    topic: Topic,
    commit_log: AppendTable,
    output: str,
    run: StreamRun,
    group: str = DEFAULT_GROUP,
) -> DataFrame:
    """Consume each partition from the group's committed offset, store the messages, and commit the new offsets.

    Non-empty messages are appended to the `messages` table under `output`. Returns one row per partition
    with the cumulative read statistics for this `output` and the group's next offset.
    """
    messages_table = AppendTable(spark, f"{output}/messages")
    progress_table = AppendTable(spark, f"{output}/progress")
    offsets = GroupOffsets(commit_log, group)
    offset = col("msg_offset")
    progress_schema = StructType.fromDDL(_PROGRESS_COLUMNS)

    def process_batch(batch: DataFrame, load_id: str) -> None:
        unread = batch.where(start_offset_filter(offsets.starts())).select(
            "msg_partition", *_MESSAGE_CONTENT_COLUMNS
        )
        with cached(unread.distinct()) as messages:
            messages_table.append(messages.where(payload_bytes() > 0), load_id)
            summary = messages.groupBy("msg_partition").agg(
                F.min(offset).alias("first_offset"),
                count("*").alias("messages_read"),
                count_if(payload_bytes() == 0).alias("empty_messages"),
                (F.max(offset) + 1).alias("next_offset"),
            )
            batch_progress = progress_table.append(summary, load_id)
        offsets.commit(
            dict(batch_progress.select("msg_partition", "next_offset").collect()),
            load_id,
        )

    run.for_each_batch(topic.stream(spark, offsets.starts()), process_batch)
    start_offsets = offsets.starts()
    partitions = topic.partition_numbers(spark)
    default_rows = [
        dict(
            zip(
                progress_schema.names,
                (partition, None, 0, 0, start_offsets.get(partition)),
            )
        )
        for partition in partitions
    ]
    progress = progress_table.read(progress_schema).union(
        spark.createDataFrame(
            pa.Table.from_pylist(default_rows, to_arrow_schema(progress_schema))
        )
    )
    return progress.groupBy("msg_partition").agg(
        F.min("first_offset").alias("first_offset"),
        F.sum("messages_read").alias("messages_read"),
        F.sum("empty_messages").alias("empty_messages"),
        F.max("next_offset").alias("next_offset"),
    )
