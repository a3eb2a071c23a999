"""Streaming query execution: checkpoints, triggers, sinks and graceful shutdown."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from threading import Event

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wickwork.session import (
    ROCKSDB_STATE_SETTINGS,
    is_local,
    get_unconfigured_settings,
    session_settings,
)
from wickwork.sources.files import Location
from wickwork.sources.scratch import cached

logger = logging.getLogger(__name__)

# Receives a batch and its load ID, which stays the same when the batch is retried after a failure.
BatchHandler = Callable[[DataFrame, str], None]

TRIGGER_INTERVAL = "10 seconds"

_POLL_SECONDS = 1


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job.

    By default, the job processes all available data and returns. A `continuous` run triggers a batch every
    `interval` until `stop` is set or `stop_file` appears, and then finishes the batch in progress.
    """

    checkpoint: str
    continuous: bool = False
    interval: str = TRIGGER_INTERVAL
    stop: Event = field(default_factory=Event)
    stop_file: str | None = None

    def append(
        self, stream: DataFrame, path: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Append a stream to `path` exactly once using Spark's native sink, and return the data stored there."""
        self._run(
            stream.sparkSession,
            stream.writeStream.format(file_format).option("path", path),
        )
        return stream.sparkSession.read.load(
            path, file_format, None if file_format == "delta" else stream.schema
        )

    def for_each_batch(self, stream: DataFrame, handler: BatchHandler) -> None:
        """Pass each batch to `handler`. An exception in the handler stops the query and is re-raised here.

        Load IDs include the checkpoint's query ID, so batches from a new checkpoint, whose batch IDs restart
        at zero, are not mistaken for retries.
        """
        metadata_file = Location(stream.sparkSession, f"{self.checkpoint}/metadata")
        errors = []

        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            try:
                handler(
                    batch,
                    f"{json.loads(metadata_file.read_text())['id']}-{batch_id:012d}",
                )
            except Exception as error:
                errors.append(error)
                raise

        try:
            self._run(
                stream.sparkSession, stream.writeStream.foreachBatch(handle_batch)
            )
        except StreamingQueryException:
            if errors:
                raise errors[0] from None
            raise

    def for_each_output(self, stream: DataFrame, handler: BatchHandler) -> None:
        """Cache each batch of a stateful stream and pass it to `handler` unless it is empty.

        Every batch is fully evaluated regardless of what `handler` reads, because state only advances on full evaluation.
        """

        def handle_output(batch: DataFrame, load_id: str) -> None:
            with cached(batch):
                if batch.count():
                    handler(batch, load_id)

        self.for_each_batch(stream, handle_output)

    def _should_stop(self, spark: SparkSession) -> bool:
        return self.stop.is_set() or (
            self.stop_file is not None and Location(spark, self.stop_file).exists()
        )

    def _run(self, spark: SparkSession, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.continuous
            else {"availableNow": True}
        )
        with session_settings(spark, _get_stream_settings(spark)):
            query = writer.trigger(**trigger).start(
                outputMode="append", checkpointLocation=self.checkpoint
            )
        try:
            self._await_end(spark, query)
        finally:
            query.stop()

    def _await_end(self, spark: SparkSession, query: StreamingQuery) -> None:
        """Wait until the query terminates, or commits its current batch after a stop request. Raise if it fails."""
        last_logged_id = -1
        while not query.awaitTermination(_POLL_SECONDS) and not self._should_stop(
            spark
        ):
            last_logged_id = _log_batches(query, last_logged_id)
        last_logged_id = _log_batches(query, last_logged_id)
        while (
            query.isActive
            and query.status["isTriggerActive"]
            and _log_batches(query, last_logged_id) == last_logged_id
        ):
            query.awaitTermination(_POLL_SECONDS)
        if error := query.exception():
            raise error


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    # Without this, session windows shuffle all ticks for a symbol to one task before aggregating them.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    if is_local(spark):
        # State partitions are never coalesced, so committing the default 200 state stores would dominate a local run.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    else:
        settings |= ROCKSDB_STATE_SETTINGS
    return get_unconfigured_settings(spark, settings)


def _log_batches(query: StreamingQuery, last_batch_id: int) -> int:
    """Log the batches committed after `last_batch_id`, and return the latest committed batch ID."""
    last_progress = query.lastProgress
    if last_progress is None:
        return last_batch_id
    # Fetching `recentProgress` is slow, and only needed if several batches have completed since the last poll.
    for progress in (
        query.recentProgress
        if last_progress.batchId > last_batch_id + 1
        else [last_progress]
    ):
        if "commitOffsets" not in progress.durationMs:
            last_batch_id = max(last_batch_id, progress.batchId - 1)
        elif progress.batchId > last_batch_id:
            last_batch_id = progress.batchId
            late_count = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            observed_metrics = "".join(
                f"; {name}: {row.asDict()}"
                for name, row in progress.observedMetrics.items()
            )
            logger.info(
                "Batch %d read %d rows and dropped %d as late%s",
                last_batch_id,
                progress.numInputRows,
                late_count,
                observed_metrics,
            )
    return last_batch_id
