"""Prevent future-dated ticks from advancing the watermark, which would make all other ticks late."""

import json
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when

from wickwork.functions.prices import ALERT_THRESHOLD_PCT
from wickwork.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    window_index,
    add_seconds,
)
from wickwork.operators.candles import (
    OHLCV,
    merge_candles,
    build_mergeable_candles,
    with_alert,
)
from wickwork.operators.lateness import WATERMARK_SECONDS
from wickwork.operators.ticks import is_usable, message_ticks
from wickwork.schemas import MESSAGE_POSITION, MESSAGE_SCHEMA, SYMBOL_MINUTE
from wickwork.sources.files import create_empty_df
from wickwork.sources.scratch import cached, materialize
from wickwork.sources.tables import AppendTable, VersionedTable
from wickwork.sources.topics import Topic
from wickwork.streaming.runner import StreamRun

# How far a tick's event time may exceed its message timestamp before the tick is considered future-dated.
MAX_CLOCK_SKEW_SECONDS = 10


def is_future(lead_seconds: int = MAX_CLOCK_SKEW_SECONDS) -> Column:
    return col("event_time") > add_seconds("msg_timestamp", lead_seconds)


class GuardedAlerts:
    """Build one-minute candles with alerts, accounting for every tick in one of three tables under `output`.

    `future` receives future-dated ticks, `late` receives ticks whose window was closed by an earlier batch, and
    `candles` receives each window once accepted ticks are `delay_seconds` past its end. Spark's built-in watermark
    silently drops late rows, so window state is kept in the `open` table instead, whose version metadata records
    the first open window. A batch retried after an interruption completes its remaining steps.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        delay_seconds: int = WATERMARK_SECONDS,
        lead_seconds: int = MAX_CLOCK_SKEW_SECONDS,
        threshold_pct: float = ALERT_THRESHOLD_PCT,
    ):
        self._spark = spark
        self._delay_seconds = delay_seconds
        self._threshold_pct = threshold_pct
        self._is_future = is_future(lead_seconds)
        self._tables = {
            name: AppendTable(spark, f"{output}/{name}")
            for name in ("future", "late", "candles")
        }
        self._open = VersionedTable(spark, f"{output}/open")

    def run(self, topic: Topic, run: StreamRun) -> DataFrame:
        """Consume the topic as a stream and return all candles written so far."""

        def process_batch(ticks: DataFrame, load_id: str) -> None:
            with cached(ticks):
                self._take(ticks, load_id)

        run.for_each_batch(_ticks(topic.stream(self._spark)), process_batch)
        return self._candles()

    def replay(self, messages: DataFrame) -> DataFrame:
        """Replay stored messages in hourly batches by record time, oldest first, and return all candles."""
        hourly = _ticks(messages).withColumn(
            "hour", window_index("msg_timestamp", HOUR)
        )
        hourly = materialize(hourly, "hours", partition_by="hour")
        last_load_id = self._state()[0]
        for (hour,) in sorted(hourly.select("hour").distinct().collect()):
            if last_load_id is None or hour >= int(last_load_id):
                self._take(hourly.filter(col("hour") == hour).drop("hour"), str(hour))
        return self._candles()

    def _state(self) -> tuple[str | None, int]:
        """Return the latest load ID and the index of the first open one-minute window."""
        return (
            json.loads(self._open.last_load)
            if self._open.exists()
            else (None, -(2**62))
        )

    def _is_closed(self) -> Column:
        return window_index("window_start", MINUTE) < self._state()[1]

    def _take(self, ticks: DataFrame, load_id: str) -> None:
        if load_id != self._state()[0]:
            self._advance(ticks, load_id)
        self._tables["candles"].append(
            self._finished(self._open.read().filter(self._is_closed())), load_id
        )

    def _advance(self, ticks: DataFrame, load_id: str) -> None:
        is_closed = self._is_closed()
        first_open_window = self._state()[1]
        status = (
            when(self._is_future, "future")
            .when(is_closed, "late")
            .otherwise("accepted")
        )
        max_micros_by_status = dict(
            ticks.groupBy(status).agg(F.max(unix_micros("event_time"))).collect()
        )
        for side_output in max_micros_by_status.keys() & {"future", "late"}:
            self._tables[side_output].append(
                ticks.filter(status == side_output), load_id
            )
        if "accepted" in max_micros_by_status:
            first_open_window = max(
                first_open_window,
                (
                    max_micros_by_status["accepted"] // MICROS_PER_SECOND
                    - self._delay_seconds
                )
                // MINUTE,
            )
        candles = _build_open_candles(ticks.filter(status == "accepted"))
        if self._open.exists():
            candles = merge_candles(
                self._open.read().filter(~is_closed).unionByName(candles), SYMBOL_MINUTE
            )
        self._open.replace(candles, load=json.dumps([load_id, first_open_window]))

    def _finished(self, candles: DataFrame) -> DataFrame:
        return with_alert(candles.select(*SYMBOL_MINUTE, *OHLCV), self._threshold_pct)

    def _candles(self) -> DataFrame:
        table = self._tables["candles"]
        if table.exists():
            return table.read()
        return self._finished(
            _build_open_candles(_ticks(create_empty_df(self._spark, MESSAGE_SCHEMA)))
        )


def _ticks(messages: DataFrame) -> DataFrame:
    window_start = floor_time("event_time", MINUTE).alias("window_start")
    ticks = message_ticks(messages, is_usable())
    return ticks.select(
        *MESSAGE_POSITION,
        "msg_timestamp",
        "event_time",
        window_start,
        "symbol",
        "price",
        "volume",
    )


def _build_open_candles(ticks: DataFrame) -> DataFrame:
    return build_mergeable_candles(ticks, SYMBOL_MINUTE, order=MESSAGE_POSITION)


@dataclass(frozen=True)
class _FilteredTopic:
    """A topic wrapper that streams only the messages whose tick satisfies `condition`."""

    topic: Topic
    condition: Column

    def stream(
        self, spark: SparkSession, start_offsets: Mapping[int, int] | None = None
    ) -> DataFrame:
        ticks = message_ticks(self.topic.stream(spark, start_offsets), lit(True))
        return ticks.filter(self.condition).select(*MESSAGE_SCHEMA.names)


@contextmanager
def diverting_future_ticks(
    spark: SparkSession,
    topic: Topic,
    run: StreamRun,
    path: str | None,
    lead_seconds: int = MAX_CLOCK_SKEW_SECONDS,
) -> Iterator[Topic]:
    """Yield the topic with future-dated messages filtered out, for use in any watermarked job.

    While the context is active, a second stream appends those messages unchanged to the table at `path`.
    If either stream fails, both stop. If `path` is None, the topic is yielded unfiltered.
    """
    if path is None:
        yield topic
        return

    def write_future_messages(session: SparkSession) -> None:
        with _stop_on_failure(run):
            future_messages = _FilteredTopic(topic, is_future(lead_seconds)).stream(
                session
            )
            replace(run, checkpoint=f"{run.checkpoint}/future").for_each_batch(
                future_messages, AppendTable(session, path).append
            )

    with ThreadPoolExecutor(1) as pool, _stop_on_failure(run):
        writer_task = pool.submit(write_future_messages, spark.newSession())
        yield _FilteredTopic(topic, ~is_future(lead_seconds))
    writer_task.result()


@contextmanager
def _stop_on_failure(run: StreamRun) -> Iterator[None]:
    try:
        yield
    except BaseException:
        run.stop.set()
        raise
