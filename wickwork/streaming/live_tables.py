"""Tables maintained by streaming upserts, which accept arbitrarily late ticks.

The table itself is the state: each batch is aggregated to one row per key and merged into the affected
partitions. No streaming state accumulates in memory, and replayed batches are detected and skipped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from wickwork.functions.rules import VOLUME_RANGE, in_range
from wickwork.functions.times import utc_date
from wickwork.operators.candles import OHLCV, merge_candles, build_mergeable_candles
from wickwork.operators.ticks import (
    is_priced,
    message_ticks,
    with_calendar,
    with_event_time,
)
from wickwork.operators.validation import RULE_METRICS, minute_quality_metrics
from wickwork.schemas import BRONZE_SCHEMA, MESSAGE_TIME_ORDER, SYMBOL_DAY
from wickwork.sources.files import create_empty_df
from wickwork.sources.tables import VersionedTable
from wickwork.sources.topics import Topic
from wickwork.streaming.ingest import follow_bronze
from wickwork.streaming.runner import StreamRun

Transform = Callable[[DataFrame], DataFrame]


def _upsert_stream(
    table: VersionedTable,
    stream: DataFrame,
    run: StreamRun,
    aggregate: Transform,
    merge: Transform,
) -> DataFrame:
    """Aggregate each batch, upsert the result into the table, and return the table."""
    run.for_each_batch(
        stream, lambda batch, load_id: table.upsert(aggregate(batch), merge, load_id)
    )
    return (
        table.read()
        if table.exists()
        else aggregate(create_empty_df(table.spark, stream.schema))
    )


def _latest_per_symbol(ticks: DataFrame) -> DataFrame:
    latest = ticks.groupBy("symbol").agg(
        F.max(struct(*MESSAGE_TIME_ORDER, "price")).alias("tick")
    )
    return latest.select(
        "symbol", *[f"tick.{name}" for name in ("price", *MESSAGE_TIME_ORDER)]
    )


def run_latest_prices(
    spark: SparkSession, topic: Topic, output: str, run: StreamRun
) -> DataFrame:
    """Maintain each symbol's latest price by event time. Late or duplicate ticks never overwrite a newer price."""
    ticks = message_ticks(topic.stream(spark), is_priced()).select(
        "symbol", "price", *MESSAGE_TIME_ORDER
    )
    return _upsert_stream(
        VersionedTable(spark, output),
        ticks,
        run,
        _latest_per_symbol,
        _latest_per_symbol,
    )


def run_quality_metrics(
    spark: SparkSession, topic: Topic, listed: DataFrame, output: str, run: StreamRun
) -> DataFrame:
    """Maintain rule violation counts per minute of record time, without waiting for the batch quality gate."""

    def compute_metrics(messages: DataFrame) -> DataFrame:
        return minute_quality_metrics(messages, listed).withColumn(
            "record_date", utc_date("minute_start")
        )

    def merge_metrics(partial_metrics: DataFrame) -> DataFrame:
        count_columns = ("message_count", *RULE_METRICS.values())
        return partial_metrics.groupBy("minute_start", "record_date").agg(
            *[F.sum(name).alias(name) for name in count_columns]
        )

    table = VersionedTable(spark, output, partition_by="record_date")
    return _upsert_stream(
        table, topic.stream(spark), run, compute_metrics, merge_metrics
    ).drop("record_date")


def run_daily_candles(
    spark: SparkSession, bronze_path: str, output: str, run: StreamRun
) -> DataFrame:
    """Incrementally update each symbol's daily candles from bronze, including the day still in progress."""
    table = VersionedTable(spark, output, partition_by="trade_date")

    def build_daily_candles(bronze: DataFrame) -> DataFrame:
        valid_ticks = bronze.filter(is_priced() & in_range("volume", VOLUME_RANGE))
        return build_mergeable_candles(
            with_calendar(with_event_time(valid_ticks)), SYMBOL_DAY
        )

    def upsert_batch(bronze: DataFrame, load_id: str) -> None:
        table.upsert(
            build_daily_candles(bronze),
            lambda partial_candles: merge_candles(partial_candles, SYMBOL_DAY),
            load_id,
        )

    follow_bronze(spark, bronze_path, run, upsert_batch, table.last_load)
    candles = (
        table.read()
        if table.exists()
        else build_daily_candles(create_empty_df(spark, BRONZE_SCHEMA))
    )
    return candles.select(
        *SYMBOL_DAY, *OHLCV, col("last_tick.event_time").alias("last_tick_time")
    )
