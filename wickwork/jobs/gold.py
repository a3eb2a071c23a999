"""The gold layer: daily and minute candle tables."""

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, struct, when
from pyspark.sql.types import StructType

from wickwork.functions.times import utc_date
from wickwork.jobs.history import EventHistory
from wickwork.jobs.progress import BronzeProgress
from wickwork.operators.candles import (
    OHLCV,
    daily_candles,
    merge_candles,
    build_mergeable_candles,
    with_previous_close,
)
from wickwork.operators.joins import lookup_join
from wickwork.operators.ticks import usable_ticks
from wickwork.schemas import BRONZE_POSITION, SYMBOL_DAY, SYMBOL_MINUTE
from wickwork.sources.scratch import materialize
from wickwork.sources.tables import VersionedTable

_MINUTE_KEYS = ("window_start", "symbol", "trade_date")
# Columns and sort order for building daily candles from incremental silver. At the same position, bronze sorts first.
_HISTORY_COLUMNS = (
    "symbol string, trade_date date, price double, volume int, event_time timestamp, "
    "kafka_partition int, kafka_offset long, origin string, ingestion_timestamp timestamp"
)
_HISTORY_ORDER = ("event_time", *BRONZE_POSITION, "origin", "ingestion_timestamp")


def build_daily_candles(
    silver: DataFrame, path: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Write one candle per symbol and trade date from clean ticks, and return the stored table.

    If `dates` is given, only those dates are read and overwritten, and previous closes come from the stored table.
    If a rebuild changes a close, also rebuild the next trade date, which uses it as its previous close.
    """
    table = VersionedTable(silver.sparkSession, path, partition_by="trade_date")
    date_filter = lit(True) if dates is None else col("trade_date").isin(*dates)
    daily = daily_candles(silver.filter(date_filter))
    if dates is not None and table.exists():
        daily = daily.union(table.read().filter(~date_filter).select(*daily.columns))
    table.replace(with_previous_close(daily).filter(date_filter), dates)
    return table.read()


def refresh_daily_candles(silver: EventHistory, path: str) -> DataFrame:
    """Recompute the daily candles affected by new silver ticks, however late they arrive, and return the table.

    Only date partitions with a changed row are overwritten, including changes to just the previous close. Each version
    checkpoints its position in silver, so ticks merged before an interruption are picked up by the next run.
    """
    table = VersionedTable(silver.spark, path, partition_by="trade_date")
    schema = StructType.fromDDL(_HISTORY_COLUMNS)
    checkpoint = json.loads(table.last_load or "{}")
    new_ticks, position = silver.since(checkpoint, schema)
    if not table.exists():
        table.replace(
            with_previous_close(daily_candles(new_ticks, _HISTORY_ORDER)),
            load=json.dumps(position),
        )
    elif position != checkpoint:
        affected_keys = materialize(new_ticks.select(*SYMBOL_DAY).distinct(), "touched")
        ticks = silver.read(schema).filter(
            col("trade_date").isin(_collect_trade_dates(affected_keys))
        )
        recomputed = daily_candles(
            lookup_join(ticks, affected_keys, SYMBOL_DAY, "left_semi"), _HISTORY_ORDER
        )
        unaffected = (
            table.read()
            .join(affected_keys, list(SYMBOL_DAY), "left_anti")
            .select(*recomputed.columns)
        )
        candles = materialize(with_previous_close(recomputed.union(unaffected)), "gold")
        changed_dates = _collect_trade_dates(candles.subtract(table.read()))
        table.replace(
            candles.filter(col("trade_date").isin(changed_dates)),
            changed_dates,
            json.dumps(position),
        )
    return table.read()


def with_change_status(candles: DataFrame, previous: DataFrame) -> DataFrame:
    """Add a `status` column marking each daily candle `inserted`, `updated` or `unchanged` relative to `previous`."""
    before = previous.select(*SYMBOL_DAY, struct(*candles.columns).alias("before"))
    is_unchanged = col("before") == struct(*candles.columns)
    status = (
        when(is_unchanged, "unchanged")
        .when(~is_unchanged, "updated")
        .otherwise("inserted")
    )
    return candles.join(before, list(SYMBOL_DAY), "left").select(
        *candles.columns, status.alias("status")
    )


def _collect_trade_dates(df: DataFrame) -> list[date]:
    return [day for (day,) in df.select("trade_date").distinct().collect()]


def _build_partial_candles(bronze: DataFrame) -> DataFrame:
    """Aggregate ticks into partial minute candles per ingestion date."""
    ticks = usable_ticks(bronze).withColumn(
        "last_load_date", utc_date("ingestion_timestamp")
    )
    return build_mergeable_candles(ticks, [*_MINUTE_KEYS, "last_load_date"]).withColumn(
        "load_count", lit(1)
    )


def _merge_partial_candles(parts: DataFrame) -> DataFrame:
    # An ingestion date loaded over several runs, because it was still in progress, counts as one load.
    is_repeat_load = (count("*") > 1) & (
        F.min("last_load_date") == F.max("last_load_date")
    )
    load_count = (
        (F.sum("load_count") - is_repeat_load.cast("int"))
        .cast("int")
        .alias("load_count")
    )
    return merge_candles(
        parts, _MINUTE_KEYS, load_count, F.max("last_load_date").alias("last_load_date")
    )


def load_minute_candles(bronze: DataFrame, path: str) -> DataFrame:
    """Incrementally load the minute candle table, one ingestion date at a time, and return it.

    Each load upserts candles for new and late-arriving ticks, rewriting only the affected trade dates.
    The table checkpoints its progress, so a rerun loads only newer rows and never applies a row twice.
    If a backfill added rows before the checkpoint, the affected trade dates are rebuilt.
    """
    table = VersionedTable(bronze.sparkSession, path, partition_by="trade_date")
    progress = BronzeProgress.of(table)
    backdated, increments = progress.compare(bronze)
    changes = materialize(
        _build_partial_candles(bronze.filter(progress.is_new())),
        "loads",
        partition_by="last_load_date",
    )
    if backdated:
        loaded = _build_partial_candles(bronze.filter(~progress.is_new()))
        progress = progress.recounted(backdated)
        dates = _collect_trade_dates(
            loaded.filter(col("last_load_date").isin(*backdated))
        )
        table.replace(
            _merge_partial_candles(loaded.filter(col("trade_date").isin(dates))),
            dates,
            progress.as_load(),
        )

    affected_dates = dict(
        changes.groupBy("last_load_date").agg(collect_set("trade_date")).collect()
    )
    for increment in increments:
        progress = progress.after(increment)
        batch = changes.filter(col("last_load_date") == increment.day)
        table.upsert(
            batch,
            _merge_partial_candles,
            progress.as_load(),
            affected_dates.get(increment.day, []),
        )
    candles = table.read() if table.exists() else changes
    return candles.select(*SYMBOL_MINUTE, *OHLCV, "load_count", "last_load_date")
