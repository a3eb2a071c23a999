"""The silver layer: validated ticks, deduplicated by event, with a typed event time and lineage columns."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from wickwork.jobs.gates import enforce_checks
from wickwork.jobs.history import EventHistory
from wickwork.operators.payloads import to_bronze
from wickwork.operators.suite import ROW_COUNT_RANGE, bronze_checks
from wickwork.operators.ticks import clean_ticks, valid_ticks
from wickwork.schemas import LOG_ORDER
from wickwork.sources.scratch import materialize
from wickwork.sources.tables import VersionedTable

logger = logging.getLogger(__name__)

# Columns common to all silver tables, whether written by full rebuild, incremental merge or streaming.
SILVER_COLUMNS = (
    "event_id",
    "symbol",
    "price",
    "volume",
    "event_time",
    "time_estimated",
    "trade_date",
    *LOG_ORDER,
)


@dataclass(frozen=True)
class SilverBuildResult:
    """The stored silver table, with counts of kept, rejected and duplicate rows that sum to the bronze row count."""

    ticks: DataFrame
    kept: int
    rejected: int
    duplicates: int


def build_silver(bronze: DataFrame, symbols: DataFrame, path: str) -> SilverBuildResult:
    """Overwrite the silver table, partitioned by trade date, with the cleaned ticks from bronze.

    The stored table also has a `valid_rows` column with each event's valid row count before deduplication.
    """
    table = VersionedTable(bronze.sparkSession, path, partition_by="trade_date")
    table.replace(clean_ticks(bronze, symbols).select(*SILVER_COLUMNS, "valid_rows"))

    silver = table.read()
    counts = silver.agg(
        count("*").alias("kept"), zeroifnull(F.sum("valid_rows")).alias("valid")
    )
    kept, valid, total = counts.select("*", bronze.agg(count("*")).scalar()).first()
    result = SilverBuildResult(
        silver.select(*SILVER_COLUMNS),
        kept,
        rejected=total - valid,
        duplicates=valid - kept,
    )
    logger.info(
        "Silver has %d ticks; %d rows were rejected and %d repeated",
        kept,
        result.rejected,
        result.duplicates,
    )
    return result


def promote_to_silver(
    bronze: DataFrame,
    symbols: DataFrame,
    path: str,
    row_count_range: tuple[int, int] = ROW_COUNT_RANGE,
) -> SilverBuildResult:
    """Build silver only if bronze passes every check, and raise `QualityGateError` otherwise."""
    enforce_checks(bronze, bronze_checks(symbols, row_count_range))
    return build_silver(bronze, symbols, path)


def _to_history_rows(ticks: DataFrame, origin: str) -> DataFrame:
    return ticks.select(*SILVER_COLUMNS, lit(origin).alias("origin"))


def initialize_history(
    bronze: DataFrame, symbols: DataFrame, silver: EventHistory
) -> None:
    """Run the initial load of an incremental silver table from bronze, unless it has already completed."""
    silver.insert(
        _to_history_rows(valid_ticks(bronze, symbols), "bronze"),
        LOG_ORDER,
        load="initial",
    )


def merge_messages(
    messages: DataFrame, symbols: DataFrame, silver: EventHistory
) -> DataFrame:
    """Insert the first valid message of each event not yet in silver, and return the table.

    The merge is insert-only and idempotent: existing rows never change, and repeated messages are ignored.
    """
    ticks = valid_ticks(
        to_bronze(messages, keep_record_time=True), symbols, "kafka_timestamp"
    )
    incoming = materialize(_to_history_rows(ticks, "topic"), "arrivals")
    silver.insert(incoming, LOG_ORDER)
    return silver.read(incoming.schema)
