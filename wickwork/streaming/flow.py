"""End-to-end incremental pipeline from the tick topic to daily candles, processing only new messages."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wickwork.jobs.gates import enforce_checks
from wickwork.jobs.history import EventHistory
from wickwork.jobs.silver import SILVER_COLUMNS
from wickwork.operators import candles
from wickwork.operators.payloads import to_bronze
from wickwork.operators.suite import value_checks
from wickwork.operators.ticks import valid_ticks
from wickwork.operators.validation import with_failure_reasons
from wickwork.schemas import LOG_ORDER, SYMBOL_DAY
from wickwork.sources.files import create_empty_df
from wickwork.sources.tables import AppendTable, BronzeTable, VersionedTable
from wickwork.sources.topics import Topic
from wickwork.streaming.runner import StreamRun

logger = logging.getLogger(__name__)


def run_medallion_pipeline(
    spark: SparkSession, topic: Topic, listed: DataFrame, output: str, run: StreamRun
) -> DataFrame:
    """Process each batch into the `bronze`, `quarantine`, `silver` and `gold` tables under `output`, and return gold.

    Every stage writes idempotently under the batch's load ID, so a rerun after an interruption at any stage
    produces the same tables. If the new silver ticks fail a quality check, gold is left unchanged and
    `QualityGateError` is raised.
    """
    bronze = BronzeTable(spark, f"{output}/bronze")
    quarantine = AppendTable(spark, f"{output}/quarantine")
    silver = EventHistory(spark, f"{output}/silver")
    gold = VersionedTable(spark, f"{output}/gold", partition_by="trade_date")

    def get_valid_ticks(df: DataFrame) -> DataFrame:
        return valid_ticks(df, listed, fallback="kafka_timestamp").select(
            *SILVER_COLUMNS
        )

    def process_batch(batch: DataFrame, load_id: str) -> None:
        bronze_rows = bronze.append(batch, load_id)
        rejected = quarantine.append(
            with_failure_reasons(bronze_rows, listed).filter(col("reasons") != ""),
            load_id,
        )
        new_ticks = silver.insert(get_valid_ticks(bronze_rows), LOG_ORDER, load_id)
        _log_row_counts(bronze_rows, rejected, new_ticks)
        enforce_checks(new_ticks, value_checks(listed))
        gold.upsert(_build_daily_candles(new_ticks), _merge_daily_candles, load_id)

    bronze_stream = to_bronze(topic.stream(spark), keep_record_time=True)
    run.for_each_batch(bronze_stream, process_batch)
    daily = (
        gold.read()
        if gold.exists()
        else _build_daily_candles(
            get_valid_ticks(create_empty_df(spark, bronze_stream.schema))
        )
    )
    return daily.select(*SYMBOL_DAY, *candles.OHLCV, "avg_price")


def _build_daily_candles(ticks: DataFrame) -> DataFrame:
    daily = candles.build_mergeable_candles(ticks, SYMBOL_DAY, *candles.price_totals())
    return daily.select("*", candles.avg_price_from_totals())


def _merge_daily_candles(parts: DataFrame) -> DataFrame:
    daily = candles.merge_candles(parts, SYMBOL_DAY, *candles.merged_price_totals())
    return daily.select("*", candles.avg_price_from_totals())


def _log_row_counts(
    bronze_rows: DataFrame, rejected: DataFrame, new_ticks: DataFrame
) -> None:
    if logger.isEnabledFor(logging.INFO):
        total_count = bronze_rows.count()
        rejected_count = rejected.count()
        new_count = new_ticks.count()
        logger.info(
            "%d bronze rows: %d quarantined, %d repeated, %d new",
            total_count,
            rejected_count,
            total_count - rejected_count - new_count,
            new_count,
        )
