"""Data quality checks, profiling and quality gates."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.jobs import gates
from wickwork.operators import incidents, profiling, validation
from wickwork.operators.census import profile_fields
from wickwork.operators.suite import bronze_checks, run_checks
from wickwork.sources.dataset import Dataset
from wickwork.sources.scratch import create_scratch_dir
from wickwork.sources.tables import AppendTable, VersionedTable


def bronze_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the 20 bronze checks in one row indicating whether the data can be promoted to silver."""
    dataset = Dataset(spark, data_dir)
    return gates.evaluate_checks(
        dataset.table("bronze_ticks"), bronze_checks(dataset.listed)
    ).summary()


def quality_check_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the result and failing row count for each of the 20 bronze checks."""
    dataset = Dataset(spark, data_dir)
    return run_checks(dataset.table("bronze_ticks"), bronze_checks(dataset.listed))


def drifted_schema_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze checks on the backfill with schema drift, where missing columns and changed types fail."""
    dataset = Dataset(spark, data_dir)
    return run_checks(dataset.table("drifted_ticks"), bronze_checks(dataset.listed))


def gated_batch_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote valid ingestion batches, block failing batches in full, and return the result for each batch."""
    dataset = Dataset(spark, data_dir)
    output_dir = create_scratch_dir(spark, "promotion")
    promoted = AppendTable(spark, f"{output_dir}/promoted")
    results = AppendTable(spark, f"{output_dir}/verdicts")
    return gates.promote_batches(dataset.bronze, dataset.listed, promoted, results)


def quarantine_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bronze into valid and quarantined rows, and return the quarantined rows with their failure reasons."""
    dataset = Dataset(spark, data_dir)
    output_dir = create_scratch_dir(spark, "quarantine")
    quarantine = VersionedTable(spark, f"{output_dir}/quarantine")
    valid = VersionedTable(spark, f"{output_dir}/passing")
    return gates.quarantine_rows(
        dataset.table("bronze_ticks"), dataset.listed, quarantine, valid
    )


def tick_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that violate each of the eight rules in the publisher's data contract."""
    dataset = Dataset(spark, data_dir)
    return validation.check_publisher_contract(dataset.messages, dataset.listed)


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in payloads, including when each was first seen."""
    return profile_fields(Dataset(spark, data_dir).messages)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and min/max for each bronze column, as a basis for quality rules."""
    return profiling.profile_columns(Dataset(spark, data_dir).table("bronze_ticks"))


def quality_trend_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each partition's hourly error rate with the previous day to locate feed incidents."""
    dataset = Dataset(spark, data_dir)
    return validation.hourly_error_rates(dataset.bronze, dataset.listed)


def feed_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the minute ranges in which invalid rows spiked, each with its most common failure reason."""
    dataset = Dataset(spark, data_dir)
    return incidents.detect_feed_incidents(dataset.bronze, dataset.listed)


def unlisted_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the symbols that fail the quality gate, classified as correctable misspellings or unknown symbols."""
    dataset = Dataset(spark, data_dir)
    return incidents.find_unlisted_symbols(dataset.bronze, dataset.listed)


def stratified_tick_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 bronze rows per symbol."""
    return profiling.stratified_sample(Dataset(spark, data_dir).bronze)
