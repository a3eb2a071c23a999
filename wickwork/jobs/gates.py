"""Data quality gates for silver: fail the whole table, block individual batches, or quarantine rows."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wickwork.operators.drift import require_bronze_schema
from wickwork.operators.joins import lookup_join
from wickwork.operators.suite import Check, run_checks, summarise
from wickwork.operators.validation import validate_batches, with_failure_reasons
from wickwork.sources.tables import AppendTable, VersionedTable

logger = logging.getLogger(__name__)


class QualityGateError(RuntimeError):
    """Raised when a table fails a check and must not be promoted to the next layer."""


@dataclass(frozen=True)
class GateReport:
    """The outcome of a check suite: one row in `results` per check, and one message per failure."""

    results: DataFrame
    failures: list[str]

    @property
    def passed(self) -> bool:
        return not self.failures

    def summary(self) -> DataFrame:
        """Return one row with the check counts, success rate and overall result."""
        return summarise(self.results)


def evaluate_checks(df: DataFrame, checks: Sequence[Check]) -> GateReport:
    """Run the checks once and log the outcome."""
    results_df = run_checks(df, checks)
    results = results_df.toArrow()
    failures = [
        _describe_failure(result)
        for result in results.to_pylist()
        if not result["success"]
    ]
    for failure in failures:
        logger.warning("Check failed: %s", failure)
    passed = len(checks) - len(failures)
    logger.info(
        "Quality gate: %d of %d checks passed (%.1f%%)",
        passed,
        len(checks),
        100 * passed / len(checks),
    )
    return GateReport(
        df.sparkSession.createDataFrame(results, results_df.schema), failures
    )


def _describe_failure(result: dict) -> str:
    count_suffix = (
        f" ({result['unexpected_count']} rows)" if result["unexpected_count"] else ""
    )
    return f"{result['kind']} on {result['column_name'] or 'the table'}{count_suffix}"


def enforce_checks(df: DataFrame, checks: Sequence[Check]) -> None:
    """Raise `QualityGateError` unless all checks pass."""
    report = evaluate_checks(df, checks)
    if not report.passed:
        raise QualityGateError(f"the quality gate failed: {', '.join(report.failures)}")


def quarantine_rows(
    bronze: DataFrame,
    symbols: DataFrame,
    quarantine: VersionedTable,
    valid_table: VersionedTable,
) -> DataFrame:
    """Write invalid rows to `quarantine` with their failure reasons, and valid rows to `valid_table`.

    Returns the quarantined rows. A missing column or type mismatch fails the job before anything is written.
    """
    require_bronze_schema(bronze)
    validated = with_failure_reasons(bronze, symbols)
    quarantine.replace(validated.filter(col("reasons") != ""))
    valid_table.replace(validated.filter(col("reasons") == "").drop("reasons"))
    return quarantine.read()


def promote_batches(
    bronze: DataFrame, symbols: DataFrame, promoted: AppendTable, audit_log: AppendTable
) -> DataFrame:
    """Validate batches not yet in `audit_log`, append those that pass to `promoted`, and return all validation results.

    Pending work is derived from both tables, so a rerun recovers from a failure between the two writes
    without promoting any batch twice.
    """
    keys = ["ingestion_timestamp"]
    unchecked = (
        lookup_join(bronze, audit_log.read().select(*keys), keys, "left_anti")
        if audit_log.exists()
        else bronze
    )
    results = audit_log.read(
        audit_log.append(validate_batches(unchecked, symbols)).schema
    )

    pending = results.filter("promoted").select(*keys)
    if promoted.exists():
        pending = pending.join(
            promoted.read().select(*keys).distinct(), keys, "left_anti"
        )
    promoted.append(
        lookup_join(bronze, pending, keys, "left_semi").select(*bronze.columns)
    )
    return results
