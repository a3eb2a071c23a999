"""Tests for the data quality suite and the three quality gates."""

import math

import pytest
from pyspark.sql.functions import lit

from tests.builders import at, make_bronze_df, make_bronze_row, make_df, symbols, tick
from tests.comparison import assert_rows_equal, collect_rows, collect_values
from wickwork.jobs.gates import (
    QualityGateError,
    evaluate_checks,
    promote_batches,
    quarantine_rows,
)
from wickwork.jobs.silver import promote_to_silver
from wickwork.operators.suite import bronze_checks, run_checks
from wickwork.sources.dataset import Dataset
from wickwork.sources.tables import AppendTable, VersionedTable

BOUNDARY_TICKS = (tick(0, 1.0, volume=0), tick(1, 10_000.0, volume=1_000_000))


@pytest.fixture
def listed(spark):
    return symbols(spark, "AAA")


def failures(bronze_df, listed) -> list[tuple]:
    failed_df = run_checks(bronze_df, bronze_checks(listed)).filter("NOT success")
    return [
        row[1:]
        for row in collect_rows(
            failed_df, "check_no", "kind", "column_name", "unexpected_count"
        )
    ]


def test_valid_table_passes_all_twenty_checks(spark, listed):
    report = evaluate_checks(
        make_bronze_df(spark, *BOUNDARY_TICKS), bronze_checks(listed)
    )
    assert report.passed and collect_rows(report.summary()) == [
        (20, 20, 0, 100.0, True, "")
    ]


def test_nulls_fail_only_not_null_checks(spark, listed):
    null_tick = tick(2, None, symbol=None, volume=None, event_id=None, timestamp=None)
    expected = [
        ("not_null", column, 2) for column in ("symbol", "price", "volume", "event_id")
    ]
    assert (
        failures(make_bronze_df(spark, *BOUNDARY_TICKS, null_tick, null_tick), listed)
        == expected
    )


def test_value_checks_count_invalid_rows(spark, listed):
    bad_price_ticks = [tick(2, 0.99), tick(3, 10_000.01), tick(4, math.nan)]
    other_bad_ticks = [
        tick(5, volume=-1),
        tick(6, volume=1_000_001),
        tick(7, symbol="aaa"),
        tick(0),
        tick(0),
    ]
    assert failures(
        make_bronze_df(spark, *BOUNDARY_TICKS, *bad_price_ticks, *other_bad_ticks),
        listed,
    ) == [
        ("between", "price", 3),
        ("between", "volume", 2),
        ("in_set", "symbol", 1),
        ("unique", "event_id", 3),
    ]


def test_schema_drift_fails_checks_without_raising(spark, listed):
    drifted_df = (
        make_bronze_df(spark, *BOUNDARY_TICKS)
        .drop("symbol", "event_id")
        .withColumn("price", lit("1.5"))
    )
    assert [row[:2] for row in failures(drifted_df, listed)] == [
        ("exists", "symbol"),
        ("exists", "event_id"),
        ("not_null", "symbol"),
        ("not_null", "event_id"),
        ("type", "symbol"),
        ("type", "price"),
        ("between", "price"),
        ("in_set", "symbol"),
        ("unique", "event_id"),
    ]


def test_empty_table_fails_row_count_check(spark, listed):
    assert failures(make_bronze_df(spark), listed) == [("row_count", None, None)]


def test_single_invalid_row_blocks_promotion(spark, listed, tmp_path):
    with pytest.raises(QualityGateError, match="between"):
        promote_to_silver(
            make_bronze_df(spark, *BOUNDARY_TICKS, tick(2, 0.5)),
            listed,
            f"{tmp_path}/silver",
        )
    assert not (tmp_path / "silver").exists()


def test_union_of_quarantined_and_valid_rows_equals_input(spark, awkward_dir, tmp_path):
    dataset = Dataset(spark, awkward_dir)
    valid_table = VersionedTable(spark, f"{tmp_path}/passing")
    quarantined_df = quarantine_rows(
        dataset.bronze,
        dataset.listed,
        VersionedTable(spark, f"{tmp_path}/failing"),
        valid_table,
    )
    assert_rows_equal(
        quarantined_df.drop("reasons").union(valid_table.read()),
        collect_rows(dataset.bronze),
    )


def test_quarantine_raises_on_schema_mismatch_before_writing(spark, listed, tmp_path):
    drifted_df = make_bronze_df(spark, tick(0)).withColumn("volume", lit(1.5))
    quarantine_table = VersionedTable(spark, f"{tmp_path}/failing")
    valid_table = VersionedTable(spark, f"{tmp_path}/passing")
    with pytest.raises(ValueError, match="volume"):
        quarantine_rows(drifted_df, listed, quarantine_table, valid_table)
    assert list(tmp_path.iterdir()) == []


def test_valid_batches_are_promoted_exactly_once_after_crash(
    spark, listed, tmp_path, crash
):
    batches = {
        10: [tick(0), tick(1)],
        20: [tick(2), tick(3, 0.5)],
        30: [tick(4), tick(4)],
        40: [tick(0)],
    }
    rows = [
        make_bronze_row(*entry, ingested=time)
        for time, batch in batches.items()
        for entry in enumerate(batch, time)
    ]
    promoted_table = AppendTable(spark, f"{tmp_path}/promoted")
    audit_table = AppendTable(spark, f"{tmp_path}/verdicts")

    with crash(before="/promoted/load="):
        promote_batches(make_df(spark, rows[:4]), listed, promoted_table, audit_table)
    for _ in range(2):
        audit_df = promote_batches(
            make_df(spark, rows), listed, promoted_table, audit_table
        )

    assert collect_values(promoted_table.read(), "kafka_offset") == [10, 11, 40]
    assert collect_rows(audit_df) == [
        (at(10), 2, "", True),
        (at(20), 2, "price_range", False),
        (at(30), 2, "event_id_repeated", False),
        (at(40), 1, "", True),
    ]
