"""Helpers for comparing Spark results with DuckDB results or explicit expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wickwork.plans import Query
from wickwork.plans.plain_sql import get_duckdb_sql, with_tick_ctes

# Unrounded floats vary slightly with summation order, so they need a tolerance. Other columns must match exactly.
UNROUNDED_COLUMNS = {
    "alpha",
    "avg_ms",
    "avg_spread_pct",
    "beta",
    "clean_avg",
    "correlation",
    "distance",
    "ema_12",
    "ema_26",
    "index_level",
    "kept_avg_price",
    "load_ratio",
    "lower_band",
    "max_abs_return",
    "moving_avg",
    "r_squared",
    "raw_avg_price",
    "twap",
    "upper_band",
    "volatility",
    "vwap",
    "window_avg",
}


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps as naive UTC datetimes."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        _to_tuples(selected_df.toArrow()),
        key=lambda row: [_sort_key(value) for value in row],
    )


def collect_values(df: DataFrame, column: str) -> list:
    """Collect one column's values in sorted order."""
    return [value for value, in collect_rows(df, column)]


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)


def _run(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB statement against the tables in `data_dir` and the shared tick CTEs, and return its rows."""
    return _to_tuples(_run(with_tick_ctes(statement), data_dir))


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    approx_mask = [name in UNROUNDED_COLUMNS for name in df.columns]

    def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
        return sorted(
            rows,
            key=lambda row: [
                _sort_key(value)
                for value, is_approx in zip(row, approx_mask)
                if not is_approx
            ],
        )

    def values_match(
        actual_value: object, expected_value: object, is_approx: bool
    ) -> bool:
        if is_approx and actual_value is not None and expected_value is not None:
            return math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-11
            )
        return _sort_key(actual_value) == _sort_key(expected_value)

    actual_rows = sort_rows(_to_tuples(df.toArrow()))
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row, approx_mask)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, query: Query, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the query's DuckDB reference SQL."""
    expected = _run(get_duckdb_sql(query), data_dir)
    assert df.columns == expected.column_names
    assert_rows_equal(df, _to_tuples(expected))
