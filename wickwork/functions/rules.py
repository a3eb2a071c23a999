"""Validation rules that a tick must pass to be promoted from bronze."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, when

# Inclusive bounds for a valid trade.
PRICE_RANGE = (1.0, 10_000.0)
VOLUME_RANGE = (0, 1_000_000)

REQUIRED_VALUES = ("symbol", "price", "volume", "event_id")


def in_range(column: str, bounds: tuple[float, float]) -> Column:
    """Check whether a value is within the inclusive bounds. Return false for NaN and null for null."""
    return col(column).between(*bounds)


def out_of_range(column: str, bounds: tuple[float, float]) -> Column:
    """Check whether a value is NaN or outside the inclusive bounds. Nulls are handled by the not-null rules."""
    return col(column).isNotNull() & ~in_range(column, bounds)


def value_violations() -> dict[str, Column]:
    """Map rule names to violation conditions for the rules that don't need the symbol allowlist."""
    return {
        **{f"{column}_null": col(column).isNull() for column in REQUIRED_VALUES},
        "price_range": out_of_range("price", PRICE_RANGE),
        "volume_range": out_of_range("volume", VOLUME_RANGE),
    }


def violations() -> dict[str, Column]:
    """Map all rule names to violation conditions. Rows must have a `listed` column."""
    return {
        **value_violations(),
        "symbol_unlisted": col("symbol").isNotNull() & ~col("listed"),
    }


def matched_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the matching conditions, in order, or an empty string if none match."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
