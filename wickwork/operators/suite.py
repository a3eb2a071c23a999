"""A declarative data quality suite and the twenty checks that validate the bronze table.

Schema checks read only metadata. All value checks share one scan that shuffles a single row per task,
and each uniqueness check adds one shuffle of its column.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

from wickwork.functions.rules import (
    PRICE_RANGE,
    REQUIRED_VALUES,
    VOLUME_RANGE,
    out_of_range,
)
from wickwork.operators.joins import lookup_join

# Required bronze columns, in reporting order.
REQUIRED_COLUMNS = (
    *REQUIRED_VALUES,
    "source_timestamp",
    "ingestion_timestamp",
    "kafka_partition",
    "kafka_offset",
)
ROW_COUNT_RANGE = (1, 10_000_000)


@dataclass(frozen=True)
class Check:
    """Base class for table-level and column-level data quality checks."""

    kind: ClassVar[str]
    column: str | None

    def fits(self, data_type: DataType | None) -> bool:
        """Return whether the column's declared type (None if the column is missing) is compatible with the check."""
        return data_type is not None

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add any helper columns required by `unexpected`."""
        return df

    def unexpected(self, df: DataFrame) -> Column:
        """Return an aggregate expression counting the failing rows, or null if the check is not row-level."""
        return lit(None)

    def holds(self, unexpected_count: Column, row_count: Column) -> Column:
        """Return whether the check passes, given the unexpected and total row counts."""
        return zeroifnull(unexpected_count) == 0


class ColumnExists(Check):
    """Check that the column exists."""

    kind = "exists"


class NotNull(Check):
    """Check that the column has no nulls. NaN and empty strings count as non-null."""

    kind = "not_null"

    def unexpected(self, df: DataFrame) -> Column:
        return count_if(col(self.column).isNull())


@dataclass(frozen=True)
class OfType(Check):
    """Check that the column's declared type is one of `types`."""

    kind = "type"
    types: tuple[type[DataType], ...]

    def fits(self, data_type: DataType | None) -> bool:
        return isinstance(data_type, self.types)


@dataclass(frozen=True)
class Between(Check):
    """Check that values are within inclusive bounds. NaN fails, nulls are ignored and strings are not cast."""

    kind = "between"
    bounds: tuple[float, float]

    def fits(self, data_type: DataType | None) -> bool:
        return isinstance(data_type, NumericType)

    def unexpected(self, df: DataFrame) -> Column:
        return count_if(out_of_range(self.column, self.bounds))


@dataclass(frozen=True)
class InSet(Check):
    """Check that non-null values appear in the same-named column of `allowed`, which must have no duplicates."""

    kind = "in_set"
    allowed: DataFrame

    def fits(self, data_type: DataType | None) -> bool:
        return data_type == self.allowed.schema[self.column].dataType

    def prepare(self, df: DataFrame) -> DataFrame:
        flags = self.allowed.select(
            self.column, lit(True).alias(f"_{self.column}_allowed")
        )
        return lookup_join(df, flags, [self.column], "left")

    def unexpected(self, df: DataFrame) -> Column:
        return count(self.column) - count(f"_{self.column}_allowed")


class Unique(Check):
    """Check that values are unique. Every occurrence of a duplicated value fails. Nulls are ignored."""

    kind = "unique"

    def unexpected(self, df: DataFrame) -> Column:
        duplicates = (
            df.dropna(subset=self.column)
            .groupBy(self.column)
            .count()
            .filter(col("count") > 1)
        )
        return duplicates.agg(zeroifnull(F.sum("count"))).scalar()


@dataclass(frozen=True)
class RowCount(Check):
    """Check that the table's row count is within inclusive bounds."""

    kind = "row_count"
    bounds: tuple[int, int]

    def fits(self, data_type: DataType | None) -> bool:
        return True

    def holds(self, unexpected_count: Column, row_count: Column) -> Column:
        return row_count.between(*self.bounds)


def value_checks(listed_symbols: DataFrame) -> list[Check]:
    """Return the tick value checks, which bronze should pass and silver must pass."""
    return [
        *[NotNull(column) for column in REQUIRED_VALUES],
        OfType("symbol", (StringType,)),
        OfType("price", (FloatType, DoubleType)),
        OfType("volume", (IntegralType,)),
        Between("price", PRICE_RANGE),
        Between("volume", VOLUME_RANGE),
        InSet("symbol", listed_symbols),
        Unique("event_id"),
    ]


def bronze_checks(
    listed_symbols: DataFrame, row_count_range: tuple[int, int] = ROW_COUNT_RANGE
) -> list[Check]:
    """Return the twenty bronze table checks. Set `row_count_range` to match the expected table size."""
    return [
        *[ColumnExists(column) for column in REQUIRED_COLUMNS],
        *value_checks(listed_symbols),
        RowCount(None, row_count_range),
    ]


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one result row per check. A missing column or incompatible type fails the check without raising."""
    column_types = {field.name: field.dataType for field in df.schema}
    runnable_flags = [check.fits(column_types.get(check.column)) for check in checks]

    prepared, counts = df, []
    for check, is_runnable in zip(checks, runnable_flags):
        prepared = check.prepare(prepared) if is_runnable else prepared
        counts.append((check.unexpected(df) if is_runnable else lit(None)).cast("long"))
    totals = prepared.agg(
        count("*").alias("element_count"), array(*counts).alias("counts")
    )

    results = [
        struct(
            lit(index + 1).alias("check_no"),
            lit(check.kind).alias("kind"),
            lit(check.column).cast("string").alias("column_name"),
            (
                check.holds(col("counts")[index], col("element_count")) & is_runnable
            ).alias("success"),
            col("counts")[index].alias("unexpected_count"),
        )
        for index, (check, is_runnable) in enumerate(zip(checks, runnable_flags))
    ]
    return totals.select(inline(array(*results)), "element_count")


def summarise(results: DataFrame) -> DataFrame:
    """Aggregate `run_checks` results into one row: counts, success rate, overall status and failed check kinds."""
    failed = ~col("success")
    failures = sort_array(collect_list(when(failed, struct("check_no", "kind"))))
    return results.agg(
        count("*").cast("int").alias("total_checks"),
        count_if("success").cast("int").alias("passed"),
        count_if(failed).cast("int").alias("failed"),
        F.round(try_divide(count_if("success") * 100, count("*")), 1).alias(
            "success_rate"
        ),
        (count_if(failed) == 0).alias("overall_pass"),
        array_join(failures["kind"], ",").alias("failed_checks"),
    )
