"""Order-dependent operations on groups that may be too large for one task.

A window partitioned by symbol or topic partition sends all of a group's rows to a single task. These helpers
produce the same results by splitting each group into ranges and passing only aggregates between them.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    min_by,
    rand,
    row_number,
    shiftleft,
    size,
    sort_array,
    struct,
    when,
)

from wickwork.session import shuffle_partitions

# Average slice size until there are BOUNDARIES_PER_TASK slices per shuffle task; beyond that, slices grow.
# Slice sizes are random, so having many per task balances the load.
ROWS_PER_SLICE = 2_000
BOUNDARIES_PER_TASK = 64
MAX_BOUNDARIES = 250_000
_SEED = 7
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key in the given order, plus any `aggregates` over all rows for that key.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    agg_cols = [agg.alias(name) for name, agg in aggregates.items()]
    first_rows = rows.groupBy(*keys).agg(
        F.min(struct(*order, *other_cols)).alias("first"), *agg_cols
    )
    return first_rows.select(
        *[name if name in keys else f"first.{name}" for name in rows.columns],
        *aggregates,
    )


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: str, block: Column, value: Column
) -> DataFrame:
    """Add `previous`, equivalent to `lag(value)` over the whole group. `value` must not be null.

    `block` splits a group into contiguous ranges of bounded size. Only the first and last row of each
    block are shuffled to a common task.
    """
    block_window = Window.partitionBy(*keys, block).orderBy(order)
    lagged = rows.withColumns(
        {
            "previous": lag(value).over(block_window),
            "is_last": lead(order).over(block_window).isNull(),
        }
    )
    is_interior = col("previous").isNotNull() & ~col("is_last")
    boundary_window = Window.partitionBy(*keys, when(is_interior, block)).orderBy(order)
    return lagged.withColumn(
        "previous", coalesce("previous", lag(value).over(boundary_window))
    ).drop("is_last")


class MergeableAggregate(NamedTuple):
    """An aggregate of `value` whose partial results can be merged. A null partial result means no rows."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_of(value: Column) -> MergeableAggregate:
    """Build a mergeable sum, which is 0 for empty input."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right, lit(0))
    )


def max_of(value: Column) -> MergeableAggregate:
    """Build a mergeable maximum. For a struct that starts with the order columns, this selects the latest row."""
    return MergeableAggregate(value, F.max, greatest)


def min_of(value: Column) -> MergeableAggregate:
    """Build a mergeable minimum."""
    return MergeableAggregate(value, F.min, least)


class RangeSlices:
    """Range-partition large groups into consecutive slices of similar size, regardless of skew.

    Boundaries are randomly sampled rows, so a hot symbol, minute or single timestamp gets boundaries in
    proportion to its row count. Groups smaller than a quarter of one task's share are not split.
    Boundaries affect only which task processes a row, never the result. There are at most
    `MAX_BOUNDARIES`, which limits the size of every broadcast here.

    The `rows` attribute is the input with two extra columns. `slice` increases with the sort order within
    a group. `copies` is the number of identical input rows that a row represents. No boundary can separate
    identical rows, so they are collapsed into one if the sample shows heavy duplication; otherwise each
    is kept with `copies` set to 1.

    Key and order columns must not be null, and rows that match on them must be identical. The input is
    read two or three times, so it should be materialized or cheap to compute. `derived_keys` are added
    here so that the sampling pass does not compute them for every row.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        rows_per_slice: int = ROWS_PER_SLICE,
        **derived_keys: Column,
    ):
        self.keys = list(keys)
        self.order = list(order)
        self.slice_keys = [*keys, "slice"]

        boundaries = self._draw_cuts(
            rows.sample(1 / rows_per_slice, _SEED).withColumns(derived_keys)
        )
        rows = rows.withColumns(derived_keys)
        boundaries_arrow = boundaries.toArrow()
        self.any_cut = boundaries_arrow.num_rows > 0
        self.folded = any(boundaries_arrow["hit_copies"].to_pylist())
        if self.folded:
            self._input = rows.groupBy(*rows.columns).agg(count("*").alias("copies"))
        else:
            self._input = rows.withColumn("copies", lit(1).cast("long"))
        if self.any_cut:
            self._cuts = rows.sparkSession.createDataFrame(
                boundaries_arrow, boundaries.schema
            ).select(*keys, "cuts")
            self._search_steps = max(
                boundaries_arrow["cut_count"].to_pylist()
            ).bit_length()
        self.rows = (
            self._with_slice("left")
            if self.any_cut
            else self._input.withColumn("slice", lit(0))
        )

    def rows_of_cut_groups(self) -> DataFrame:
        """Return `rows` for split groups only; unsplit groups have no state to carry between slices."""
        return self._with_slice("inner")

    def within(self) -> WindowSpec:
        """Return an ordered window over the rows of one slice."""
        return Window.partitionBy(*self.slice_keys).orderBy(*self.order)

    def place(self) -> Column:
        """Return a numeric sort key within a group. Unlike a struct, it lets `min_by` run without a sort."""
        return shiftleft(col("slice").cast("long"), 32) + row_number().over(
            self.within()
        )

    def across(self) -> WindowSpec:
        """Return an ordered window over a group's slices, for use with one summary row per slice."""
        return Window.partitionBy(*self.keys).orderBy("slice")

    def with_earlier(self, **aggregates: MergeableAggregate) -> DataFrame:
        """Return `rows` with one column per aggregate, computed over all preceding rows of the group."""
        preceding_rows = self.within().rowsBetween(*_PRECEDING_ROWS)
        partials = {
            name: agg.aggregate(agg.value).over(preceding_rows)
            for name, agg in aggregates.items()
        }
        rows = self.rows.withColumns(partials)
        if not self.any_cut:
            return rows.withColumns(
                {
                    name: agg.combine(lit(None), col(name))
                    for name, agg in aggregates.items()
                }
            )
        merged = {
            name: agg.combine(col(f"carried.{name}"), col(name))
            for name, agg in aggregates.items()
        }
        return (
            self.attach(rows, self._carries(aggregates))
            .withColumns(merged)
            .drop("carried")
        )

    def attach(self, rows: DataFrame, summaries: DataFrame) -> DataFrame:
        """Left join `rows` to `summaries`, which must have at most one row per slice of a split group."""
        return _broadcast_join(rows, summaries, self.slice_keys, "left")

    def _carries(self, aggregates: Mapping[str, MergeableAggregate]) -> DataFrame:
        """Compute the aggregates over all preceding slices, for each slice of a split group."""
        summaries = (
            self.rows_of_cut_groups()
            .groupBy(*self.slice_keys)
            .agg(
                *[
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                ]
            )
        )
        preceding_slices = self.across().rowsBetween(*_PRECEDING_ROWS)
        carried = [
            agg.aggregate(col(name)).over(preceding_slices).alias(name)
            for name, agg in aggregates.items()
        ]
        return summaries.select(*self.slice_keys, struct(*carried).alias("carried"))

    def _draw_cuts(self, sample: DataFrame) -> DataFrame:
        """Sample slice boundaries, returning one row per split group with its boundaries sorted."""
        num_tasks = shuffle_partitions(sample.sparkSession)
        limit = min(BOUNDARIES_PER_TASK * num_tasks, MAX_BOUNDARIES)
        candidate = struct(*self.keys, struct(*self.order).alias("cut"))
        # Keep one candidate from each of `limit` random buckets, which caps the sample without counting rows.
        boundaries = (
            sample.select(candidate.alias("candidate"), rand(_SEED).alias("lot"))
            .groupBy(floor(col("lot") * limit))
            .agg(min_by("candidate", "lot").alias("winner"))
            .select("winner.*")
        )
        return (
            boundaries.groupBy(*self.keys)
            .agg(sort_array(collect_set("cut")).alias("cuts"), count("*").alias("wins"))
            .filter(col("wins") >= max(limit // num_tasks // 4, 2))
            .withColumns(
                {"cut_count": size("cuts"), "hit_copies": col("wins") > size("cuts")}
            )
        )

    def _with_slice(self, how: str) -> DataFrame:
        """Add `slice`: the number of boundaries at or before each row, found by a bitwise binary search."""
        rows = _broadcast_join(self._input, self._cuts, self.keys, how)
        rows = rows.withColumns({"slice": lit(0), "sought": struct(*self.order)})
        slice_index = col("slice")
        for bit in (2**step for step in reversed(range(self._search_steps))):
            reaches_boundary = get("cuts", slice_index.bitwiseOR(bit - 1)) <= col(
                "sought"
            )
            rows = rows.withColumn(
                "slice",
                when(reaches_boundary, slice_index.bitwiseOR(bit)).otherwise(
                    slice_index
                ),
            )
        return rows.drop("cuts", "sought")


def _broadcast_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Broadcast join `rows` to a lookup whose size is bounded by `MAX_BOUNDARIES`."""
    aliases = {key: f"bounded_{key}" for key in keys}
    # Plain equality would make Spark add a null filter, which evaluates derived keys a second time.
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(
        broadcast(lookup.withColumnsRenamed(aliases)), conditions, how
    ).drop(*aliases.values())
