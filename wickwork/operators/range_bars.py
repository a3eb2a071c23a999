"""Build range bars, which close as soon as their high exceeds their low by a given percentage.

Spark sorts the ticks per symbol and day, and a single pass splits the sorted prices into bars. Each bar's
start depends on all previous bars, which would normally force a high-volume day into one task. However,
the only state carried into a slice of the day is the low and high of the open bar, and that only determines
which of a few candidate ticks closes the bar. Sliced days therefore need two steps before the main pass:

1. Each slice computes its exit state for every tick that could close a carried-over bar.
2. A sequential scan of these few outcomes resolves the actual entry state of each slice.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
)

from wickwork.functions.prices import ALERT_THRESHOLD_PCT
from wickwork.operators.ordering import ROWS_PER_SLICE, RangeSlices
from wickwork.operators.tick_series import daily_slices
from wickwork.schemas import SYMBOL_DAY, TIME_ORDER

_SLICE_KEYS = [*SYMBOL_DAY, "slice"]
_SLICE_SCHEMA = "symbol string, trade_date date, slice int"
_OUTCOME_SCHEMA = f"{_SLICE_SCHEMA}, low double, high double, closed_bars long, exit_low double, exit_high double"
_ENTRY_STATE_SCHEMA = f"{_SLICE_SCHEMA}, low double, high double, bars_before long"
_PARTIAL_BAR_SCHEMA = (
    f"{_SLICE_SCHEMA}, bar_no long, batch_no long, first_micros long, last_micros long, "
    "open double, high double, low double, close double, tick_count long, closed boolean"
)
# State at the start of a day: an empty open bar and no closed bars.
_INITIAL_STATE = {"low": math.inf, "high": -math.inf, "bars_before": 0}
# Size of the first block of ticks searched for a bar's close. Each subsequent block doubles in size.
_FIRST_BLOCK = 64


def build_range_bars(
    ticks: DataFrame,
    limit_pct: float = ALERT_THRESHOLD_PCT,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Build range bars per symbol and day. Prices must be positive. Duplicate rows are counted once."""
    limit = _SpreadLimit(limit_pct)
    slices = daily_slices(ticks, ["price"], rows_per_slice)
    sort_key = struct(*TIME_ORDER)
    prev_key = col("place_before")
    deduped = slices.rows.withColumn(
        "place_before", lag(sort_key).over(slices.within())
    ).filter(~prev_key.eqNullSafe(sort_key))
    sorted_ticks = (
        _with_entry_states(deduped, slices, limit)
        .sortWithinPartitions(*_SLICE_KEYS, *TIME_ORDER)
        .withColumns(
            {"begins_slice": prev_key.isNull(), "micros": unix_micros("event_time")}
        )
        .select(*_SLICE_KEYS, *_INITIAL_STATE, "begins_slice", "micros", "price")
    )
    partial_bar_order = struct("slice", "batch_no")
    return (
        sorted_ticks.mapInArrow(
            lambda batches: _split_into_bars(batches, limit), _PARTIAL_BAR_SCHEMA
        )
        .groupBy(*SYMBOL_DAY, "bar_no")
        .agg(
            timestamp_micros(F.min("first_micros")).alias("first_time"),
            timestamp_micros(F.max("last_micros")).alias("last_time"),
            min_by("open", partial_bar_order).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", partial_bar_order).alias("close"),
            F.sum("tick_count").alias("tick_count"),
            bool_or("closed").alias("closed"),
        )
    )


class _SpreadLimit:
    """The spread threshold that closes a bar. Uses doubles, falling back to exact fractions near the boundary."""

    def __init__(self, percent: float):
        self._exact = 1 + Fraction(str(percent)) / 100
        self._rough = float(self._exact)

    def is_passed(self, low: float, high: float) -> bool:
        excess = high / low - self._rough
        return (
            excess > 0
            if abs(excess) > 1e-12
            else Fraction(str(high)) > self._exact * Fraction(str(low))
        )

    def are_passed(self, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        excess = highs / lows - self._rough
        exceeded = excess > 0
        near_limit = np.abs(excess) <= 1e-12
        if near_limit.any():
            ranges, inverse = np.unique(
                np.stack([lows[near_limit], highs[near_limit]], axis=1),
                axis=0,
                return_inverse=True,
            )
            exceeded[near_limit] = np.array(
                [self.is_passed(*bounds) for bounds in ranges.tolist()]
            )[inverse]
        return exceeded

    def extend(
        self, prices: np.ndarray, low: float, high: float
    ) -> tuple[int | None, float, float]:
        """Add prices to a bar. Return the closing index (or None) and the low and high of the open bar."""
        start, length = 0, _FIRST_BLOCK
        while len(block := prices[start : start + length]):
            lows = np.minimum(np.minimum.accumulate(block), low)
            highs = np.maximum(np.maximum.accumulate(block), high)
            low, high = lows.item(-1), highs.item(-1)
            if self.is_passed(low, high):
                return (
                    start + int(self.are_passed(lows, highs).argmax()),
                    math.inf,
                    -math.inf,
                )
            start, length = start + length, 2 * length
        return None, low, high


def _with_entry_states(
    df: DataFrame, slices: RangeSlices, limit: _SpreadLimit
) -> DataFrame:
    """Add the entry state of each row's slice: the open bar's `low` and `high`, and the `bars_before` count."""
    if not slices.any_cut:
        return df.withColumns(
            {name: lit(value) for name, value in _INITIAL_STATE.items()}
        )
    entry_states = (
        slices.rows_of_cut_groups()
        .groupBy(*_SLICE_KEYS)
        .applyInArrow(
            lambda ticks: _compute_slice_outcomes(ticks, limit), _OUTCOME_SCHEMA
        )
        .groupBy(*SYMBOL_DAY)
        .applyInArrow(
            lambda outcomes: _compute_entry_states(outcomes, limit), _ENTRY_STATE_SCHEMA
        )
    )
    return slices.attach(df, entry_states).fillna(_INITIAL_STATE)


def _split_into_bars(
    batches: Iterator[pa.RecordBatch], limit: _SpreadLimit
) -> Iterator[pa.RecordBatch]:
    """Split sorted ticks into bars and yield partial bar aggregates for each batch."""
    low, high, bar_count = _INITIAL_STATE.values()
    for batch_no, ticks in enumerate(batches):
        slice_starts = np.flatnonzero(
            ticks["begins_slice"].to_numpy(zero_copy_only=False)
        )
        entry_states = dict(
            zip(
                slice_starts.tolist(),
                ticks.select(list(_INITIAL_STATE)).take(slice_starts).to_pylist(),
            )
        )
        prices = ticks["price"].to_numpy()
        boundaries = sorted({0, *entry_states, len(ticks)})
        bar_no_by_start, close_indices = {}, []
        for start, end in zip(boundaries, boundaries[1:]):
            if start in entry_states:
                low, high, bar_count = entry_states[start].values()
            while start < end:
                bar_no_by_start[start] = bar_count + 1
                close_offset, low, high = limit.extend(prices[start:end], low, high)
                if close_offset is None:
                    break
                close_indices.append(start + close_offset)
                start = start + close_offset + 1
                bar_count = bar_count + 1
        yield _aggregate_partial_bars(ticks, batch_no, bar_no_by_start, close_indices)


def _aggregate_partial_bars(
    ticks: pa.RecordBatch,
    batch_no: int,
    bar_no_by_start: dict[int, int],
    close_indices: list[int],
) -> pa.RecordBatch:
    """Aggregate a batch of ticks into one row per bar, given a mapping from start index to bar number."""
    prices = ticks["price"].to_numpy()
    starts = np.array(list(bar_no_by_start))
    ends = np.append(starts[1:], len(ticks)) - 1
    return pa.record_batch(
        {
            **{name: ticks[name].take(starts) for name in _SLICE_KEYS},
            "bar_no": list(bar_no_by_start.values()),
            "batch_no": np.full(len(starts), batch_no),
            "first_micros": ticks["micros"].take(starts),
            "last_micros": ticks["micros"].take(ends),
            "open": prices[starts],
            "high": np.maximum.reduceat(prices, starts),
            "low": np.minimum.reduceat(prices, starts),
            "close": prices[ends],
            "tick_count": ends - starts + 1,
            "closed": np.isin(ends, close_indices),
        }
    )


def _find_closing_indices(prices: np.ndarray, limit: _SpreadLimit) -> np.ndarray:
    """Return the closing index of a bar starting at each index, omitting trailing bars that never close.

    Extends all bars at once by binary lifting over a precomputed sparse table of lows and highs.
    """
    sparse_table = [(prices, prices)]
    while 2 * (length := 2 ** (len(sparse_table) - 1)) <= len(prices):
        lows, highs = sparse_table[-1]
        sparse_table.append(
            (
                np.minimum(lows[:-length], lows[length:]),
                np.maximum(highs[:-length], highs[length:]),
            )
        )
    ends = np.arange(len(prices))
    low = prices
    high = prices
    for level, (lows, highs) in reversed(list(enumerate(sparse_table))):
        new_low = np.minimum(low, lows.take(ends, mode="clip"))
        new_high = np.maximum(high, highs.take(ends, mode="clip"))
        can_extend = (ends < len(lows)) & ~limit.are_passed(new_low, new_high)
        ends = ends + can_extend * 2**level
        low = np.where(can_extend, new_low, low)
        high = np.where(can_extend, new_high, high)
    return ends[ends < len(prices)]


def _compute_slice_outcomes(ticks: pa.Table, limit: _SpreadLimit) -> pa.Table:
    """Step 1: compute a slice's running range and exit state for each tick that could close a carried-over bar.

    A candidate tick sets a new low or high within the slice, and comes no later than the tick that would
    close a new bar opened at the start of the slice.
    """
    prices = ticks.group_by([*TIME_ORDER, "price"], use_threads=False).aggregate([])
    prices = prices.sort_by([(name, "ascending") for name in TIME_ORDER])[
        "price"
    ].to_numpy()
    close_indices = _find_closing_indices(prices, limit)
    prefix = prices[: close_indices[0] + 1] if len(close_indices) else prices
    lows = np.minimum.accumulate(prefix)
    highs = np.maximum.accumulate(prefix)
    candidates = np.flatnonzero(
        np.append(True, (lows[1:] < lows[:-1]) | (highs[1:] > highs[:-1]))
    )

    # Map each closing index to (bars closed from that index onward, start index of the bar left open).
    exit_states: dict[int, tuple[int, int]] = {}
    for index in np.union1d(candidates, close_indices)[::-1].tolist():
        later_bars, open_start = (
            exit_states[close_indices[index + 1]]
            if index + 1 < len(close_indices)
            else (0, index + 1)
        )
        exit_states[index] = (later_bars + 1, open_start)
    closed_bars, open_start = np.array([exit_states[index] for index in candidates]).T
    exit_lows = np.minimum.accumulate(np.append(prices, math.inf)[::-1])[::-1][
        open_start
    ]
    exit_highs = np.maximum.accumulate(np.append(prices, -math.inf)[::-1])[::-1][
        open_start
    ]

    outcomes = {
        **{name: pa.repeat(ticks[name][0], len(candidates)) for name in _SLICE_KEYS},
        "low": lows[candidates],
        "high": highs[candidates],
        "closed_bars": closed_bars,
        "exit_low": exit_lows,
        "exit_high": exit_highs,
    }
    # Ranges only widen, so keep just the last of consecutive candidates with the same exit state.
    exit_values = np.stack([closed_bars, exit_lows, exit_highs])
    return pa.table(outcomes).filter(
        np.append(np.any(exit_values[:, 1:] != exit_values[:, :-1], axis=0), True)
    )


def _compute_entry_states(outcomes: pa.Table, limit: _SpreadLimit) -> pa.Table:
    """Step 2: compute the open bar's range and the closed bar count at the start of each slice of a day."""
    sorted_outcomes = outcomes.sort_by(
        [("slice", "ascending"), ("high", "ascending"), ("low", "descending")]
    )
    low, high, bar_count = _INITIAL_STATE.values()
    entry_states = []
    for keys, slice_outcomes in groupby(
        sorted_outcomes.to_pylist(), itemgetter(*_SLICE_KEYS)
    ):
        entry_states.append(
            {
                **dict(zip(_SLICE_KEYS, keys)),
                "low": low,
                "high": high,
                "bars_before": bar_count,
            }
        )
        for outcome in slice_outcomes:
            low = min(low, outcome["low"])
            high = max(high, outcome["high"])
            if limit.is_passed(low, high):
                low = outcome["exit_low"]
                high = outcome["exit_high"]
                bar_count = bar_count + outcome["closed_bars"]
                break
    schema = outcomes.select([*_SLICE_KEYS, "low", "high"]).schema.append(
        pa.field("bars_before", pa.int64())
    )
    return pa.Table.from_pylist(entry_states, schema)
