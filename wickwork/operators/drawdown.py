"""Maximum drawdown per symbol.

Hourly highs and lows narrow down the hours that can contain the trough. Only the ticks in those hours, and
in the hours containing their peaks, are shuffled and sorted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
)

from wickwork.functions.prices import to_price_units, integer_divide
from wickwork.functions.times import HOUR, window_index
from wickwork.operators.candles import price_range
from wickwork.operators.joins import lookup_join
from wickwork.operators.ordering import ROWS_PER_SLICE, RangeSlices, max_of
from wickwork.schemas import TIME_ORDER
from wickwork.sources.scratch import materialize

# Well above the double-precision rounding error of a ratio no greater than 1.
_RATIO_TOLERANCE = 1e-12
_DIGITS_PER_STEP = 14


def max_drawdown(ticks: DataFrame, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Return each symbol's maximum drawdown with its peak and trough. Exact ties go to the earliest."""
    slices = RangeSlices(
        materialize(_select_candidate_ticks(ticks), "ticks"),
        ["symbol"],
        TIME_ORDER,
        rows_per_slice,
    )
    price = col("price")
    peak = col("peak.price")
    peak_ratio = col("share_left")
    peak_key = _peak_sort_key(price, unix_micros("event_time"))
    running_window = slices.within().rowsBetween(Window.unboundedPreceding, 0)
    # Prefilter with doubles to ticks near the running minimum ratio, then compare those exactly with decimals.
    candidates = (
        slices.with_earlier(peak=max_of(peak_key))
        .withColumn("peak", greatest("peak", peak_key))
        .withColumn("share_left", price / peak)
        .withColumn("least_left", F.min(peak_ratio).over(running_window))
        .filter(peak_ratio <= col("least_left") + _RATIO_TOLERANCE)
    )
    drawdown = struct(
        ((peak - price) / peak * 100).alias("drawdown_pct"),
        peak.alias("peak_price"),
        timestamp_micros(-col("peak.age")).alias("peak_time"),
        price.alias("trough_price"),
        col("event_time").alias("trough_time"),
    )
    largest_drawdown = min_by(drawdown, struct(_exact_ratio(price, peak), *TIME_ORDER))
    return (
        candidates.groupBy("symbol")
        .agg(largest_drawdown.alias("fall"))
        .select("symbol", "fall.*")
    )


def _peak_sort_key(price: Column, time: Column) -> Column:
    """Build a sort key whose maximum is the highest price, with ties broken by earliest time."""
    return struct(price.alias("price"), (-time).alias("age"))


def _select_candidate_ticks(ticks: DataFrame) -> DataFrame:
    """Select the ticks that can affect a symbol's maximum drawdown.

    An hour's drawdown is at least the drop from the prior peak to its low, and at most the drop from the
    greater of that peak and its own high. An hour is a candidate if its upper bound reaches the symbol's
    largest lower bound.
    """
    ticks_with_hour = ticks.withColumn("hour", window_index("event_time", HOUR))
    symbol_window = Window.partitionBy("symbol")
    low = col("low")
    peak = col("peak.price")
    preceding_hours = symbol_window.orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    hours = (
        ticks_with_hour.groupBy("symbol", "hour")
        .agg(*price_range())
        .withColumn(
            "peak",
            F.max(_peak_sort_key(col("high"), col("hour"))).over(preceding_hours),
        )
        .withColumn(
            "surely_left", F.min(least(low / peak, lit(1.0))).over(symbol_window)
        )
        .filter(low / greatest(peak, "high") <= col("surely_left") + _RATIO_TOLERANCE)
        .select("symbol", explode(array("hour", -col("peak.age"))).alias("hour"))
        .distinct()
    )
    # A struct join key stops Spark from adding a null filter, which would parse every timestamp twice.
    key = struct("symbol", "hour").alias("key")
    kept = lookup_join(
        ticks_with_hour.select("*", key),
        materialize(hours, "hours").select(key),
        ["key"],
        "left_semi",
    )
    return kept.select("symbol", *TIME_ORDER, "price")


def _exact_ratio(dividend: Column, divisor: Column) -> Column:
    """Compute a price ratio to 42 digits, enough to distinguish any two unequal price ratios."""
    remainder = to_price_units(dividend)
    divisor_units = to_price_units(divisor)
    digits = []
    for _ in range(3):
        shifted = remainder * 10**_DIGITS_PER_STEP
        digits.append(integer_divide(shifted, divisor_units))
        remainder = shifted % divisor_units
    return array(*digits)
