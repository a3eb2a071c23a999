"""Price arithmetic with decimal rounding semantics.

A price is stored as a double and represents the shortest decimal that round-trips to it. Mean prices
often fall exactly on half a cent, where floating point would round either way depending on the
summation order. These expressions estimate in doubles and fall back to decimals, which are several
times slower, only when the estimate is near a rounding tie. For prices of 1e15 and above, doubles
are at least 0.125 apart and have no cent precision, so the estimate is returned as is.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    rint,
    signum,
    try_divide,
    when,
)

ALERT_THRESHOLD_PCT = 3.0
UNITS_PER_PRICE = 10**16

# Narrow enough that the products below fit Spark's 38-digit limit without precision loss.
_PRICE_DECIMAL_TYPE = "decimal(27,17)"
_LARGE_PRICE_DECIMAL_TYPE = "decimal(27,12)"
_CENTS_DECIMAL_TYPE = "decimal(35,15)"
_CENT_PRECISION_LIMIT = 1e15
# Absolute and relative error tolerances for an estimate expressed in hundredths.
_TOO_CLOSE_TO_CALL, _RELATIVE_ERROR = 1e-4, 1e-10
# Whole cents are split into high and low digits in this base so that each sums exactly as a double.
_CENT_BASE = 10**8
# Floating-point sums are scaled down by a power of two, which avoids overflow without losing precision.
_APPROX_SUM_SCALE = 2.0**-64


def is_finite(value: Column) -> Column:
    """Return false for positive or negative infinity and for NaN, which Spark sorts above infinity."""
    return (value > -math.inf) & (value < math.inf)


def to_decimal_price(price: Column) -> Column:
    """Cast a price to decimal, returning null for ten billion and above."""
    return price.try_cast(_PRICE_DECIMAL_TYPE)


def to_price_units(price: Column) -> Column:
    """Convert a price in [1, 100,000) to an exact fixed-point integer scaled by `UNITS_PER_PRICE`."""
    # A single multiplication would need 39 digits, and Spark would round off the last one.
    partially_scaled = (price.cast("decimal(21,16)") * 10**8).cast("decimal(21,8)")
    return (partially_scaled * 10**8).cast("decimal(21,0)")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate towards zero without casting to double."""
    return call_function("div", dividend, lit(divisor))


def _round_to_two_places(
    estimate: Column, *exact_ratios: tuple[Column, Column]
) -> Column:
    """Round `estimate` to 2 places (HALF_UP). The first non-null ratio gives its exact value in hundredths."""
    hundredths = estimate * 100
    rounded_hundredths = rint(hundredths)
    exact_hundredths = coalesce(
        *[
            when(
                divisor > 0, integer_divide(F.abs(dividend) * 2 + divisor, divisor * 2)
            )
            for dividend, divisor in exact_ratios
        ]
    )
    is_near_tie = (
        F.abs(hundredths - rounded_hundredths) + F.abs(hundredths) * _RELATIVE_ERROR
        >= 0.5 - _TOO_CLOSE_TO_CALL
    )
    exact_result = when(
        is_near_tie, signum(estimate) * (exact_hundredths.cast("decimal(19,0)") / 100)
    )
    # Adding zero normalizes -0.0 to 0.0.
    return when(
        F.abs(estimate) < _CENT_PRECISION_LIMIT,
        coalesce(exact_result, rounded_hundredths / 100) + 0.0,
    ).otherwise(estimate)


def percent_change(start: Column, end: Column) -> Column:
    """Return the percent change from a positive `start` to `end`, rounded to 2 places (HALF_UP)."""
    decimal_pairs = [
        (start.try_cast(dtype), end.try_cast(dtype))
        for dtype in (_PRICE_DECIMAL_TYPE, _LARGE_PRICE_DECIMAL_TYPE)
    ]
    return _round_to_two_places(
        (end - start) / start * 100,
        *[((last - base) * 10_000, base) for base, last in decimal_pairs],
    )


def range_pct() -> Column:
    """Return a candle's unrounded range as a percentage of its low, which must be positive."""
    return (col("high") - col("low")) / col("low") * 100


def spread_pct() -> Column:
    """Return a candle's range as a percentage of its low, rounded to 2 places, or 0 if the low is not positive."""
    return when(col("low") > 0, percent_change(col("low"), col("high"))).otherwise(0.0)


def _cent_sums(price: Column) -> tuple[Column, Column, Column]:
    """Sum cents as high digit, low digit and residual. The high sum is NaN if any price lacks cent precision."""
    cents = rint(price * 100)
    has_cent_precision = F.abs(price) < _CENT_PRECISION_LIMIT
    # Beyond 15 digits, a double can equal its whole-cent value and still represent a different decimal.
    needs_residual = (
        (cents / 100 != price) | (F.abs(cents) >= 1e15)
    ) & has_cent_precision
    residual = when(
        needs_residual, price.try_cast("decimal(32,17)") * 100 - cents.try_cast("long")
    )
    low_digit = cents % _CENT_BASE
    high_digit = when(has_cent_precision, rint((cents - low_digit) / _CENT_BASE)).when(
        ~has_cent_precision, math.nan
    )
    return (
        F.sum(high_digit),
        F.sum(low_digit),
        coalesce(F.sum(residual.cast("decimal(18,15)")), lit(0)),
    )


def total_cents(price: Column) -> Column:
    """Sum prices exactly, in cents. Return null if a price or the sum is too large for cent precision."""
    high_sum, low_sum, residual_sum = _cent_sums(price)
    whole_cents = high_sum.try_cast("decimal(12,0)") * _CENT_BASE + low_sum.try_cast(
        "decimal(18,0)"
    )
    return (whole_cents + residual_sum).try_cast(_CENTS_DECIMAL_TYPE)


def rough_total(price: Column) -> Column:
    """Sum prices approximately as doubles, scaled down to avoid overflow."""
    return F.sum(price * _APPROX_SUM_SCALE)


def rounded_mean(approx_total: Column, exact_cents: Column, count: Column) -> Column:
    """Compute a mean price from its `rough_total` and `total_cents`, rounded to 2 places (HALF_UP)."""
    return _round_to_two_places(
        try_divide(approx_total, count) / _APPROX_SUM_SCALE,
        (exact_cents.try_cast(_CENTS_DECIMAL_TYPE), count),
    )


def mean_price(price: Column, count: Column) -> Column:
    """Sum `price` and divide by the aggregate `count`, rounding to 2 places (HALF_UP)."""
    return rounded_mean(rough_total(price), total_cents(price), count)
