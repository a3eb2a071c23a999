"""Sigma clipping: iteratively remove each day's price outliers until none remain.

Ticks are aggregated to one row of exact sums per symbol, day and one-cent bin. The price validation rule
allows at most a million bins, so one task can clip a histogram to convergence without rereading the ticks.
It stops early only if a bound falls between prices in the same bin. Spark then applies that bound to the
exact prices before the next pass.
"""

import math
from bisect import bisect_left, bisect_right
from decimal import Decimal
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, when
from pyspark.sql.pandas.types import from_arrow_schema

from wickwork.functions.prices import UNITS_PER_PRICE, to_price_units
from wickwork.operators.joins import lookup_join
from wickwork.schemas import SYMBOL_DAY
from wickwork.sources.scratch import materialize

CLIP_DEVIATIONS = 3.5

_UNITS_PER_CENT = UNITS_PER_PRICE // 100
_PASS_SCHEMA = pa.schema(
    {
        "symbol": pa.string(),
        "trade_date": pa.date32(),
        "given_count": pa.int64(),
        "kept_count": pa.int64(),
        "rounds": pa.int32(),
        "settled": pa.bool_(),
        "lower_units": pa.decimal128(38, 0),
        "upper_units": pa.decimal128(38, 0),
        "clean_low": pa.float64(),
        "clean_high": pa.float64(),
        "clean_avg": pa.float64(),
    }
)


def clip_prices(ticks: DataFrame, num_stddevs: float = CLIP_DEVIATIONS) -> DataFrame:
    """Summarize prices per symbol and day after clipping those beyond `num_stddevs` (at least 1) from the mean."""
    z_threshold = Fraction(str(num_stddevs))
    prices = ticks.select(*SYMBOL_DAY, "price")
    pass_results = []
    while True:
        grouped = _cent_histogram(prices).groupBy(*SYMBOL_DAY)
        clipped = grouped.applyInArrow(
            lambda bins: _clip_histogram(bins, z_threshold),
            from_arrow_schema(_PASS_SCHEMA),
        )
        pass_results.append(materialize(clipped, "clipping"))
        bounds = (
            pass_results[-1]
            .where(~col("settled"))
            .select(*SYMBOL_DAY, "lower_units", "upper_units")
        )
        if bounds.isEmpty():
            break
        in_bounds = to_price_units(col("price")).between(
            col("lower_units"), col("upper_units")
        )
        prices = materialize(
            lookup_join(prices, bounds, SYMBOL_DAY)
            .where(in_bounds)
            .select(*prices.columns),
            "clipping",
        )

    def get_converged_value(name: str) -> Column:
        return F.max(when(col("settled"), col(name)))

    return (
        reduce(DataFrame.union, pass_results)
        .groupBy(*SYMBOL_DAY)
        .agg(
            get_converged_value("kept_count").alias("kept_count"),
            (F.max("given_count") - get_converged_value("kept_count")).alias(
                "removed_count"
            ),
            F.sum("rounds").cast("int").alias("rounds"),
            *[
                get_converged_value(name).alias(name)
                for name in ("clean_low", "clean_high", "clean_avg")
            ],
        )
    )


def _cent_histogram(prices: DataFrame) -> DataFrame:
    """Bin ticks by nearest cent, with exact sums of the residuals and squared residuals from the bin centre."""
    price = col("price")
    cent = col("cent")
    offset = col("offset")
    residual = (
        to_price_units(price) - cent.cast("decimal(7,0)") * _UNITS_PER_CENT
    ).cast("decimal(14,0)")
    return (
        prices.withColumn("cent", rint(price * 100).cast("long"))
        .withColumn("offset", when(cent / 100 != price, residual))
        .groupBy(*SYMBOL_DAY, cent)
        .agg(
            F.count("*").alias("ticks"),
            F.min(price).alias("least"),
            F.max(price).alias("greatest"),
            F.sum(offset).alias("offsets"),
            F.sum(offset * offset).alias("squared_offsets"),
        )
    )


def _price_to_units(price: float) -> int:
    return int(Fraction(str(price)) * UNITS_PER_PRICE)


def _running_totals(histogram: pa.Table) -> list[np.ndarray]:
    """Return prefix sums of tick counts, price units and squared units over the bins, each with a leading zero.

    The arrays hold Python integers to avoid overflow.
    """
    counts, cents = (
        histogram[name].to_numpy().astype(object) for name in ("ticks", "cent")
    )
    offsets, squared_offsets = (
        np.array([int(value or 0) for value in histogram[name].to_numpy()], object)
        for name in ("offsets", "squared_offsets")
    )
    bin_centres = cents * _UNITS_PER_CENT
    sums = counts * bin_centres + offsets
    sums_of_squares = bin_centres * (sums + offsets) + squared_offsets
    return [
        np.insert(values, 0, 0).cumsum() for values in (counts, sums, sums_of_squares)
    ]


def _clip_histogram(histogram: pa.Table, z_threshold: Fraction) -> pa.Table:
    """Sigma-clip one day's histogram in integer arithmetic until it converges or a bound splits a bin."""
    histogram = histogram.sort_by("cent")
    bin_mins, bin_maxes = (
        histogram[name].to_numpy().tolist() for name in ("least", "greatest")
    )
    prefix_sums = _running_totals(histogram)

    start, stop, iterations = 0, len(histogram), 0
    while True:
        count, total, sum_of_squares = (
            values[stop] - values[start] for values in prefix_sums
        )
        # |price - mean| <= z_threshold * stddev, with both sides multiplied by the count.
        radius = math.isqrt(
            math.floor(z_threshold**2 * (count * sum_of_squares - total**2))
        )
        lower = -((radius - total) // count)
        upper = (total + radius) // count
        converged = (
            lower <= _price_to_units(bin_mins[start])
            and _price_to_units(bin_maxes[stop - 1]) <= upper
        )
        if converged:
            break
        iterations += 1
        start = bisect_left(bin_maxes, lower, start, stop, key=_price_to_units)
        stop = bisect_right(bin_mins, upper, start, stop, key=_price_to_units)
        if _price_to_units(bin_mins[start]) < lower or upper < _price_to_units(
            bin_maxes[stop - 1]
        ):
            break

    keys = [histogram[name][0].as_py() for name in SYMBOL_DAY]
    pass_stats = [
        prefix_sums[0][-1],
        count,
        iterations,
        converged,
        Decimal(lower),
        Decimal(upper),
    ]
    price_stats = [
        bin_mins[start],
        bin_maxes[stop - 1],
        total / (count * UNITS_PER_PRICE),
    ]
    return pa.Table.from_pylist(
        [dict(zip(_PASS_SCHEMA.names, keys + pass_stats + price_stats))], _PASS_SCHEMA
    )
