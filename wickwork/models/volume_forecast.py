"""Forecast each symbol's hourly traded volume for a day from all preceding days.

The forecast blends two predictors: the symbol's median daily volume, distributed by the market's intraday
volume profile, and its volume in the same hour of the latest day. Blend weights are chosen by backtesting
on that latest day. The medians are weighted: older and less active dates get less weight, and dates whose
day type (weekday or weekend) differs from the forecast day's get much less. No date is excluded.

The objective is absolute error, so the forecast targets an hour's median rather than its mean. Volume is bursty,
which lowers the median: to zero where almost no ticks are expected, and by a fitted factor elsewhere.
"""

from collections.abc import Mapping
from datetime import date
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    lit,
    pmod,
    posexplode,
    timestamp_seconds,
    unix_date,
    when,
    zeroifnull,
)

from wickwork.functions.times import DAY, HOUR, window_index
from wickwork.operators.joins import lookup_join
from wickwork.schemas import SYMBOL_DAY
from wickwork.sources.scratch import materialize

# A date's weight decays to 1/4 after this many days of normal trading, 1/9 after twice as many, and so on.
DECAY_DAYS = 10
DISSIMILAR_DAY_WEIGHT = 0.01

_HOURS = DAY // HOUR
# The latest day must have at least this fraction of the maximum weight, which skips holidays with a few misdated ticks.
_LATEST_DAY_SHARE = 0.1
_MIN_TICKS_FOR_VOLUME = 2
# A change in tick count by this factor means the symbol started or stopped trading, so its history is not predictive.
_BREAK_FACTOR = 50

_FACTORS = tuple(np.linspace(1.0, 0.5, 21).tolist())
_LATEST_DAY_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)


def forecast_hourly_volume(
    ticks: DataFrame, listed_symbols: DataFrame, test_date: date | None
) -> DataFrame:
    """Return `actual_volume` and `forecast_volume` for each listed symbol and hour of `test_date`."""
    hour = pmod(window_index("event_time", HOUR), lit(_HOURS)).cast("int").alias("hour")
    totals = (F.sum("volume").alias("volume"), count("*").alias("ticks"))
    hourly = materialize(ticks.groupBy(*SYMBOL_DAY, hour).agg(*totals), "volumes")
    daily_tick_counts = dict(hourly.groupBy("trade_date").agg(F.sum("ticks")).collect())

    weights = compute_date_weights(daily_tick_counts, test_date)
    backtest_weights = compute_date_weights(
        daily_tick_counts, _latest_eligible_date(weights)
    )
    typical_weight, latest_weight = (
        _fit_blend_weights(
            _build_predictors(
                hourly, listed_symbols, _latest_eligible_date(weights), backtest_weights
            )
        )
        if backtest_weights
        else (1, 0)
    )

    test_day = lit(test_date).cast("date")
    return (
        _build_predictors(hourly, listed_symbols, test_date, weights)
        .filter(test_day.isNotNull())
        .select(
            "symbol",
            timestamp_seconds(
                unix_date(test_day).cast("long") * DAY + col("hour") * HOUR
            ).alias("hour_start"),
            col("actual").alias("actual_volume"),
            (col("typical") * typical_weight + col("latest") * latest_weight).alias(
                "forecast_volume"
            ),
        )
    )


def compute_date_weights(
    daily_tick_counts: Mapping[date, int], target_date: date | None
) -> dict[date, float]:
    """Compute positive weights summing to 1 for all dates before `target_date`, from market-wide tick counts."""
    past_dates = sorted(
        (day for day in daily_tick_counts if target_date and day < target_date),
        reverse=True,
    )
    if not past_dates:
        return {}
    tick_counts = np.array([daily_tick_counts[day] for day in past_dates], float)
    activity = np.minimum(tick_counts / np.average(tick_counts, weights=tick_counts), 1)
    similarity = [
        (
            1
            if (day.weekday() < 5) == (target_date.weekday() < 5)
            else DISSIMILAR_DAY_WEIGHT
        )
        for day in past_dates
    ]
    weights = (
        activity * similarity / (1 + (np.cumsum(activity) - activity) / DECAY_DAYS) ** 2
    )
    return dict(zip(past_dates, (weights / weights.sum()).tolist()))


def _latest_eligible_date(weights: Mapping[date, float]) -> date | None:
    min_weight = _LATEST_DAY_SHARE * max(weights.values(), default=0)
    return max(
        (day for day, weight in weights.items() if weight >= min_weight), default=None
    )


def _weighted_medians(weighted: DataFrame, key: str) -> DataFrame:
    """Compute the weighted medians of daily `volume` and `ticks` per key, treating missing dates as 0."""
    metrics = ("volume", "ticks")
    key_window = Window.partitionBy(key)
    daily = weighted.groupBy(key, "trade_date", "weight").agg(
        *[F.sum(name).alias(name) for name in metrics]
    )
    candidates = {
        name: when(
            F.sum("weight").over(key_window.orderBy(desc(name), "trade_date")) >= 0.5,
            col(name),
        )
        for name in metrics
    }
    return (
        daily.withColumns(candidates)
        .groupBy(key)
        .agg(*[zeroifnull(F.max(name)).alias(name) for name in candidates])
    )


def _build_predictors(
    hourly: DataFrame,
    listed_symbols: DataFrame,
    target_date: date | None,
    weights: Mapping[date, float],
) -> DataFrame:
    """Return `actual` volume on `target_date` and the `typical` and `latest` predictors per listed symbol and hour."""
    schema = pa.schema({"trade_date": pa.date32(), "weight": pa.float64()})
    weights_table = pa.table([list(weights), list(weights.values())], schema=schema)
    weighted = lookup_join(
        hourly, hourly.sparkSession.createDataFrame(weights_table), ["trade_date"]
    )
    volume_profile = dict(
        _weighted_medians(weighted, "hour").select("hour", "volume").collect()
    )
    hourly_shares = [
        volume_profile.get(hour, 0) / max(sum(volume_profile.values()), 1)
        for hour in range(_HOURS)
    ]

    def sum_on_date(day: date | None, name: str):
        return zeroifnull(
            F.sum(when(col("trade_date") == lit(day).cast("date"), col(name)))
        )

    latest_date = _latest_eligible_date(weights)
    symbol_hours = (
        listed_symbols.select(
            "symbol", posexplode(lit(hourly_shares)).alias("hour", "share")
        )
        .join(
            hourly.filter(col("trade_date").isin(target_date, latest_date)),
            ["symbol", "hour"],
            "left",
        )
        .groupBy("symbol", "hour", "share")
        .agg(
            sum_on_date(target_date, "volume").alias("actual"),
            sum_on_date(latest_date, "volume").alias("latest"),
            sum_on_date(latest_date, "ticks").alias("recent"),
        )
        .join(_weighted_medians(weighted, "symbol"), "symbol", "left")
        .fillna(0, ["volume", "ticks"])
    )
    latest_volume, latest_ticks = (
        F.sum(name).over(Window.partitionBy("symbol")) for name in ("latest", "recent")
    )
    is_stable = ((latest_ticks + 1) / (col("ticks") + 1)).between(
        1 / _BREAK_FACTOR, _BREAK_FACTOR
    )
    expected_volume = when(is_stable, col("volume")).otherwise(latest_volume) * col(
        "share"
    )
    expected_ticks = when(is_stable, col("ticks")).otherwise(latest_ticks) * col(
        "share"
    )
    typical_volume = expected_volume * (
        1 - _MIN_TICKS_FOR_VOLUME / greatest(expected_ticks, lit(_MIN_TICKS_FOR_VOLUME))
    )
    return symbol_hours.select(
        "symbol", "hour", "actual", "latest", typical_volume.alias("typical")
    )


def _fit_blend_weights(predictors: DataFrame) -> tuple[float, float]:
    """Grid search for the two predictor weights that minimise absolute error, using a single aggregation."""
    grid = [
        (factor * (1 - weight), factor * weight)
        for weight, factor in product(_LATEST_DAY_WEIGHTS, _FACTORS)
    ]
    error_exprs = [
        f"coalesce(sum(abs(actual - {typical}D * typical - {latest}D * latest)), 0)"
        for typical, latest in grid
    ]
    return grid[np.argmin(predictors.selectExpr(*error_exprs).first())]
