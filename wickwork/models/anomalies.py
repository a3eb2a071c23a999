"""Anomaly scores for ticks that pass the static validation rules but deviate from their symbol's baseline.

Baselines use medians and quantile ranges, so they are robust to the anomalies being detected.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    least,
    lit,
    percentile,
    percentile_approx,
    rint,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from wickwork.functions.times import micros_between
from wickwork.operators.candles import tick_count
from wickwork.operators.joins import lookup_join
from wickwork.schemas import LOG_ORDER, SYMBOL_DAY, SYMBOL_MINUTE
from wickwork.sources.scratch import materialize

ANOMALY_THRESHOLD = 6.0

# For a normal distribution these quantiles are the mean and one standard deviation either side.
_QUANTILES = (0.16, 0.5, 0.84)
_ACCURACY = 200
_NEIGHBOURING_MINUTES = 2
# Log-scale bin width for trade sizes and latencies. Binning keeps their cardinality low.
_BIN_WIDTH = 0.05
# Tick count at which a symbol's own baseline and the market baseline have equal weight.
_MIN_TICKS_FOR_BASELINE = 20
# Lower bound on the log-scale spread, so that minor noise in a low-variance feed isn't flagged.
_MIN_SPREAD = {"price": 0.01, "volume": 0.25, "latency": 0.25}


def score_ticks(ticks: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Compute robust z-scores for each tick's price, volume and latency.

    `anomaly_score` is the largest absolute z-score and `strongest_signal` names its feature. Ticks with an
    unparseable timestamp get no latency score.
    """
    with_baselines = lookup_join(
        ticks,
        materialize(_compute_price_baselines(ticks), "norms"),
        SYMBOL_MINUTE,
        "left",
        load="tick_count",
    )
    with_baselines = lookup_join(
        with_baselines, _compute_symbol_baselines(ticks), ["symbol"], "left"
    )
    scores = {
        f"{name}_score": (value - col(f"{name}_centre"))
        / greatest(f"{name}_spread", lit(_MIN_SPREAD[name]))
        for name, value in _feature_columns().items()
    }
    signals = [
        struct(F.abs(f"{name}_score").alias("score"), lit(name).alias("name"))
        for name in _MIN_SPREAD
    ]
    scored = with_baselines.withColumns(scores).withColumn(
        "strongest", greatest(*signals)
    )
    return scored.select(
        *LOG_ORDER,
        "symbol",
        "event_time",
        "price",
        "volume",
        *scores,
        col("strongest.score").alias("anomaly_score"),
        col("strongest.name").alias("strongest_signal"),
        (col("strongest.score") > threshold).alias("is_anomaly"),
    )


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions to score. `asinh` acts like a logarithm but accepts zero and negative values."""
    latency_ms = micros_between("event_time", "ingestion_timestamp") / 1_000
    return {
        "price": asinh(col("price") * 100),
        "volume": asinh("volume"),
        # Latency of up to one batch interval is expected, so the scale is linear for the first few seconds.
        "latency": when(~col("time_estimated"), asinh(latency_ms / 5_000)),
    }


def _centre_and_spread(feature: str, quantiles: Column) -> list[Column]:
    lower, median, upper = (quantiles[index] for index in range(len(_QUANTILES)))
    # Anomalies tend to be one-sided, so estimate the spread from the narrower side.
    return [
        median.alias(f"{feature}_centre"),
        least(median - lower, upper - median).alias(f"{feature}_spread"),
    ]


def _compute_price_baselines(ticks: DataFrame) -> DataFrame:
    """Compute the rolling median price and the spread around it for each symbol and minute.

    The spread is estimated locally, so that a volatile period is not flagged as a series of anomalies.
    """
    quantiles = percentile_approx(_feature_columns()["price"], _QUANTILES, _ACCURACY)
    minute_stats = ticks.groupBy("window_start", *SYMBOL_DAY).agg(
        *_centre_and_spread("price", quantiles), tick_count()
    )
    day_window = Window.partitionBy(*SYMBOL_DAY)
    rolling_window = day_window.orderBy("window_start").rowsBetween(
        -_NEIGHBOURING_MINUTES, _NEIGHBOURING_MINUTES
    )
    centres = sort_array(collect_list("price_centre").over(rolling_window))
    median_abs_deviation = percentile_approx(
        F.abs(col("price_centre") - col("going")), 0.5, _ACCURACY
    )
    return minute_stats.withColumn(
        "going", get(centres, shiftright(size(centres), 1))
    ).select(
        *SYMBOL_MINUTE,
        "tick_count",
        col("going").alias("price_centre"),
        greatest(
            F.max("price_spread").over(rolling_window),
            median_abs_deviation.over(day_window),
        ).alias("price_spread"),
    )


def _compute_symbol_baselines(ticks: DataFrame) -> DataFrame:
    """Compute per-symbol trade size and latency baselines, shrunk towards the market baseline when ticks are sparse."""
    bins = {
        name: rint(_feature_columns()[name] / _BIN_WIDTH) * _BIN_WIDTH
        for name in ("volume", "latency")
    }
    histogram = ticks.withColumns(bins).groupBy("symbol", *bins).count()
    baseline_aggs = [
        agg
        for name in bins
        for agg in _centre_and_spread(name, percentile(name, _QUANTILES, col("count")))
    ]
    symbol_baselines = materialize(
        histogram.groupBy("symbol").agg(F.sum("count").alias("ticks"), *baseline_aggs),
        "norms",
    )

    stat_cols = symbol_baselines.columns[2:]
    market_baseline = symbol_baselines.agg(
        struct(*[percentile(name, 0.5, col("ticks")).alias(name) for name in stat_cols])
    ).scalar()
    weight = col("ticks") / (col("ticks") + _MIN_TICKS_FOR_BASELINE)
    blended = [
        coalesce(
            weight * col(name) + (1 - weight) * col(f"market.{name}"),
            col(f"market.{name}"),
        ).alias(name)
        for name in stat_cols
    ]
    return symbol_baselines.withColumn("market", market_baseline).select(
        "symbol", *blended
    )
