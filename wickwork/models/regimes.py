"""Detect calm and turbulent volatility regimes from a symbol's minute candles with a hidden Markov model.

Each state emits a minute's log price range from a normal distribution, and states tend to persist.
One model is fitted per symbol and calendar quarter by expectation maximisation, which tracks gradual
drift and limits a task's input to the minutes in one quarter.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_seconds, trunc, when

from wickwork.functions.prices import range_pct
from wickwork.functions.times import MINUTE, window_index, utc_date
from wickwork.operators.candles import price_range, tick_count
from wickwork.session import shuffle_partitions

# Default threshold above which a range is attributed to an erroneous price.
OUTLIER_RANGE_PCT = 25
MAX_ITERATIONS = 200

# Added before the log transform to avoid log(0) for minutes with no price change.
_RANGE_FLOOR_PCT = 0.1
# The turbulent range must be at least five times the calm range. Otherwise, a symbol that is never
# turbulent would have its calm minutes split across both states.
_MIN_STATE_SEPARATION = math.log(5)
# Transition pseudocounts, which stabilise the estimates for thinly traded symbols.
_PRIOR_TRANSITIONS = np.array([[19.5, 0.5], [1.0, 3.0]])
_PRIOR_VARIANCE = 0.25
_TOLERANCE = 1e-3

_FIT_SCHEMA = "turbulent_probability double, calm_range_pct double, turbulent_range_pct double, masked boolean, converged boolean"


def label_regimes(
    ticks: DataFrame,
    outlier_range_pct: float = OUTLIER_RANGE_PCT,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Label each symbol and minute with ticks as `calm` or `turbulent`, and report each state's typical range.

    A minute whose range exceeds `outlier_range_pct` is `masked`: it is treated as missing, and its label is inferred
    from its neighbours. Pass infinity for cleaned ticks, where such a minute is a real crash. `converged` is false
    if the fit did not converge within `max_iterations`.
    """
    candles = (
        ticks.groupBy("symbol", window_index("event_time", MINUTE).alias("minute"))
        .agg(*price_range(), tick_count())
        .select("symbol", "minute", "tick_count", range_pct().alias("range_pct"))
    )
    window_start = timestamp_seconds(col("minute") * MINUTE)
    fitted = (
        candles.withColumn("quarter", trunc(utc_date(window_start), "quarter"))
        # Fitting is expensive relative to the data size, so stop AQE from coalescing these small partitions.
        .repartition(shuffle_partitions(ticks.sparkSession), "symbol", "quarter")
        .groupBy("symbol", "quarter")
        .applyInArrow(
            lambda quarter_candles: _fit_quarter(
                quarter_candles, outlier_range_pct, max_iterations
            ),
            f"{candles.schema.toDDL()}, {_FIT_SCHEMA}",
        )
    )
    return fitted.select(
        "symbol",
        window_start.alias("window_start"),
        "tick_count",
        "range_pct",
        when(col("turbulent_probability") > 0.5, "turbulent")
        .otherwise("calm")
        .alias("regime"),
        "turbulent_probability",
        "calm_range_pct",
        "turbulent_range_pct",
        "masked",
        "converged",
    )


@dataclass(frozen=True)
class RegimeModel:
    """Two-state HMM (0 = calm, 1 = turbulent). `moves[i, j]` is the one-minute transition probability from i to j."""

    means: np.ndarray
    variance: float
    moves: np.ndarray

    def infer(self, observations: np.ndarray, gaps: np.ndarray) -> np.ndarray:
        """Compute the joint posterior of (previous state, current state) at each step using forward-backward.

        `observations` is NaN for missing values, and `gaps` holds the minutes elapsed since the previous step.
        """
        p_leave_calm = self.moves[0, 1]
        p_leave_turbulent = self.moves[1, 0]
        stationary = np.array([p_leave_turbulent, p_leave_calm]) / (
            p_leave_calm + p_leave_turbulent
        )
        decay = (1 - p_leave_calm - p_leave_turbulent) ** gaps
        transitions = stationary + decay[:, None, None] * (np.eye(2) - stationary)

        neg_log_likelihood = np.nan_to_num(
            (observations[:, None] - self.means) ** 2 / (2 * self.variance)
        )
        likelihood = np.exp(
            -np.minimum(
                neg_log_likelihood - neg_log_likelihood.min(axis=1, keepdims=True), 50
            )
        )
        step_matrices = transitions * likelihood[:, None, :]

        forward = np.vstack(
            [stationary, stationary @ _prefix_products(step_matrices[:-1])]
        )
        backward = np.vstack(
            [
                _prefix_products(step_matrices[:0:-1].swapaxes(1, 2)).sum(axis=1)[::-1],
                np.ones(2),
            ]
        )
        joint = forward[:, :, None] * step_matrices * backward[:, None, :]
        return joint / joint.sum(axis=(1, 2), keepdims=True)


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute the prefix products of 2x2 matrices, up to a scale factor, in O(log n) vectorised steps."""
    products = np.ascontiguousarray(matrices.transpose(1, 2, 0)).copy()
    stride = 1
    while stride < len(matrices):
        left = products[..., :-stride]
        right = products[..., stride:]
        merged = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[..., stride:] = merged / merged.sum(axis=(0, 1))
        stride *= 2
    return products.transpose(2, 0, 1)


def fit_regimes(
    observations: np.ndarray, gaps: np.ndarray, max_iterations: int = MAX_ITERATIONS
) -> tuple[RegimeModel, np.ndarray, bool]:
    """Fit an HMM to one series. Return the model, each step's turbulent probability and a convergence flag."""
    is_observed = ~np.isnan(observations)
    values = observations[is_observed]
    calm_prior_mean = (
        np.quantile(values, 0.25) if is_observed.any() else math.log(_RANGE_FLOOR_PCT)
    )
    prior_means = np.array(
        [calm_prior_mean, calm_prior_mean + 1.5 * _MIN_STATE_SEPARATION]
    )
    model = RegimeModel(
        prior_means,
        _PRIOR_VARIANCE,
        _PRIOR_TRANSITIONS / _PRIOR_TRANSITIONS.sum(axis=1, keepdims=True),
    )

    turbulent_probs = np.ones(len(observations))
    converged = False
    for _ in range(max_iterations):
        joint = model.infer(observations, gaps)
        state_probs = joint.sum(axis=1)
        prev_turbulent_probs = turbulent_probs
        turbulent_probs = state_probs[:, 1]
        if converged := bool(
            np.abs(turbulent_probs - prev_turbulent_probs).max() < _TOLERANCE
        ):
            break
        weights = state_probs[is_observed]
        means = (values @ weights + prior_means) / (weights.sum(axis=0) + 1)
        means[1] = max(means[1], means[0] + _MIN_STATE_SEPARATION)
        variance = (
            (weights * (values[:, None] - means) ** 2).sum() + _PRIOR_VARIANCE
        ) / (len(values) + 1)
        transition_counts = joint[gaps == 1].sum(axis=0) + _PRIOR_TRANSITIONS
        model = RegimeModel(
            means,
            variance,
            transition_counts / transition_counts.sum(axis=1, keepdims=True),
        )
    return model, np.clip(turbulent_probs, 0, 1), converged


def _fit_quarter(
    candles: pa.Table, outlier_range_pct: float, max_iterations: int
) -> pa.Table:
    candles = candles.drop_columns("quarter").sort_by("minute")
    minutes, tick_counts, ranges = (
        candles[name].to_numpy() for name in ("minute", "tick_count", "range_pct")
    )
    observations = np.where(
        (tick_counts > 1) & (ranges <= outlier_range_pct),
        np.log(ranges + _RANGE_FLOOR_PCT),
        np.nan,
    )
    model, turbulent_probs, converged = fit_regimes(
        observations, np.diff(minutes, prepend=minutes[0]), max_iterations
    )
    calm_range, turbulent_range = np.maximum(np.exp(model.means) - _RANGE_FLOOR_PCT, 0)
    return (
        candles.append_column("turbulent_probability", pa.array(turbulent_probs))
        .append_column("calm_range_pct", pa.repeat(calm_range, len(candles)))
        .append_column("turbulent_range_pct", pa.repeat(turbulent_range, len(candles)))
        .append_column("masked", pa.array(ranges > outlier_range_pct))
        .append_column("converged", pa.repeat(converged, len(candles)))
    )
