"""Compute half-hourly log returns and each symbol's beta against the rest of the market."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    log,
    regr_intercept,
    regr_slope,
    regr_sxx,
    regr_sxy,
    regr_syy,
    try_divide,
    when,
)

from wickwork.functions.times import MINUTE
from wickwork.operators.candles import closing_prices

RETURN_SECONDS = 30 * MINUTE
MIN_BETA_OBSERVATIONS = 5

# Differences in returns below this tolerance are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-15


def period_returns(ticks: DataFrame, period_seconds: int = RETURN_SECONDS) -> DataFrame:
    """Compute close-to-close log returns per symbol, skipping periods whose previous period has no ticks."""
    close, shift = col("close"), col("shift")
    log_return = log(F.max(when(shift == 0, close)) / F.max(when(shift == 1, close)))
    return (
        closing_prices(ticks, period_seconds)
        .withColumn("shift", explode(lit([0, 1])))
        .groupBy("symbol", (col("period") + shift).alias("period"))
        .agg(log_return.alias("log_return"))
        .filter(col("log_return").isNotNull())
    )


def market_betas(returns: DataFrame) -> DataFrame:
    """Regress each symbol's returns on the mean return of all the other symbols in the same periods."""
    period_window = Window.partitionBy("period")
    asset = col("log_return")
    market = col("market")
    peer_mean = try_divide(
        F.sum(asset).over(period_window) - asset, count("*").over(period_window) - 1
    )
    r_squared = try_divide(
        regr_sxy(asset, market) ** 2, regr_sxx(asset, market) * regr_syy(asset, market)
    )
    variation_checks = [
        F.max(series) - F.min(series) > _ROUNDING_TOLERANCE
        for series in (asset, market)
    ]
    return (
        returns.withColumn("market", peer_mean)
        .filter(market.isNotNull())
        .groupBy("symbol")
        .agg(
            count("*").alias("observations"),
            regr_slope(asset, market).alias("beta"),
            regr_intercept(asset, market).alias("alpha"),
            r_squared.alias("r_squared"),
            least(*variation_checks).alias("both_vary"),
        )
        .filter(col("both_vary") & (col("observations") >= MIN_BETA_OBSERVATIONS))
        .drop("both_vary")
    )
