"""Market analytics on the ticks of listed symbols."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.operators import breadth, drawdown, indicators, returns, tick_series
from wickwork.operators.candles import daily_candles
from wickwork.operators.clipping import clip_prices
from wickwork.operators.correlations import (
    group_correlated_symbols,
    compute_correlations,
)
from wickwork.operators.quantiles import value_area
from wickwork.operators.ticks import clean_ticks, priced_ticks, traded_ticks
from wickwork.schemas import TIME_ORDER
from wickwork.sources.dataset import Dataset
from wickwork.sources.scratch import materialize


def _load_priced_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return priced_ticks(data.bronze, data.listed)


def _compute_correlations(data: Dataset) -> DataFrame:
    return compute_correlations(
        returns.period_returns(priced_ticks(data.bronze, data.listed)),
        data.listed.count(),
    )


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative volume and VWAP at each clean tick, per symbol and day."""
    data = Dataset(spark, data_dir)
    ticks = clean_ticks(data.bronze, data.listed).select(
        "event_id", "symbol", *TIME_ORDER, "price", "volume"
    )
    return tick_series.running_vwap(materialize(ticks, "ticks"))


def time_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily time-weighted average price, which isn't biased by tick bursts or duplicates."""
    return tick_series.time_weighted_prices(_load_priced_ticks(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from its tick-to-tick returns."""
    return tick_series.realized_volatility(_load_priced_ticks(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's largest peak-to-trough price decline."""
    return drawdown.max_drawdown(_load_priced_ticks(spark, data_dir))


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands on minute closes: a 20-period moving average plus or minus two standard deviations."""
    return indicators.moving_average_bands(_load_priced_ticks(spark, data_dir))


def ema_trend_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of minute closes, and the resulting trend signal."""
    return indicators.ema_signals(_load_priced_ticks(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top ten gainers, losers and most traded symbols."""
    data = Dataset(spark, data_dir)
    return indicators.top_movers(daily_candles(clean_ticks(data.bronze, data.listed)))


def bad_price_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip price outliers that pass the fixed range check, and return each day's cleaned price range."""
    return clip_prices(_load_priced_ticks(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the volume-weighted 15th, 50th and 85th price percentiles per symbol and day."""
    data = Dataset(spark, data_dir)
    return value_area(traded_ticks(data.bronze, data.listed))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of 30-minute returns between listed symbols."""
    return _compute_correlations(Dataset(spark, data_dir))


def correlated_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols with correlated returns, so that their alerts can be treated as one event."""
    data = Dataset(spark, data_dir)
    return group_correlated_symbols(_compute_correlations(data), data.listed)


def symbol_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each symbol's returns on the rest of the market, to separate systematic from idiosyncratic moves."""
    return returns.market_betas(
        returns.period_returns(_load_priced_ticks(spark, data_dir))
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a median price index per minute, and count the symbols above and below their daily open."""
    return breadth.market_breadth(_load_priced_ticks(spark, data_dir))
