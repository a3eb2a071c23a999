"""Technical indicators over minute closes and daily candles.

Indicators that depend on a symbol's full history are partitioned by day. State from earlier days is computed
from one summary row per day, so no task processes more than a day of a symbol's minutes.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    desc,
    element_at,
    flatten,
    floor,
    inline,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    stddev_pop,
    struct,
    timestamp_seconds,
    when,
)

from wickwork.functions.prices import percent_change
from wickwork.functions.times import DAY, MINUTE
from wickwork.operators.candles import closing_prices

BAND_CANDLES = 20
BAND_DEVIATIONS = 2
EMA_SPANS = (12, 26)
TREND_BAND = (0.9999, 1.0001)
LEADERBOARD_SIZE = 10

_MINUTES_PER_DAY = DAY // MINUTE
# exp(_MAX_EXPONENT) times any price does not overflow a double.
_MAX_EXPONENT = 600


def _window_start() -> Column:
    return timestamp_seconds(col("period") * MINUTE).alias("window_start")


def moving_average_bands(
    ticks: DataFrame, length: int = BAND_CANDLES, num_stddevs: float = BAND_DEVIATIONS
) -> DataFrame:
    """Compute Bollinger Bands over each symbol's last `length` minute closes; null until the window is full."""
    minutes = closing_prices(ticks).withColumn(
        "day", floor(col("period") / _MINUTES_PER_DAY)
    )

    def take_latest(candles: Column) -> Column:
        return F.slice(sort_array(candles, asc=False), 1, length - 1)

    preceding_days = (
        Window.partitionBy("symbol").orderBy("day").rowsBetween(-length, -1)
    )
    lookback_rows = (
        minutes.groupBy("symbol", "day")
        .agg(take_latest(collect_list(struct("period", "close"))).alias("tail"))
        .withColumn(
            "lead_in", take_latest(flatten(collect_list("tail").over(preceding_days)))
        )
        .select("symbol", "day", inline("lead_in"))
    )
    rolling_window = (
        Window.partitionBy("symbol", "day").orderBy("period").rowsBetween(1 - length, 0)
    )
    mean = when(
        count("*").over(rolling_window) == length, avg("close").over(rolling_window)
    )
    margin = stddev_pop("close").over(rolling_window) * num_stddevs
    return (
        minutes.withColumn("is_own", lit(True))
        .unionByName(lookback_rows.withColumn("is_own", lit(False)))
        .withColumns(
            {
                "moving_avg": mean,
                "upper_band": mean + margin,
                "lower_band": mean - margin,
            }
        )
        .filter("is_own")
        .select(
            "symbol", _window_start(), "close", "moving_avg", "upper_band", "lower_band"
        )
    )


def ema_signals(ticks: DataFrame, spans: tuple[int, int] = EMA_SPANS) -> DataFrame:
    """Compute fast and slow exponential moving averages (EMAs) of minute closes, and their `trend`.

    Spans must be at least 2. An EMA is linear in its initial value: after n closes it equals
    `initial * decay**n + gain`, where the gain depends only on those closes. Decay and gain are computed
    per block of at most one day, then applied to initial values obtained from a fold over the blocks.
    """
    decays = {f"ema_{span}": 1 - 2 / (span + 1) for span in spans}
    block_minutes = min(
        _MINUTES_PER_DAY, int(_MAX_EXPONENT / -math.log(min(decays.values())))
    )
    block_window = Window.partitionBy("symbol", "block").orderBy("period")
    step = col("step")

    def compute_coefficients(decay: float) -> Column:
        cumulative_decay = F.pow(decay, step)
        gain = cumulative_decay * F.sum(
            (1 - decay) * col("close") / cumulative_decay
        ).over(block_window)
        return struct(cumulative_decay.alias("kept"), gain.alias("gain"))

    minutes = (
        closing_prices(ticks)
        .withColumn("block", floor(col("period") / block_minutes))
        .withColumn("step", row_number().over(block_window))
        .withColumns(
            {name: compute_coefficients(decay) for name, decay in decays.items()}
        )
    )
    fast, slow = (_advance(col(f"{name}_start"), col(name)) for name in decays)
    trend = (
        when(fast / slow > TREND_BAND[1], 1)
        .when(fast / slow < TREND_BAND[0], -1)
        .otherwise(0)
    )
    emas = [ema.alias(name) for name, ema in zip(decays, (fast, slow))]
    joined = minutes.join(
        _compute_block_initial_emas(minutes, list(decays)), ["symbol", "block"], "left"
    )
    return joined.select(
        "symbol", _window_start(), "close", *emas, trend.alias("trend")
    )


def _advance(initial_ema: Column, coefficients: Column) -> Column:
    return initial_ema * coefficients["kept"] + coefficients["gain"]


def _compute_block_initial_emas(minutes: DataFrame, ema_names: list[str]) -> DataFrame:
    """Compute each block's initial EMA values by folding over the symbol's block summaries."""
    coefficients = [max_by(name, "step").alias(name) for name in ema_names]
    blocks = minutes.groupBy("symbol", "block").agg(
        min_by("close", "step").alias("first_close"), *coefficients
    )

    def compute_initial_values(name: str) -> Column:
        def append_next(acc: Column, block: Column) -> Column:
            return array_append(acc, _advance(element_at(acc, -1), block[name]))

        return aggregate(
            "blocks", array(col("blocks")[0]["first_close"]), append_next
        ).alias(f"{name}_start")

    return (
        blocks.groupBy("symbol")
        .agg(
            sort_array(collect_list(struct("block", "first_close", *ema_names))).alias(
                "blocks"
            )
        )
        .select("symbol", "blocks.block", *map(compute_initial_values, ema_names))
        .select(
            "symbol",
            inline(arrays_zip("block", *[f"{name}_start" for name in ema_names])),
        )
    )


def top_movers(daily_candles: DataFrame, top_n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Rank the top gainers, losers and most traded symbols per date. Ties are broken by symbol, ascending."""
    change = col("change_pct")
    scores = {
        "gainers": when(change > 0, change),
        "losers": when(change < 0, -change),
        "most_traded": col("volume"),
    }
    entries = [
        struct(lit(board).alias("board"), score.cast("decimal(22,2)").alias("score"))
        for board, score in scores.items()
    ]
    rank_window = Window.partitionBy("trade_date", "board").orderBy(
        desc("score"), "symbol"
    )
    return (
        daily_candles.withColumn(
            "change_pct", percent_change(col("open"), col("close"))
        )
        .select("*", inline(array(*entries)))
        .filter(col("score").isNotNull())
        .select(
            "trade_date",
            "board",
            row_number().over(rank_window).alias("place"),
            "symbol",
            change,
            "volume",
        )
        .filter(col("place") <= top_n)
    )
