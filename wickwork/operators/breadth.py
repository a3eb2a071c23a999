"""Per-minute market breadth: advancing and declining symbols relative to their open, and a median price index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    lead,
    median,
    sequence,
    timestamp_seconds,
    unix_date,
)

from wickwork.functions.times import DAY, MINUTE, window_index
from wickwork.operators.candles import ohlc
from wickwork.schemas import SYMBOL_DAY


def market_breadth(ticks: DataFrame) -> DataFrame:
    """Compute market breadth for each minute with a tick, across all symbols that have traded so far that day.

    Inactive symbols are forward-filled with their last price. Ticks are aggregated to minute candles first, so the
    forward fill produces at most one row per symbol and minute of the day, regardless of the number of ticks.
    """
    candles = ticks.groupBy(
        window_index("event_time", MINUTE).alias("traded"), *SYMBOL_DAY
    ).agg(*ohlc())
    day_window = Window.partitionBy(*SYMBOL_DAY).orderBy("traded")
    next_midnight = (unix_date("trade_date").cast("long") + 1) * (DAY // MINUTE)
    price_intervals = candles.withColumns(
        {
            "open": first("open").over(day_window),
            "until": coalesce(lead("traded").over(day_window), next_midnight),
        }
    )
    price, day_open = col("close"), col("open")
    return (
        price_intervals.withColumn(
            "minute", explode(sequence("traded", col("until") - 1))
        )
        .groupBy(timestamp_seconds(col("minute") * MINUTE).alias("window_start"))
        .agg(
            count("*").alias("symbol_count"),
            count_if(price > day_open).alias("advancing"),
            count_if(price < day_open).alias("declining"),
            count_if(price == day_open).alias("unchanged"),
            (100 * median(price / day_open)).alias("index_level"),
            bool_or(col("minute") == col("traded")).alias("has_tick"),
        )
        .filter("has_tick")
        .drop("has_tick")
    )
