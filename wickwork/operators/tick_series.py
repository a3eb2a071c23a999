"""Per-symbol time series metrics over ordered ticks, all computed with `RangeSlices`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lag,
    lead,
    log,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wickwork.functions.prices import integer_divide
from wickwork.functions.times import micros_between, utc_date
from wickwork.operators.candles import ohlcv
from wickwork.operators.ordering import ROWS_PER_SLICE, RangeSlices, max_of, sum_of
from wickwork.schemas import SYMBOL_DAY, TIME_ORDER

BAR_VOLUME = 50_000


def daily_slices(
    ticks: DataFrame, value_cols: list[str], rows_per_slice: int
) -> RangeSlices:
    """Split ticks into time-ordered slices per symbol and day, keeping only the given value columns."""
    rows = ticks.select("symbol", *TIME_ORDER, *value_cols)
    return RangeSlices(
        rows, SYMBOL_DAY, TIME_ORDER, rows_per_slice, trade_date=utc_date("event_time")
    )


def running_vwap(ticks: DataFrame, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Compute cumulative volume and VWAP at each tick, per symbol and day. Expects deduplicated ticks."""
    volume = col("volume").cast("long")
    turnover = col("price") * volume
    slices = daily_slices(ticks, ["event_id", "price", "volume"], rows_per_slice)
    cum_volume = col("volume_before") + volume
    return slices.with_earlier(
        volume_before=sum_of(volume), turnover_before=sum_of(turnover)
    ).select(
        "event_id",
        "symbol",
        "event_time",
        "price",
        cum_volume.alias("cum_volume"),
        try_divide(col("turnover_before") + turnover, cum_volume).alias("vwap"),
    )


def time_weighted_prices(
    ticks: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Compute daily TWAP per symbol, weighting each price by the time until the next tick.

    `twap` is null for a day whose ticks all have the same timestamp.
    """
    slices = daily_slices(ticks, ["price"], rows_per_slice)
    duration_micros = micros_between("previous.event_time", "event_time")
    return (
        slices.with_earlier(previous=max_of(struct(*TIME_ORDER, "price")))
        .groupBy(*SYMBOL_DAY)
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            try_divide(
                F.sum(col("previous.price") * duration_micros), F.sum(duration_micros)
            ).alias("twap"),
        )
    )


def volume_bars(
    ticks: DataFrame, bar_volume: int = BAR_VOLUME, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Aggregate deduplicated ticks into volume bars. Ticks aren't split, so bar numbers can have gaps."""
    slices = RangeSlices(
        ticks.select("symbol", *TIME_ORDER, "price", "volume"),
        ["symbol"],
        TIME_ORDER,
        rows_per_slice,
    )
    return (
        slices.with_earlier(volume_before=sum_of(col("volume")))
        .withColumn("place", slices.place())
        .groupBy(
            "symbol", integer_divide(col("volume_before"), bar_volume).alias("bar_no")
        )
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            *ohlcv(["place"]),
        )
    )


def realized_volatility(
    ticks: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Compute daily volatility (root sum of squared log returns) and uptick/downtick counts per symbol.

    Returns are pre-aggregated per slice. Returns across slice boundaries use each slice's first and last price.
    """
    slices = daily_slices(ticks, ["price"], rows_per_slice)
    price, log_return = col("price"), col("move")
    slice_stats = (
        slices.rows.withColumns(
            {
                "move": log(price / lag(price).over(slices.within())),
                "is_last": lead(price).over(slices.within()).isNull(),
            }
        )
        .groupBy(*slices.slice_keys)
        .agg(
            F.sum("copies").alias("ticks"),
            F.max(when(log_return.isNull(), price)).alias("first_price"),
            F.max(when(col("is_last"), price)).alias("last_price"),
            count_if(log_return > 0).alias("ups"),
            count_if(log_return < 0).alias("downs"),
            zeroifnull(F.sum(log_return * log_return)).alias("squares"),
            F.max(F.abs(log_return)).alias("largest"),
        )
    )
    boundary_return = log(col("first_price") / lag("last_price").over(slices.across()))
    return (
        slice_stats.withColumn("move", zeroifnull(boundary_return))
        .groupBy(*SYMBOL_DAY)
        .agg(
            F.sum("ticks").alias("tick_count"),
            (F.sum("ups") + count_if(log_return > 0)).alias("up_ticks"),
            (F.sum("downs") + count_if(log_return < 0)).alias("down_ticks"),
            sqrt(F.sum(col("squares") + log_return * log_return)).alias("volatility"),
            F.max(greatest("largest", F.abs(log_return))).alias("max_abs_return"),
        )
    )
