"""OHLCV candle aggregation from ticks and from finer-grained candles.

Every candle field is a built-in aggregate, so ticks are partially aggregated before the shuffle and a
skewed symbol or minute produces at most one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
)

from wickwork.functions.prices import (
    ALERT_THRESHOLD_PCT,
    is_finite,
    mean_price,
    rough_total,
    rounded_mean,
    spread_pct,
    total_cents,
)
from wickwork.functions.times import (
    DAY,
    MINUTE,
    floor_time,
    window_index,
    add_seconds,
    utc_date,
)
from wickwork.schemas import SYMBOL_DAY, SYMBOL_MINUTE, TIME_ORDER

OHLC = ("open", "high", "low", "close")
OHLCV = (*OHLC, "volume", "tick_count")
ROLLUP_MINUTES = (5, 60, 1440)

_FRAGMENT_PRICES = ("open_price", "high_price", "low_price", "close_price", "sum_price")


def price_range() -> list[Column]:
    """Return tick aggregates for `high` and `low`."""
    return [F.max("price").alias("high"), F.min("price").alias("low")]


def closing_price(order: Sequence[str] = TIME_ORDER) -> Column:
    """Return the tick aggregate for `close`, the last price in the given order."""
    return max_by("price", struct(*order)).alias("close")


def ohlc(order: Sequence[str] = TIME_ORDER) -> list[Column]:
    """Return tick aggregates for the open, high, low and close prices."""
    return [
        min_by("price", struct(*order)).alias("open"),
        *price_range(),
        closing_price(order),
    ]


def tick_count() -> Column:
    """Return the tick aggregate for `tick_count`."""
    return count("*").alias("tick_count")


def ohlcv(order: Sequence[str] = TIME_ORDER) -> list[Column]:
    """Return tick aggregates for the `OHLCV` columns. For arrival order, order by position instead of time."""
    return [*ohlc(order), F.sum("volume").alias("volume"), tick_count()]


def avg_price() -> Column:
    """Return the tick aggregate for `avg_price`, rounded exactly to 2 decimal places."""
    return mean_price(col("price"), count("*")).alias("avg_price")


def merged_ohlcv(open_order: Column | str, close_order: Column | str) -> list[Column]:
    """Return aggregates that merge the `OHLCV` columns of candles, picking open and close by the given sort keys."""
    return [
        min_by("open", open_order).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", close_order).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("tick_count").alias("tick_count"),
    ]


def price_totals(price_col: str = "price") -> list[Column]:
    """Return the price sums needed for an exact mean of merged candles, where a mean of means would be wrong."""
    return [
        rough_total(col(price_col)).alias("rough_total"),
        total_cents(col(price_col)).alias("cents"),
    ]


def merged_price_totals() -> list[Column]:
    """Return aggregates that sum the `price_totals` columns across candles."""
    return [F.sum(name).alias(name) for name in ("rough_total", "cents")]


def avg_price_from_totals() -> Column:
    """Compute `avg_price` from a candle's `price_totals` columns."""
    return rounded_mean(col("rough_total"), col("cents"), col("tick_count")).alias(
        "avg_price"
    )


def with_alert(
    candles: DataFrame, threshold_pct: float = ALERT_THRESHOLD_PCT
) -> DataFrame:
    """Add `spread_pct` and `alert`. The rounded spread is compared, so 3.004 percent doesn't exceed 3."""
    return candles.withColumn("spread_pct", spread_pct()).withColumn(
        "alert", col("spread_pct") > threshold_pct
    )


def candles(
    ticks: DataFrame,
    window_seconds: int = MINUTE,
    order: Sequence[str] = TIME_ORDER,
    threshold_pct: float = ALERT_THRESHOLD_PCT,
) -> DataFrame:
    """Build one candle per symbol and non-empty window, with mean price, spread and alert flag."""
    aggregated = (
        ticks.withColumn("window_start", floor_time("event_time", window_seconds))
        # The aggregation sorts by its grouping keys, which is faster with the more selective key first.
        .groupBy("window_start", "symbol").agg(*ohlcv(order), avg_price())
    )
    window_end = add_seconds("window_start", window_seconds).alias("window_end")
    return with_alert(
        aggregated.select(*SYMBOL_MINUTE, window_end, *OHLCV, "avg_price"),
        threshold_pct,
    )


def closing_prices(ticks: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Return the last price per symbol and non-empty window. `period` is the window index."""
    return ticks.groupBy(
        window_index("event_time", window_seconds).alias("period"), "symbol"
    ).agg(closing_price())


def minute_ranges(ticks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute high, low, tick count, spread, alert flag and any extra aggregates per symbol and minute."""
    return with_alert(
        ticks.groupBy("window_start", "symbol").agg(
            *price_range(), tick_count(), *extra_aggs
        )
    )


def daily_candles(ticks: DataFrame, order: Sequence[str] = TIME_ORDER) -> DataFrame:
    """Build one candle per symbol and UTC date, with mean price, spread and volume-weighted average price."""
    vwap = try_divide(F.sum(col("price") * col("volume")), F.sum("volume"))
    aggregated = ticks.groupBy(*SYMBOL_DAY).agg(
        *ohlcv(order), avg_price(), vwap.alias("vwap")
    )
    return aggregated.select(
        *SYMBOL_DAY, *OHLCV, "avg_price", spread_pct().alias("spread_pct"), "vwap"
    )


def with_previous_close(daily: DataFrame) -> DataFrame:
    """Add `prev_close`, the symbol's close on its previous available date in the given daily candles."""
    return daily.withColumn(
        "prev_close",
        lag("close").over(Window.partitionBy("symbol").orderBy("trade_date")),
    )


def build_mergeable_candles(
    ticks: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Build candles that store the sort keys of their first and last ticks, so later ticks can be merged in."""
    tick = struct(*order, "price")
    boundary_ticks = (F.min(tick).alias("first_tick"), F.max(tick).alias("last_tick"))
    return (
        ticks.groupBy(*keys)
        .agg(
            *boundary_ticks,
            *price_range(),
            F.sum("volume").alias("volume"),
            tick_count(),
            *extra_aggs,
        )
        .withColumns({"open": col("first_tick.price"), "close": col("last_tick.price")})
    )


def merge_candles(
    partial_candles: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge candles from `build_mergeable_candles`. The result matches aggregating all their ticks at once."""
    boundary_ticks = (
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
    )
    return partial_candles.groupBy(*keys).agg(
        *merged_ohlcv("first_tick", "last_tick"), *boundary_ticks, *extra_aggs
    )


def _is_usable_fragment() -> Column:
    finite_checks = [
        col(name).isNotNull() & is_finite(col(name)) for name in _FRAGMENT_PRICES
    ]
    return least(col("tick_count") > 0, *finite_checks)


def _as_candles(fragments: DataFrame) -> DataFrame:
    return fragments.withColumnsRenamed({f"{name}_price": name for name in OHLC})


def merge_fragments(fragments: DataFrame) -> DataFrame:
    """Deduplicate fragments (partial aggregates) and merge them into one candle per symbol and minute.

    Empty and invalid fragments are ignored. A minute with no usable fragments gets null OHLC prices and
    zero volume, tick count and mean price.
    """
    is_usable = _is_usable_fragment()
    value_cols = (*_FRAGMENT_PRICES, "fragment_id", "volume", "tick_count")
    mean = mean_price(col("sum_price"), F.sum("tick_count"))
    merged = (
        _as_candles(
            fragments.distinct().withColumns(
                {name: when(is_usable, col(name)) for name in value_cols}
            )
        )
        .groupBy(*SYMBOL_MINUTE)
        .agg(*merged_ohlcv("fragment_id", "fragment_id"), mean.alias("avg_price"))
    )
    return with_alert(merged.fillna(0, ["volume", "tick_count", "avg_price"]))


def minutes_from_fragments(fragments: DataFrame) -> DataFrame:
    """Build minute candles for `roll_up` from the deduplicated usable fragments."""
    return (
        _as_candles(fragments.filter(_is_usable_fragment()).distinct())
        .groupBy("window_start", "symbol")
        .agg(*merged_ohlcv("fragment_id", "fragment_id"), *price_totals("sum_price"))
    )


def minutes_from_ticks(ticks: DataFrame) -> DataFrame:
    """Build minute candles for `roll_up` from ticks."""
    return ticks.groupBy("window_start", "symbol").agg(*ohlcv(), *price_totals())


def roll_up(
    minute_candles: DataFrame, intervals: Sequence[int] = ROLLUP_MINUTES
) -> DataFrame:
    """Roll up candles to each of `intervals`, given in minutes. Expects one candle per symbol and minute."""
    buckets = [
        struct(
            lit(interval).alias("interval_minutes"),
            floor_time("window_start", interval * MINUTE).alias("bucket_start"),
        )
        for interval in intervals
    ]
    return (
        minute_candles.select("*", inline(array(*buckets)))
        .groupBy("interval_minutes", "symbol", "bucket_start")
        .agg(*merged_ohlcv("window_start", "window_start"), *merged_price_totals())
        .select(
            "interval_minutes",
            "symbol",
            "bucket_start",
            *OHLCV,
            avg_price_from_totals(),
        )
    )


def daily_history(fragments: DataFrame, ticks: DataFrame) -> DataFrame:
    """Build a single daily candle series from archived fragments and retained ticks.

    If both cover a minute, the fragments take precedence because late-arriving ticks cover only part of it.
    """
    archived = minutes_from_fragments(fragments)
    recent = minutes_from_ticks(ticks).join(archived, list(SYMBOL_MINUTE), "left_anti")
    daily = roll_up(archived.unionByName(recent), [DAY // MINUTE])
    return with_previous_close(
        daily.select(
            "symbol", utc_date("bucket_start").alias("trade_date"), *OHLCV, "avg_price"
        )
    )


def forward_fill_candles(ticks: DataFrame) -> DataFrame:
    """Build a gap-free minute series between each symbol's first and last tick of the day.

    Minutes without ticks are forward-filled with the latest close; `idle_minutes` is the age of that close.
    """
    minute_candles = ticks.groupBy("window_start", *SYMBOL_DAY).agg(
        *ohlc(), tick_count()
    )
    minute = window_index("window_start", MINUTE)
    next_minute = lead(minute).over(
        Window.partitionBy(*SYMBOL_DAY).orderBy("window_start")
    )
    idle_minutes = col("idle_minutes")
    return (
        minute_candles.withColumn(
            "gap", coalesce(next_minute - minute - 1, lit(0)).cast("int")
        )
        .withColumn("idle_minutes", explode(sequence(lit(0), "gap")))
        .select(
            "symbol",
            add_seconds("window_start", idle_minutes * MINUTE).alias("window_start"),
            *[
                when(idle_minutes == 0, col(name)).otherwise(col("close")).alias(name)
                for name in OHLC
            ],
            when(idle_minutes == 0, col("tick_count")).otherwise(0).alias("tick_count"),
            idle_minutes,
        )
    )
