"""Spread alert analysis: lineage, threshold tuning and post-alert returns."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    last,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from wickwork.functions.prices import to_decimal_price, spread_pct, total_cents
from wickwork.functions.times import DAY, MINUTE, window_index
from wickwork.operators.candles import (
    minute_ranges,
    price_range,
    tick_count,
    with_alert,
)
from wickwork.operators.joins import lookup_join
from wickwork.schemas import SYMBOL_MINUTE, TIME_ORDER

SWEEP_WINDOW_MINUTES = (1, 5, 15)
SWEEP_THRESHOLDS_PCT = (1, 2, 3, 5, 10)
HORIZON_MINUTES = (1, 5, 30)
SPIKE_PCT = 3


def alerts_with_lineage(ticks: DataFrame) -> DataFrame:
    """Return each alerting minute with the Kafka partition and offset of the first ticks at its high and low."""
    sort_key = struct(*TIME_ORDER).alias("place")
    extremes = ticks.groupBy("window_start", "symbol").agg(
        F.min(struct((-col("price")).alias("negated_price"), sort_key)).alias("top"),
        F.min(struct("price", sort_key)).alias("bottom"),
    )
    ranges = extremes.withColumns(
        {"high": -col("top.negated_price"), "low": col("bottom.price")}
    )
    alerts = with_alert(ranges).filter("alert")
    return alerts.select(
        *SYMBOL_MINUTE,
        "high",
        "low",
        "spread_pct",
        col("top.place.kafka_partition").alias("high_partition"),
        col("top.place.kafka_offset").alias("high_offset"),
        col("bottom.place.kafka_partition").alias("low_partition"),
        col("bottom.place.kafka_offset").alias("low_offset"),
        when(col("bottom.place") < col("top.place"), "up")
        .otherwise("down")
        .alias("direction"),
    )


def sweep_thresholds(
    ticks: DataFrame,
    window_minutes: Sequence[int] = SWEEP_WINDOW_MINUTES,
    thresholds_pct: Sequence[int] = SWEEP_THRESHOLDS_PCT,
) -> DataFrame:
    """Count the alerts that each window length and threshold would have raised, in one pass over the ticks."""
    param_grid = list(product(window_minutes, thresholds_pct))
    window_length = col("window_minutes")
    spread = col("spread_pct")
    candles = (
        ticks.groupBy("symbol", window_index("event_time", MINUTE).alias("minute"))
        .agg(*price_range())
        .withColumn("window_minutes", explode(lit(list(window_minutes))))
        .groupBy("symbol", window_length, floor(col("minute") / window_length))
        .agg(F.max("high").alias("high"), F.min("low").alias("low"))
        .withColumn("spread_pct", spread_pct())
    )
    counts_by_symbol = candles.groupBy("symbol", window_length).agg(
        count("*").alias("candles"),
        *[count_if(spread > pct).alias(f"over_{pct}") for pct in thresholds_pct],
    )
    # A global aggregation returns one row even for empty input, so every combination is always reported.
    results = [
        struct(
            lit(minutes).alias("window_minutes"),
            lit(pct).alias("threshold_pct"),
            zeroifnull(F.sum(when(window_length == minutes, col("candles")))).alias(
                "candle_count"
            ),
            zeroifnull(F.sum(when(window_length == minutes, col(f"over_{pct}")))).alias(
                "alert_count"
            ),
            count_if((window_length == minutes) & (col(f"over_{pct}") > 0)).alias(
                "symbols_alerted"
            ),
        )
        for minutes, pct in param_grid
    ]
    return counts_by_symbol.agg(array(*results).alias("results")).select(
        inline("results")
    )


def post_alert_returns(
    ticks: DataFrame, horizons: Sequence[int] = HORIZON_MINUTES
) -> DataFrame:
    """Compute the forward return from each alerting minute's close to the last known price at each horizon.

    Horizons end on minute boundaries, so the lookup uses minute candles. The window is partitioned by day, and
    each partition also includes the first minutes of the following days to cover horizons that cross midnight.
    """
    minute = col("minute")
    minutes_per_day = DAY // MINUTE
    candle_day = floor(minute / minutes_per_day)
    last_tick = F.max(struct(*TIME_ORDER, "price")).alias("last_tick")
    candles = (
        minute_ranges(ticks, last_tick)
        .withColumn("minute", window_index("window_start", MINUTE))
        .withColumn(
            "day",
            explode(
                sequence(floor((minute - max(horizons)) / minutes_per_day), candle_day)
            ),
        )
    )
    day_window = Window.partitionBy("symbol", "day").orderBy("minute")
    outcomes = [
        struct(
            lit(horizon).alias("horizon_minutes"),
            last("last_tick").over(day_window.rangeBetween(0, horizon)).alias("later"),
        )
        for horizon in horizons
    ]
    close = col("last_tick.price")
    later_price = col("later.price")
    return (
        candles.withColumn("outcomes", array(*outcomes))
        .filter(col("alert") & (col("day") == candle_day))
        .select(*SYMBOL_MINUTE, "last_tick", inline("outcomes"))
        .select(
            *SYMBOL_MINUTE,
            "horizon_minutes",
            close.alias("close"),
            later_price.alias("later_price"),
            col("later.event_time").alias("later_time"),
            ((later_price - close) / close * 100).alias("return_pct"),
        )
    )


def find_spike_ticks(ticks: DataFrame, threshold_pct: int = SPIKE_PCT) -> DataFrame:
    """Return ticks priced more than `threshold_pct` percent above their minute's mean price (`window_avg`).

    The comparison is cross-multiplied to keep it exact. Only minutes whose high is a spike are joined back.
    """

    def is_spike(price_col: str):
        cents = (to_decimal_price(col(price_col)) * 100).cast("decimal(22,15)")
        return cents * col("tick_count").cast("decimal(11,0)") * 100 > col("cents") * (
            100 + threshold_pct
        )

    sum_cents = total_cents(col("price")).cast("decimal(34,15)")
    aggs = (sum_cents.alias("cents"), avg("price").alias("window_avg"), tick_count())
    spike_minutes = (
        ticks.groupBy(*SYMBOL_MINUTE)
        .agg(F.max("price").alias("high"), *aggs)
        .filter(is_spike("high"))
    )
    return (
        lookup_join(ticks, spike_minutes, SYMBOL_MINUTE)
        .filter(is_spike("price"))
        .select(*ticks.columns, "window_avg")
    )
