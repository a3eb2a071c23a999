"""Predict the probability that a symbol triggers the spread alert in the next minute."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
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
    least,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    unix_seconds,
    when,
)

from wickwork.functions.times import DAY, MINUTE, window_index, add_seconds, utc_date
from wickwork.operators.candles import minute_ranges
from wickwork.schemas import SYMBOL_MINUTE
from wickwork.sources.scratch import materialize

# Spreads above this threshold come from erroneous prices and have little predictive value for the next minute.
_OUTLIER_SPREAD_PCT = 15
_LOOKBACK_MINUTES = (1, 3, 6, 30)
_REGULARISATION = 1e-3


def build_minute_examples(ticks: DataFrame) -> DataFrame:
    """Build one example per symbol and minute with ticks, with features (`signals`) and a label (`next_alert`).

    Features use only data available by the end of the minute: its spread and tick count, the timing of its last tick,
    the symbol's earlier alerts that day, and the share of symbols with outlier spreads, which indicates feed incidents.
    """
    spread = col("spread_pct")
    minute = col("minute")
    alert = col("alert")
    is_outlier = spread > _OUTLIER_SPREAD_PCT
    candle_day, prev_minute_day = (
        floor((minute - lag) / (DAY // MINUTE)) for lag in (0, 1)
    )
    candles = (
        minute_ranges(
            ticks, (F.max(unix_seconds("event_time")) % MINUTE).alias("last_second")
        )
        .withColumn(
            "market_share",
            avg(is_outlier.cast("int")).over(Window.partitionBy("window_start")),
        )
        .withColumn("minute", window_index("window_start", MINUTE))
        # Replicate each day's first minute into the previous day's partition to label that day's last minute.
        .withColumn("day", explode(sequence(prev_minute_day, candle_day)))
    )
    day_window = Window.partitionBy("symbol", "day").orderBy("minute")
    log_tick_count = log("tick_count")
    log_spread = when(is_outlier, 0.0).otherwise(log1p(spread))
    last_tick_recency = F.pow(col("last_second") / MINUTE, 4)
    features = [
        log_spread,
        least(log_spread, lit(0.7)),
        alert,
        is_outlier,
        log_tick_count,
        log_tick_count - avg(log_tick_count).over(day_window),
        last_tick_recency,
        last_tick_recency * log_spread,
        sqrt("market_share"),
        sqrt("market_share") * log_tick_count,
        *[
            log1p(count_if(alert).over(day_window.rangeBetween(-lookback, -1)))
            for lookback in _LOOKBACK_MINUTES
        ],
    ]
    return (
        candles.withColumns(
            {
                "signals": array(*[feature.cast("double") for feature in features]),
                "next_alert": count_if(alert).over(day_window.rangeBetween(1, 1)) > 0,
            }
        )
        .filter(col("day") == candle_day)
        .select(*SYMBOL_MINUTE, "signals", "next_alert")
    )


def score_next_minute_alerts(ticks: DataFrame, test_date: date | None) -> DataFrame:
    """Fit a logistic regression on minutes before `test_date` and predict a `probability` for that date's minutes.

    If the training set has only one class, skip fitting and assign every minute the smoothed base rate.
    """
    examples = materialize(build_minute_examples(ticks), "examples").withColumns(
        {
            "features": array_to_vector(col("signals")),
            "label": col("next_alert").cast("double"),
        }
    )
    test_day = lit(test_date).cast("date")
    train_set = examples.filter(
        utc_date(add_seconds("window_start", MINUTE)) < test_day
    )
    test_set = examples.filter(utc_date("window_start") == test_day)

    num_examples, num_positives = train_set.agg(
        count("*"), count_if("next_alert")
    ).first()
    if 0 < num_positives < num_examples:
        model = LogisticRegression(regParam=_REGULARISATION, tol=1e-4).fit(train_set)
        scored = model.transform(test_set).withColumn(
            "probability", vector_to_array(col("probability"))[1]
        )
    else:
        scored = test_set.withColumn(
            "probability", lit((num_positives + 1) / (num_examples + 2))
        )
    return scored.select(*SYMBOL_MINUTE, "next_alert", "probability")
