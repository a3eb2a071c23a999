"""Measure distribution drift in each symbol's trade sizes and latencies, which static range checks miss."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lag, lead, struct, when

from wickwork.functions.rules import VOLUME_RANGE, in_range
from wickwork.functions.times import utc_date
from wickwork.operators.joins import lookup_join
from wickwork.operators.ordering import ROWS_PER_SLICE, RangeSlices, sum_of
from wickwork.operators.timeliness import with_latency
from wickwork.sources.scratch import materialize

_DAY_KEYS = ["symbol", "measure", "ingestion_date"]


def measure_distribution_shifts(
    bronze: DataFrame, listed_symbols: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Compute the `distance` to the previous date with data, per listed symbol, measure and ingestion date.

    The distance is the exact two-sample Kolmogorov-Smirnov statistic: the maximum absolute difference between
    the two dates' empirical CDFs. Rows are pre-aggregated by value, and cumulative sums are computed in slices.
    """
    volume = (
        when(in_range("volume", VOLUME_RANGE), col("volume"))
        .cast("long")
        .alias("volume")
    )
    ingestion_date = utc_date("ingestion_timestamp").alias("ingestion_date")
    listed_ticks = lookup_join(bronze, listed_symbols, ["symbol"], "left_semi")
    measures = with_latency(listed_ticks).select(
        "symbol", ingestion_date, volume, "latency_ms"
    )
    unpivoted = measures.unpivot(["symbol", "ingestion_date"], None, "measure", "value")
    value_counts = unpivoted.groupBy(*_DAY_KEYS, "value").agg(
        count("value").alias("weight")
    )
    histogram = materialize(value_counts.filter(col("weight") > 0), "values")

    date_window = Window.partitionBy("symbol", "measure").orderBy("ingestion_date")
    daily_counts = (
        histogram.groupBy(*_DAY_KEYS)
        .agg(F.sum("weight").alias("value_count"))
        .withColumns(
            {
                "baseline_date": lag("ingestion_date").over(date_window),
                "baseline_count": lag("value_count").over(date_window),
                "next_date": lead("ingestion_date").over(date_window),
                "next_count": lead("value_count").over(date_window),
            }
        )
    )
    daily_counts = materialize(daily_counts, "value-days")

    # Scale both CDFs by the product of the sample sizes, so their difference is a running sum of integers.
    weight = col("weight").cast("decimal(14,0)")
    contributions = array(
        struct("ingestion_date", (weight * col("baseline_count")).alias("step")),
        struct(
            col("next_date").alias("ingestion_date"),
            (-weight * col("next_count")).alias("step"),
        ),
    )
    steps = lookup_join(histogram, daily_counts, _DAY_KEYS).select(
        "symbol", "measure", "value", inline(contributions)
    )
    steps = (
        steps.filter(col("step").isNotNull())
        .groupBy(*_DAY_KEYS, "value")
        .agg(F.sum("step").alias("step"))
    )
    steps = materialize(steps, "share-steps")
    cdf_diffs = RangeSlices(steps, _DAY_KEYS, ["value"], rows_per_slice).with_earlier(
        gap=sum_of(col("step"))
    )
    max_diffs = cdf_diffs.groupBy(*_DAY_KEYS).agg(
        F.max(F.abs("gap")).cast("double").alias("gap")
    )
    distance = col("gap") / (col("value_count").cast("double") * col("baseline_count"))
    return daily_counts.join(max_diffs, _DAY_KEYS, "left").select(
        *_DAY_KEYS,
        "value_count",
        "baseline_date",
        "baseline_count",
        distance.alias("distance")
    )
