"""Compute weighted percentiles without collecting all of a group's values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from wickwork.schemas import SYMBOL_DAY
from wickwork.session import shuffle_partitions

VALUE_AREA_PERCENTILES = (15, 50, 85)

_VALUES_PER_BIN_BITS = 10
_POINTS_PER_SHARD = 400
_MAX_SHARDS = 1_024


def exact_percentiles(
    histogram: DataFrame, key: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return, per key, the smallest integer in `value_col` whose cumulative `weight` reaches each percentile.

    `histogram` has one row per key and value, and is read twice. A first pass over coarse bins finds
    the bin containing each percentile. Only those bins, which are bounded in size, are then sorted.
    """
    weight = col("weight")
    # Wrap the join key in a struct to make the join null-safe.
    binned = histogram.withColumn(
        "bin", struct(key, shiftright(value_col, _VALUES_PER_BIN_BITS).alias("number"))
    )
    window = Window.partitionBy(f"bin.{key}")
    bin_threshold = col("percent") * col("total") - col("below") * 100
    target_bins = (
        binned.groupBy("bin")
        .agg(F.sum(weight).alias("weight"))
        .withColumns(
            {
                "total": F.sum(weight).over(window),
                "below": F.sum(weight).over(window.orderBy("bin")) - weight,
            }
        )
        .withColumn("percent", explode(lit(sorted(set(percentiles.values())))))
        .filter((bin_threshold > 0) & (bin_threshold <= weight * 100))
        .select("bin", "percent", bin_threshold.alias("needed"))
    )
    meets_threshold = F.sum(weight).over(
        Window.partitionBy("bin", "percent").orderBy(value_col)
    ) * 100 >= col("needed")
    aggs = [
        F.min(when(col("reached") & (col("percent") == pct), col(value_col))).alias(
            name
        )
        for name, pct in percentiles.items()
    ]
    return (
        binned.join(target_bins, "bin")
        .withColumn("reached", meets_threshold)
        .groupBy(key)
        .agg(*aggs)
    )


def approximate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return, per key, the exact total weight and percentiles with a rank error within 0.25 percent of it.

    Weights must be positive. A group's distinct values are hashed into shards. Each shard is compressed
    to at most 400 points of roughly equal weight, with an error below 1/400 of the shard's weight, and
    only these points are merged.
    """
    weight = col(weight_col)
    num_shards = min(shuffle_partitions(df.sparkSession), _MAX_SHARDS)

    def cumulative_share(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols)
        return F.sum(weight).over(window.orderBy(value_col)) / F.sum(weight).over(
            window
        )

    # A value whose weight crosses a quantile boundary sorts first in its point, so each point uses its minimum.
    points = (
        df.groupBy(*keys, value_col)
        .agg(F.sum(weight).alias(weight_col))
        .withColumn("shard", pmod(xxhash64(value_col), lit(num_shards)))
        .withColumn(
            "point", floor(cumulative_share(*keys, "shard") * _POINTS_PER_SHARD)
        )
        .groupBy(*keys, "shard", "point")
        .agg(F.min(value_col).alias(value_col), F.sum(weight).alias(weight_col))
    )
    aggs = [
        F.min(when(col("share") >= pct / 100, col(value_col))).alias(name)
        for name, pct in percentiles.items()
    ]
    return (
        points.withColumn("share", cumulative_share(*keys))
        .groupBy(*keys)
        .agg(F.sum(weight).alias(weight_col), *aggs)
    )


def value_area(ticks: DataFrame) -> DataFrame:
    """Approximate the volume-weighted 15th, 50th and 85th price percentiles per symbol and day."""
    percentiles = {f"p{pct}_price": pct for pct in VALUE_AREA_PERCENTILES}
    return approximate_percentiles(
        ticks.filter(col("volume") > 0), SYMBOL_DAY, "price", "volume", percentiles
    )
