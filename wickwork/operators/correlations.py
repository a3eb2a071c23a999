"""Pairwise correlations of symbol returns, and grouping of strongly correlated symbols."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    try_divide,
    xxhash64,
)

from wickwork.operators.components import connected_components

MIN_OVERLAP = 3
MIN_LINK_OVERLAP = 20
MIN_LINK_CORRELATION = 0.6

# A task correlates two tiles of about this many symbols over at most this many periods.
SYMBOLS_PER_TILE = 128
PERIODS_PER_CHUNK = 4_096

_SIDE_MOMENTS = ("mean", "squares", "least", "greatest")
_MOMENTS = (
    "products",
    *[f"{moment}_{side}" for side in "ab" for moment in _SIDE_MOMENTS],
)
_PAIR_SCHEMA = "symbol_a string, symbol_b string, overlap long, " + ", ".join(
    f"{name} double" for name in _MOMENTS
)


def compute_correlations(
    returns: DataFrame,
    symbol_count: int,
    symbols_per_tile: int = SYMBOLS_PER_TILE,
    periods_per_chunk: int = PERIODS_PER_CHUNK,
) -> DataFrame:
    """Compute the Pearson correlation of each symbol pair over the periods in which both have a return.

    A self-join would shuffle one row per pair and period. Instead, the symbols (approximately
    `symbol_count`) are hashed into tiles. Each task processes two tiles and one time chunk as
    matrices and returns one row of moments per pair. The moments are then pooled across chunks.
    """
    num_tiles = max(math.ceil(symbol_count / symbols_per_tile), 1)
    moments = (
        returns.withColumn("tile", pmod(xxhash64("symbol"), lit(num_tiles)))
        .withColumn("partner", explode(sequence(lit(0), lit(num_tiles - 1))))
        .withColumns(
            {
                "first_tile": least("tile", "partner"),
                "second_tile": greatest("tile", "partner"),
                "chunk": floor(col("period") / periods_per_chunk),
            }
        )
        .groupBy("first_tile", "second_tile", "chunk")
        .applyInArrow(_pair_moments, _PAIR_SCHEMA)
    )
    pair_window = Window.partitionBy("symbol_a", "symbol_b")
    count = col("overlap")

    def compute_mean_shift(side: str) -> Column:
        mean = col(f"mean_{side}")
        return mean - F.sum(mean * count).over(pair_window) / F.sum(count).over(
            pair_window
        )

    def pool_moment(moment: str, left_side: str, right_side: str) -> Column:
        return F.sum(
            col(moment) + count * col(f"shift_{left_side}") * col(f"shift_{right_side}")
        )

    denominator = sqrt(
        pool_moment("squares_a", "a", "a") * pool_moment("squares_b", "b", "b")
    )
    return (
        moments.withColumns(
            {"shift_a": compute_mean_shift("a"), "shift_b": compute_mean_shift("b")}
        )
        .groupBy("symbol_a", "symbol_b")
        .agg(
            F.sum(count).alias("overlap"),
            try_divide(pool_moment("products", "a", "b"), denominator).alias(
                "correlation"
            ),
            least(
                *[F.min(f"least_{side}") < F.max(f"greatest_{side}") for side in "ab"]
            ).alias("both_vary"),
        )
        .filter(col("both_vary") & (count >= MIN_OVERLAP))
        .withColumn("correlation", greatest(least("correlation", lit(1.0)), lit(-1.0)))
        .drop("both_vary")
    )


def _centre(
    values: np.ndarray, overlap_mask: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each row's deviations from its mean over the overlapping periods, and its `_SIDE_MOMENTS`."""
    mean = values.mean(axis=1, where=overlap_mask)
    deviations = np.where(overlap_mask, values - mean[:, None], 0.0)
    row_mins = values.min(axis=1, where=overlap_mask, initial=np.inf)
    row_maxes = values.max(axis=1, where=overlap_mask, initial=-np.inf)
    return deviations, [
        mean,
        np.einsum("ij,ij->i", deviations, deviations),
        row_mins,
        row_maxes,
    ]


def _pair_moments(returns: pa.Table) -> pa.Table:
    """Compute central moments for the pairs that have one symbol in each of the task's two tiles."""
    symbols = returns["symbol"].unique().sort()
    row_idx = pc.index_in(returns["symbol"], symbols).to_numpy()
    periods, col_idx = np.unique(returns["period"].to_numpy(), return_inverse=True)
    values = np.zeros((len(symbols), len(periods)))
    has_return = np.zeros(values.shape, bool)
    values[row_idx, col_idx], has_return[row_idx, col_idx] = (
        returns["log_return"].to_numpy(),
        True,
    )
    tile, partner_tile = np.zeros((2, len(symbols)), np.int64)
    tile[row_idx], partner_tile[row_idx] = (
        returns["tile"].to_numpy(),
        returns["partner"].to_numpy(),
    )

    overlaps = has_return.astype(float) @ has_return.T
    idx_a, idx_b = np.nonzero(
        np.triu((overlaps > 0) & (partner_tile[:, None] == tile), k=1)
    )
    moments = np.empty((len(_MOMENTS), len(idx_a)))
    for start in range(0, len(idx_a), SYMBOLS_PER_TILE):
        batch = slice(start, start + SYMBOLS_PER_TILE)
        overlap_mask = has_return[idx_a[batch]] & has_return[idx_b[batch]]
        (dev_a, moments_a), (dev_b, moments_b) = (
            _centre(values[idx[batch]], overlap_mask) for idx in (idx_a, idx_b)
        )
        moments[:, batch] = [
            np.einsum("ij,ij->i", dev_a, dev_b),
            *moments_a,
            *moments_b,
        ]
    pairs = {"symbol_a": symbols.take(idx_a), "symbol_b": symbols.take(idx_b)}
    return pa.table(
        {
            **pairs,
            "overlap": overlaps[idx_a, idx_b].astype(np.int64),
            **dict(zip(_MOMENTS, moments)),
        }
    )


def group_correlated_symbols(
    pairs: DataFrame,
    symbols: DataFrame,
    min_overlap: int = MIN_LINK_OVERLAP,
    min_correlation: float = MIN_LINK_CORRELATION,
) -> DataFrame:
    """Assign each of `symbols` to its connected component in the graph of strong correlations."""
    edges = pairs.filter(
        (col("overlap") >= min_overlap) & (col("correlation") >= min_correlation)
    )
    roots = connected_components(
        edges.select("symbol_a", "symbol_b")
    ).withColumnRenamed("node", "symbol")
    members = symbols.join(roots, "symbol", "left").select(
        "symbol", coalesce("root", "symbol").alias("group_symbol")
    )
    group_sizes = members.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    return members.join(group_sizes, "group_symbol").select(
        "symbol", "group_symbol", "group_size"
    )
