"""Connected components on DataFrames, using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from wickwork.sources.scratch import Store


def find_component_roots(edge_list: DataFrame, store: Store) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its connected component.

    Roots have no row of their own, and edges with a null endpoint are ignored. Iteration stops when every component
    is a star; the number of iterations is roughly logarithmic in the longest path. Adjacency lists are never
    collected: the minimum neighbour uses partial aggregation and is joined back with a plain join, which adaptive
    query execution (AQE) can split when a high-degree node causes skew.
    """
    valid_edges = edge_list.toDF("one", "other").filter(col("one") != col("other"))
    oriented = valid_edges.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("root")
    )
    edges = store(oriented.distinct())
    while not _is_star_forest(edges):
        edges = _large_star(_small_star(edges, store), store)
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    symmetric_edges = edges.union(edges.select("root", "node"))
    degrees = symmetric_edges.groupBy("node").agg(
        F.min("root").alias("least"), count("*").alias("degree")
    )
    return (
        degrees.filter((col("least") < col("node")) & (col("degree") > 1)).count() == 0
    )


def _find_min_neighbours(edges: DataFrame, store: Store) -> DataFrame:
    """Return the minimum of each node's smaller neighbours as `least`.

    The result is materialised because AQE does not split a skewed join that directly follows an aggregation.
    """
    return store(edges.groupBy("node").agg(F.min("root").alias("least"))).hint(
        "shuffle_hash"
    )


def _large_star(edges: DataFrame, store: Store) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = edges.join(
        _find_min_neighbours(edges, store).withColumnRenamed("node", "root"),
        "root",
        "left",
    )
    return store(
        joined_df.select("node", coalesce("least", "root").alias("root")).distinct()
    )


def _small_star(edges: DataFrame, store: Store) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined_df = edges.join(_find_min_neighbours(edges, store), "node")
    return store(
        joined_df.select(
            source_node.alias("node"), col("least").alias("root")
        ).distinct()
    )
