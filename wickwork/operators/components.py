"""Connected components of a graph with string node IDs."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, struct

from wickwork.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Each iteration shuffles every edge to the partitions of both endpoints. Each task replaces its edges
    with one edge per node, pointing to the smallest node reachable within the partition. This preserves
    connectivity and roughly halves path lengths. Iteration continues until every node has a single root,
    so there is no limit on path length.
    """
    edges = edges.toDF("node", "root")
    bidirectional = array(
        struct("node", "root"),
        struct(col("root").alias("node"), col("node").alias("root")),
    )
    while True:
        partitioned = edges.select(inline(bidirectional)).repartition("node")
        edges = materialize(
            partitioned.mapInArrow(
                _link_to_roots, "node string, root string"
            ).distinct(),
            "links",
        )
        if edges.groupBy("node").count().filter(col("count") > 1).isEmpty():
            return edges


def _link_to_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find over one partition's edges."""
    parents: dict[str, str] = {}

    def find_root(node: str) -> str:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node], node = parents[parent], parent
        return node

    for batch in batches:
        for edge in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root
    if parents:
        yield pa.record_batch(
            {"node": list(parents), "root": [find_root(node) for node in parents]}
        )
