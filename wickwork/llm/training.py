"""Shared training utilities for the small NumPy models: bounded document sampling and the Adam optimiser."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, xxhash64

from wickwork.llm.columns import sanitize_text

Weights = dict[str, np.ndarray]


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_per_class: int,
    max_bytes: int,
) -> DataFrame:
    """Sample distinct full texts with their binary `label`, up to `max_per_class` per class and `max_bytes` in total.

    Labels are sampled by a hash of `doc_id` and then broadcast, so documents outside the sample are never
    shuffled.
    """
    doc_labels = labels.filter(col("doc_id").isNotNull()).select(
        "doc_id", col(label_col).cast("int").alias("label")
    )
    labels_by_class = (doc_labels.filter(col("label") == value) for value in (0, 1))
    negatives, positives = (
        df.orderBy(xxhash64("doc_id")).limit(max_per_class) for df in labels_by_class
    )
    sample = docs.select("doc_id", sanitize_text()).join(
        broadcast(negatives.union(positives)), "doc_id"
    )
    return _limit_by_bytes(sample.select("text", "label").distinct(), max_bytes)


def sample_texts(df: DataFrame, max_texts: int, max_bytes: int) -> DataFrame:
    """Sample rows by text hash, deduplicated on the full `text`, up to `max_texts` rows and `max_bytes` in total."""
    sampled_hashes = (
        df.select(xxhash64("text").alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(max_texts)
    )
    sample = df.join(
        broadcast(sampled_hashes), xxhash64("text") == col("draw"), "left_semi"
    )
    return _limit_by_bytes(
        sample.groupBy("text").agg(F.max(struct("*")).alias("row")).select("row.*"),
        max_bytes,
    )


def _limit_by_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Limit an already bounded sample to `max_bytes` of `text`, taking rows in text hash order."""
    size = octet_length("text")
    running_total = F.sum(size).over(Window.orderBy(xxhash64("text")))
    return (
        sample.filter(size <= max_bytes)
        .withColumn("bytes", running_total)
        .filter(col("bytes") <= max_bytes)
        .drop("bytes")
    )


class AdamOptimiser:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the given weights in place."""

    def __init__(self, weights: Weights):
        self.weights = weights
        self.moments = {
            name: np.zeros((2, *value.shape), value.dtype)
            for name, value in weights.items()
        }
        self.steps = 0

    def step(
        self,
        gradients: Weights,
        learning_rate: float,
        sparse_rows: Weights | None = None,
    ) -> None:
        """Apply one update. For weights named in `sparse_rows`, the gradient covers only the listed rows."""
        self.steps += 1
        for name, gradient in gradients.items():
            rows = (sparse_rows or {}).get(name, slice(None))
            first_moment, second_moment = self.moments[name]
            first_moment[rows] += 0.1 * (gradient - first_moment[rows])
            second_moment[rows] += 0.01 * (gradient**2 - second_moment[rows])
            denominator = np.sqrt(second_moment[rows] / (1 - 0.99**self.steps)) + 1e-7
            self.weights[name][rows] -= (
                learning_rate * first_moment[rows] / (1 - 0.9**self.steps) / denominator
            )
