"""Toxicity scores from a convolutional classifier, with a threshold calibrated for each language."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    sequence,
    struct,
    when,
)

from wickwork.llm.columns import null_safe_key, sanitize_text
from wickwork.llm.text_cnn import TextCnn, Tokens
from wickwork.llm.texts import slice_batches
from wickwork.llm.training import sample_labelled_texts
from wickwork.operators.joins import lookup_join
from wickwork.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 3000,
    max_bytes: int = 16 << 20,
) -> TextCnn:
    """Train a classifier on labelled documents, sampling up to `max_per_class` per class and `max_bytes` in total.

    `labels` has `doc_id` and `toxic` columns. Null labels and labels without a matching document are ignored.
    """
    sample = sample_labelled_texts(
        docs, labels, "toxic", max_per_class, max_bytes
    ).toArrow()
    sample = sample.sort_by([("text", "ascending"), ("label", "ascending")])
    token_batches = [
        Tokens.of(batch["text"]) for batch in slice_batches(sample.to_batches())
    ]
    return TextCnn.fit(
        Tokens.joined(token_batches or [Tokens.of(pa.array([""]))]),
        sample["label"].to_numpy(),
    )


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Return each row's `doc_id`, `lang` and a toxicity `score` in [0, 1] that depends only on its full text.

    Null text is treated as empty. IDs may be null or duplicated, and other columns are ignored.
    """
    texts = docs.select("doc_id", "lang", sanitize_text())
    return texts.mapInArrow(
        partial(_score, model), texts.drop("text").withColumn("score", lit(0.0)).schema
    )


def tune_language_thresholds(
    scores: DataFrame, labels: DataFrame, min_per_class: int = 5
) -> DataFrame:
    """Return the `threshold` that maximises F1 for each `language` with at least `min_per_class` documents per class.

    All labelled documents are used. Ties are broken by choosing the threshold closest to the default.
    """
    labelled = scores.join(
        labels.select("doc_id", "toxic").filter(col("toxic").isin(0, 1)).distinct(),
        "doc_id",
    )
    bins = labelled.groupBy(
        null_safe_key("lang").alias("language"),
        floor(col("score") * THRESHOLD_STEPS).alias("bin"),
    ).agg(F.sum("toxic").alias("toxic"), count("*").alias("documents"))
    is_flagged = col("bin") >= col("cut")
    candidates = bins.withColumn(
        "cut", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1)))
    )
    threshold_stats = candidates.groupBy(
        "language", (col("cut") / THRESHOLD_STEPS).alias("threshold")
    ).agg(
        F.sum(when(is_flagged, col("toxic")).otherwise(0)).alias("caught"),
        F.sum(when(is_flagged, col("documents")).otherwise(0)).alias("flagged"),
        F.sum("toxic").alias("toxic"),
        F.sum(col("documents") - col("toxic")).alias("clean"),
    )
    f1 = 2 * col("caught") / (col("flagged") + col("toxic"))
    best_threshold = F.max(
        struct(f1, -F.abs(col("threshold") - DEFAULT_THRESHOLD), "threshold")
    )["threshold"]
    eligible_stats = threshold_stats.filter(
        least("toxic", "clean") >= max(min_per_class, 1)
    )
    return eligible_stats.groupBy("language").agg(best_threshold.alias("threshold"))


def flag_toxic(
    docs: DataFrame, labels: DataFrame, model: TextCnn | None = None
) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `score`, per-language `threshold` and `flagged` (score >= threshold).

    If no model is given, one is trained on the labels. A null language is its own group, and languages with too
    few labels use the default threshold. If there are no toxic labels, nothing is flagged.
    """
    scores = materialize(
        score_toxicity(docs, model or fit_toxicity(docs, labels)), "toxicity"
    )
    thresholds = materialize(
        tune_language_thresholds(scores, labels), "toxicity-thresholds"
    )
    joined = lookup_join(
        scores.withColumn("language", null_safe_key("lang")),
        thresholds,
        ["language"],
        "left",
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    is_flagged = col("score") >= threshold
    return joined.select(
        "doc_id",
        "lang",
        "score",
        threshold.alias("threshold"),
        is_flagged.alias("flagged"),
    )


def _score(
    model: TextCnn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        yield batch.drop_columns("text").append_column(
            "score", pa.array(model.scores(Tokens.of(batch["text"])))
        )
