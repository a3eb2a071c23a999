"""A quality filter that rejects documents with high perplexity under a language model trained on trusted text."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from wickwork.llm.columns import null_safe_key, row_key, sanitize_text, exclude_rows
from wickwork.llm.kneser_ney import TrigramModel
from wickwork.llm.texts import SMALL_BATCH_CONFIG
from wickwork.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    estimate_size_bytes,
    lookup_join,
)
from wickwork.session import session_settings
from wickwork.sources.scratch import materialize, workspace

HELD_OUT_FOLDS = 5
BINS_PER_NAT = 1000
# Words looked up per task, as a multiple of the shard's training word count. Amortises the shard setup cost.
LOOKUPS_PER_COUNT = 5


@dataclass(frozen=True)
class PerplexitySettings:
    """Settings for the log-perplexity limit and model sharding.

    Each language's limit is the `upper` quantile of its held-out trusted documents, plus `margin` times the gap
    between the `upper` and `middle` quantiles, plus `min_margin`. The limit is therefore calibrated on trusted text
    instead of rejecting a fixed fraction. Languages with fewer than `min_documents` held-out documents fall back to
    the global quantiles. Documents shorter than `steady_words` words have higher variance, so they are excluded
    from calibration and their limit widens as they get shorter.

    Each task holds the counts for `shard_words` trusted words, at about 200 bytes per word. Larger shards produce
    larger blocks that compress better, so for a large model increase `shard_words` as far as memory allows.
    The `vocabulary_size` most frequent words are broadcast and the rest are joined, so it does not affect results.
    """

    middle: float = 0.5
    upper: float = 0.9
    margin: float = 1.0
    min_margin: float = 0.5
    min_documents: int = 20
    steady_words: int = 50
    vocabulary_size: int = 250_000
    shard_words: int = 500_000
    passes: int = 9


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    settings: PerplexitySettings = PerplexitySettings(),
) -> DataFrame:
    """Score each document, returning `doc_id`, `row_key`, `lang`, `n_words`, `perplexity`, `limit` and `kept`.

    A trigram model is trained on 80% of `trusted` (`text`, `lang`), and the rest is held out to calibrate the limits.
    The split uses a hash of the text so that duplicates cannot leak between the two sets.

    Null or blank text has a null perplexity and is rejected. Null is treated as a separate language. If the
    held-out set is empty, no limit applies and all non-blank documents are kept. Every row gets a result, even
    with a null or duplicate ID, and other columns are ignored.
    """
    spark = docs.sparkSession
    corpus = docs.select("doc_id", row_key(), "lang", sanitize_text())
    trusted = trusted.select("lang", sanitize_text())
    is_held_out = pmod(xxhash64("text"), lit(HELD_OUT_FOLDS)) == 0
    held_out_docs = trusted.filter(is_held_out).withColumn(
        "row_key", xxhash64(lit("held out"), "lang", "text")
    )
    texts = corpus.select("row_key", "text").union(
        held_out_docs.select("row_key", "text")
    )

    with workspace(spark, "language-model") as store, session_settings(
        spark, SMALL_BATCH_CONFIG
    ):
        model = TrigramModel.fit(
            trusted.filter(~is_held_out),
            store,
            settings.vocabulary_size,
            settings.shard_words,
        )
        scores = model.log_perplexities(
            texts, store, LOOKUPS_PER_COUNT * settings.shard_words, settings.passes
        )
        scores = store(scores).hint("shuffle_hash")
        quantiles = store(
            _compute_quantiles(
                held_out_docs.select("row_key", "lang")
                .distinct()
                .join(scores, "row_key"),
                settings,
            )
        )
        return materialize(
            _apply_perplexity_limits(
                corpus.drop("text").join(scores, "row_key"), quantiles, settings
            ),
            "perplexities",
        )


def keep_fluent(
    docs: DataFrame,
    trusted: DataFrame,
    settings: PerplexitySettings = PerplexitySettings(),
) -> DataFrame:
    """Return the documents that pass `score_quality`, with their columns unchanged."""
    return exclude_rows(
        docs, score_quality(docs, trusted, settings).filter(~col("kept"))
    )


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `text` and `lang` for the documents with a `quality` of 1 in `labels`."""
    trusted_ids = labels.filter(col("quality") == 1).select("doc_id")
    if estimate_size_bytes(trusted_ids) <= BROADCAST_LIMIT_BYTES:
        return docs.join(broadcast(trusted_ids), "doc_id", "left_semi").select(
            "text", "lang"
        )
    # The result is read several times, so materialize it to avoid reshuffling the corpus.
    return materialize(
        docs.join(trusted_ids, "doc_id", "left_semi").select("text", "lang"), "trusted"
    )


def _language_key() -> Column:
    return null_safe_key("lang").alias("language")


def _compute_quantiles(
    held_out_scores: DataFrame, settings: PerplexitySettings
) -> DataFrame:
    """Compute `middle` and `upper` quantiles per language from a histogram, with global values under a null key."""
    eligible_scores = held_out_scores.filter(col("n_words") >= settings.steady_words)
    histogram = eligible_scores.groupBy(
        _language_key(), ceil(col("log_perplexity") * BINS_PER_NAT).alias("bin")
    ).count()
    histogram = histogram.withColumn("language", explode(array("language", lit(None))))
    language_window = Window.partitionBy("language")
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum("count").over(language_window.orderBy("bin")),
            "documents": F.sum("count").over(language_window),
        }
    )

    def quantile(probability: float) -> Column:
        return (
            F.min(when(col("up_to") >= probability * col("documents"), col("bin")))
            / BINS_PER_NAT
        )

    eligible_counts = cumulative_counts.filter(
        col("language").isNull() | (col("documents") >= settings.min_documents)
    )
    return eligible_counts.groupBy("language").agg(
        quantile(settings.middle).alias("middle"),
        quantile(settings.upper).alias("upper"),
    )


def _apply_perplexity_limits(
    scored_docs: DataFrame, quantiles: DataFrame, settings: PerplexitySettings
) -> DataFrame:
    global_quantiles = quantiles.filter(col("language").isNull()).first()
    middle, upper = (
        coalesce(name, lit(global_quantiles and global_quantiles[name]))
        for name in ("middle", "upper")
    )
    length_factor = sqrt(
        greatest(lit(1.0), try_divide(lit(settings.steady_words), "n_words"))
    )
    limit = (
        middle
        + ((1 + settings.margin) * (upper - middle) + settings.min_margin)
        * length_factor
    )
    log_perplexity = when(col("n_words") > 0, col("log_perplexity"))
    return lookup_join(
        scored_docs.select("*", _language_key()), quantiles, ["language"], "left"
    ).select(
        "doc_id",
        "row_key",
        "lang",
        "n_words",
        exp(log_perplexity).alias("perplexity"),
        exp(limit).alias("limit"),
        coalesce(log_perplexity <= limit, log_perplexity.isNotNull()).alias("kept"),
    )
