"""Tests that the sharded language model matches a reference and its filter drops junk rather than a fixed fraction."""

import math
from collections import Counter, defaultdict
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tests.comparison import collect_rows, collect_values
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_values_by_id,
    documents,
    generate_junk_text,
    make_edge_case_documents,
    generate_prose,
    table,
    words_of,
)
from wickwork.llm import queries
from wickwork.llm.kneser_ney import UNKNOWN_WORDS, TrigramModel
from wickwork.llm.perplexity import keep_fluent, score_quality
from wickwork.sources import scratch
from wickwork.sources.dataset import Dataset
from wickwork.sources.scratch import workspace


class ReferenceKneserNey:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str]):
        token_counts = Counter(token for text in texts for token in self.tokens(text))
        self.known = {token for token, count in token_counts.items() if count > 1}
        self.counts = {
            3: Counter(ngram for text in texts for ngram in self.trigrams(text)),
            2: Counter(),
        }
        for ngram, count in self.counts[3].items():
            self.counts[2][ngram[1:]] += count if ngram[1] == "start" else 1
        self.counts[1] = Counter(ngram[1:] for ngram in self.counts[2])
        self.followers = defaultdict(list)
        self.discounts = {}
        for order, counts in self.counts.items():
            count_freqs = Counter(counts.values())
            ratio = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
            self.discounts[order] = [
                0,
                *(
                    c - (c + 1) * ratio * count_freqs[c + 1] / count_freqs[c]
                    for c in (1, 2, 3)
                ),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]].append(count)

    def tokens(self, text: str) -> list:
        return [
            (word, repeat_index)
            for word, run in groupby(words_of(text))
            for repeat_index, _ in enumerate(run)
        ]

    def trigrams(self, text: str) -> list[tuple]:
        words = [
            token if token in self.known else "unknown" for token in self.tokens(text)
        ]
        padded = ["start", "start", *words, "end"]
        return list(zip(padded, padded[1:], padded[2:]))

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.known) + 3)
        follower_counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        count = self.counts[len(ngram)][ngram]
        if not follower_counts:
            return self.chance(ngram[1:])
        backoff_mass = sum(discounts[min(c, 3)] for c in follower_counts)
        return (
            count - discounts[min(count, 3)] + backoff_mass * self.chance(ngram[1:])
        ) / sum(follower_counts)

    def log_perplexity(self, text: str) -> float:
        probs = [
            self.chance(ngram) / (UNKNOWN_WORDS if ngram[2] == "unknown" else 1)
            for ngram in self.trigrams(text)
        ]
        return -sum(map(math.log, probs)) / len(probs)


def test_sharded_perplexity_matches_reference(spark):
    copies = [4] * 3 + [3] * 6 + [2] * 15 + [1] * 80
    train_texts = [
        generate_prose(seed, 40)
        for seed, count in enumerate(copies)
        for _ in range(count)
    ] + [""]
    texts = [
        generate_prose(0, 40),
        generate_prose(500, 300),
        generate_junk_text(0),
        generate_junk_text(3),
        "baba",
        "never-seen",
        "",
    ]
    input_df = documents(spark, texts).select(col("doc_id").alias("row_key"), "text")
    with workspace(spark, "test") as store:
        model = TrigramModel.fit(
            documents(spark, train_texts),
            store,
            vocabulary_size=10_000,
            shard_words=900,
        )
        actual = collect_rows(
            model.log_perplexities(
                input_df.union(input_df).repartition(4), store, task_words=50, passes=3
            )
        )
    reference = ReferenceKneserNey(train_texts)
    assert model.shards > 5
    assert [word_count for _, word_count, _ in actual] == [
        len(words_of(text)) for text in texts
    ]
    assert [value for *_, value in actual] == pytest.approx(
        [reference.log_perplexity(text) for text in texts], abs=1e-5
    )


def test_words_outside_broadcast_vocabulary_keep_their_counts(spark):
    copies = [4] * 3 + [3] * 6 + [2] * 15 + [1] * 80
    train_texts = [
        generate_prose(seed, 40)
        for seed, count in enumerate(copies)
        for _ in range(count)
    ]
    texts = [
        generate_prose(0, 40),
        generate_prose(500, 300),
        generate_junk_text(3),
        "never-seen",
        "",
    ]
    input_df = documents(spark, texts).select(col("doc_id").alias("row_key"), "text")
    with workspace(spark, "test") as store:
        model = TrigramModel.fit(
            documents(spark, train_texts), store, vocabulary_size=5, shard_words=2_000
        )
        actual = collect_rows(model.log_perplexities(input_df, store, task_words=1_000))
    reference = ReferenceKneserNey(train_texts)
    assert len(reference.known) > 500
    assert [value for *_, value in actual] == pytest.approx(
        [reference.log_perplexity(text) for text in texts], abs=1e-5
    )


def test_rare_word_lookup_does_not_write_one_row_per_word(spark, monkeypatch):
    copies = [4] * 3 + [3] * 6 + [2] * 15 + [1] * 80
    train_texts = [
        generate_prose(seed, 40)
        for seed, count in enumerate(copies)
        for _ in range(count)
    ]
    texts = [" ".join(train_texts[start::2]) for start in range(4)] + ["never-seen", ""]
    input_df = (
        documents(spark, texts)
        .select(col("doc_id").alias("row_key"), "text")
        .repartition(4)
    )
    original_write = scratch.write_parquet
    row_counts = []

    def write_and_count(df, path, partition_by):
        original_write(df, path, partition_by)
        row_counts.append(spark.read.parquet(path).count())

    with workspace(spark, "test") as store:
        model = TrigramModel.fit(
            documents(spark, train_texts), store, vocabulary_size=5, shard_words=10_000
        )
        monkeypatch.setattr(scratch, "write_parquet", write_and_count)
        actual = collect_rows(model.log_perplexities(input_df, store, task_words=1_000))
    reference = ReferenceKneserNey(train_texts)
    assert max(row_counts) < len(reference.known) / 10
    assert [value for *_, value in actual] == pytest.approx(
        [reference.log_perplexity(text) for text in texts], abs=1e-5
    )


def test_intermediate_counts_and_encoded_texts_are_deleted_incrementally(
    spark, tmp_path, monkeypatch
):
    copies = [4] * 3 + [3] * 6 + [2] * 15 + [1] * 80
    train_texts = [
        generate_prose(seed, 40)
        for seed, count in enumerate(copies)
        for _ in range(count)
    ]
    texts = [generate_prose(seed, 200) for seed in range(90)]
    input_df = documents(spark, texts).select(col("doc_id").alias("row_key"), "text")
    entries_on_disk = []

    def store_and_count(df):
        stored_df = store(df)
        tables = map(pq.read_table, tmp_path.rglob("*.parquet"))
        entries_on_disk.append(
            sum(
                sum(blocks["entries"].to_pylist())
                for blocks in tables
                if "block" in blocks.column_names
            )
        )
        return stored_df

    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    with workspace(spark, "test") as store:
        model = TrigramModel.fit(
            documents(spark, train_texts),
            store_and_count,
            vocabulary_size=100,
            shard_words=400,
        )
        num_fit_writes = len(entries_on_disk)
        actual = collect_rows(
            model.log_perplexities(
                input_df, store_and_count, task_words=2_000, passes=9
            )
        )
        num_weights = model.weights.agg(F.sum("entries")).first()[0]
    reference = ReferenceKneserNey(train_texts)
    assert model.shards > 12
    assert max(entries_on_disk[:num_fit_writes]) < 1.5 * num_weights
    assert (
        max(entries_on_disk[num_fit_writes:])
        < num_weights + sum(len(words_of(text)) for text in texts) / 2
    )
    assert [value for *_, value in actual] == pytest.approx(
        [reference.log_perplexity(text) for text in texts], abs=1e-5
    )


def test_perplexity_threshold_is_per_language(spark):
    def generate_inflected_text(seed: int) -> str:
        return " ".join(
            f"{word}{seed}" if i % 3 else word
            for i, word in enumerate(words_of(generate_prose(seed, 100)))
        )

    train_rows = [("plain", generate_prose(seed, 100)) for seed in range(200)] + [
        (None, generate_inflected_text(seed)) for seed in range(200, 400)
    ]
    train_df = table(spark, train_rows, "lang string, text string")
    held_out = [
        ("plain", generate_prose(900, 100)),
        (None, generate_inflected_text(901)),
        ("plain", generate_inflected_text(902)),
        ("rare", generate_inflected_text(903)),
    ]
    held_out += [("plain", generate_junk_text(seed)) for seed in range(4)]
    docs = table(
        spark,
        [
            (doc_id, text, lang, "web", 0)
            for doc_id, (lang, text) in enumerate(held_out)
        ],
        DOCUMENT_SCHEMA,
    )
    assert (
        collect_values_by_id(score_quality(docs, train_df), "kept")
        == [True, True, False, True] + [False] * 4
    )


def test_perplexity_query_matches_labels_and_keeps_unlabelled_documents_at_same_rate(
    spark, sample_dir
):
    labels = Dataset(spark, sample_dir).table("labels")
    scored = queries.perplexity_results(spark, sample_dir).join(
        labels, "doc_id", "left"
    )
    keep_rates = dict(
        collect_rows(scored.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.15
    assert keep_rates[None] == pytest.approx(
        labels.agg(avg("quality")).first()[0], abs=0.05
    )


def test_empty_training_set_keeps_all_edge_case_rows_with_words(spark):
    docs = make_edge_case_documents(spark)
    filtered_df = keep_fluent(docs, documents(spark, []))
    assert filtered_df.columns == docs.columns
    assert collect_values(filtered_df, "doc_id") == [None, None, 4, 5, 5, 6, 6, 7]


def test_trains_on_edge_case_rows_and_scores_empty_input(spark):
    assert (
        score_quality(documents(spark, []), make_edge_case_documents(spark)).collect()
        == []
    )
