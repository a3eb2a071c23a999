"""Tests for the toxicity classifier on held-out documents. All insults are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import collect_rows, collect_values
from tests.llm.corpus import (
    LABEL_SCHEMA,
    collect_values_by_id,
    documents,
    make_edge_case_documents,
    generate_prose,
    table,
    with_clashing_columns,
)
from wickwork.llm import queries
from wickwork.llm.text_cnn import TextCnn, Tokens
from wickwork.llm.toxicity import (
    fit_toxicity,
    flag_toxic,
    tune_language_thresholds,
    score_toxicity,
)


@pytest.fixture(scope="module")
def model(spark) -> TextCnn:
    texts = [
        generate_prose(seed) + " you grumbleworm" * (seed % 5 == 0)
        for seed in range(200)
    ]
    labels = [(seed, None, int(seed % 5 == 0)) for seed in range(200)] + [
        (None, 1, 1),
        (999, 1, 1),
        (1, 1, None),
    ]
    return fit_toxicity(
        documents(spark, texts),
        with_clashing_columns(table(spark, labels, LABEL_SCHEMA)),
    )


def test_held_out_recall_and_false_positive_rate(spark, large_dir):
    scored = queries.toxicity_scores(spark, large_dir).toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.5)).all()
    )
    held_out = scored[scored.held_out].merge(
        pq.read_table(f"{large_dir}/labels.parquet").to_pandas()
    )
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.02


def test_scores_are_independent_of_held_out_labels_and_language(
    spark, sample_dir, tmp_path
):
    docs, labels = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pandas()
        for name in ("documents", "labels")
    )
    labels.loc[
        [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels.doc_id], "toxic"
    ] = 1
    labels.to_parquet(tmp_path / "labels.parquet")
    docs.assign(lang="xx", source="other").iloc[::-1].to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    baseline, perturbed = (
        collect_values_by_id(queries.toxicity_scores(spark, data_dir), "score")
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert baseline == pytest.approx(perturbed, abs=1e-6)


def test_wide_conv_filters_learn_toxic_phrase_of_benign_words():
    texts = [
        f"{generate_prose(seed, 8)} {'get lost' if seed % 2 else 'lost and get'} {generate_prose(-seed, 8)}"
        for seed in range(900)
    ]
    labels = np.arange(900) % 2
    model = TextCnn.fit(Tokens.of(pa.array(texts[:800])), labels[:800], steps=1_000)
    assert (
        np.mean((model.scores(Tokens.of(pa.array(texts[800:]))) >= 0.5) == labels[800:])
        > 0.9
    )


def test_detects_insult_at_end_of_long_text_case_insensitively(spark, model):
    long_text = generate_prose(1, 40_000)
    docs = documents(spark, [long_text, f"{long_text} “GRUMBLEWORM”!", "", None])
    scores = collect_values_by_id(score_toxicity(docs, model), "score")
    assert [score >= 0.5 for score in scores] == [False, True, False, False] and scores[
        2
    ] == scores[3]


def test_thresholds_are_tuned_per_language(spark):
    scores_by_lang = {"low": (0.05, 0.205), None: (0.705, 0.9), "plain": (0.1, 0.9)}
    rows = [
        (lang, toxic, scores[toxic])
        for lang, scores in scores_by_lang.items()
        for toxic in (0, 1)
    ] * 5 + [("few", 1, 0.1)]
    schema = "doc_id long, lang string, toxic int, score double"
    scored = table(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], schema)
    thresholds = tune_language_thresholds(
        scored.drop("toxic"), scored.select("doc_id", "toxic")
    )
    assert dict(collect_rows(thresholds)) == {"=low": 0.2, "": 0.71, "=plain": 0.5}


def test_edge_case_rows_and_empty_input_are_not_flagged(spark, model):
    docs = make_edge_case_documents(spark)
    empty_labels = table(spark, [], LABEL_SCHEMA)
    assert (
        collect_values(flag_toxic(docs, empty_labels), "flagged")
        == [False] * docs.count()
    )
    assert flag_toxic(documents(spark, []), empty_labels, model).collect() == []
