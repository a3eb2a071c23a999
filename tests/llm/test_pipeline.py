"""Tests that each corpus pipeline stage removes exactly the bad data injected for it."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.comparison import collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    LABEL_SCHEMA,
    generate_junk_text,
    make_edge_case_rows,
    generate_prose,
    table,
    with_clashing_columns,
)

CLEAN_DOCS = {doc_id: generate_prose(doc_id, 120) for doc_id in range(100, 400)}
FOOTER = "\nbaba deba page {} of 9"
INJECTED_DOCS = {
    **{doc_id: generate_junk_text(doc_id) for doc_id in range(400, 404)},
    **{
        doc_id: generate_prose(doc_id, 120) + FOOTER.format(doc_id)
        for doc_id in range(500, 506)
    },
    600: CLEAN_DOCS[100],
    601: CLEAN_DOCS[101].replace(" ", " fiba ", 1),
    700: f"{generate_prose(700, 100)} {generate_prose(0, 25)}",
}


def write_tables(
    spark,
    data_dir,
    doc_rows: list[tuple],
    label_rows: list[tuple],
    benchmark_rows: list[tuple],
) -> str:
    with_clashing_columns(table(spark, doc_rows, DOCUMENT_SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, label_rows, LABEL_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    table(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    doc_rows = [
        (doc_id, text, "en", f"source{doc_id % 3}", len(text))
        for doc_id, text in (CLEAN_DOCS | INJECTED_DOCS).items()
    ]
    label_rows = [(doc_id, 1, 0) for doc_id in range(100, 300)]
    data_dir = write_tables(
        spark,
        tmp_path,
        doc_rows + make_edge_case_rows(),
        label_rows,
        [(0, generate_prose(0, 25))],
    )
    stage_inputs = []

    def spy_on(stage):
        def run(spark, docs, sf_dir):
            assert not stage_inputs or docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
            stage_inputs.append(collect_rows(docs, "doc_id", "text", "n_chars"))
            return stage(spark, with_clashing_columns(docs), sf_dir)

        return run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    mixed = collect_rows(
        corpus_pipeline.run(spark, data_dir), "doc_id", "text", "n_chars"
    )

    id_counts = [Counter(doc_id for doc_id, *_ in docs) for docs in stage_inputs]
    assert [set(before - after) for before, after in zip(id_counts, id_counts[1:])] == [
        {None, 1, 2, 3, 400, 401, 402, 403},
        set(),
        {5, 6, 600, 601},
        {700},
    ]
    bodies = {doc_id: generate_prose(doc_id, 120) for doc_id in range(500, 506)}
    assert set(stage_inputs[2]) - set(stage_inputs[1]) == {
        (doc_id, body, len(body)) for doc_id, body in bodies.items()
    }
    assert set(mixed) <= set(stage_inputs[-1]) and max(Counter(mixed).values()) == 2
    words_before, words_after = (
        sum(len(text.split()) for _, text, _ in docs)
        for docs in (stage_inputs[-1], mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=20_000)


def test_empty_input_returns_empty_mix(spark, tmp_path):
    mixed = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
    assert (
        mixed.columns == [*corpus_pipeline.DOCUMENT_COLUMNS, "copy"]
        and mixed.collect() == []
    )
