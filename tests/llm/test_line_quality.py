"""Tests that quality rule counts are exact and that the line model distinguishes content from boilerplate."""

from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import collect_rows, collect_values
from tests.llm.corpus import (
    LABEL_SCHEMA,
    collect_values_by_id,
    documents,
    generate_junk_text,
    make_edge_case_documents,
    generate_prose,
    table,
    words_of,
)
from wickwork.llm import queries
from wickwork.llm.line_quality import (
    COUNT_COLUMNS,
    bootstrap_line_model,
    fit_line_model,
    evaluate_quality,
    filter_by_quality,
    measure,
)
from wickwork.sources.dataset import Dataset


def reference_counts(text: str) -> tuple:
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def page(seed: int) -> tuple[str, list[int]]:
    """Return a page with a blank line and prose surrounded by boilerplate, and the boilerplate line indices."""
    rng = Random(seed)
    n_header, n_body, n_footer = (rng.randint(1, 4) for _ in range(3))
    lines = [
        generate_junk_text(rng.randrange(10**6), 12) for _ in range(n_header + n_footer)
    ]
    lines[n_header:n_header] = [
        "",
        *(generate_prose(rng.randrange(10**6), 20) for _ in range(n_body)),
    ]
    return "\n".join(lines), [
        *range(n_header),
        *range(n_header + 1 + n_body, len(lines)),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a a a a ", "é😀", "\n", "\r", "#<", " "])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_counts_match_reference(texts):
    counts, _ = measure(pa.array(texts))
    assert list(zip(*(counts[name].tolist() for name in COUNT_COLUMNS))) == [
        reference_counts(text) for text in texts
    ]


def test_query_counts_match_reference(spark, sample_dir):
    expected = []
    for doc_id, text in collect_rows(
        Dataset(spark, sample_dir).table("documents"), "doc_id", "text"
    ):
        counts = reference_counts(text)
        expected.append(
            (doc_id, *counts, counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        )
    result_df = queries.line_quality_results(spark, sample_dir)
    assert collect_rows(result_df, "doc_id", *COUNT_COLUMNS, "base_failed") == expected
    assert result_df.where("base_failed and kept").isEmpty()


def test_predictions_match_held_out_labels(spark, large_dir):
    dataset = Dataset(spark, large_dir)
    model = bootstrap_line_model(
        dataset.table("documents"), dataset.table("labels").where("doc_id % 2 = 0")
    )
    predictions = (
        evaluate_quality(dataset.table("documents"), model)
        .where("doc_id % 2 = 1 and not base_failed")
        .toPandas()
    )
    pass_rates = (
        predictions.merge(pq.read_table(dataset.path("labels")).to_pandas())
        .groupby("quality")
        .kept.mean()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_learns_line_labels_and_filters_by_content_ratio(spark):
    labelled_df = table(
        spark,
        [*map(page, range(100)), (None, None)],
        "text string, boilerplate_lines array<int>",
    )
    model = fit_line_model(labelled_df)
    texts, boilerplate = zip(*map(page, range(100, 140)))
    assert collect_values_by_id(
        evaluate_quality(documents(spark, texts), model), "boilerplate_lines"
    ) == list(boilerplate)
    boundary_texts = [
        f"{generate_prose(1, 30)}\n{generate_junk_text(2, n_words)}"
        for n_words in (30, 31)
    ]
    assert collect_values_by_id(
        evaluate_quality(documents(spark, boundary_texts), model), "kept"
    ) == [True, False]


def test_base_rules_handle_edge_case_rows_and_empty_tables_without_labels(spark):
    docs = make_edge_case_documents(spark)
    model = bootstrap_line_model(docs, table(spark, [], LABEL_SCHEMA))
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_values(filtered_df, "doc_id") == [None, None, 4, 5, 5, 6, 6]
    assert evaluate_quality(documents(spark, []), model).collect() == []
