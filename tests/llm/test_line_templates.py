"""Tests for removing lines whose template recurs across documents while preserving content. Log lines are synthetic."""

from collections import Counter
from itertools import combinations, takewhile

from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_values_by_id,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_prose,
    table,
    words_of,
)
from wickwork.llm import queries
from wickwork.llm.line_templates import drop_template_lines
from wickwork.sources.dataset import Dataset

NAMES = "ann bob cy di ed flo gus hal ivy jo".split()
DAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()


def test_variable_fields_become_wildcards_and_other_lines_are_unchanged(spark):
    # The last body line maps to the same leaf as the bylines, and the hot leaves are large enough to trigger salting.
    bodies = [
        f"{generate_prose(i, 12)}  \r\n\nYes.\nThis was posted {generate_prose(-i - 1, 7)}"
        for i in range(450)
    ]
    texts = [
        f"{i}:15 page {i % 3} of 9\n{body}\n"
        f" This was posted\tby {NAMES[i % 10]} on  {DAYS[i % 7]} in the forum\r"
        for i, body in enumerate(bodies)
    ]
    result_df = drop_template_lines(documents(spark, texts))
    assert collect_values_by_id(result_df, "text") == [
        body.replace("Yes.\n", "") for body in bodies
    ]
    assert set(map(tuple, collect_values_by_id(result_df, "templates"))) == {
        ("<*> page <*> of <*>", "Yes.", "This was posted by <*> on <*> in the forum")
    }


def test_variants_with_different_changed_positions_share_template(spark):
    words = "share this page with your friends by mail or by post".split()
    variants = [
        " ".join([*words[:pos], NAMES[pos], *words[pos + 1 :]]) for pos in range(3, 9)
    ]
    result_df = drop_template_lines(
        documents(
            spark,
            [f"{generate_prose(seed)}\n{line}" for seed, line in enumerate(variants)],
        )
    )
    assert collect_values_by_id(result_df, "text") == [
        generate_prose(seed) for seed in range(6)
    ]


def test_uses_document_frequency_and_preserves_numeric_lines(spark):
    repeated_lines = "\n".join(["all rights reserved here"] * 9)
    texts = [
        f"{generate_prose(i)}\n{repeated_lines * (i < 4)}\n{i} 2.5 17" for i in range(8)
    ]
    assert (
        collect_values_by_id(drop_template_lines(documents(spark, texts)), "text")
        == texts
    )


def test_keeps_one_copy_of_duplicated_content(spark):
    passage = generate_prose(0, 70, 70)
    short_text = "a short text\nok\nthat many have"
    texts = [f"{generate_prose(seed)}\n{passage}" for seed in range(1, 6)] + [
        short_text
    ] * 5
    expected = [
        texts[0],
        *(generate_prose(seed) for seed in range(2, 6)),
        short_text,
        *[""] * 4,
    ]
    assert (
        collect_values_by_id(drop_template_lines(documents(spark, texts)), "text")
        == expected
    )


def test_removes_short_lines_with_high_document_frequency(spark):
    bodies = [
        generate_prose(i, 12) + "\nYes." * (i < 19) + f"\n{i}\n}}" for i in range(20)
    ]
    bodies = [f"{body}\n{generate_prose(-i - 1, 12)}" for i, body in enumerate(bodies)]
    texts = [
        f"Advertisement\n{body}\nPage {i}\n{i}\n版权所有"
        for i, body in enumerate(bodies)
    ]
    duplicate_text = f"Advertisement\n{generate_prose(99, 12)}\nThe end."
    expected = [
        *(f"{body}\n{i}" for i, body in enumerate(bodies)),
        f"{generate_prose(99, 12)}\nThe end.",
        *[""] * 24,
    ]
    assert (
        collect_values_by_id(
            drop_template_lines(documents(spark, texts + [duplicate_text] * 25)), "text"
        )
        == expected
    )


def test_keeps_shared_passage_only_in_first_document(spark):
    line = generate_prose(100, 50, 50)
    passage = f"Title\n{generate_prose(101, 45, 15)}\n1 2 3\n{generate_prose(102, 60, 60)}\nThe end."
    short_passage = generate_prose(103, 49, 20)
    line_pair = generate_prose(104, 60, 30)
    parts = [
        line,
        line,
        passage,
        passage,
        passage,
        short_passage,
        short_passage,
        line_pair,
        line_pair.replace("\n", "\nnot so fast\n"),
    ]
    texts = [
        f"{generate_prose(seed, 12)}\n{part}\n{generate_prose(seed + 20, 12)}"
        for seed, part in enumerate(parts)
    ]
    expected = [
        text.replace(f"{parts[i]}\n", "") if i in (1, 3, 4) else text
        for i, text in enumerate(texts)
    ]
    assert (
        collect_values_by_id(drop_template_lines(documents(spark, texts)), "text")
        == expected
    )


def test_query_removes_frequent_lines_and_preserves_dissimilar_lines(spark, sample_dir):
    def count_docs_per_line(rows) -> Counter:
        return Counter(
            line
            for _, text in rows
            for line in set(text.split("\n"))
            if len(words_of(line)) >= 3
        )

    def is_similar(left: list[str], right: list[str]) -> bool:
        return len(left) == len(right) and sum(
            map(str.__eq__, left, right)
        ) >= 0.6 * len(left)

    def count_shared_prefix_tokens(left: list, right: list) -> int:
        return sum(
            len(words)
            for words, _ in takewhile(lambda pair: is_similar(*pair), zip(left, right))
        )

    rows = collect_rows(Dataset(spark, sample_dir).table("documents"), "doc_id", "text")
    counts_before = count_docs_per_line(rows)
    counts_after = count_docs_per_line(
        collect_rows(
            queries.texts_without_templates(spark, sample_dir), "doc_id", "text"
        )
    )
    assert max(counts_before.values()) >= 5
    assert all(
        counts_after[line] <= 1
        for line, count in counts_before.items()
        if count >= 5 or len(words_of(line)) >= 50
    )
    tokenized_docs = [
        list(filter(None, map(words_of, text.split("\n")))) for _, text in rows
    ]
    for removed_words in map(words_of, counts_before - counts_after):
        matches = [
            (lines, i)
            for lines in tokenized_docs
            for i, words in enumerate(lines)
            if is_similar(words, removed_words)
        ]
        assert len({(id(lines), *lines[i]) for lines, i in matches}) >= 5 or any(
            count_shared_prefix_tokens(left[i:], right[j:])
            + count_shared_prefix_tokens(left[:i][::-1], right[:j][::-1])
            >= 50
            for (left, i), (right, j) in combinations(matches, 2)
            if left is not right
        )


def test_edge_case_rows_keep_columns_and_lose_only_template_lines(spark):
    rows_with_footer = [
        (doc_id, f"{text}\nsent at noon" if words_of(text) else text, *rest)
        for doc_id, text, *rest in make_edge_case_rows()
    ]
    cleaned_df = drop_template_lines(table(spark, rows_with_footer, DOCUMENT_SCHEMA))
    assert_rows_equal(
        cleaned_df.drop("n_lines_dropped", "templates"), make_edge_case_rows()
    )

    docs = make_edge_case_documents(spark)
    result_df = drop_template_lines(docs, min_documents=2)
    assert result_df.columns == [*docs.columns, "n_lines_dropped"]
    assert_rows_equal(
        result_df.drop("n_lines_dropped", "templates"),
        collect_rows(docs.drop("templates")),
    )


def test_empty_table_returns_no_rows(spark):
    assert drop_template_lines(documents(spark, [])).collect() == []
