"""Tests for detecting verbatim and re-parameterised benchmark items. All questions are synthetic."""

import pytest

from tests.comparison import collect_rows, collect_values
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_prose,
    table,
    words_of,
)
from wickwork.llm import decontamination, queries
from wickwork.llm.decontamination import decontaminate, find_contamination
from wickwork.sources.dataset import Dataset

TEMPLATE = (
    "{a} walks {n} {unit} to the market and buys {m} apples for {b}. "
    "How far has {again} walked after going there and back with the {same} apples?"
)
ORIGINAL_PARAMS = {
    "a": "Alice",
    "again": "Alice",
    "b": "Bob",
    "n": "3",
    "m": "12",
    "same": "12",
    "unit": "miles",
}
CHANGED_PARAMS = {
    "a": "Émile",
    "again": "Émile",
    "b": "Dana",
    "n": "4.5",
    "m": "seven",
    "same": "seven",
    "unit": "km",
}
QUESTION = TEMPLATE.format(**ORIGINAL_PARAMS)
ITEM_SCHEMA = "item_id long, text string"
ITEMS = [
    (1, QUESTION),
    (2, "Name the largest ringed planet."),
    (3, "12 + 15 * 31 - 7 / 2 = ?"),
    (4, "Why?"),
    (5, None),
]

CASES = {
    "verbatim": (QUESTION, [1], False),
    "other case and spacing": (
        QUESTION.upper().replace(" ", "\n ").replace(".", ""),
        [1],
        False,
    ),
    "a passage of thirteen words": (" ".join(QUESTION.split()[4:17]), [1], False),
    "a phrase of nine words": (" ".join(QUESTION.split()[4:13]), [], False),
    "other numbers, names and units": (TEMPLATE.format(**CHANGED_PARAMS), [1], True),
    "two versions in one text": (
        TEMPLATE.format(**CHANGED_PARAMS)
        + TEMPLATE.format(**ORIGINAL_PARAMS | {"n": "9"}),
        [1],
        True,
    ),
    "one name becomes two": (
        TEMPLATE.format(**CHANGED_PARAMS | {"again": "Fred"}),
        [],
        False,
    ),
    "two names become one": (
        TEMPLATE.format(**CHANGED_PARAMS | {"b": "Émile"}),
        [],
        False,
    ),
    "one number becomes two": (
        TEMPLATE.format(**CHANGED_PARAMS | {"same": "8"}),
        [],
        False,
    ),
    "an item shorter than a window": ("Name the largest ringed planet!", [2], False),
    "bare numbers, verbatim": ("12+15*31-7/2", [3], False),
    "any other five numbers": ("1 2 3 4 5", [], False),
    "an item too short to tell": ("Why?", [], False),
}


@pytest.fixture(scope="module")
def found(spark) -> dict:
    texts = [
        f"{generate_prose(seed)} {text} {generate_prose(-seed)}"
        for seed, (text, *_) in enumerate(CASES.values())
    ]
    result_df = find_contamination(
        documents(spark, texts), table(spark, ITEMS * 2, ITEM_SCHEMA)
    )
    return dict(
        zip(
            CASES,
            collect_rows(
                result_df, "doc_id", "contaminated", "item_ids", "reparameterised"
            ),
            strict=True,
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_classifies_contamination(found, case):
    _, item_ids, is_reparameterised = CASES[case]
    assert found[case][1:] == (bool(item_ids), item_ids, is_reparameterised)


def test_detects_parameter_heavy_items_with_changed_values(spark):
    word_problem = "Tom has {} dollars, Ann has {} dollars and Bob has {} dollars. Who has the most?"
    arithmetic = "{} plus {} 4 times {} 9"
    number_list = "what is the mean of {} 21 22 23 24 {} 25 26 27 28 29 {}"
    templates = [word_problem, arithmetic, number_list]
    items_df = table(
        spark,
        [
            (item_id, template.format(5, 7, 5))
            for item_id, template in enumerate(templates)
        ],
        ITEM_SCHEMA,
    )
    variants = [
        template.format(*values)
        for values in ((6, 8, 6), (6, 8, 3))
        for template in templates
    ]
    texts = [
        f"{generate_prose(seed)} 1 2 {variant} 3 4 {generate_prose(-seed)}"
        for seed, variant in enumerate(variants)
    ] + variants[:3]
    actual = collect_rows(
        find_contamination(documents(spark, texts), items_df),
        "doc_id",
        "item_ids",
        "coverage",
    )
    full_matches = [([item_id], 1.0) for item_id in range(3)]
    assert [row[1:] for row in actual] == [
        *full_matches,
        *[([], 0.0)] * 3,
        *full_matches,
    ]


def test_query_flags_documents_with_13_gram_overlap(spark, sample_dir):
    def get_ngrams(text: str) -> set[tuple]:
        words = words_of(text)
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    dataset = Dataset(spark, sample_dir)
    benchmark_ngrams = set().union(
        *map(get_ngrams, collect_values(dataset.table("benchmark"), "text"))
    )
    expected = [
        doc_id
        for doc_id, text in collect_rows(dataset.table("documents"), "doc_id", "text")
        if get_ngrams(text) & benchmark_ngrams
    ]
    contaminated_df = queries.benchmark_contamination(spark, sample_dir).filter(
        "contaminated"
    )
    assert collect_values(contaminated_df, "doc_id") == expected != []


@pytest.mark.parametrize("hashes", [0, 1_000])
def test_result_is_unchanged_when_benchmark_exceeds_broadcast_limit(
    spark, monkeypatch, hashes
):
    monkeypatch.setattr(decontamination, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_HASHES", hashes)
    docs = documents(spark, [TEMPLATE.format(**CHANGED_PARAMS), generate_prose(1)])
    assert collect_values(
        decontaminate(docs, table(spark, ITEMS, ITEM_SCHEMA)), "doc_id"
    ) == [1]


def test_edge_case_rows_are_evaluated_independently(spark):
    docs = make_edge_case_documents(spark)
    end_of_long_text = generate_prose(4, 40_000, 5_000)[-200:]
    clean_df = decontaminate(
        docs,
        table(
            spark,
            [(None, generate_prose(8)), (1, generate_prose(60)), (2, end_of_long_text)],
            ITEM_SCHEMA,
        ),
    )
    assert clean_df.columns == docs.columns
    assert collect_values(clean_df, "doc_id") == [None, None, 1, 2, 3, 5, 5, 6, 7]


def test_empty_tables_have_no_contamination(spark):
    assert (
        find_contamination(
            documents(spark, []), table(spark, ITEMS, ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert (
        decontaminate(
            documents(spark, [QUESTION]), table(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
