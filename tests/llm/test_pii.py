"""Tests for PII detection with regex patterns and the character tagger. All addresses and numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import collect_rows
from tests.llm.corpus import (
    collect_values_by_id,
    documents,
    make_edge_case_documents,
    generate_prose,
    table,
)
from wickwork.llm import queries
from wickwork.llm.char_tagger import WINDOW, CharTagger, Span
from wickwork.llm.pii import bootstrap_tagger, find_pii, fit_tagger, redact_text
from wickwork.llm.pii_examples import generate_synthetic_examples
from wickwork.llm.pii_patterns import KINDS, find_pattern_spans
from wickwork.sources.dataset import Dataset

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FUZZ_FRAGMENTS = [
    "a",
    "é",
    "@",
    ".",
    "-",
    " ",
    "+",
    "_",
    "(",
    "0",
    "25",
    "256",
    "b.c",
    "1.2.3",
    "+1 555",
    "4111111111111111",
]


def reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(digits[0::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark) -> CharTagger:
    return bootstrap_tagger(make_edge_case_documents(spark))


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS), max_size=25).map("".join))
def test_linear_time_patterns_match_reference(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_long_character_runs_avoid_excessive_backtracking():
    assert find_pattern_spans("a" * 500_000 + "@ " + "7" * 500_000 + ".1.1.1") == []


def test_pii_query_returns_all_pattern_spans_and_none_for_clean_documents(
    spark, sample_dir
):
    expected = []
    for doc_id, text in collect_rows(
        Dataset(spark, sample_dir).table("documents"), "doc_id", "text"
    ):
        spans = reference_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert collect_rows(queries.pii_spans(spark, sample_dir)) == expected


def test_tagger_exact_match_rate_on_held_out_examples(tagger):
    texts, spans = zip(
        *generate_synthetic_examples(
            [generate_prose(seed) for seed in range(100, 150)], count=1_000, seed=1
        )
    )
    assert (
        sum(
            predicted == expected
            for predicted, expected in zip(tagger.spans(texts), spans)
        )
        > 930
    )


def test_spans_are_not_split_at_window_boundaries(tagger):
    filler = generate_prose(3, 400)
    value = "kate.miller [at] example [dot] org"
    starts = range(WINDOW - 120, WINDOW + 20)
    predicted = tagger.spans(
        [f"{filler[-start + 1 :]} {value} {filler}" for start in starts]
    )
    assert all(
        Span("email", start, start + len(value)) in spans
        for start, spans in zip(starts, predicted)
    )


def test_tagger_detects_formats_that_patterns_miss(spark, tagger):
    cases = {
        "kate@example.org": "<EMAIL>",
        "kate (at) example(dot)org": "<EMAIL>",
        "192[.]0[.]2[.]17": "<IP>",
        "(202) 555-0147": "<PHONE>",
        "4111.1111.1111.1111": "<CARD>",
        "4111 1111 1111 1112": "4111 1111 1111 1112",
        "2025-03-04": "2025-03-04",
        "e3002025550147f1": "e3002025550147f1",
    }
    result = find_pii(
        documents(spark, [f"😀 bade fiba {value} gole kaba" for value in cases]),
        tagger,
        redact=True,
    )
    assert collect_values_by_id(result, "text") == [
        f"😀 bade fiba {expected} gole kaba" for expected in cases.values()
    ]


def test_tagger_learns_custom_entity_types_from_labelled_spans(spark):
    def make_example(seed: int) -> tuple:
        return (
            f"{generate_prose(seed, 9)[:30]:30} KX/{seed * 7919 % 10**5:05} {generate_prose(-seed, 6)}",
            [("badge", 31, 39)],
        )

    edge_case_rows = [(None, None), ("short", [None, ("badge", 2, 99), (None, 0, 1)])]
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    train_df = table(spark, [*map(make_example, range(200)), *edge_case_rows], schema)
    texts, spans = zip(*map(make_example, range(200, 220)))
    assert fit_tagger(train_df, steps=80).spans(texts) == list(spans)


def test_redaction_merges_overlapping_spans():
    assert (
        redact_text("0123456789", [Span("b", 3, 7), Span("a", 1, 5), Span("c", 7, 8)])
        == "0<A><C>89"
    )


def test_edge_case_rows_and_empty_input_have_no_spans(spark, tagger):
    docs = make_edge_case_documents(spark)
    empty_df = documents(spark, [])
    assert collect_values_by_id(find_pii(docs, tagger), "spans") == [[]] * docs.count()
    assert find_pii(empty_df, bootstrap_tagger(empty_df, steps=1)).collect() == []
