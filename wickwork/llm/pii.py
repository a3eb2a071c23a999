"""PII detection and redaction, using regexes for standard formats and a neural tagger for other variants."""

import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wickwork.llm.char_tagger import CharTagger, Span
from wickwork.llm.columns import sanitize_text
from wickwork.llm.pii_examples import generate_synthetic_examples
from wickwork.llm.pii_patterns import KINDS, is_valid, find_pattern_spans
from wickwork.llm.texts import slice_batches
from wickwork.llm.training import sample_texts

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"

_ARROW_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)
_INSIDE_WORD = re.compile("(?<=[A-Za-z0-9])[A-Za-z0-9]")
_OBFUSCATED_EMAIL = re.compile(r"(?i)(@|[\[(]at[\])]) ?[\w-]++ ?(\.|[\[(]dot[\])] ?)\w")


def fit_tagger(
    labelled: DataFrame,
    max_texts: int = 20_000,
    max_bytes: int = 16 << 20,
    **fit_kwargs: int,
) -> CharTagger:
    """Train a tagger on rows with `text` and `spans` (`kind`, `start`, `end`), up to `max_texts` and `max_bytes`.

    Custom kinds such as names or addresses are supported. Null and out-of-bounds spans are ignored.
    """
    examples = []
    for row in sample_texts(
        labelled.select(sanitize_text(), "spans"), max_texts, max_bytes
    ).collect():
        spans = [
            Span(span.kind, span.start, span.end) for span in row.spans or () if span
        ]
        examples.append(
            (
                row.text,
                [
                    s
                    for s in spans
                    if None not in s and 0 <= s.start < s.end <= len(row.text)
                ],
            )
        )
    return CharTagger.fit(sorted(examples), **fit_kwargs)


def bootstrap_tagger(
    docs: DataFrame, max_texts: int = 500, max_bytes: int = 2 << 20, **fit_kwargs: int
) -> CharTagger:
    """Train a tagger on a sample of unlabelled documents, capped at `max_texts` and `max_bytes`.

    Labels come from regex matches and from synthetic values inserted into the sampled text.
    """
    texts = sorted(
        row.text
        for row in sample_texts(
            docs.select(sanitize_text()), max_texts, max_bytes
        ).collect()
    )
    pattern_examples = [
        (text, spans) for text in texts if (spans := find_pattern_spans(text))
    ]
    return CharTagger.fit(
        pattern_examples + generate_synthetic_examples(texts), **fit_kwargs
    )


def find_pii(docs: DataFrame, tagger: CharTagger, redact: bool = False) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, plus the redacted `text` if `redact` is set.

    The full text is scanned, and spans are sorted by kind and start. Offsets are code points, end-exclusive.
    Regex matches (`by_pattern`) are always kept. A tagger span is added if it passes validation for its kind,
    such as the Luhn check for cards, and neither splits a word nor overlaps a regex match.
    Null text is treated as empty and has no spans. IDs may be null or duplicated, and other columns are ignored.
    """
    texts = docs.select("doc_id", sanitize_text())
    schema = texts.select(
        "doc_id", lit(None).cast(SPANS_SCHEMA).alias("spans"), *["text"] * redact
    ).schema
    return texts.mapInArrow(partial(_find_pii_in_batches, tagger, redact), schema)


def redact_text(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a placeholder such as `<EMAIL>`. Overlapping spans share the first one's placeholder."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _filter_tagger_spans(
    text: str, pattern_spans: Sequence[Span], tagger_spans: Sequence[Span]
) -> list[Span]:
    def is_valid_span(kind: str, start: int, end: int) -> bool:
        if _INSIDE_WORD.match(text, start) or _INSIDE_WORD.match(text, end):
            return False
        return (
            bool(_OBFUSCATED_EMAIL.search(text[start:end]))
            if kind == "email"
            else is_valid(kind, text[start:end])
        )

    pattern_mask = np.zeros(len(text), bool)
    for _, start, end in pattern_spans:
        pattern_mask[start:end] = True
    return [
        span
        for span in tagger_spans
        if not pattern_mask[span.start : span.end].any() and is_valid_span(*span)
    ]


def _find_pii_in_batches(
    tagger: CharTagger, redact: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    kind_order = [*KINDS, *tagger.kinds]
    for batch in slice_batches(batches, 2 << 20):
        texts = batch["text"].to_pylist()
        batch_spans, redacted_texts = [], []
        for text, tagger_spans in zip(texts, tagger.spans(texts)):
            pattern_spans = find_pattern_spans(text)
            extra_spans = (
                _filter_tagger_spans(text, pattern_spans, tagger_spans)
                if tagger_spans
                else []
            )
            spans = [(*span, True) for span in pattern_spans] + [
                (*span, False) for span in extra_spans
            ]
            batch_spans.append(
                sorted(spans, key=lambda span: (kind_order.index(span[0]), span[1]))
            )
            redacted_texts += (
                [redact_text(text, pattern_spans + extra_spans)] if redact else []
            )
        result = pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "spans": pa.array(batch_spans, pa.list_(_ARROW_SPAN)),
            }
        )
        yield (
            result.append_column("text", pa.array(redacted_texts, pa.string()))
            if redact
            else result
        )
