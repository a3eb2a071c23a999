"""Quality rules based on symbol and repetition counts, and a CRF that labels each line as content or boilerplate."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from wickwork.llm import crf
from wickwork.llm.columns import row_key, sanitize_text, exclude_rows
from wickwork.llm.texts import (
    Spans,
    PackedTexts,
    lengths_to_offsets,
    segment_positions,
    segment_sums,
    mix64,
    slice_batches,
)
from wickwork.llm.training import (
    AdamOptimiser,
    Weights,
    sample_labelled_texts,
    sample_texts,
)

REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = (
    "constant",
    "log_words",
    "word_length",
    "symbols",
    "punctuation",
    "capitals",
    "digits",
    "repeated_windows",
    "stutter",
    "ends_sentence",
    "seen_before",
)
TRAINING_LINES = 32


@dataclass(frozen=True)
class LineFeatures:
    """Line numbers, word counts and `FEATURES` for the non-blank lines in a batch of texts."""

    bounds: np.ndarray
    numbers: np.ndarray
    words: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class LineModel:
    """A linear-chain CRF over a text's non-blank lines, where tag 0 is content and 1 is boilerplate."""

    weights: Weights

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, steps: int = 150
    ) -> LineModel:
        """Split labelled lines into sequences and fit by maximum likelihood with weak L2 regularisation."""
        model = cls(
            {"emissions": np.zeros((2, len(FEATURES))), "transitions": np.zeros((2, 2))}
        )
        starts = np.arange(0, len(features), TRAINING_LINES)
        indices = np.minimum(
            starts + np.arange(TRAINING_LINES)[:, None], len(features) - 1
        )
        sequences = features[indices]
        lengths = np.minimum(len(features) - starts, TRAINING_LINES)
        optimiser = AdamOptimiser(model.weights)
        for _ in range(steps if len(features) else 0):
            emissions = model.weights["emissions"] @ sequences.swapaxes(1, 2)
            _, emission_grads, transition_grads = crf.likelihood_gradients(
                emissions, model.weights["transitions"], lengths, labels[indices]
            )
            gradients = {
                "emissions": (emission_grads @ sequences).sum(0),
                "transitions": transition_grads,
            }
            optimiser.step(
                {
                    name: grad + 0.05 * model.weights[name]
                    for name, grad in gradients.items()
                },
                0.15,
            )
        return model

    def decode(self, lines: LineFeatures) -> np.ndarray:
        """Return a per-line boilerplate mask, using Viterbi decoding over each full text."""
        emissions = lines.features @ self.weights["emissions"].T
        line_counts = np.diff(lines.bounds)
        is_boilerplate = np.zeros(len(emissions), bool)
        length_buckets = np.frexp(line_counts)[1]
        for bucket in np.unique(length_buckets[line_counts > 0]):
            text_ids = np.flatnonzero(length_buckets == bucket)
            indices = (
                lines.bounds[text_ids] + np.arange(line_counts[text_ids].max())[:, None]
            )
            sequences = emissions.take(indices, axis=0, mode="clip").swapaxes(1, 2)
            is_boilerplate[
                indices[
                    crf.viterbi(
                        sequences, self.weights["transitions"], line_counts[text_ids]
                    )
                    == 1
                ]
            ] = True
        return is_boilerplate


def fit_line_model(
    labelled_docs: DataFrame, max_texts: int = 3000, max_bytes: int = 8 << 20
) -> LineModel:
    """Train on rows with `text` and zero-based `boilerplate_lines`, sampling up to `max_texts` and `max_bytes`."""
    sample = sample_texts(
        labelled_docs.select(sanitize_text(), "boilerplate_lines"), max_texts, max_bytes
    ).toArrow()
    sample = sample.sort_by("text")
    lines = _extract_line_features(sample)
    boilerplate_by_text = [
        set(line_nos or ()) for line_nos in sample["boilerplate_lines"].to_pylist()
    ]
    text_ids = np.repeat(np.arange(len(sample)), np.diff(lines.bounds))
    is_boilerplate = [
        line_no in boilerplate_by_text[text_id]
        for text_id, line_no in zip(text_ids, lines.numbers)
    ]
    return LineModel.fit(lines.features, np.array(is_boilerplate, int))


def bootstrap_line_model(
    docs: DataFrame, labels: DataFrame, per_class: int = 1000, max_bytes: int = 8 << 20
) -> LineModel:
    """Train from document labels, sampling up to `per_class` documents per `quality` and `max_bytes` in total.

    Each line inherits its document's label. Short runs of lines are shuffled so that the training sequences
    alternate between content and boilerplate like real pages. With no low-quality documents, all lines are content.
    """
    sample = sample_labelled_texts(
        docs, labels, "quality", per_class, max_bytes
    ).toArrow()
    sample = sample.sort_by([("text", "ascending"), ("label", "ascending")])
    lines = _extract_line_features(sample)
    rng = np.random.default_rng(0)
    line_counts = np.diff(lines.bounds)
    run_ids = np.cumsum(
        (segment_positions(line_counts) == 0) | (rng.random(line_counts.sum()) < 0.2)
    )
    order = np.argsort(rng.random(len(run_ids) + 1)[run_ids], kind="stable")
    return LineModel.fit(
        lines.features[order],
        np.repeat(1 - sample["label"].to_numpy(), line_counts)[order],
    )


def evaluate_quality(
    docs: DataFrame,
    model: LineModel,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Compute quality metrics for each row and flag whether it passes the filter.

    Returns `doc_id`, the `COUNT_COLUMNS`, `base_failed`, `kept`, `content_share`, `boilerplate_lines` and `row_key`.

    Words are delimited by ASCII whitespace, and `word_chars` counts their code points. `n_dup_lines` counts
    non-blank lines that duplicate an earlier line, and `n_repeat_words` counts words in repeated 8-grams.
    A text fails the base rules if it has fewer than `min_words` words or more than `max_repeat_percent` of them
    are repeated. Otherwise it is kept if at least `min_content_share` of its words are in lines that the model
    labels as content. `boilerplate_lines` holds the zero-based numbers of the lines labelled as boilerplate.

    Null text is treated as empty: all counts and `content_share` are 0, and the row is rejected. Ties between
    labels resolve to content. IDs may be null or duplicated, and other columns are ignored.
    """
    texts = docs.select("doc_id", row_key(), sanitize_text())
    count_columns = {
        name: lit(0).cast("long") for name in (*COUNT_COLUMNS, "content_words")
    }
    schema = (
        texts.drop("text")
        .withColumns(
            count_columns | {"boilerplate_lines": lit(None).cast("array<long>")}
        )
        .schema
    )
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    content_share = col("content_words") / greatest(n_words, lit(1))
    return texts.mapInArrow(partial(_evaluate_batches, model), schema).select(
        "doc_id",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & (content_share >= min_content_share)).alias("kept"),
        content_share.alias("content_share"),
        "boilerplate_lines",
        "row_key",
    )


def filter_by_quality(
    docs: DataFrame, model: LineModel, **thresholds: float
) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, with their columns unchanged."""
    return exclude_rows(
        docs, evaluate_quality(docs, model, **thresholds).filter(~col("kept"))
    )


def measure(column: pa.Array) -> tuple[dict[str, np.ndarray], LineFeatures]:
    """Compute the `COUNT_COLUMNS` for each text and the features of its non-blank lines."""
    texts = PackedTexts.of(column)
    words = texts.words()
    lines = texts.lines()
    data = texts.data
    hashes = words.hashes()
    line_bounds = np.append(lines.starts, len(data))
    word_offsets = np.searchsorted(words.starts, line_bounds)

    def count_bytes_per_line(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), line_bounds))

    def count_chars_per_line(charset: str) -> np.ndarray:
        lookup_table = bytes(chr(byte) in charset for byte in range(256))
        return count_bytes_per_line(
            np.frombuffer(data.tobytes().translate(lookup_table), bool)
        )

    word_counts = np.diff(word_offsets)
    char_counts = segment_sums(
        words.ends - words.starts, word_offsets
    ) - count_bytes_per_line(data & 0xC0 == 0x80)
    symbol_counts = count_chars_per_line(SYMBOLS)
    is_duplicate = word_counts > 0
    is_duplicate[
        np.unique(_salt_hashes_by_text(lines.hashes(), lines), return_index=True)[1]
    ] = False
    repeat_counts = segment_sums(_in_repeated_window(words, hashes), word_offsets)
    line_metrics = (
        word_counts,
        char_counts,
        symbol_counts,
        is_duplicate,
        repeat_counts,
    )
    counts = {
        name: segment_sums(values, lines.bounds)
        for name, values in zip(COUNT_COLUMNS, line_metrics)
    }

    repeats_previous = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)] & (
        segment_positions(word_counts) > 0
    )
    non_blank = np.flatnonzero(word_counts)
    ratio_numerators = [
        char_counts / 10,
        symbol_counts,
        count_chars_per_line(string.punctuation),
        count_chars_per_line(string.ascii_uppercase),
        count_chars_per_line(string.digits),
        repeat_counts,
        segment_sums(repeats_previous, word_offsets),
    ]
    ends_sentence = np.isin(
        data[words.ends[word_offsets[non_blank + 1] - 1] - 1], list(b".?!\"'")
    )
    features = np.column_stack(
        [
            np.ones(len(non_blank)),
            np.log(word_counts[non_blank]) / 4,
            *(
                np.minimum(values[non_blank] / word_counts[non_blank], 2)
                for values in ratio_numerators
            ),
            ends_sentence,
            is_duplicate[non_blank],
        ]
    )
    return counts, LineFeatures(
        np.searchsorted(non_blank, lines.bounds),
        segment_positions(lines.counts)[non_blank],
        word_counts[non_blank],
        features,
    )


def _salt_hashes_by_text(hashes: np.ndarray, spans: Spans) -> np.ndarray:
    """Salt each hash with its text's index so that hashes only match within the same text."""
    return hashes + mix64(spans.owners.view(np.uint64))


def _in_repeated_window(words: Spans, hashes: np.ndarray) -> np.ndarray:
    window_starts = np.flatnonzero(
        segment_positions(words.counts)
        <= np.repeat(words.counts - REPEAT_WINDOW, words.counts)
    )
    window_hashes = _salt_hashes_by_text(
        words.window_hashes(hashes, REPEAT_WINDOW), words
    )[window_starts]
    order = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeat_starts = window_starts[
        order[np.union1d(duplicate_indices, duplicate_indices + 1)]
    ]
    coverage_deltas = np.zeros(len(hashes) + 1, int)
    coverage_deltas[repeat_starts] += 1
    coverage_deltas[repeat_starts + REPEAT_WINDOW] -= 1
    return np.cumsum(coverage_deltas[:-1]) > 0


def _extract_line_features(sample: pa.Table) -> LineFeatures:
    chunks = [measure(batch["text"])[1] for batch in slice_batches(sample.to_batches())]
    chunks = chunks or [
        LineFeatures(
            np.zeros(1, int),
            np.zeros(0, int),
            np.zeros(0, int),
            np.zeros((0, len(FEATURES))),
        )
    ]
    line_counts, *columns = zip(
        *(
            (np.diff(chunk.bounds), chunk.numbers, chunk.words, chunk.features)
            for chunk in chunks
        )
    )
    return LineFeatures(
        lengths_to_offsets(np.concatenate(line_counts)), *map(np.concatenate, columns)
    )


def _evaluate_batches(
    model: LineModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        counts, lines = measure(batch["text"])
        is_boilerplate = model.decode(lines)
        offsets = lengths_to_offsets(is_boilerplate)[lines.bounds].astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                **counts,
                "content_words": segment_sums(
                    lines.words * ~is_boilerplate, lines.bounds
                ),
                "boilerplate_lines": pa.ListArray.from_arrays(
                    offsets, lines.numbers[is_boilerplate]
                ),
            }
        )
