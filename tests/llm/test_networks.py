"""Check the NumPy components: packed texts vs. plain Python, CRF vs. brute force, gradients vs. finite differences."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_prose, words_of
from wickwork.llm import crf
from wickwork.llm.blocks import partition_into_blocks, decode_blocks, assign_shards
from wickwork.llm.char_tagger import CharTagger, Span
from wickwork.llm.text_cnn import TextCnn, Tokens
from wickwork.llm.texts import PackedTexts, slice_batches


def numerical_gradient(loss_fn, weight: np.ndarray, index: tuple) -> float:
    """Estimate the derivative of the loss with respect to one weight using central differences."""
    original, losses = weight[index], []
    for step in (1e-6, -1e-6):
        weight[index] = original + step
        losses.append(loss_fn())
    weight[index] = original
    return (losses[0] - losses[1]) / 2e-6


def largest_gradient_indices(gradient: np.ndarray) -> list[tuple]:
    return [
        np.unravel_index(i, gradient.shape)
        for i in np.argsort(np.abs(gradient), axis=None)[-6:]
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab \n\t\x0b\0é😀 ", max_size=40), min_size=1, max_size=6))
def test_word_and_line_hashes_match_iff_text_matches(texts):
    packed = PackedTexts.of(pa.array(["skipped", *texts]).slice(1))
    for spans, split in (
        (packed.words(), words_of),
        (packed.lines(), lambda text: text.split("\n")),
    ):
        segments = [segment for text in texts for segment in split(text)]
        hashes = spans.hashes().tolist()
        assert spans.counts.tolist() == [len(split(text)) for text in texts]
        assert len(set(zip(segments, hashes))) == len(set(segments)) == len(set(hashes))


def test_slice_batches_preserves_rows_and_limits_bytes():
    texts = ["x" * size for size in (3, 0, 4, 50, 2, 2, 9)]
    batches = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], 10)
    ]
    assert sum(batches, []) == texts and all(
        len("".join(batch[:-1])) < 10 for batch in batches
    )


def test_crf_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([5, 1, 3, 4])
    emissions = rng.normal(size=(5, 3, 4))
    transitions = rng.normal(size=(3, 3))
    true_tags = rng.integers(3, size=(5, 4))
    expected_loss = 0
    best_paths = crf.viterbi(emissions, transitions, lengths)
    for i, length in enumerate(lengths):
        scores = {
            path: emissions[range(length), path, i].sum()
            + sum(transitions[pair] for pair in zip(path, path[1:]))
            for path in product(range(3), repeat=length)
        }
        assert tuple(best_paths[:, i]) == max(scores, key=scores.get) + (0,) * (
            5 - length
        )
        expected_loss += (
            np.logaddexp.reduce(list(scores.values()))
            - scores[tuple(true_tags[:length, i])]
        )

    def loss_and_gradients() -> tuple:
        return crf.likelihood_gradients(emissions, transitions, lengths, true_tags)

    actual_loss, *gradients = loss_and_gradients()
    assert actual_loss == pytest.approx(expected_loss)
    for weight, gradient in zip((emissions, transitions), gradients):
        for index in np.ndindex(weight.shape):
            assert gradient[index] == pytest.approx(
                numerical_gradient(lambda: loss_and_gradients()[0], weight, index),
                abs=1e-6,
            )


def test_nonzero_tag_prefilter_has_no_false_negatives():
    rng = np.random.default_rng(0)
    for _ in range(20):
        emissions = rng.normal(size=(6, 4, 500))
        transitions = rng.normal(size=(4, 4))
        emissions[:, 0] += 4
        has_tags = crf.viterbi(emissions, transitions, np.full(500, 6)).any(0)
        is_candidate = crf.may_have_nonzero_tags(emissions, transitions)
        assert is_candidate[has_tags].all() and not is_candidate.all()


def test_tagger_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    trained = CharTagger.fit([("some text", [Span("kind", 2, 6)])], steps=2)
    tagger = CharTagger(
        trained.kinds,
        {name: value.astype(float) for name, value in trained.weights.items()},
    )
    symbols = rng.integers(95, 105, size=(7, 3))
    true_tags = rng.integers(3, size=(7, 3))
    for name, gradient in tagger.gradients(symbols, true_tags)[1].items():
        for index in [
            *largest_gradient_indices(gradient),
            *(tuple(rng.integers(gradient.shape)) for _ in range(20)),
        ]:
            expected = numerical_gradient(
                lambda: tagger.gradients(symbols, true_tags)[0],
                tagger.weights[name],
                index,
            )
            assert gradient[index] == pytest.approx(expected, abs=1e-5)


def test_classifier_gradients_match_finite_differences():
    tokens = Tokens.of(pa.array([generate_prose(seed, 9) for seed in range(4)]))
    labels = np.array([0, 1, 0, 1])
    model = TextCnn(
        {
            name: value.astype(float)
            for name, value in TextCnn.fit(tokens, 1 - labels, 9).weights.items()
        }
    )
    gradients, embedding_rows = model.gradients(*tokens.padded(), labels)

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - model.scores(tokens))).sum()

    for name, gradient in gradients.items():
        for index in largest_gradient_indices(gradient):
            weight_index = (
                (embedding_rows[index[0]], index[1]) if name == "embeddings" else index
            )
            expected = numerical_gradient(
                compute_loss, model.weights[name], weight_index
            )
            assert gradient[index] == pytest.approx(expected, rel=1e-3)


@pytest.mark.parametrize("shards", [1, 3, 70_000])
def test_blocks_of_any_size_round_trip(shards):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 2_000)
    blocks = pa.concat_tables(
        [
            partition_into_blocks(chunk, shards, chunk, chunk // 7)
            for chunk in (keys[:9], keys[9:], keys[:0])
        ]
    )
    decoded_keys, decoded_values = decode_blocks(blocks, 2)
    assert (
        sorted(decoded_keys) == sorted(keys)
        and (decoded_values == decoded_keys // 7).all()
    )
    assert (
        np.repeat(blocks["shard"].to_numpy(), blocks["entries"].to_numpy())
        == assign_shards(decoded_keys, shards)
    ).all()
