"""A convolutional text classifier in NumPy (Kim 2014): hashed embeddings, filters of several widths, max pooling."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wickwork.llm.texts import PackedTexts, lengths_to_offsets, segment_positions
from wickwork.llm.training import AdamOptimiser, Weights

BUCKETS = 1 << 20
DIMENSIONS = 4
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
STEM_BYTES = 5
DROPOUT = 0.3
# Number of negative and positive examples per training batch.
BATCH_TEXTS = (28, 4)
# Noisy-OR leak probability: the probability of a positive label that no token explains.
LABEL_NOISE = 0.3

_PADDING = max(KERNEL_WIDTHS) - 1
_IS_LETTER = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class Tokens:
    """Concatenated word and stem hash buckets for a batch of texts, with the word count of each text."""

    buckets: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Tokens:
        """Tokenize into lowercase alphanumeric words and hash them. Bucket 0 is reserved for padding."""
        texts = PackedTexts.of(
            pc.utf8_lower(
                pc.replace_substring_regex(column, _NON_ASCII_PUNCTUATION, " ")
            )
        )
        words = texts.runs(_IS_LETTER.take(texts.data))
        hashes = np.stack([words.hashes(), ~words.hashes(STEM_BYTES)])
        return cls((hashes % (BUCKETS - 1) + 1).astype(np.int32), words.counts)

    @classmethod
    def joined(cls, parts: list[Tokens]) -> Tokens:
        return cls(
            np.hstack([part.buckets for part in parts]),
            np.hstack([part.counts for part in parts]),
        )

    def select(self, text_ids: np.ndarray) -> Tokens:
        counts = self.counts[text_ids]
        return Tokens(
            self.buckets[
                :,
                np.repeat(lengths_to_offsets(self.counts)[text_ids], counts)
                + segment_positions(counts),
            ],
            counts,
        )

    def padded(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the buckets, padded so that no filter spans two texts, and the offsets of each text's windows."""
        offsets = lengths_to_offsets(self.counts + _PADDING)
        buckets = np.zeros((2, offsets[-1] + _PADDING), np.int32)
        buckets[
            :,
            np.repeat(offsets[:-1] + _PADDING, self.counts)
            + segment_positions(self.counts),
        ] = self.buckets
        return buckets, offsets


@dataclass(frozen=True)
class TextCnn:
    """A binary document classifier. `filters` has one row per filter, zero-padded beyond its kernel width."""

    weights: Weights

    @classmethod
    def fit(
        cls, tokens: Tokens, labels: np.ndarray, steps: int = 300, seed: int = 0
    ) -> TextCnn:
        """Minimise cross-entropy on random mini-batches of full texts, with word dropout at rate `DROPOUT`.

        If either class is missing, the model predicts a constant: high if there are only positives, otherwise low.
        """
        rng = np.random.default_rng(seed)
        model = cls(_init_weights(rng))
        ids_by_class = [np.flatnonzero(labels == label) for label in (0, 1)]
        if not all(map(len, ids_by_class)):
            model.weights["output"][:] = 0
            model.weights["bias"][:] = 3 if len(ids_by_class[1]) else -3
            return model
        model.weights["embeddings"][:, 0] = 8 * _estimate_trigger_probabilities(
            tokens, labels
        )
        optimiser = AdamOptimiser(model.weights)
        for step in range(steps):
            batch_ids = np.concatenate(
                [
                    rng.choice(ids, count)
                    for ids, count in zip(ids_by_class, BATCH_TEXTS)
                ]
            )
            buckets, offsets = tokens.select(batch_ids).padded()
            buckets *= rng.random(buckets.shape) > DROPOUT
            gradients, rows = model.gradients(buckets, offsets, labels[batch_ids])
            optimiser.step(gradients, 0.01 * (1 - step / steps), {"embeddings": rows})
        return model

    def scores(self, tokens: Tokens) -> np.ndarray:
        """Return the positive-class probability for each text."""
        buckets, offsets = tokens.padded()
        return self._chances(
            self._pooled(self.weights["filters"] @ self._windows(buckets), offsets)
        )

    def gradients(
        self, buckets: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the summed cross-entropy and the row indices of the sparse embedding gradient."""
        windows = self._windows(buckets)
        feature_maps = self.weights["filters"] @ windows
        pooled = self._pooled(feature_maps, offsets)
        errors = self._chances(pooled) - labels
        grad_pooled = self.weights["output"][:, None] * errors * (pooled > 0)

        # Max pooling only passes the gradient to each filter's highest-scoring window.
        argmax = np.stack(
            [
                start + feature_maps[:, start:end].argmax(1)
                for start, end in zip(offsets, offsets[1:])
            ],
            1,
        )
        grad_words = (
            grad_pooled[:, :, None] * self.weights["filters"][:, None]
        ).reshape(-1, DIMENSIONS)
        rows, inverse = np.unique_inverse(
            buckets[:, (argmax[:, :, None] + np.arange(_PADDING + 1)).ravel()]
        )
        grad_embeddings = np.zeros((len(rows), DIMENSIONS))
        np.add.at(grad_embeddings, inverse.ravel(), np.tile(grad_words, (2, 1)))
        update_mask = (rows > 0) & grad_embeddings.any(1)
        return {
            "embeddings": grad_embeddings[update_mask],
            "filters": np.einsum("ft,wft->fw", grad_pooled, windows[:, argmax])
            * _build_filter_mask(),
            "offsets": grad_pooled.sum(1),
            "output": pooled @ errors,
            "bias": errors.sum(keepdims=True),
        }, rows[update_mask]

    def _windows(self, buckets: np.ndarray) -> np.ndarray:
        vectors = self.weights["embeddings"].take(buckets, axis=0).sum(0).T
        return np.vstack(
            [
                vectors[:, shift : vectors.shape[1] - _PADDING + shift]
                for shift in range(_PADDING + 1)
            ]
        )

    def _pooled(self, feature_maps: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.maximum(
            np.maximum.reduceat(feature_maps, bounds[:-1], axis=1)
            + self.weights["offsets"][:, None],
            0,
        )

    def _chances(self, pooled: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            (self.weights["output"] @ pooled.astype(float) + self.weights["bias"]) / 2
        )


def _build_filter_mask() -> np.ndarray:
    return (
        np.arange((_PADDING + 1) * DIMENSIONS)
        < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)[:, None] * DIMENSIONS
    )


def _init_weights(rng: np.random.Generator) -> Weights:
    """Initialise small random weights, plus a unit-weight path from the first embedding dimension to the output."""
    filter_mask = _build_filter_mask()
    weights = {
        "embeddings": np.zeros((BUCKETS, DIMENSIONS), np.float32),
        "filters": rng.normal(0, 0.2, filter_mask.shape) * filter_mask,
        "offsets": np.full(len(filter_mask), 0.1),
        "output": np.abs(rng.normal(0, 0.1, len(filter_mask))),
        "bias": np.array([-3.0]),
    }
    weights["embeddings"][1:] = 0.01 * rng.standard_normal(
        (BUCKETS - 1, DIMENSIONS), np.float32
    )
    weights["filters"][0, 0] = weights["output"][0] = 1
    return {name: value.astype(np.float32) for name, value in weights.items()}


def _estimate_trigger_probabilities(
    tokens: Tokens, labels: np.ndarray, iterations: int = 12
) -> np.ndarray:
    """Estimate each bucket's probability of triggering a positive label by fitting a noisy-OR model with EM.

    Max pooling trains one window per filter and text, so a randomly initialised network memorises rare words long
    before it finds the few predictive ones. These probabilities warm-start the embeddings towards predictive words.
    """
    token_text_ids = np.repeat(np.arange(len(labels)), tokens.counts)
    pair_keys = np.sort((token_text_ids * BUCKETS + tokens.buckets).ravel())
    text_ids, buckets = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], BUCKETS
    )
    doc_freq = np.bincount(buckets, minlength=BUCKETS)
    text_ids, buckets = text_ids[labels[text_ids] == 1], buckets[labels[text_ids] == 1]
    candidates, inverse = np.unique_inverse(buckets)
    probs = (np.bincount(inverse) / (doc_freq[candidates] + 2.0)) ** 4
    for _ in range(iterations):
        text_probs = 1 - (1 - LABEL_NOISE) * np.exp(
            np.bincount(text_ids, np.log1p(-probs)[inverse], len(labels))
        )
        probs *= np.bincount(inverse, 1 / text_probs[text_ids]) / (
            doc_freq[candidates] + 1
        )
    return np.bincount(candidates, probs, BUCKETS)
