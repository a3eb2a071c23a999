"""A character-level BiLSTM-CRF tagger in NumPy (Lample et al. 2016) that supports texts of any length."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wickwork.llm import crf
from wickwork.llm.texts import lengths_to_offsets, segment_positions
from wickwork.llm.training import AdamOptimiser, Weights

HIDDEN_SIZE = 12
EMBEDDING_DIM = 8
WINDOW = 512
MARGIN = 24
TRAINING_WINDOW = 72

# Each ASCII character has its own ID; all other characters share the last ID.
_VOCAB_SIZE = 129
_INFERENCE_BATCH_SIZE = 512
_DECODE_BATCH_SIZE = 6 * _INFERENCE_BATCH_SIZE


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int


Example = tuple[str, Sequence[Span]]


@dataclass(frozen=True)
class CharTagger:
    """A BIO span tagger: tag 0 is outside any span, 2k + 1 begins a span of `kinds[k]`, and 2k + 2 continues it.

    Both LSTM directions are vectorised along an axis of length 2. The rows of `cells` are the input, forget and
    output gates and the cell candidate; its columns are the previous hidden state, character embedding and bias.
    """

    kinds: tuple[str, ...]
    weights: Weights

    @classmethod
    def fit(
        cls,
        examples: Sequence[Example],
        steps: int = 450,
        batch_size: int = 48,
        seed: int = 0,
    ) -> CharTagger:
        """Train by maximum likelihood on random windows, sampling three in four around a labelled span."""
        rng = np.random.default_rng(seed)
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        tagger = cls(kinds, _initialize_weights(2 * len(kinds) + 1, rng))
        char_ids, text_offsets = _encode_padded_texts(
            [text for text, _ in examples], TRAINING_WINDOW
        )
        tags = np.zeros(len(char_ids), np.int8)
        midpoints = []
        for offset, (_, spans) in zip(text_offsets, examples):
            for kind, start, end in spans:
                tags[offset + start : offset + end] = 2 * kinds.index(kind) + 2
                tags[offset + start] -= 1
                midpoints.append(offset + (start + end) // 2)
        optimiser = AdamOptimiser(tagger.weights)
        midpoints = np.array(midpoints)
        half_window = TRAINING_WINDOW // 2
        for step in range(steps if kinds else 0):
            window_starts = rng.choice(midpoints, batch_size) - half_window
            window_starts += rng.integers(
                -half_window // 2, half_window // 2, batch_size
            )
            window_starts[::4] = rng.integers(
                len(char_ids) - TRAINING_WINDOW, size=len(window_starts[::4])
            )
            indices = window_starts + np.arange(TRAINING_WINDOW)[:, None]
            _, gradients = tagger.gradients(char_ids[indices], tags[indices])
            grad_norm = (
                np.sqrt(sum((gradient**2).sum() for gradient in gradients.values()))
                + 1e-9
            )
            learning_rate = 0.04 * min(1, 2 * (1 - step / steps))
            optimiser.step(
                {name: gradient / grad_norm for name, gradient in gradients.items()},
                learning_rate,
            )
        return tagger

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans of each text, in order.

        Each text is split into windows that overlap by twice `MARGIN` and are decoded independently. A character
        takes its tag from the window that gives it the most context. Spans are then extracted from the tags of the
        whole text, so they may cross any number of windows.
        """
        char_ids, text_offsets = _encode_padded_texts(texts, WINDOW)
        lengths = np.array([len(text) for text in texts], int)
        stride = WINDOW - 2 * MARGIN
        window_counts = -(-lengths // stride)
        window_starts = np.repeat(
            text_offsets - MARGIN, window_counts
        ) + stride * segment_positions(window_counts)
        tags = np.zeros(len(char_ids), np.int8)
        for starts in _split_batches(window_starts, _DECODE_BATCH_SIZE):
            starts, emissions = (
                np.concatenate(parts, axis=-1)
                for parts in zip(*self._doubtful(char_ids, starts))
            )
            paths = crf.viterbi(
                emissions, self.weights["transitions"], np.full(len(starts), WINDOW)
            )
            tags[starts + np.arange(MARGIN, WINDOW - MARGIN)[:, None]] = paths[
                MARGIN:-MARGIN
            ]
        return [
            self._read(tags[offset : offset + length])
            for offset, length in zip(text_offsets, lengths)
        ]

    def emissions(self, char_ids: np.ndarray) -> np.ndarray:
        """Compute emission scores of shape (steps, tags, windows) from character IDs of shape (steps, windows)."""
        return self._emit(self._run(char_ids))

    def gradients(
        self, char_ids: np.ndarray, gold_tags: np.ndarray
    ) -> tuple[float, Weights]:
        """Compute the negative log-likelihood of `gold_tags` and its gradients using backpropagation through time."""
        num_steps, batch_size = char_ids.shape
        cache = []
        states = self._run(char_ids, cache)
        loss, grad_emissions, grad_transitions = crf.likelihood_gradients(
            self._emit(states),
            self.weights["transitions"],
            np.full(batch_size, num_steps),
            gold_tags,
        )
        grad_states = self.weights["output"].T @ grad_emissions
        grad_states = np.stack(
            [grad_states[:, :HIDDEN_SIZE], grad_states[::-1, HIDDEN_SIZE:-1]], axis=1
        )

        inputs, gates, prev_cell, tanh_cell = map(np.stack, zip(*cache))
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        gate_derivatives = np.stack(
            [
                candidate * input_gate * (1 - input_gate),
                prev_cell * forget_gate * (1 - forget_gate),
                tanh_cell * output_gate * (1 - output_gate),
                input_gate * (1 - candidate**2),
            ],
            axis=2,
        )
        dhidden_dcell = output_gate * (1 - tanh_cell**2)
        grad_inputs = np.empty_like(inputs)
        grad_hidden = 0
        grad_cell = 0
        grad_gates = gate_derivatives.reshape(gates.shape)
        gate_weights_t = self.weights["cells"].swapaxes(1, 2)
        for step in reversed(range(num_steps)):
            grad_hidden = grad_hidden + grad_states[step]
            grad_cell = grad_cell + grad_hidden * dhidden_dcell[step]
            gate_derivatives[step] *= np.stack(
                [grad_cell, grad_cell, grad_hidden, grad_cell], axis=1
            )
            np.matmul(gate_weights_t, grad_gates[step], out=grad_inputs[step])
            grad_hidden = grad_inputs[step, :, :HIDDEN_SIZE]
            grad_cell = grad_cell * forget_gate[step]

        flat_ids = _stack_bidirectional(char_ids).ravel()
        grad_embedded = (
            grad_inputs[:, :, HIDDEN_SIZE:-1]
            .transpose(2, 0, 1, 3)
            .reshape(EMBEDDING_DIM, -1)
        )
        return loss, {
            "embeddings": np.stack(
                [
                    np.bincount(flat_ids, values, _VOCAB_SIZE)
                    for values in grad_embedded
                ],
                axis=1,
            ),
            "cells": (grad_gates @ inputs.swapaxes(2, 3)).sum(0),
            "output": (grad_emissions @ states.swapaxes(1, 2)).sum(0),
            "transitions": grad_transitions,
        }

    def _run(self, char_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run the BiLSTM and return each step's forward state, backward state and constant 1 for the bias.

        If `cache` is given, the activations needed for backpropagation are appended to it.
        """
        num_steps, batch_size = char_ids.shape
        embeddings = self.weights["embeddings"]
        # sigmoid(x) = 1/2 + tanh(x/2)/2, so a single tanh call computes all four gates.
        gate_weights = self.weights["cells"].copy()
        gate_weights[:, : 3 * HIDDEN_SIZE] /= 2
        inputs = np.zeros(
            (2, HIDDEN_SIZE + EMBEDDING_DIM + 1, batch_size), gate_weights.dtype
        )
        gates = np.empty((2, 4 * HIDDEN_SIZE, batch_size), gate_weights.dtype)
        states = np.empty(
            (num_steps, 2 * HIDDEN_SIZE + 1, batch_size), gate_weights.dtype
        )
        inputs[:, -1] = states[:, -1] = 1
        hidden = inputs[:, :HIDDEN_SIZE]
        embedded = inputs[:, HIDDEN_SIZE:-1].swapaxes(1, 2)
        sigmoid_gates = gates[:, : 3 * HIDDEN_SIZE]
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
        cell = np.zeros_like(hidden)
        for step, step_ids in enumerate(_stack_bidirectional(char_ids)):
            embedded[:] = embeddings.take(step_ids, axis=0)
            np.tanh(np.matmul(gate_weights, inputs, out=gates), out=gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            prev_cell = cell
            cell = forget_gate * cell + input_gate * candidate
            tanh_cell = np.tanh(cell)
            if cache is not None:
                cache.append((inputs.copy(), gates.copy(), prev_cell, tanh_cell))
            states[step, :HIDDEN_SIZE], states[-1 - step, HIDDEN_SIZE:-1] = np.multiply(
                output_gate, tanh_cell, out=hidden
            )
        return states

    def _emit(self, states: np.ndarray) -> np.ndarray:
        return self.weights["output"] @ states

    def _doubtful(
        self, char_ids: np.ndarray, window_starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run batched inference and yield the offsets and emissions of windows whose best path may contain a span."""
        for starts in _split_batches(window_starts, _INFERENCE_BATCH_SIZE):
            emissions = self.emissions(sliding_window_view(char_ids, WINDOW)[starts].T)
            needs_decoding = crf.may_have_nonzero_tags(
                emissions, self.weights["transitions"]
            )
            yield starts[needs_decoding], emissions[:, :, needs_decoding]

    def _read(self, tags: np.ndarray) -> list[Span]:
        if not tags.any():
            return []
        kind_ids = (tags - 1) // 2
        bounds = [
            *np.flatnonzero(
                (tags % 2 == 1) | (np.diff(kind_ids, prepend=-1) != 0)
            ).tolist(),
            len(tags),
        ]
        return [
            Span(self.kinds[kind_ids[start]], start, end)
            for start, end in zip(bounds, bounds[1:])
            if tags[start]
        ]


def _split_batches(values: np.ndarray, batch_size: int) -> list[np.ndarray]:
    return [
        values[start : start + batch_size]
        for start in range(0, len(values), batch_size)
    ]


def _stack_bidirectional(char_ids: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.stack([char_ids, char_ids[::-1]], axis=1))


def _encode_padded_texts(
    texts: Sequence[str], padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with `padding` newlines around each, and return the character IDs and text start offsets."""
    padded_text = ("\n" * padding).join(["", *texts, ""])
    char_ids = np.minimum(
        np.frombuffer(padded_text.encode("utf-32-le"), np.uint32), _VOCAB_SIZE - 1
    ).astype(np.uint8)
    return (
        char_ids,
        lengths_to_offsets([len(text) + padding for text in texts])[:-1] + padding,
    )


def _initialize_weights(num_tags: int, rng: np.random.Generator) -> Weights:
    weights = {
        "embeddings": rng.normal(0, 0.3, (_VOCAB_SIZE, EMBEDDING_DIM)),
        "cells": rng.normal(
            0, 0.25, (2, 4 * HIDDEN_SIZE, HIDDEN_SIZE + EMBEDDING_DIM + 1)
        ),
        "output": rng.normal(0, 0.2, (num_tags, 2 * HIDDEN_SIZE + 1)),
        "transitions": np.zeros((num_tags, num_tags)),
    }
    # Start with similar embeddings within each character class (letters, digits, whitespace), a positive
    # forget-gate bias to retain the cell state, and a penalty on invalid BIO transitions to keep spans intact.
    for dimension, in_class in enumerate((str.isalpha, str.isdigit, str.isspace)):
        weights["embeddings"][
            [char_id for char_id in range(128) if in_class(chr(char_id))], dimension
        ] += 2
    weights["cells"][:, HIDDEN_SIZE : 2 * HIDDEN_SIZE, -1] += 1.5
    for inside_tag in range(2, num_tags, 2):
        weights["transitions"][:, inside_tag] = -4
        weights["transitions"][inside_tag - 1 : inside_tag + 1, inside_tag] = 0
    return {name: value.astype(np.float32) for name, value in weights.items()}
