"""A linear-chain conditional random field over a batch of sequences.

Emission scores have shape (steps, tags, sequences), and `transitions[a, b]` scores the transition from tag a to b.
Sequence i has `lengths[i]` steps (at least one); any remaining steps are padding.
"""

import numpy as np


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Decode the best tag paths, with shape (steps, sequences). Ties go to the lower tag, and padding is tagged 0."""
    num_steps, _, batch_size = emissions.shape
    best_scores = np.array(emissions, order="C")
    batch_transitions = np.repeat(transitions[:, :, None], batch_size, axis=2).astype(
        best_scores.dtype
    )
    for step in range(1, num_steps):
        best_scores[step] += (best_scores[step - 1, :, None] + batch_transitions).max(0)
    path = np.zeros((num_steps + 1, batch_size), np.int8)
    transitions_t = np.ascontiguousarray(transitions.T)
    for step in reversed(range(num_steps)):
        scores = transitions_t.take(path[step + 1], axis=0)
        scores[step + 1 >= lengths] = 0
        path[step] = np.add(scores, best_scores[step].T, out=scores).argmax(1) * (
            step < lengths
        )
    return path[:-1]


def may_have_nonzero_tags(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Cheaply prefilter unpadded sequences, returning False where the best path is guaranteed to be all tag 0.

    Any better path must contain a run of nonzero tags that outscores staying at tag 0. This computes an upper bound
    on that gain by allowing the best nonzero tag and the best transition between nonzero tags at every step.
    """
    if len(transitions) == 1:
        return np.zeros(emissions.shape[2], bool)
    transition_gains = transitions - transitions[0, 0]
    run_gains = emissions[:, 1:].max(1) - emissions[:, 0]
    entry_gain = transition_gains[0, 1:].max()
    continuation_gain = transition_gains[1:, 1:].max()
    for prev_gain, gain in zip(run_gains, run_gains[1:]):
        gain += np.maximum(prev_gain + continuation_gain, entry_gain)
    return (run_gains.max(0) + transition_gains[1:, 0].max() > 0) | (run_gains[-1] > 0)


def likelihood_gradients(
    emissions: np.ndarray,
    transitions: np.ndarray,
    lengths: np.ndarray,
    gold_tags: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of `gold_tags` and its gradients with respect to emissions and transitions."""
    num_steps, num_tags, _ = emissions.shape
    mask = (np.arange(num_steps)[:, None] < lengths)[:, None]
    max_scores = emissions.max(1, keepdims=True)
    exp_emissions = np.exp(emissions - max_scores, dtype=float)
    exp_transitions = np.exp(transitions, dtype=float)

    forward = np.empty_like(exp_emissions)
    scales = np.empty(max_scores.shape)
    for step in range(num_steps):
        unscaled = exp_emissions[step] * (
            exp_transitions.T @ forward[step - 1] if step else 1
        )
        scales[step] = unscaled.sum(0)
        forward[step] = unscaled / scales[step]
    backward = np.ones_like(exp_emissions)
    weighted_backward = exp_emissions / scales * mask
    for step in range(num_steps - 1, 0, -1):
        weighted_backward[step] *= backward[step]
        backward[step - 1] = np.where(
            mask[step], exp_transitions @ weighted_backward[step], 1
        )

    one_hot = ((gold_tags[:, None] == np.arange(num_tags)[:, None]) & mask).astype(
        float
    )
    gold_counts = np.tensordot(one_hot[:-1], one_hot[1:], ([0, 2], [0, 2]))
    expected_counts = (
        np.tensordot(forward[:-1], weighted_backward[1:], ([0, 2], [0, 2]))
        * exp_transitions
    )
    loss = (
        ((np.log(scales) + max_scores) * mask).sum()
        - (emissions * one_hot).sum()
        - (transitions * gold_counts).sum()
    )
    grad_emissions = forward * backward * mask - one_hot
    return (
        float(loss),
        grad_emissions.astype(emissions.dtype),
        (expected_counts - gold_counts).astype(transitions.dtype),
    )
