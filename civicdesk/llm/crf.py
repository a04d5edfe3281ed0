"""A linear-chain conditional random field (Lafferty et al., 2001) for BIO (begin, inside, outside) tagging.

A label sequence's score is the sum of its token feature weights and transition weights. Chains start and end
in the ``OUTSIDE`` state, whose feature weights are fixed at zero.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from civicdesk.llm.tokens import expand_counts

OUTSIDE, BEGIN, INSIDE = range(3)
_BATCH_CHAINS = 64


class ChainModel(NamedTuple):
    """CRF parameters: ``weights[label, feature]`` and ``transitions[label, next label]``."""

    weights: np.ndarray
    transitions: np.ndarray


def forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute label marginals and expected transition counts from padded ``emissions[chain, position, label]``."""
    n_chains, max_len, _ = emissions.shape
    outside_one_hot = np.eye(3)[OUTSIDE]
    transition_factors = np.exp(transitions)
    # Append an end position to each chain. From the end onward, only OUTSIDE is allowed.
    factors = np.exp(
        np.pad(
            emissions - emissions.max(axis=2, keepdims=True), ((0, 0), (0, 1), (0, 0))
        )
    )
    factors[np.arange(max_len + 1) >= lengths[:, None]] = outside_one_hot
    forward = [np.tile(outside_one_hot, (n_chains, 1))]
    for pos in range(max_len):
        unnormalized = forward[-1] @ transition_factors * factors[:, pos]
        forward.append(unnormalized / unnormalized.sum(axis=1, keepdims=True))
    marginals = np.empty_like(factors)
    counts = np.zeros((3, 3))
    backward = np.ones((n_chains, 3))
    for pos in range(max_len, -1, -1):
        weighted_backward = factors[:, pos] * backward
        pair_marginals = (
            forward[pos][:, :, None]
            * transition_factors
            * weighted_backward[:, None, :]
        )
        pair_marginals /= pair_marginals.sum(axis=(1, 2), keepdims=True)
        marginals[:, pos] = pair_marginals.sum(axis=1)
        counts += pair_marginals[pos <= lengths].sum(axis=0)
        backward = weighted_backward @ transition_factors.T
        backward /= backward.sum(axis=1, keepdims=True)
    return marginals[:, :-1], counts


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    n_features: int,
    epochs: int = 5,
    learning_rate: float = 0.4,
) -> ChainModel:
    """Maximize the conditional likelihood with AdaGrad. Chain ``i`` spans rows ``offsets[i]:offsets[i + 1]``."""
    model = ChainModel(np.zeros((3, n_features), np.float32), np.zeros((3, 3)))
    grad_sq_sums = ChainModel(*(np.ones_like(param) for param in model))
    rng = np.random.default_rng(0)
    order = np.concatenate([rng.permutation(len(offsets) - 1) for _ in range(epochs)])
    for start in range(0, len(order), _BATCH_CHAINS):
        chains = order[start : start + _BATCH_CHAINS]
        lengths = offsets[chains + 1] - offsets[chains]
        chain_idx, pos = expand_counts(lengths)
        token_idx = offsets[chains][chain_idx] + pos
        emissions = np.zeros((len(chains), lengths.max(), 3))
        emissions[chain_idx, pos] = (
            model.weights.take(features[token_idx], axis=1).sum(axis=2).T
        )
        marginals, expected_counts = forward_backward(
            emissions, lengths, model.transitions
        )

        gold_path = np.full((len(chains), lengths.max() + 2), OUTSIDE)
        gold_path[chain_idx, pos + 1] = labels[token_idx]
        gold_transitions = (3 * gold_path[:, :-1] + gold_path[:, 1:])[
            np.arange(lengths.max() + 1) <= lengths[:, None]
        ]
        gradient = (
            np.bincount(gold_transitions, minlength=9).reshape(3, 3) - expected_counts
        )
        grad_sq_sums.transitions[:] += gradient**2
        model.transitions[:] += (
            learning_rate * gradient / np.sqrt(grad_sq_sums.transitions)
        )

        feature_ids, inverse_idx = np.unique(
            features[token_idx].ravel(), return_inverse=True
        )
        for label in (BEGIN, INSIDE):
            errors = (labels[token_idx] == label) - marginals[chain_idx, pos, label]
            gradient = np.bincount(
                inverse_idx, np.repeat(errors, features.shape[1]), len(feature_ids)
            )
            grad_sq_sums.weights[label, feature_ids] += gradient**2
            model.weights[label, feature_ids] += (
                learning_rate
                * gradient
                / np.sqrt(grad_sq_sums.weights[label, feature_ids])
            )
    return model


def viterbi(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring labels from ``emissions[token, label]`` for all chains delimited by ``offsets``.

    A token that scores best as ``OUTSIDE`` regardless of its neighbours is ``OUTSIDE`` on the optimal path. Such
    tokens split a chain into short segments, which are decoded as one batch, sorted longest first. The result is exact.
    """
    two_step_scores = transitions[:, :, None] + transitions[None]
    max_gain = (two_step_scores - two_step_scores[:, [OUTSIDE]]).max(axis=(0, 2))
    candidates = np.flatnonzero(
        np.maximum(
            emissions[:, BEGIN] + max_gain[BEGIN],
            emissions[:, INSIDE] + max_gain[INSIDE],
        )
        > emissions[:, OUTSIDE]
    )
    segment_offsets = np.flatnonzero(
        (np.diff(candidates, prepend=-2) > 1) | np.isin(candidates, offsets)
    )
    lengths = np.diff(segment_offsets, append=len(candidates))
    longest_first = np.argsort(-lengths, kind="stable")
    starts = candidates[segment_offsets][longest_first]
    lengths = lengths[longest_first]
    n_active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))

    scores = transitions[OUTSIDE] + emissions[starts]
    backpointers = [None]
    for pos, n in enumerate(n_active[1:], 1):
        path_scores = scores[:n, :, None] + transitions
        backpointers.append(path_scores.argmax(axis=1))
        scores[:n] = path_scores.max(axis=1) + emissions[starts[:n] + pos]
    labels = np.full(len(emissions), OUTSIDE, np.int8)
    current_labels = (scores + transitions[:, OUTSIDE]).argmax(axis=1)
    for pos, n in reversed(list(enumerate(n_active))):
        labels[starts[:n] + pos] = current_labels[:n]
        if pos:
            current_labels[:n] = backpointers[pos][np.arange(n), current_labels[:n]]
    return labels
