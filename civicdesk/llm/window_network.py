"""A small neural network that predicts a masked token's class from the classes in its context window.

The output is a two-level hierarchical softmax over a square grid of classes. The network predicts a row, then
a column given that row, so a normalized probability over 4,096 classes costs two 64-way softmaxes. All
parameters are stored in one flat array, which makes them easy to average across tasks.
"""

from __future__ import annotations

import math
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

SIDE = 64
N_CLASSES = SIDE * SIDE
PADDING_CLASS = N_CLASSES
CONTEXT_OFFSETS = (-2, -1, 1, 2)
_EMBEDDING, _HIDDEN = 8, 24


class Layers(NamedTuple):
    """Views into a flat array of parameters, or of their gradients."""

    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    rows: np.ndarray
    row_bias: np.ndarray
    row_gates: np.ndarray
    columns: np.ndarray
    column_bias: np.ndarray


_LAYER_SHAPES = Layers(
    embeddings=(N_CLASSES + 1, _EMBEDDING),
    hidden=(len(CONTEXT_OFFSETS) * _EMBEDDING, _HIDDEN),
    hidden_bias=(_HIDDEN,),
    rows=(_HIDDEN, SIDE),
    row_bias=(SIDE,),
    row_gates=(SIDE, _HIDDEN),
    columns=(_HIDDEN, SIDE),
    column_bias=(SIDE, SIDE),
)
_LAYER_BOUNDS = list(pairwise(accumulate(map(math.prod, _LAYER_SHAPES), initial=0)))
N_PARAMETERS = _LAYER_BOUNDS[-1][1]


def unpack_layers(params: np.ndarray) -> Layers:
    """Split the flat ``params`` array into per-layer views that share its memory."""
    return Layers(
        *(
            params[start:end].reshape(shape)
            for (start, end), shape in zip(_LAYER_BOUNDS, _LAYER_SHAPES, strict=True)
        )
    )


def initialize_parameters(class_counts: np.ndarray, seed: int) -> np.ndarray:
    """Initialize the parameters so the network predicts the smoothed class frequencies regardless of context."""
    params = np.zeros(N_PARAMETERS, np.float32)
    rng = np.random.default_rng(seed)
    net = unpack_layers(params)
    grid = class_counts.reshape(SIDE, SIDE) + 0.5
    net.embeddings[:] = rng.normal(0, 0.1, net.embeddings.shape)
    net.hidden[:] = rng.normal(0, len(net.hidden) ** -0.5, net.hidden.shape)
    net.row_gates[:] = rng.normal(0, 1, net.row_gates.shape)
    net.row_bias[:] = np.log(grid.sum(axis=1) / grid.sum())
    net.column_bias[:] = np.log(grid / grid.sum(axis=1, keepdims=True))
    return params


def _softmax_terms(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax numerators (computed in place) and their row sums. Clipping prevents zero probabilities."""
    np.exp(logits.clip(-40, 40, out=logits), out=logits)
    return logits, logits @ np.ones(SIDE, logits.dtype)


def _forward(
    net: Layers, windows: np.ndarray, row: np.ndarray
) -> tuple[np.ndarray, ...]:
    inputs = net.embeddings.take(windows, axis=0).reshape(len(windows), len(net.hidden))
    hidden = np.tanh(inputs @ net.hidden + net.hidden_bias)
    gates = net.row_gates.take(row, axis=0)
    row_logits = hidden @ net.rows
    column_logits = (hidden * gates) @ net.columns
    row_logits += net.row_bias
    column_logits += net.column_bias.take(row, axis=0)
    return (
        inputs,
        hidden,
        gates,
        *_softmax_terms(row_logits),
        *_softmax_terms(column_logits),
    )


def compute_log_probabilities(
    params: np.ndarray, windows: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Compute the natural log probability of each target given its context window."""
    sample_idx, (row, column) = np.arange(len(targets)), np.divmod(targets, SIDE)
    *_, row_exp, row_denom, column_exp, column_denom = _forward(
        unpack_layers(params), windows, row
    )
    return np.log(
        (row_exp[sample_idx, row] / row_denom).astype(np.float64)
        * (column_exp[sample_idx, column] / column_denom)
    )


def compute_gradient(
    params: np.ndarray, windows: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the summed negative log-likelihood (see ``compute_log_probabilities``)."""
    # Sort by target so that samples in the same grid row are contiguous.
    order = np.argsort(targets)
    windows, sample_idx, (row, column) = (
        windows.take(order, axis=0),
        np.arange(len(order)),
        np.divmod(targets[order], SIDE),
    )
    row_starts = np.flatnonzero(np.diff(row, prepend=-1))
    net = unpack_layers(params)
    flat_grads = np.zeros_like(params)
    inputs, hidden, gates, grad_row, row_denom, grad_column, column_denom = _forward(
        net, windows, row
    )
    grad_row *= (1 / row_denom)[:, None]
    grad_column *= (1 / column_denom)[:, None]
    grad_row[sample_idx, row] -= 1
    grad_column[sample_idx, column] -= 1
    grad_gated = grad_column @ net.columns.T
    grad_hidden = (grad_row @ net.rows.T + grad_gated * gates) * (1 - hidden * hidden)
    grad_input = (net.hidden @ grad_hidden.T).reshape(
        len(CONTEXT_OFFSETS), _EMBEDDING, -1
    )

    grads = unpack_layers(flat_grads)
    ones = np.ones(len(targets), params.dtype)
    classes = windows.T.ravel()
    for dimension in range(_EMBEDDING):
        grads.embeddings[:, dimension] = np.bincount(
            classes, grad_input[:, dimension].ravel(), N_CLASSES + 1
        )
    grads.hidden[:], grads.hidden_bias[:] = inputs.T @ grad_hidden, ones @ grad_hidden
    grads.rows[:], grads.row_bias[:] = hidden.T @ grad_row, ones @ grad_row
    grads.columns[:] = (hidden * gates).T @ grad_column
    grads.row_gates[row[row_starts]] = np.add.reduceat(grad_gated * hidden, row_starts)
    grads.column_bias[row[row_starts]] = np.add.reduceat(grad_column, row_starts)
    return flat_grads


class Trainer:
    """Stochastic gradient descent with RMSProp-style step scaling, applied to a copy of the parameters."""

    def __init__(self, params: np.ndarray, learning_rate: float):
        self.parameters = params.copy()
        self._learning_rate = learning_rate
        self._squares = np.zeros_like(params)
        self._steps = 0

    def step(self, windows: np.ndarray, targets: np.ndarray) -> None:
        """Run one optimization step on a mini-batch."""
        grads, self._steps = (
            compute_gradient(self.parameters, windows, targets),
            self._steps + 1,
        )
        self._squares += max(1 / self._steps, 0.01) * (
            grads * grads + 1e-4 - self._squares
        )
        self.parameters -= self._learning_rate * grads / np.sqrt(self._squares)
