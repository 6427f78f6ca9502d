"""A small convolutional network that classifies fixed-length windows of bytes.

The model has a byte embedding, convolution filters of several widths, global max pooling and a
softmax output layer (Kim, "Convolutional Neural Networks for Sentence Classification", 2014).
Narrow filters are zero-padded to the maximum width so that all filters can be applied in a single
matrix multiplication.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 5)
WIDEST = max(FILTER_WIDTHS)
_EMBEDDING_SIZE = 8
_BATCH_SIZE = 64
_LEARNING_RATE = 0.02


@dataclass
class ByteNetwork:
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_classes: int, filters_per_width: int, seed: int
    ) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        n_filters = filters_per_width * len(FILTER_WIDTHS)
        mask = _filter_mask(n_filters)
        params = (
            rng.normal(0, 0.5, (256, _EMBEDDING_SIZE)),
            rng.normal(0, 1, mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
            np.zeros(n_filters),
            rng.normal(0, 0.1, (n_filters, n_classes)),
            np.zeros(n_classes),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each row of ``WINDOW_BYTES`` bytes."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            pooled[batch] = (self._patches(windows[batch]) @ self.filters).max(axis=0)
        return self._softmax(np.maximum(pooled + self.filter_bias, 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute the gradient of the mean cross-entropy loss with respect to each parameter."""
        rows = np.arange(len(windows))
        patches = self._patches(windows)
        feature_maps = patches @ self.filters
        max_indices = feature_maps.argmax(axis=0)
        hidden = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)

        logit_grad = self._softmax(hidden)
        logit_grad[rows, labels] -= 1
        logit_grad /= len(windows)
        hidden_grad = (logit_grad @ self.output.T) * (hidden > 0)
        filter_grad = np.einsum(
            "wfk,wf->kf", patches[max_indices, rows[:, None]], hidden_grad
        )

        patch_bytes = sliding_window_view(windows, WIDEST, axis=1)[
            rows[:, None], max_indices
        ].ravel()
        byte_grad = (hidden_grad[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        embedding_grad = np.stack(
            [np.bincount(patch_bytes, grad, 256) for grad in byte_grad.T], axis=1
        )
        return ByteNetwork(
            embedding_grad,
            filter_grad * _filter_mask(len(self.filter_bias)),
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad,
            logit_grad.sum(axis=0),
        )

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return embedded patches of the maximum filter width, indexed by position, then window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        views = sliding_window_view(embedded, WIDEST * _EMBEDDING_SIZE, axis=1)
        return views[:, ::_EMBEDDING_SIZE].swapaxes(0, 1)

    def _softmax(self, hidden: np.ndarray) -> np.ndarray:
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _filter_mask(n_filters: int) -> np.ndarray:
    """Return a mask that is true for each filter's weights and false for its padding."""
    widths = np.repeat(FILTER_WIDTHS, n_filters // len(FILTER_WIDTHS))
    return np.arange(WIDEST * _EMBEDDING_SIZE)[:, None] < widths * _EMBEDDING_SIZE


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    filters_per_width: int,
    steps: int,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network with Adam, randomly truncating windows so it generalizes to short texts."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(labels.max() + 1, filters_per_width, seed)
    params = list(vars(network).values())
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=_BATCH_SIZE)
        max_lengths = rng.integers(WIDEST, 3 * WINDOW_BYTES, size=(_BATCH_SIZE, 1))
        batch = windows[batch_indices] * (np.arange(WINDOW_BYTES) < max_lengths)
        grads = vars(network.gradients(batch, labels[batch_indices])).values()
        step_size = _LEARNING_RATE * (1 - step / (steps + 1))
        step_size *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for param, grad, first_moment, second_moment in zip(
            params, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
