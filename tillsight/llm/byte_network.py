"""A NumPy convolutional network that classifies fixed-length byte windows (based on Kim, 2014).

The network consists of a byte embedding, convolution filters of several widths, global max pooling, and a softmax
layer that outputs class probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillsight.session import register_pickle_by_value

register_pickle_by_value(__name__)

EMBEDDING_SIZE = 8
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
INFERENCE_BATCH_SIZE = 64


class Network(NamedTuple):
    """Network weights. Filters are zero-padded to the maximum width so one matrix multiplication applies them all."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def _filter_mask(num_filters: int) -> np.ndarray:
    widths = np.repeat(FILTER_WIDTHS, num_filters // len(FILTER_WIDTHS))
    return (
        np.arange(MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None] < widths * EMBEDDING_SIZE
    )


def init_network(
    num_classes: int,
    rng: np.random.Generator,
    filters_per_width: int = FILTERS_PER_WIDTH,
) -> Network:
    """Initialise a network with random weights and zero biases."""
    num_filters = filters_per_width * len(FILTER_WIDTHS)
    weights = (
        rng.normal(0, 1, (256, EMBEDDING_SIZE)),
        rng.normal(0, 0.1, (MAX_FILTER_WIDTH * EMBEDDING_SIZE, num_filters))
        * _filter_mask(num_filters),
        np.zeros(num_filters),
        rng.normal(0, 0.1, (num_filters, num_classes)),
        np.zeros(num_classes),
    )
    return Network(*(array.astype(np.float32) for array in weights))


def _convolve(network: Network, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte patches and their filter activations, both indexed by position and then by window.

    Each position is a separate matrix multiplication, small enough that BLAS does not start threads for it.
    """
    patches = sliding_window_view(windows.T, MAX_FILTER_WIDTH, axis=0)
    embedded = network.embedding.take(patches, axis=0).reshape(*patches.shape[:2], -1)
    return patches, embedded @ network.filters


def _classify(network: Network, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(pooled + network.filter_bias, 0)
    logits = hidden @ network.output + network.output_bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def predict_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Predict class probabilities for each byte window, in batches small enough to fit in the CPU cache."""
    batches = (
        windows[start : start + INFERENCE_BATCH_SIZE]
        for start in range(0, len(windows), INFERENCE_BATCH_SIZE)
    )
    return _classify(
        network,
        np.concatenate([_convolve(network, batch)[1].max(axis=0) for batch in batches]),
    )[1]


def compute_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Backpropagate the mean cross-entropy loss. Max pooling passes gradients only to each filter's argmax position."""
    rows = np.arange(len(windows))
    patches, activations = _convolve(network, windows)
    hidden, d_logits = _classify(network, activations.max(axis=0))
    d_logits[rows, labels] -= 1
    d_logits /= len(windows)

    d_pooled = (d_logits @ network.output.T) * (hidden > 0)
    max_patches = patches[activations.argmax(axis=0), rows[:, None]]
    embedded = network.embedding.take(max_patches, axis=0).reshape(*d_pooled.shape, -1)
    d_filters = np.einsum("wfi,wf->if", embedded, d_pooled) * _filter_mask(
        d_pooled.shape[1]
    )
    d_patches = (d_pooled[:, :, None] * network.filters.T).reshape(-1, EMBEDDING_SIZE)
    d_embedding = np.stack(
        [np.bincount(max_patches.ravel(), column, 256) for column in d_patches.T],
        axis=1,
    )
    return Network(
        d_embedding,
        d_filters,
        d_pooled.sum(axis=0),
        hidden.T @ d_logits,
        d_logits.sum(axis=0),
    )


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    steps: int,
    lr: float = 0.02,
) -> None:
    """Train the network in place with Adam, decaying the learning rate ``lr`` linearly to zero over ``steps``."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, batch in zip(range(1, steps + 1), batches):
        step_size = (
            lr * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weights, gradient, m, v in zip(
            network, compute_gradients(network, *batch), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
