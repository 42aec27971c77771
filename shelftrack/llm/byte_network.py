"""A small convolutional classifier for byte windows, implemented in numpy.

The network consists of a byte embedding, 1D convolutions with several kernel widths, global max
pooling, and a softmax layer that outputs class probabilities.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelftrack.llm import arrays
from shelftrack.llm.texts import Texts

WINDOW_BYTES = 64
KERNEL_WIDTHS = (1, 2, 3, 5)
BATCH_SIZE = 64

_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
_FILTERS_PER_WIDTH = 16
_EMBEDDING_DIM = 8
_LEARNING_RATE = 0.03
_TRUNCATION_RATE = 0.4

# Masks out the kernel taps beyond each filter's width.
_KERNEL_MASK = (
    np.arange(_MAX_KERNEL_WIDTH)[:, None] < np.repeat(KERNEL_WIDTHS, _FILTERS_PER_WIDTH)
)[:, None, :]


def split_into_windows(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return zero-padded windows covering each text, their lengths, and per-text window offsets.

    Adjacent windows overlap just enough for every filter to be applied at every position.
    """
    stride = WINDOW_BYTES - _MAX_KERNEL_WIDTH + 1
    sizes = np.diff(texts.offsets)
    counts = np.maximum(-((_MAX_KERNEL_WIDTH - 1 - sizes) // stride), sizes > 0)
    starts = np.repeat(texts.offsets[:-1], counts) + stride * arrays.concat_ranges(
        0, counts
    )
    lengths = np.minimum(np.repeat(texts.offsets[1:], counts) - starts, WINDOW_BYTES)
    windows = sliding_window_view(
        np.pad(texts.as_bytes(), (0, WINDOW_BYTES)), WINDOW_BYTES
    )[starts]
    needs_padding = lengths < WINDOW_BYTES
    windows[needs_padding] *= np.arange(WINDOW_BYTES) < lengths[needs_padding, None]
    return windows, lengths, arrays.sizes_to_offsets(counts)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of ``logits`` to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN classifier and its weights."""

    embedding: np.ndarray  # shape: (byte, feature)
    filters: np.ndarray  # shape: (tap, feature, filter); zero beyond a filter's width
    thresholds: np.ndarray  # shape: (filter,)
    output: np.ndarray  # shape: (filter, class)
    biases: np.ndarray  # shape: (class,)

    @classmethod
    def untrained(cls, num_classes: int, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize a network with random weights."""
        num_filters = _KERNEL_MASK.shape[-1]
        scale = _KERNEL_MASK / np.sqrt(_EMBEDDING_DIM * _KERNEL_MASK.sum(axis=0))
        weights = (
            rng.normal(0, 0.5, (256, _EMBEDDING_DIM)),
            rng.normal(0, 1, (_MAX_KERNEL_WIDTH, _EMBEDDING_DIM, num_filters)) * scale,
            np.zeros(num_filters),
            rng.normal(0, 0.1, (num_filters, num_classes)),
            np.zeros(num_classes),
        )
        return cls(*[weight.astype(np.float32) for weight in weights])

    @classmethod
    def trained(
        cls, windows: np.ndarray, labels: np.ndarray, steps: int, seed: int
    ) -> "ByteNetwork":
        """Train with Adam on cross-entropy, randomly truncating windows to simulate short texts."""
        rng = np.random.default_rng(seed)
        network = cls.untrained(labels.max() + 1, rng)
        weights = list(vars(network).values())
        exp_avgs, exp_avg_sqs = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for step in range(1, steps + 1):
            indices = rng.integers(len(windows), size=BATCH_SIZE)
            lengths = rng.integers(
                _MAX_KERNEL_WIDTH, WINDOW_BYTES / _TRUNCATION_RATE, (BATCH_SIZE, 1)
            )
            grads = network.gradients(
                windows[indices] * (np.arange(WINDOW_BYTES) < lengths), labels[indices]
            )
            step_size = _LEARNING_RATE * (1 - step / (steps + 1))
            step_size *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for weight, grad, exp_avg, exp_avg_sq in zip(
                weights, grads, exp_avgs, exp_avg_sqs
            ):
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
                weight -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-6)
        return network

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Compute the class logits for each window, in batches that fit the CPU cache."""
        pooled = np.empty((len(windows), len(self.thresholds)), self.filters.dtype)
        for start in range(0, len(windows), BATCH_SIZE):
            batch = slice(start, start + BATCH_SIZE)
            self._responses(windows[batch]).max(axis=0, out=pooled[batch])
        return np.maximum(pooled - self.thresholds, 0) @ self.output + self.biases

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss for each weight array."""
        feature_maps = self._responses(windows)
        max_positions = feature_maps.argmax(axis=0)
        hidden = np.maximum(feature_maps.max(axis=0) - self.thresholds, 0)
        grad_logits = softmax(hidden @ self.output + self.biases)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = grad_logits @ self.output.T * (hidden > 0)

        # Max pooling propagates gradients only to the bytes at each filter's argmax position.
        num_filters = len(self.thresholds)
        grad_by_byte = np.empty((_MAX_KERNEL_WIDTH, 256, num_filters))
        for tap in range(_MAX_KERNEL_WIDTH):
            byte_ids = np.take_along_axis(windows, max_positions + tap, axis=1).astype(
                np.int64
            )
            bins = (byte_ids * num_filters + np.arange(num_filters)).ravel()
            grad_by_byte[tap] = np.bincount(
                bins, grad_pooled.ravel(), 256 * num_filters
            ).reshape(256, num_filters)
        return [
            (grad_by_byte @ self.filters.transpose(0, 2, 1)).sum(axis=0),
            self.embedding.T @ grad_by_byte * _KERNEL_MASK,
            -grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Compute the convolution feature maps, with shape (position, window, filter)."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patch_size = _MAX_KERNEL_WIDTH * _EMBEDDING_DIM
        patches = sliding_window_view(embedded, patch_size, axis=1)[
            :, ::_EMBEDDING_DIM
        ].swapaxes(0, 1)
        feature_maps = patches.reshape(-1, patch_size) @ self.filters.reshape(
            patch_size, -1
        )
        return feature_maps.reshape(*patches.shape[:2], -1)
