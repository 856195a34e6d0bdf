"""A convolutional sequence classifier: embeddings, filters and max pooling (Kim, 2014)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from cartloom.llm.arrays import lengths_to_offsets, sigmoid, expand_runs

_BATCH_SIZE = 32
_ADAM_DECAYS = (0.9, 0.999)
# Positions per matmul block; small enough to avoid BLAS threading, which stalls on a busy machine.
_STRIP = 128
# Feature maps are pooled in batches of this many windows, regardless of sequence length.
_WINDOW_BATCH_SIZE = 64 * _STRIP


@dataclass(frozen=True)
class PackedSequences:
    """Concatenated sequences. Each position is a row of embedding indices, with 0 for padding."""

    tokens: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> PackedSequences:
        """Return the sequences at the given indices."""
        lengths = self.bounds[indices + 1] - self.bounds[indices]
        sequence, offset = expand_runs(lengths)
        return PackedSequences(
            self.tokens[self.bounds[indices][sequence] + offset],
            lengths_to_offsets(lengths),
        )


class ConvNet:
    """A 1D CNN that sums the embeddings at each position and max-pools each filter's output.

    ``taps[t]`` holds the kernel weights at window offset t for the filters wide enough to cover
    it. Filters are ordered by descending width.
    """

    def __init__(
        self,
        embeddings: np.ndarray,
        kernel_sizes: Sequence[int],
        filters_per_size: int,
        rng: np.random.Generator,
    ) -> None:
        self.embeddings = embeddings.astype(np.float32, copy=False)
        self.embeddings[0] = 0
        filter_widths = np.repeat(sorted(kernel_sizes, reverse=True), filters_per_size)
        scale = (filter_widths[:, None] * embeddings.shape[1]) ** -0.5
        shape = (len(filter_widths), embeddings.shape[1])
        self.taps = [
            rng.normal(0, scale, shape)[filter_widths > offset].astype(np.float32)
            for offset in range(max(kernel_sizes))
        ]
        self.biases = np.full(len(filter_widths), 0.01, np.float32)
        self.head = rng.normal(0, 0.1, len(filter_widths)).astype(np.float32)
        self.intercept = np.zeros(1, np.float32)

    def logits(self, sequences: PackedSequences) -> np.ndarray:
        """Return the log-odds of label 1 for each of one or more sequences, which may be empty."""
        tokens, bounds = self._padded(sequences)
        pooled = np.full(
            (len(bounds) - 1, len(self.biases)), -np.inf, self.embeddings.dtype
        )
        for start in range(0, bounds[-1], _WINDOW_BATCH_SIZE):
            end = min(start + _WINDOW_BATCH_SIZE, bounds[-1])
            feature_maps = self._responses(
                self._embed(tokens[start : end + _STRIP + len(self.taps)])
            )
            overlapping = slice(
                np.searchsorted(bounds, start, "right") - 1,
                np.searchsorted(bounds, end),
            )
            batch_max = np.maximum.reduceat(
                feature_maps[: end - start], np.maximum(bounds[overlapping] - start, 0)
            )
            pooled[overlapping] = np.maximum(pooled[overlapping], batch_max)
        activations = np.maximum(pooled + self.biases, 0).astype(np.float64)
        return (activations * self.head).sum(axis=1) + self.intercept

    def train(
        self,
        sequences: PackedSequences,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
        learning_rate: float = 0.01,
        embedding_rate: float = 1.0,
    ) -> None:
        """Minimise logistic loss on random mini-batches: SGD for embeddings, Adam for the rest."""
        weights = [*self.taps, self.biases, self.head, self.intercept]
        moments = [np.zeros((2, *weight.shape), np.float32) for weight in weights]
        for step in range(1, steps + 1 if len(labels) else 0):
            batch = rng.integers(len(labels), size=_BATCH_SIZE)
            grads, tokens, embedding_grads = self.gradients(
                sequences.take(batch), labels[batch]
            )
            lr_scale = min(1.0, 2 * (1 - step / (steps + 1)))
            for weight, moment, grad in zip(weights, moments, grads, strict=True):
                weight -= learning_rate * lr_scale * _adam_direction(moment, grad, step)
            for column in tokens.T:
                np.subtract.at(
                    self.embeddings, column, embedding_rate * lr_scale * embedding_grads
                )
            self.embeddings[0] = 0

    def gradients(
        self, sequences: PackedSequences, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return gradients of the mean loss for taps, biases, head, intercept and embedded inputs.

        Only windows selected by max pooling get gradients; their positions are returned as token
        rows.
        """
        tokens, bounds = self._padded(sequences)
        vectors = self._embed(tokens)
        feature_maps = self._responses(vectors)
        max_indices = np.array(
            [
                start + feature_maps[start:end].argmax(axis=0)
                for start, end in pairwise(bounds)
            ]
        )
        activations = np.maximum(
            np.take_along_axis(feature_maps, max_indices, axis=0) + self.biases, 0
        )
        logit_grads = (
            sigmoid(activations @ self.head + self.intercept) - labels
        ) / len(labels)
        pooled_grads = (logit_grads[:, None] * self.head * (activations > 0)).astype(
            np.float32
        )

        tap_grads = []
        selected_tokens = []
        embedding_grads = []
        for offset, tap in enumerate(self.taps):
            positions = max_indices[:, : len(tap)] + offset
            upstream_grad = pooled_grads[:, : len(tap), None]
            tap_grads.append((upstream_grad * vectors[positions]).sum(axis=0))
            selected_tokens.append(tokens[positions.ravel()])
            embedding_grads.append((upstream_grad * tap).reshape(-1, tap.shape[1]))
        grads = [
            *tap_grads,
            pooled_grads.sum(axis=0),
            logit_grads @ activations,
            logit_grads.sum(keepdims=True),
        ]
        return grads, np.concatenate(selected_tokens), np.concatenate(embedding_grads)

    def _padded(self, sequences: PackedSequences) -> tuple[np.ndarray, np.ndarray]:
        """Return tokens and bounds, padded so that no window spans two sequences."""
        pad_width = max(len(self.taps) - 1, 1)
        pad_positions = np.append(
            np.repeat(sequences.bounds, pad_width),
            np.full(_STRIP, sequences.bounds[-1]),
        )
        tokens = np.insert(sequences.tokens, pad_positions, 0, axis=0)
        return tokens, sequences.bounds + pad_width * np.arange(len(sequences.bounds))

    def _embed(self, tokens: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(column, axis=0) for column in tokens.T)

    def _responses(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the feature maps, with one row per window and one column per filter."""
        n_windows = (len(vectors) - len(self.taps) + 1) // _STRIP * _STRIP
        feature_maps = np.zeros((n_windows, len(self.biases)), vectors.dtype)
        for offset, tap in enumerate(self.taps):
            blocks = vectors[offset : offset + n_windows].reshape(
                -1, _STRIP, vectors.shape[1]
            )
            feature_maps[:, : len(tap)] += (blocks @ tap.T).reshape(n_windows, -1)
        return feature_maps


def _adam_direction(moments: np.ndarray, grad: np.ndarray, step: int) -> np.ndarray:
    """Update the first and second moments in place and return the bias-corrected Adam direction."""
    for moment, decay, value in zip(
        moments, _ADAM_DECAYS, (grad, grad**2), strict=True
    ):
        moment += (1 - decay) * (value - moment)
    m_hat, v_hat = (
        m / (1 - decay**step) for m, decay in zip(moments, _ADAM_DECAYS, strict=True)
    )
    return m_hat / (np.sqrt(v_hat) + 1e-6)
