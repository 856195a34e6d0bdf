"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cartloom.llm.arrays import sigmoid

_BINS = 64
_L2_PENALTY = 1.0
_MIN_LEAF_ROWS = 2
# Fraction of features sampled per tree, so that no prediction depends on a single feature.
_FEATURE_FRACTION = 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row. Node i has children 2i + 1 and 2i + 2.

    A sample goes right if its value of ``features[tree, node]`` exceeds ``thresholds[tree, node]``;
    a node that doesn't split has an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        seed: int,
        n_trees: int = 80,
        depth: int = 4,
        learning_rate: float = 0.2,
    ) -> BoostedTrees:
        """Minimise the logistic loss by Newton steps. With no samples, every probability is 0.5."""
        n_trees = n_trees if len(samples) else 0
        model = cls(
            np.zeros((n_trees, 2**depth - 1), np.int64),
            np.full((n_trees, 2**depth - 1), np.inf),
            np.zeros((n_trees, 2**depth)),
            float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        )
        edges = np.array([_bin_edges(column) for column in samples.T])
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)]
        )
        rng = np.random.default_rng(seed)
        logits = np.full(len(samples), model.prior)
        for tree in range(n_trees):
            probs = sigmoid(logits)
            grad_stats = np.stack(
                [labels - probs, probs * (1 - probs), np.ones(len(samples))]
            )
            feature_subset = rng.permutation(len(bins))[
                : int(np.ceil(_FEATURE_FRACTION * len(bins)))
            ]
            node_ids = np.zeros(len(samples), np.int64)
            for level in range(depth):
                subset_index, split_bin = _find_best_splits(
                    bins[feature_subset], node_ids, 2**level, grad_stats
                )
                feature = feature_subset[subset_index]
                level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
                model.features[tree, level_nodes] = feature
                model.thresholds[tree, level_nodes] = edges[feature, split_bin]
                node_ids = 2 * node_ids + (
                    bins[feature[node_ids], np.arange(len(samples))]
                    > split_bin[node_ids]
                )
            residual_sum, hessian_sum = (
                np.bincount(node_ids, stat, 2**depth) for stat in grad_stats[:2]
            )
            model.leaves[tree] = (
                learning_rate * residual_sum / (hessian_sum + _L2_PENALTY)
            )
            logits += model.leaves[tree, node_ids]
        return model

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's probability of label 1, vectorized over all samples and trees."""
        n_trees, n_splits = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return sigmoid(self.prior + self.leaves[tree, node - n_splits].sum(axis=1))


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges, midway between distinct values at quantiles and the widest gaps."""
    distinct = np.unique(values)
    gaps = np.diff(distinct)
    if len(gaps) < _BINS:
        gap_indices = np.arange(len(gaps))
    else:
        n_widest = _BINS // 4
        quantile_indices = np.linspace(0, len(gaps) - 1, _BINS - 1 - n_widest).astype(
            np.int64
        )
        gap_indices = np.union1d(
            quantile_indices, np.argsort(gaps, kind="stable")[-n_widest:]
        )
    edges = np.full(_BINS, np.inf)
    edges[: len(gap_indices)] = distinct[gap_indices] + gaps[gap_indices] / 2
    return edges


def _find_best_splits(
    bins: np.ndarray, node_ids: np.ndarray, n_nodes: int, grad_stats: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature (row of ``bins``) and last left-child bin per node of a level."""
    flat_bins = node_ids * _BINS + bins
    histograms = np.array(
        [
            [
                np.bincount(feature_bins, stat, n_nodes * _BINS)
                for feature_bins in flat_bins
            ]
            for stat in grad_stats
        ]
    )
    left = histograms.reshape(3, len(bins), n_nodes, _BINS).cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left
    gain = _leaf_gain(left) + _leaf_gain(right) - _leaf_gain(parent)
    gain[np.minimum(left[2], right[2]) < _MIN_LEAF_ROWS] = 0
    gain = gain.transpose(1, 0, 2).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), _BINS)
    return feature, np.where(gain.max(axis=1) > 1e-9, split_bin, _BINS - 1)


def _leaf_gain(stat_sums: np.ndarray) -> np.ndarray:
    return stat_sums[0] ** 2 / (stat_sums[1] + _L2_PENALTY)
