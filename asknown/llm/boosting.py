"""Gradient-boosted trees for binary classification that can score NumPy arrays inside a task.

Spark ML tree models run inference only in the JVM. Page extraction needs scores between two
page-level steps, so using Spark ML would require shuffling every node of every page.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_N_BINS = 32
_SHRINKAGE = 0.3
_L2_PENALTY = 2.0
_ROWS_PER_TREE = 6000
_FEATURE_FRACTION = 0.7
_PREDICT_BATCH_SIZE = 4096


class Tree(NamedTuple):
    """A complete binary tree. Node ``i`` has children ``2i`` and ``2i + 1``; the root is 1."""

    columns: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        flat_features = features.ravel()
        nodes = np.ones(len(features), np.intp)
        row_offsets = np.arange(len(features)) * features.shape[1]
        for _ in range(len(self.leaves).bit_length() - 1):
            goes_right = flat_features.take(
                row_offsets + self.columns.take(nodes)
            ) > self.thresholds.take(nodes)
            nodes += nodes
            nodes += goes_right
        return self.leaves.take(nodes - len(self.leaves))


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[Tree, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        depth: int,
        seed: int = 0,
    ) -> BoostedTrees:
        """Minimize logistic loss using Newton boosting with histogram-based split finding.

        Each tree is trained on a random subset of features and a weighted row sample that favours
        rows with large residuals.
        """
        if not len(labels):
            return cls(())
        rng = np.random.default_rng(seed)
        edges = np.stack([_bin_edges(column) for column in features.T])
        bins = np.stack(list(map(np.searchsorted, edges, features.T)), axis=1).astype(
            np.uint8
        )
        trees, log_odds = [], np.zeros(len(labels))
        for _ in range(n_trees):
            predicted_probs = 0.5 + 0.5 * np.tanh(log_odds / 2)
            residuals = labels - predicted_probs
            hessians = predicted_probs * (1 - predicted_probs)
            importance = np.abs(residuals) + 1e-6
            sample_probs = np.minimum(importance * _ROWS_PER_TREE / importance.sum(), 1)
            rows = np.flatnonzero(rng.random(len(labels)) < sample_probs)
            feature_mask = rng.random(features.shape[1]) < _FEATURE_FRACTION
            weighted_stats = (
                residuals[rows] / sample_probs[rows],
                hessians[rows] / sample_probs[rows],
            )
            trees.append(
                _fit_tree(bins[rows] * feature_mask, edges, *weighted_stats, depth)
            )
            log_odds += trees[-1].predict(features)
        return cls(tuple(trees))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class log-odds for each row of ``features[row, column]``."""
        scores = np.zeros(len(features))
        for start in range(0, len(features), _PREDICT_BATCH_SIZE):
            rows = slice(start, start + _PREDICT_BATCH_SIZE)
            for tree in self.trees:
                scores[rows] += tree.predict(features[rows])
        return scores


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges: one bin for the minimum and quantile bins for the other values."""
    above_min = np.append(column[column > column.min()], column.max())
    inner_edges = np.quantile(
        above_min, np.linspace(0, 1, _N_BINS - 2, endpoint=False), method="lower"
    )
    return np.concatenate([[column.min()], inner_edges, [np.inf]]).astype(column.dtype)


def _fit_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> Tree:
    n_rows, n_features = bins.shape
    split_features = np.zeros(1 << depth, np.intp)
    split_bins = np.zeros(1 << depth, np.intp)
    nodes, global_bins = (
        np.ones(n_rows, np.intp),
        bins + np.arange(n_features) * _N_BINS,
    )
    for width in 1 << np.arange(depth):
        histogram_indices = (
            (nodes - width)[:, None] * edges.size + global_bins
        ).ravel()
        left_residual, left_hessian = (
            np.bincount(
                histogram_indices, np.repeat(values, n_features), width * edges.size
            )
            .reshape(width, *edges.shape)
            .cumsum(axis=2)
            for values in (residuals, hessians)
        )
        right_residual = left_residual[..., -1:] - left_residual
        right_hessian = left_hessian[..., -1:] - left_hessian
        gains = left_residual**2 / (left_hessian + _L2_PENALTY)
        gains += right_residual**2 / (right_hessian + _L2_PENALTY)
        # Enforce a minimum split gain by favouring the last bin, which sends all rows left.
        gains[..., -1] += 1e-3
        level = slice(width, 2 * width)
        split_features[level], split_bins[level] = np.divmod(
            gains.reshape(width, -1).argmax(axis=1), _N_BINS
        )
        nodes = 2 * nodes + (
            bins[np.arange(n_rows), split_features[nodes]] > split_bins[nodes]
        )

    leaf_residual, leaf_hessian = (
        np.bincount(nodes - len(split_bins), values, len(split_bins))
        for values in (residuals, hessians)
    )
    return Tree(
        split_features,
        edges[split_features, split_bins],
        _SHRINKAGE * leaf_residual / (leaf_hessian + _L2_PENALTY),
    )
