"""Gradient-boosted trees for binary classification (Friedman 2001).

The trees are oblivious: all nodes at a level share the same split. A tree can therefore score a whole batch
with one comparison per level, and a model is only a few kilobytes, serialised with the task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32
LEARNING_RATE = 0.25
L2_REGULARIZATION = 5.0
# Fraction of features sampled for each split, so that no single feature dominates the model.
FEATURE_FRACTION = 0.3


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of oblivious decision trees.

    Each split compares feature `features[tree, level]` with `thresholds[tree, level]`. The resulting bits
    form an index into `leaves[tree]`.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        columns: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 60,
        depth: int = 6,
    ) -> BoostedTrees:
        """Minimise the logistic loss by Newton steps. `columns` has one row per feature; `depth` is at most 8."""
        rng = np.random.default_rng(0)
        bin_edges = [
            np.unique(np.quantile(column, np.arange(BINS - 1) / BINS, method="lower"))
            for column in columns
        ]
        bins = [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(bin_edges, columns)
        ]
        model = cls(
            np.zeros((num_trees, depth), int),
            np.zeros((num_trees, depth), columns.dtype),
            np.zeros((num_trees, 2**depth)),
        )
        log_odds = np.zeros(len(labels))
        for tree in range(num_trees):
            probs = 1 / (1 + np.exp(-log_odds))
            residuals, hessians = labels - probs, probs * (1 - probs)
            leaf_indices = np.zeros(len(labels), int)
            for level in range(depth):
                candidates = rng.permutation(len(columns))[
                    : max(2, round(FEATURE_FRACTION * len(columns)))
                ]
                gains = np.array(
                    [
                        _compute_split_gains(
                            leaf_indices * BINS + bins[i], 2**level, residuals, hessians
                        )
                        for i in candidates
                    ]
                )
                best_index, best_bin = np.unravel_index(gains.argmax(), gains.shape)
                feature = candidates[best_index]
                threshold = bin_edges[candidates[best_index]].take(
                    best_bin, mode="clip"
                )
                model.features[tree, level], model.thresholds[tree, level] = (
                    feature,
                    threshold,
                )
                leaf_indices = 2 * leaf_indices + (columns[feature] > threshold)
            steps = np.bincount(leaf_indices, residuals, 2**depth) / (
                np.bincount(leaf_indices, hessians, 2**depth) + L2_REGULARIZATION
            )
            model.leaves[tree] = LEARNING_RATE * steps
            log_odds += model.leaves[tree][leaf_indices]
        return model

    def log_odds(self, columns: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each example."""
        scores = np.zeros(columns.shape[1])
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            leaf_indices = np.zeros(len(scores), np.uint8)
            for feature, threshold in zip(features, thresholds):
                leaf_indices += leaf_indices + (columns[feature] > threshold)
            scores += leaves[leaf_indices]
        return scores


def _compute_split_gains(
    leaf_bins: np.ndarray, num_leaves: int, residuals: np.ndarray, hessians: np.ndarray
) -> np.ndarray:
    """Return, for each bin, the gain from splitting every leaf after that bin."""
    histograms = [
        np.bincount(leaf_bins, values, num_leaves * BINS)
        for values in (residuals, hessians)
    ]
    left_residual, left_hessian = np.reshape(histograms, (2, num_leaves, BINS)).cumsum(
        axis=2
    )
    right_gain = (left_residual[:, -1:] - left_residual) ** 2 / (
        left_hessian[:, -1:] - left_hessian + L2_REGULARIZATION
    )
    return (left_residual**2 / (left_hessian + L2_REGULARIZATION) + right_gain).sum(
        axis=0
    )
