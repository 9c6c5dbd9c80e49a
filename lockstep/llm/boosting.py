"""Gradient-boosted trees for small training sets that fit on one machine; scoring runs inside Spark tasks."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Binary classifier: boosted regression trees of fixed depth on the logistic loss.

    A tree is a complete binary tree in an array; ``predict`` walks all rows down at once.
    """

    def __init__(self, trees: int = 60, depth: int = 4, rate: float = 0.2, least_weight: float = 2.0):
        self.n_trees, self.depth, self.rate, self.least_weight = trees, depth, rate, least_weight
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def _grow(self, binned: np.ndarray, edges: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
        n_features, inner = binned.shape[1], 2 ** self.depth - 1
        feature, cut, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(binned), np.int64)
        for level in range(self.depth):
            first, width = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * n_features + np.arange(n_features)) * BINS + binned
            total = [np.bincount(cell.ravel(), np.repeat(x, n_features), minlength=width * n_features * BINS).reshape(width, n_features, BINS).cumsum(2)
                     for x in (gradient, weight)]
            (g, h), (all_g, all_h) = total, (x[:, :1, -1:] for x in total)
            gain = g * g / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1)
            gain[(h < self.least_weight) | (all_h - h < self.least_weight)] = -1
            best = gain.reshape(width, -1).argmax(1)
            useful = gain.reshape(width, -1).max(1) > (all_g ** 2 / (all_h + 1)).ravel() + 1e-6
            feature[first:first + width] = best // BINS
            cut[first:first + width] = np.where(useful, edges[best // BINS, np.minimum(best % BINS, BINS - 2)], np.inf)
            threshold = np.where(useful, best % BINS, BINS)
            node = 2 * node + 1 + (binned[np.arange(len(node)), feature[node]] > threshold[node - first])
        sums = [np.bincount(node - inner, x, minlength=inner + 1) for x in (gradient, weight)]
        self.trees.append((feature, cut, self.rate * sums[0] / (sums[1] + 1)))
        return self.trees[-1][2][node - inner]

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
        binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T, strict=True)], 1)
        score = np.zeros(len(x))
        for _ in range(self.n_trees):
            p = 1 / (1 + np.exp(-score))
            score += self._grow(binned, edges, y - p, p * (1 - p))
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        score, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, cut, leaf in self.trees:
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            score += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-score))
