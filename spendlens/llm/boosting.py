"""Gradient-boosted trees for two classes, small enough to send to every task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Complete trees of one depth; node i has children 2i + 1 and 2i + 2."""

    start: float
    features: np.ndarray  # trees x inner nodes
    thresholds: np.ndarray
    values: np.ndarray  # trees x leaves

    def margin(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.start)
        rows, inner = np.arange(len(x)), self.features.shape[1]
        for feature, threshold, value in zip(self.features, self.thresholds, self.values, strict=True):
            at = np.zeros(len(x), np.int64)
            while at.size and at[0] < inner:
                at = 2 * at + 1 + (x[rows, feature[at]] > threshold[at])
            out += value[at - inner]
        return out


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, ridge: float = 1.0) -> BoostedTrees:
    """Trees that each follow the gradient and curvature of the logistic loss, split on binned features."""
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.column_stack([np.searchsorted(np.unique(cuts[:, f]), x[:, f]) for f in range(x.shape[1])])
    edges = np.full((x.shape[1], BINS), np.inf)
    for f in range(x.shape[1]):
        own = np.unique(cuts[:, f])
        edges[f, : len(own)] = own
    n_features, inner = x.shape[1], 2**depth - 1
    start = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
    model = BoostedTrees(start, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    total = np.full(len(x), start)
    cell = binned + np.arange(n_features) * BINS
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, curvature = p - y, p * (1 - p)
        at = np.zeros(len(x), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            where = ((at - first)[:, None] * (n_features * BINS) + cell).ravel()
            sums = [
                np.bincount(where, np.repeat(v, n_features), width * n_features * BINS).reshape(width, n_features, BINS).cumsum(axis=2)
                for v in (gradient, curvature)
            ]
            (g, h), (all_g, all_h) = sums, (s[:, :1, -1:] for s in sums)
            gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
            best = gain.reshape(width, -1).argmax(axis=1)
            model.features[t, first : first + width] = best // BINS
            model.thresholds[t, first : first + width] = edges[best // BINS, best % BINS]
            at = 2 * at + 1 + (binned[np.arange(len(x)), model.features[t, at]] > (best % BINS)[at - first])
        leaf = at - inner
        model.values[t] = -rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, curvature, inner + 1) + ridge)
        total += model.values[t, leaf]
    return model
