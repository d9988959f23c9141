"""Gradient-boosted decision trees for two classes, in NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class Boosted:
    """Complete trees of one depth: a feature and a threshold for each inner
    node, in level order, and a value for each leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    start: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        score = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < len(features):
                node = 2 * node + 1 + (rows[every, features[node]] > thresholds[node])
            if len(node):
                score += leaves[node - len(features)]
        return 1 / (1 + np.exp(-score))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4,
        rate: float = 0.2, ridge: float = 2.0) -> Boosted:
    """Fit trees to the labels, 0 or 1, by Newton boosting on binned features."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in rows.T]
    binned = np.column_stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, rows.T, strict=True)])
    rate_of_ones = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    score = np.full(len(rows), start)
    found = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, curvature = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        features = np.zeros(2**depth - 1, np.int64)
        thresholds = np.full(2**depth - 1, np.inf)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            choice = np.full(width, -1)
            for f, cut in enumerate(cuts):
                if not len(cut):
                    continue
                cell = (node - first) * BINS + binned[:, f]
                g = np.bincount(cell, gradient, width * BINS).reshape(width, BINS).cumsum(1)
                h = np.bincount(cell, curvature, width * BINS).reshape(width, BINS).cumsum(1)
                total_g, total_h = g[:, -1:], h[:, -1:]
                gain = (g**2 / (h + ridge) + (total_g - g)**2 / (total_h - h + ridge)
                        - total_g**2 / (total_h + ridge))[:, :len(cut)]
                at = gain.argmax(1)
                better = gain[np.arange(width), at] > best
                best[better] = gain[np.arange(width), at][better]
                features[first:first + width][better] = f
                thresholds[first:first + width][better] = cut[at[better]]
                choice[better] = at[better]
            chosen = choice[node - first]
            right = (chosen >= 0) & (binned[np.arange(len(rows)), features[node]] > chosen)
            node = 2 * node + 1 + right
        leaf = node - (2**depth - 1)
        values = rate * (np.bincount(leaf, gradient, 2**depth)
                         / (np.bincount(leaf, curvature, 2**depth) + ridge))
        score += values[leaf]
        found.append((features, thresholds, values))
    return Boosted(*map(np.array, zip(*found, strict=True)), start)
