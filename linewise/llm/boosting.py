"""Gradient-boosted trees for two classes, kept as flat numpy node arrays.

Trees are complete binary trees of one depth in heap order: node i has the children
2i + 1 (value at most the threshold) and 2i + 2, so that scoring takes ``depth``
vectorised steps for all rows at once.  A feature can be tied to a direction: with
-1 the score never rises when the feature does, with +1 it never falls.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes); infinite where a node does not split
    value: np.ndarray  # (trees, leaves)
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features."""
        score, every = np.full(len(rows), self.base), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            score += value[node - inner]
        return 1 / (1 + np.exp(-score))


def fit(rows: np.ndarray, label: np.ndarray, directions: np.ndarray, trees: int = 60, depth: int = 4,
        rate: float = 0.2, bins: int = 64, least_weight: float = 5.0, l2: float = 1.0) -> Trees:
    """Trees that predict ``label`` (0 or 1); splits fall on quantiles of each feature."""
    n, width = rows.shape
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins)[1:-1], method="lower")) for f in range(width)]
    binned = np.stack([np.searchsorted(c, rows[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    limit = np.full((width, bins), np.inf)
    for f, c in enumerate(cuts):
        limit[f, : len(c)] = c
    share = np.clip(label.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    score = np.full(n, base)
    inner = 2**depth - 1
    features, thresholds, values = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        pull, weight = label - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        low, high = np.full(1, -np.inf), np.full(1, np.inf)
        for level in range(depth):
            count, first = 2**level, 2**level - 1
            sums = np.empty((2, count, width, bins))
            for f in range(width):
                cell = node * bins + binned[:, f]
                for k, x in enumerate((pull, weight)):
                    sums[k, :, f] = np.bincount(cell, x, count * bins).reshape(count, bins)
            left = sums.cumsum(axis=3)
            total = left[..., -1:]
            right = total - left
            bounded = lambda s: np.clip(s[0] / (s[1] + l2), low[:, None, None], high[:, None, None])
            gained = lambda s, w: s[0] * w - 0.5 * (s[1] + l2) * w * w
            wl, wr, w = bounded(left), bounded(right), bounded(total)
            gain = gained(left, wl) + gained(right, wr) - gained(total, w)
            allowed = (left[1] >= least_weight) & (right[1] >= least_weight) & (directions[:, None] * (wr - wl) >= 0) & np.isfinite(limit)
            gain = np.where(allowed, gain, 0).reshape(count, -1)
            best = gain.argmax(axis=1)
            at = np.arange(count)
            f, b = best // bins, best % bins
            split = gain[at, best] > 1e-9
            features[t, first : first + count] = f
            thresholds[t, first : first + count] = np.where(split, limit[f, b], np.inf)
            node = 2 * node + (split[node] & (binned[np.arange(n), f[node]] > b[node]))
            middle, turn = (wl[at, f, b] + wr[at, f, b]) / 2, directions[f] * split
            low = np.stack([np.where(turn < 0, np.maximum(low, middle), low), np.where(turn > 0, np.maximum(low, middle), low)], 1).ravel()
            high = np.stack([np.where(turn > 0, np.minimum(high, middle), high), np.where(turn < 0, np.minimum(high, middle), high)], 1).ravel()
        g, h = np.bincount(node, pull, inner + 1), np.bincount(node, weight, inner + 1)
        values[t] = rate * np.clip(g / (h + l2), low, high)
        score += values[t][node]
    return Trees(features, thresholds, values, base)
