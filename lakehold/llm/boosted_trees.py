"""Gradient-boosted trees over binned features, for two classes, in numpy.

Training works on histograms: each feature is cut into at most ``BINS`` bins,
and a split is chosen from sums per bin. A trained model is flattened into
arrays over complete binary trees, so that scoring walks all rows down a level
at a time without any per-row code.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    """Complete trees of one depth, node k having the children 2k+1 and 2k+2."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; a value above it goes right
    value: np.ndarray  # trees x leaves, in log odds
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
        least_rows: float = 8.0, shrink: float = 2.0) -> Trees:
    """Trees for 0/1 labels. Without rows of both labels, the model is their mean."""
    mean = (labels.sum() + 0.5) / (len(labels) + 1)
    inner, leaves = 2 ** depth - 1, 2 ** depth
    model = Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)),
                  float(np.log(mean / (1 - mean))))
    if len(np.unique(labels)) < 2:
        return model
    width = rows.shape[1]
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(cuts[f], rows[:, f], side="left") for f in range(width)], 1)
    columns = np.arange(width) * BINS
    total = np.full(len(rows), model.base)
    kept = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = labels - p, p * (1 - p)
        feature, threshold, value = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(leaves)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * width * BINS + columns + binned).ravel()
            sums = [np.bincount(cell, np.repeat(x, width), count * width * BINS).reshape(count, width, BINS)
                    for x in (slope, bend, np.ones(len(rows)))]
            (g, h, n), (gs, hs, ns) = (np.cumsum(x, 2) for x in sums), (x.sum(2, keepdims=True) for x in sums)
            gain = g ** 2 / (h + shrink) + (gs - g) ** 2 / (hs - h + shrink) - gs ** 2 / (hs + shrink)
            gain[(n < least_rows) | (ns - n < least_rows)] = 0
            best = gain.reshape(count, -1).argmax(1)
            for k in np.flatnonzero(gain.reshape(count, -1).max(1) > 1e-6).tolist():
                f, b = divmod(int(best[k]), BINS)
                if b < len(cuts[f]):
                    feature[first + k], threshold[first + k] = f, cuts[f][b]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, bend, leaves) + shrink)
        total += value[leaf]
        kept.append((feature, threshold, value))
    model.feature, model.threshold, model.value = (np.stack(x) for x in zip(*kept))
    return model
