"""Histogram gradient-boosted trees for two classes, in flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth; node k of a tree has the children 2k + 1 and 2k + 2.

    ``feature`` and ``threshold`` are (trees, inner nodes), ``leaf`` is (trees, leaves).
    """

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of features."""
        total = np.full(len(rows), self.prior)
        every = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def _best_splits(binned: np.ndarray, node: np.ndarray, nodes: int, gradient: np.ndarray, hessian: np.ndarray,
                 bins: int, ridge: float, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The feature and bin with the greatest gain for each node; bin ``bins - 1`` (nothing goes right) without gain."""
    gain = np.zeros(nodes)
    feature, cut = np.zeros(nodes, np.int64), np.full(nodes, bins - 1)
    for f in range(binned.shape[1]):
        key = node * bins + binned[:, f]
        g = np.bincount(key, gradient, nodes * bins).reshape(nodes, bins).cumsum(axis=1)
        h = np.bincount(key, hessian, nodes * bins).reshape(nodes, bins).cumsum(axis=1)
        g_all, h_all = g[:, -1:], h[:, -1:]
        value = g**2 / (h + ridge) + (g_all - g)**2 / (h_all - h + ridge) - g_all**2 / (h_all + ridge)
        value[(h < least) | (h_all - h < least)] = 0
        best = value.argmax(axis=1)
        better = value[np.arange(nodes), best] > gain + 1e-9
        gain[better], feature[better], cut[better] = value[better, best[better]], f, best[better]
    return feature, cut


def train(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
          bins: int = 64, ridge: float = 1.0, least: float = 1.0) -> BoostedTrees:
    """Fit trees to 0/1 labels by Newton steps on the logistic loss over binned features."""
    inner = 2**depth - 1
    share = (labels.sum() + 1) / (len(labels) + 2)
    prior = float(np.log(share / (1 - share)))
    model = BoostedTrees(prior, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    if len(np.unique(labels)) < 2:
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T)], axis=1)
    total, every = np.full(len(rows), prior), np.arange(len(rows))
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, hessian = labels - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first = 2**level - 1
            best, cut = _best_splits(binned, node - first, 2**level, gradient, hessian, bins, ridge, least)
            feature[first:first + 2**level] = best
            threshold[first:first + 2**level] = [edges[f][c] if c < len(edges[f]) else np.inf for f, c in zip(best, cut)]
            node = 2 * node + 1 + (binned[every, best[node - first]] > cut[node - first])
        place = node - inner
        leaf = rate * np.bincount(place, gradient, inner + 1) / (np.bincount(place, hessian, inner + 1) + ridge)
        total += leaf[place]
        features.append(feature), thresholds.append(threshold), leaves.append(leaf)
    return BoostedTrees(prior, np.stack(features), np.stack(thresholds), np.stack(leaves))
