"""Gradient-boosted trees for a small table of numeric features (logistic loss)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

DEPTH = 3


class BoostedTrees(NamedTuple):
    """Complete trees of equal depth: per tree and inner node a feature and its upper bound."""

    feature: np.ndarray
    bound: np.ndarray
    leaf: np.ndarray
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        margin = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, bound, leaf in zip(self.feature, self.bound, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > bound[node])
            margin += leaf[node - (2 ** DEPTH - 1)]
        return 1 / (1 + np.exp(-margin))


def fit_trees(x: np.ndarray, positive: np.ndarray, count: np.ndarray, n_trees: int = 60, rate: float = 0.2,
              ridge: float = 1.0) -> BoostedTrees:
    """Fit second-order boosted trees; split points are up to 32 quantiles of each feature.

    Each row of ``x`` stands for ``count`` examples, of which ``positive`` are true.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[:-1], weights=count, method="inverted_cdf"))
            for column in x.T]
    bins = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T, strict=True)])
    share = np.clip(positive.sum() / count.sum(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    margin = np.full(len(x), start)
    inner = 2 ** DEPTH - 1
    features, bounds, leaves = [], [], []
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, hessian = count * p - positive, count * p * (1 - p)
        feature, bound = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(x), np.int64)
        for k in range(inner):
            at = np.flatnonzero(node == k)
            best = 1e-6
            for j, cut in enumerate(cuts):
                g = np.bincount(bins[j, at], gradient[at], len(cut) + 1).cumsum()
                h = np.bincount(bins[j, at], hessian[at], len(cut) + 1).cumsum()
                gain = (g ** 2 / (h + ridge) + (g[-1] - g) ** 2 / (h[-1] - h + ridge)
                        - g[-1] ** 2 / (h[-1] + ridge))[:-1]
                if len(gain) and gain.max() > best:
                    best, feature[k], bound[k] = gain.max(), j, cut[gain.argmax()]
            node[at] = 2 * k + 1 + (x[at, feature[k]] > bound[k])
        g = np.bincount(node - inner, gradient, inner + 1)
        h = np.bincount(node - inner, hessian, inner + 1)
        leaf = -rate * g / (h + ridge)
        margin += leaf[node - inner]
        features.append(feature)
        bounds.append(bound)
        leaves.append(leaf)
    return BoostedTrees(np.array(features), np.array(bounds), np.array(leaves), start)
