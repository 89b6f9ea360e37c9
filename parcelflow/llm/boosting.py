"""Gradient-boosted trees in numpy, for scoring wide tables in bulk.

All trees have the same depth and lie in flat arrays: the children of node ``i`` are
``2 i + 1`` and ``2 i + 2``, so a block of rows descends all levels of a tree with one
array lookup for each.  Chosen features can be held monotonic: the score then never
rises (or never falls) when only that feature grows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """``feature`` and ``threshold`` of each inner node and ``value`` of each leaf, by tree."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)] if len(x) else 0
        return 1 / (1 + np.exp(-total))


def fit(
    x: np.ndarray,
    y: np.ndarray,
    monotonic: dict[int, int],
    n_trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    n_bins: int = 64,
    smoothing: float = 5.0,
) -> Trees:
    """Trees for the log-odds of ``y`` (0 or 1).

    ``monotonic`` maps a feature's place to +1 (score may only rise with it) or -1.  Thresholds
    are quantiles of the given rows.  With a single class the score is constant, and with no rows it is nearly 1.
    """
    share = (y.sum() + 1) / (len(y) + 2) if len(y) else 1 - 1e-9
    base = float(np.log(share / (1 - share)))
    inner, n_features = 2**depth - 1, x.shape[1]
    if len(np.unique(y)) < 2:
        return Trees(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, n_bins + 1)[1:-1])) for j in range(n_features)]
    bins = np.stack([np.searchsorted(c, x[:, j], "left") for j, c in enumerate(cuts)], 1)
    flat = bins + np.arange(n_features) * n_bins
    total = np.full(len(y), base)
    signs = np.array([monotonic.get(j, 0) for j in range(n_features)])[:, None]
    out = []
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        feature, cut = np.zeros(inner, int), np.full(inner, n_bins)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        node = np.zeros(len(y), np.int64)
        for i in range(inner):
            own = np.flatnonzero(node == i)
            sums = [
                np.bincount(flat[own].ravel(), np.repeat(v[own], n_features), n_features * n_bins)
                .reshape(n_features, n_bins)
                .cumsum(1)
                for v in (gradient, weight)
            ]
            g, h = sums
            left = np.clip(g / (h + smoothing), low[i], high[i])
            right = np.clip((g[:, -1:] - g) / (h[:, -1:] - h + smoothing), low[i], high[i])
            gain = g * left - (h + smoothing) * left**2 / 2
            gain += (g[:, -1:] - g) * right - (h[:, -1:] - h + smoothing) * right**2 / 2
            gain[(right - left) * signs < 0] = -np.inf
            gain[:, -1] = -np.inf
            j, b = np.unravel_index(np.argmax(gain), gain.shape)
            for child in (2 * i + 1, 2 * i + 2):
                low[child], high[child] = low[i], high[i]
            if b < len(cuts[j]) and np.isfinite(gain[j, b]):
                feature[i], cut[i] = j, b
                middle = (left[j, b] + right[j, b]) / 2
                if signs[j, 0] > 0:
                    high[2 * i + 1] = low[2 * i + 2] = middle
                elif signs[j, 0] < 0:
                    low[2 * i + 1] = high[2 * i + 2] = middle
            node[own] = 2 * i + 1 + (bins[own, feature[i]] > cut[i])
        leaf = node - inner
        g, h = np.bincount(leaf, gradient, inner + 1), np.bincount(leaf, weight, inner + 1)
        value = rate * np.clip(g / (h + smoothing), low[inner:], high[inner:])
        total += value[leaf]
        threshold = np.array([cuts[j][b] if b < len(cuts[j]) else np.inf for j, b in zip(feature, cut, strict=True)])
        out.append((feature, threshold, value))
    return Trees(base, *(np.stack(part) for part in zip(*out, strict=True)))
