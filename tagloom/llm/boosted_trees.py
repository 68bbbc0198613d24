"""Gradient-boosted trees in numpy: fitted on a small table, kept as flat node
arrays that score a whole batch at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Nodes of all trees in one row of arrays; a leaf points to itself."""
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 per row."""
        node = np.repeat(self.roots[None, :], len(x), axis=0)
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return 1 / (1 + np.exp(-(self.base + self.value[node].sum(axis=1))))


def fit_forest(x: np.ndarray, y: np.ndarray, rising: tuple[int, ...] = (), trees: int = 60, depth: int = 3,
               rate: float = 0.2, bins: int = 64, least: int = 5, penalty: float = 1.0) -> Forest:
    """Fit logistic loss.  The score never falls when a feature in ``rising``
    grows: splits that would break that are not taken, and each side of a split
    keeps to its side of the middle value further down."""
    rate_of = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    base = float(np.log(rate_of / (1 - rate_of)))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
    codes = [np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T)]  # code <= k exactly if value <= cuts[k]
    nodes: list[list[float]] = []
    roots, score = [], np.full(len(y), base)

    def grow(rows: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = grad[rows], hess[rows]
        value = float(np.clip(-g.sum() / (h.sum() + penalty), low, high))
        me = len(nodes)
        nodes.append([0, np.inf, me, me, value * rate])
        best = (1e-6, -1, 0, 0.0, 0.0)
        if level < depth and len(rows) >= 2 * least:
            for f, cut in enumerate(cuts):
                if not len(cut):
                    continue
                code = codes[f][rows]
                gl, hl, nl = (np.cumsum(np.bincount(code, w, len(cut) + 1))[:-1] for w in (g, h, None))
                gr, hr = g.sum() - gl, h.sum() - hl
                a, b = (np.clip(-p / (q + penalty), low, high) for p, q in ((gl, hl), (gr, hr)))
                gain = -(gl * a + (hl + penalty) * a * a / 2 + gr * b + (hr + penalty) * b * b / 2) \
                    + g.sum() * value + (h.sum() + penalty) * value * value / 2
                gain[(nl < least) | (len(rows) - nl < least) | ((a > b) if f in rising else False)] = -np.inf
                k = int(gain.argmax())
                if gain[k] > best[0]:
                    best = (float(gain[k]), f, k, float(a[k]), float(b[k]))
        _, f, k, a, b = best
        if f < 0:
            score[rows] += value * rate
            return me
        side, middle = codes[f][rows] <= k, (a + b) / 2
        bounds = ((low, min(high, middle)), (max(low, middle), high)) if f in rising else ((low, high), (low, high))
        left, right = grow(rows[side], level + 1, *bounds[0]), grow(rows[~side], level + 1, *bounds[1])
        nodes[me] = [f, cuts[f][k], left, right, 0.0]
        return me

    for _ in range(trees if len(y) else 0):
        p = 1 / (1 + np.exp(-score))
        grad, hess = p - y, p * (1 - p)
        roots.append(grow(np.arange(len(y)), 0, -np.inf, np.inf))
    feature, threshold, left, right, value = np.array(nodes).T if nodes else np.zeros((5, 0))
    return Forest(feature.astype(int), threshold, left.astype(int), right.astype(int), value,
                  np.array(roots, int), depth, base)
