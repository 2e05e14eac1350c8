"""Gradient-boosted trees for a yes/no label, small enough to fit on a bounded
sample, stored as flat NumPy node arrays and scored a level at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Trees:
    """All trees' nodes in one set of arrays; a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of a yes for every row of x (rows, features)."""
        node = np.broadcast_to(self.roots, (len(x), len(self.roots))).copy()
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return _sigmoid(self.base + self.value[node].sum(axis=1))


def fit_trees(
    x: np.ndarray, y: np.ndarray, monotone: np.ndarray, n_trees: int = 80, depth: int = 3,
    rate: float = 0.15, bins: int = 64, min_hessian: float = 3.0, ridge: float = 1.0,
) -> Trees:
    """Fit to labels y (0 or 1) with log loss.

    monotone: for each feature 1 if the probability may only rise with it, -1
    if it may only fall, 0 if free.  A split that breaks this is not made, and
    both children's values are kept on their side of the split's middle value.
    Without both labels the result is the constant share of ones (0.5 if no rows).
    """
    nodes: list[list[float]] = []
    roots: list[int] = []
    share = float(np.clip(y.mean(), 0.001, 0.999)) if len(y) else 0.5
    base = float(np.log(share / (1 - share)))
    if len(y) == 0 or y.min() == y.max():
        n_trees = 0
    n_features = len(monotone)
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(1) for f in range(n_features)]
    binned = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)], axis=1) if len(x) else None
    margin = np.full(len(y), base)

    def grow(rows: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = gradient[rows], hessian[rows]
        value = float(np.clip(g.sum() / (h.sum() + ridge), low, high))
        me = len(nodes)
        nodes.append([0, np.inf, me, me, value * rate])
        best = (1e-6, -1, 0, 0.0, 0.0)
        if level < depth:
            for f in range(n_features):
                gs = np.cumsum(np.bincount(binned[rows, f], g, len(edges[f]) + 1))
                hs = np.cumsum(np.bincount(binned[rows, f], h, len(edges[f]) + 1))
                gl, hl = gs[:-1], hs[:-1]
                gr, hr = gs[-1] - gl, hs[-1] - hl
                vl = np.clip(gl / (hl + ridge), low, high)
                vr = np.clip(gr / (hr + ridge), low, high)
                gain = gl * vl + gr * vr - 0.5 * ((hl + ridge) * vl**2 + (hr + ridge) * vr**2)
                gain -= g.sum() * value - 0.5 * (h.sum() + ridge) * value**2
                bad = (hl < min_hessian) | (hr < min_hessian) | (monotone[f] * (vr - vl) < 0)
                gain = np.where(bad, -np.inf, gain)
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (float(gain[k]), f, k, float(vl[k]), float(vr[k]))
        _, f, k, vl, vr = best
        if f < 0:
            margin[rows] += value * rate
            return me
        middle = (vl + vr) / 2
        left_bounds, right_bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle)), 0: ((low, high), (low, high))}[int(monotone[f])]
        goes_left = binned[rows, f] <= k
        nodes[me][:2] = [f, edges[f][k]]
        nodes[me][2] = grow(rows[goes_left], level + 1, *left_bounds)
        nodes[me][3] = grow(rows[~goes_left], level + 1, *right_bounds)
        return me

    for _ in range(n_trees):
        p = _sigmoid(margin)
        gradient, hessian = y - p, p * (1 - p)
        roots.append(grow(np.arange(len(y)), 0, -4.0, 4.0))
    table = np.array(nodes, dtype=float).reshape(-1, 5)
    return Trees(table[:, 0].astype(int), table[:, 1], table[:, 2].astype(int), table[:, 3].astype(int), table[:, 4], np.array(roots, dtype=int), depth, base)
