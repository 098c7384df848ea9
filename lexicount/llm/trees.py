"""Small gradient-boosted decision trees for tables of numeric features."""

from __future__ import annotations

import numpy as np

Node = tuple  # (feature, threshold, left, right) or (value,)


class BoostedTrees:
    """Binary classifier: logistic loss, shallow trees, shrunken Newton leaves."""

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, smallest_leaf: int = 5) -> None:
        self.rounds, self.depth, self.rate, self.smallest_leaf = trees, depth, rate, smallest_leaf
        self.start, self.trees = 0.0, []

    def _grow(self, x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray, depth: int) -> Node:
        g, h = gradient[rows], weight[rows]
        best, split = 1e-6, None
        total = g.sum() ** 2 / (h.sum() + 1)
        for feature in range(x.shape[1]) if depth else ():
            order = np.argsort(x[rows, feature], kind="stable")
            values = x[rows, feature][order]
            left_g, left_h = np.cumsum(g[order])[:-1], np.cumsum(h[order])[:-1]
            gain = left_g**2 / (left_h + 1) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + 1) - total
            place = np.arange(1, len(rows))
            allowed = (values[1:] > values[:-1]) & (place >= self.smallest_leaf) & (len(rows) - place >= self.smallest_leaf)
            gain = np.where(allowed, gain, 0.0)
            if len(gain) and gain.max() > best:
                at = int(gain.argmax())
                best, split = gain[at], (feature, (values[at] + values[at + 1]) / 2)
        if split is None:
            return (self.rate * g.sum() / (h.sum() + 1),)
        low = x[rows, split[0]] <= split[1]
        return (*split, self._grow(x, gradient, weight, rows[low], depth - 1), self._grow(x, gradient, weight, rows[~low], depth - 1))

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        share = min(max(y.mean(), 1e-3), 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        score = np.full(len(y), self.start)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            tree = self._grow(x, y - p, p * (1 - p), np.arange(len(y)), self.depth)
            self.trees.append(tree)
            score += self._values(tree, x)
        return self

    def _values(self, node: Node, x: np.ndarray) -> np.ndarray:
        if len(node) == 1:
            return np.full(len(x), node[0])
        low = x[:, node[0]] <= node[1]
        result = np.empty(len(x))
        result[low], result[~low] = self._values(node[2], x[low]), self._values(node[3], x[~low])
        return result

    def probability(self, x: np.ndarray) -> np.ndarray:
        score = np.full(len(x), self.start)
        for tree in self.trees:
            score += self._values(tree, x)
        return 1 / (1 + np.exp(-score))
