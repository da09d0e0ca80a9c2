"""Gradient-boosted decision trees for two classes, small enough to send to every task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """``edges`` part each feature into bins. Tree t asks at node i whether the bin of ``features[t, i]`` is above ``cuts[t, i]``."""

    edges: list[np.ndarray]
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    start: float

    def _bins(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, c, side="left") for e, c in zip(self.edges, rows.T, strict=True)])

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The probability of the first class for each row of features."""
        bins, every, total = self._bins(rows), np.arange(len(rows)), np.full(len(rows), self.start)
        depth = int(np.log2(self.leaves.shape[1]))
        for feature, cut, leaf in zip(self.features, self.cuts, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (bins[every, feature[node]] > cut[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, truth: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2) -> BoostedTrees:
    """Trees that each follow the gradient of the logistic loss left by those before them."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in rows.T]
    share = np.clip(truth.mean(), 1e-3, 1 - 1e-3)
    inner = 2 ** depth - 1
    model = BoostedTrees(edges, np.zeros((trees, inner), np.int64), np.full((trees, inner), BINS), np.zeros((trees, inner + 1)),
                         float(np.log(share / (1 - share))))
    bins = model._bins(rows)
    width, places = bins.shape[1] * BINS, np.arange(bins.shape[1]) * BINS + bins
    total = np.full(len(rows), model.start)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve, node = truth - p, p * (1 - p), np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            cells = ((node - first)[:, None] * width + places).ravel()
            sums = [np.bincount(cells, np.repeat(v, bins.shape[1]), count * width).reshape(count, -1, BINS) for v in (slope, curve)]
            left, below = (np.cumsum(s, axis=2) for s in sums)
            all_slope, all_curve = left[..., -1:], below[..., -1:]
            gain = (left ** 2 / (below + 1) + (all_slope - left) ** 2 / (all_curve - below + 1)).reshape(count, -1)
            best = gain.argmax(axis=1)
            model.features[tree, first:first + count], model.cuts[tree, first:first + count] = np.divmod(best, BINS)
            node = 2 * node + 1 + (bins[np.arange(len(rows)), model.features[tree, node]] > model.cuts[tree, node])
        leaf = node - inner
        step = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        model.leaves[tree] = rate * step
        total += model.leaves[tree, leaf]
    return model
