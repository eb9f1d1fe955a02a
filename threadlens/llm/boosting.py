"""Small gradient-boosted trees over binned features.

Features are cut into at most ``BINS`` bins, so a tree is found from sums per
bin and a fitted tree needs only bin numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


def bin_edges(values: np.ndarray) -> list[np.ndarray]:
    """Edges of quantile bins for each column."""
    return [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) if len(v) else np.zeros(0) for v in values.T]


def to_bins(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, v, "left") for e, v in zip(edges, values.T, strict=True)], axis=1)


@dataclass
class Tree:
    """A complete tree: for each level the feature and the last left bin of every node; then the leaves."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def predict(self, bins: np.ndarray) -> np.ndarray:
        node, rows = np.zeros(len(bins), np.int64), np.arange(len(bins))
        for feature, cut in self.levels:
            node = 2 * node + (bins[rows, feature[node]] > cut[node])
        return self.leaves[node]


def grow(
    bins: np.ndarray, slope: np.ndarray, curve: np.ndarray, features: list[int], depth: int, least: float, l2: float = 1.0
) -> tuple[Tree, float]:
    """Fit one tree to the first and second derivatives of the loss, on the
    given features; ``least`` is the smallest sum of ``curve`` in a leaf.
    Also returns the gain of its splits."""
    node, rows, levels, gained = np.zeros(len(bins), np.int64), np.arange(len(bins)), [], 0.0
    for level in range(depth):
        width = 2**level
        best, feature, cut = np.zeros(width), np.full(width, features[0]), np.full(width, BINS)
        for j in features:
            key = node * BINS + bins[:, j]
            g = np.bincount(key, slope, width * BINS).reshape(width, BINS).cumsum(1)
            h = np.bincount(key, curve, width * BINS).reshape(width, BINS).cumsum(1)
            g_all, h_all = g[:, -1:], h[:, -1:]
            gain = g**2 / (h + l2) + (g_all - g) ** 2 / (h_all - h + l2) - g_all**2 / (h_all + l2)
            gain[(h < least) | (h_all - h < least)] = 0
            at = gain.argmax(1)
            top = gain[np.arange(width), at]
            better = top > best + 1e-9
            best[better], feature[better], cut[better] = top[better], j, at[better]
        gained += best.sum()
        levels.append((feature, cut))
        node = 2 * node + (bins[rows, feature[node]] > cut[node])
    g, h = (np.bincount(node, x, 2**depth) for x in (slope, curve))
    return Tree(levels, -g / (h + l2)), gained


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))
