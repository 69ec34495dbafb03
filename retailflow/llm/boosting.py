"""Gradient-boosted decision trees for small samples of examples."""

from __future__ import annotations

import numpy as np

ROUNDS = 40
DEPTH = 3
RATE = 0.3
RIDGE = 1.0
#: Splits tried for a feature, at quantiles of its values.
CUTS = 12


def grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, cuts: list[np.ndarray], depth: int) -> tuple | float:
    """A tree of (feature, cut, below, above), with leaf values as numbers."""
    gain_of = lambda s, c: s * s / (c + RIDGE)
    best, split = 1e-6, None
    if depth:
        whole = gain_of(slope.sum(), curve.sum())
        for j, values in enumerate(cuts):
            below = x[:, j, None] <= values
            s, c = slope @ below, curve @ below
            gain = gain_of(s, c) + gain_of(slope.sum() - s, curve.sum() - c) - whole
            if len(gain) and gain.max() > best:
                best, split = gain.max(), (j, values[gain.argmax()])
    if split is None:
        return float(slope.sum() / (curve.sum() + RIDGE))
    below = x[:, split[0]] <= split[1]
    return (*split, *(grow(x[part], slope[part], curve[part], cuts, depth - 1) for part in (below, ~below)))


def values_of(tree: tuple | float, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    return np.where(x[:, tree[0]] <= tree[1], values_of(tree[2], x), values_of(tree[3], x))


def fit_trees(x: np.ndarray, y: np.ndarray) -> list:
    """Trees whose values add up to the log-odds of ``y`` being 1."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, CUTS + 2)[:-1])) for column in x.T]
    odds, trees = np.zeros(len(x)), []
    for _ in range(ROUNDS):
        p = 1 / (1 + np.exp(-odds))
        trees.append(grow(x, y - p, p * (1 - p), cuts, DEPTH))
        odds += RATE * values_of(trees[-1], x)
    return trees


def probabilities(trees: list, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-RATE * sum((values_of(tree, x) for tree in trees), np.zeros(len(x)))))
