"""Small gradient-boosted decision trees for a bounded training sample."""

from __future__ import annotations

import numpy as np

CUTS = 16


def _grow(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int):
    """A tree as nested tuples (feature, threshold, below, above), or a leaf's value."""
    total, mass = gradient.sum(), weight.sum() + 1.0
    best = (1e-6, None, None)
    for feature in range(x.shape[1] if depth and len(x) > 10 else 0):
        for threshold in np.unique(np.quantile(x[:, feature], np.linspace(0, 1, CUTS + 1)[1:-1])):
            below = x[:, feature] <= threshold
            g, h = gradient[below].sum(), weight[below].sum() + 1.0
            gain = g * g / h + (total - g) ** 2 / (mass - h + 2.0) - total * total / mass
            if gain > best[0]:
                best = (gain, feature, threshold)
    _, feature, threshold = best
    if feature is None:
        return float(total / mass)
    below = x[:, feature] <= threshold
    return (feature, float(threshold), _grow(x[below], gradient[below], weight[below], depth - 1),
            _grow(x[~below], gradient[~below], weight[~below], depth - 1))


def _apply(tree, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    feature, threshold, below, above = tree
    low = x[:, feature] <= threshold
    out = np.empty(len(x))
    out[low], out[~low] = _apply(below, x[low]), _apply(above, x[~low])
    return out


def fit(x: np.ndarray, y: np.ndarray, trees: int = 25, depth: int = 3, rate: float = 0.3) -> list:
    """Trees whose summed values are the log-odds of ``y``."""
    score, made = np.zeros(len(y)), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        made.append(_grow(x, rate * (y - p), p * (1 - p), depth))
        score += _apply(made[-1], x)
    return made


def probability(trees: list, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-sum((_apply(t, x) for t in trees), np.zeros(len(x)))))
