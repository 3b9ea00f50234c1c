"""Gradient-boosted trees for two classes, on small tables of small whole numbers."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Node(NamedTuple):
    """``low`` takes rows whose ``feature`` is at most ``cut``; leaves are plain numbers."""

    feature: int
    cut: int
    low: Node | float
    high: Node | float


def grow(x: np.ndarray, slope: np.ndarray, bend: np.ndarray, depth: int, ridge: float = 1.0) -> Node | float:
    """The tree that lowers the loss most, one split at a time, from its first and second derivatives."""
    worth = lambda g, h: g * g / (h + ridge)
    best, choice = 1e-6, None
    for f in range(x.shape[1]) if depth else ():
        g, h = np.cumsum(np.bincount(x[:, f], slope)), np.cumsum(np.bincount(x[:, f], bend))
        gain = worth(g, h) + worth(g[-1] - g, h[-1] - h) - worth(g[-1], h[-1])
        if gain.max() > best:
            best, choice = gain.max(), (f, int(gain.argmax()))
    if choice is None:
        return float(-slope.sum() / (bend.sum() + ridge))
    low = x[:, choice[0]] <= choice[1]
    return Node(*choice, grow(x[low], slope[low], bend[low], depth - 1), grow(x[~low], slope[~low], bend[~low], depth - 1))


def value(tree: Node | float, row: list[int]) -> float:
    while isinstance(tree, Node):
        tree = tree.low if row[tree.feature] <= tree.cut else tree.high
    return tree


def fit(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3) -> list[Node | float]:
    """Trees whose values at a row, times ``rate``, add up to the log-odds of class 1."""
    score, forest = np.zeros(len(x)), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        forest.append(grow(x, p - y, p * (1 - p), depth))
        score += rate * np.array([value(forest[-1], row) for row in x.tolist()])
    return forest


def probability(forest: list[Node | float], row: list[int], rate: float = 0.3) -> float:
    return float(1 / (1 + np.exp(-rate * sum(value(t, row) for t in forest))))
