"""A small gradient-boosted tree model that becomes a column expression."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class Split(NamedTuple):
    """Rows above the cut of a feature go to ``above``; both sides are splits or leaf values."""

    feature: int
    cut: float
    below: Split | float
    above: Split | float


def _grow(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int) -> Split | float:
    leaf = float(gradient.sum() / (weight.sum() + 1.0))
    if depth == 0:
        return leaf
    best = (gradient.sum() ** 2 / (weight.sum() + 1.0) + 1e-6, None, None)
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for cut in (values[1:] + values[:-1]) / 2:
            gain = sum(gradient[side].sum() ** 2 / (weight[side].sum() + 1.0)
                       for side in (x[:, feature] > cut, x[:, feature] <= cut))
            if gain > best[0]:
                best = (gain, feature, float(cut))
    if best[1] is None:
        return leaf
    _, feature, cut = best
    above = x[:, feature] > cut
    return Split(feature, cut, *(_grow(x[s], gradient[s], weight[s], depth - 1) for s in (~above, above)))


def _value(tree: Split | float, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(x), tree)
    return np.where(x[:, tree.feature] > tree.cut, _value(tree.above, x), _value(tree.below, x))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 20, depth: int = 2,
              rate: float = 0.5) -> list[Split | float]:
    """Boosted trees for the log odds of ``y`` (0 or 1) given the features ``x``."""
    score, out = np.zeros(len(y)), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        tree = _grow(x, rate * (y - chance), chance * (1 - chance), depth)
        out.append(tree)
        score += _value(tree, x)
    return out


def score_rows(trees: list[Split | float], x: np.ndarray) -> np.ndarray:
    return sum((_value(tree, x) for tree in trees), np.zeros(len(x)))


def score_column(trees: list[Split | float], feature: Callable[[int], Column]) -> Column:
    """The same log odds as an expression over feature columns."""
    def expression(tree: Split | float) -> Column:
        if not isinstance(tree, Split):
            return F.lit(tree)
        return (F.when(feature(tree.feature) > tree.cut, expression(tree.above))
                .otherwise(expression(tree.below)))

    total = F.lit(0.0)
    for tree in trees:
        total = total + expression(tree)
    return total


def calibrated_threshold(scores: np.ndarray, y: np.ndarray, precision: float = 0.97) -> float:
    """The lowest score from which on at least ``precision`` of the examples are positive."""
    order = np.argsort(-scores, kind="stable")
    share = np.cumsum(y[order]) / np.arange(1, len(y) + 1)
    # Examples of equal score stand or fall together.
    last = np.append(scores[order][1:] != scores[order][:-1], True)
    good = np.flatnonzero((share >= precision) & last)
    if not len(good):
        return float("inf")
    below = scores[order][good[-1] + 1:]
    return float((scores[order][good[-1]] + below[0]) / 2 if len(below) else scores[order][good[-1]])
