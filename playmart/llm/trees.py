"""A decision tree that is fitted to a small table and then runs as a column expression."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Split:
    """Rows whose ``feature`` is at most ``threshold`` go to ``low``, the others to ``high``."""

    feature: str
    threshold: float
    low: "Tree"
    high: "Tree"


Tree = Split | bool


def fit_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    weights: np.ndarray,
    depth: int,
    split_cost: float,
) -> Tree:
    """Grow a tree by Gini impurity, and keep the splits that each mend over ``split_cost`` weight.

    A leaf says yes if at least half of its weight does. Of equally good splits the first is taken.
    """
    names = list(features)
    matrix = np.column_stack(list(features.values()))
    by_label = np.column_stack([weights * ~labels, weights * labels])

    def grow(rows: np.ndarray, levels: int) -> tuple[Tree, float]:
        no, yes = by_label[rows].sum(axis=0)
        leaf, errors = bool(yes >= no), min(yes, no)
        if not levels or errors <= split_cost:
            return leaf, errors
        column, threshold = _find_best_split(matrix[rows], by_label[rows])
        is_low = matrix[rows, column] <= threshold
        if is_low.all():
            return leaf, errors
        (low, low_cost), (high, high_cost) = (
            grow(rows[s], levels - 1) for s in (is_low, ~is_low)
        )
        if (cost := low_cost + high_cost + split_cost) >= errors:
            return leaf, errors
        return Split(names[column], threshold, low, high), cost

    return grow(np.arange(len(labels)), depth)[0]


def predict_tree(tree: Tree, features: Mapping[str, Column]) -> Column:
    """The tree as nested conditions on the named columns."""
    if isinstance(tree, bool):
        return lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return when(is_low, predict_tree(tree.low, features)).otherwise(
        predict_tree(tree.high, features)
    )


def _find_best_split(matrix: np.ndarray, by_label: np.ndarray) -> tuple[int, float]:
    order = np.argsort(matrix, axis=0, kind="stable")
    values = np.take_along_axis(matrix, order, axis=0)
    low = by_label[order].cumsum(axis=0)[:-1]
    high = by_label.sum(axis=0) - low
    impurity = sum(side.prod(axis=2) / side.sum(axis=2) for side in (low, high))
    impurity[values[:-1] == values[1:]] = np.inf
    column, row = np.unravel_index(impurity.T.argmin(), impurity.T.shape)
    return int(column), float(values[row : row + 2, column].mean())
