"""A Gini decision tree for a small labelled sample, compact enough to serialize in a task closure."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class DecisionTree:
    """A tree node. Rows with ``row[feature] <= threshold`` go to ``branches[0]``. Leaves have no branches."""

    verdict: bool
    feature: int = 0
    threshold: float = 0.0
    branches: tuple[DecisionTree, ...] = ()

    def accepts(self, row: Sequence[float]) -> bool:
        node = self
        while node.branches:
            node = node.branches[1 if row[node.feature] > node.threshold else 0]
        return node.verdict


def fit_tree(
    rows: np.ndarray,
    labels: np.ndarray,
    max_depth: int,
    min_leaf_fraction: float = 0.01,
    ccp_alpha: float = 0.005,
) -> DecisionTree:
    """Fit a tree by greedily splitting at midpoints between observed values. Ties go to the first feature.

    Each leaf holds at least ``min_leaf_fraction`` of the rows. Cost-complexity pruning (Breiman et al., 1984) then
    requires each additional leaf to reduce the training error rate by more than ``ccp_alpha``.
    """
    return _grow_subtree(
        rows,
        labels,
        max_depth,
        max(int(min_leaf_fraction * len(labels)), 1),
        ccp_alpha * len(labels),
    )[0]


def _grow_subtree(
    rows: np.ndarray, labels: np.ndarray, depth: int, min_leaf: int, leaf_cost: float
) -> tuple[DecisionTree, float]:
    """Return a subtree and its cost: the number of misclassified rows plus ``leaf_cost`` per leaf."""
    leaf = DecisionTree(bool(2 * labels.sum() >= len(labels)))
    errors = np.count_nonzero(labels != leaf.verdict)
    candidates = []
    for feature, values in enumerate(rows.T) if depth and errors > leaf_cost else ():
        distinct, bin_ids = np.unique(values, return_inverse=True)
        left_count = np.cumsum(np.bincount(bin_ids))[:-1]
        left_positives = np.cumsum(np.bincount(bin_ids, labels))[:-1]
        sides = (
            (left_count, left_positives),
            (len(labels) - left_count, labels.sum() - left_positives),
        )
        impurity = sum(
            positives * (count - positives) / count for count, positives in sides
        )
        if len(
            valid_splits := np.flatnonzero(
                np.minimum(left_count, len(labels) - left_count) >= min_leaf
            )
        ):
            best = valid_splits[impurity[valid_splits].argmin()]
            candidates.append(
                (
                    round(impurity[best], 9),
                    feature,
                    float(distinct[best : best + 2].mean()),
                )
            )
    if not candidates:
        return leaf, errors + leaf_cost
    _, feature, threshold = min(candidates)
    sides = rows[:, feature] <= threshold, rows[:, feature] > threshold
    branches, costs = zip(
        *(
            _grow_subtree(rows[side], labels[side], depth - 1, min_leaf, leaf_cost)
            for side in sides
        )
    )
    if sum(costs) >= errors + leaf_cost:
        return leaf, errors + leaf_cost
    return DecisionTree(leaf.verdict, feature, threshold, branches), sum(costs)
