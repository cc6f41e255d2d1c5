"""Unoptimised reference Gini decision tree with categorical subset splits, using exact fractions for the gain."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import pandas as pd


class ReferenceNode(NamedTuple):
    feature: str | None
    cut: float | None
    n: int
    n_positive: int
    shares: dict | None = None


def build_reference_category_tree(
    pdf: pd.DataFrame,
    label_col: str,
    numeric_cols: list[str],
    categorical_cols: list[str],
    depth: int = 30,
    node_no: int = 1,
) -> dict[int, ReferenceNode]:
    y = pdf[label_col].astype(int)
    node = ReferenceNode(None, None, len(y), int(y.sum()))
    best_gain = 0
    left_mask = None
    for feature in [*numeric_cols, *categorical_cols] if depth and len(y) >= 20 else ():
        positive_rates = (
            y.groupby(pdf[feature]).mean().to_dict()
            if feature in categorical_cols
            else None
        )
        values = pdf[feature].map(positive_rates) if positive_rates else pdf[feature]
        for threshold, n_left, n_left_positive in (
            y.groupby(values).agg(["size", "sum"]).cumsum().itertuples()
        ):
            if 7 <= n_left <= node.n - 7:
                gain = Fraction(
                    (n_left_positive * node.n - node.n_positive * n_left) ** 2,
                    n_left * (node.n - n_left),
                )
                if gain > best_gain:
                    node = node._replace(
                        feature=feature, cut=threshold, shares=positive_rates
                    )
                    best_gain = gain
                    left_mask = values <= threshold
    tree = {node_no: node}
    for child_no, mask in enumerate(
        [left_mask, ~left_mask] if best_gain else [], start=2 * node_no
    ):
        tree |= build_reference_category_tree(
            pdf[mask], label_col, numeric_cols, categorical_cols, depth - 1, child_no
        )
    return tree


def find_reference_leaf(tree: dict[int, ReferenceNode], row: pd.Series) -> int:
    """Return the row's leaf node number. Missing and unseen values go to the larger child, or left on a tie."""
    node_no = 1
    while (node := tree[node_no]).feature:
        value = node.shares.get(row[node.feature]) if node.shares else row[node.feature]
        node_no = 2 * node_no + int(
            tree[2 * node_no].n < tree[2 * node_no + 1].n
            if pd.isna(value)
            else value > node.cut
        )
    return node_no
