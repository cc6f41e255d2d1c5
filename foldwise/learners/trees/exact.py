"""Small, interpretable trees and stumps with exact split search over all observed values rather than bins."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from foldwise.functions.distributions import chi_square_upper_tail
from foldwise.functions.sql_text import double_literal, quote_identifier
from foldwise.learners.trees.exact_splits import Split, SplitFinder, open_split_finder

MAX_DEPTH = 30
# Nodes are held on the driver and shipped to every task. ``large_tree`` stores larger trees as a table.
MAX_NODES = 2**17

# Scores within this relative tolerance are tied, so that summation order cannot affect which feature is selected.
_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Node:
    """A tree node. Node i has children 2i and 2i + 1; values <= ``cut`` go to the left child, 2i."""

    n: int
    n_positive: int
    feature: str | None = None
    cut: float | None = None

    @property
    def misclassified(self) -> int:
        return min(self.n_positive, self.n - self.n_positive)


@dataclass(frozen=True)
class Stump:
    """A decision stump that adds its left or right value to the log odds. ``loss`` is the mean loss after it."""

    feature: str
    cut: float
    left_value: float
    right_value: float
    loss: float | None = None

    def sql(self) -> str:
        left = double_literal(self.left_value)
        right = double_literal(self.right_value)
        return f"if({quote_identifier(self.feature)} <= {double_literal(self.cut)}, {left}, {right})"


def tree_sql(
    tree: Mapping[int, Node], leaf_sql: Callable[[int], str] = str, node_no: int = 1
) -> str:
    """Build a SQL expression that routes a row to its leaf and evaluates to ``leaf_sql`` of that leaf's number."""
    node = tree.get(node_no)
    if node is None or node.feature is None:
        return leaf_sql(node_no)
    left, right = (
        tree_sql(tree, leaf_sql, child) for child in (2 * node_no, 2 * node_no + 1)
    )
    return f"if({quote_identifier(node.feature)} <= {double_literal(node.cut)}, {left}, {right})"


@dataclass(frozen=True)
class _LeafSplitQuery:
    """Query for the best classification splits of the given leaves of a tree."""

    tree: dict[int, Node]
    nodes: Sequence[int]

    def with_figures(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            "*",
            f"{tree_sql(self.tree)} AS _node",
            "1D AS _weight",
            "_y AS _target",
            "0D AS _loss",
        )

    def figures(
        self, columns: dict[str, np.ndarray], label: np.ndarray
    ) -> Sequence[np.ndarray]:
        row_nodes = np.ones(len(label), np.int64)
        for node_no, node in sorted(self.tree.items()):
            if node.feature is not None:
                row_indices = np.flatnonzero(row_nodes == node_no)
                row_nodes[row_indices] = 2 * node_no + (
                    columns[node.feature].take(row_indices) > node.cut
                )
        return row_nodes, np.ones(len(label)), label, np.zeros(len(label))


@dataclass(frozen=True)
class _StumpSplitQuery:
    """Query for the split with the best Newton step, given the stumps fitted so far."""

    stumps: Sequence[Stump]
    nodes: Sequence[int] = (1,)

    def with_figures(self, rows: DataFrame) -> DataFrame:
        margin_sql = " + ".join(["0D", *(stump.sql() for stump in self.stumps)])
        prob_sql = "(1 / (1 + exp(-_margin)))"
        return rows.selectExpr("*", f"{margin_sql} AS _margin").selectExpr(
            "*",
            "1 AS _node",
            f"{prob_sql} * (1 - {prob_sql}) AS _weight",
            f"_y - {prob_sql} AS _target",
            "greatest(_margin, 0) + log1p(exp(-abs(_margin))) - _y * _margin AS _loss",
        )

    def figures(
        self, columns: dict[str, np.ndarray], label: np.ndarray
    ) -> Sequence[np.ndarray]:
        leaf_values = (
            np.take([s.left_value, s.right_value], columns[s.feature] > s.cut)
            for s in self.stumps
        )
        margin = sum(leaf_values, np.zeros(len(label)))
        prob = 1 / (1 + np.exp(-margin))
        return (
            np.ones(len(label)),
            prob * (1 - prob),
            label - prob,
            np.logaddexp(0, margin) - label * margin,
        )


def _select_best_split(
    splits: Sequence[Split], score_fn: Callable[[Split], float]
) -> Split:
    best_score = max(map(score_fn, splits))
    return next(
        split
        for split in splits
        if score_fn(split) >= best_score * (1 - _TIE_TOLERANCE)
    )


def _grow_tree(
    finder: SplitFinder,
    depth: int,
    should_split: Callable[[Node, Node], bool],
    select_split: Callable[[Sequence[Split]], Split | None],
) -> dict[int, Node]:
    if not 1 <= depth <= MAX_DEPTH:
        raise ValueError(f"A tree's depth has to be between 1 and {MAX_DEPTH}.")
    nodes: dict[int, Node] = {}
    open_nodes = [1]
    for _ in range(depth):
        splits_by_node = finder.search(_LeafSplitQuery(nodes, open_nodes))
        open_nodes = []
        for node_no, splits in splits_by_node.items():
            node = nodes[node_no] = Node(
                splits[0].whole.n, round(splits[0].whole.target)
            )
            split = select_split(splits) if should_split(node, nodes[1]) else None
            if split is None or split.cut is None:
                continue
            nodes[node_no] = replace(node, feature=split.feature, cut=split.cut)
            for child, child_stats in (
                (2 * node_no, split.left),
                (2 * node_no + 1, split.right),
            ):
                nodes[child] = Node(child_stats.n, round(child_stats.target))
                if should_split(nodes[child], nodes[1]):
                    open_nodes.append(child)
        if len(nodes) > MAX_NODES:
            raise ValueError(
                f"A tree has grown beyond {MAX_NODES} nodes; raise min_leaf or lower the depth."
            )
        if not open_nodes:
            break
    return nodes


def fit_pruned_gini_tree(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    complexity: float = 0.001,
    depth: int = 8,
    min_split: int = 20,
    min_leaf: int = 7,
) -> dict[int, Node]:
    """Fit a Gini tree with cost-complexity pruning.

    Each added leaf must remove more than the fraction ``complexity`` of the root's errors. Ties between splits are
    broken by feature order, then by the lowest threshold.
    """

    def should_split(node: Node, root: Node) -> bool:
        return (
            node.n >= min_split and node.misclassified > complexity * root.misclassified
        )

    def select_split(splits: Sequence[Split]) -> Split | None:
        split = max(splits, key=lambda candidate: candidate.gain)
        return split if split.gain > 0 else None

    with open_split_finder(df, label, features, min_leaf) as finder:
        nodes = _grow_tree(finder, depth, should_split, select_split)

    def prune(node_no: int) -> tuple[int, dict[int, Node]]:
        """Return the misclassification count and the nodes of the optimal subtree rooted at ``node_no``."""
        node = nodes[node_no]
        if node.feature is not None:
            left_errors, left = prune(2 * node_no)
            right_errors, right = prune(2 * node_no + 1)
            added_leaves = (len(left) + len(right)) // 2
            penalty = complexity * nodes[1].misclassified * added_leaves
            if node.misclassified - left_errors - right_errors > penalty * (
                1 + _TIE_TOLERANCE
            ):
                return left_errors + right_errors, {node_no: node} | left | right
        return node.misclassified, {node_no: Node(node.n, node.n_positive)}

    return prune(1)[1] if nodes else {}


def conditional_tree(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    significance: float = 0.05,
    depth: int = 6,
    min_split: int = 20,
    min_leaf: int = 7,
) -> dict[int, Node]:
    """Fit a conditional inference tree.

    Each node splits on the feature most correlated with the label, provided that the Bonferroni-adjusted p-value
    is below ``significance``.
    """

    def select_split(splits: Sequence[Split]) -> Split | None:
        split = _select_best_split(
            splits, lambda candidate: candidate.squared_correlation
        )
        p_value = chi_square_upper_tail((split.whole.n - 1) * split.squared_correlation)
        return split if len(features) * p_value < significance else None

    with open_split_finder(df, label, features, min_leaf) as finder:
        return _grow_tree(
            finder,
            depth,
            lambda node, root: node.n >= min_split and node.misclassified > 0,
            select_split,
        )


def boost_stumps(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    rounds: int = 31,
    min_leaf: int = 7,
) -> list[Stump]:
    """Fit boosted decision stumps with Newton steps on the logistic loss, starting from log odds of 0."""
    stumps: list[Stump] = []
    with open_split_finder(df, label, features, min_leaf) as finder:
        while splits := [
            s
            for s in finder.search(_StumpSplitQuery(stumps)).get(1, [])
            if s.cut is not None
        ]:
            split = _select_best_split(splits, lambda candidate: candidate.gain)
            if stumps:
                stumps[-1] = replace(stumps[-1], loss=split.loss_sum / split.whole.n)
            if len(stumps) == rounds:
                break
            leaf_values = (
                stats.target / stats.weight if stats.weight > 0 else 0.0
                for stats in (split.left, split.right)
            )
            stumps.append(Stump(split.feature, split.cut, *leaf_values))
    return stumps
