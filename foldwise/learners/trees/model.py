"""Fitted tree models over binned features."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import ClassVar

import numpy as np

from foldwise.learning.base import Model
from foldwise.learning.bins import MISSING_CODE, Bins
from foldwise.learning.rows import Batch

LEAF = -1

# A node routes bin codes <= ``cut`` to node ``left`` and the rest to ``left + 1``. If ``set_no`` > 0, the codes in
# that category set (1-based) go left instead. ``weight`` and ``total`` are the sums of the node's row weights and
# weighted targets; ``extra`` is the sum of an optional third statistic.
NODE_DTYPE = np.dtype(
    [
        ("depth", np.int8),
        ("left", np.int32),
        ("feature", np.int32),
        ("cut", np.uint8),
        ("set_no", np.int32),
        ("missing_left", bool),
        ("gain", float),
        ("weight", float),
        ("total", float),
        ("extra", float),
    ]
)
SUM_FIELDS = ("weight", "total", "extra")
# Node count from which it is worth copying or serializing only the required parts of a tree.
LARGE_TREE_NODES = 4_096

# Few rows go deeper than this, so additional levels do not justify a larger routing lookup table.
_LISTED_LEVELS = 12
_SET_BYTES = 32
EMPTY_LEVEL_SETS = np.zeros((0, _SET_BYTES), np.uint8)


def pack_level_sets(membership: np.ndarray) -> np.ndarray:
    """Pack each row of per-code membership flags into a bitset over the 256 possible codes."""
    return np.packbits(
        np.pad(membership, [(0, 0), (0, 8 * _SET_BYTES - membership.shape[1])]),
        axis=1,
        bitorder="little",
    )


@dataclass(frozen=True, eq=False)
class Tree:
    """Tree nodes ordered by depth, with the value each one predicts as a leaf.

    The first ``roots`` nodes are roots, so several trees of a forest can be stored and grown together.
    """

    nodes: np.ndarray
    roots: int = 1
    values: np.ndarray | None = None
    sets: np.ndarray = field(default_factory=lambda: EMPTY_LEVEL_SETS)

    node_type: ClassVar[np.dtype] = NODE_DTYPE

    def __getstate__(self) -> tuple:
        """Serialize as raw bytes, which pickle far faster than record arrays; each pass ships thousands of trees."""
        values = None if self.values is None else self.values.astype(float).tobytes()
        return self.nodes.tobytes(), self.roots, values, self.sets.tobytes()

    def __setstate__(self, state: tuple) -> None:
        nodes, roots, values, sets = state
        sets = (
            np.frombuffer(sets, np.uint8).reshape(-1, _SET_BYTES)
            if sets
            else EMPTY_LEVEL_SETS
        )
        self.__init__(
            np.frombuffer(nodes, self.node_type),
            roots,
            values and np.frombuffer(values),
            sets,
        )

    @property
    def is_split(self) -> np.ndarray:
        return self.nodes["left"] != LEAF

    @property
    def leaves(self) -> np.ndarray:
        return np.flatnonzero(~self.is_split)

    @property
    def means(self) -> np.ndarray:
        """The mean target of each node."""
        return self.nodes["total"] / np.where(
            self.nodes["weight"] > 0, self.nodes["weight"], 1
        )

    def goes_right(self, node: np.ndarray, code: np.ndarray) -> np.ndarray:
        """Return whether each split node routes the given bin code to its right child."""
        is_right = code > self.nodes["cut"][node]
        if len(self.sets):
            set_no = self.nodes["set_no"][node]
            is_right = np.where(
                set_no > 0,
                ((self.sets[set_no - 1, code >> 3] >> (code & 7)) & 1) == 0,
                is_right,
            )
        return np.where(
            code == MISSING_CODE, ~self.nodes["missing_left"][node], is_right
        )

    def router(
        self, codes: np.ndarray, width: int, rows: np.ndarray | None = None
    ) -> Callable[[np.ndarray | int], np.ndarray]:
        """Return a function that maps a root (shared, or one per row) to the leaf index of each row.

        ``codes`` has shape (features, rows) with values below ``width``; ``rows`` optionally selects or repeats
        its columns. With enough rows per node, a (node, code) transition table is precomputed.
        """
        nodes = self.nodes
        is_split = self.is_split
        row_indices = np.arange(codes.shape[1]) if rows is None else rows
        if not is_split.any():
            return lambda root: np.broadcast_to(root, len(row_indices))
        n_levels = int(nodes["depth"][is_split].max()) + 1
        if len(nodes) * width > 2 * len(row_indices) * min(n_levels, _LISTED_LEVELS) * (
            self.roots if rows is None else 1
        ):
            return partial(self._walk, codes, row_indices)
        split_nodes = np.flatnonzero(is_split)[:, None]
        # Identify each node by its offset in the flattened table, so that offset + code indexes the next node.
        shift = (width - 1).bit_length()
        transitions = np.zeros((len(nodes), 1 << shift), np.intp)
        transitions[:, :width] = np.arange(len(nodes))[:, None] << shift
        transitions[split_nodes[:, 0], :width] = (
            nodes["left"][split_nodes] + self.goes_right(split_nodes, np.arange(width))
        ) << shift
        feature_offsets = nodes["feature"].astype(np.intp) * codes.shape[1]

        def route(root: np.ndarray | int) -> np.ndarray:
            has_shared_root = isinstance(root, int) and rows is None
            node_offset = (
                transitions[root].take(codes[nodes["feature"][root]])
                if has_shared_root
                else root << shift
            )
            for _ in range(n_levels - has_shared_root):
                code_idx = (
                    feature_offsets.take(node_offset >> shift, mode="wrap")
                    + row_indices
                )
                node_offset = transitions.take(
                    node_offset + codes.take(code_idx, mode="wrap").astype(np.intp),
                    mode="wrap",
                )
            return node_offset >> shift

        return route

    def _walk(
        self, codes: np.ndarray, row_indices: np.ndarray, root: np.ndarray | int
    ) -> np.ndarray:
        left_children = self.nodes["left"]
        features = self.nodes["feature"]
        is_split = self.is_split
        current_nodes = np.full(len(row_indices), root)
        active_rows = np.arange(len(row_indices))
        while len(active_rows := active_rows[is_split[current_nodes[active_rows]]]):
            node = current_nodes[active_rows]
            current_nodes[active_rows] = left_children[node] + self.goes_right(
                node, codes[features[node], row_indices[active_rows]]
            )
        return current_nodes

    def predict(self, codes: np.ndarray, width: int) -> np.ndarray:
        """Return each row's leaf value, summed over all roots."""
        route = self.router(codes, width)
        return sum(
            (self.values.take(route(root)) for root in range(1, self.roots)),
            self.values.take(route(0)),
        )

    def cut_to(self, depth: int) -> Tree:
        """Truncate the tree to ``depth``. If much of a large tree remains, return a view instead of a copy."""
        if self.nodes["depth"][-1] <= depth:
            return self
        n_nodes = np.count_nonzero(self.nodes["depth"] <= depth)
        if 16 * n_nodes >= len(self.nodes) >= LARGE_TREE_NODES:
            return _TruncatedTree(self, n_nodes)
        nodes = self.nodes[:n_nodes].copy()
        nodes["left"][nodes["depth"] == depth] = LEAF
        return Tree(
            nodes,
            self.roots,
            None if self.values is None else self.values[:n_nodes].copy(),
            self.sets,
        )

    def outline(self) -> Tree:
        """Strip a large tree down to the fields needed for routing. Small trees are returned unchanged."""
        if len(self.nodes) < LARGE_TREE_NODES:
            return self
        nodes = self.nodes[list(_CompactTree.node_type.names)].astype(
            _CompactTree.node_type
        )
        nodes["left"][self.leaves] = LEAF
        return _CompactTree(nodes, self.roots, sets=self.sets)

    def pruned(self, leaf_cost: np.ndarray) -> Tree:
        """Return the smallest subtree that minimizes the total leaf cost."""
        nodes = self.nodes.copy()
        cost = leaf_cost.astype(float)
        nodes["left"][self.leaves] = LEAF
        levels = [
            np.flatnonzero(self.is_split & (nodes["depth"] == depth))
            for depth in range(nodes["depth"][-1])
        ]
        left_children = self.nodes["left"]
        for level in reversed(levels):
            subtree_cost = cost[left_children[level]] + cost[left_children[level] + 1]
            nodes["left"][level[subtree_cost >= cost[level] * (1 - 1e-12)]] = LEAF
            cost[level] = np.minimum(cost[level], subtree_cost)
        is_reachable = np.arange(len(nodes)) < self.roots
        for level in levels:
            reachable_left = left_children[
                level[is_reachable[level] & (nodes["left"][level] != LEAF)]
            ]
            is_reachable[reachable_left] = is_reachable[reachable_left + 1] = True
        nodes["left"] = np.where(
            nodes["left"] == LEAF, LEAF, np.cumsum(is_reachable)[nodes["left"]] - 1
        )
        return Tree(nodes[is_reachable], self.roots, sets=self.sets)

    def predicting(self, values: np.ndarray) -> Tree:
        return Tree(self.nodes, self.roots, values, self.sets)

    def gains(self, n_features: int) -> np.ndarray:
        """Return the total split gain per feature."""
        splits = self.nodes[self.is_split]
        return np.bincount(splits["feature"], splits["gain"], n_features)


class _CompactTree(Tree):
    """A tree without the gain and sum fields."""

    node_type = np.dtype(
        [
            (name, NODE_DTYPE[name])
            for name in NODE_DTYPE.names
            if name not in ("gain", *SUM_FIELDS)
        ]
    )


class _TruncatedTree(Tree):
    """A view of a tree's first nodes, not copied even when pickled. Nodes with out-of-range children are leaves."""

    def __init__(self, full_tree: Tree, n_nodes: int):
        values = None if full_tree.values is None else full_tree.values[:n_nodes]
        super().__init__(
            full_tree.nodes[:n_nodes], full_tree.roots, values, full_tree.sets
        )
        self.whole = full_tree

    def __reduce__(self) -> tuple:
        return _TruncatedTree, (self.whole, len(self.nodes))

    @property
    def is_split(self) -> np.ndarray:
        return super().is_split & (self.nodes["left"] < len(self.nodes))

    def predicting(self, values: np.ndarray) -> Tree:
        return _TruncatedTree(super().predicting(values), len(self.nodes))


@dataclass(frozen=True, eq=False)
class TreeEnsemble(Model):
    """An ensemble that outputs ``scale`` times the sum of the first ``count`` trees, as log odds or the prediction.

    Models that share a list of trees, such as the stages of a boosting run, evaluate each tree only once.
    """

    bins: Bins
    trees: Sequence[Tree]
    count: int
    scale: float = 1.0
    gives_log_odds: bool = False

    @property
    def constant_within(self) -> Bins:
        return self.bins

    @cached_property
    def features(self) -> tuple[str, ...]:
        used_indices = {
            int(i)
            for tree in self.trees[: self.count]
            for i in np.unique(tree.nodes["feature"][tree.is_split])
        }
        return tuple(self.bins.features[i] for i in sorted(used_indices))

    def predict(self, batch: Batch) -> np.ndarray:
        codes = self.bins.encode(batch)
        width = self.bins.width
        stage_cache = batch.remember(self.trees, lambda: {0: np.zeros(batch.size)})
        n_cached = max(count for count in stage_cache if count <= self.count)
        total = stage_cache[self.count] = stage_cache[n_cached].copy()
        for tree in self.trees[n_cached : self.count]:
            total += tree.predict(codes, width)
        if self.gives_log_odds:
            return 1 / (1 + np.exp(-np.clip(self.scale * total, -30, 30)))
        return (
            np.clip(self.scale * total, 0, 1)
            if self._averages_shares
            else self.scale * total
        )

    @cached_property
    def _averages_shares(self) -> bool:
        """Whether the leaves hold class probabilities, whose mean can fall outside [0, 1] only by rounding error."""
        return all(
            np.abs(tree.means - 0.5).max() < 0.5 + 1e-6
            for tree in self.trees[: self.count]
        )

    def importance(self) -> dict[str, float]:
        """Return the split gain per feature: the total for log-odds ensembles, otherwise the mean per tree."""
        trees = self.trees[: self.count]
        gains = sum(tree.gains(len(self.bins.features)) for tree in trees)
        divisor = 1 if self.gives_log_odds else sum(tree.roots for tree in trees)
        return dict(zip(self.bins.features, (gains / divisor).tolist()))
