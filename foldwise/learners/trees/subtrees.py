"""Finishing a branch of an exact Gini tree inside one task, once its rows are few enough."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A tree's table has a row per node, and one per ``value`` that a split on a category has seen.
NODE_TABLE_SCHEMA = "node_no bigint, feature_no int, cut double, n bigint, n_positive bigint, n_left bigint, value string"
_NODE_TABLE_TYPES = (
    pa.int64(),
    pa.int32(),
    pa.float64(),
    pa.int64(),
    pa.int64(),
    pa.int64(),
    pa.string(),
)
_NODE_TABLE_COLUMNS = [field.split()[0] for field in NODE_TABLE_SCHEMA.split(", ")]


@dataclass(frozen=True)
class TreeLimits:
    """A node is split if it lies less than ``depth`` below the root and has ``min_split`` rows of two classes."""

    depth: int = 30
    min_split: int = 20
    min_leaf: int = 7

    def __post_init__(self) -> None:
        if not 0 <= self.depth <= 30 or self.min_leaf < 1:
            raise ValueError(
                "A tree's depth has to be between 0 and 30, and a leaf needs a row."
            )

    def may_split(self, node_no, n, n_positive):
        """For arrays and for Columns."""
        return (
            (node_no < 2**self.depth)
            & (n >= self.min_split)
            & (n_positive > 0)
            & (n_positive < n)
        )


class _BestSplits(NamedTuple):
    """One feature's best split in every node, and the figure of every cell that is compared with the cut."""

    gain: np.ndarray
    cut: np.ndarray
    n_left: np.ndarray
    of_cells: np.ndarray


def grow_subtrees(
    cells: pa.Table, features: Sequence[str], limits: TreeLimits
) -> pa.Table:
    """All nodes from those in ``node_no`` down, for ``cells`` of ``n`` equal rows. A text feature is a category."""
    return pa.Table.from_batches(_levels(cells, features, limits))


def _levels(
    cells: pa.Table, features: Sequence[str], limits: TreeLimits
) -> Iterator[pa.RecordBatch]:
    node_no, n, positives = (
        cells[name].to_numpy() for name in ("node_no", "n", "n_positive")
    )
    values = [pc.unique(cells[feature]).sort() for feature in features]
    codes = np.array(
        [pc.index_in(cells[feature], own) for feature, own in zip(features, values)],
        np.int64,
    )
    while len(n):
        nodes, node = np.unique(node_no, return_inverse=True)
        totals = _sum_by_group(node, n, positives)
        by_feature = [
            _find_best_splits(node, totals, *feature, n, positives, limits)
            for feature in zip(codes, values)
        ]
        gains, cuts, sizes, figures = map(np.array, zip(*by_feature))
        best = gains.argmax(axis=0), np.arange(len(nodes))
        is_leaf = ~((gains[best] > 0) & limits.may_split(nodes, *totals))
        feature_no, cut, n_left = (
            pa.array(own, mask=is_leaf) for own in (best[0], cuts[best], sizes[best])
        )
        yield _to_node_batch(nodes, feature_no, cut, *totals, n_left, None)

        chosen = np.where(is_leaf, -1, best[0])[node]
        for no, own in enumerate(values):
            if not pa.types.is_floating(own.type) and len(
                inside := np.flatnonzero(chosen == no)
            ):
                pairs = node[inside] * len(own) + codes[no, inside]
                _, first, level = np.unique(
                    pairs, return_index=True, return_inverse=True
                )
                seen = inside[first]
                counts = _sum_by_group(level, n[inside], positives[inside])
                yield _to_node_batch(
                    node_no[seen],
                    chosen[seen],
                    cuts[no, node[seen]],
                    *counts,
                    None,
                    own.take(codes[no, seen]),
                )

        moving = np.flatnonzero(chosen >= 0)
        node_no = 2 * node_no[moving] + (
            figures[chosen[moving], moving] > cuts[best][node[moving]]
        )
        n, positives, codes = n[moving], positives[moving], codes[:, moving]


def _find_best_splits(
    node: np.ndarray,
    totals: np.ndarray,
    codes: np.ndarray,
    values: pa.Array,
    n: np.ndarray,
    positives: np.ndarray,
    limits: TreeLimits,
) -> _BestSplits:
    pairs, pair = np.unique(node * len(values) + codes, return_inverse=True)
    owner = pairs // len(values)
    sums = _sum_by_group(pair, n, positives)
    figure = (
        values.to_numpy()[pairs % len(values)]
        if pa.types.is_floating(values.type)
        else sums[1] / sums[0]
    )
    order = np.lexsort((figure, owner))
    left = sums[:, order].cumsum(axis=1) - (totals.cumsum(axis=1) - totals)[:, owner]
    rising, whole = figure[order], totals[:, owner]
    is_allowed = (np.minimum(left[0], whole[0] - left[0]) >= limits.min_leaf) & (
        rising != np.roll(rising, -1)
    )
    # The lean is an exact whole number, so equally good splits have the very same gain.
    exact = np.int64 if totals[0].max() < 2**31 else object
    lean = (left[1].astype(exact) * whole[0] - whole[1].astype(exact) * left[0]).astype(
        float
    )
    gain = np.where(
        is_allowed,
        lean * lean / np.maximum(left[0] * (whole[0] - left[0]).astype(float), 1),
        0,
    )
    starts = np.searchsorted(owner, np.arange(totals.shape[1]))
    tops = np.flatnonzero(gain == np.maximum.reduceat(gain, starts)[owner])
    first = tops[np.searchsorted(tops, starts)]
    return _BestSplits(gain[first], rising[first], left[0, first], figure[pair])


def _sum_by_group(group: np.ndarray, *counts: np.ndarray) -> np.ndarray:
    return np.array([np.bincount(group, own) for own in counts], np.int64)


def _to_node_batch(*columns: np.ndarray | pa.Array | None) -> pa.RecordBatch:
    arrays = (
        pa.nulls(len(columns[0])) if column is None else pa.array(column)
        for column in columns
    )
    return pa.record_batch(
        [array.cast(kind) for array, kind in zip(arrays, _NODE_TABLE_TYPES)],
        _NODE_TABLE_COLUMNS,
    )
