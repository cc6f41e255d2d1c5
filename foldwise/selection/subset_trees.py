"""Compute the held-out accuracy of Gini decision trees for thousands of feature subsets at once.

A node's histogram gives the best split for every feature, regardless of the subset. Trees for different
subsets therefore share nodes until their splits diverge, so one pass per level covers all subsets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from foldwise.learning.base import group_by_key
from foldwise.learning.data import TrainingData
from foldwise.learning.rows import Batch, Folds, Resample
from foldwise.operators.blocks import Block, plan_passes

Subset = frozenset[int]
# The splits from the root to a node, each as (feature, threshold, whether the node is above the threshold).
Path = tuple[tuple[int, int, bool], ...]


class Fitness(NamedTuple):
    """Mean accuracy over the inner folds at the best depth, and accuracy at that depth on the outer fold."""

    inner: float
    outer: float


class SubsetEvaluator:
    """Evaluates and caches the fitness of feature subsets using nested cross-validation."""

    def __init__(
        self, data: TrainingData, inner: Folds, depth: int, min_leaf: float = 7
    ):
        self.data = data
        self.inner = inner
        self.depth = depth
        self.min_leaf = min_leaf
        self.known: dict[tuple[Resample, Subset], Fitness] = {}

    def names(self, subset: Subset) -> list[str]:
        return sorted(self.data.features[index] for index in subset)

    def measure(self, requested: Mapping[Resample, Iterable[Subset]]) -> None:
        """Evaluate all uncached subsets in one batch and store the results in ``known``."""
        pending = {
            outer: [s for s in dict.fromkeys(subsets) if (outer, s) not in self.known]
            for outer, subsets in requested.items()
        }
        pending = {outer: subsets for outer, subsets in pending.items() if subsets}
        requests = []
        for outer, subsets in pending.items():
            mask = np.array(
                [
                    [i in subset for i in range(len(self.data.features))]
                    for subset in subsets
                ]
            )
            requests += [
                (resample, mask)
                for resample in (outer, *self.inner.resamples(outer.training))
            ]
        accuracies = iter(
            compute_subset_accuracies(self.data, requests, self.depth, self.min_leaf)
        )
        for outer, subsets in pending.items():
            outer_accuracies = next(accuracies)
            inner_accuracies = np.mean(
                [next(accuracies) for _ in self.inner.resamples()], axis=0
            )
            for subset, inner_scores, outer_scores in zip(
                subsets, inner_accuracies, outer_accuracies
            ):
                best_idx = inner_scores.argmax()
                self.known[outer, subset] = Fitness(
                    float(inner_scores[best_idx]), float(outer_scores[best_idx])
                )


@dataclass(frozen=True)
class _Node:
    question: int
    path: Path
    features: np.ndarray


class _SplitCandidates(NamedTuple):
    """Each feature's best threshold at a node, its Gini gain and the net change in correct held-out predictions."""

    cuts: np.ndarray
    gains: np.ndarray
    newly_right: np.ndarray
    right: float
    held_out: float


def compute_subset_accuracies(
    data: TrainingData,
    requests: Sequence[tuple[Resample, np.ndarray]],
    depth: int,
    min_leaf: float,
) -> list[np.ndarray]:
    """Return a subset-by-depth accuracy matrix for each (resample, subset-by-feature mask) request."""
    resamples = [resample for resample, _ in requests]
    correct_deltas = [np.zeros((len(mask), depth)) for _, mask in requests]
    held_out_weights = [0.0] * len(requests)
    frontier = [
        (_Node(i, (), np.flatnonzero(m.any(axis=0))), np.arange(len(m)))
        for i, (_, m) in enumerate(requests)
    ]
    for level in range(depth):
        node_splits = _find_node_splits(
            data, resamples, [node for node, _ in frontier], min_leaf
        )
        nodes, frontier = frontier, []
        for (node, subsets), splits in zip(nodes, node_splits):
            mask = requests[node.question][1]
            if not node.path:
                correct_deltas[node.question][:, 0] = splits.right
                held_out_weights[node.question] = splits.held_out
            gains = np.where(mask[np.ix_(subsets, node.features)], splits.gains, 0)
            best_splits = np.where(gains.max(axis=1) > 0, gains.argmax(axis=1), -1)
            for split_idx in np.unique(best_splits[best_splits >= 0]):
                child_subsets = subsets[best_splits == split_idx]
                correct_deltas[node.question][
                    child_subsets, level
                ] += splits.newly_right[split_idx]
                child_features = np.flatnonzero(mask[child_subsets].any(axis=0))
                for is_above in (False, True):
                    path = (
                        *node.path,
                        (
                            int(node.features[split_idx]),
                            int(splits.cuts[split_idx]),
                            is_above,
                        ),
                    )
                    frontier.append(
                        (_Node(node.question, path, child_features), child_subsets)
                    )
    return [
        deltas.cumsum(axis=1) / (weight or np.nan)
        for deltas, weight in zip(correct_deltas, held_out_weights)
    ]


def _find_node_splits(
    data: TrainingData,
    resamples: Sequence[Resample],
    nodes: Sequence[_Node],
    min_leaf: float,
) -> list[_SplitCandidates]:
    if not nodes:
        return []
    source = data.cells(
        rows
        for resample in resamples
        for rows in (resample.training, resample.held_out)
    )
    read, bins, splits_by_node = source.read, data.bins, {}
    histogram_bytes = [32 * len(node.features) * bins.width for node in nodes]
    for node_ids in plan_passes(histogram_bytes):

        def aggregate_block(
            block: Block, node_ids=node_ids
        ) -> Iterator[tuple[int, np.ndarray]]:
            for request_idx, keys in group_by_key(
                node_ids, lambda key: nodes[key].question
            ).items():
                batches = read(block, resamples[request_idx].training), read(
                    block, resamples[request_idx].held_out
                )
                bin_indices = np.hstack([bins.encode(batch) for batch in batches])
                yield from zip(
                    keys,
                    _build_histograms(
                        batches, bin_indices, bins.width, [nodes[key] for key in keys]
                    ),
                )

        splits_by_node |= source.table.add_up(
            aggregate_block,
            sum(histogram_bytes[key] for key in node_ids),
            lambda _, h: _find_best_splits(h, min_leaf),
        )
    return [splits_by_node[key] for key in range(len(nodes))]


def _build_histograms(
    batches: Sequence[Batch],
    bin_indices: np.ndarray,
    n_bins: int,
    nodes: Sequence[_Node],
) -> Iterator[np.ndarray]:
    """Yield a weighted histogram for each node, indexed by feature, training/held-out set, class and bin."""
    offsets = (
        np.concatenate([2 * i + (batch.label == 1) for i, batch in enumerate(batches)])
        * n_bins
    )
    weights = np.concatenate([batch.count * batch.weight for batch in batches])
    flat_indices = offsets + bin_indices

    # Nodes with a common ancestor are processed consecutively, so a small cache is enough.
    @lru_cache(maxsize=32)
    def get_row_indices(path: Path) -> np.ndarray:
        if not path:
            return np.arange(len(weights))
        rows = get_row_indices(path[:-1])
        feature, threshold, is_above = path[-1]
        return rows[(bin_indices[feature].take(rows) > threshold) == is_above]

    for node in nodes:
        rows = get_row_indices(node.path)
        node_weights = weights.take(rows)
        sums = [
            np.bincount(flat_indices[feature].take(rows), node_weights, 4 * n_bins)
            for feature in node.features
        ]
        yield np.reshape(sums, (-1, 2, 2, n_bins))
    get_row_indices.cache_clear()


def _find_best_splits(histogram: np.ndarray, min_leaf: float) -> _SplitCandidates:
    left = np.moveaxis(histogram.cumsum(axis=-1), 0, 2)
    parent = left[..., :1, -1:]
    right = parent - left

    def compute_purity(sums: np.ndarray) -> np.ndarray:
        return np.square(sums[0, 1]) / np.maximum(sums[0].sum(axis=0), 1e-12)

    def count_correct(sums: np.ndarray) -> np.ndarray:
        return np.where(sums[0, 1] >= sums[0, 0], sums[1, 1], sums[1, 0])

    meets_min_leaf = np.minimum(left[0].sum(axis=0), right[0].sum(axis=0)) >= min_leaf
    gains = compute_purity(left) + compute_purity(right) - compute_purity(parent)
    gains = np.where(meets_min_leaf & (gains > 1e-12 * parent[0].sum()), gains, 0)
    best_idx = np.arange(len(gains)), gains.argmax(axis=1)
    correct_deltas = (
        count_correct(left) + count_correct(right) - count_correct(parent)
    )[best_idx]
    return _SplitCandidates(
        best_idx[1],
        gains[best_idx],
        correct_deltas,
        count_correct(parent).item(),
        parent[1].sum(),
    )
