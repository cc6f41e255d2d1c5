"""Level-wise, histogram-based training of any number of trees, one level per pass over the table.

Each task builds a histogram for every open node of every tree. Spark merges the histograms per chunk of a tree's
open nodes, splits are chosen in the merging task, and only the splits are collected. Trees from all folds and
candidates share the same pass, so tuning needs no more passes than a single fit. A level whose histograms exceed
a task's memory takes several passes. Histograms stay packed until the split search: each feature has only as many
bins as it has codes, so one finely binned feature does not inflate the cost of all the others.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Protocol

import numpy as np

from foldwise.functions.keyed_draws import KeyedRandom
from foldwise.learners.trees.model import (
    LEAF,
    EMPTY_LEVEL_SETS,
    NODE_DTYPE,
    SUM_FIELDS,
    Tree,
    pack_level_sets,
)
from foldwise.learners.trees.rules import (
    CandidateSplits,
    SideStats,
    SplitRule,
    is_at_least,
    stable_argmax,
    order_levels,
)
from foldwise.learning.base import Learner, group_by_key
from foldwise.learning.bins import MISSING_CODE, Bins
from foldwise.learning.data import BlockSource, TrainingData
from foldwise.learning.rows import Batch, RowSelection
from foldwise.operators.blocks import IN_FLIGHT_COPIES, Block, plan_passes

MAX_DEPTH = 30
# A fitted tree is shipped to every task, so larger trees are rejected; ``large_tree`` stores a tree as a table instead.
MAX_NODES = 2**21
# Target size of the open-node histograms that one task merges and searches at a time.
PORTION_BYTES = 16 * 2**20

_MOST_JOINT_CODES, _ROWS_PER_JOINT_CODE = 2_048, 4


class SampledRows(NamedTuple):
    """Sampled rows: bin codes, root node and statistics (weights, weighted targets and an optional third).

    For a 0/1 target, the weights plus ``classes`` carry the same information at half the counting cost. If ``rows``
    is set, ``codes`` covers the whole batch and ``rows`` holds each sampled row's column index, avoiding a copy.
    """

    codes: np.ndarray
    figures: Sequence[np.ndarray]
    root: np.ndarray | int = 0
    classes: np.ndarray | None = None
    rows: np.ndarray | None = None


class Sample(Protocol):
    """The training rows for a group of ``trees``. Builders with equal samples share one draw."""

    rows: RowSelection
    trees: int

    def draw(self, block: Block, batch: Batch, codes: np.ndarray) -> SampledRows: ...


def derive_rows_seed(seed: int, rows: RowSelection) -> int:
    """Derive a seed for a row selection that is independent of any other fits in the same run."""
    return zlib.crc32(f"{seed}:{rows.unviewed.sql()}".encode())


@dataclass(frozen=True)
class GrowthParams:
    """Parameters for growing a tree. ``min_leaf`` is the minimum weight on either side of a split.

    Features in ``unordered`` are categorical and split into two sets of codes; all others split at a threshold.
    """

    rule: SplitRule
    depth: int
    min_leaf: float
    features: tuple[int, ...]
    features_per_split: int
    bins: Bins
    unordered: tuple[int, ...] = ()
    fill_codes: tuple[int, ...] | None = None

    @classmethod
    def of(
        cls,
        learner: Learner,
        data: TrainingData,
        rows: RowSelection,
        rule: SplitRule,
        features_per_split: int | None = None,
    ) -> GrowthParams:
        """Build the parameters from a learner that has ``depth`` and ``min_leaf`` attributes."""
        features = tuple(
            data.features.index(feature) for feature in learner.features_in(data)
        )
        subset_size = (
            len(features) if features_per_split is None else features_per_split
        )
        if not 1 <= subset_size <= len(features):
            raise ValueError(
                f"Cannot draw {subset_size} of {len(features)} features per split."
            )
        if not 1 <= learner.depth <= MAX_DEPTH:
            raise ValueError(f"A tree's depth has to be between 1 and {MAX_DEPTH}.")
        bins = data.bins_for(rows)
        fill_codes = learner.fills and tuple(
            int(bins.code(*item)) for item in enumerate(learner.fills)
        )
        return cls(
            rule,
            learner.depth,
            learner.min_leaf,
            features,
            subset_size,
            bins,
            tuple(bins.levels),
            fill_codes,
        )

    def widths(self, features: np.ndarray) -> np.ndarray:
        """Return the number of bins per feature. Indices past the last feature wrap around and denote feature copies."""
        return self.bins.widths.take(features, mode="wrap")

    def offer(self, keys: np.ndarray) -> np.ndarray:
        """Return the candidate split features for each node key."""
        features = np.array(self.features)
        if self.features_per_split == len(features):
            return np.tile(features, (len(keys), 1))
        order = KeyedRandom.of(keys, "offer").words(len(features)).argsort(axis=1)
        return np.sort(features[order[:, : self.features_per_split]])


class Splits(NamedTuple):
    """Split results for a set of open nodes: the sums of every node, plus split details for those that are split."""

    own_sums: np.ndarray
    is_split: np.ndarray
    nodes: np.ndarray
    sets: np.ndarray
    child_sums: np.ndarray


@dataclass(frozen=True)
class TreeBuilder:
    """Partially grown trees, with their open (still splittable) nodes and each node's candidate features.

    A node's random choices are determined by its key, which is derived from the seed and the path to the node.
    """

    sample: Sample
    growth: GrowthParams
    tree: Tree
    open_nodes: np.ndarray
    keys: np.ndarray
    offered: np.ndarray

    @classmethod
    def plant(
        cls, sample: Sample, params: GrowthParams, seed: tuple[int, ...]
    ) -> TreeBuilder:
        roots = np.zeros(sample.trees, NODE_DTYPE)
        roots["left"] = LEAF
        keys = KeyedRandom.of(np.arange(sample.trees), *seed).states
        return cls(
            sample,
            params,
            Tree(roots, sample.trees),
            np.arange(sample.trees),
            keys,
            params.offer(keys),
        )

    @property
    def is_growing(self) -> bool:
        return len(self.open_nodes) > 0

    @property
    def histogram_bytes(self) -> int:
        return 8 * len(SUM_FIELDS) * int(self.growth.widths(self.offered).sum())

    def portions(self) -> list[TreeBuilder]:
        """Return copies of this builder that each cover a size-bounded chunk of the open nodes."""
        unpacked_bytes = (
            8 * len(SUM_FIELDS) * self.offered.size * self.growth.bins.width
        )
        n_chunks = min(math.ceil(unpacked_bytes / PORTION_BYTES), len(self.open_nodes))
        if n_chunks <= 1:
            return [self] * n_chunks
        chunks = zip(
            *(
                np.array_split(values, n_chunks)
                for values in (self.open_nodes, self.keys, self.offered)
            )
        )
        return [
            replace(self, open_nodes=nodes, keys=keys, offered=candidates)
            for nodes, keys, candidates in chunks
        ]

    def histogram(self, sampled: SampledRows, node_ids: np.ndarray) -> np.ndarray:
        """Build a packed histogram with one row of sums per statistic, given each sampled row's current node.

        Each histogram row is ordered by candidate feature position, then open node, then bin code.
        """
        codes, stats, _, classes, rows = sampled
        n_open = len(self.open_nodes)
        # Rows in other nodes go to one spare slot, unless there are so many that filtering them out is cheaper.
        node_slots = np.full(len(self.tree.nodes), n_open)
        node_slots[self.open_nodes] = np.arange(n_open)
        row_slots = node_slots.take(node_ids)
        if 8 * n_open < len(node_slots):
            open_rows = np.flatnonzero(row_slots < n_open)
            row_slots, stats = row_slots[open_rows], [
                values[open_rows] for values in stats
            ]
            classes = None if classes is None else classes[open_rows]
            rows = open_rows if rows is None else rows[open_rows]
        n_classes = 1 if classes is None else 2
        if classes is not None:
            row_slots += classes * np.int32(n_open + 1)
        if bundles := self._bundles(len(row_slots) // (n_classes * (n_open + 1))):
            sums = self._sums_by_bundle(
                bundles, codes, rows, row_slots, stats, n_classes
            )
        else:
            sums = self._sums_by_offer(codes, rows, row_slots, stats, n_classes)
        if classes is not None:
            sums[0] += sums[1]
        return sums

    def _sums_by_offer(
        self,
        codes: np.ndarray,
        rows: np.ndarray | None,
        row_slots: np.ndarray,
        stats: Sequence[np.ndarray],
        n_classes: int,
    ) -> np.ndarray:
        """Aggregate once per candidate position, binning each row by its node's feature at that position."""
        n_open = len(self.open_nodes)
        n_rows = codes.shape[1]
        slot_features = np.concatenate([self.offered, self.offered[-1:]] * n_classes).T
        widths = self.growth.widths(slot_features)
        ends = widths.cumsum(axis=1)
        is_shared = (self.offered == self.offered[0]).all(axis=0)
        row_indices = np.arange(n_rows) if rows is None else rows
        segments = []
        for i, features in enumerate(slot_features):
            bins = (ends[i] - widths[i]).take(row_slots, mode="wrap")
            if is_shared[i]:
                bins += (
                    codes[features[0]]
                    if rows is None
                    else codes[features[0]].take(rows, mode="wrap")
                )
            else:
                bins += codes.take(
                    (features * n_rows).take(row_slots, mode="wrap") + row_indices,
                    mode="wrap",
                )
            histograms = (
                np.bincount(bins, values, ends[i, -1]).reshape(n_classes, -1)
                for values in stats
            )
            segments.append([hist[:, : ends[i, n_open - 1]] for hist in histograms])
        sums = np.empty((len(stats) * n_classes, ends[:, n_open - 1].sum()))
        for stat_sums, stat_segments in zip(
            sums.reshape(len(stats), n_classes, -1), zip(*segments)
        ):
            np.concatenate(stat_segments, axis=1, out=stat_sums)
        return sums

    def _bundles(self, rows_per_slot: int) -> list[list[int]]:
        """Group the candidate features into bundles of low joint cardinality, or return [] if that saves no work."""
        max_codes = min(rows_per_slot // _ROWS_PER_JOINT_CODE, _MOST_JOINT_CODES)
        if max_codes < self.growth.bins.width:
            return []
        features = np.flatnonzero(np.bincount(self.offered.ravel()))
        bundles, sizes = [], []
        for width, feature in sorted(
            zip(self.growth.widths(features).tolist(), features.tolist()), reverse=True
        ):
            bundle_idx = next(
                (i for i, size in enumerate(sizes) if size * width <= max_codes),
                len(sizes),
            )
            if bundle_idx == len(sizes):
                bundles, sizes = [*bundles, []], [*sizes, 1]
            bundles[bundle_idx].insert(0, feature)
            sizes[bundle_idx] *= width
        # A per-row feature lookup adds about a third to the cost of counting.
        unbundled_cost = self.offered.shape[1] * (
            1 if len(features) == self.offered.shape[1] else 1.3
        )
        return bundles if len(bundles) < unbundled_cost else []

    def _sums_by_bundle(
        self,
        bundles: Sequence[Sequence[int]],
        codes: np.ndarray,
        rows: np.ndarray | None,
        row_slots: np.ndarray,
        stats: Sequence[np.ndarray],
        n_classes: int,
    ) -> np.ndarray:
        """Build one joint histogram per bundle and marginalize it to get each feature's sums."""
        n_open = len(self.open_nodes)
        widths = self.growth.widths(np.arange(len(codes)))
        starts = widths.cumsum() - widths
        n_slots = n_classes * (n_open + 1)
        sizes = [math.prod(widths[bundle].tolist()) for bundle in bundles]
        bin_offsets = row_slots * max(sizes)
        marginals = np.empty((len(stats), n_slots, widths.sum()))
        for bundle, size in zip(bundles, sizes):
            joint_codes = codes[bundle[0]].astype(np.uint16)
            for feature in bundle[1:]:
                joint_codes *= int(widths[feature])
                joint_codes += codes[feature]
            bins = bin_offsets + (
                joint_codes if rows is None else joint_codes.take(rows, mode="wrap")
            )
            histograms = (
                np.bincount(bins, values, n_slots * max(sizes)).reshape(n_slots, -1)
                for values in stats
            )
            joint_hist = np.array([hist[:, :size] for hist in histograms])
            for feature in bundle:
                joint_hist = joint_hist.reshape(
                    len(stats), n_slots, widths[feature], -1
                )
                marginals[..., starts[feature] : starts[feature] + widths[feature]] = (
                    joint_hist.sum(axis=3)
                )
                joint_hist = joint_hist.sum(axis=2)
        lengths = widths[self.offered.T].ravel()
        segment_starts = (
            starts[self.offered.T] + np.arange(n_open) * widths.sum()
        ).ravel()
        gather_indices = np.repeat(
            segment_starts - (lengths.cumsum() - lengths), lengths
        ) + np.arange(lengths.sum())
        return marginals.reshape(len(stats) * n_classes, -1).take(
            gather_indices, axis=1
        )

    def unpacked(self, packed: np.ndarray) -> np.ndarray:
        """Expand a packed histogram into a dense array indexed by statistic, open node, candidate feature and bin code."""
        width = self.growth.bins.width
        is_valid_bin = np.arange(width) < self.growth.widths(self.offered.T)[..., None]
        histogram = np.zeros((len(packed), *self.offered.shape, width))
        for stat_hist, packed_row in zip(histogram, packed):
            stat_hist.swapaxes(0, 1)[is_valid_bin] = packed_row
        return histogram

    def splits(self, packed: np.ndarray) -> Splits:
        """Choose the split for every open node from the histogram merged across all blocks."""
        params, candidates, histogram = self.growth, self.offered, self.unpacked(packed)
        width = params.bins.width
        rng = KeyedRandom.of(self.keys, "split")
        fill_codes = (
            np.take(params.fill_codes, candidates)
            if params.fill_codes
            else np.zeros_like(candidates)
        )
        _impute_missing_bins(histogram, fill_codes)
        unordered = (
            np.isin(candidates, params.unordered)
            if params.unordered
            else np.zeros(candidates.shape, bool)
        )
        # Once its levels are sorted, a categorical feature's best binary partition is an ordinary threshold split.
        order = np.broadcast_to(np.arange(width), histogram.shape[1:])
        if unordered.any():
            order = np.where(
                unordered[..., None],
                order_levels(params.rule, SideStats(*histogram[:2]), self.keys),
                order,
            )
            histogram = np.take_along_axis(histogram, order[None], axis=-1)

        left = _left_sums(histogram)
        total = histogram[:, :, :1].sum(axis=-1, keepdims=True)
        right = total - left
        is_valid = is_at_least(
            np.minimum(left[0], right[0]), np.maximum(params.min_leaf, 1e-9 * total[0])
        )
        side_stats = (SideStats(*sums[:2]) for sums in (histogram, left, right, total))
        with np.errstate(divide="ignore", invalid="ignore"):
            choice = params.rule.choose(
                CandidateSplits(*side_stats, is_valid, unordered), rng
            )

        is_split = choice.merit.max(axis=1) > -np.inf
        best = np.flatnonzero(is_split), stable_argmax(choice.merit[is_split])
        split_idx = choice.cut[best]
        cut, left, right = (
            split_idx % width,
            left[:, *best, split_idx],
            right[:, *best, split_idx],
        )
        is_left_larger = is_at_least(left[0], right[0])
        fills = fill_codes[best]
        is_categorical = unordered[best]
        fill_left = fills <= cut
        level_sets = EMPTY_LEVEL_SETS
        if is_categorical.any():
            # Levels not seen at a node go to its larger child.
            sorted_goes_left = np.where(
                histogram[0][best] > 0,
                np.arange(width) <= cut[:, None],
                is_left_larger[:, None],
            )
            goes_left = np.take_along_axis(
                sorted_goes_left, order[best].argsort(axis=1), axis=1
            )
            fill_left = np.where(
                is_categorical, goes_left[np.arange(len(cut)), fills], fill_left
            )
            level_sets = pack_level_sets(goes_left[is_categorical])

        nodes = np.zeros(len(cut), NODE_DTYPE)
        nodes["feature"], nodes["cut"], nodes["set_no"], nodes["gain"] = (
            candidates[best],
            cut,
            is_categorical,
            choice.gain[best],
        )
        # If a node saw no missing values in training, they follow the feature's fill value, or else go to the larger child.
        default_left = np.where(fills != MISSING_CODE, fill_left, is_left_larger)
        nodes["missing_left"] = np.where(
            histogram[0, *best, MISSING_CODE] > 0, split_idx < width, default_left
        )
        return Splits(
            total[..., 0, 0].T,
            is_split,
            nodes,
            level_sets,
            np.hstack([left.T, right.T]).reshape(-1, len(total)),
        )

    def next_level(self, chunk_splits: Sequence[Splits]) -> TreeBuilder:
        """Apply the splits from all chunks and return the builder for the next level."""
        splits = (
            chunk_splits[0]
            if len(chunk_splits) == 1
            else Splits(*map(np.concatenate, zip(*chunk_splits)))
        )
        nodes = self.tree.nodes.copy()
        split_nodes = splits.nodes
        params = self.growth
        if len(nodes) + 2 * len(split_nodes) > MAX_NODES:
            raise ValueError(
                f"A tree has grown beyond {MAX_NODES} nodes; raise min_leaf or lower the depth."
            )
        split_nodes["depth"] = nodes["depth"][-1]
        split_nodes["left"] = len(nodes) + 2 * np.arange(len(split_nodes))
        split_nodes["set_no"] *= len(self.tree.sets) + split_nodes["set_no"].cumsum()
        nodes[self.open_nodes[splits.is_split]] = split_nodes
        children = np.zeros(2 * len(split_nodes), NODE_DTYPE)
        children["left"] = LEAF
        children["depth"] = nodes["depth"][-1] + 1
        for name, node_sums, child_sums in zip(
            SUM_FIELDS, splits.own_sums.T, splits.child_sums.T
        ):
            nodes[name][self.open_nodes] = node_sums
            children[name] = child_sums

        can_split = (children["depth"] < params.depth) & is_at_least(
            children["weight"], 2 * params.min_leaf
        )
        keys = KeyedRandom(self.keys[splits.is_split]).words(2).ravel()[can_split]
        level_sets = np.concatenate([self.tree.sets, splits.sets])
        tree = Tree(
            np.concatenate([nodes, children], dtype=NODE_DTYPE),
            self.tree.roots,
            sets=level_sets,
        )
        return TreeBuilder(
            self.sample,
            params,
            tree,
            len(nodes) + np.flatnonzero(can_split),
            keys,
            params.offer(keys),
        )


def _impute_missing_bins(histogram: np.ndarray, fill_codes: np.ndarray) -> None:
    """Move the missing-value sums into the fill value's bin, in place, for each feature that has a fill value."""
    node, column = np.nonzero(fill_codes)
    histogram[:, node, column, fill_codes[node, column]] += histogram[
        :, node, column, MISSING_CODE
    ]
    histogram[:, node, column, MISSING_CODE] = 0


def _left_sums(histogram: np.ndarray) -> np.ndarray:
    """Return the left-child sums per threshold with missing values sent left and, if there are any, again with them sent right."""
    left = histogram.cumsum(axis=-1)
    missing = histogram[..., MISSING_CODE, None]
    return np.concatenate([left, left - missing], axis=-1) if missing[0].any() else left


def grow_one_level(
    source: BlockSource, builders: Sequence[TreeBuilder]
) -> list[TreeBuilder]:
    """Split the open nodes of all builders in one pass, or in several if their histograms are large."""
    read = source.read
    slim_builders = {
        i: replace(builder, tree=builder.tree.outline())
        for i, builder in enumerate(builders)
        if builder.is_growing
    }
    chunks = [
        (builder_idx, chunk)
        for builder_idx, builder in slim_builders.items()
        for chunk in builder.portions()
    ]
    splits_by_builder: dict[int, list[Splits]] = {}
    for chunk_range in plan_passes([chunk.histogram_bytes for _, chunk in chunks]):
        active = {i: chunks[i][1] for i in chunk_range}

        def compute_histograms(
            block: Block, active=active
        ) -> Iterator[tuple[int, np.ndarray]]:
            for rows, selection_chunks in group_by_key(
                active, lambda i: active[i].sample.rows
            ).items():
                batch = read(block, rows)
                for sample, sample_chunks in group_by_key(
                    selection_chunks, lambda i: active[i].sample
                ).items():
                    bins = active[sample_chunks[0]].growth.bins
                    sampled = sample.draw(block, batch, bins.encode(batch))
                    for tree, tree_chunks in group_by_key(
                        sample_chunks, lambda i: active[i].tree
                    ).items():
                        node_ids = tree.router(sampled.codes, bins.width, sampled.rows)(
                            sampled.root
                        )
                        yield from (
                            (i, active[i].histogram(sampled, node_ids))
                            for i in tree_chunks
                        )

        def choose_splits(
            chunk_idx: int, histogram: np.ndarray, active=active
        ) -> Splits:
            return active[chunk_idx].splits(histogram)

        splits_by_chunk = source.table.add_up(
            compute_histograms,
            sum(chunk.histogram_bytes for chunk in active.values()),
            choose_splits,
        )
        if not splits_by_chunk:
            raise ValueError("There are no rows to fit a tree on.")
        for i in chunk_range:
            splits_by_builder.setdefault(chunks[i][0], []).append(splits_by_chunk[i])
    return [
        builder.next_level(splits_by_builder[i]) if builder.is_growing else builder
        for i, builder in enumerate(builders)
    ]


def grow_trees(source: BlockSource, builders: Sequence[TreeBuilder]) -> list[Tree]:
    """Grow all trees to completion. Large trees are processed in groups to limit how many are shipped or copied at once."""
    builders = list(builders)
    while any(builder.is_growing for builder in builders):
        for group in plan_passes(
            [
                IN_FLIGHT_COPIES * builder.tree.nodes.nbytes * builder.is_growing
                for builder in builders
            ]
        ):
            builders[group.start : group.stop] = grow_one_level(
                source, builders[group.start : group.stop]
            )
    return [builder.tree for builder in builders]
