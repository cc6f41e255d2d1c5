"""Decision tree and forest learners. Any combination is trained together, with one pass per level of the deepest tree."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from statistics import NormalDist
from typing import ClassVar

import numpy as np

from foldwise.learners.trees.growth import (
    MAX_DEPTH,
    SampledRows,
    GrowthParams,
    TreeBuilder,
    grow_trees,
    derive_rows_seed,
)
from foldwise.learners.trees.model import Tree, TreeEnsemble
from foldwise.learners.trees.rules import (
    AssociationRule,
    GainRatioRule,
    RandomCutRule,
    SplitRule,
    VarianceRule,
)
from foldwise.learners.trees.sampling import bootstrap_counts
from foldwise.learning.base import FitRequest, Learner, Model, evenly_spaced_ints
from foldwise.learning.data import TrainingData
from foldwise.learning.rows import Batch, RowSelection
from foldwise.operators.blocks import Block

# Up to this depth, a forest's trees are grown in groups. Deeper trees have large enough histograms on their own.
_GROUPED_DEPTH, _TREES_PER_GROUP = 10, 8
_SUBSET_SIZES_PER_DEPTH = 5


@dataclass(frozen=True)
class LabelSample:
    """Training sample for a group of trees: all selected rows or, given a seed, one bootstrap sample per tree.

    Trees are indexed from ``first_tree`` within their forest, and a tree's index determines its sample.
    """

    rows: RowSelection
    trees: int = 1
    bootstrap_seed: tuple[int, ...] | None = None
    first_tree: int = 0

    def draw(self, block: Block, batch: Batch, codes: np.ndarray) -> SampledRows:
        if self.bootstrap_seed is None:
            counts = np.tile(batch.count, (self.trees, 1))
        else:
            rng = batch.draws(*self.bootstrap_seed, "bootstrap")
            counts = bootstrap_counts(rng, batch.count, self.trees, self.first_tree)
        flat_indices = np.flatnonzero(counts > 0)
        root = np.repeat(
            np.arange(self.trees),
            np.diff(flat_indices.searchsorted(np.arange(self.trees + 1) * batch.size)),
        )
        row_indices = flat_indices - root * batch.size
        weight = counts.take(flat_indices) * batch.weight.take(row_indices)
        classes = batch.label == 1
        if (classes == batch.label).all():
            return SampledRows(
                codes, [weight], root, classes.take(row_indices), row_indices
            )
        return SampledRows(
            codes,
            [weight, weight * batch.label.take(row_indices)],
            root,
            rows=row_indices,
        )


TreeSpec = tuple[LabelSample, GrowthParams, tuple[int, ...]]


@dataclass(frozen=True, kw_only=True)
class AveragedTrees(Learner):
    """Base learner that averages independently grown trees. Defaults to a single Gini tree."""

    depth: int = 4
    min_leaf: float = 7

    reads_cells: ClassVar[bool] = True

    def rule(self) -> SplitRule:
        return VarianceRule()

    def seedlings(self, data: TrainingData, rows: RowSelection) -> list[TreeSpec]:
        return [(LabelSample(rows), GrowthParams.of(self, data, rows, self.rule()), ())]

    def prune(self, tree: Tree) -> Tree:
        return tree

    @staticmethod
    def fit_many(data: TrainingData, fits: Sequence[FitRequest]) -> list[Model]:
        """Fit all requests. Trees that differ only in depth or pruning are grown once, to the largest depth."""
        specs_by_fit = [learner.seedlings(data, rows) for learner, rows in fits]
        keys_by_fit = [
            [(sample, replace(params, depth=0), seed) for sample, params, seed in specs]
            for specs in specs_by_fit
        ]
        max_depths: dict[TreeSpec, int] = {}
        for (learner, _), keys in zip(fits, keys_by_fit):
            max_depths |= {
                key: max(max_depths.get(key, 0), learner.depth) for key in keys
            }
        builders = [
            TreeBuilder.plant(s, replace(params, depth=depth), seed)
            for (s, params, seed), depth in max_depths.items()
        ]
        full_trees = grow_trees(data.cells(rows for _, rows in fits), builders)
        trees_by_key = {
            key: tree.predicting(tree.means)
            for key, tree in zip(max_depths, full_trees)
        }
        models = []
        for (learner, rows), keys in zip(fits, keys_by_fit):
            trees = [
                learner.prune(trees_by_key[key].cut_to(learner.depth)) for key in keys
            ]
            tree_weight = 1 / sum(tree.roots for tree in trees)
            estimators = [
                tree.predicting(tree.means) if tree.values is None else tree
                for tree in trees
            ]
            models.append(
                TreeEnsemble(data.bins_for(rows), estimators, len(trees), tree_weight)
            )
        return models


def misclassified(tree: Tree) -> np.ndarray:
    """Return the weight that each node misclassifies when it predicts its majority class."""
    return np.maximum(
        np.minimum(tree.nodes["total"], tree.nodes["weight"] - tree.nodes["total"]), 0
    )


def prune_pessimistically(tree: Tree, confidence: float) -> Tree:
    """Prune using an upper confidence bound on each leaf's errors (Quinlan 1993)."""
    z = -NormalDist().inv_cdf(confidence)
    n = np.maximum(tree.nodes["weight"], 1e-12)
    errors = misclassified(tree)
    return tree.pruned(
        (errors + z * z / 2 + z * np.sqrt(errors * (1 - errors / n) + z * z / 4))
        / (1 + z * z / n)
    )


@dataclass(frozen=True, kw_only=True)
class DepthLimitedTree(AveragedTrees):
    """A single Gini tree tuned by depth. A grid with more candidates than depths also tries larger leaf sizes."""

    def grid(self, size: int, n_features: int) -> list[Learner]:
        depths = evenly_spaced_ints(1, min(2 * size, MAX_DEPTH), size)
        # Leaf size matters most for the deepest trees, so they are the first to get a second ``min_leaf`` value.
        settings = [
            (depths[~(i % len(depths))], -(i // len(depths)))
            for i in range(max(size, 1))
        ]
        return [
            replace(self, depth=depth, min_leaf=self.min_leaf * 2**-step)
            for depth, step in sorted(settings)
        ]


@dataclass(frozen=True, kw_only=True)
class PrunedTree(AveragedTrees):
    """A single Gini tree with cost-complexity pruning: each leaf must cut the error by ``complexity`` times the root error."""

    depth: int = 10
    complexity: float = 0.001

    def prune(self, tree: Tree) -> Tree:
        errors = misclassified(tree)
        return tree.pruned(errors + self.complexity * errors[0])

    def grid(self, size: int, n_features: int) -> list[Learner]:
        complexities = np.geomspace(1e-5, 0.03, size)[::-1]
        return [
            replace(self, complexity=float(f"{complexity:.3g}"))
            for complexity in complexities
        ]


@dataclass(frozen=True, kw_only=True)
class ConditionalTree(AveragedTrees):
    """A conditional inference tree, which stops splitting when no feature is significantly associated with the class."""

    depth: int = 6
    significance: float = 0.05

    def rule(self) -> SplitRule:
        return AssociationRule(self.significance)

    def grid(self, size: int, n_features: int) -> list[Learner]:
        return [
            replace(self, significance=round(level, 4))
            for level in np.geomspace(0.01, 0.5, size).tolist()
        ]


@dataclass(frozen=True, kw_only=True)
class RandomForest(AveragedTrees):
    """Trees grown on bootstrap samples, with a random feature subset (sqrt(n_features) by default) at every split.

    Also supports numeric labels. Forests with the same rows and ``seed`` share their random draws, which makes
    tuning candidates comparable.
    """

    trees: int = 16
    depth: int = 7
    min_leaf: float = 1
    features_per_split: int | None = None
    seed: int = field(default=0, repr=False)

    bootstraps: ClassVar[bool] = True

    def limited_to(self, n_features: int) -> Learner:
        return replace(
            self,
            features_per_split=self.features_per_split
            and min(self.features_per_split, n_features),
        )

    def drawn_features(self, n_features: int) -> int:
        return (
            math.isqrt(n_features)
            if self.features_per_split is None
            else self.features_per_split
        )

    def growth(self, data: TrainingData, rows: RowSelection) -> GrowthParams:
        return GrowthParams.of(
            self,
            data,
            rows,
            self.rule(),
            self.drawn_features(len(self.features_in(data))),
        )

    def seedlings(self, data: TrainingData, rows: RowSelection) -> list[TreeSpec]:
        params = self.growth(data, rows)
        group_size = _TREES_PER_GROUP if self.depth <= _GROUPED_DEPTH else 1
        seed = derive_rows_seed(data.seed + self.seed, rows)
        specs = []
        for start in range(0, self.trees, group_size):
            sample = LabelSample(
                rows,
                min(group_size, self.trees - start),
                (seed,) if self.bootstraps else None,
                start,
            )
            specs.append((sample, params, (seed, start)))
        return specs

    def grid(self, size: int, n_features: int) -> list[Learner]:
        """Vary the feature subset size from two to all features. Every five extra candidates add a depth two levels deeper."""
        depths = range(self.depth, MAX_DEPTH + 1, 2)[
            : math.ceil(size / _SUBSET_SIZES_PER_DEPTH)
        ]
        subset_sizes = evenly_spaced_ints(2, n_features, size // len(depths))
        return [
            replace(self, depth=depth, features_per_split=subset_size)
            for depth in depths
            for subset_size in subset_sizes
        ]


@dataclass(frozen=True, kw_only=True)
class BaggedTrees(RandomForest):
    """Trees grown on bootstrap samples, considering all features at every split."""

    def drawn_features(self, n_features: int) -> int:
        return n_features

    def grid(self, size: int, n_features: int) -> list[Learner]:
        return [self]


@dataclass(frozen=True, kw_only=True)
class ExtraTrees(RandomForest):
    """Extremely randomized trees, grown on all rows with one random threshold per sampled feature."""

    bootstraps: ClassVar[bool] = False

    def rule(self) -> SplitRule:
        return RandomCutRule()


@dataclass(frozen=True, kw_only=True)
class ConditionalForest(RandomForest):
    """A forest whose trees select each split feature with an association test before choosing its threshold."""

    min_leaf: float = 7

    def rule(self) -> SplitRule:
        return AssociationRule()


@dataclass(frozen=True, kw_only=True)
class WeightedForest(RandomForest):
    """A forest of gain-ratio trees that samples informative features more often."""

    min_leaf: float = 2

    def growth(self, data: TrainingData, rows: RowSelection) -> GrowthParams:
        base_params = super().growth(data, rows)
        rule = GainRatioRule(draws=base_params.features_per_split)
        return replace(
            base_params, rule=rule, features_per_split=len(base_params.features)
        )

    def grid(self, size: int, n_features: int) -> list[Learner]:
        """Cap the subset size at half the features, since sampling weights barely matter when nearly all are sampled."""
        return super().grid(size, math.ceil(n_features / 2))
