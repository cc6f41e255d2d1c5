"""Boosted trees. Runs are trained together, each growing its current tree by one level per pass."""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import product
from typing import ClassVar

import numpy as np

from foldwise.learners.trees.forests import misclassified, prune_pessimistically
from foldwise.learners.trees.growth import (
    MAX_DEPTH,
    SampledRows,
    GrowthParams,
    TreeBuilder,
    grow_one_level,
    derive_rows_seed,
)
from foldwise.learners.trees.model import Tree, TreeEnsemble
from foldwise.learners.trees.rules import (
    GainRatioRule,
    SplitRule,
    VarianceRule,
    is_at_least,
)
from foldwise.learners.trees.sampling import subsample_counts
from foldwise.learning.base import FitRequest, Learner, Model, group_by_key
from foldwise.learning.bins import Bins
from foldwise.learning.data import BlockSource, TrainingData
from foldwise.learning.rows import Batch, RowSelection
from foldwise.operators.blocks import Block
from foldwise.runtime import run_concurrently

# Margins are checkpointed with the blocks at this interval, so that a pass re-evaluates only a few trees.
PASSES_PER_CHECKPOINT = 16
# Runs are split into concurrent groups of about this size, so that one aggregates while another selects splits.
_RUNS_PER_GROUP = 80


@dataclass(frozen=True, kw_only=True)
class Booster(Learner):
    """Base learner that adds ``rounds`` trees to the margin in sequence, each fitted on a random row ``subsample``."""

    rounds: int = 12
    depth: int = 3
    min_leaf: float = 10
    subsample: float = 1.0

    reads_cells: ClassVar[bool] = True

    def rule(self) -> SplitRule:
        return VarianceRule()

    @abstractmethod
    def figures(
        self, label: np.ndarray, margin: np.ndarray
    ) -> list[np.ndarray | float]:
        """Return each row's contribution to the node statistics: weight, total and optionally extra.

        If only the weight is returned, the total is the weight of class 1.
        """

    @abstractmethod
    def finish(self, tree: Tree) -> Tree:
        """Return the fully grown tree with its leaf values set to the margin updates."""

    def weight_change(self, tree: Tree) -> float:
        """Return the factor by which a finished tree shrinks the total weight, or 1 to skip renormalisation."""
        return 1.0

    def stages(self, bins: Bins, trees: Sequence[Tree]) -> list[Model]:
        """Return the model after each boosting round."""
        return [
            TreeEnsemble(bins, trees, n_trees, gives_log_odds=True)
            for n_trees in range(1, len(trees) + 1)
        ]

    def grid(self, size: int, n_features: int) -> list[Learner]:
        """Cross depths around ``depth`` with multiples of half of ``rounds``. A larger ``size`` widens both ranges."""
        n_depths = math.isqrt(size)
        depths = range(max(self.depth - (n_depths - 1) // 2, 1), MAX_DEPTH + 1)[
            :n_depths
        ]
        round_counts = [
            math.ceil(self.rounds / 2) * multiple
            for multiple in range(1, size // len(depths) + 1)
        ]
        return [
            replace(self, depth=depth, rounds=rounds)
            for depth in depths
            for rounds in round_counts
        ]

    def random_variant(self, n_features: int, rng: np.random.Generator) -> Learner:
        rounds, depth = (
            max(round(value * rng.uniform(0.5, 1.5)), 1)
            for value in (self.rounds, self.depth)
        )
        return replace(self, rounds=rounds, depth=min(depth, MAX_DEPTH))

    @staticmethod
    def fit_many(data: TrainingData, fits: Sequence[FitRequest]) -> list[Model]:
        """Fit all requests, sharing one boosting run among those that differ only in ``rounds``."""
        if any(learner.rounds < 1 for learner, _ in fits):
            raise ValueError("Boosting needs at least one tree.")
        if not all(0 < learner.subsample <= 1 for learner, _ in fits):
            raise ValueError("A subsample has to be above 0 and at most 1.")
        fit_groups = group_by_key(
            fits, lambda fit: FitRequest(replace(fit.learner, rounds=0), fit.rows)
        )
        longest_fits = [
            max(fit_group, key=lambda fit: fit.learner.rounds)
            for fit_group in fit_groups.values()
        ]
        runs = [
            _BoostingRun.start(data, run_idx, *fit)
            for run_idx, fit in enumerate(longest_fits)
        ]
        cells = data.cells(run.sample.rows for run in runs)
        run_concurrently(
            data.spark,
            (
                partial(_run_boosting, cells, run_group)
                for run_group in _group_runs(runs)
            ),
        )
        models = {}
        for fit_group, run in zip(fit_groups.values(), runs):
            stages = run.sample.learner.stages(run.sample.bins, run.trees)
            models |= {fit: stages[fit.learner.rounds - 1] for fit in fit_group}
        return [models[fit] for fit in fits]


@dataclass(frozen=True, eq=False)
class _MarginSample:
    """Training sample for a run's next tree. Its margin is the checkpointed one plus that of the ``recent`` trees."""

    rows: RowSelection
    learner: Booster
    run_no: int
    bins: Bins
    seed: tuple[int, ...]
    recent: tuple[Tree, ...] = ()
    weight_scale: float = 1.0

    trees: ClassVar[int] = 1

    def margin(self, block: Block, codes: np.ndarray) -> np.ndarray:
        margin = (
            block["margins"][self.run_no]
            if "margins" in block
            else np.zeros(codes.shape[1])
        )
        return sum(
            (tree.predict(codes, self.bins.width) for tree in self.recent), margin
        )

    def draw(self, block: Block, batch: Batch, codes: np.ndarray) -> SampledRows:
        batch.check_two_classes()
        count = batch.count
        if self.learner.subsample < 1:
            # Runs at the same round draw the same subsample, so cache it.
            cache = batch.remember(subsample_counts, dict)
            cache_key = (self.seed, self.learner.subsample)
            if cache_key not in cache:
                cache[cache_key] = subsample_counts(
                    batch.draws(*self.seed, "subsample"), count, self.learner.subsample
                )
            count = cache[cache_key]
        weight = count * batch.weight * self.weight_scale
        stats = [
            weight * stat
            for stat in self.learner.figures(batch.label, self.margin(block, codes))
        ]
        return SampledRows(
            codes, stats, classes=batch.label == 1 if len(stats) == 1 else None
        )


@dataclass
class _BoostingRun:
    """State of one boosting run: its finished trees and the builder for the current tree."""

    sapling: TreeBuilder
    trees: list[Tree] = field(default_factory=list)

    @classmethod
    def start(
        cls, data: TrainingData, run_idx: int, learner: Booster, rows: RowSelection
    ) -> _BoostingRun:
        params = GrowthParams.of(learner, data, rows, learner.rule())
        seed = (derive_rows_seed(data.seed, rows), 0)
        return cls(
            TreeBuilder.plant(
                _MarginSample(rows, learner, run_idx, params.bins, seed), params, seed
            )
        )

    @property
    def sample(self) -> _MarginSample:
        return self.sapling.sample

    def advance(self, builder: TreeBuilder) -> None:
        """Store the updated builder after a pass. If its tree is complete, start the next round, if any."""
        self.sapling = builder
        if builder.is_growing:
            return
        sample, learner = self.sample, self.sample.learner
        tree = learner.finish(builder.tree)
        self.trees.append(tree)
        if len(self.trees) < learner.rounds:
            seed = (sample.seed[0], len(self.trees))
            scale = sample.weight_scale / learner.weight_change(tree)
            next_sample = replace(
                sample, seed=seed, recent=(*sample.recent, tree), weight_scale=scale
            )
            self.sapling = TreeBuilder.plant(next_sample, builder.growth, seed)


def _group_runs(runs: Sequence[_BoostingRun]) -> list[list[_BoostingRun]]:
    """Group runs of similar length, so that short runs are not carried through the passes of long ones."""
    sorted_runs = sorted(
        runs, key=lambda run: -run.sample.learner.rounds * run.sample.learner.depth
    )
    n_groups = max(len(runs) // _RUNS_PER_GROUP, 1)
    return [
        sorted_runs[i * len(runs) // n_groups : (i + 1) * len(runs) // n_groups]
        for i in range(n_groups)
    ]


def _run_boosting(cells: BlockSource, runs: Sequence[_BoostingRun]) -> None:
    source, n_passes = cells, 0
    try:
        while runs := [run for run in runs if run.sapling.is_growing]:
            if n_passes and n_passes % PASSES_PER_CHECKPOINT == 0:
                previous_source = source
                source = _store_margins(source, runs)
                if previous_source is not cells:
                    previous_source.table.release()
            for run, builder in zip(
                runs, grow_one_level(source, [run.sapling for run in runs])
            ):
                run.advance(builder)
            n_passes += 1
    finally:
        if source is not cells:
            source.table.release()


def _store_margins(source: BlockSource, runs: Sequence[_BoostingRun]) -> BlockSource:
    """Checkpoint the margins of these runs in the blocks, dropping the margins of finished runs."""
    read = source.read
    samples_by_rows = group_by_key(
        (run.sample for run in runs), lambda sample: sample.rows
    )

    def with_margins(block: Block) -> Block:
        margins = {}
        for rows, samples in samples_by_rows.items():
            codes = samples[0].bins.encode(read(block, rows))
            margins |= {
                sample.run_no: sample.margin(block, codes) for sample in samples
            }
        return block | {"margins": margins}

    checkpointed = replace(source, table=source.table.updated(with_margins))
    for run in runs:
        run.sapling = replace(run.sapling, sample=replace(run.sample, recent=()))
    return checkpointed


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margin))


@dataclass(frozen=True, kw_only=True)
class _ShrinkageBooster(Booster):
    """A booster that scales each tree by the learning rate ``step``."""

    step: float = 0.5

    def full_grid(self, length: int) -> list[Learner]:
        """Cross depths 1 to ``length``, as many multiples of ``rounds``, two learning rates and two subsample rates."""
        grid_range = range(1, length + 1)
        learning_rates = (0.75 * self.step, self.step)
        return [
            replace(
                self,
                rounds=multiple * self.rounds,
                depth=depth,
                step=round(learning_rate, 6),
                subsample=subsample,
            )
            for multiple, depth, learning_rate, subsample in product(
                grid_range, grid_range, learning_rates, (0.75, 1.0)
            )
        ]

    def random_variant(self, n_features: int, rng: np.random.Generator) -> Learner:
        return replace(
            super().random_variant(n_features, rng),
            step=round(self.step * rng.uniform(0.4, 1.4), 3),
        )


@dataclass(frozen=True, kw_only=True)
class NewtonBoost(_ShrinkageBooster):
    """Second-order boosting of the logistic loss (Chen and Guestrin 2016).

    Each leaf value is ``step`` times -G / (H + penalty), and ``min_leaf`` is the minimum Hessian sum H per leaf.
    """

    min_leaf: float = 1
    penalty: float = 1.0
    min_gain: float = 0.1

    def rule(self) -> SplitRule:
        return VarianceRule(self.penalty, self.min_gain)

    def figures(
        self, label: np.ndarray, margin: np.ndarray
    ) -> list[np.ndarray | float]:
        prob = _sigmoid(margin)
        return [prob * (1 - prob), label - prob]

    def finish(self, tree: Tree) -> Tree:
        hessian = np.maximum(tree.nodes["weight"] + self.penalty, 1e-12)
        return tree.predicting(self.step * tree.nodes["total"] / hessian)


@dataclass(frozen=True, kw_only=True)
class LogitBoost(NewtonBoost):
    """Full Newton steps with decision stumps (Friedman, Hastie and Tibshirani 2000)."""

    rounds: int = 31
    depth: int = 1
    step: float = 1.0
    penalty: float = 0.0
    min_gain: float = 0.0


@dataclass(frozen=True, kw_only=True)
class GradientBoost(_ShrinkageBooster):
    """Least-squares trees on the residuals, with one Newton step per leaf (Friedman 2002)."""

    subsample: float = 0.5

    def figures(
        self, label: np.ndarray, margin: np.ndarray
    ) -> list[np.ndarray | float]:
        prob = _sigmoid(margin)
        return [1.0, label - prob, prob * (1 - prob)]

    def finish(self, tree: Tree) -> Tree:
        return tree.predicting(
            self.step * tree.nodes["total"] / np.maximum(tree.nodes["extra"], 1e-6)
        )


@dataclass(frozen=True, kw_only=True)
class AdaBoost(_ShrinkageBooster):
    """A weighted vote of trees, each fitted with higher weights on the rows that earlier trees misclassified."""

    def figures(
        self, label: np.ndarray, margin: np.ndarray
    ) -> list[np.ndarray | float]:
        return [np.exp((0.5 - label) * margin)]

    def finish(self, tree: Tree) -> Tree:
        error = misclassified(tree)[tree.leaves].sum() / max(
            tree.nodes["weight"][0], 1e-12
        )
        error = min(max(error, 1e-6), 0.5 - 1e-9)
        return tree.predicting(
            np.where(is_at_least(tree.means, 0.5), 1, -1)
            * self.step
            * math.log((1 - error) / error)
        )

    def weight_change(self, tree: Tree) -> float:
        leaves = tree.nodes[tree.leaves]
        half_steps = tree.values[tree.leaves] / 2
        new_weight = leaves["total"] @ np.exp(-half_steps) + (
            leaves["weight"] - leaves["total"]
        ) @ np.exp(half_steps)
        return new_weight / leaves["weight"].sum() if new_weight > 0 else 1.0


@dataclass(frozen=True, kw_only=True)
class GainTrees(AdaBoost):
    """Pruned gain-ratio trees, boosted by reweighting; a single round gives the classic decision tree.

    A lower ``confidence`` prunes more. The probability is the mean of the pruned trees' class proportions, weighted
    by each tree's vote weight. The proportions use Laplace smoothing (Provost and Domingos 2003).
    """

    rounds: int = 9
    depth: int = 6
    min_leaf: float = 2
    step: float = 1.0
    confidence: float = 0.25

    def rule(self) -> SplitRule:
        return GainRatioRule()

    def finish(self, tree: Tree) -> Tree:
        return super().finish(prune_pessimistically(tree, self.confidence))

    def stages(self, bins: Bins, trees: Sequence[Tree]) -> list[Model]:
        weights = [abs(tree.values[0]) for tree in trees]
        probs = (
            (tree.nodes["total"] + 1) / (tree.nodes["weight"] + 2) for tree in trees
        )
        weighted_trees = [
            tree.predicting(weight * prob)
            for tree, weight, prob in zip(trees, weights, probs)
        ]
        return [
            TreeEnsemble(bins, weighted_trees, n_trees, 1 / sum(weights[:n_trees]))
            for n_trees in range(1, len(trees) + 1)
        ]

    def grid(self, size: int, n_features: int) -> list[Learner]:
        return [replace(self, rounds=rounds) for rounds in range(1, size + 1)]

    def random_variant(self, n_features: int, rng: np.random.Generator) -> Learner:
        rounds = int(rng.integers(1, math.ceil(1.5 * self.rounds)))
        return replace(
            self,
            rounds=rounds,
            confidence=round(self.confidence * rng.uniform(0.2, 1.8), 3),
        )
