"""Feature subset search using simulated annealing or a genetic algorithm (Kuhn and Johnson 2013).

One search runs per outer fold and one on the full dataset. The outer folds determine the optimal number
of steps, and the final subset is the best one found by the full-data search up to that step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from statistics import fmean

import numpy as np

from foldwise.learning.base import group_by_key
from foldwise.learning.rows import ALL_ROWS, Folds, Resample
from foldwise.selection.subset_trees import Fitness, Subset, SubsetEvaluator

FULL_DATA_RESAMPLE = Resample(0, 0, ALL_ROWS, ALL_ROWS)
# Annealing batch-evaluates every subset reachable by flipping any of this many upcoming features.
LOOK_AHEAD_FEATURES = 11


@dataclass(frozen=True)
class SearchTrial:
    """A subset evaluated in a search step or generation, and whether it was accepted."""

    step_no: int
    subset: Subset
    fitness: Fitness
    accepted: bool


@dataclass(frozen=True)
class SearchResults:
    """The trial history for each outer resample and for ``FULL_DATA_RESAMPLE``."""

    visits: dict[Resample, list[SearchTrial]]

    def leaders(self, resample: Resample) -> list[SearchTrial]:
        """Return the trial with the best inner fitness up to each step, breaking ties by the earliest trial."""

        def select_best(best: SearchTrial, trial: SearchTrial) -> SearchTrial:
            return trial if trial.fitness.inner > best.fitness.inner else best

        running_best = zip(
            self.visits[resample], accumulate(self.visits[resample], select_best)
        )
        return [
            pairs[-1][1]
            for pairs in group_by_key(
                running_best, lambda pair: pair[0].step_no
            ).values()
        ]

    def outer_accuracies(self) -> list[float]:
        """Return, for each step, the mean accuracy of the best trials so far on their held-out outer folds."""
        best_trials = (
            self.leaders(resample)
            for resample in self.visits
            if resample != FULL_DATA_RESAMPLE
        )
        return [
            fmean(trial.fitness.outer for trial in step_trials)
            for step_trials in zip(*best_trials)
        ]

    @property
    def best_step_no(self) -> int:
        return int(np.argmax(self.outer_accuracies())) + 1

    @property
    def final(self) -> SearchTrial:
        return self.leaders(FULL_DATA_RESAMPLE)[self.best_step_no - 1]


def _create_rngs(
    evaluator: SubsetEvaluator, outer_folds: Folds
) -> dict[Resample, np.random.Generator]:
    resamples = [*outer_folds.resamples(), FULL_DATA_RESAMPLE]
    return {
        r: np.random.default_rng([evaluator.data.seed, r.repeat_no, r.fold_no])
        for r in resamples
    }


def _to_non_empty_subset(mask: np.ndarray, rng: np.random.Generator) -> Subset:
    return frozenset(np.flatnonzero(mask).tolist() or [int(rng.integers(len(mask)))])


class _Annealer:
    def __init__(
        self, n_features: int, steps: int, patience: int, rng: np.random.Generator
    ):
        self.patience, self.rng = patience, rng
        # Each step flips its second feature only if flipping the first would leave the subset empty.
        self.flips = [rng.permutation(n_features)[:2].tolist() for _ in range(steps)]
        self.start = _to_non_empty_subset(rng.random(n_features) < 0.2, rng)
        self.visits: list[SearchTrial] = []
        self.current: SearchTrial | None = None
        self.best: SearchTrial | None = None
        self.steps_without_gain = 0

    def proposal(self) -> Subset:
        if self.current is None:
            return self.start
        feature, fallback = self.flips[len(self.visits)]
        return self.current.subset ^ {feature} or self.current.subset ^ {fallback}

    def reachable(self) -> Iterator[Subset]:
        upcoming_features = list(
            dict.fromkeys(feature for feature, _ in self.flips[len(self.visits) :])
        )
        subsets = [self.proposal()]
        for feature in upcoming_features[:LOOK_AHEAD_FEATURES]:
            subsets += [subset ^ {feature} for subset in subsets]
        return filter(None, subsets)

    def take(self, subset: Subset, fitness: Fitness) -> None:
        step_no = len(self.visits) + 1
        accepted = self.current is None or fitness.inner >= self.current.fitness.inner
        if not accepted:
            accepted = self.rng.random() < math.exp(
                -step_no * (1 - fitness.inner / self.current.fitness.inner)
            )
        trial = SearchTrial(step_no, subset, fitness, accepted)
        self.visits.append(trial)
        self.current = trial if accepted else self.current
        self.steps_without_gain += 1
        if self.best is None or fitness.inner > self.best.fitness.inner:
            self.best, self.steps_without_gain = trial, 0
        elif self.steps_without_gain == self.patience:
            self.current, self.steps_without_gain = self.best, 0


def run_simulated_annealing(
    evaluator: SubsetEvaluator, outer_folds: Folds, steps: int = 300, patience: int = 10
) -> SearchResults:
    """Flip one feature per step, accepting worse subsets with decreasing probability.

    After ``patience`` steps without improvement, a search restarts from its best subset.
    """
    n_features = len(evaluator.data.features)
    if n_features < 2:
        raise ValueError("Annealing needs at least two features.")
    chains = {
        r: _Annealer(n_features, steps, patience, rng)
        for r, rng in _create_rngs(evaluator, outer_folds).items()
    }
    for _ in range(steps):
        if any(
            (resample, chain.proposal()) not in evaluator.known
            for resample, chain in chains.items()
        ):
            evaluator.measure(
                {resample: chain.reachable() for resample, chain in chains.items()}
            )
        for resample, chain in chains.items():
            chain.take(chain.proposal(), evaluator.known[resample, chain.proposal()])
    return SearchResults({resample: chain.visits for resample, chain in chains.items()})


def run_genetic_search(
    evaluator: SubsetEvaluator,
    outer_folds: Folds,
    generations: int = 2,
    population_size: int = 50,
    crossover_rate: float = 0.8,
    mutation_rate: float = 0.1,
) -> SearchResults:
    """Evolve subsets with rank selection and elitism: each generation's best subset is marked accepted and retained."""
    n_features = len(evaluator.data.features)
    rngs = _create_rngs(evaluator, outer_folds)

    def create_offspring(ranked: Sequence[Subset], rng: np.random.Generator) -> Subset:
        weights = np.arange(len(ranked), 0, -1)
        parents = (
            ranked[i] for i in rng.choice(len(ranked), 2, p=weights / weights.sum())
        )
        mask_a, mask_b = (
            np.isin(np.arange(n_features), list(parent)) for parent in parents
        )
        genes = (
            np.where(rng.random(n_features) < 0.5, mask_a, mask_b)
            if rng.random() < crossover_rate
            else mask_a
        )
        if rng.random() < mutation_rate:
            genes[rng.integers(n_features)] ^= True
        return _to_non_empty_subset(genes, rng)

    populations = {
        r: [
            _to_non_empty_subset(rng.random(n_features) < 0.5, rng)
            for _ in range(population_size)
        ]
        for r, rng in rngs.items()
    }
    trials: dict[Resample, list[SearchTrial]] = {resample: [] for resample in rngs}
    for generation_no in range(1, generations + 1):
        evaluator.measure(populations)
        for resample, rng in rngs.items():
            ranked = sorted(
                populations[resample],
                key=lambda subset: -evaluator.known[resample, subset].inner,
            )
            trials[resample] += (
                SearchTrial(generation_no, s, evaluator.known[resample, s], rank == 0)
                for rank, s in enumerate(ranked)
            )
            populations[resample] = [
                ranked[0],
                *(create_offspring(ranked, rng) for _ in range(population_size - 1)),
            ]
    return SearchResults(trials)
