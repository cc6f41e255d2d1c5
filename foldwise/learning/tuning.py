"""Tune hyperparameters by cross-validation and refit the best candidate."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from statistics import stdev
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from foldwise.learning.base import FitRequest, Learner, Model, fit_all, group_by_key
from foldwise.learning.bins import Bins
from foldwise.learning.data import TrainingData
from foldwise.learning.rows import ALL_ROWS, Batch, Folds, Resample, RowSelection
from foldwise.learning.scoring import METRICS, ScoringRequest, evaluate_models
from foldwise.learning.tallies import Metrics
from foldwise.operators.comparison import TIE_DECIMALS, Race
from foldwise.runtime import run_concurrently


def validate_metric(metric: str) -> None:
    if metric not in METRICS:
        raise ValueError(
            f"Unknown metric {metric!r}; choose one of {', '.join(METRICS)}."
        )


@dataclass(frozen=True)
class SearchSpec:
    """A set of candidates to compare on the same resamples. Ties go to the candidate listed first.

    The best candidate is refitted on each row selection in ``refit_on``. An ``adaptive`` search stops fitting
    candidates that are clearly worse than the current best. With ``one_standard_error``, the first candidate
    within one standard error of the best is selected, so list the simplest first. AUC requires shuffling all
    scores, so it is only computed when it is the selection ``metric``.
    """

    candidates: Sequence[Learner]
    resamples: Sequence[Resample]
    metric: str = "auc"
    refit_on: Sequence[RowSelection] = (ALL_ROWS,)
    adaptive: bool = False
    one_standard_error: bool = False

    def __post_init__(self) -> None:
        validate_metric(self.metric)
        if not self.candidates or not self.resamples:
            raise ValueError("A search needs at least one candidate and one resample.")


@dataclass
class TuningResult:
    """The scores and fitted models of a search. Candidates are identified by their index in ``search.candidates``."""

    search: SearchSpec
    race: Race
    scores: dict[tuple[int, Resample], Metrics] = field(default_factory=dict)
    models: dict[tuple[int, RowSelection], Model] = field(default_factory=dict)

    def values(self, candidate: int, metric: str) -> list[float]:
        """Return a candidate's metric for each resample, skipping missing and NaN values."""
        values = (
            self.scores.get((candidate, resample), {}).get(metric, math.nan)
            for resample in self.search.resamples
        )
        return [value for value in values if not math.isnan(value)]

    def mean(self, candidate: int, metric: str) -> float:
        values = self.values(candidate, metric)
        return math.fsum(values) / len(values) if values else math.nan

    def standard_error(self, candidate: int, metric: str) -> float:
        values = self.values(candidate, metric)
        return stdev(values) / math.sqrt(len(values)) if len(values) > 1 else 0.0

    @property
    def best(self) -> int:
        metric, signed_scores = self.search.metric, {}
        for candidate in self.race.remaining:
            mean = self.mean(candidate, metric)
            signed_scores[candidate] = (
                -math.inf
                if math.isnan(mean)
                else round(METRICS[metric] * mean, TIE_DECIMALS)
            )
        top_candidate = max(signed_scores, key=signed_scores.get)
        tolerance = (
            self.standard_error(top_candidate, metric)
            if self.search.one_standard_error
            else 0.0
        )
        return next(
            candidate
            for candidate, score in signed_scores.items()
            if score >= signed_scores[top_candidate] - tolerance
        )

    def refitted(self, rows: RowSelection | None = None) -> Model:
        """Return the best candidate's model fitted on ``rows``, which defaults to the first entry of ``refit_on``."""
        return self.models[self.best, self.search.refit_on[0] if rows is None else rows]

    def held_out(self, candidate: int, repeat_no: int) -> list[ScoringRequest]:
        """Return scoring requests that pair a candidate's models from one repeat with their held-out folds."""
        return [
            ScoringRequest(self.models[candidate, resample.training], resample.held_out)
            for resample in self.search.resamples
            if resample.repeat_no == repeat_no and (candidate, resample) in self.scores
        ]

    def resample_report(self) -> list[dict[str, Any]]:
        """Return one record of metrics per candidate and resample. Candidate numbers are 1-based."""
        return [
            {
                "candidate_no": candidate + 1,
                "repeat_no": resample.repeat_no,
                "fold_no": resample.fold_no,
            }
            | metrics
            for (candidate, resample), metrics in self.scores.items()
        ]

    def candidate_report(self) -> list[dict[str, Any]]:
        """Return each candidate's settings, mean metrics and selection status.

        A dropped candidate has still been fitted on every resample of the stage in which it was dropped.
        """
        best, resamples = self.best, self.search.resamples
        return [
            {
                "candidate_no": candidate + 1,
                "settings": learner.settings(),
                "is_best": candidate == best,
            }
            | {
                "dropped_after": (
                    len(self.race.scores[candidate])
                    if candidate in self.race.lost_to
                    else None
                )
            }
            | {
                "resamples_fitted": sum(
                    (candidate, resample.training) in self.models
                    for resample in resamples
                )
            }
            | {metric: self.mean(candidate, metric) for metric in METRICS}
            for candidate, learner in enumerate(self.search.candidates)
        ]

    def record(self, resample: Resample, scores: dict[int, Metrics]) -> None:
        remaining = {candidate: scores[candidate] for candidate in self.race.remaining}
        self.scores |= {
            (candidate, resample): metrics for candidate, metrics in remaining.items()
        }
        signed_scores = {
            c: METRICS[self.search.metric] * metrics[self.search.metric]
            for c, metrics in remaining.items()
        }
        if self.search.adaptive and not any(map(math.isnan, signed_scores.values())):
            self.race.record(signed_scores)


def tune(data: TrainingData, searches: Sequence[SearchSpec]) -> list[TuningResult]:
    """Run several searches together so that their fits share passes over the table.

    A non-adaptive search runs in a single stage. An adaptive search evaluates a few resamples per stage and
    carries only the remaining candidates into the next one.
    """
    for search in searches:
        if any(candidate.reads_cells for candidate in search.candidates):
            data.expect(
                rows
                for resample in search.resamples
                for rows in (resample.training, resample.held_out)
            )
            data.expect(search.refit_on)
    results = [
        TuningResult(search, Race(range(len(search.candidates)))) for search in searches
    ]
    stages_per_search = [_split_into_stages(result) for result in results]
    for stage_no in range(max(map(len, stages_per_search), default=0)):
        _run_stage(
            data,
            [
                (result, stages[stage_no])
                for result, stages in zip(results, stages_per_search)
                if stage_no < len(stages)
            ],
        )
    _fit(
        data,
        [
            (result, result.best, rows)
            for result in results
            for rows in result.search.refit_on
        ],
    )
    return results


def _split_into_stages(result: TuningResult) -> list[Sequence[Resample]]:
    resamples = result.search.resamples
    stage_size = result.race.min_resamples if result.search.adaptive else len(resamples)
    return [
        resamples[start : start + stage_size]
        for start in range(0, len(resamples), stage_size)
    ]


def _run_stage(
    data: TrainingData, stage: Sequence[tuple[TuningResult, Sequence[Resample]]]
) -> None:
    trials = [
        (result, resample, result.race.remaining)
        for result, resamples in stage
        for resample in resamples
    ]
    required_fits = [
        (result, candidate, resample.training)
        for result, resample, candidates in trials
        for candidate in candidates
    ]
    # Refitting all remaining candidates with the last resamples is cheaper than extra passes for the best one.
    required_fits += [
        (result, candidate, rows)
        for result, resample, candidates in trials
        if resample == result.search.resamples[-1]
        for candidate in candidates
        if result.search.candidates[candidate].shares_passes
        for rows in result.search.refit_on
    ]
    _fit(data, required_fits)

    def evaluate_trials(
        with_auc: bool,
        trial_group: Sequence[tuple[TuningResult, Resample, Sequence[int]]],
    ) -> None:
        requests = [
            ScoringRequest(
                result.models[candidate, resample.training], resample.held_out
            )
            for result, resample, candidates in trial_group
            for candidate in candidates
        ]
        metrics = iter(evaluate_models(data, requests, with_auc))
        for result, resample, candidates in trial_group:
            result.record(
                resample, {candidate: next(metrics) for candidate in candidates}
            )

    trials_by_auc_flag = group_by_key(
        trials, lambda trial: trial[0].search.metric == "auc"
    )
    run_concurrently(
        data.spark,
        (partial(evaluate_trials, *item) for item in trials_by_auc_flag.items()),
    )


def _fit(
    data: TrainingData, required_fits: Sequence[tuple[TuningResult, int, RowSelection]]
) -> None:
    missing = [
        (result, candidate, rows)
        for result, candidate, rows in required_fits
        if (candidate, rows) not in result.models
    ]
    fits = [
        FitRequest(result.search.candidates[candidate], rows)
        for result, candidate, rows in missing
    ]
    for (result, candidate, rows), model in zip(missing, fit_all(data, fits)):
        result.models[candidate, rows] = model


@dataclass(frozen=True)
class TunedModel(Model):
    """The refitted best model of a search, together with the search's candidate report."""

    model: Model
    winner: Learner
    candidates: list[dict[str, Any]]

    @property
    def features(self) -> tuple[str, ...]:
        return self.model.features

    @property
    def constant_within(self) -> Bins | None:
        return self.model.constant_within

    @property
    def is_portable(self) -> bool:
        return self.model.is_portable

    @property
    def can_be_saved(self) -> bool:
        return self.model.can_be_saved

    def predict(self, batch: Batch) -> np.ndarray:
        return self.model.predict(batch)

    def attach(
        self, df: DataFrame, rows: RowSelection, name: str
    ) -> tuple[DataFrame, Model]:
        return self.model.attach(df, rows, name)

    def importance(self) -> dict[str, float]:
        return self.model.importance()


@dataclass(frozen=True, kw_only=True)
class SelfTuningLearner(Learner):
    """Wrap a learner so that its hyperparameters are tuned by cross-validation within its training rows.

    The wrapper is itself a learner, so it can be used in an ensemble. If ``candidates`` is not set, it searches
    the wrapped learner's default grid of size ``grid_size``.
    """

    learner: Learner
    folds: Folds = field(repr=False)
    metric: str = "auc"
    candidates: tuple[Learner, ...] | None = field(default=None, repr=False)
    grid_size: int = 3

    def __post_init__(self) -> None:
        validate_metric(self.metric)

    @property
    def reads_cells(self) -> bool:
        return self.learner.reads_cells

    def search(self, data: TrainingData, rows: RowSelection) -> SearchSpec:
        overrides = {
            name: getattr(self, name)
            for name in ("features", "fills")
            if getattr(self, name) is not None
        }
        learner = replace(self.learner, **overrides)
        candidates = self.candidates or learner.grid(
            self.grid_size, len(learner.features_in(data))
        )
        return SearchSpec(
            [replace(c, **overrides) for c in candidates],
            self.folds.resamples(rows),
            self.metric,
            [rows],
        )

    @staticmethod
    def fit_many(data: TrainingData, fits: Sequence[FitRequest]) -> list[Model]:
        results = tune(data, [learner.search(data, rows) for learner, rows in fits])
        return [
            TunedModel(r.refitted(), r.search.candidates[r.best], r.candidate_report())
            for r in results
        ]
