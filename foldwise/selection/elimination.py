"""Recursive feature elimination: rank features within each fold and evaluate progressively smaller subsets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from statistics import fmean

from foldwise.learning.base import FitRequest, Learner, Model, fit_all
from foldwise.learning.data import TrainingData
from foldwise.learning.rows import ALL_ROWS, Folds, Resample
from foldwise.learning.scoring import ScoringRequest, evaluate_models
from foldwise.learning.tallies import Metrics


@dataclass(frozen=True)
class EliminationResult:
    """Per-fold importances, rankings and scores, the ranking by mean rank, and a full-data model per subset size."""

    importances: dict[Resample, dict[str, float]]
    rankings: dict[Resample, list[str]]
    scores: dict[int, dict[Resample, Metrics]]
    ranking: list[str]
    models: dict[int, Model]

    def mean(self, size: int, metric: str) -> float:
        return fmean(metrics[metric] for metrics in self.scores[size].values())

    @property
    def best_size(self) -> int:
        """The subset size with the highest mean accuracy, breaking ties by the smallest size."""
        return max(sorted(self.scores), key=lambda size: self.mean(size, "accuracy"))


def eliminate_features(
    data: TrainingData, learner: Learner, folds: Folds, sizes: Sequence[int]
) -> EliminationResult:
    """Evaluate the top features for each subset size and the full feature set, fitting all models in two batches."""
    resamples = folds.resamples()
    features = data.features
    sizes = sorted({*(size for size in sizes if size < len(features)), len(features)})
    data.expect(
        [
            ALL_ROWS,
            *(
                rows
                for resample in resamples
                for rows in (resample.training, resample.held_out)
            ),
        ]
    )

    def with_top_features(ranking: Sequence[str], size: int) -> Learner:
        return replace(
            learner,
            features=tuple(
                feature for feature in features if feature in ranking[:size]
            ),
        )

    full_models = dict(
        zip(
            resamples,
            fit_all(
                data, [FitRequest(learner, resample.training) for resample in resamples]
            ),
        )
    )
    importances = {
        resample: model.importance() for resample, model in full_models.items()
    }
    rankings = {
        resample: sorted(features, key=importance.get, reverse=True)
        for resample, importance in importances.items()
    }
    ranking = sorted(
        features,
        key=lambda feature: sum(ranked.index(feature) for ranked in rankings.values()),
    )

    trials = [(size, resample) for size in sizes[:-1] for resample in resamples]
    fit_requests = [
        FitRequest(with_top_features(rankings[resample], size), resample.training)
        for size, resample in trials
    ]
    fitted = fit_all(
        data,
        [
            *fit_requests,
            *(FitRequest(with_top_features(ranking, size)) for size in sizes),
        ],
    )
    models = dict(zip(trials, fitted)) | {
        (len(features), resample): model for resample, model in full_models.items()
    }
    scores: dict[int, dict[Resample, Metrics]] = {size: {} for size in sizes}
    scoring_requests = [
        ScoringRequest(model, resample.held_out)
        for (_, resample), model in models.items()
    ]
    for (size, resample), metrics in zip(
        models, evaluate_models(data, scoring_requests, with_auc=False)
    ):
        scores[size][resample] = metrics
    return EliminationResult(
        importances, rankings, scores, ranking, dict(zip(sizes, fitted[len(trials) :]))
    )
