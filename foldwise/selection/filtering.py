"""Filter-based feature selection using univariate scores."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from statistics import fmean

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, explode, lit, sequence

from foldwise.learning.base import FitRequest, Learner, Model, fit_all
from foldwise.learning.data import TrainingData
from foldwise.learning.rows import ALL_ROWS, Folds
from foldwise.learning.scoring import ScoringRequest, evaluate_models
from foldwise.operators.aggregates import Aggregate
from foldwise.operators.reshaping import pivot_longer
from foldwise.operators.screening import analysis_of_variance
from foldwise.runtime import collect_bounded
from foldwise.selection.scorers import KeepPredicate, is_significant, score_features


@dataclass(frozen=True)
class FilterResult:
    """Filter results. ``tests`` (each feature's score and p-value, if any) and ``model`` use the full dataset."""

    tests: dict[str, tuple[float | None, float | None]]
    selected: tuple[str, ...]
    selected_in_folds: list[tuple[str, ...]]
    accuracy: float
    model: Model


def _score_features_by_fold(
    data: TrainingData, folds: Folds, scorer: Aggregate | None
) -> DataFrame:
    """Score every feature with each ``left_out`` fold excluded, and on all rows as fold 0, in a single scan."""
    (fold_col,) = folds.columns
    if scorer is None:
        anova_df = analysis_of_variance(
            data.frame, data.label, data.features, fold_col, folds.count
        )
        return anova_df.withColumnRenamed("f_statistic", "score")
    long_df = pivot_longer(
        data.frame, [data.label, fold_col], data.features, "feature", "value", "double"
    ).dropna()
    counts_df = long_df.groupBy(
        "feature", "value", col(data.label).alias("label"), fold_col
    ).count()
    exploded_df = counts_df.withColumn(
        "left_out", explode(sequence(lit(0), lit(folds.count)))
    )
    return score_features(
        exploded_df.filter(col("left_out") != col(fold_col)),
        ["feature", "left_out"],
        scorer,
    )


def filter_features(
    data: TrainingData,
    learner: Learner,
    folds: Folds,
    scorer: Aggregate | None = None,
    predicate: KeepPredicate = is_significant,
) -> FilterResult:
    """Select features and fit on all rows, then repeat with each fold held out to cross-validate the procedure.

    If no ``scorer`` is given, the score is the ANOVA F statistic, computed in SQL. If no feature passes
    the filter, the learner falls back to the highest-scoring feature.
    """
    score_rows = {
        (row.left_out, row.feature): row
        for row in collect_bounded(
            _score_features_by_fold(data, folds, scorer), "scores"
        )
    }

    def select_features(left_out: int) -> tuple[str, ...]:
        return tuple(
            f
            for f in data.features
            if (left_out, f) in score_rows and predicate(score_rows[left_out, f])
        )

    def get_test_result(
        left_out: int, feature: str
    ) -> tuple[float | None, float | None]:
        results = score_rows.get((left_out, feature), Row(score=None)).asDict()
        return results["score"], results.get("p_value")

    def build_learner(left_out: int) -> Learner:
        scores = {
            feature: get_test_result(left_out, feature)[0] for feature in data.features
        }
        best_feature = max(
            scores,
            key=lambda feature: (
                -math.inf if scores[feature] is None else scores[feature]
            ),
        )
        return replace(learner, features=select_features(left_out) or (best_feature,))

    resamples = folds.resamples()
    data.expect(resample.held_out for resample in resamples)
    fit_requests = [
        FitRequest(build_learner(resample.fold_no), resample.training)
        for resample in resamples
    ]
    final_model, *models = fit_all(
        data, [FitRequest(build_learner(0), ALL_ROWS), *fit_requests]
    )
    scores = evaluate_models(
        data,
        [
            ScoringRequest(model, resample.held_out)
            for model, resample in zip(models, resamples)
        ],
        with_auc=False,
    )
    return FilterResult(
        {feature: get_test_result(0, feature) for feature in data.features},
        select_features(0),
        [select_features(resample.fold_no) for resample in resamples],
        fmean(metrics["accuracy"] for metrics in scores),
        final_model,
    )
