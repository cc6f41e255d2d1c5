"""Learners that model each class as a Gaussian. A single aggregation fits all folds."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from foldwise.functions.sql_text import double_literal, quote_identifier
from foldwise.learners.linear.model import LinearModel, fill_nulls_sql
from foldwise.learning.base import FitRequest, Learner, Model, group_by_key
from foldwise.learning.data import WEIGHT_COLUMN, TrainingData
from foldwise.learning.rows import Batch
from foldwise.operators.moments import group_moments, independent_columns, solve
from foldwise.runtime import collect_bounded

MIN_PROBABILITY = 1e-12

# Cap z-scores so that squaring them cannot overflow on extreme outliers.
_MAX_SCORE = 1e150


def _select_rows_per_fit(
    data: TrainingData, fits: Sequence[FitRequest], features: tuple[str, ...]
) -> DataFrame:
    """Return each fit's training rows, tagged with ``selection_no`` and imputed with that fit's fill values."""
    df = data.by_selection([rows for _, rows in fits])
    if not any(learner.fills for learner, _ in fits):
        return df
    imputed_exprs = zip(
        *(fill_nulls_sql(features, learner.fills_in(data)) for learner, _ in fits)
    )
    return df.withColumns(
        {
            f: expr(f"array({', '.join(v)})[selection_no]")
            for f, v in zip(features, imputed_exprs)
        }
    )


def _get_class_stats(class_stats: dict, fit_idx: int) -> tuple:
    if (fit_idx, 0) not in class_stats or (fit_idx, 1) not in class_stats:
        raise ValueError("Fitting needs rows of both classes.")
    return class_stats[fit_idx, 0], class_stats[fit_idx, 1]


@dataclass(frozen=True, kw_only=True)
class LinearDiscriminant(Learner):
    """Linear discriminant analysis. Features that would make the pooled covariance matrix singular are dropped."""

    @staticmethod
    def fit_many(data: TrainingData, fits: Sequence[FitRequest]) -> list[Model]:
        models = {}
        for features, group_fits in group_by_key(
            fits, lambda fit: fit.learner.features_in(data)
        ).items():
            feature_means = np.array(
                [data.stats[feature].mean or 0.0 for feature in features]
            )
            train_df = _select_rows_per_fit(data, group_fits, features)
            class_stats = group_moments(
                train_df,
                features,
                ["selection_no", data.label],
                WEIGHT_COLUMN,
                feature_means,
            )
            for fit_idx, fit in enumerate(group_fits):
                negative, positive = _get_class_stats(class_stats, fit_idx)
                total = negative + positive
                covariance = (negative.scatter + positive.scatter) / max(total.n - 2, 1)
                coefficients = solve(
                    covariance,
                    independent_columns(covariance),
                    positive.mean - negative.mean,
                )
                intercept = (
                    math.log(positive.n / negative.n)
                    - coefficients @ (positive.mean + negative.mean) / 2
                )
                stds = np.sqrt(np.diag(total.scatter) / total.n)
                fill_values = fit.learner.fills_in(data)
                models[fit] = LinearModel(
                    features, intercept, coefficients, total.mean, stds, fill_values
                )
        return [models[fit] for fit in fits]


@dataclass(frozen=True, eq=False)
class NaiveBayesModel(Model):
    """Gaussian naive Bayes model that skips missing values.

    ``means`` and ``deviations`` have one row per feature and one column per class.
    """

    features: tuple[str, ...]
    prior_log_odds: float
    means: np.ndarray
    deviations: np.ndarray
    fills: tuple[float, ...] | None = None

    def predict(self, batch: Batch) -> np.ndarray:
        values = batch.matrix(self.features, self.fills)[:, None]
        z_scores = np.minimum(
            np.abs(values - self.means[..., None]) / self.deviations[..., None],
            _MAX_SCORE,
        )
        neg_log_likelihood = (
            np.log(self.deviations)[..., None] + np.square(z_scores) / 2
        )
        log_odds = self.prior_log_odds + np.nansum(
            neg_log_likelihood[:, 0] - neg_log_likelihood[:, 1], axis=0
        )
        return np.maximum(
            1 / (1 + np.exp(-np.maximum(log_odds, -700))), MIN_PROBABILITY
        )

    def sql(self) -> str:
        def neg_log_likelihood_sql(value: str, mean: float, std: float) -> str:
            z_score = f"least(abs({value} - {double_literal(mean)}) / {double_literal(std)}, {double_literal(_MAX_SCORE)})"
            return f"({double_literal(math.log(std))} + pow({z_score}, 2) / 2)"

        terms = [double_literal(self.prior_log_odds)]
        for value, means, stds in zip(
            fill_nulls_sql(self.features, self.fills), self.means, self.deviations
        ):
            negative, positive = (
                neg_log_likelihood_sql(value, *params) for params in zip(means, stds)
            )
            terms.append(f"if({value} IS NULL, 0, {negative} - {positive})")
        return f"greatest(1 / (1 + exp(-({' + '.join(terms)}))), {double_literal(MIN_PROBABILITY)})"


@dataclass(frozen=True, kw_only=True)
class NaiveBayes(Learner):
    """Gaussian naive Bayes. Each feature is fitted independently per class on its non-null values.

    Features with zero variance in either class are dropped. Sample weights are ignored.
    """

    @staticmethod
    def fit_many(data: TrainingData, fits: Sequence[FitRequest]) -> list[Model]:
        models = {}
        for features, group_fits in group_by_key(
            fits, lambda fit: fit.learner.features_in(data)
        ).items():
            quoted_cols = map(quote_identifier, features)
            stat_exprs = (
                f"array(avg({x}), if(min({x}) < max({x}), stddev_samp({x}), NULL))"
                for x in quoted_cols
            )
            per_class = _select_rows_per_fit(data, group_fits, features).groupBy(
                "selection_no", data.label
            )
            rows = collect_bounded(
                per_class.agg(count("*"), expr(f"array({', '.join(stat_exprs)})")),
                "classes",
            )
            class_stats = {
                (fit_idx, label): (n, np.array(stats, float))
                for fit_idx, label, n, stats in rows
            }
            for fit_idx, fit in enumerate(group_fits):
                (n_negative, negative), (n_positive, positive) = _get_class_stats(
                    class_stats, fit_idx
                )
                means, stds = np.stack([negative, positive], axis=-1).transpose(1, 0, 2)
                valid_indices = np.flatnonzero((stds > 0).all(axis=1))
                fill_values = fit.learner.fills_in(data)
                models[fit] = NaiveBayesModel(
                    tuple(features[i] for i in valid_indices),
                    math.log(n_positive / n_negative),
                    means[valid_indices],
                    stds[valid_indices],
                    fill_values and tuple(fill_values[i] for i in valid_indices),
                )
        return [models[fit] for fit in fits]
