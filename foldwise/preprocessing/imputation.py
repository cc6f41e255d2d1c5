"""Median, regression, bagged-tree and KNN imputation of missing numeric values. Observed values are never changed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from foldwise.functions.randomness import DEFAULT_SEED
from foldwise.functions.sql_text import quote_identifier, weighted_sum_sql
from foldwise.functions.values import clip
from foldwise.learners.trees.forests import BaggedTrees
from foldwise.learning.base import Learner, Model
from foldwise.learning.bins import DEFAULT_BINS
from foldwise.learning.data import TrainingData
from foldwise.learning.scoring import score
from foldwise.operators.joins import lookup_join
from foldwise.operators.moments import (
    ColumnStats,
    column_stats,
    independent_columns,
    compute_moments,
    solve,
)
from foldwise.operators.neighbours import neighbour_means
from foldwise.operators.quantiles import medians
from foldwise.operators.reshaping import stack
from foldwise.runtime import collect_bounded, run_concurrently, materialize

MAX_MISSING_PATTERNS = 256


@dataclass(frozen=True)
class ConstantImputer:
    values: dict[str, float]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                column: coalesce(column, lit(value))
                for column, value in self.values.items()
            }
        )


def fit_median_imputer(df: DataFrame, columns: Sequence[str]) -> ConstantImputer:
    """Fit an imputer that fills nulls with exact medians. All-null columns are not imputed."""
    return ConstantImputer(medians(df, columns)[0])


@dataclass(frozen=True)
class RegressionImputer:
    """Imputes each target by linear regression, in rows where all its predictors are non-null."""

    formulas: dict[str, str]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                target: coalesce(target, expr(sql))
                for target, sql in self.formulas.items()
            }
        )


def fit_regression_imputer(
    df: DataFrame, predictors: Mapping[str, Sequence[str]]
) -> RegressionImputer:
    """Fit a least-squares regression per target, using only rows where every target and predictor is non-null.

    Predictors that are linearly dependent on the intercept and earlier predictors are excluded.
    """
    columns = list(
        dict.fromkeys(
            [
                *predictors,
                *(column for features in predictors.values() for column in features),
            ]
        )
    )
    moments = compute_moments(df, columns)
    formulas = {}
    for target, features in predictors.items() if moments.n else ():
        feature_indices = [columns.index(column) for column in features]
        target_index = columns.index(target)
        scatter = moments.scatter[np.ix_(feature_indices, feature_indices)]
        coefficients = solve(
            scatter,
            independent_columns(scatter),
            moments.scatter[target_index, feature_indices],
        )
        intercept = (
            moments.mean[target_index] - coefficients @ moments.mean[feature_indices]
        )
        formulas[target] = weighted_sum_sql(
            [quote_identifier(column) for column in features], coefficients, intercept
        )
    return RegressionImputer(formulas)


@dataclass(frozen=True)
class BaggedImputer:
    """Imputes each target with a model trained on the other columns. Missing predictors are median-imputed."""

    models: dict[str, Model]
    stats: dict[str, ColumnStats]

    def with_predictions(self, df: DataFrame) -> DataFrame:
        """Impute missing values and add each row's prediction as ``<target>_fit``."""
        scored_df = score(
            df, {f"{target}_fit": model for target, model in self.models.items()}
        )
        clipped = {
            f"{target}_fit": clip(col(f"{target}_fit"), s.low, s.high)
            for target, s in self.stats.items()
        }
        return scored_df.withColumns(clipped).withColumns(
            {t: coalesce(t, f"{t}_fit") for t in self.models}
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return self.with_predictions(df).select(df.columns)


def fit_bagged_imputer(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    targets: Sequence[str],
    learner: Learner = BaggedTrees(depth=8, min_leaf=10),
    seed: int = DEFAULT_SEED,
    max_bins: int = DEFAULT_BINS,
) -> BaggedImputer:
    """Fit one model per target on the rows where that target is non-null. All-null targets are not imputed."""
    column_medians = fit_median_imputer(df, columns).values
    targets = [target for target in targets if target in column_medians]

    def fit_target_model(target: str) -> Model:
        features = [column for column in columns if column != target]
        with TrainingData(
            df, key, target, features, seed=seed, max_bins=max_bins
        ) as data:
            return replace(
                learner,
                fills=tuple(column_medians.get(column, 0.0) for column in features),
            ).fit(data)

    stats, *models = run_concurrently(
        df.sparkSession,
        [
            partial(column_stats, df, targets),
            *(partial(fit_target_model, target) for target in targets),
        ],
    )
    return BaggedImputer(dict(zip(targets, models)), stats)


@dataclass(frozen=True)
class KnnImputer:
    """Imputes a row from its ``k`` nearest complete rows, including ties, by distance over its non-null columns.

    The imputer references the donor DataFrame, so it cannot be saved on its own.
    """

    donors: DataFrame
    scales: dict[str, float]
    k: int

    def with_counts(self, df: DataFrame) -> DataFrame:
        """Impute missing values and add an ``n_neighbours`` column. Complete rows pass through without a shuffle."""
        columns = list(self.scales)
        null_columns = array_compact(
            array(*(when(isnull(column), column) for column in columns))
        )
        flagged_df = df.withColumn("_gaps", null_columns)
        incomplete_df = materialize(
            flagged_df.filter("size(_gaps) > 0").withColumn(
                "_id", monotonically_increasing_id()
            )
        )
        patterns = collect_bounded(
            incomplete_df.select("_gaps").distinct(),
            "patterns of gaps",
            MAX_MISSING_PATTERNS,
        )

        def impute_pattern(missing: list[str]) -> DataFrame:
            scales = {
                column: scale
                for column, scale in self.scales.items()
                if column not in missing
            }
            pattern_df = incomplete_df.filter(col("_gaps") == lit(missing))
            means_df = neighbour_means(
                pattern_df, self.donors, scales, missing, [self.k]
            ).drop("k")
            return lookup_join(
                pattern_df.drop(*missing), means_df, list(scales), ["_id"]
            )

        imputed_dfs = run_concurrently(
            df.sparkSession, (partial(impute_pattern, missing) for missing, in patterns)
        )
        combined_df = stack(
            [
                flagged_df.filter("size(_gaps) = 0").withColumn(
                    "n_neighbours", expr("0L")
                ),
                *imputed_dfs,
            ]
        )
        return combined_df.select(*df.columns, "n_neighbours").fillna(
            0, ["n_neighbours"]
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return self.with_counts(df).drop("n_neighbours")


def fit_knn_imputer(df: DataFrame, columns: Sequence[str], k: int = 5) -> KnnImputer:
    """Fit a KNN imputer. Distances are scaled by each column's sample standard deviation over all non-null values."""
    scales = {
        column: stats.scale for column, stats in column_stats(df, columns).items()
    }
    return KnnImputer(df.select(*columns).dropna(), scales, k)
