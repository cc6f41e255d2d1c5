"""Adapters that let MLlib estimators be used wherever the built-in learners are."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when

from foldwise.learners.linear.model import fill_nulls_sql
from foldwise.learning.base import (
    Learner,
    Model,
    SingleFitLearner,
    SessionModel,
    PrecomputedScore,
)
from foldwise.learning.data import WEIGHT_COLUMN, TrainingData
from foldwise.learning.rows import RowSelection


def _assemble_features(columns: Sequence[Column]) -> Column:
    return array_to_vector(array(*columns).cast("array<double>")).alias("features")


def _select_complete_rows(
    data: TrainingData, learner: Learner, rows: RowSelection
) -> DataFrame:
    features = learner.features_in(data)
    imputed_cols = dict(
        zip(features, map(F.expr, fill_nulls_sql(features, learner.fills_in(data))))
    )
    return (
        data.by_selection([rows])
        .withColumns(imputed_cols)
        .dropna(subset=list(features))
    )


@dataclass(frozen=True, eq=False)
class MLlibModel(SessionModel):
    """A fitted MLlib model that scores via ``transform``. To persist it, save ``transformer`` with MLlib's writer."""

    features: tuple[str, ...]
    transformer: Transformer
    fills: tuple[float, ...] | None = None

    def attach(
        self, df: DataFrame, rows: RowSelection, name: str
    ) -> tuple[DataFrame, Model]:
        transformer = self.transformer.copy()
        feature_exprs = fill_nulls_sql(self.features, self.fills)
        for col_role in ("features", "prediction", "rawPrediction", "probability"):
            if transformer.hasParam(f"{col_role}Col"):
                transformer.set(
                    transformer.getParam(f"{col_role}Col"), f"{name}_{col_role}"
                )
        input_df = df.withColumn(
            f"{name}_features",
            _assemble_features(
                [F.expr(f"ifnull({expr}, 0)") for expr in feature_exprs]
            ),
        )
        score_col = col(f"{name}_prediction")
        if transformer.hasParam("probabilityCol"):
            score_col = vector_to_array(col(f"{name}_probability"))[1]
        is_complete = F.expr(
            " AND ".join(f"{expr} IS NOT NULL" for expr in feature_exprs)
        )
        scored_df = transformer.transform(input_df).select(
            *df.columns, when(is_complete, score_col).alias(name)
        )
        return scored_df, PrecomputedScore(name)

    def importance(self) -> dict[str, float]:
        return dict(
            zip(self.features, self.transformer.featureImportances.toArray().tolist())
        )


@dataclass(frozen=True, kw_only=True)
class MLlibLearner(SingleFitLearner):
    """Wraps any ``pyspark.ml`` probabilistic classifier or regressor that uses the default column names."""

    estimator: Estimator

    def fit_one(self, data: TrainingData, rows: RowSelection) -> Model:
        features = self.features_in(data)
        estimator = self.estimator.copy()
        if data.is_weighted:
            if not estimator.hasParam("weightCol"):
                raise ValueError(f"{type(estimator).__name__} cannot use row weights.")
            estimator.set(estimator.getParam("weightCol"), WEIGHT_COLUMN)
        label_col = col(data.label).cast("double").alias("label")
        train_df = _select_complete_rows(data, self, rows).select(
            label_col, WEIGHT_COLUMN, _assemble_features([col(f) for f in features])
        )
        return MLlibModel(features, estimator.fit(train_df), self.fills_in(data))
