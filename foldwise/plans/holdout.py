"""Jobs that train on 80% of the labelled passengers and score the 20% holdout and the test set.

Tree-based jobs discretise each feature into at most ``max_bins`` bins. Extra keyword arguments, such as
``trees``, ``rounds`` or ``depth``, override the learners' hyperparameters.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from foldwise.functions.randomness import DEFAULT_SEED
from foldwise.functions.text import blank_to_null
from foldwise.functions.values import clip
from foldwise.learners.catalog import learner_named
from foldwise.learners.neural import NeuralNet
from foldwise.learners.trees.boosting import (
    AdaBoost,
    GainTrees,
    GradientBoost,
    NewtonBoost,
)
from foldwise.learners.trees.forests import (
    BaggedTrees,
    ConditionalForest,
    DepthLimitedTree,
    ExtraTrees,
    RandomForest,
    WeightedForest,
)
from foldwise.learning.base import FitRequest, Learner, Model, fit_all
from foldwise.learning.bins import DEFAULT_BINS, DEFAULT_LEVELS
from foldwise.learning.data import TrainingData
from foldwise.learning.rows import ALL_ROWS, Folds
from foldwise.learning.scoring import permutation_importance, score
from foldwise.learning.tuning import SelfTuningLearner
from foldwise.operators.encoding import LevelTable, index_levels
from foldwise.operators.joins import lookup_join
from foldwise.operators.moments import column_stats
from foldwise.operators.resampling import with_folds, with_splits
from foldwise.operators.reshaping import stack
from foldwise.plans.passengers import (
    BASIC_FEATURES,
    CATEGORICAL_COLUMNS,
    KEY,
    LABEL,
    CONTINUOUS_COLUMNS,
    NUMERIC_COLUMNS,
    load_train,
    load_test,
    with_categories,
)
from foldwise.preprocessing.components import fit_pca
from foldwise.preprocessing.imputation import fit_median_imputer
from foldwise.runtime import run_concurrently, materialize, ensure_min_partitions
from foldwise.sources.outputs import OutputFolder, create_summary_df

TRAIN_FRACTION = 0.8
FOREST_PARAMS = {"trees": 50, "depth": 8, "min_leaf": 5}

_TRAIN_FILTER = "role = 'fitted'"


def _assign_split_roles(
    train_df: DataFrame, test_df: DataFrame, stratify_by: str | None, seed: int
) -> DataFrame:
    """Union the train and test rows, setting ``role`` to ``fitted``, ``holdout`` or ``test``."""
    split_df = with_splits(
        train_df, KEY, stratify_by, {"in_train_80": TRAIN_FRACTION}, seed
    )
    labelled_df = split_df.withColumn(
        "role", expr("if(in_train_80, 'fitted', 'holdout')")
    ).drop("in_train_80")
    return stack([labelled_df, test_df.withColumn("role", lit("test"))])


def _load_split_passengers(
    spark: SparkSession, data_dir: str, seed: int, fill_gaps: bool = True
) -> DataFrame:
    df = _assign_split_roles(
        load_train(spark, data_dir), load_test(spark, data_dir), LABEL, seed
    )
    return (
        fit_median_imputer(df.filter(_TRAIN_FILTER), CONTINUOUS_COLUMNS).transform(df)
        if fill_gaps
        else df
    )


def _score_holdout_and_test(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    return score(df.filter(f"NOT {_TRAIN_FILTER}"), models).select("role", KEY, *models)


def _fit_and_score(
    df: DataFrame,
    learners: Mapping[str, Learner],
    out: OutputFolder,
    seed: int,
    max_bins: int,
    settings: Mapping,
) -> DataFrame:
    """Fit the learners together, save the models and feature importances, and score the holdout and test rows."""
    fit_requests = [
        FitRequest(replace(learner, **settings)) for learner in learners.values()
    ]
    with TrainingData(
        df.filter(_TRAIN_FILTER),
        KEY,
        LABEL,
        BASIC_FEATURES,
        seed=seed,
        max_bins=max_bins,
    ) as data:
        models = dict(zip(learners, fit_all(data, fit_requests)))
    out.save("models", models)
    out.write_report(
        "importance",
        ({"model": name} | model.importance() for name, model in models.items()),
    )
    return _score_holdout_and_test(df, models)


def fit_random_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    max_bins: int = DEFAULT_BINS,
    **settings: Any,
) -> DataFrame:
    """Score with a random forest that samples two features per split, and with plain bagged trees."""
    learners = {
        "random_forest": RandomForest(features_per_split=2, **FOREST_PARAMS),
        "bagged_trees": BaggedTrees(**FOREST_PARAMS),
    }
    out = OutputFolder.for_job(spark, "fit_random_forest", out_dir)
    return _fit_and_score(
        _load_split_passengers(spark, data_dir, seed),
        learners,
        out,
        seed,
        max_bins,
        settings,
    )


def fit_extra_trees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    max_bins: int = DEFAULT_BINS,
    **settings: Any,
) -> DataFrame:
    """Score with extremely randomised trees, which choose split thresholds at random."""
    learners = {"probability": ExtraTrees(features_per_split=3, **FOREST_PARAMS)}
    out = OutputFolder.for_job(spark, "fit_extra_trees", out_dir)
    return _fit_and_score(
        _load_split_passengers(spark, data_dir, seed),
        learners,
        out,
        seed,
        max_bins,
        settings,
    )


def fit_conditional_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    max_bins: int = DEFAULT_BINS,
    **settings: Any,
) -> DataFrame:
    """Score with a conditional inference forest, which selects split features by an association test."""
    learners = {"probability": ConditionalForest(features_per_split=3, **FOREST_PARAMS)}
    out = OutputFolder.for_job(spark, "fit_conditional_forest", out_dir)
    return _fit_and_score(
        _load_split_passengers(spark, data_dir, seed, fill_gaps=False),
        learners,
        out,
        seed,
        max_bins,
        settings,
    )


def fit_weighted_subspace_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    max_bins: int = DEFAULT_BINS,
    **settings: Any,
) -> DataFrame:
    """Score with a weighted subspace forest, which samples informative features more often."""
    learners = {"probability": WeightedForest(features_per_split=3, **FOREST_PARAMS)}
    out = OutputFolder.for_job(spark, "fit_weighted_subspace_forest", out_dir)
    return _fit_and_score(
        _load_split_passengers(spark, data_dir, seed, fill_gaps=False),
        learners,
        out,
        seed,
        max_bins,
        settings,
    )


def fit_newton_boost(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    max_bins: int = DEFAULT_BINS,
    **settings: Any,
) -> DataFrame:
    """Score with second-order boosted trees after the first and last rounds. Nulls are not imputed."""
    rounds = settings.pop("rounds", NewtonBoost.rounds)
    learners = {
        "first_probability": NewtonBoost(rounds=1),
        "probability": NewtonBoost(rounds=rounds),
    }
    out = OutputFolder.for_job(spark, "fit_newton_boost", out_dir)
    return _fit_and_score(
        _load_split_passengers(spark, data_dir, seed, fill_gaps=False),
        learners,
        out,
        seed,
        max_bins,
        settings,
    )


def fit_gbm(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    max_bins: int = DEFAULT_BINS,
    **settings: Any,
) -> DataFrame:
    """Score with stochastic gradient-boosted trees."""
    learners = {"probability": GradientBoost()}
    out = OutputFolder.for_job(spark, "fit_gbm", out_dir)
    return _fit_and_score(
        _load_split_passengers(spark, data_dir, seed, fill_gaps=False),
        learners,
        out,
        seed,
        max_bins,
        settings,
    )


def fit_adaboost(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    max_bins: int = DEFAULT_BINS,
    **settings: Any,
) -> DataFrame:
    """Score with AdaBoost, which boosts trees by reweighting misclassified rows."""
    learners = {"probability": AdaBoost()}
    out = OutputFolder.for_job(spark, "fit_adaboost", out_dir)
    return _fit_and_score(
        _load_split_passengers(spark, data_dir, seed, fill_gaps=False),
        learners,
        out,
        seed,
        max_bins,
        settings,
    )


def fit_gain_ratio_trees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    max_bins: int = DEFAULT_BINS,
    **settings: Any,
) -> DataFrame:
    """Score with a single pruned gain-ratio tree and with a boosted ensemble of them."""
    learners = {"single_tree": GainTrees(rounds=1), "probability": GainTrees()}
    out = OutputFolder.for_job(spark, "fit_gain_ratio_trees", out_dir)
    return _fit_and_score(
        _load_split_passengers(spark, data_dir, seed, fill_gaps=False),
        learners,
        out,
        seed,
        max_bins,
        settings,
    )


def fit_category_ensembles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    categories: Sequence[str] = CATEGORICAL_COLUMNS,
    seed: int = DEFAULT_SEED,
    max_bins: int = DEFAULT_BINS,
    max_levels: int = DEFAULT_LEVELS,
) -> DataFrame:
    """Score with a deep tree, two forests and two boosted models, using subset splits on categorical features.

    Levels not seen in training are treated as missing.
    """
    out = OutputFolder.for_job(spark, "fit_category_ensembles", out_dir)
    learners = {
        "deep_tree": DepthLimitedTree(depth=30, min_leaf=50),
        "random_forest": RandomForest(),
        "cond_forest": ConditionalForest(),
        "newton_boost": NewtonBoost(),
        "gain_trees": GainTrees(rounds=5),
    }
    code_columns = [f"{category}_code" for category in categories]
    df = materialize(
        with_categories(
            ensure_min_partitions(
                _load_split_passengers(spark, data_dir, seed, fill_gaps=False), KEY
            )
        )
    )
    levels = LevelTable.of(
        out.write_table("levels", index_levels(df.filter(_TRAIN_FILTER), categories))
    )
    df = levels.encode(df, ["role", KEY], categories)
    settings = {
        "seed": seed,
        "max_bins": max_bins,
        "categories": code_columns,
        "max_levels": max_levels,
    }
    with TrainingData(
        df.filter(_TRAIN_FILTER),
        KEY,
        LABEL,
        [*NUMERIC_COLUMNS, *code_columns],
        **settings,
    ) as data:
        models = dict(
            zip(
                learners,
                fit_all(data, [FitRequest(learner) for learner in learners.values()]),
            )
        )
    out.save("models", models)
    out.write_report(
        "importance",
        ({"model": name} | model.importance() for name, model in models.items()),
    )
    return _score_holdout_and_test(df, models)


def shuffled_feature_importance(
    spark: SparkSession,
    data_dir: str,
    model: str = "naive_bayes",
    shuffles: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute model-agnostic permutation importance: the drop in holdout AUC when each feature is shuffled."""
    df = (
        _load_split_passengers(spark, data_dir, seed)
        .filter("role != 'test'")
        .withColumn("is_fitted", expr(_TRAIN_FILTER))
    )
    with TrainingData(df, KEY, LABEL, BASIC_FEATURES, ["is_fitted"], seed=seed) as data:
        fitted_model = learner_named(model).fit(data, ALL_ROWS.only("is_fitted", True))
        auc_losses = permutation_importance(
            data, fitted_model, ALL_ROWS.only("is_fitted", False), shuffles=shuffles
        )
    rows = ((feature, auc_losses.get(feature, 0.0)) for feature in BASIC_FEATURES)
    return create_summary_df(spark, rows, "feature string, auc_loss double")


def fit_neural_net(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Score with two tuned networks, one on standardised features and one on their principal components."""
    df = _load_split_passengers(spark, data_dir, seed)
    folds = Folds(("tuning_fold",), 3)
    pca = fit_pca(df.filter(_TRAIN_FILTER), BASIC_FEATURES)
    df = pca.transform(df)
    feature_sets = {
        "probability": BASIC_FEATURES,
        "pca_probability": tuple(pca.outputs),
    }
    tuner = SelfTuningLearner(learner=NeuralNet(), folds=folds, grid_size=2)
    train_df = with_folds(df.filter(_TRAIN_FILTER), KEY, LABEL, folds.sizes, seed)
    with TrainingData(
        train_df, KEY, LABEL, [*BASIC_FEATURES, *pca.outputs], folds.columns, seed=seed
    ) as data:
        models = fit_all(
            data,
            [
                FitRequest(replace(tuner, features=features))
                for features in feature_sets.values()
            ],
        )
    return _score_holdout_and_test(df, dict(zip(feature_sets, models)))


def custom_learner(
    spark: SparkSession,
    data_dir: str,
    learner: Learner = RandomForest(),
    grid: Sequence[Learner] | None = None,
    metric: str = "accuracy",
    positive_weight: float = 3.0,
    seed: int = DEFAULT_SEED,
    max_bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Tune and score ``learner`` twice: unweighted, and with survivors weighted by ``positive_weight``."""
    df = _load_split_passengers(spark, data_dir, seed)
    folds = Folds(("tuning_fold",), 5)
    tuner = SelfTuningLearner(
        learner=learner, candidates=grid and tuple(grid), folds=folds, metric=metric
    )
    train_df = with_folds(df.filter(_TRAIN_FILTER), KEY, LABEL, folds.sizes, seed)
    train_df = train_df.withColumn(
        "weight", when(col(LABEL) == 1, positive_weight).otherwise(1.0)
    )

    def fit(weight_column: str | None) -> Model:
        with TrainingData(
            train_df,
            KEY,
            LABEL,
            BASIC_FEATURES,
            folds.columns,
            weight_column,
            seed,
            max_bins,
        ) as data:
            return tuner.fit(data)

    unweighted_model, weighted_model = run_concurrently(
        spark, [partial(fit, None), partial(fit, "weight")]
    )
    return _score_holdout_and_test(
        df, {"plain": unweighted_model, "weighted": weighted_model}
    )


def fit_regression(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    max_bins: int = DEFAULT_BINS,
    **settings: Any,
) -> DataFrame:
    """Predict fares with a tuned regression forest, with sample weights that sum to 1 per ticket."""
    out = OutputFolder.for_job(spark, "fit_regression", out_dir)
    folds = Folds(("tuning_fold",), 5)
    categories = ["sex", "embarked"]
    features = ["pclass", "sex_code", "age", "sibsp", "parch", "embarked_code"]
    df = _assign_split_roles(
        load_train(spark, data_dir).dropna(subset=["fare"]),
        load_test(spark, data_dir),
        None,
        seed,
    )
    train_df = df.filter(_TRAIN_FILTER).withColumn(
        "ticket", blank_to_null(col("ticket"))
    )

    def add_folds_and_weights() -> DataFrame:
        ticket_counts_df = (
            train_df.dropna(subset=["ticket"])
            .groupBy("ticket")
            .count()
            .filter("count > 1")
        )
        joined_df = lookup_join(
            with_folds(train_df, KEY, None, folds.sizes, seed),
            ticket_counts_df,
            ["ticket"],
            [KEY],
        )
        return joined_df.withColumn("weight", expr("1 / ifnull(count, 1)"))

    weighted_df, levels, stats = run_concurrently(
        spark,
        [
            add_folds_and_weights,
            partial(LevelTable.fit, train_df, categories),
            partial(column_stats, train_df, ["fare"]),
        ],
    )
    encoded_df = levels.encode(weighted_df, [KEY], categories)
    examples_df = materialize(
        encoded_df.select(KEY, "fare", "weight", *features, *folds.columns)
    )
    with TrainingData(
        examples_df, KEY, "fare", features, folds.columns, "weight", seed, max_bins
    ) as data:
        model = SelfTuningLearner(
            learner=replace(RandomForest(min_leaf=5), **settings),
            folds=folds,
            metric="rmse",
        ).fit(data)
    report_fields = ("settings", "rmse", "is_best")
    out.write_report(
        "candidates",
        (
            {name: candidate[name] for name in report_fields}
            for candidate in model.candidates
        ),
    )
    scored_df = _score_holdout_and_test(
        levels.encode(df, [KEY], categories), {"prediction": model}
    )
    return scored_df.withColumn(
        "prediction", clip(col("prediction"), stats["fare"].low, stats["fare"].high)
    )
