"""Fit individual models on the basic features to score new passengers or inspect the fitted model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from foldwise.functions.randomness import DEFAULT_SEED
from foldwise.learners.gaussian import LinearDiscriminant, NaiveBayes
from foldwise.learners.linear.boosting import LinearBoost
from foldwise.learners.linear.logistic import ElasticNet, Logistic
from foldwise.learners.linear.svm import LinearSvm
from foldwise.learners.trees.exact import (
    Node,
    boost_stumps,
    conditional_tree,
    fit_pruned_gini_tree,
)
from foldwise.learning.base import Learner, Model
from foldwise.learning.data import TrainingData
from foldwise.learning.rows import ALL_ROWS, Folds
from foldwise.learning.scoring import score
from foldwise.learning.tuning import SearchSpec, tune
from foldwise.operators.joins import lookup_join
from foldwise.operators.moments import column_stats
from foldwise.operators.neighbours import knn_join, neighbour_means
from foldwise.operators.resampling import with_folds
from foldwise.plans.passengers import (
    BASIC_FEATURES,
    KEY,
    LABEL,
    COMBINED_KEY,
    load_train,
    pooled,
    load_test,
)
from foldwise.plans.runs import with_prediction
from foldwise.sources.outputs import OutputFolder, create_summary_df


def _complete(df: DataFrame) -> DataFrame:
    return df.dropna(subset=list(BASIC_FEATURES))


def _fit(spark: SparkSession, data_dir: str, learner: Learner) -> Model:
    with TrainingData(load_train(spark, data_dir), KEY, LABEL, BASIC_FEATURES) as data:
        return learner.fit(data)


def _predict_test_rows(spark: SparkSession, data_dir: str, model: Model) -> DataFrame:
    scored_df = score(load_test(spark, data_dir), {"probability": model})
    return with_prediction(scored_df.select(KEY, "probability"))


def fit_logistic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a logistic regression, write its coefficients and score the test set. Rows with missing features get null."""
    model = _fit(spark, data_dir, Logistic())
    OutputFolder.for_job(spark, "fit_logistic", out_dir).write_report(
        "coefficients", model.coefficient_report()
    )
    return _predict_test_rows(spark, data_dir, model)


def fit_lda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear discriminant model and score the test set. Rows with missing features get null."""
    return _predict_test_rows(
        spark, data_dir, _fit(spark, data_dir, LinearDiscriminant())
    )


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Gaussian naive Bayes and score every test row using its non-null features."""
    return _predict_test_rows(spark, data_dir, _fit(spark, data_dir, NaiveBayes()))


def fit_linear_svm(spark: SparkSession, data_dir: str, cost: float = 1.0) -> DataFrame:
    """Fit a linear SVM and return the margin and probability for every train and test row."""
    model = _fit(spark, data_dir, LinearSvm(cost=cost))
    scored_df = score(pooled(spark, data_dir), {"probability": model})
    return scored_df.select(
        *COMBINED_KEY, expr(model.plane.log_odds_sql()).alias("margin"), "probability"
    )


def fit_elastic_net(
    spark: SparkSession,
    data_dir: str,
    penalties: Sequence[float] = (0.1, 0.01, 0.001),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return standardized elastic net coefficients for nine mixing ratios, flagging each one's best penalty by CV loss."""
    folds = Folds(("fold_1",), 5)
    train_df = with_folds(
        _complete(load_train(spark, data_dir)), KEY, LABEL, folds.sizes, seed
    )
    grids = [
        [
            ElasticNet(mixing=mixing_tenths / 10, penalty=penalty)
            for penalty in penalties
        ]
        for mixing_tenths in range(1, 10)
    ]
    search_specs = [SearchSpec(grid, folds.resamples(), "log_loss") for grid in grids]
    with TrainingData(
        train_df, KEY, LABEL, BASIC_FEATURES, folds.columns, seed=seed
    ) as data:
        tuning_results = tune(data, search_specs)
    rows = (
        (
            mixing_tenths,
            candidate_idx + 1,
            term,
            coefficient,
            candidate_idx == result.best,
        )
        for mixing_tenths, result in enumerate(tuning_results, start=1)
        for candidate_idx in range(len(penalties))
        for term, coefficient in result.models[candidate_idx, ALL_ROWS]
        .standardised()
        .items()
    )
    schema = "mixing_tenths int, penalty_no int, term string, coefficient double, chosen boolean"
    return create_summary_df(spark, rows, schema)


def fit_linear_boost(spark: SparkSession, data_dir: str, steps: int = 100) -> DataFrame:
    """Fit a linear logistic model by componentwise boosting and return one row per step."""
    with TrainingData(
        _complete(load_train(spark, data_dir)), KEY, LABEL, BASIC_FEATURES
    ) as data:
        boosting_path = LinearBoost(steps=steps).path(data)
    rows = ((step_no, *step) for step_no, step in enumerate(boosting_path, start=1))
    return create_summary_df(
        spark, rows, "step_no int, term string, coefficient double, loss double"
    )


def _build_node_table(spark: SparkSession, nodes: dict[int, Node]) -> DataFrame:
    rows = (
        (node_no, node.feature, node.cut, node.n, node.n_positive)
        for node_no, node in sorted(nodes.items())
    )
    return create_summary_df(
        spark,
        rows,
        "node_no int, feature string, cut double, n bigint, n_positive bigint",
    )


def fit_tree_pruned(
    spark: SparkSession, data_dir: str, complexity: float = 0.001
) -> DataFrame:
    """Fit a Gini decision tree with exact splits, apply cost-complexity pruning and return its nodes."""
    return _build_node_table(
        spark,
        fit_pruned_gini_tree(
            load_train(spark, data_dir), LABEL, BASIC_FEATURES, complexity
        ),
    )


def fit_conditional_tree(
    spark: SparkSession, data_dir: str, significance: float = 0.05
) -> DataFrame:
    """Fit a conditional inference tree, splitting only on significant associations, and return its nodes."""
    return _build_node_table(
        spark,
        conditional_tree(
            load_train(spark, data_dir), LABEL, BASIC_FEATURES, significance
        ),
    )


def fit_logit_boost(spark: SparkSession, data_dir: str, stumps: int = 31) -> DataFrame:
    """Fit decision stumps with exact splits by Newton boosting and return one row per stump."""
    fitted_stumps = boost_stumps(
        load_train(spark, data_dir), LABEL, BASIC_FEATURES, stumps
    )
    return create_summary_df(
        spark,
        (
            (round_no, *astuple(stump))
            for round_no, stump in enumerate(fitted_stumps, start=1)
        ),
        "round_no int, feature string, cut double, left_value double, right_value double, loss double",
    )


def _load_knn_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, dict[str, float]]:
    """Return test and train rows with no missing features, and the training standard deviations that scale distances."""
    train_df = _complete(load_train(spark, data_dir))
    scales = {
        feature: stats.scale
        for feature, stats in column_stats(train_df, BASIC_FEATURES).items()
    }
    return _complete(load_test(spark, data_dir)), train_df, scales


def fit_knn(
    spark: SparkSession, data_dir: str, k_values: Sequence[int] = (20, 30, 40, 50)
) -> DataFrame:
    """Score test rows by exact k-nearest-neighbor voting for each k in ``k_values``."""
    test_df, train_df, scales = _load_knn_inputs(spark, data_dir)
    votes_df = neighbour_means(
        test_df, train_df, scales, [LABEL], k_values
    ).withColumnRenamed(LABEL, "probability")
    queries_df = load_test(spark, data_dir).select(
        KEY, *scales, explode(lit(list(k_values))).alias("k")
    )
    return (
        lookup_join(queries_df, votes_df, [*scales, "k"], [KEY])
        .drop(*scales)
        .fillna(0, ["n_neighbours"])
    )


def approx_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, reach: float = 0.5
) -> DataFrame:
    """Find each test row's approximate nearest training neighbors, pruning regions unlikely to contain a closer one."""
    test_df, train_df, scales = _load_knn_inputs(spark, data_dir)
    return knn_join(test_df, train_df, KEY, scales, k, reach)
