"""Tests for learners, hyperparameter tuning and feature selection on small synthetic datasets."""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from foldwise.functions.keyed_draws import KeyedRandom
from foldwise.learners.gaussian import LinearDiscriminant, NaiveBayes
from foldwise.learners.linear.logistic import ElasticNet, Logistic
from foldwise.learners.linear.quadratic import minimise_quadratic
from foldwise.learners.mllib import MLlibLearner
from foldwise.learners.neural import NeuralNet
from foldwise.learners.trees import boosting, sampling
from foldwise.learners.trees.boosting import (
    AdaBoost,
    GainTrees,
    GradientBoost,
    LogitBoost,
    NewtonBoost,
)
from foldwise.learners.trees.forests import (
    ConditionalTree,
    DepthLimitedTree,
    PrunedTree,
    RandomForest,
)
from foldwise.learning.base import FitRequest, Learner, PrecomputedScore, fit_all
from foldwise.learning.data import TrainingData
from foldwise.learning.filling import MedianImputedLearner
from foldwise.learning.rows import ALL_ROWS, Folds, out_of_bag_resamples
from foldwise.learning.scoring import (
    ScoringRequest,
    evaluate_models,
    permutation_importance,
    score,
)
from foldwise.learning.tuning import SearchSpec, SelfTuningLearner, tune
from foldwise.operators import blocks
from foldwise.selection.subset_trees import compute_subset_accuracies
from foldwise.stages import ChainStage, LearnerStage
from tests.support import (
    assert_close,
    auc,
    fit_reference_logistic_regression,
    logit,
    sigmoid,
    add_intercept,
)

FEATURES = ("a", "b", "c")
FOLDS = Folds(("fold",), 3)


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    """Low-cardinality features, so binning is lossless. ``c`` is noise; ``gappy`` is mostly missing for class 1."""
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {
            "id": range(1_500),
            **{f: rng.integers(n, size=1_500) for f, n in zip(FEATURES, (4, 12, 6))},
        }
    )
    y = (rng.random(1_500) < sigmoid(pdf.a - 0.35 * pdf.b)).astype(int)
    c_with_nulls = pdf.c.where(rng.random(1_500) > 0.1 + 0.7 * y)
    return pdf.assign(
        y=y,
        gappy=c_with_nulls,
        fold=pdf.id % 3 + 1,
        w=rng.integers(1, 4, size=1_500),
        same=0.1,
    )


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows).replace(float("nan"), None).cache()


@pytest.fixture(scope="module")
def data(frame):
    with TrainingData(frame, "id", "y", FEATURES, FOLDS.columns) as training_data:
        yield training_data


def collect_predictions(frame, **models) -> pd.DataFrame:
    return score(frame, models).toPandas().sort_values("id", ignore_index=True)


def fit_reference_tree(
    x: np.ndarray, weight, target, depth: int, min_leaf: float, penalty: float = 0
) -> np.ndarray:
    """Fit a tree by exhaustive split search and return each row's leaf ID."""

    def node_score(mask: np.ndarray) -> float:
        return target[mask].sum() ** 2 / (weight[mask].sum() + penalty)

    split_masks = [
        values <= threshold for values in x.T for threshold in np.unique(values)
    ]
    split_masks = [
        mask
        for mask in split_masks
        if min(weight[mask].sum(), weight[~mask].sum()) >= min_leaf
    ]
    left = max(
        split_masks, key=lambda mask: node_score(mask) + node_score(~mask), default=None
    )
    leaves = np.zeros(len(x), int)
    if (
        depth
        and left is not None
        and node_score(left) + node_score(~left) > node_score(left | ~left) + 1e-9
    ):
        for i, mask in enumerate((left, ~left)):
            leaves[mask] = (
                2
                * fit_reference_tree(
                    x[mask], weight[mask], target[mask], depth - 1, min_leaf, penalty
                )
                + i
            )
    return leaves


def sum_by_leaf(leaves: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(leaves, values)[leaves]


def test_trees_truncated_from_shared_tree_match_reference(data, frame, rows):
    models = fit_all(
        data,
        [FitRequest(DepthLimitedTree(depth=depth, min_leaf=40)) for depth in (1, 3)],
    )
    predictions = collect_predictions(frame, shallow=models[0], deep=models[1])
    ones = np.ones(len(rows))
    y = rows.y.to_numpy()
    for name, depth in (("shallow", 1), ("deep", 3)):
        leaves = fit_reference_tree(rows[list(FEATURES)].to_numpy(), ones, y, depth, 40)
        assert_close(
            predictions[name], sum_by_leaf(leaves, y) / sum_by_leaf(leaves, ones)
        )


def test_boosters_match_reference_across_checkpoints(data, frame, rows, monkeypatch):
    monkeypatch.setattr(boosting, "PASSES_PER_CHECKPOINT", 3)
    params = {"rounds": 4, "depth": 2, "min_leaf": 10, "step": 0.5}
    learners = {
        "newton": NewtonBoost(penalty=2, min_gain=0, **params),
        "gradient": GradientBoost(subsample=1, **params),
        "ada": AdaBoost(**params),
    }
    predictions = collect_predictions(
        frame,
        **dict(
            zip(
                learners,
                fit_all(data, [FitRequest(learner) for learner in learners.values()]),
            )
        ),
    )
    x = rows[list(FEATURES)].to_numpy()
    y = rows.y.to_numpy()
    ones = np.ones(len(rows))
    margins = {name: np.zeros(len(rows)) for name in learners}
    for _ in range(4):
        p = sigmoid(margins["newton"])
        leaves = fit_reference_tree(x, p * (1 - p), y - p, 2, 10, penalty=2)
        margins["newton"] += (
            0.5 * sum_by_leaf(leaves, y - p) / (sum_by_leaf(leaves, p * (1 - p)) + 2)
        )
        p = sigmoid(margins["gradient"])
        leaves = fit_reference_tree(x, ones, y - p, 2, 10)
        margins["gradient"] += (
            0.5 * sum_by_leaf(leaves, y - p) / sum_by_leaf(leaves, p * (1 - p))
        )
        weight = np.exp((0.5 - y) * margins["ada"])
        weight /= weight.mean()
        votes = (
            sum_by_leaf(
                fit_reference_tree(x, weight, weight * y, 2, 10), weight * (y - 0.5)
            )
            >= 0
        )
        margins["ada"] += (
            0.5 * (2 * votes - 1) * logit(np.average(votes == y, weights=weight))
        )
    for name, margin in margins.items():
        assert_close(predictions[name], sigmoid(margin))


def test_early_stopping_and_pruning_exclude_noise_features(data):
    regularised_learners = [
        ConditionalTree(depth=3),
        PrunedTree(depth=5, complexity=0.02),
        GainTrees(rounds=1, depth=3),
    ]
    *models, root_only = fit_all(
        data,
        [
            FitRequest(learner)
            for learner in [*regularised_learners, PrunedTree(depth=2, complexity=1)]
        ],
    )
    assert [model.features for model in models] == [
        ("a", "b")
    ] * 3 and root_only.features == ()
    assert collect_predictions(data.frame, p=root_only).p.nunique() == 1


def test_lower_confidence_prunes_gain_ratio_tree_further(data, frame):
    less_pruned, more_pruned = fit_all(
        data,
        [
            FitRequest(GainTrees(rounds=1, confidence=confidence))
            for confidence in (0.49, 1e-30)
        ],
    )
    assert len(more_pruned.trees[0].leaves) < len(less_pruned.trees[0].leaves)
    predictions = collect_predictions(frame, bold=less_pruned, wary=more_pruned)
    assert (
        predictions.wary.nunique()
        == len(more_pruned.trees[0].leaves)
        < predictions.bold.nunique()
    )
    labels_by_leaf = predictions.groupby("wary").y
    assert_close(
        predictions.wary,
        (labels_by_leaf.transform("sum") + 1) / (labels_by_leaf.transform("size") + 2),
    )


def test_bootstrap_counts_are_equivalent_to_replicated_rows(frame):
    learners = [Logistic(), DepthLimitedTree(depth=3), LinearDiscriminant()]
    bootstrap_df, (resample,) = frame.withColumn(
        "times", frame.w - 1
    ), out_of_bag_resamples(["times"])
    with TrainingData(bootstrap_df, "id", "y", FEATURES, ["times"]) as training_data:
        weighted_models = fit_all(
            training_data,
            [FitRequest(learner, resample.training) for learner in learners],
        )
    with TrainingData(
        bootstrap_df.selectExpr("*", "explode(array_repeat(0, int(times)))"),
        "id",
        "y",
        FEATURES,
    ) as training_data:
        replicated_models = fit_all(
            training_data, [FitRequest(learner) for learner in learners]
        )
    for weighted_model, replicated_model in zip(weighted_models, replicated_models):
        predictions = collect_predictions(
            frame, by_count=weighted_model, by_copies=replicated_model
        )
        assert_close(predictions.by_count, predictions.by_copies)


def test_random_forest_is_deterministic_given_seed(frame, monkeypatch):
    def fit_predict(df, seed: int, *other_learners: Learner) -> pd.Series:
        with TrainingData(df, "id", "y", FEATURES, seed=seed) as training_data:
            models = fit_all(
                training_data,
                [
                    FitRequest(learner)
                    for learner in (*other_learners, RandomForest(trees=4, depth=3))
                ],
            )
        return collect_predictions(frame, p=models[-1]).p

    expected = fit_predict(frame, 1)
    assert not np.allclose(fit_predict(frame, 2), expected)
    monkeypatch.setattr(blocks, "TASK_BYTES", 1)
    assert_close(
        fit_predict(frame.orderBy("c").repartition(11), 1, DepthLimitedTree(depth=2)),
        expected,
    )


def test_clearing_cache_between_passes_does_not_change_model(spark, frame, monkeypatch):
    original_add_up = blocks.BlockTable.add_up

    def clear_cache_and_aggregate(*args):
        spark.catalog.clearCache()
        return original_add_up(*args)

    def fit_predict() -> pd.Series:
        with TrainingData(frame, "id", "y", FEATURES) as training_data:
            return collect_predictions(
                frame, p=GradientBoost(rounds=2, depth=2).fit(training_data)
            ).p

    monkeypatch.setattr(boosting, "PASSES_PER_CHECKPOINT", 3)
    expected = fit_predict()
    monkeypatch.setattr(blocks.BlockTable, "add_up", clear_cache_and_aggregate)
    assert_close(fit_predict(), expected)


def test_trees_split_on_missing_values(frame, rows):
    with TrainingData(frame, "id", "y", ["gappy", "same"]) as training_data:
        predictions = collect_predictions(
            frame,
            p=DepthLimitedTree(depth=1).fit(training_data),
            boosted=LogitBoost(rounds=2).fit(training_data),
        )
    assert_close(predictions.p, rows.y.groupby(rows.gappy.isna()).transform("mean"))
    assert auc(rows.y, predictions.boosted) > 0.8


def test_logistic_regression_applies_sample_weights_and_drops_collinear_features(
    frame, rows
):
    collinear_df = frame.selectExpr("*", "1e6 + 1000 * (a - b) AS mixed")
    with TrainingData(
        collinear_df, "id", "y", ["same", "a", "b", "mixed", "c"], weight="w"
    ) as training_data:
        model, elastic_net, discriminant = fit_all(
            training_data,
            [
                FitRequest(Logistic()),
                FitRequest(ElasticNet()),
                FitRequest(LinearDiscriminant()),
            ],
        )
    (intercept, a, b, c), _ = fit_reference_logistic_regression(
        add_intercept(rows[list(FEATURES)]), rows.y, rows.w.to_numpy()
    )
    assert_close([model.intercept, *model.coefficients], [intercept, 0, a, b, 0, c])
    assert (
        elastic_net.coefficients[0]
        == discriminant.coefficients[0]
        == discriminant.coefficients[3]
        == 0
    )


def test_batched_fit_matches_individual_fit(data):
    candidates = ElasticNet().grid(334, len(FEATURES))
    requests = [
        FitRequest(candidate, resample.training)
        for candidate in candidates
        for resample in FOLDS.resamples()
    ]
    assert_close(
        fit_all(data, requests)[500].coefficients,
        fit_all(data, [requests[500]])[0].coefficients,
        1e-11,
    )


def test_logistic_regression_handles_perfect_separation(frame, rows):
    with TrainingData(
        frame.selectExpr("id", "b", "int(b > 5) AS y"), "id", "y", ["b"]
    ) as training_data:
        predictions = collect_predictions(
            frame, p=Logistic(tolerance=1e-3).fit(training_data)
        )
    np.testing.assert_allclose(predictions.p, rows.b > 5, atol=1e-3)


def test_executor_side_evaluation_matches_sql_scoring(frame, rows):
    base_learners = Logistic(), LinearDiscriminant(), NaiveBayes()
    learners = [
        MedianImputedLearner(learner=learner, columns=("gappy",))
        for learner in base_learners
    ]
    resample = FOLDS.resamples()[0]
    with TrainingData(
        frame, "id", "y", ["a", "b", "gappy"], FOLDS.columns
    ) as training_data:
        models = fit_all(
            training_data,
            [
                FitRequest(learner, resample.training)
                for learner in [*learners, NaiveBayes(), Logistic()]
            ],
        )
        metrics = evaluate_models(
            training_data,
            [ScoringRequest(model, resample.held_out) for model in models],
        )
    predictions = collect_predictions(
        frame.where("fold = 1"), **{f"p{i}": model for i, model in enumerate(models)}
    )
    assert [model_metrics["n"] for model_metrics in metrics] == [500] * 4 + [
        predictions.gappy.count()
    ]
    for i, model_metrics in enumerate(metrics):
        y, p = predictions[["y", f"p{i}"]].dropna().to_numpy().T
        expected = [
            np.mean((p >= 0.5) == y),
            -np.log(np.abs(1 - y - p)).mean(),
            np.sqrt(np.mean((y - p) ** 2)),
        ]
        assert_close(
            [
                model_metrics["accuracy"],
                model_metrics["log_loss"],
                model_metrics["rmse"],
            ],
            expected,
        )
        assert model_metrics["auc"] == pytest.approx(auc(y, p), abs=1e-9)


def test_evaluation_on_other_data_uses_training_bins(data, frame):
    model = DepthLimitedTree().fit(data)
    eval_df = frame.where("b > 4")
    with TrainingData(eval_df, "id", "y", FEATURES) as eval_data:
        (metrics,) = evaluate_models(eval_data, [ScoringRequest(model)])
    assert_close(
        metrics["accuracy"],
        collect_predictions(eval_df, p=model).eval("(p >= 0.5) == y").mean(),
    )


def test_classifier_rejects_non_binary_labels(frame):
    with TrainingData(frame, "id", "c", ["a"]) as training_data, pytest.raises(
        PythonException, match="label of 0 or 1"
    ):
        Logistic().fit(training_data)


def test_neural_net_learns_xor(frame, rows):
    xor_df = frame.selectExpr("id", "a", "b", "c", "int((a > 1) != (b > 5)) AS y")
    with TrainingData(xor_df, "id", "y", FEATURES) as training_data:
        network = NeuralNet(hidden_units=6).fit(training_data)
        importance = permutation_importance(training_data, network)
    assert (
        auc((rows.a > 1) != (rows.b > 5), collect_predictions(xor_df, p=network).p)
        > 0.98
    )
    assert min(importance["a"], importance["b"]) > 0.3 > 0.02 > importance["c"]


def test_neural_net_warns_when_not_converged(data):
    with pytest.warns(UserWarning, match="did not converge"):
        NeuralNet(max_passes=2).fit(data)


def test_mllib_learner_supports_tuning_and_scoring(data, frame, rows):
    estimators = (
        LogisticRegression(regParam=penalty, maxIter=15) for penalty in (5.0, 0.0)
    )
    candidates = tuple(MLlibLearner(estimator=estimator) for estimator in estimators)
    first_fold = Folds(("fold",), 1)
    model = SelfTuningLearner(
        learner=candidates[0],
        candidates=candidates,
        folds=first_fold,
        metric="log_loss",
    ).fit(data)
    coefficients, _ = fit_reference_logistic_regression(
        add_intercept(rows[list(FEATURES)]), rows.y
    )
    assert model.winner == candidates[1]
    assert_close(
        collect_predictions(frame, p=model).p,
        sigmoid(add_intercept(rows[list(FEATURES)]) @ coefficients),
        1e-3,
    )


def test_fitted_pipeline_round_trips_through_mllib_persistence(frame, rows, tmp_path):
    columns = ["a", "gappy"]
    stages = [
        ChainStage("id", columns, ["median_fill", "center"]),
        LearnerStage(Logistic(), "id", "y", columns),
    ]
    Pipeline(stages=stages).fit(frame).save(str(tmp_path / "model"))
    predictions = (
        PipelineModel.load(str(tmp_path / "model"))
        .transform(frame)
        .toPandas()
        .sort_values("id")
    )
    design_matrix = add_intercept(rows[columns].fillna(rows.gappy.median()))
    assert_close(
        predictions.probability,
        sigmoid(
            design_matrix @ fit_reference_logistic_regression(design_matrix, rows.y)[0]
        ),
    )


@dataclass(frozen=True, kw_only=True)
class PassthroughLearner(Learner):
    """A custom learner that uses an existing column as its prediction."""

    column: str

    @staticmethod
    def fit_many(data, requests):
        return [PrecomputedScore(learner.column) for learner, _ in requests]


def test_tuning_supports_exhaustive_adaptive_and_one_standard_error_search(frame):
    scores_df = frame.selectExpr(
        *("id", "y", "id % 8 + 1 AS part", "c / 6 AS noise"),
        "1 / (1 + exp(0.35 * b - a)) AS truth",
        "if(id = 0, 1 - y, truth) AS nearly",
    )
    candidates = [
        PassthroughLearner(column=column) for column in ("noise", "nearly", "truth")
    ]
    base_spec = SearchSpec(candidates, Folds(("part",), 8).resamples(), "rmse")
    with TrainingData(
        scores_df, "id", "y", ["noise", "nearly", "truth"], ["part"]
    ) as training_data:
        results = tune(
            training_data,
            [
                base_spec,
                replace(base_spec, adaptive=True),
                replace(base_spec, one_standard_error=True),
            ],
        )
    assert [result.best for result in results] == [2, 2, 1]
    assert [row["dropped_after"] for row in results[1].candidate_report()] == [
        5,
        None,
        None,
    ]
    assert (0, base_spec.resamples[5].training) not in results[1].models


def test_subset_accuracies_match_separately_fitted_trees(data):
    resample = FOLDS.resamples()[1]
    subsets = [("a",), ("c",), ("b", "c"), ("a", "c"), FEATURES]
    feature_masks = np.array(
        [[feature in subset for feature in FEATURES] for subset in subsets]
    )
    (accuracies,) = compute_subset_accuracies(
        data, [(resample, feature_masks)], depth=3, min_leaf=7
    )
    trees = [
        DepthLimitedTree(features=subset, depth=depth)
        for subset in subsets
        for depth in (1, 2, 3)
    ]
    requests = [FitRequest(tree, resample.training) for tree in trees]
    metrics = evaluate_models(
        data,
        [ScoringRequest(model, resample.held_out) for model in fit_all(data, requests)],
    )
    assert_close(
        accuracies.ravel(), [model_metrics["accuracy"] for model_metrics in metrics]
    )


def test_rejects_invalid_fit_requests(data):
    for learner, rows, message in [
        (RandomForest(features_per_split=4), ALL_ROWS, "4 of 3"),
        (DepthLimitedTree(depth=40), ALL_ROWS, "depth"),
        (Logistic(features=("z",)), ALL_ROWS, "no feature"),
        (Logistic(), ALL_ROWS.only("fold", 9), "no complete rows"),
    ]:
        with pytest.raises(ValueError, match=message):
            learner.fit(data, rows)


@pytest.mark.parametrize("count", [0, 1, 15, 16, 31, 32, 85, 86, 10**9])
def test_per_cell_sampling_matches_per_row_mean_and_variance(count):
    rng = KeyedRandom.of(np.arange(50_000), 0)
    counts = np.full(50_000, count)
    bootstrap = sampling.bootstrap_counts(rng, counts, 2)
    subsample = sampling.subsample_counts(rng, counts, 0.25)
    expected = [count, count, count / 4, count * 3 / 16]
    actual = [bootstrap.mean(), bootstrap.var(), subsample.mean(), subsample.var()]
    np.testing.assert_allclose(actual, expected, rtol=0.03)


@settings(deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.sampled_from(["free", "non_negative", "simplex"]),
    st.sampled_from([0, 0.3, 3]),
)
def test_no_feasible_perturbation_improves_quadratic_solution(seed, bounds, penalty):
    rng = np.random.default_rng(seed)
    design_matrix = rng.normal(size=(12, 5))
    design_matrix[:, 4] = design_matrix[:, 0] if seed % 2 else design_matrix[:, 4]
    hessian = design_matrix.T @ design_matrix
    linear_term = design_matrix.T @ rng.normal(size=12)

    def objective(x: np.ndarray) -> float:
        return x @ hessian @ x / 2 - linear_term @ x + penalty * np.abs(x).sum()

    def enforce_bounds(x: np.ndarray) -> np.ndarray:
        return (
            x
            if bounds == "free"
            else np.abs(x) / (np.abs(x).sum() if bounds == "simplex" else 1)
        )

    solution = minimise_quadratic(
        hessian, linear_term, bounds, np.full(5, float(penalty))
    )
    assert_close(solution, enforce_bounds(solution))
    for perturbation in 1e-4 * np.r_[np.eye(5), -np.eye(5)]:
        assert (
            objective(enforce_bounds(solution + perturbation))
            >= objective(solution) - 1e-12
        )
