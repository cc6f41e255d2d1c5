"""Test randomised learners by their accuracy on holdout data."""

import numpy as np
import pandas as pd
import pytest

from foldwise.plans import holdout
from foldwise.sources.outputs import OutputFolder
from tests.support import BASIC_FEATURE_COLUMNS, assert_learned, auc, job


def check_and_get_holdout_scores(result, tables) -> pd.DataFrame:
    """Validate the output rows, check that identical features get identical scores, and return the holdout scores."""
    actual = result.frame.set_index(
        ["role", "passenger_id"], verify_integrity=True
    ).sort_index()
    train = tables.train
    scores = actual.loc["holdout"]
    assert (
        actual.loc["test"].index.equals(tables.test.index)
        and actual.notna().all().all()
    )
    assert (
        train.survived[scores.index].value_counts().to_dict()
        == (train.survived.value_counts() // 5).to_dict()
    )
    passengers = pd.concat({"holdout": train.loc[scores.index], "test": tables.test})
    assert (
        (
            actual.groupby(
                [passengers[c].to_numpy() for c in BASIC_FEATURE_COLUMNS], dropna=False
            ).nunique()
            == 1
        )
        .all()
        .all()
    )
    return scores


def roots(model) -> pd.DataFrame:
    return pd.concat(
        pd.DataFrame(tree.nodes[: tree.roots]) for tree in model.trees[: model.count]
    )


def sex_root_split_fraction(model) -> float:
    return (roots(model).feature == BASIC_FEATURE_COLUMNS.index("female")).mean()


# Predicates that distinguish each job's last model from those of other jobs; n is the training row count.
MODEL_CHECKS = {
    holdout.fit_random_forest: lambda model, n: roots(model).weight.nunique() > 20
    and sex_root_split_fraction(model) == 1,
    holdout.fit_extra_trees: lambda model, n: set(roots(model).weight) == {n}
    and len(roots(model)) == 50,
    holdout.fit_conditional_forest: lambda model, n: 0.3
    < sex_root_split_fraction(model)
    < 0.7
    < roots(model).weight.std(),
    holdout.fit_weighted_subspace_forest: lambda model, n: 0.7
    < sex_root_split_fraction(model)
    < 1,
    holdout.fit_gbm: lambda model, n: roots(model)
    .weight.between(0.4 * n, 0.6 * n)
    .all(),
    holdout.fit_adaboost: lambda model, n: all(
        np.ptp(np.abs(tree.values)) == 0 for tree in model.trees
    ),
    holdout.fit_gain_ratio_trees: lambda model, n: len(roots(model)) == 9
    and not model.gives_log_odds,
}


@pytest.mark.parametrize(
    "fit", [pytest.param(fit, marks=job(fit)) for fit in MODEL_CHECKS]
)
def test_tree_ensembles_learn_signal_and_have_expected_structure(
    spark, tables, ran, fit
):
    *_, model = OutputFolder(spark, str(ran.out)).load("models").values()
    assert MODEL_CHECKS[fit](
        model, len(tables.train) - len(check_and_get_holdout_scores(ran, tables))
    )
    for _, probability in check_and_get_holdout_scores(ran, tables).items():
        assert_learned(tables, probability)
    assert set(
        pd.read_csv(ran.out / "importance.csv", index_col="model").idxmax(axis=1)
    ) == {"female"}


@job(holdout.fit_gain_ratio_trees)
def test_gain_ratio_trees_score_all_edge_case_rows(odd_tables, ran):
    assert check_and_get_holdout_scores(ran, odd_tables).stack().between(0, 1).all()


@job(holdout.fit_newton_boost)
def test_more_newton_steps_reduce_holdout_loss(tables, ran):
    scores = check_and_get_holdout_scores(ran, tables)
    assert_learned(tables, scores.probability)
    losses = -np.log(
        scores.where(tables.train.survived[scores.index] == 1, 1 - scores, axis=0)
    ).mean()
    assert losses.probability < losses.first_probability


@job(holdout.shuffled_feature_importance)
def test_strongest_feature_has_highest_permutation_importance(tables, ran):
    losses = dict(ran.rows)
    assert (
        list(losses) == BASIC_FEATURE_COLUMNS
        and max(losses, key=losses.get) == "female"
        and losses["female"] > 0.1
    )


@job(holdout.fit_neural_net)
def test_neural_nets_learn_from_features_and_components(tables, ran):
    for _, probability in check_and_get_holdout_scores(ran, tables).items():
        assert_learned(tables, probability)


@job(holdout.custom_learner)
def test_custom_learner_applies_sample_weights(tables, ran):
    scores = check_and_get_holdout_scores(ran, tables)
    assert_learned(tables, scores.plain)
    assert_learned(tables, scores.weighted)
    assert scores.weighted.mean() >= scores.plain.mean() + 0.05


@job(holdout.fit_regression)
def test_regression_forest_predicts_fares(tables, ran):
    actual = ran.frame.set_index(["role", "passenger_id"])
    fares = tables.train.fare.dropna()
    predicted = actual.prediction["holdout"]
    train_fares = fares.drop(predicted.index)
    holdout_fares = fares[predicted.index]
    assert (len(predicted), len(actual.loc["test"])) == (
        len(fares) // 5,
        len(tables.test),
    )
    assert actual.prediction.between(train_fares.min(), train_fares.max()).all()
    assert (
        0.1
        <= (predicted - holdout_fares).abs().mean()
        / (train_fares.mean() - holdout_fares).abs().mean()
        <= 0.75
    )
    candidates = pd.read_csv(ran.out / "candidates.csv")
    assert len(candidates) == 3 and candidates.is_best[candidates.rmse.idxmin()]
