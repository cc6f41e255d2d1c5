"""Test deterministic models against NumPy reference implementations."""

import math
from functools import partial

import numpy as np
import pandas as pd

from foldwise.learners.trees import exact_splits
from foldwise.plans import fitting
from foldwise.runtime import run_concurrently
from tests.support import (
    BASIC_FEATURE_COLUMNS,
    assert_close,
    assert_same_rows,
    job,
    fit_reference_logistic_regression,
    logit,
    sigmoid,
    add_intercept,
)


def get_complete_rows(tables) -> tuple[np.ndarray, np.ndarray]:
    rows = tables.train.dropna(subset=BASIC_FEATURE_COLUMNS)
    return rows[BASIC_FEATURE_COLUMNS].to_numpy(float), rows.survived.to_numpy()


def assert_predicts(result, expected_probability) -> None:
    actual = result.frame.sort_values("passenger_id")
    assert_close(actual.probability, expected_probability)
    assert_close(
        actual.prediction, (actual.probability >= 0.5).where(actual.probability.notna())
    )


def assert_same_steps(result, expected: list[tuple]) -> None:
    actual = result.rows
    assert [row[:2] for row in actual] == [step[:2] for step in expected]
    assert_close([row[2:] for row in actual], [step[2:] for step in expected])


def mean_log_loss(log_odds: np.ndarray, label: np.ndarray) -> float:
    return np.mean(np.logaddexp(0, log_odds) - label * log_odds)


def find_best_split(
    values: np.ndarray, weight: np.ndarray, target: np.ndarray
) -> tuple[float, float | None]:
    """Return the gain and threshold of a feature's best split with at least seven rows on each side."""
    sums = (
        pd.DataFrame({"n": 1, "w": weight, "t": target}).groupby(values).sum().cumsum()
    )
    total = sums.iloc[-1]
    left = sums[(sums.n >= 7) & (total.n - sums.n >= 7)]
    gains = (
        left.t**2 / left.w
        + (total.t - left.t) ** 2 / (total.w - left.w)
        - total.t**2 / total.w
    )
    return (round(gains.max(), 9), gains.round(9).idxmax()) if len(left) else (-1, None)


def grow_reference_tree(
    x: np.ndarray, y: np.ndarray, choose_split, depth: int, node_no: int = 1
) -> dict:
    feature, threshold = choose_split(x, y) if depth and len(y) >= 20 else (None, None)
    if threshold is None:
        return {node_no: (None, None, len(y), y.sum())}
    left = x[:, feature] <= threshold
    return (
        {node_no: (BASIC_FEATURE_COLUMNS[feature], threshold, len(y), y.sum())}
        | grow_reference_tree(x[left], y[left], choose_split, depth - 1, 2 * node_no)
        | grow_reference_tree(
            x[~left], y[~left], choose_split, depth - 1, 2 * node_no + 1
        )
    )


@job(fitting.fit_logistic)
def test_logistic_regression_matches_reference(any_tables, ran):
    x, y = get_complete_rows(any_tables)
    coefficients, std_errors = fit_reference_logistic_regression(add_intercept(x), y)
    result = ran
    assert_predicts(
        result,
        sigmoid(add_intercept(any_tables.test[BASIC_FEATURE_COLUMNS]) @ coefficients),
    )
    report = pd.read_csv(ran.out / "coefficients.csv")
    assert_close(
        report[["coefficient", "std_error"]].T, [coefficients, std_errors], 1e-5
    )


@job(fitting.fit_lda)
def test_lda_matches_reference(any_tables, ran):
    x, y = get_complete_rows(any_tables)
    means = np.array([x[y == label].mean(axis=0) for label in (0, 1)])
    precision = np.linalg.inv((x - means[y]).T @ (x - means[y]) / (len(x) - 2))
    deviations = any_tables.test[BASIC_FEATURE_COLUMNS].to_numpy(float)[:, None] - means
    distances = np.einsum("rci,ij,rcj->rc", deviations, precision, deviations)
    expected = sigmoid(logit(y.mean()) + (distances[:, 0] - distances[:, 1]) / 2)
    assert_predicts(ran, expected)


@job(fitting.fit_elastic_net)
def test_elastic_net_coefficients_satisfy_optimality_conditions(any_tables, ran):
    actual = ran.frame
    x, y = get_complete_rows(any_tables)
    design = add_intercept((x - x.mean(axis=0)) / x.std(axis=0))
    assert len(actual) == 9 * 3 * 7 and (actual.coefficient == 0).any()
    assert (
        actual.query("chosen").groupby("mixing_tenths").penalty_no.nunique().tolist()
        == [1] * 9
    )
    for (mixing_tenths, penalty_no), rows in actual.groupby(
        ["mixing_tenths", "penalty_no"]
    ):
        beta = (
            rows.set_index("term")
            .coefficient[["intercept", *BASIC_FEATURE_COLUMNS]]
            .to_numpy()
        )
        l1 = 0.1**penalty_no * mixing_tenths / 10
        l2 = 0.1**penalty_no * (1 - mixing_tenths / 10)
        neg_gradient = design.T @ (y - sigmoid(design @ beta)) / len(y)
        penalty_subgradient = np.where(
            beta == 0, np.clip(neg_gradient, -l1, l1), l1 * np.sign(beta) + l2 * beta
        )
        assert_close(neg_gradient, [0, *penalty_subgradient[1:]], 1e-7)


@job(fitting.fit_linear_boost)
def test_linear_boosting_matches_one_pass_per_step_reference(any_tables, ran):
    x, y = get_complete_rows(any_tables)
    design = add_intercept(x - x.mean(axis=0))
    coefficients = np.zeros(7)
    expected = []
    for step_no in range(1, 101):
        slopes = (
            design.T
            @ (y - sigmoid(logit(y.mean()) + design @ coefficients))
            / (design**2).sum(axis=0)
        )
        best = np.argmax(slopes**2 * (design**2).sum(axis=0))
        coefficients[best] += slopes[best] / 2
        loss = mean_log_loss(logit(y.mean()) + design @ coefficients, y)
        expected.append(
            (
                step_no,
                ["intercept", *BASIC_FEATURE_COLUMNS][best],
                coefficients[best],
                loss,
            )
        )
    assert_same_steps(ran, expected)


@job(fitting.fit_logit_boost)
def test_logit_boost_matches_reference(any_tables, ran):
    (x, y), log_odds, expected = get_complete_rows(any_tables), 0.0, []
    for stump_no in range(1, 32):
        probability = sigmoid(log_odds + np.zeros(len(y)))
        weight, residual = probability * (1 - probability), y - probability
        splits = [find_best_split(values, weight, residual) for values in x.T]
        feature = np.argmax([gain for gain, _ in splits])
        left = x[:, feature] <= splits[feature][1]
        steps = [residual[side].sum() / weight[side].sum() for side in (left, ~left)]
        log_odds = log_odds + np.where(left, *steps)
        expected.append(
            (
                stump_no,
                BASIC_FEATURE_COLUMNS[feature],
                splits[feature][1],
                *steps,
                mean_log_loss(log_odds, y),
            )
        )
    assert_same_steps(ran, expected)


@job(fitting.fit_tree_pruned)
def test_pruned_tree_matches_reference(any_tables, ran):
    def choose_gini_split(x, y):
        splits = [find_best_split(values, np.ones(len(y)), y) for values in x.T]
        feature = np.argmax([gain for gain, _ in splits])
        return feature, splits[feature][1] if splits[feature][0] > 0 else None

    x, y = get_complete_rows(any_tables)
    nodes = grow_reference_tree(x, y, choose_gini_split, 8)
    leaf_penalty = min(y.sum(), len(y) - y.sum())

    def prune_subtree(node_no: int) -> tuple[int, dict]:
        feature, _, n, positives = nodes[node_no]
        candidates = [
            (
                1000 * min(positives, n - positives) + leaf_penalty,
                {node_no: (None, None, n, positives)},
            )
        ]
        if feature:
            left_cost, left = prune_subtree(2 * node_no)
            right_cost, right = prune_subtree(2 * node_no + 1)
            candidates.append(
                (left_cost + right_cost, {node_no: nodes[node_no]} | left | right)
            )
        return min(candidates, key=lambda candidate: candidate[0])

    assert {row[0]: row[1:] for row in ran.rows} == prune_subtree(1)[1]


@job(fitting.fit_conditional_tree)
def test_conditional_tree_matches_reference(any_tables, ran):
    def choose_association_split(x, y):
        statistics = [
            (len(y) - 1) * np.corrcoef(v, y)[0, 1] ** 2 if np.ptp(v) * np.ptp(y) else 0
            for v in x.T
        ]
        feature = np.argmax(np.round(statistics, 9))
        is_significant = 6 * math.erfc(math.sqrt(statistics[feature] / 2)) < 0.05
        return feature, (
            find_best_split(x[:, feature], np.ones(len(y)), y)[1]
            if is_significant
            else None
        )

    actual = {row[0]: row[1:] for row in ran.rows}
    assert actual == grow_reference_tree(
        *get_complete_rows(any_tables), choose_association_split, 6
    )


def test_exact_splits_are_unchanged_above_cardinality_limit(
    spark, odd_tables, monkeypatch
):
    fit_jobs = [
        partial(fitting.fit_tree_pruned, spark, odd_tables.folder, complexity=0.02),
        partial(
            fitting.fit_conditional_tree, spark, odd_tables.folder, significance=0.5
        ),
        partial(fitting.fit_logit_boost, spark, odd_tables.folder, stumps=4),
    ]
    baseline_results = run_concurrently(spark, fit_jobs)
    monkeypatch.setattr(exact_splits, "MAX_LISTED_VALUES", 10)
    monkeypatch.setattr(exact_splits, "SLICE_VALUES", 25)
    for actual, expected in zip(
        run_concurrently(spark, fit_jobs), baseline_results, strict=True
    ):
        assert_same_rows(actual.toArrow(), expected.toArrow())


@job(fitting.fit_linear_svm)
def test_linear_svm_objective_is_close_to_dual_bound(any_tables, ran):
    actual = ran.frame.set_index(["is_train", "passenger_id"]).sort_index()
    x, y = get_complete_rows(any_tables)
    design = add_intercept(
        (any_tables.pooled[BASIC_FEATURE_COLUMNS] - x.mean(axis=0))
        / x.std(axis=0, ddof=1)
    )
    is_scored = actual.margin.notna().to_numpy()
    hyperplane = np.linalg.lstsq(design[is_scored], actual.margin[is_scored])[0]
    assert_close(actual.margin, design @ hyperplane, 1e-6)
    margins = actual.margin[True].dropna().to_numpy()
    platt_coefficients, _ = fit_reference_logistic_regression(add_intercept(margins), y)
    assert_close(
        actual.probability,
        sigmoid(add_intercept(actual.margin) @ platt_coefficients),
        1e-6,
    )

    # Any dual multipliers in [0, 1] with equal class totals give a lower bound on the primal objective.
    # Iteratively reweighted least squares finds near-optimal ones.
    signed_design = (
        add_intercept((x - x.mean(axis=0)) / x.std(axis=0, ddof=1))
        * (2 * y - 1)[:, None]
    )
    beta = np.zeros(7)
    for _ in range(1_500):
        abs_residuals = np.maximum(np.abs(1 - signed_design @ beta), 1e-4)
        hessian = (signed_design.T / (2 * abs_residuals)) @ signed_design + np.diag(
            [0, 1, 1, 1, 1, 1, 1]
        )
        beta = np.linalg.solve(
            hessian, signed_design.T @ ((1 + abs_residuals) / (2 * abs_residuals))
        )
    multipliers = np.clip(
        (1 + abs_residuals - signed_design @ beta) / (2 * abs_residuals), 0, 1
    )
    class_totals = np.bincount(y, multipliers)
    multipliers *= (class_totals.min() / class_totals)[y]
    bound = multipliers.sum() - np.sum((multipliers @ signed_design[:, 1:]) ** 2) / 2
    assert (
        hyperplane[1:] @ hyperplane[1:] / 2
        + np.maximum(1 - signed_design @ hyperplane, 0).sum()
        <= 1.005 * bound
    )


@job(fitting.approx_neighbours)
def test_approximate_neighbours_have_high_recall(any_tables, ran):
    actual = ran.frame.sort_values(["passenger_id", "rank_no"])
    train, test = (
        any_tables.train[BASIC_FEATURE_COLUMNS].dropna(),
        any_tables.test[BASIC_FEATURE_COLUMNS].dropna(),
    )
    train, test = train / train.std(), test / train.std()
    assert actual.rank_no.tolist() == [1, 2, 3, 4, 5] * len(test)
    assert not actual.duplicated(["passenger_id", "neighbour_id"]).any()
    differences = (
        test.loc[actual.passenger_id].to_numpy()
        - train.loc[actual.neighbour_id].to_numpy()
    )
    assert_close(actual.distance, np.linalg.norm(differences, axis=1))
    distances = actual.distance.to_numpy().reshape(-1, 5)
    kth_distances = [
        np.partition(np.linalg.norm(train.to_numpy() - row, axis=1), 4)[4]
        for row in test.to_numpy()
    ]
    assert (np.diff(distances) >= 0).all() and (
        distances.T <= np.add(kth_distances, 1e-9)
    ).mean() >= 0.95
