"""Test ensemble weights fitted on stored predictions against exhaustive searches and optimality conditions."""

from itertools import combinations, combinations_with_replacement

import numpy as np
import pandas as pd

from foldwise.plans import blending
from tests.support import (
    assert_close,
    auc,
    job,
    fit_reference_logistic_regression,
    logit,
    sigmoid,
    add_intercept,
)

MEMBERS = list(blending.ENSEMBLE_MEMBERS)


def pivot_member_scores(tables) -> pd.DataFrame:
    keys = ["passenger_id", "repeat_no", "fold_no", "survived"]
    return (
        tables.scores.pivot(index=keys, columns="model", values="probability")[MEMBERS]
        .dropna()
        .reset_index()
    )


def least_squares_weights(scores: pd.DataFrame) -> np.ndarray:
    """Solve non-negative least squares by fitting every member subset and keeping the best feasible fit."""
    z, candidates = scores[MEMBERS].to_numpy(), []
    for subset in (
        list(subset) for size in range(1, 7) for subset in combinations(range(6), size)
    ):
        candidates.append(np.zeros(6))
        candidates[-1][subset] = np.linalg.lstsq(z[:, subset], scores.survived)[0]
    return min(
        (weights for weights in candidates if weights.min() >= 0),
        key=lambda weights: risk(scores, weights),
    )


def risk(scores: pd.DataFrame, weights: np.ndarray) -> float:
    return np.mean((scores.survived - scores[MEMBERS] @ weights) ** 2)


@job(blending.stack_linear)
def test_logistic_stacking_matches_reference(any_tables, ran):
    actual = ran.frame
    scores = pivot_member_scores(any_tables)
    coefficients, std_errors = fit_reference_logistic_regression(
        add_intercept(scores[MEMBERS]), scores.survived
    )
    assert (
        list(actual.term) == ["intercept", *MEMBERS]
        and (actual.n_cases == len(scores)).all()
    )
    contributions = [np.nan, *coefficients[1:] / coefficients[1:].sum()]
    assert_close(
        actual[["coefficient", "std_error", "contribution"]].T,
        [coefficients, std_errors, contributions],
        1e-6,
    )


@job(blending.recombine_nnls)
def test_nnls_weights_match_exhaustive_search(any_tables, ran):
    actual = ran.frame.set_index("model")
    scores = pivot_member_scores(any_tables)
    raw = least_squares_weights(scores)
    assert_close(
        actual.loc[MEMBERS, ["raw_weight", "weight"]].T, [raw, raw / raw.sum()]
    )
    assert ((actual.raw_weight[MEMBERS] == 0) == (raw == 0)).all()
    assert_close(
        actual.risk[[*MEMBERS, "ensemble"]],
        [risk(scores, w) for w in (*np.eye(6), raw / raw.sum())],
    )


@job(blending.recombine_nested)
def test_nested_weights_are_fitted_without_holdout_fold(any_tables, ran):
    actual = ran.frame
    scores = pivot_member_scores(any_tables)
    assert len(actual) == 6 * scores.groupby(["repeat_no", "fold_no"]).ngroups
    for (repeat_no, fold_no), rows in actual.groupby(["repeat_no", "fold_no"]):
        repeat = scores[scores.repeat_no == repeat_no]
        rows = rows.set_index("model").loc[MEMBERS]
        holdout, train = (
            repeat[repeat.fold_no == fold_no],
            repeat[repeat.fold_no != fold_no],
        )
        weights = least_squares_weights(train)
        weights /= weights.sum()
        assert_close(rows.weight, weights)
        assert_close(
            rows.member_risk, [risk(holdout, one_hot) for one_hot in np.eye(6)]
        )
        assert_close(
            rows[["blend_risk", "n_cases"]],
            [[risk(holdout, weights), len(holdout)]] * 6,
        )
        assert np.flatnonzero(rows.is_best) == [
            np.argmin([risk(train, one_hot) for one_hot in np.eye(6)])
        ]


@job(blending.recombine_loglik)
def test_log_likelihood_weights_satisfy_optimality_conditions(any_tables, ran):
    actual = ran.frame
    scores = pivot_member_scores(any_tables)
    logits = logit(scores[MEMBERS].clip(0.001, 0.999).to_numpy())
    y = scores.survived.to_numpy()
    assert_close(
        [actual.convex_weight.sum(), *actual.weight],
        [1, *actual.raw_weight / actual.raw_weight.sum()],
    )
    for kind in ("raw", "convex"):
        weights = actual[f"{kind}_weight"].to_numpy()
        gradient = logits.T @ (sigmoid(logits @ weights) - y) / len(y)
        reduced_grad = gradient - (gradient @ weights if kind == "convex" else 0)
        assert (
            weights.min() >= 0
            and reduced_grad.min() > -1e-9
            and np.abs(reduced_grad[weights > 0]).max() < 1e-9
        )
        assert_close(
            actual[f"{kind}_loss"],
            np.mean(np.logaddexp(0, logits @ weights) - y * (logits @ weights)),
        )


@job(blending.recombine_auc)
def test_auc_weights_match_or_beat_quarter_step_grid_search(any_tables, ran):
    actual = ran.frame
    scores = pivot_member_scores(any_tables)
    assert actual.weight.min() >= 0
    assert_close(actual.weight.sum(), 1)
    assert_close(
        actual.member_auc, [auc(scores.survived, scores[member]) for member in MEMBERS]
    )
    assert_close(
        actual.blend_auc,
        auc(scores.survived, scores[MEMBERS] @ actual.weight.to_numpy()),
        1e-5,
    )
    grid_blends = (
        scores[list(members)].mean(axis=1)
        for members in combinations_with_replacement(MEMBERS, 4)
    )
    assert (
        actual.blend_auc[0]
        >= max(auc(scores.survived, blend) for blend in grid_blends) - 1e-4
    )
