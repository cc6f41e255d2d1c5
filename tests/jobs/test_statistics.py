"""Check summary statistics, hypothesis tests and approximations against reference computations."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from foldwise.plans import evaluation, profiling
from tests.support import (
    BASIC_FEATURE_COLUMNS,
    NUMERIC_COLUMNS,
    assert_close,
    auc,
    job,
    read_csv_folder,
    compute_two_sided_t_p_value,
)


def resample_metrics(scores: pd.DataFrame, group_column: str = "model") -> pd.DataFrame:
    def compute_metrics(rows: pd.DataFrame) -> pd.Series:
        positive = rows.survived == 1
        predicted = rows.probability >= 0.5
        values = (
            auc(rows.survived, rows.probability),
            predicted[positive].mean(),
            (~predicted[~positive]).mean(),
        )
        return pd.Series(values, ["auc", "sensitivity", "specificity"])

    return scores.groupby([group_column, "repeat_no", "fold_no"])[
        ["survived", "probability"]
    ].apply(compute_metrics)


def assert_summary_stats(row, values: pd.Series) -> None:
    quartiles = values.quantile([0, 0.25, 0.5, 0.75, 1])
    assert_close(
        [row.min_value, row.q1, row.median, row.q3, row.max_value, row.mean],
        [*quartiles, values.mean()],
    )
    if len(values) < 2:
        assert math.isnan(row.ci_low) and math.isnan(row.ci_high)
    elif values.nunique() == 1:
        assert row.ci_low == row.ci_high == row.mean
    else:
        assert_close(row.ci_low + row.ci_high, 2 * row.mean)
        assert_close(
            compute_two_sided_t_p_value(
                (row.ci_high - row.mean) / values.sem(), len(values) - 1
            ),
            0.05,
        )


def binomial_upper_tail(successes: int, trials: int, prob: float) -> float:
    if prob in (0, 1):
        return float(prob == 1 or successes == 0)
    log_probs = (
        math.log(math.comb(trials, k))
        + k * math.log(prob)
        + (trials - k) * math.log1p(-prob)
        for k in range(successes, trials + 1)
    )
    return sum(map(math.exp, log_probs))


@job(profiling.group_summary)
def test_group_summary(any_tables, ran):
    result = ran.frame
    groups = dict(list(any_tables.train.groupby("ticket").age))
    assert sorted(result.ticket) == sorted(groups)
    for row in result.itertuples():
        ages = groups[row.ticket]
        assert (row.n, row.n_missing) == (ages.count(), ages.isna().sum())
        assert_summary_stats(row, ages.dropna())


@job(evaluation.model_comparison_report)
def test_model_comparison_report(any_tables, ran):
    result = ran.frame
    metrics = resample_metrics(any_tables.scores)
    assert len(result) == (metrics.groupby("model").count() > 0).sum().sum()
    for row in result.itertuples():
        values = metrics.loc[row.model, row.metric].dropna()
        assert row.n_resamples == len(values)
        assert_summary_stats(row, values)
    aucs = metrics.auc.unstack("model")
    aligned = pd.read_csv(ran.out / "resample_metrics.csv").set_index(
        ["metric", "repeat_no", "fold_no"]
    )
    assert_close(aligned.loc["auc"].reindex_like(aucs), aucs)
    for pair in read_csv_folder(ran.out / "auc_correlations").itertuples():
        assert_close(pair.correlation, aucs.corr().loc[pair.model_a, pair.model_b])


@job(evaluation.paired_differences)
def test_paired_differences(any_tables, ran):
    result = ran.frame.set_index(["metric", "model_a", "model_b"])
    metrics = resample_metrics(any_tables.scores).dropna()
    for metric in metrics:
        wide = metrics[metric].unstack("model")
        pairs = {
            pair: rows
            for pair in combinations(sorted(wide), 2)
            if len(rows := wide[list(pair)].dropna())
        }
        assert sorted(result.loc[metric].index) == list(pairs)
        for (a, b), rows in pairs.items():
            row = result.loc[metric, a, b]
            diffs = rows[a] - rows[b]
            t = diffs.mean() / diffs.sem() if diffs.std() > 1e-12 else math.nan
            p = (
                np.clip(
                    compute_two_sided_t_p_value(t, len(diffs) - 1) * len(pairs),
                    1e-12,
                    1,
                )
                if len(diffs) > 1
                else math.nan
            )
            assert_close(
                row, [len(diffs), diffs.mean(), t, p, rows.corr().loc[a, b]], 1e-7
            )


@job(evaluation.confusion_stats)
def test_confusion_stats(any_tables, ran):
    result = ran.frame
    groups = any_tables.scores.groupby(["model", "repeat_no"])
    assert len(result) == groups.ngroups
    for row in result.itertuples():
        rows = groups.get_group((row.model, row.repeat_no))
        y_true = rows.survived == 1
        y_pred = rows.probability >= 0.5
        n = len(rows)
        cells = [y_true & y_pred, ~y_true & y_pred, y_true & ~y_pred, ~y_true & ~y_pred]
        assert [row.tp, row.fp, row.fn, row.tn] == [cell.sum() for cell in cells]
        n_correct = row.tp + row.tn
        n_errors = row.fp + row.fn
        chance_agreement = y_true.mean() * y_pred.mean() + (1 - y_true.mean()) * (
            1 - y_pred.mean()
        )
        assert_close(
            row.kappa,
            (
                (n_correct / n - chance_agreement) / (1 - chance_agreement)
                if chance_agreement < 1
                else math.nan
            ),
        )
        assert_close(
            (
                binomial_upper_tail(n_correct, n, row.accuracy_low)
                if n_correct
                else row.accuracy_low
            ),
            0.025 * bool(n_correct),
        )
        assert_close(
            binomial_upper_tail(n_errors, n, 1 - row.accuracy_high),
            0.025 if n_errors else 1,
        )
        assert_close(
            row.accuracy_p,
            max(
                binomial_upper_tail(
                    n_correct, n, max(y_true.mean(), 1 - y_true.mean())
                ),
                1e-12,
            ),
        )
        mcnemar = (
            math.erfc(abs(abs(row.fp - row.fn) - 1) / math.sqrt(2 * n_errors))
            if n_errors
            else math.nan
        )
        assert_close(row.mcnemar_p, np.maximum(mcnemar, 1e-12))


@job(evaluation.adaptive_race)
def test_adaptive_race(any_tables, ran):
    result = ran.frame.set_index("candidate_id")
    aucs = resample_metrics(
        any_tables.read("tuning_scores").dropna().drop_duplicates(), "candidate_id"
    ).auc.unstack(0)
    expected = {}
    for _, candidates in (
        any_tables.read("tuning_candidates").groupby("model").candidate_id
    ):
        active_aucs = aucs[sorted(set(candidates) & set(aucs))].dropna()
        for n_resamples in range(5, len(active_aucs) + 1):
            observed_aucs = active_aucs.iloc[:n_resamples]
            best_candidate = observed_aucs.mean().round(9).idxmax()
            for candidate in observed_aucs:
                diffs = observed_aucs[best_candidate] - observed_aucs[candidate]
                if (
                    diffs.mean() > 1e-12
                    and compute_two_sided_t_p_value(
                        diffs.mean() / max(diffs.sem(), 1e-30), n_resamples - 1
                    )
                    / 2
                    < 0.05
                ):
                    expected[candidate] = [
                        n_resamples,
                        observed_aucs[candidate].mean(),
                        best_candidate,
                    ]
                    active_aucs = active_aucs.drop(columns=candidate)
        expected |= {
            candidate: [len(active_aucs), active_aucs[candidate].mean(), math.nan]
            for candidate in active_aucs
        }
    assert sorted(result.index) == sorted(expected) and result.lost_to.notna().any()
    assert_close(
        result.loc[list(expected), ["resamples_used", "mean_auc", "lost_to"]],
        list(expected.values()),
    )


@job(evaluation.approx_auc)
def test_approx_auc_bounds_contain_exact_auc(any_tables, ran):
    result = ran.frame
    groups = any_tables.scores.groupby(["model", "repeat_no"])
    assert len(result) == groups.ngroups
    for row in result.itertuples():
        rows = groups.get_group((row.model, row.repeat_no))
        assert (row.n_positive, row.n_negative) == (
            rows.survived.sum(),
            (1 - rows.survived).sum(),
        )
        if math.isnan(exact := auc(rows.survived, rows.probability)):
            assert np.isnan([row.auc, row.auc_low, row.auc_high]).all()
        else:
            assert (
                row.auc_low - 1e-9
                <= exact
                <= row.auc_high + 1e-9
                <= row.auc_low + 0.002 + 2e-9
            )
            assert row.auc == pytest.approx(exact, abs=0.001)


@job(profiling.approx_profile)
def test_approx_profile_is_within_error_bounds(any_tables, ran):
    result = ran.frame
    train = any_tables.read("passengers_train")
    assert list(result.column_name) == list(train.columns)
    for row in result.itertuples():
        values = train[row.column_name].dropna()
        assert row.n == len(values) and row.n_distinct == pytest.approx(
            values.nunique(), rel=0.05, abs=2
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), (row.q1, row.median, row.q3)):
            if row.column_name not in ("survived", *NUMERIC_COLUMNS):
                assert math.isnan(estimate)
                continue
            assert (values == estimate).any() and (values < estimate).sum() <= (
                quantile + 0.001
            ) * row.n + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * row.n - 1


@job(profiling.pca_variable_report)
def test_pca_variable_report(any_tables, ran):
    result = ran.frame
    coordinates = (
        result.pivot(index="variable", columns="component_no", values="coordinate")
        .loc[BASIC_FEATURE_COLUMNS]
        .to_numpy()
    )
    correlations = any_tables.train[BASIC_FEATURE_COLUMNS].dropna().corr()
    eigenvalues = np.linalg.eigvalsh(correlations)[::-1]
    assert_close(coordinates @ coordinates.T, correlations)
    assert_close(coordinates.T @ coordinates, np.diag(eigenvalues))
    assert (coordinates.max(axis=0) == np.abs(coordinates).max(axis=0)).all()
    assert_close(result.groupby("component_no").variance_share.first(), eigenvalues / 6)
    assert_close(result.groupby("variable").cos2.sum(), 1)
    assert_close(result.contribution, 100 * result.cos2 / result.eigenvalue)


@job(profiling.feature_screening_report)
def test_feature_screening(any_tables, ran):
    result = ran.frame.set_index("feature")
    train = any_tables.train.eval("family_size = pclass + sibsp")
    train = train.assign(
        has_cabin=train.cabin.fillna("") != "", large_family=train.family_size > 4
    )
    assert len(result) == 9 and result.query("redundant").depends_on.to_dict() == {
        "family_size": "pclass,sibsp"
    }
    for feature, row in result.iterrows():
        rows = train.dropna(subset=feature)
        counts = train[feature].value_counts().to_numpy()
        feature_auc = auc(rows.survived, rows[feature])
        expected = [
            max(feature_auc, 1 - feature_auc),
            counts[0] / counts[1],
            100 * len(counts) / len(train),
        ]
        assert_close(row[["importance", "freq_ratio", "percent_unique"]], expected)
        assert row.near_zero == (expected[1] > 19 and expected[2] <= 10)
