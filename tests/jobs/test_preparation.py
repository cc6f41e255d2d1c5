"""Test model-based imputation, projections, resampling and the prepared feature table."""

import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from foldwise.plans import features, imputation, resampling, transforms
from foldwise.plans.passengers import pooled
from foldwise.plans.sql import load_job_sql
from foldwise.sources.outputs import OutputFolder
from foldwise.sources.tables import SCHEMAS, read_table
from tests.support import (
    BASIC_FEATURE_COLUMNS,
    NUMERIC_COLUMNS,
    InputTables,
    assert_close,
    assert_same_rows,
    job,
    add_intercept,
)


def index_by_passenger(result) -> pd.DataFrame:
    return result.frame.set_index(
        ["is_train", "passenger_id"], verify_integrity=True
    ).sort_index()


def conditional_normal(values: np.ndarray, mean: np.ndarray, covariance: np.ndarray):
    """Return the rows imputed with conditional means, and each row's conditional covariance."""
    imputed = values.copy()
    cond_covs = np.zeros((len(values), *covariance.shape))
    for missing in np.unique(np.isnan(values), axis=0):
        rows = (np.isnan(values) == missing).all(axis=1)
        observed = ~missing
        slopes = covariance[missing][:, observed] @ np.linalg.inv(
            covariance[observed][:, observed]
        )
        imputed[np.ix_(rows, missing)] = (
            mean[missing] + (values[rows][:, observed] - mean[observed]) @ slopes.T
        )
        cond_covs[np.ix_(rows, missing, missing)] = (
            covariance[missing][:, missing] - slopes @ covariance[observed][:, missing]
        )
    return imputed, cond_covs


def fit_normal(values: np.ndarray):
    mean = np.nanmean(values, axis=0)
    covariance = np.diag(np.nanvar(values, axis=0))
    for _ in range(40):
        imputed, cond_covs = conditional_normal(values, mean, covariance)
        mean = imputed.mean(axis=0)
        covariance = np.cov(imputed.T, ddof=0) + cond_covs.mean(axis=0)
    return mean, covariance


@pytest.fixture
def reversed_folder(tables, tmp_path):
    """Write the passenger tables in reverse row order and return their folder."""
    for name in ("passengers_train", "passengers_test"):
        pq.write_table(
            pq.read_table(f"{tables.folder}/{name}.parquet")[::-1],
            tmp_path / f"{name}.parquet",
        )
    return str(tmp_path)


@job(imputation.impute_em)
def test_em_imputation_matches_maximum_likelihood_normal(spark, any_tables, ran):
    actual = index_by_passenger(ran)
    values = any_tables.pooled[NUMERIC_COLUMNS].to_numpy(float)
    mean, covariance = fit_normal(values)
    imputed, cond_covs = conditional_normal(values, mean, covariance)
    assert_close(actual[["age", "fare"]], imputed[:, [1, 4]], 1e-7)
    assert_close(actual[["age_sd", "fare_sd"]], np.sqrt(cond_covs[:, [1, 4], [1, 4]]))
    assert_close(
        OutputFolder(spark, str(ran.out)).load("normal_model").covariance,
        covariance,
        1e-7,
    )


@job(imputation.impute_em_draws)
def test_em_draws_follow_conditional_normal_and_ignore_row_order(
    spark, tables, reversed_folder, ran
):
    assert_same_rows(
        imputation.impute_em_draws(spark, reversed_folder).toArrow(), ran.table
    )
    actual = index_by_passenger(ran)
    source = tables.pooled.replace({"embarked": {"": None}})
    missing = source[["age", "fare", "embarked"]].isna()
    assert actual.notna().all().all() and (actual.drawn == missing.sum(axis=1)).all()
    assert ((actual[missing.columns] == source[missing.columns]) | missing).all().all()
    values = source[NUMERIC_COLUMNS].to_numpy(float)
    imputed, cond_covs = conditional_normal(values, *fit_normal(values))
    for column, position in (("age", 1), ("fare", 4)):
        rows = missing[column].to_numpy()
        z_scores = (actual[column][rows] - imputed[rows, position]) / np.sqrt(
            cond_covs[rows, position, position]
        )
        assert max(abs(z_scores.mean()), abs(z_scores.std() - 1)) <= 5 / math.sqrt(
            len(z_scores)
        )
    ports = actual.embarked[missing.embarked]
    freq_diffs = ports.value_counts(normalize=True).sub(
        source.embarked.value_counts(normalize=True), fill_value=0
    )
    assert set(ports) <= set(
        source.embarked
    ) and freq_diffs.abs().max() <= 0.15 + 2 / math.sqrt(len(ports))


@job(imputation.impute_regression)
def test_regression_imputes_rows_with_one_missing_value(any_tables, ran):
    actual = index_by_passenger(ran)
    source = any_tables.pooled
    complete = source.dropna(subset=["age", "fare"])
    for target, other in (("age", "fare"), ("fare", "age")):
        predictors = ["pclass", "female", "parch", other]
        coefficients = np.linalg.lstsq(
            add_intercept(complete[predictors]), complete[target]
        )[0]
        predicted = add_intercept(source[predictors]) @ coefficients
        assert_close(
            actual[target], source[target].where(source[target].notna(), predicted)
        )
    assert (actual.filled == (source.age.isna() ^ source.fare.isna())).all()


@job(imputation.impute_bagged)
def test_bagged_imputation_beats_mean_baseline(tables, ran):
    actual = index_by_passenger(ran)
    source = tables.pooled
    assert (actual.filled == source[["age", "fare"]].isna().sum(axis=1)).all()
    for column in ("age", "fare"):
        predicted = actual[f"{column}_fit"]
        observed = source.loc[True, column].dropna()
        assert predicted.between(observed.min(), observed.max()).all()
        assert_close(actual[column], source[column].fillna(predicted))
        assert (
            predicted.groupby(
                [source[c] for c in BASIC_FEATURE_COLUMNS if c != column], dropna=False
            ).nunique()
            == 1
        ).all()
        assert (predicted[True] - observed).abs().mean() <= 0.92 * (
            observed - observed.mean()
        ).abs().mean()


@job(transforms.pca_features)
def test_pca_scores_match_reference(any_tables, ran):
    actual = ran.frame
    actual = actual.pivot(
        index=["is_train", "passenger_id"], columns="component_no", values="score"
    )
    complete = (
        any_tables.pooled[BASIC_FEATURE_COLUMNS]
        .eval("family_size = pclass + sibsp")
        .dropna()
    )
    standardised = (complete - complete.loc[True].mean()) / complete.loc[True].std()
    _, singular_values, loadings = np.linalg.svd(
        standardised.loc[True], full_matrices=False
    )
    n_components = 1 + np.argmax(
        np.cumsum(singular_values**2) >= 0.95 * np.sum(singular_values**2)
    )
    signed_loadings = np.array(
        [
            loading * np.sign(max(loading, key=abs))
            for loading in loadings[:n_components]
        ]
    )
    assert_close(actual, standardised @ signed_loadings.T, 1e-7)


@job(transforms.ica_features)
def test_ica_components_are_whitened_and_locally_maximise_non_gaussianity(
    any_tables, ran
):
    actual = index_by_passenger(ran)
    complete = any_tables.pooled[NUMERIC_COLUMNS].dropna()
    standardised = (complete - complete.loc[True].mean()) / complete.loc[True].std()
    pca_scores = (
        standardised.to_numpy()
        @ np.linalg.svd(standardised.loc[True], full_matrices=False)[2][:3].T
    )
    assert_close(pca_scores @ np.linalg.lstsq(pca_scores, actual)[0], actual, 1e-6)
    scores = actual.loc[True].to_numpy()
    assert_close(scores.T @ scores / len(scores), np.eye(3), 1e-6)

    def compute_contrast(components: np.ndarray) -> float:
        return np.abs(np.log(np.cosh(components)).mean(axis=0) - 0.374567).sum()

    for plane in ([0, 1], [1, 0], [0, 2], [2, 0], [1, 2], [2, 1]):
        rotated = scores.copy()
        rotated[:, plane] = scores[:, plane] @ [
            [math.cos(0.02), math.sin(0.02)],
            [-math.sin(0.02), math.cos(0.02)],
        ]
        assert compute_contrast(rotated) <= compute_contrast(scores) + 1e-7


@job(features.prepare_features)
def test_prepared_features_match_reference(spark, any_tables, ran):
    actual = index_by_passenger(ran)
    source = any_tables.pooled
    clean, power_transformed = (
        any_tables.query(load_job_sql(name))
        .to_pandas()
        .set_index(["is_train", "passenger_id"])
        .sort_index()
        for name in ("clean_and_export", "yeo_johnson")
    )
    assert actual[list(features.FEATURES)].notna().all().all()
    unchanged = ["survived", "pclass", "sibsp", "parch"]
    assert_close(
        actual[[*unchanged, "family_size"]],
        source[unchanged].eval("size = pclass + sibsp"),
    )
    clean = clean.replace({"embarked": {"": None}}).assign(
        family=np.where(actual.family_size > 4, "Large", "Unknown")
    )
    for category in ("title", "sex", "deck", "embarked", "family"):
        non_null = clean[category].dropna()
        codes = {
            level: code for code, level in enumerate(sorted(set(non_null)), start=1)
        }
        assert (actual[f"{category}_code"][non_null.index] == non_null.map(codes)).all()
        assert set(actual[f"{category}_code"]) == set(codes.values())
    for column in ("age", "fare"):
        observed = power_transformed[f"{column}_t"].dropna()
        assert_close(
            actual[f"{column}_z"][observed.index],
            (observed - observed.mean()) / observed.std(),
        )
    assert (
        actual.imputed
        == (source.age.isna() | source.fare.isna() | clean.embarked.isna())
    ).all()
    assert 0.6 < actual.age_z[source.age.isna()].std() < 1.3

    prepared_test = features.prepare_new_rows(
        read_table(spark, any_tables.folder, "passengers_test"), str(ran.out)
    )
    assert_same_rows(
        prepared_test.toArrow(), ran.table.filter(~ran.frame.is_train.to_numpy())
    )


def test_validation_rejects_duplicate_ids_and_invalid_labels(spark, odd_tables):
    passengers = pooled(spark, odd_tables.folder)
    with pytest.raises(ValueError, match="more than once"):
        features.validate_ids_and_labels(
            passengers.unionByName(passengers.where("passenger_id = 1"))
        )
    with pytest.raises(ValueError, match="label"):
        features.validate_ids_and_labels(passengers.replace(1, 2, "survived"))


@job(resampling.stratified_split)
def test_splits_have_exact_sizes_and_ignore_row_order(
    spark, tables, reversed_folder, ran
):
    assert_same_rows(
        resampling.stratified_split(spark, reversed_folder).toArrow(), ran.table
    )
    actual = ran.frame.set_index("passenger_id").sort_index()
    train = tables.train
    for percent in (75, 80):
        in_train, fraction = actual[f"in_train_{percent}"], percent / 100
        assert (
            in_train.groupby(train.survived).sum()
            == -(-train.groupby("survived").size() * percent // 100)
        ).all()
        for subset in [
            *(rows for _, rows in in_train.groupby(train.pclass)),
            in_train.iloc[: len(in_train) // 2],
        ]:
            assert abs(subset.mean() - fraction) <= 5 * math.sqrt(
                fraction * (1 - fraction) / len(subset)
            )
        for name, mask in (("training", in_train), ("holdout", ~in_train)):
            written = pd.read_parquet(ran.out / f"split_{percent}" / name)
            assert sorted(written.passenger_id) == list(mask.index[mask])


@job(resampling.repeated_folds)
def test_folds_are_balanced_and_independent_across_repeats(any_tables, ran):
    actual = ran.frame
    sizes = actual.groupby(["repeat_no", "survived", "fold_no"]).size().unstack()
    assert sizes.shape == (6, 5) and (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()
    folds = actual.pivot(index="passenger_id", columns="repeat_no", values="fold_no")
    assert folds.index.equals(any_tables.train.index)
    for first, second in ((1, 2), (1, 3), (2, 3)):
        assert abs((folds[first] == folds[second]).mean() - 0.2) <= 5 * 0.4 / math.sqrt(
            len(folds)
        )


@job(resampling.bootstrap_samples)
def test_bootstrap_samples_have_expected_draw_counts(
    spark, tables, reversed_folder, ran
):
    assert_same_rows(
        resampling.bootstrap_samples(spark, reversed_folder).toArrow(), ran.table
    )
    groups = ran.frame.groupby(["sample_no", "survived"]).times
    class_sizes = tables.train.survived.value_counts()
    assert groups.ngroups == 50 and groups.sum().nunique() > 10
    for (_, label), counts in groups:
        n = class_sizes[label]
        assert counts.min() >= 1 and abs(counts.sum() - n) <= 5 * math.sqrt(n)
        assert max(
            abs(len(counts) - n * (1 - 1 / math.e)),
            abs((counts == 1).sum() - n / math.e),
        ) <= 3 * math.sqrt(n)


@pytest.mark.parametrize(
    ("impute", "filled"),
    [(imputation.impute_median, [0, 3]), (imputation.impute_bagged, [0, 1])],
)
def test_filled_count_excludes_nulls_that_cannot_be_imputed(
    spark, tmp_path, impute, filled
):
    passengers = [
        (1, 1, 1, "A", "male", None, 0, 0, "t", 8.0, "B1", "S"),
        (2, 0, 3, "B", "male", None, 0, 0, "t", None, "", None),
    ]
    train = spark.createDataFrame(passengers, SCHEMAS["passengers_train"])
    pq.write_table(train.toArrow(), tmp_path / "passengers_train.parquet")
    pq.write_table(
        train.drop("survived").toArrow()[:0], tmp_path / "passengers_test.parquet"
    )
    actual = impute(spark, str(tmp_path)).orderBy("passenger_id").toArrow()
    assert actual.select(["age", "fare", "filled"]).to_pydict() == {
        "age": [None] * 2,
        "fare": [8, 8],
        "filled": filled,
    }
    if impute is imputation.impute_median:
        assert_same_rows(
            actual, InputTables(str(tmp_path)).query(load_job_sql("impute_median"))
        )
