"""Tests that bounded samples follow the truncated normal distribution, computed here by numerical integration."""

import numpy as np
import pandas as pd
import pytest

from foldwise.functions.keyed_draws import KeyedRandom
from foldwise.functions.truncated_normal import (
    sample_truncated_normal,
    truncated_quantile,
)
from foldwise.plans.imputation import impute_within_bounds
from foldwise.preprocessing.normal_model import NormalModel, validate_bounds
from foldwise.sources.outputs import create_summary_df
from tests.support import simulate_cores, assert_close

GRID_SIZE = 1_500


def compute_marginal_cdfs(
    mean, covariance, low, high
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the grid edges and marginal CDF for each variable of a bivariate normal truncated to finite bounds."""
    edges = np.linspace(low, high, GRID_SIZE + 1).T
    deltas = (
        np.stack(
            np.meshgrid(*(edges[:, 1:] + edges[:, :-1]) / 2, indexing="ij"), axis=-1
        )
        - mean
    )
    exponent = (
        -np.einsum("abi,ij,abj->ab", deltas, np.linalg.inv(covariance), deltas) / 2
    )
    density = np.exp(exponent - exponent.max())
    return [
        (axis_edges, np.append(0, density.sum(axis=1 - i).cumsum()) / density.sum())
        for i, axis_edges in enumerate(edges)
    ]


def compute_uniform_ks_distance(probs: np.ndarray) -> float:
    return np.abs(np.sort(probs) - (np.arange(len(probs)) + 0.5) / len(probs)).max()


@pytest.mark.parametrize(
    ("low", "high"),
    [(-1, 2), (3, 9), (-9, -8.5), (29, 31), (-200.1, -200), (0.5, 0.5001)],
)
def test_truncated_quantile_is_accurate_near_mean_and_in_tails(low, high):
    values = np.linspace(low, high, 200_001)
    levels = np.linspace(0.001, 0.999, 50)
    density = np.exp((np.square(values).min() - np.square(values)) / 2)
    actual = truncated_quantile(
        levels, np.full(50, float(low)), np.full(50, float(high))
    )
    np.testing.assert_allclose(
        np.interp(actual, values, density.cumsum() / density.sum()), levels, atol=5e-4
    )


@pytest.mark.parametrize(
    ("mean", "correlation", "high"),
    [
        pytest.param([1, 0], 0.6, [2, 8], id="likely box"),
        pytest.param([0, -3], -0.9, [3, 3], id="against the ridge"),
        pytest.param([2, -12], 0.3, [9, 2], id="far tail"),
        pytest.param([0, -4], 0.99, [9, 4], id="along the ridge"),
        pytest.param([1, 1], 0, [5, 0.01], id="thin box"),
    ],
)
def test_joint_samples_match_truncated_normal_marginals(mean, correlation, high):
    covariance = np.array([[1, correlation], [correlation, 1]])
    low = np.zeros(2)
    high = np.array(high, float)
    means = np.full((4_000, 2), mean, float)
    rng = KeyedRandom.of(np.arange(4_000), 1)
    samples = sample_truncated_normal(
        means, np.linalg.cholesky(covariance), low, high, rng
    )
    assert ((low < samples) & (samples < high)).all()
    for values, (edges, cdf) in zip(
        samples.T, compute_marginal_cdfs(mean, covariance, low, high)
    ):
        assert compute_uniform_ks_distance(np.interp(values, edges, cdf)) < 2 / np.sqrt(
            len(values)
        )
        midpoints = (edges[1:] + edges[:-1]) / 2
        bin_probs = np.diff(cdf)
        expected_std = np.sqrt(bin_probs @ midpoints**2 - (bin_probs @ midpoints) ** 2)
        assert (
            abs(values.mean() - bin_probs @ midpoints) < 0.06 * expected_std
            and abs(values.std() / expected_std - 1) < 0.08
        )


def test_zero_variance_variable_takes_mean_clipped_to_bounds():
    means = np.full((500, 2), [-5.0, 1])
    rng = KeyedRandom.of(np.arange(500))
    samples = sample_truncated_normal(
        means, np.diag([0.0, 1]), np.zeros(2), np.full(2, np.inf), rng
    )
    assert (
        set(samples[:, 0]) == {0}
        and len(set(samples[:, 1])) == 500
        and samples[:, 1].min() > 0
    )


def test_model_samples_each_row_from_conditional_distribution_regardless_of_partitioning(
    spark,
):
    covariance = np.array([[1, 0.8, 0.3], [0.8, 1, 0.5], [0.3, 0.5, 1]])
    model = NormalModel(("given", "a", "b"), {}, np.zeros(3), covariance)
    bounds = {"a": (0, 3), "b": (-1, None)}
    rows = [(i, -2.0, None, None) for i in range(3_000)] + [
        (-1, 0.0, -7.0, None),
        (-2, None, None, 0.5),
    ]
    df = create_summary_df(spark, rows, "id long, given double, a double, b double")
    actual = (
        model.fill_within_bounds(df.coalesce(1), ["id"], bounds)
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    with simulate_cores(spark, 3, batch_rows=111):
        repartitioned = (
            model.fill_within_bounds(df.repartition(3), ["id"], bounds)
            .toPandas()
            .set_index("id")
            .sort_index()
        )
    pd.testing.assert_frame_equal(actual, repartitioned, check_exact=True)
    assert (
        actual.a[-1] == -7
        and actual.b[-1] > -1
        and 0 < actual.a[-2] < 3
        and pd.isna(actual.given[-2])
    )
    conditional_cov = covariance[1:, 1:] - np.outer(
        covariance[0, 1:], covariance[0, 1:]
    )
    for column, marginal in zip(
        "ab",
        compute_marginal_cdfs(-2 * covariance[0, 1:], conditional_cov, [0, -1], [3, 9]),
    ):
        assert compute_uniform_ks_distance(
            np.interp(actual[column].loc[0:], *marginal)
        ) < 2 / np.sqrt(3_000)


def test_imputed_age_and_fare_are_within_bounds(spark, any_tables):
    actual = impute_within_bounds(spark, any_tables.folder).toPandas()
    actual = actual.set_index(["is_train", "passenger_id"]).sort_index()
    original = any_tables.pooled[["age", "fare"]]
    imputed = actual[["age", "fare"]]
    assert_close(imputed.where(original.notna()), original)
    assert (
        imputed.notna().all(axis=None)
        and (actual.drawn == original.isna().sum(axis=1)).all()
    )
    assert (
        imputed.where(original.isna()).min(axis=None) > 0
        and imputed.age[original.age.isna()].max() < 90
    )


def test_rejects_lower_bound_above_upper_bound():
    with pytest.raises(ValueError, match="No value of age"):
        validate_bounds({"fare": (1, 1), "age": (90, 0)})
