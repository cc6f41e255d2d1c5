"""Reproducibility tests: a given seed must produce the same model regardless of core count or Arrow batch size."""

import math

import numpy as np
import pandas as pd
import pytest

from foldwise.functions.keyed_draws import KeyedRandom
from foldwise.learners.trees import sampling
from foldwise.learners.trees.boosting import AdaBoost, GainTrees, GradientBoost
from foldwise.learners.trees.forests import (
    BaggedTrees,
    ConditionalForest,
    ExtraTrees,
    RandomForest,
    WeightedForest,
)
from tests.support import sigmoid

FEATURES = ("a", "b", "c", "mirror_of_a", "noise")
CLASSIFIERS = {
    "random_forest": RandomForest(trees=5, depth=6),
    "bagged_trees": BaggedTrees(trees=3, depth=6),
    "extra_trees": ExtraTrees(trees=3, depth=5),
    "cond_forest": ConditionalForest(trees=3, depth=5),
    "weighted_forest": WeightedForest(trees=3, depth=5),
    "gradient_boost": GradientBoost(rounds=3),
    "adaboost": AdaBoost(rounds=3, subsample=0.8),
    "gain_trees": GainTrees(rounds=2, depth=4),
}


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    """Synthetic data. Every split on ``a`` ties with one on ``mirror_of_a``; 20% of rows have identical features."""
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.normal(size=(30_000, 4)), columns=["a", "b", "c", "noise"])
    pdf.iloc[::5] = 0.25
    pdf = pdf.assign(id=pdf.index, a=pdf.a.round(1).clip(-1.5, 1.5))
    y = (rng.random(len(pdf)) < sigmoid(2 * pdf.a + pdf.b * pdf.c)).astype(int)
    price = np.where(pdf.a > 1, 263.1, 40.3 + pdf.b)
    return pdf.assign(
        mirror_of_a=-pdf.a,
        y=y,
        price=price,
        share=1 / rng.integers(1, 4, size=len(pdf)),
    )


def test_keyed_random_is_deterministic_given_seed_key_and_position():
    keys = np.array([7, -3, 2**62, 7])
    rng = KeyedRandom.of(keys, 1, "purpose")
    assert (rng.words(9)[0] == rng.words(9)[3]).all()
    assert (
        KeyedRandom.of(keys[::-1], 1, "purpose").words(9)[::-1] == rng.words(9)
    ).all()
    assert (rng.shorts(11)[:, 3:] == rng.shorts(8, first=3)).all()
    assert not (KeyedRandom.of(keys, 2, "purpose").words(9) == rng.words(9)).any()


def test_adjacent_keys_seeds_and_positions_give_independent_uniform_samples():
    keys = np.arange(100_000)
    samples = np.hstack(
        [KeyedRandom.of(keys, seed).random((len(keys), 3)) for seed in (1, 2)]
    )
    adjacent_key_samples = np.hstack([samples[:-1], samples[1:]])
    assert np.abs(np.corrcoef(adjacent_key_samples.T) - np.eye(12)).max() < 0.015
    assert (
        np.abs(np.sort(samples, axis=0) - (keys[:, None] + 0.5) / len(keys)).max()
        < 0.007
    )


@pytest.mark.parametrize("count", [1, 15, 16, 70, 400])
def test_per_cell_sampling_follows_poisson_and_binomial_distributions(count):
    rng = KeyedRandom.of(np.arange(200_000), 3)
    counts = np.full(200_000, count)
    outcomes = range(3 * count + 9)
    poisson_pmf = [
        math.exp(k * math.log(count) - count - math.lgamma(k + 1)) for k in outcomes
    ]
    cases = [(sampling.bootstrap_counts(rng, counts, 1)[0], poisson_pmf)]
    for fraction in (0.02, 0.5, 0.9):
        binomial_pmf = [
            math.comb(count, k) * fraction**k * (1 - fraction) ** max(count - k, 0)
            for k in outcomes
        ]
        cases.append((sampling.subsample_counts(rng, counts, fraction), binomial_pmf))
    for samples, expected_pmf in cases:
        empirical_pmf = np.bincount(samples, minlength=len(outcomes)) / len(samples)
        assert np.abs(np.cumsum(empirical_pmf - expected_pmf)).max() < 0.005
