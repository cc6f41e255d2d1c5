"""Tests that bins and metrics are computed from all rows, even when a value or class is very rare."""

import numpy as np
import pandas as pd
import pytest
from foldwise.learners.trees.forests import DepthLimitedTree
from foldwise.learning import tallies
from foldwise.learning.base import PrecomputedScore
from foldwise.learning.data import TrainingData
from foldwise.learning.scoring import (
    ScoringRequest,
    evaluate_models,
    permutation_importance,
)
from tests.support import assert_close, auc, sigmoid


@pytest.fixture(scope="module")
def rare(spark):
    """Yield a dataset with about 0.1% positives and calibrated scores that are nearly all below 0.002."""
    rng = np.random.default_rng(0)
    risk, noise = rng.normal(size=(2, 60_000))
    pdf = pd.DataFrame(
        {
            "id": range(60_000),
            "y": (rng.random(60_000) < sigmoid(risk - 7.5)).astype(int),
        }
    )
    pdf = pdf.assign(
        sharp=sigmoid(risk + noise / 2 - 9), tied=sigmoid((risk - noise).round() - 9)
    )
    pdf["wrong"] = sigmoid(-risk)
    with TrainingData(
        spark.createDataFrame(pdf), "id", "y", ["sharp", "tied", "wrong"]
    ) as data:
        yield pdf, data


@pytest.mark.parametrize("partitions", [1, 13])
def test_tree_splits_on_rare_flag(spark, as_if_large, partitions):
    flag_expr = "int(id % 20000 = 7)"
    df = spark.range(200_000, numPartitions=partitions).selectExpr(
        "id", "id AS x", f"{flag_expr} AS flag", f"{flag_expr} AS y"
    )
    with TrainingData(df, "id", "y", ["x", "flag"], max_bins=8) as data:
        assert DepthLimitedTree(depth=1).fit(data).features == ("flag",)
        assert [list(edges) for edges in data.bins.edges] == [
            list(range(25_000, 200_000, 25_000)),
            [1],
        ]


@pytest.mark.parametrize("scores_per_slice", [10**6, 9_000])
def test_auc_is_exact_with_imbalanced_classes(rare, monkeypatch, scores_per_slice):
    monkeypatch.setattr(tallies, "SCORES_PER_SLICE", scores_per_slice)
    pdf, data = rare
    actual = evaluate_models(
        data, [ScoringRequest(PrecomputedScore(column)) for column in data.features]
    )
    assert_close(
        [metrics["auc"] for metrics in actual],
        [auc(pdf.y, pdf[column]) for column in data.features],
        1e-11,
    )
    assert {(metrics["n"], metrics["n_positive"]) for metrics in actual} == {
        (len(pdf), pdf.y.sum())
    }


@pytest.fixture(scope="module")
def noisy_members(spark):
    """Yield scores for ten ensemble members with independent errors, so the best blend needs all of them."""
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=2_000)
    member_scores = pd.DataFrame(
        {f"m{i}": sigmoid(labels / 2 + rng.normal(size=2_000)) for i in range(10)}
    )
    df = spark.createDataFrame(member_scores.assign(id=range(2_000), y=labels))
    with TrainingData(df, "id", "y", list(member_scores)) as data:
        yield pd.Series(labels), member_scores, data


def test_permutation_importance_is_negative_for_misleading_feature(rare):
    pdf, data = rare
    importance = permutation_importance(data, PrecomputedScore("wrong"))["wrong"]
    assert (
        importance == pytest.approx(auc(pdf.y, pdf.wrong) - 0.5, abs=0.06)
        and importance < 0
    )
