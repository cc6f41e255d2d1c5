"""Tests for deep tree growth and categorical splits, using synthetic data."""

from dataclasses import replace
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from foldwise.learners.trees import exact, growth
from foldwise.learners.trees.boosting import (
    AdaBoost,
    GainTrees,
    GradientBoost,
    NewtonBoost,
)
from foldwise.learners.trees.forests import (
    BaggedTrees,
    ConditionalForest,
    ConditionalTree,
    DepthLimitedTree,
    ExtraTrees,
    LabelSample,
    PrunedTree,
    RandomForest,
    WeightedForest,
)
from foldwise.learners.trees.rules import VarianceRule
from foldwise.learning.base import FitRequest, Model, fit_all
from foldwise.learning.bins import Bins
from foldwise.learning.data import TrainingData
from foldwise.learning.rows import ALL_ROWS, Batch
from foldwise.learning.scoring import score
from foldwise.operators import blocks
from tests.support import assert_close, auc, sigmoid

LEVELS = 60


def predicted(model: Model, pdf: pd.DataFrame) -> np.ndarray:
    return model.predict(
        Batch(len(pdf), {name: pdf[name].to_numpy(float) for name in pdf})
    )


def fit_reference_tree(
    pdf: pd.DataFrame, features: list[str], max_depth: int, min_leaf: int
) -> tuple[pd.Series, int]:
    """Fit a Gini tree recursively and return each row's predicted probability and the depth reached."""
    best_mask, best_gain = None, 1e-9
    for feature in features if max_depth else ():
        for threshold in np.unique(pdf[feature])[:-1]:
            left_mask = pdf[feature].to_numpy() <= threshold
            n_left, y = left_mask.sum(), pdf.y.to_numpy()
            gain = (y[left_mask].sum() * len(y) - y.sum() * n_left) ** 2 / (
                n_left * (len(y) - n_left)
            )
            if min(n_left, len(y) - n_left) >= min_leaf and gain > best_gain:
                best_mask, best_gain = left_mask, gain
    if best_mask is None:
        return pd.Series(pdf.y.mean(), pdf.index), 0
    probabilities, depths = zip(
        *(
            fit_reference_tree(pdf[mask], features, max_depth - 1, min_leaf)
            for mask in (best_mask, ~best_mask)
        )
    )
    return pd.concat(probabilities).sort_index(), 1 + max(depths)


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    """Build a dataset whose label is the parity of `level` and is independent of the other features."""
    rng = np.random.default_rng(8)
    pdf = pd.DataFrame(
        {
            "level": rng.integers(LEVELS, size=3_000),
            "idle": rng.integers(LEVELS, size=3_000),
        }
    )
    pdf = pdf.assign(
        id=pdf.index, x=rng.integers(30, size=3_000), few=rng.integers(7, size=3_000)
    )
    return pdf.assign(y=pdf.level % 2)


def test_depth_25_tree_matches_reference(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(rng.integers(200, size=(1_200, 2)), columns=["a", "b"]).assign(
        y=rng.integers(2, size=1_200)
    )
    expected, depth = fit_reference_tree(pdf, ["a", "b"], 25, min_leaf=1)
    with TrainingData(
        spark.createDataFrame(pdf.reset_index()), "index", "y", ["a", "b"], max_bins=200
    ) as data:
        model = DepthLimitedTree(depth=25, min_leaf=1).fit(data)
    assert depth == model.trees[0].nodes["depth"].max() == 25
    assert_close(predicted(model, pdf), expected)
    assert_close(predicted(model, pd.concat([pdf] * 40))[: len(pdf)], expected)


def test_depth_30_exact_tree_matches_reference(spark, monkeypatch):
    # With alternating labels, each split isolates a single row.
    pdf = pd.DataFrame({"x": np.arange(40.0), "y": np.arange(40) % 2})
    expected, depth = fit_reference_tree(pdf, ["x"], 30, min_leaf=1)
    df = spark.createDataFrame(pdf)
    tree = exact.fit_pruned_gini_tree(
        df, "y", ["x"], complexity=-1e-9, depth=30, min_split=2, min_leaf=1
    )
    assert depth == max(tree).bit_length() - 1 == 30
    probability_sql = exact.tree_sql(
        tree, lambda leaf: f"{tree[leaf].n_positive} / {tree[leaf].n}"
    )
    assert_close(
        df.selectExpr("x", f"{probability_sql} AS share")
        .toPandas()
        .sort_values("x")
        .share,
        expected,
    )
    monkeypatch.setattr(exact, "MAX_NODES", 4)
    with pytest.raises(ValueError, match="raise min_leaf"):
        exact.fit_pruned_gini_tree(df, "y", ["x"], min_split=2, min_leaf=1)


@pytest.mark.parametrize("by_class", [False, True])
@pytest.mark.parametrize(("features_per_split", "size"), [(2, 500), (5, 500), (2, 0)])
def test_packed_histogram_matches_bincount(by_class, features_per_split, size):
    rng = np.random.default_rng(3)
    bins = Bins(
        ("fine", "flag", "constant", "level"),
        tuple(map(np.arange, (99, 1, 0, 0))),
        {3: np.arange(5)},
    )
    # The fifth feature is a copy of the first.
    params = growth.GrowthParams(
        VarianceRule(), 3, 1, (0, 1, 2, 3, 4), features_per_split, bins
    )
    full_builder = growth.TreeBuilder.plant(
        LabelSample(ALL_ROWS, trees=6), params, (1,)
    )
    builder = replace(
        full_builder,
        open_nodes=full_builder.open_nodes[::2],
        keys=full_builder.keys[::2],
        offered=full_builder.offered[::2],
    )
    bin_codes = np.array(
        [rng.integers(width, size=size) for width in (101, 3, 2, 7, 101)], np.uint8
    )
    node_ids = rng.integers(6, size=size)
    weights = rng.random(size)
    labels = rng.integers(2, size=size)
    row_stats = [weights, weights * labels]
    sample = (
        growth.SampledRows(bin_codes, row_stats[:1], classes=labels == 1)
        if by_class
        else growth.SampledRows(bin_codes, row_stats)
    )

    packed = builder.histogram(sample, node_ids)
    for sums, values in zip(builder.unpacked(packed), row_stats, strict=True):
        for node_sums, node, candidate_features in zip(
            sums, builder.open_nodes, builder.offered, strict=True
        ):
            assert_close(
                node_sums,
                [
                    np.bincount(bin_codes[feature], values * (node_ids == node), 101)
                    for feature in candidate_features
                ],
            )
    assert (
        packed.nbytes <= builder.histogram_bytes
        and packed.size < builder.unpacked(packed).size
    )


@pytest.mark.parametrize("by_class", [False, True])
@pytest.mark.parametrize("features_per_split", [3, 6])
@pytest.mark.parametrize("size", [200, 20_000])
def test_histogram_counts_sampled_rows_by_index_and_bundles_low_cardinality_features(
    by_class, features_per_split, size
):
    rng = np.random.default_rng(4)
    bins = Bins(tuple("abcdef"), tuple(map(np.arange, (20, 1, 2, 3, 1, 5))))
    params = growth.GrowthParams(
        VarianceRule(), 3, 1, tuple(range(6)), features_per_split, bins
    )
    builder = growth.TreeBuilder.plant(LabelSample(ALL_ROWS, trees=4), params, (1,))
    bin_codes = np.array(
        [rng.integers(width, size=5_000) for width in bins.widths], np.uint8
    )
    row_indices, node_ids, labels = (
        rng.integers(upper_bound, size=size) for upper_bound in (5_000, 4, 2)
    )
    row_stats = [weights := rng.random(size), weights * labels]
    sample_args = (
        (row_stats[:1], node_ids, labels == 1)
        if by_class
        else (row_stats, node_ids, None)
    )

    packed = builder.histogram(
        growth.SampledRows(bin_codes, *sample_args, row_indices), node_ids
    )
    for sums, values in zip(builder.unpacked(packed), row_stats, strict=True):
        for node, candidate_features in enumerate(builder.offered):
            assert_close(
                sums[node],
                [
                    np.bincount(
                        bin_codes[feature, row_indices], values * (node_ids == node), 22
                    )
                    for feature in candidate_features
                ],
            )
    assert bool(builder._bundles(size // 10)) == (size == 20_000)


def test_growing_levels_in_multiple_chunks_and_passes_yields_same_trees(
    spark, rows, monkeypatch
):
    noisy_pdf = rows.assign(
        y=(rows.y + (rows.id % 3 == 0)) % 2,
        x=rows.x.where((rows.few > 1) | (rows.id % 2 == 0)),
    )
    learners = [
        RandomForest(trees=2, depth=4, features_per_split=2),
        ExtraTrees(trees=2, depth=4),
    ]
    df = spark.createDataFrame(noisy_pdf)
    with TrainingData(
        df, "id", "y", ["level", "x", "few"], categories=["level"]
    ) as data:
        baseline_models = fit_all(data, [FitRequest(learner) for learner in learners])
        monkeypatch.setattr(growth, "PORTION_BYTES", 1)
        monkeypatch.setattr(blocks, "TASK_BYTES", 20_000)
        for baseline, model in zip(
            baseline_models,
            fit_all(data, [FitRequest(learner) for learner in learners]),
        ):
            assert_close(predicted(model, noisy_pdf), predicted(baseline, noisy_pdf))
        monkeypatch.setattr(growth, "MAX_NODES", 5)
        with pytest.raises(ValueError, match="raise min_leaf"):
            DepthLimitedTree().fit(data)


def test_single_categorical_split_separates_alternating_levels(spark, rows):
    forest_params = {"depth": 1, "trees": 3, "features_per_split": 3}
    learners = [
        *(
            learner_class(depth=1)
            for learner_class in (
                DepthLimitedTree,
                PrunedTree,
                ConditionalTree,
                BaggedTrees,
            )
        ),
        *(
            learner_class(**forest_params)
            for learner_class in (RandomForest, ConditionalForest, WeightedForest)
        ),
        *(
            learner_class(depth=1, rounds=1)
            for learner_class in (NewtonBoost, GradientBoost, AdaBoost, GainTrees)
        ),
    ]
    df = spark.createDataFrame(rows)
    features = ["idle", "x", "level"]
    with TrainingData(df, "id", "y", features, categories=["idle", "level"]) as data:
        extra_trees_model, *models = fit_all(
            data,
            [
                FitRequest(learner)
                for learner in (ExtraTrees(features=("level",)), *learners)
            ],
        )
    assert [
        auc(rows.y, predicted(model, rows)) for model in (extra_trees_model, *models)
    ] == [1] * (len(learners) + 1)
    assert score(df, {"p": models[0]}).where("p != y").isEmpty()
    with TrainingData(df, "id", "y", features) as ordinal_data:
        assert (
            auc(rows.y, predicted(DepthLimitedTree(depth=1).fit(ordinal_data), rows))
            < 0.6
        )


def test_categorical_split_is_optimal_regardless_of_encoding(spark, rows):
    rng = np.random.default_rng(4)
    pdf = rows.assign(
        y=(rng.random(len(rows)) < sigmoid(rng.normal(size=7))[rows.few]).astype(int)
    )
    pdf = pdf.assign(
        few=pdf.few.where(pdf.few != 3), renamed=rng.permutation(7)[pdf.few] * -2.5
    )

    def compute_split_sse(left_mask: pd.Series) -> float:
        return ((pdf.y - pdf.y.groupby(left_mask).transform("mean")) ** 2).sum()

    min_sse = min(
        compute_split_sse(rows.few.isin(subset))
        for size in (1, 2, 3)
        for subset in combinations(range(7), size)
    )
    features = ["few", "renamed"]
    with TrainingData(
        spark.createDataFrame(pdf), "id", "y", features, categories=features
    ) as data:
        for model in fit_all(
            data,
            [
                FitRequest(DepthLimitedTree(depth=1, features=(name,)))
                for name in data.features
            ],
        ):
            assert_close(((pdf.y - predicted(model, pdf)) ** 2).sum(), min_sse)


def test_rare_levels_are_grouped_and_unseen_levels_default_to_larger_child(spark):
    levels = [1] * 50 + [2] * 30 + [3] * 25 + list(range(10, 30))
    pdf = pd.DataFrame(
        {"level": levels, "y": [int(level in (1, 3)) for level in levels]}
    ).reset_index()
    test_pdf = pd.DataFrame({"level": [1, 2, 3, 10, 999, None]})
    for train_pdf, expected in (
        (pdf, [1, 0, 1, 0, 0, 1]),
        (pdf[pdf.level < 10], [1, 0, 1, 1, 1, 1]),
    ):
        df = spark.createDataFrame(train_pdf)
        with TrainingData(
            df, "index", "y", ["level"], categories=["level"], max_levels=3
        ) as data:
            assert (
                list(predicted(DepthLimitedTree(depth=1).fit(data), test_pdf))
                == expected
            )
    with pytest.raises(ValueError, match="not among the features"):
        TrainingData(df, "index", "y", ["level"], categories=["other"])


def test_high_cardinality_noise_feature_fails_association_test(spark, rows):
    with TrainingData(
        spark.createDataFrame(rows), "id", "y", ["idle", "x"], categories=["idle"]
    ) as data:
        conditional_model, gain_model, greedy_model = fit_all(
            data,
            [
                FitRequest(ConditionalTree()),
                FitRequest(GainTrees(rounds=1)),
                FitRequest(DepthLimitedTree()),
            ],
        )
    assert (
        conditional_model.features == ()
        and "idle" not in gain_model.features
        and "idle" in greedy_model.features
    )
