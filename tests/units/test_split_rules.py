"""Tests for split rules on hand-built single-node histograms, and for pruning on a hand-built tree."""

import math

import numpy as np

from foldwise.learners.trees.forests import prune_pessimistically
from foldwise.learners.trees.model import LEAF, NODE_DTYPE, Tree
from foldwise.learners.trees.rules import (
    AssociationRule,
    CandidateSplits,
    GainRatioRule,
    RandomCutRule,
    SideStats,
    VarianceRule,
)
from tests.support import assert_close


def node(
    rows_by_bin: list[list[int]], positives_by_bin: list[list[int]]
) -> CandidateSplits:
    """Build a node's candidate splits from per-feature bin counts, prepending an empty missing-value bin."""
    histograms = np.pad(
        np.array([[rows_by_bin], [positives_by_bin]], float), [(0, 0)] * 3 + [(1, 0)]
    )
    left = histograms.cumsum(axis=-1)
    totals = left[:, :, :1, -1:]
    return CandidateSplits(
        SideStats(*histograms),
        SideStats(*left),
        SideStats(*(totals - left)),
        SideStats(*totals),
        (left[0] > 0) & (left[0] < totals[0]),
    )


def choose(rule, splits: CandidateSplits, seed: int = 0):
    with np.errstate(divide="ignore", invalid="ignore"):
        return rule.choose(splits, np.random.default_rng(seed))


def binary_entropy(probability: float) -> float:
    return -sum(p * math.log(p) for p in (probability, 1 - probability) if p)


def test_association_rule_prefers_monotonic_trend_over_single_strong_split():
    splits = node([[50] * 4, [50] * 4], [[10, 20, 30, 40], [4, 46, 40, 10]])
    ranks = np.repeat(range(4), 50)
    labels = np.concatenate(
        [np.arange(50) < positives for positives in (10, 20, 30, 40)]
    )
    association_scores = choose(AssociationRule(), splits).merit[0]
    assert_close(association_scores[0], 199 * np.corrcoef(ranks, labels)[0, 1] ** 2)
    assert (
        association_scores.argmax() == 0
        and choose(VarianceRule(), splits).merit.argmax() == 1
    )


def test_association_rule_stops_when_adjusted_p_value_is_not_significant():
    splits = node([[100, 100], [100, 100]], [[42, 58], [50, 50]])
    adjusted_p_value = 2 * math.erfc(math.sqrt(199 * 0.16**2 / 2))
    assert choose(AssociationRule(1.01 * adjusted_p_value), splits).merit.max() > 0
    assert (
        choose(AssociationRule(0.99 * adjusted_p_value), splits).merit.max()
        == -math.inf
    )


def test_gain_ratio_rule_excludes_features_with_below_average_gain():
    splits = node([[500, 500], [30, 970]], [[200, 300], [30, 470]])
    balanced_gain = 1_000 * (binary_entropy(0.5) - binary_entropy(0.4))
    unbalanced_gain = 1_000 * binary_entropy(0.5) - 970 * binary_entropy(470 / 970)
    choice = choose(GainRatioRule(), splits)
    assert_close(choice.gain[0], [balanced_gain, unbalanced_gain])
    assert_close(
        choice.merit[0], [-math.inf, unbalanced_gain / (1_000 * binary_entropy(0.03))]
    )


def test_features_are_sampled_in_proportion_to_sqrt_gain_ratio():
    splits = node([[500, 500], [500, 500]], [[200, 300], [50, 450]])
    weights = np.sqrt(
        [
            binary_entropy(0.5) - binary_entropy(0.4),
            binary_entropy(0.5) - binary_entropy(0.1),
        ]
    )
    sampled_features = [
        choose(GainRatioRule(draws=1), splits, seed).merit.argmax()
        for seed in range(1_000)
    ]
    assert abs(np.mean(sampled_features) - weights[1] / weights.sum()) < 0.05


def test_random_splits_stay_within_node_range():
    splits = node([[0, 10, 10, 10, 0]], [[0, 1, 5, 9, 0]])
    assert {choose(RandomCutRule(), splits, seed).cut.item() for seed in range(30)} == {
        2,
        3,
    }


def test_split_is_pruned_when_leaf_error_bounds_exceed_parent_bound():
    """Node 1 has 5 errors in 14 rows; its leaves have 2 in 9 and 2 in 5.

    The upper error bounds (parent vs. leaves) are 6.26 vs. 2.94 + 2.75 at confidence 0.25,
    and 10.31 vs. 6.39 + 4.39 at confidence 0.001.
    """
    nodes = np.zeros(5, NODE_DTYPE)
    nodes["depth"], nodes["left"] = [0, 1, 1, 2, 2], [1, 3, LEAF, LEAF, LEAF]
    nodes["weight"], nodes["total"] = [214, 14, 200, 9, 5], [205, 5, 200, 2, 3]
    assert list(prune_pessimistically(Tree(nodes), 0.25).nodes["left"]) == [
        1,
        3,
        LEAF,
        LEAF,
        LEAF,
    ]
    assert list(prune_pessimistically(Tree(nodes), 0.001).nodes["left"]) == [
        1,
        LEAF,
        LEAF,
    ]
