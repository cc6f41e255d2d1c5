"""Split criteria that select a node's split from its histogram.

Array axes are (node, candidate feature, candidate cut).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from foldwise.functions.distributions import chi_square_upper_tail
from foldwise.functions.keyed_draws import KeyedRandom
from foldwise.learning.bins import MISSING_CODE

# Gains up to this fraction of a node's weight are treated as rounding error.
_GAIN_EPSILON = 1e-12
# Sums within this relative tolerance are treated as equal, since summation order varies across tasks.
_TIE_TOLERANCE = 1e-9


def is_at_least(values: np.ndarray, threshold: np.ndarray | float) -> np.ndarray:
    """Test ``values >= threshold`` with a tolerance, so partition-dependent rounding cannot break a tie."""
    return values >= threshold - _TIE_TOLERANCE * np.abs(threshold)


def stable_argmax(values: np.ndarray) -> np.ndarray:
    """Return the first index along the last axis whose value is within tolerance of the maximum."""
    return is_at_least(values, values.max(axis=-1, keepdims=True)).argmax(axis=-1)


class SideStats(NamedTuple):
    """Sums of weights and weighted targets."""

    weight: np.ndarray
    total: np.ndarray


@dataclass(frozen=True)
class CandidateSplits:
    """Sums per bin and on both sides of each cut, with a mask of the cuts that meet the minimum leaf size.

    ``unordered`` flags each node's categorical features, whose bins are sorted by ``order_levels``.
    """

    bins: SideStats
    left: SideStats
    right: SideStats
    whole: SideStats
    allowed: np.ndarray
    unordered: np.ndarray | bool = False


class SplitChoice(NamedTuple):
    """The selected cut per node and feature, its gain, and its ``merit`` score (-inf if the split is ineligible)."""

    cut: np.ndarray
    gain: np.ndarray
    merit: np.ndarray


def _take_at_cut(values: np.ndarray, cut: np.ndarray) -> np.ndarray:
    return values[np.arange(len(cut))[:, None], np.arange(cut.shape[1]), cut]


def _select_best_cut(
    gains: np.ndarray,
    candidates: CandidateSplits,
    min_gain: float = 0.0,
    ranking: np.ndarray | None = None,
) -> SplitChoice:
    gains = np.where(candidates.allowed, gains, -np.inf)
    cut = stable_argmax(
        gains if ranking is None else np.where(candidates.allowed, ranking, -np.inf)
    )
    gain = _take_at_cut(gains, cut)
    weight, total = (sums[..., 0] for sums in candidates.whole)
    tolerance = _GAIN_EPSILON * np.maximum(weight, np.square(total) / weight)
    return SplitChoice(cut, gain, np.where(gain > min_gain + tolerance, gain, -np.inf))


def _variance_gains(candidates: CandidateSplits, penalty: float = 0.0) -> np.ndarray:
    left, right, parent = (
        np.square(s.total) / (s.weight + penalty)
        for s in (candidates.left, candidates.right, candidates.whole)
    )
    return left + right - parent


def _weighted_entropy(
    subset_weight: np.ndarray, total_weight: np.ndarray
) -> np.ndarray:
    """Return the binary entropy of ``subset_weight / total_weight``, scaled by ``total_weight``."""
    p = np.clip(subset_weight / total_weight, 1e-300, 1 - 1e-16)
    return -total_weight * (p * np.log(p) + (1 - p) * np.log1p(-p))


@dataclass(frozen=True)
class VarianceRule:
    """Select the split with the largest reduction in squared error.

    For a binary target this is the Gini criterion. With Hessians as weights and a leaf ``penalty``
    it is the second-order boosting gain (Chen and Guestrin 2016).
    """

    penalty: float = 0.0
    min_gain: float = 0.0

    def choose(self, candidates: CandidateSplits, rng: KeyedRandom) -> SplitChoice:
        return _select_best_cut(
            _variance_gains(candidates, self.penalty), candidates, self.min_gain
        )


@dataclass(frozen=True)
class RandomCutRule:
    """Draw one random cut per feature and select the best (Geurts, Ernst and Wehenkel 2006)."""

    def choose(self, candidates: CandidateSplits, rng: KeyedRandom) -> SplitChoice:
        n_nodes, n_features, width = candidates.bins.weight.shape
        # Sending missing values right is a separate candidate only for nodes that have any, regardless of other nodes.
        ranking = rng.random((n_nodes, n_features, 2 * width))
        ranking[..., width:] *= candidates.bins.weight[..., MISSING_CODE, None] > 0
        return _select_best_cut(
            _variance_gains(candidates),
            candidates,
            ranking=ranking[..., : candidates.allowed.shape[-1]],
        )


@dataclass(frozen=True)
class GainRatioRule:
    """Select the highest gain ratio among features with at least average information gain (Quinlan 1993).

    Gain ratio is biased towards unbalanced splits. As published, each side therefore needs 5% of the node
    or 25 rows, and a feature's gain is penalized for its number of candidate splits (Quinlan 1996).

    If ``draws`` is set, the split is instead selected from that many features, sampled with probability
    proportional to the square root of their gain ratio (Xu et al. 2012).
    """

    draws: int | None = None

    def choose(self, candidates: CandidateSplits, rng: KeyedRandom) -> SplitChoice:
        left, right, parent = (
            _weighted_entropy(s.total, s.weight)
            for s in (candidates.left, candidates.right, candidates.whole)
        )
        is_balanced = is_at_least(
            np.minimum(candidates.left.weight, candidates.right.weight),
            np.minimum(candidates.whole.weight / 20, 25),
        )
        n_boundaries = np.maximum((candidates.bins.weight > 0).sum(axis=-1) - 1, 1)
        penalty = np.log(
            np.where(candidates.unordered, 2.0**n_boundaries - 1, n_boundaries)
        )[..., None]
        cut, gain, score = _select_best_cut(
            parent - left - right - penalty,
            replace(candidates, allowed=candidates.allowed & is_balanced),
        )
        is_eligible = score > -np.inf
        gain_ratio = np.where(
            is_eligible,
            gain
            / _weighted_entropy(
                _take_at_cut(candidates.left.weight, cut),
                candidates.whole.weight[..., 0],
            ),
            0,
        )
        if self.draws is None:
            mean_gain = np.where(is_eligible, gain, 0).sum(
                axis=1, keepdims=True
            ) / is_eligible.sum(axis=1, keepdims=True)
            is_eligible &= is_at_least(gain, mean_gain)
        else:
            sampling_keys = rng.exponential(size=gain_ratio.shape) / np.sqrt(gain_ratio)
            is_eligible &= sampling_keys.argsort(axis=1).argsort(axis=1) < self.draws
        return SplitChoice(cut, gain, np.where(is_eligible, gain_ratio, -np.inf))


@dataclass(frozen=True)
class AssociationRule:
    """Select the feature most associated with the class, then its best cut (Hothorn et al. 2006).

    This avoids bias towards features with many candidate cuts. Ordered features use the linear permutation
    test on bin indices, and categorical features use the chi-square test. A split requires a
    Bonferroni-adjusted p-value of at most ``significance``.
    """

    significance: float = 1.0

    def choose(self, candidates: CandidateSplits, rng: KeyedRandom) -> SplitChoice:
        weight = candidates.bins.weight[..., 1:]
        total = candidates.bins.total[..., 1:]
        n = weight.sum(axis=-1)
        positives = total.sum(axis=-1)
        ranks = np.arange(weight.shape[-1])
        centred_ranks = ranks - (weight @ ranks / n)[..., None]
        scaled_variance = (
            (weight * np.square(centred_ranks)).sum(axis=-1)
            * positives
            * (1 - positives / n)
        )
        statistic = np.where(
            scaled_variance > _GAIN_EPSILON,
            (n - 1) * np.square((total * centred_ranks).sum(axis=-1)) / scaled_variance,
            0,
        )
        if np.any(candidates.unordered):
            statistic = np.where(
                candidates.unordered, _level_chi_square(weight, total), statistic
            )
        cut, gain, score = _select_best_cut(_variance_gains(candidates), candidates)
        is_eligible = score > -np.inf
        if self.significance < 1:
            is_eligible &= (
                chi_square_upper_tail(statistic) * statistic.shape[1]
                <= self.significance
            )
        return SplitChoice(cut, gain, np.where(is_eligible, statistic, -np.inf))


def _level_chi_square(weight: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return the level-by-class chi-square statistic, converted to one degree of freedom.

    The conversion approximately preserves the p-value (Wilson and Hilferty 1931).
    """
    n = weight.sum(axis=-1)
    positives = total.sum(axis=-1)
    ss_between = (
        np.where(weight > 0, np.square(total) / weight, 0).sum(axis=-1)
        - np.square(positives) / n
    )
    ss_total = positives * (1 - positives / n)
    statistic = np.where(
        ss_total > _GAIN_EPSILON, (n - 1) * np.maximum(ss_between, 0) / ss_total, 0
    )
    dof = np.maximum((weight > 0).sum(axis=-1) - 1, 1)
    return (
        np.maximum(
            7 / 9 + np.sqrt(dof) * (np.cbrt(statistic / dof) - 1 + 2 / (9 * dof)), 0
        )
        ** 3
    )


SplitRule = VarianceRule | RandomCutRule | GainRatioRule | AssociationRule


def order_levels(rule: SplitRule, bins: SideStats, node_keys: np.ndarray) -> np.ndarray:
    """Return the category codes per node and feature in split order: missing, seen levels, then unseen levels.

    With levels sorted by mean target, the optimal binary partition is one of the cuts (Breiman et al. 1984).
    ``RandomCutRule`` uses a random order instead, which yields a random subset.
    """
    if isinstance(rule, RandomCutRule):
        sort_keys = KeyedRandom.of(node_keys, "levels").random(bins.weight.shape)
    else:
        # Cast to float32 so that equal means still tie despite rounding error in their sums.
        sort_keys = (bins.total / np.where(bins.weight > 0, bins.weight, 1)).astype(
            np.float32
        )
    sort_keys[bins.weight <= 0] = np.inf
    sort_keys[..., MISSING_CODE] = -np.inf
    return sort_keys.argsort(axis=-1, kind="stable")
