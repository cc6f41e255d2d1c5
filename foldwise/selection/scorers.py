"""Univariate feature scoring with plain Python scorers that scale to any number of rows.

A scorer is an ``Aggregate`` that returns at least a ``score``. Its ``add`` receives three arrays: feature values,
labels, and the row count of each (value, label) pair. Spark pre-aggregates duplicate rows before they reach Python.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import ClassVar, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row

from foldwise.functions.distributions import f_upper_tail
from foldwise.operators.aggregates import Aggregate, aggregate_groups

# Takes a scorer's result row for one feature and returns whether to keep the feature.
KeepPredicate = Callable[[Row], bool]


def score_features(
    counts_df: DataFrame, group_cols: Sequence[str], scorer: Aggregate
) -> DataFrame:
    """Apply the scorer to each group of a DataFrame with ``value``, ``label`` and ``count`` columns."""
    return aggregate_groups(counts_df, group_cols, ["value", "label", "count"], scorer)


def is_significant(scored: Row, level: float = 0.05) -> bool:
    return scored.p_value is not None and scored.p_value <= level


class _ClassStats(NamedTuple):
    n: float = 0.0
    mean: float = 0.0
    squares: float = 0.0
    low: float = math.inf
    high: float = -math.inf

    def merged(self, other: _ClassStats) -> _ClassStats:
        n = self.n + other.n
        delta = other.mean - self.mean
        sum_squares = (
            self.squares + other.squares + delta * delta * self.n * other.n / n
        )
        return _ClassStats(
            n,
            self.mean + delta * (other.n / n),
            sum_squares,
            min(self.low, other.low),
            max(self.high, other.high),
        )


class Anova(Aggregate):
    """One-way ANOVA by label. Undefined with fewer than two classes or no within-class variance."""

    returns: ClassVar[str] = "score double, p_value double"

    def start(self) -> dict[float, _ClassStats]:
        return {}

    def add(
        self, state: dict, values: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> dict:
        class_stats = {}
        for label in np.unique(labels).tolist():
            x = values[labels == label]
            n = counts[labels == label].astype(float)
            mean = n @ x / n.sum()
            class_stats[label] = _ClassStats(
                n.sum(), mean, n @ np.square(x - mean), x.min(), x.max()
            )
        return self.merge(state, class_stats)

    def merge(self, state: dict, other: dict) -> dict:
        return state | {
            label: state.get(label, _ClassStats()).merged(stats)
            for label, stats in other.items()
        }

    def finish(self, state: dict) -> tuple[float | None, float | None]:
        n, mean, sum_squares, low, high = (
            np.array(list(state.values())).reshape(-1, len(_ClassStats._fields)).T
        )
        if len(n) < 2 or not (low < high).any():
            return None, None
        dof = len(n) - 1, n.sum() - len(n)
        f_statistic = (n @ np.square(mean - n @ mean / n.sum()) / dof[0]) / (
            sum_squares[low < high].sum() / dof[1]
        )
        return float(f_statistic), float(f_upper_tail(f_statistic, *dof))
