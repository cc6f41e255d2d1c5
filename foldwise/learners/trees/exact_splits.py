"""Exact split search: find each node's best threshold among all observed values of every feature.

The search needs sums grouped by node, feature and value, sorted by value. For low-cardinality features the
sums fit in arrays and a search takes one scan. Otherwise they stay in a DataFrame, where every feature is
range-partitioned so that no single task has to sort all of its values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, posexplode

from foldwise.functions.sql_text import (
    bucket_index_sql,
    double_literal,
    quote_identifier,
)
from foldwise.operators.blocks import Block, BlockTable, plan_passes
from foldwise.operators.moments import column_means
from foldwise.operators.ordering import SLICE_COLUMN, sliced_running_totals
from foldwise.runtime import ensure_min_partitions

MAX_LISTED_VALUES = 100_000
SLICE_VALUES = 1_000_000


class SplitQuery(Protocol):
    """Input to a split search: each row's node and the weight, target and loss it contributes.

    Implemented both in SQL, where the 0/1 label is ``_y``, and on NumPy arrays. Rows outside ``nodes`` are skipped.
    """

    nodes: Sequence[int]

    def with_figures(self, rows: DataFrame) -> DataFrame:
        """Add the ``_node``, ``_weight``, ``_target`` and ``_loss`` columns."""

    def figures(
        self, columns: dict[str, np.ndarray], label: np.ndarray
    ) -> Sequence[np.ndarray]:
        """Return the node, weight, target and loss arrays, in that order."""


class SplitStats(NamedTuple):
    n: int
    weight: float
    target: float


@dataclass(frozen=True)
class Split:
    """The best split of a node on one feature, with ties broken by the lowest threshold.

    ``cut`` is None if no threshold leaves enough rows on both sides. ``products`` holds the sums of x, x squared
    and x times the target for the centered feature x, unless the feature is constant in the node.
    """

    feature: str
    whole: SplitStats
    loss_sum: float
    products: Sequence[float] | None
    gain: float = 0.0
    cut: float | None = None
    left: SplitStats | None = None

    @property
    def right(self) -> SplitStats:
        return SplitStats(*(total - left for total, left in zip(self.whole, self.left)))

    @property
    def squared_correlation(self) -> float:
        """Squared correlation between the feature and a 0/1 target, or 0 if undefined."""
        sum_x, sum_xx, sum_xy = self.products or (0, 0, 0)
        n, _, positives = self.whole
        denominator = (sum_xx - sum_x**2 / n) * positives * (1 - positives / n)
        return (
            (sum_xy - sum_x * positives / n) ** 2 / denominator
            if denominator > 0
            else 0.0
        )


class SplitFinder(Protocol):
    def search(self, query: SplitQuery) -> dict[int, list[Split]]:
        """Return the best split per feature, in feature order, for every non-empty node."""


@contextmanager
def open_split_finder(
    frame: DataFrame, label: str, features: Sequence[str], min_leaf: int
) -> Iterator[SplitFinder]:
    """Drop rows with missing values, cache the rest and yield a finder for repeated split searches."""
    columns = (
        f"double({quote_identifier(feature)}) AS {quote_identifier(feature)}"
        for feature in features
    )
    rows = ensure_min_partitions(
        frame.dropna(subset=[label, *features]).selectExpr(
            f"double({quote_identifier(label)} = 1) AS _y", *columns
        )
    )
    values = (
        rows.select(posexplode(array(*features)))
        .distinct()
        .limit(MAX_LISTED_VALUES + 1)
        .toArrow()
    )
    if values.num_rows <= MAX_LISTED_VALUES:
        feature_indices, values = (column.to_numpy() for column in values.columns)
        with BlockTable.pack(rows, {"label": "_y", "features": features}) as table:
            yield _ArraySplitFinder(
                table,
                {
                    f: np.sort(values[feature_indices == i])
                    for i, f in enumerate(features)
                },
                min_leaf,
            )
        return
    try:
        yield _RangeSplitFinder(rows.persist(), features, min_leaf)
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class _ArraySplitFinder:
    table: BlockTable
    values: dict[str, np.ndarray]
    min_leaf: int

    def search(self, query: SplitQuery) -> dict[int, list[Split]]:
        values = self.values
        min_leaf = self.min_leaf
        splits = {}
        features = list(values)
        node_bytes = 32 * sum(map(len, values.values()))
        for node_range in plan_passes([node_bytes] * len(query.nodes)):

            def compute_histograms(
                block: Block, node_range=node_range
            ) -> Iterator[tuple[int, np.ndarray]]:
                node_ids, *stats = query.figures(
                    dict(zip(features, block["features"])), block["label"]
                )
                for node_id in query.nodes[node_range.start : node_range.stop]:
                    node_rows = np.flatnonzero(node_ids == node_id)
                    bin_weights = [None, *(stat.take(node_rows) for stat in stats)]
                    for i, distinct_values in (
                        enumerate(values.values()) if len(node_rows) else ()
                    ):
                        bins = np.searchsorted(
                            distinct_values, block["features"][i].take(node_rows)
                        )
                        yield node_id * len(values) + i, [
                            np.bincount(bins, w, len(distinct_values))
                            for w in bin_weights
                        ]

            def choose_split(key: int, sums: np.ndarray) -> Split:
                feature = features[key % len(values)]
                present = sums[0] > 0
                return _find_best_split(
                    feature, values[feature][present], sums[:, present], min_leaf
                )

            for key, split in sorted(
                self.table.add_up(
                    compute_histograms, node_bytes * len(node_range), choose_split
                ).items()
            ):
                splits.setdefault(key // len(values), []).append(split)
        return splits


def _find_best_split(
    feature: str, values: np.ndarray, sums: np.ndarray, min_leaf: int
) -> Split:
    n, weight, target, loss = sums.cumsum(axis=1)
    centered = values - values[len(values) // 2]
    products = [
        float(product)
        for product in (sums[0] @ centered, sums[0] @ centered**2, sums[2] @ centered)
    ]
    base_fields = (
        feature,
        SplitStats(round(n[-1]), float(weight[-1]), float(target[-1])),
        float(loss[-1]),
        products,
    )
    valid_cuts = np.flatnonzero((n >= min_leaf) & (n[-1] - n >= min_leaf))
    if not len(valid_cuts):
        return Split(*base_fields)
    denominator = weight * (weight[-1] - weight)
    gains = np.divide(
        (target * weight[-1] - target[-1] * weight) ** 2,
        denominator,
        out=np.zeros(len(n)),
        where=denominator > 0,
    )
    best = valid_cuts[gains[valid_cuts].argmax()]
    left = SplitStats(round(n[best]), float(weight[best]), float(target[best]))
    return Split(*base_fields, float(gains[best]), float(values[best]), left)


class _RangeSplitFinder:
    def __init__(self, rows: DataFrame, features: Sequence[str], min_leaf: int):
        self.rows = rows
        self.features = features
        self.min_leaf = min_leaf
        self.centres = column_means(rows, features)
        distinct_counts = rows.selectExpr(
            *(
                f"approx_count_distinct({quote_identifier(feature)}, 0.2)"
                for feature in features
            )
        ).first()
        self.borders = [
            self._borders(f, math.ceil(count / SLICE_VALUES))
            for f, count in zip(features, distinct_counts)
        ]

    def _borders(self, feature: str, n_slices: int) -> list[str]:
        if n_slices < 2:
            return []
        probabilities = [i / n_slices for i in range(1, n_slices)]
        return list(
            map(
                double_literal,
                self.rows.select(feature)
                .distinct()
                .approxQuantile(feature, probabilities, 0.1 / n_slices),
            )
        )

    def search(self, query: SplitQuery) -> dict[int, list[Split]]:
        feature_structs = ", ".join(
            f"({i} AS feature, {quote_identifier(f)} AS value, {bucket_index_sql(quote_identifier(f), boundaries)} AS {SLICE_COLUMN})"
            for i, (f, boundaries) in enumerate(zip(self.features, self.borders))
        )
        value_stats_df = (
            query.with_figures(self.rows)
            .filter(col("_node").isin(list(query.nodes)))
            .selectExpr(
                "_node",
                "_weight",
                "_target",
                "_loss",
                f"inline(array({feature_structs}))",
            )
            .groupBy("_node", "feature", SLICE_COLUMN, "value")
            .agg(
                F.count("*").alias("n"),
                *(
                    F.sum(f"_{name}").alias(name)
                    for name in ("weight", "target", "loss")
                ),
            )
        )
        # This form of the gain is exact for integer counts, so rounding cannot break ties between equally good splits.
        gain_sql = (
            "try_divide(pow(running_target * total_weight - total_target * running_weight, 2), "
            "running_weight * (total_weight - running_weight))"
        )
        min_leaf_filter = (
            f"running_n >= {self.min_leaf} AND total_n - running_n >= {self.min_leaf}"
        )
        x = f"(value - array({', '.join(map(double_literal, self.centres))})[feature])"
        best_splits_df = (
            sliced_running_totals(
                value_stats_df, ["_node", "feature"], ["value"], SplitStats._fields
            )
            .groupBy("_node", "feature")
            .agg(
                expr("(max(total_n), max(total_weight), max(total_target))"),
                F.sum("loss"),
                expr(
                    f"if(count(*) > 1, (sum(n * {x}), sum(n * {x} * {x}), sum(target * {x})), NULL)"
                ),
                expr(
                    f"max(({gain_sql}, -value, running_n, running_weight, running_target)) FILTER (WHERE {min_leaf_filter})"
                ),
            )
        )
        splits: dict[int, list[Split]] = {}
        for node_id, feature_idx, totals, loss, products, best in sorted(
            best_splits_df.collect(), key=lambda row: row[:2]
        ):
            cut_fields = (
                (best[0] or 0.0, 0.0 - best[1], SplitStats(*best[2:])) if best else ()
            )
            splits.setdefault(node_id, []).append(
                Split(
                    self.features[feature_idx],
                    SplitStats(*totals),
                    loss,
                    products,
                    *cut_fields,
                )
            )
        return splits
