"""Training data, cached once in each of the layouts that the learners read."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod

from foldwise.functions.randomness import DEFAULT_SEED, row_hash
from foldwise.functions.sql_text import quote_identifier
from foldwise.learning.bins import DEFAULT_BINS, DEFAULT_LEVELS, Bins
from foldwise.learning.rows import ALL_ROWS, Batch, RowSelection
from foldwise.operators.blocks import Block, BlockTable, build_block
from foldwise.operators.moments import ColumnStats, column_stats
from foldwise.runtime import materialize, ensure_min_partitions

WEIGHT_COLUMN = "_weight"
MIN_PARTITION_CELLS = 4_000
MAX_PARTITION_CELLS = 500_000
# Approximate number of rows in each randomly sampled block within which a feature is permuted.
SHUFFLED_BLOCK_ROWS = 4_096
# Approximate upper limit on the bytes of row data that one task sorts into these blocks.
SHUFFLED_TASK_BYTES = 256 * 2**20


@dataclass(frozen=True)
class RowReader:
    """Reads a row selection from a block that has one entry per table row."""

    features: tuple[str, ...]
    tags: tuple[str, ...]

    def __call__(self, block: Block, rows: RowSelection) -> Batch:
        indices = rows.positions(
            dict(zip(self.tags, block["tags"])), len(block["label"])
        )
        columns = dict(zip(self.features, block["features"].take(indices, axis=1)))
        label = block["label"].take(indices)
        weight = block["weight"].take(indices)
        return Batch(
            len(indices),
            columns,
            label,
            weight,
            np.ones(len(indices), np.int64),
            block["hash"].take(indices),
        )


@dataclass(frozen=True)
class CellReader:
    """Reads a row selection from a block that has one entry per cell, with a row count for each selection."""

    bins: Bins

    def __call__(self, block: Block, rows: RowSelection) -> Batch:
        indices = np.flatnonzero(block[rows])
        label = block["label"].take(indices)
        weight = block["weight"].take(indices)
        count = block[rows].take(indices).astype(np.int64)
        batch = Batch(
            len(indices), {}, label, weight, count, block["hash"].take(indices)
        )
        batch.remember(self.bins, lambda: block["features"].take(indices, axis=1))
        return batch


@dataclass(frozen=True)
class BlockSource:
    """A block table with its reader and entry count. Only ``read`` may be serialized and sent to tasks."""

    table: BlockTable
    read: Callable[[Block, RowSelection], Batch]
    entries: int


class TrainingData:
    """Numeric features, a label, optional row weights and the tag columns that define folds.

    Classifiers require a label of 0 or 1. Weights are frequency weights: a row of weight 3 counts as three rows,
    including towards the minimum leaf size. Trees discretize each feature into at most ``max_bins`` bins. Features
    in ``categories`` are unordered codes, which trees split into subsets; levels outside the ``max_levels`` most
    frequent are grouped into one. Use as a context manager to release the cached data on exit.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        label: str,
        features: Sequence[str],
        tags: Sequence[str] = (),
        weight: str | None = None,
        seed: int = DEFAULT_SEED,
        max_bins: int = DEFAULT_BINS,
        categories: Sequence[str] = (),
        max_levels: int = DEFAULT_LEVELS,
    ):
        if unknown := set(categories) - set(features):
            raise ValueError(
                f"The categories {sorted(unknown)} are not among the features."
            )
        self.key = key
        self.label = label
        self.features = tuple(features)
        self.tags = tuple(tags)
        self.seed = seed
        self.max_bins = max_bins
        self.categories = tuple(categories)
        self.max_levels = max_levels
        self.is_weighted = weight is not None
        self.spark = df.sparkSession
        projected_df = df.dropna(subset=[label]).selectExpr(
            quote_identifier(key),
            quote_identifier(label),
            f"double({quote_identifier(weight) if weight else 1}) AS {WEIGHT_COLUMN}",
            *(
                f"nanvl(double({quote_identifier(feature)}), NULL) AS {quote_identifier(feature)}"
                for feature in features
            ),
            *(
                f"int({quote_identifier(tag)}) AS {quote_identifier(tag)}"
                for tag in tags
            ),
        )
        self.frame = ensure_min_partitions(projected_df, key).persist()
        self._cached: dict[Hashable, Any] = {}
        self._expected: dict[RowSelection, None] = {}
        self._locks: dict[Hashable, threading.Lock] = {}

    def __enter__(self) -> TrainingData:
        return self

    def __exit__(self, *exc_info) -> None:
        for cached in self._cached.values():
            if isinstance(cached, BlockSource):
                cached.table.release()
        self.frame.unpersist()

    @property
    def n_rows(self) -> int:
        return self.once("count", self.frame.count)

    @property
    def stats(self) -> dict[str, ColumnStats]:
        return self.once("stats", lambda: column_stats(self.frame, self.features))

    @property
    def bins(self) -> Bins:
        def fit() -> Bins:
            return Bins.fit(
                self.frame,
                self.features,
                self.max_bins,
                self.n_rows,
                self.categories,
                self.max_levels,
            )

        return self.once("bins", fit)

    def stats_for(self, rows: RowSelection) -> dict[str, ColumnStats]:
        """Return the centering and scaling statistics for a fit on ``rows``. In this class, all fits share them."""
        return self.stats

    def bins_for(self, rows: RowSelection) -> Bins:
        """Return the bins for a fit on ``rows``. In this class, all fits share them."""
        return self.bins

    def is_binned_by(self, bins: Bins | None) -> bool:
        return bins is not None and bins is self._cached.get("bins")

    def by_selection(self, selections: Sequence[RowSelection]) -> DataFrame:
        """Explode each row into one copy per occurrence in each selection, with its index as ``selection_no``."""
        index_arrays_sql = ", ".join(
            f"array_repeat({idx}, {rows.count_sql()})"
            for idx, rows in enumerate(selections)
        )
        return self.frame.withColumn(
            "selection_no", expr(f"explode(concat({index_arrays_sql}))")
        )

    def rows(self) -> BlockSource:
        """Return the table as blocks with one entry per row, without binning or aggregation."""

        def pack() -> BlockSource:
            return self._row_source(
                BlockTable.pack(self._hashed_rows(), self._layout | {"tags": self.tags})
            )

        return self.once("rows", pack)

    def shuffled_rows(self, rows: RowSelection = ALL_ROWS) -> BlockSource:
        """Return the table as randomly sampled blocks, so a feature can be permuted in each without a Spark shuffle.

        Block assignment and row order depend only on the seed and the table's row count.
        Pass ``rows`` when only that selection will be read, so other rows are filtered out before repartitioning.
        """
        layout = self._layout | {"tags": self.tags}

        def build_sorted_block(group: pa.Table) -> Block:
            return build_block(group.sort_by("_hash"), layout)

        def shuffle() -> BlockSource:
            n_blocks = max(math.ceil(self.n_rows / SHUFFLED_BLOCK_ROWS), 1)
            # Keep rows with a null tag; the reader decides whether they belong to the selection.
            selected_df = self._hashed_rows().filter(f"({rows.sql()}) IS NOT FALSE")
            n_selected = self.n_rows if rows == ALL_ROWS else selected_df.count()
            bucketed_df = selected_df.withColumn("_block", pmod("_hash", lit(n_blocks)))
            min_partitions = math.ceil(
                8 * len(bucketed_df.columns) * n_selected / SHUFFLED_TASK_BYTES
            )
            n_partitions = min(
                n_blocks, max(self.frame.rdd.getNumPartitions(), min_partitions, 1)
            )
            return replace(
                self._row_source(
                    BlockTable.of_groups(
                        bucketed_df, "_block", build_sorted_block, n_partitions
                    )
                ),
                entries=n_selected,
            )

        return self.once(("shuffled rows", rows), shuffle)

    def expect(self, selections: Iterable[RowSelection]) -> None:
        """Register selections that will be passed to ``cells``, so they can all be counted in a single scan."""
        self._expected.update(dict.fromkeys(selections))

    def cells(self, selections: Iterable[RowSelection]) -> BlockSource:
        """Return the table with features binned and identical rows aggregated into cells, counted per selection.

        This is lossless for trees, and the number of cells stops growing once all bin combinations are occupied.
        """
        self.expect(selections)
        expected = tuple(self._expected)
        return self.once(expected, lambda: self._count_cells(expected))

    def once(self, cache_key: Hashable, build: Callable[[], Any]) -> Any:
        """Return the cached value for ``cache_key``, calling ``build`` on first access. Thread-safe."""
        with self._locks.setdefault(cache_key, threading.Lock()):
            if cache_key not in self._cached:
                self._cached[cache_key] = build()
            return self._cached[cache_key]

    @property
    def _layout(self) -> dict:
        return {
            "features": self.features,
            "label": self.label,
            "weight": WEIGHT_COLUMN,
            "hash": "_hash",
        }

    def _hashed(self, df: DataFrame, hash_cols: Sequence[str], salt: str) -> DataFrame:
        hashed_df = df.withColumn(
            "_hash", row_hash(list(map(quote_identifier, hash_cols)), self.seed, salt)
        )
        return hashed_df.drop(self.key).withColumn(
            self.label, col(self.label).cast("double")
        )

    def _hashed_rows(self) -> DataFrame:
        return self._hashed(self.frame, [self.key], "row order")

    def _row_source(self, table: BlockTable) -> BlockSource:
        return BlockSource(table, RowReader(self.features, self.tags), self.n_rows)

    def _count_cells(self, selections: Sequence[RowSelection]) -> BlockSource:
        group_cols = [*self.features, self.label, WEIGHT_COLUMN]
        count_cols = {rows: f"_count_{idx}" for idx, rows in enumerate(selections)}
        cells_df = materialize(
            self.bins.transform(self.frame)
            .groupBy(group_cols)
            .agg(
                *(
                    expr(f"sum({rows.count_sql()}) AS {name}")
                    for rows, name in count_cols.items()
                )
            )
        )
        n_cells = cells_df.count()
        parallelism = min(
            self.spark.sparkContext.defaultParallelism, n_cells // MIN_PARTITION_CELLS
        )
        n_partitions = max(1, parallelism, math.ceil(n_cells / MAX_PARTITION_CELLS))
        # Sorting does not affect random draws; it only makes floating-point sums reproducible on the same cluster.
        sorted_df = (
            self._hashed(cells_df, group_cols, "cell order")
            .repartition(n_partitions, "_hash")
            .sortWithinPartitions("_hash")
        )
        return BlockSource(
            BlockTable.pack(sorted_df, self._layout | count_cols, n_partitions),
            CellReader(self.bins),
            n_cells,
        )
