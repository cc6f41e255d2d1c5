"""A one-hot encoded design matrix, partitioned so that no machine holds the coefficients of all levels.

Rows are partitioned by a *wide* (high-cardinality) categorical column, such as a ticket ID. All rows of a level
then fall in one block, so the level's coefficient is local to that block. Only the remaining terms are *shared*
across blocks: numeric features, levels of low-cardinality columns, and skewed levels of a wide column that have
too many rows for one block. The number of shared terms is bounded regardless of table size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, pmod, when, xxhash64

from foldwise.functions.sql_text import quote_identifier
from foldwise.learning.rows import RowSelection
from foldwise.operators.blocks import Block, BlockTable, build_block
from foldwise.operators.encoding import LevelTable
from foldwise.operators.joins import lookup_join, estimate_row_bytes
from foldwise.operators.reshaping import pivot_longer
from foldwise.runtime import (
    collect_bounded,
    run_concurrently,
    materialize,
    ensure_min_partitions,
)
from foldwise.sources.outputs import create_summary_df

# A categorical column with more levels than this is wide. The highest-cardinality column is always wide.
MAX_NARROW_LEVELS = 20_000
# A level of a wide column is shared once it has CROWDED_LEVEL_ROWS rows. On large tables the threshold
# is raised so that at most MAX_CROWDED_LEVELS levels per column qualify.
CROWDED_LEVEL_ROWS = 2_000
MAX_CROWDED_LEVELS = 100_000
BLOCK_ROWS = 25_000

_BLOCKS_PER_TASK = 20


class Standardizer(NamedTuple):
    """Standardises numeric features by mean and population standard deviation. Missing values and constant features become 0."""

    means: np.ndarray
    factors: np.ndarray

    def terms(self, numbers: np.ndarray) -> np.ndarray:
        """Return a matrix with a row of ones for the intercept, followed by one row per standardised feature."""
        terms = np.ones((len(numbers) + 1, numbers.shape[1]))
        np.subtract(numbers, self.means[:, None], out=terms[1:])
        terms[1:] *= self.factors[:, None]
        non_finite_idx = np.flatnonzero(~np.isfinite(terms))
        terms.put(non_finite_idx, np.nan_to_num(terms.take(non_finite_idx)))
        return terms


class SparseDesign:
    """Materialised training rows and their categorical levels. Levels are compared as strings, and null sets no indicator.

    Shared terms are indexed from 0: the intercept, the numeric features, and then the levels in ``shared`` by ``code``.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        label: str,
        numbers: Sequence[str],
        categories: Sequence[str],
        tags: Sequence[str] = (),
        weight: str | None = None,
    ):
        if not categories or len({*numbers, *categories}) < len(numbers) + len(
            categories
        ):
            raise ValueError(
                "A sparse design needs at least one category, and every column only once."
            )
        self.key = key
        self.numbers = tuple(numbers)
        self.tags = tuple(tags)
        self.categories = dict(df.select(*map(quote_identifier, categories)).dtypes)
        self.spark = df.sparkSession
        projected_df = df.dropna(subset=[label]).selectExpr(
            quote_identifier(key),
            f"double({quote_identifier(label)}) AS _label",
            f"double({quote_identifier(weight) if weight else 1}) AS _weight",
            *(
                f"nanvl(double({quote_identifier(column)}), NULL) AS {quote_identifier(column)}"
                for column in numbers
            ),
            *(
                f"string({quote_identifier(category)}) AS {quote_identifier(category)}"
                for category in categories
            ),
            *(
                f"int({quote_identifier(tag)}) AS {quote_identifier(tag)}"
                for tag in tags
            ),
        )
        self.rows = materialize(ensure_min_partitions(projected_df, key))
        unpivoted_df = pivot_longer(
            self.rows, [], categories, "column_name", "value", "string"
        ).dropna()
        level_counts_df = materialize(
            unpivoted_df.groupBy("column_name", "value").count()
        )
        collect_cardinalities = partial(
            collect_bounded, level_counts_df.groupBy("column_name").count(), "columns"
        )
        self.n_rows, cardinalities = run_concurrently(
            self.spark, [self.rows.count, lambda: dict(collect_cardinalities())]
        )

        by_cardinality = sorted(
            categories, key=lambda category: -cardinalities.get(category, 0)
        )
        self.wide = (
            by_cardinality[0],
            *(
                column
                for column in by_cardinality[1:]
                if cardinalities.get(column, 0) > MAX_NARROW_LEVELS
            ),
        )
        skew_threshold = max(CROWDED_LEVEL_ROWS, self.n_rows / MAX_CROWDED_LEVELS)
        shared_levels = sorted(
            level_counts_df.filter(
                ~col("column_name").isin(*self.wide) | (col("count") >= skew_threshold)
            ).collect()
        )
        encoded_levels = (
            (*level, code)
            for code, level in enumerate(shared_levels, start=1 + len(numbers))
        )
        self.shared = create_summary_df(
            self.spark,
            encoded_levels,
            "column_name string, value string, n_rows bigint, code int",
        )
        self.shared_rows = np.array(
            [self.n_rows] * (1 + len(numbers))
            + [level["count"] for level in shared_levels]
        )

    def scalings(
        self, selections: Sequence[RowSelection]
    ) -> dict[RowSelection, Standardizer]:
        """Compute a ``Standardizer`` for each row selection in a single aggregation."""
        selection_ids_sql = ", ".join(
            f"array_repeat({idx}, {selection.count_sql()})"
            for idx, selection in enumerate(selections)
        )
        quoted_cols = map(quote_identifier, self.numbers)
        stat_exprs = (
            f"array(ifnull(avg({x}), 0), if(min({x}) < max({x}), 1 / stddev_pop({x}), 0))"
            for x in quoted_cols
        )
        grouped = self.rows.withColumn(
            "_set", expr(f"explode(concat({selection_ids_sql}))")
        ).groupBy("_set")
        stats_by_selection = dict(
            grouped.agg(expr(f"array({', '.join(stat_exprs)})")).collect()
        )
        if len(stats_by_selection) < len(selections):
            raise ValueError("There are no rows to fit a model on.")
        return {
            selection: Standardizer(*np.reshape(stats_by_selection[idx], (-1, 2)).T)
            for idx, selection in enumerate(selections)
        }

    def blocks(
        self, category: str, fitted: Mapping[str, DataFrame], n_models: int
    ) -> BlockTable:
        """Partition the rows into blocks by a wide column, joining each row to the ``fitted`` coefficients of its unshared levels."""
        encoded_df = LevelTable.of(self.shared.drop("n_rows")).encode(
            self.rows, [self.key], list(self.categories)
        )
        for column, coefficients_df in fitted.items():
            nonzero_df = coefficients_df.filter("exists(coefficients, b -> b != 0)")
            nonzero_df = nonzero_df.select(
                col("value").alias(column), col("coefficients").alias(f"_of_{column}")
            )
            lookup_bytes = (
                nonzero_df.agg(
                    F.sum(estimate_row_bytes(nonzero_df) + 8 * n_models)
                ).first()[0]
                or 0
            )
            encoded_df = lookup_join(
                encoded_df, nonzero_df, [column], [self.key], lookup_bytes
            )
        code_cols = [f"{column}_code" for column in self.categories]
        unshared_level = when(isnull(f"{category}_code"), col(category))
        parallelism = self.spark.sparkContext.defaultParallelism
        n_blocks = math.ceil(self.n_rows / BLOCK_ROWS)
        n_tasks = max(
            min(n_blocks, parallelism), math.ceil(n_blocks / _BLOCKS_PER_TASK)
        )
        block_id = pmod(
            xxhash64(coalesce(unshared_level, col(self.key).cast("string"))),
            lit(n_blocks),
        )
        bucketed_df = encoded_df.withColumns(
            {"_level": unshared_level, "_block": block_id}
        ).drop(self.key, *self.categories)
        layout = {
            "label": "_label",
            "weight": "_weight",
            "numbers": self.numbers,
            "codes": code_cols,
            "tags": self.tags,
        }
        # Code 0 is reserved for the intercept, so it is safe to use as the "no shared level" sentinel.
        return BlockTable.of_groups(
            bucketed_df.fillna(0, code_cols),
            "_block",
            partial(_block, layout, category),
            n_tasks,
        )


def _block(layout: Mapping, category: str, group: pa.Table) -> Block:
    """Build a block from a group of rows, sorted so that rows with an unshared level of ``category`` come first.

    ``level`` holds the block-local index of that level. ``codes`` holds the distinct combinations of shared
    levels, and ``combination`` maps each row to one of them.
    """
    group = group.sort_by("_level")
    levels = group["_level"].drop_null().combine_chunks().dictionary_encode()
    block = build_block(group, layout) | {
        "level": levels.indices.to_numpy().astype(np.intp),
        "names": levels.dictionary,
    }
    block["codes"], block["combination"] = _unique_columns(block["codes"])
    for name in (name for name in group.column_names if name.startswith("_of_")):
        coef_lists = group[name].combine_chunks()
        if n_valid := len(coef_lists) - coef_lists.null_count:
            coef_matrix = np.zeros(
                (len(coef_lists.flatten()) // n_valid, len(coef_lists))
            )
            coef_matrix[:, coef_lists.is_valid().to_numpy(zero_copy_only=False)] = (
                coef_lists.flatten().to_numpy().reshape(n_valid, -1).T
            )
            field_name = "stored" if name == f"_of_{category}" else "offsets"
            block[field_name] = block.get(field_name, 0) + coef_matrix
    return block


def _unique_columns(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns of ``codes`` and the inverse index that maps each original column to one of them."""
    inverse = np.zeros(codes.shape[1], np.int64)
    for category_codes in codes:
        _, first_idx, inverse = np.unique(
            inverse << 32 | category_codes, return_index=True, return_inverse=True
        )
    return codes[:, first_idx], inverse.astype(np.min_scalar_type(len(first_idx)))
