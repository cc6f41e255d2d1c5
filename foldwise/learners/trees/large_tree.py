"""Unpruned Gini decision tree with exact splits, stored as a DataFrame because its size grows with the data.

Nodes near the root are too large for a single task, so each level is split using aggregations and distributed
running totals. Once a branch is small enough, it leaves that loop and a single task grows the rest of its subtree
(Panda et al. 2009). Both code paths choose identical splits.

Categorical features may have any cardinality. Within a node, each value is encoded as its positive rate, and the
best threshold on those rates is the optimal binary partition of the values (Breiman et al. 1984).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    get,
    ifnull,
    isnull,
    length,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from foldwise.functions.sql_text import quote_identifier
from foldwise.learners.trees.subtrees import (
    NODE_TABLE_SCHEMA,
    TreeLimits,
    grow_subtrees,
)
from foldwise.learning.base import Model, SessionModel, PrecomputedScore
from foldwise.learning.rows import RowSelection
from foldwise.operators.joins import lookup_join, estimate_row_bytes
from foldwise.operators.ordering import running_totals, windowed_running_totals
from foldwise.operators.reshaping import stack
from foldwise.runtime import materialize, ship_package
from foldwise.sources.outputs import OutputFolder, create_summary_df

# A branch is grown in a single task once its cells (distinct feature rows) are within both this count and this
# fraction of the total.
TASK_CELLS, TASK_SHARE = 500_000, 0.25

_COUNT_COLUMNS = ("n", "n_positive")
_NODE_BYTES = 96


@dataclass(frozen=True, eq=False)
class LargeTree(SessionModel):
    """Decision tree backed by the node table ``parts``. Node i has left child 2i and right child 2i + 1.

    A row goes left if its numeric value, or its category's positive rate, is at most ``cut``. Missing values and
    categories that the node did not see in training go to the larger child.
    """

    key: str
    numbers: tuple[str, ...]
    categories: tuple[str, ...]
    parts: DataFrame | None

    @property
    def features(self) -> tuple[str, ...]:
        return *self.numbers, *self.categories

    def nodes(self) -> DataFrame:
        """Return each node's split (null for leaves) with its total and positive row counts."""
        return (
            self._named()
            .filter("value IS NULL")
            .select("node_no", "feature", "cut", *_COUNT_COLUMNS)
        )

    def sets(self) -> DataFrame:
        """Return the values seen by each categorical split, with a ``goes_left`` flag."""
        category_df = self._named().filter("value IS NOT NULL")
        return category_df.selectExpr(
            "node_no", "feature", "value", "n_positive / n <= cut AS goes_left"
        )

    def with_leaves(self, df: DataFrame) -> DataFrame:
        """Add each row's ``leaf_no`` and that leaf's positive rate as ``probability``.

        Rows traverse the tree with a lookup join per level. Levels that are small enough are broadcast.
        """
        depth = length(F.bin("node_no")) - 1
        size_rows = (
            self.parts.groupBy(depth, isnull("value"))
            .agg(F.sum(estimate_row_bytes(self.parts)))
            .collect()
        )
        level_bytes = {(level, is_node): size for level, is_node, size in size_rows}
        nodes_df = self.parts.filter("value IS NULL").withColumn(
            "share", F.expr("n_positive / n")
        )
        routed_df = df.select(
            struct("*").alias("given"),
            xxhash64(quote_identifier(self.key)).alias("cell"),
            lit(1).cast("bigint").alias("node_no"),
            lit(None).cast("double").alias("probability"),
            *_feature_columns(self.numbers, self.categories),
        )
        for level in sorted(level for level, is_node in level_bytes if is_node):
            splits_df = nodes_df.filter(depth == level).drop("value", "n_positive")
            joined_df = lookup_join(
                routed_df, splits_df, ["node_no"], ["cell"], level_bytes[level, True]
            )
            joined_df = _with_split_side(
                joined_df,
                self,
                self.parts.filter(depth == level),
                level_bytes.get((level, False), 0),
            )
            goes_left = "ifnull(goes_left, 2 * n_left >= n)"
            updated_columns = {
                "node_no": F.expr(
                    f"if(feature_no IS NULL, node_no, 2 * node_no + int(NOT {goes_left}))"
                ),
                "probability": coalesce("share", "probability"),
            }
            routed_df = joined_df.withColumns(updated_columns).select(routed_df.columns)
            routed_df = materialize(routed_df) if level % 8 == 7 else routed_df
        return routed_df.select(
            "given.*", col("node_no").alias("leaf_no"), "probability"
        )

    def attach(
        self, df: DataFrame, rows: RowSelection, name: str
    ) -> tuple[DataFrame, Model]:
        scored_df = self.with_leaves(
            df.select(
                struct("*").alias("_row"),
                *map(quote_identifier, {self.key, *self.features}),
            )
        )
        return scored_df.select(
            "_row.*", col("probability").alias(name)
        ), PrecomputedScore(name)

    def save(self, out: OutputFolder, name: str) -> LargeTree:
        """Write the tree to ``<name>.model`` and the table ``<name>_parts``, and return the reloaded copy."""
        out.write_table(f"{name}_parts", self.parts)
        out.save(name, replace(self, parts=None))
        return self.load(out, name)

    @staticmethod
    def load(out: OutputFolder, name: str) -> LargeTree:
        return replace(
            out.load(name), parts=out.read_table(f"{name}_parts", NODE_TABLE_SCHEMA)
        )

    def _named(self) -> DataFrame:
        return self.parts.withColumn(
            "feature", get(lit(list(self.features)), "feature_no")
        )


def grow_large_tree(
    df: DataFrame,
    key: str,
    label: str,
    numbers: Sequence[str],
    categories: Sequence[str],
    limits: TreeLimits = TreeLimits(),
) -> LargeTree:
    """Fit a tree on the rows without missing values. Ties are broken by feature order, then by lowest threshold."""
    spark = df.sparkSession
    tree = LargeTree(key, tuple(numbers), tuple(categories), None)
    ship_package(spark)
    feature_cols = [f"x{i}" for i in range(len(tree.features))]
    train_df = df.select(
        col(quote_identifier(label)).alias("y"), *_feature_columns(numbers, categories)
    ).dropna()
    cells_df = train_df.groupBy(feature_cols).agg(
        count("*").alias("n"), F.expr("count_if(y = 1) AS n_positive")
    )
    cells_df, max_node_cells = _materialize_and_aggregate(
        cells_df.withColumns(
            {"cell": xxhash64(*feature_cols), "node_no": F.expr("1L")}
        ),
        count("*"),
    )
    max_task_cells = min(TASK_CELLS, math.ceil(TASK_SHARE * max_node_cells))

    node_dfs = [create_summary_df(spark, [], NODE_TABLE_SCHEMA)]
    branch_dfs = []
    while max_node_cells:
        level_bytes = F.sum(ifnull(octet_length("value"), lit(0)) + _NODE_BYTES)
        level_df, level_bytes = _materialize_and_aggregate(
            _split_level(cells_df, tree, limits, max_node_cells <= TASK_CELLS),
            level_bytes,
        )
        node_dfs.append(level_df.drop("left_cells", "right_cells"))
        splits_df = level_df.filter("n_left IS NOT NULL").select(
            "node_no", "feature_no", "cut", "left_cells", "right_cells"
        )
        joined_df = _with_split_side(
            lookup_join(
                cells_df, splits_df, ["node_no"], ["cell"], level_bytes
            ).dropna(),
            tree,
            level_df,
            level_bytes,
        )
        child_columns = {
            "node_no": F.expr("2 * node_no + int(NOT goes_left)"),
            "size": F.expr("if(goes_left, left_cells, right_cells)"),
        }
        is_large = col("size") > max_task_cells
        routed_df = joined_df.withColumns(child_columns).select(
            *cells_df.columns, "size"
        )
        routed_df, max_node_cells = _materialize_and_aggregate(
            routed_df, F.max(when(is_large, col("size")))
        )
        cells_df = routed_df.filter(is_large).drop("size")
        branch_dfs.append(routed_df.filter(~is_large))

    def grow_branch(branch: pa.Table) -> pa.Table:
        return grow_subtrees(branch, feature_cols, limits)

    if branch_dfs:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        node_dfs.append(
            stack(branch_dfs)
            .repartition(num_partitions, "node_no")
            .groupBy("node_no")
            .applyInArrow(grow_branch, NODE_TABLE_SCHEMA)
        )
    return replace(tree, parts=materialize(stack(node_dfs)))


def _materialize_and_aggregate(
    df: DataFrame, agg_expr: Column
) -> tuple[DataFrame, int]:
    materialized_df = materialize(df)
    return materialized_df, materialized_df.agg(agg_expr).first()[0] or 0


def _feature_columns(numbers: Sequence[str], categories: Sequence[str]) -> list[Column]:
    # Adding zero normalizes -0.0 to 0.0.
    exprs = [
        f"nanvl(double({quote_identifier(column)}), NULL) + 0D" for column in numbers
    ]
    exprs += [f"string({quote_identifier(column)})" for column in categories]
    return [F.expr(f"{expr} AS x{i}") for i, expr in enumerate(exprs)]


def _split_level(
    cells_df: DataFrame, tree: LargeTree, limits: TreeLimits, fits_in_task: bool
) -> DataFrame:
    """Compute the node table rows for the nodes in ``cells_df``, with the cell count on each side of the split."""
    first_category_idx = len(tree.numbers)
    count_cols = [*_COUNT_COLUMNS, "cells"]
    stack_args = ", ".join(
        (
            f"{i}, x{i}, string(NULL)"
            if i < first_category_idx
            else f"{i}, double(NULL), x{i}"
        )
        for i in range(len(tree.features))
    )
    value_counts_df = materialize(
        cells_df.selectExpr(
            "node_no",
            *_COUNT_COLUMNS,
            f"stack({len(tree.features)}, {stack_args}) AS (feature_no, number, value)",
        )
        .groupBy("node_no", "feature_no", "number", "value")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            count("*").alias("cells"),
        )
    )
    grouped_by_cut = value_counts_df.groupBy(
        "node_no", "feature_no", F.expr("ifnull(number, n_positive / n)").alias("cut")
    )
    add_running_totals = windowed_running_totals if fits_in_task else running_totals
    cumulative_df = add_running_totals(
        grouped_by_cut.agg(*(F.sum(name).alias(name) for name in count_cols)),
        ["node_no", "feature_no"],
        ["cut"],
        count_cols,
    )

    # The cross-product difference ("lean") is an exact integer, so equally good splits get identical gains.
    left_positives, total_positives = (
        f"CAST({prefix}_n_positive AS decimal(18))" for prefix in ("running", "total")
    )
    cross_diff_sql = (
        f"double({left_positives} * total_n - {total_positives} * running_n)"
    )
    is_allowed = F.expr(
        f"least(running_n, total_n - running_n) >= {limits.min_leaf} AND lean != 0"
    )
    is_allowed &= limits.may_split(
        col("node_no"), col("total_n"), col("total_n_positive")
    )
    split = F.expr(
        "struct(-lean * lean / (running_n * double(total_n - running_n)) AS loss, feature_no, cut, "
        "running_n AS n_left, running_cells AS left_cells, total_cells - running_cells AS right_cells)"
    )
    nodes_df = (
        cumulative_df.withColumn("lean", F.expr(cross_diff_sql))
        .groupBy("node_no")
        .agg(
            *(F.max(f"total_{name}").alias(name) for name in _COUNT_COLUMNS),
            F.min(when(is_allowed, split)).alias("split"),
        )
        .select("node_no", *_COUNT_COLUMNS, "split.*")
        .drop("loss")
    )
    # Safe to broadcast: each of these nodes exceeds the per-task cell limit, so there are few of them.
    best_splits_df = broadcast(nodes_df.select("node_no", "feature_no", "cut"))
    category_df = value_counts_df.filter(f"feature_no >= {first_category_idx}").join(
        best_splits_df, ["node_no", "feature_no"]
    )
    return stack([nodes_df, category_df.drop("number", "cells")])


def _with_split_side(
    rows: DataFrame, tree: LargeTree, level: DataFrame, set_bytes: int
) -> DataFrame:
    """Add ``goes_left`` to rows already joined to their node's split. It is null for missing or unseen values."""

    def select_split_value(feature_indices: range, data_type: str) -> Column:
        cases = "".join(f" WHEN {i} THEN x{i}" for i in feature_indices)
        return F.expr(f"CASE feature_no WHEN -1 THEN {data_type}(NULL){cases} END")

    numeric_goes_left = select_split_value(range(len(tree.numbers)), "double") <= col(
        "cut"
    )
    if not (set_bytes and tree.categories):
        return rows.withColumn("goes_left", numeric_goes_left)
    sets_df = level.filter("value IS NOT NULL").selectExpr(
        "node_no", "value", "n_positive / n <= cut AS in_left_set"
    )
    keyed_df = rows.withColumn(
        "value",
        select_split_value(range(len(tree.numbers), len(tree.features)), "string"),
    )
    joined_df = lookup_join(
        keyed_df, sets_df, ["node_no", "value"], ["cell"], set_bytes
    )
    return joined_df.withColumn("goes_left", coalesce(numeric_goes_left, "in_left_set"))
