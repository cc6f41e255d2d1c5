"""Partition rows into shards of nearly equal byte size using a k-d tree over their metadata.

Each tree node represents a range of shards. It is split at the byte-weighted median of the dimension with the
widest spread; a node with an odd number of shards is split proportionally. Similar rows are colocated, so a
reader filtering on one language or source only has to open a few shards.

Medians are exact and computed without sorting. Each pass builds a histogram of bytes per node, and the next pass
refines only the bin that contains the median. Only the tree and these histograms are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, TimestampType

from foldwise.llm.frames import column, row_key, salted_left_join, unique_column_name
from foldwise.operators.joins import lookup_join
from foldwise.operators.ordering import with_row_number
from foldwise.runtime import materialize
from foldwise.sources.outputs import create_summary_df

MAX_SHARDS = 500_000

# A split key is a 30-bit quantized position along one dimension, followed by 32 tie-breaker bits.
_POSITION_BITS, _TIE_BITS = 30, 32
_MAX_RANK = 2**62
_BINS_PER_PASS, _MIN_BINS_PER_NODE = 2**14, 16
_LEVELS_PER_CHECKPOINT = 3


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    size_column: str,
    id_column: str = "doc_id",
    target_bytes: int | None = None,
    shards: int | None = None,
    together: str | None = None,
    tolerance: float = 0.05,
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, the zero-based row number within the shard ordered by id.

    Specify either ``target_bytes`` or the number of ``shards``. Numeric and timestamp dimensions are partitioned by
    value and all others by hash, which colocates equal values. Spread is measured relative to the whole table, and
    ties go to the first dimension. All columns are materialized between passes, so drop text columns beforehand.

    Rows with the same value in the ``together`` column share a shard. Such a group is split only if both of its ends
    are more than half the ``tolerance`` (a fraction of the mean shard size) from the split point. Shard sizes then
    deviate from the mean by at most that tolerance or the largest row. An infinite tolerance never splits a group.

    Each input row produces one output row. Null or negative sizes count as 0, null or infinite numbers sort lowest,
    and null is treated as its own category. Ids may be null or non-unique; duplicate rows share a shard but get
    distinct slots. With fewer rows than shards, some shards stay empty. Empty input returns no rows.
    """
    if (target_bytes is None) == (shards is None) or not dimensions:
        raise ValueError(
            "Give at least one dimension, and either target_bytes or shards."
        )
    if not tolerance > 0:
        raise ValueError("The tolerance has to be above 0.")
    point = array(*(_coordinate(df, dimension) for dimension in dimensions))
    size = greatest(column(size_column).cast("long"), lit(0))
    row_hash = xxhash64(
        column(id_column), size, point, *([column(together)] if together else [])
    )
    group_hash = xxhash64(column(together)) if together else row_hash
    staged_df = materialize(
        df.select(
            struct("*"), column(id_column), row_hash, group_hash, size, point
        ).toDF("row", "id", "own", "group", "bytes", "point")
    )

    total_bytes, lower_bounds, upper_bounds = staged_df.agg(
        F.sum("bytes"), *_bounds_aggregates("point", len(dimensions))
    ).first()
    total_bytes = total_bytes or 0
    shards = max(1, -(-total_bytes // target_bytes)) if shards is None else shards
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(
            f"Between 1 and {MAX_SHARDS} shards are possible, not {shards}."
        )

    # A unit is assigned atomically. It is either a whole group or one row of a group large enough to need splitting.
    slack_bytes = tolerance / 2 * max(total_bytes, 1) / shards
    group_aggs = (
        F.sum("bytes").alias("bytes"),
        F.min("point").alias("point"),
        (F.sum("bytes") > 2 * slack_bytes).alias("is_large"),
    )
    groups_df = materialize(
        staged_df.groupBy("group")
        .agg(*group_aggs)
        .withColumn("keys", _split_keys(lower_bounds, upper_bounds))
        .drop("point")
    )
    members_df = staged_df.withColumn("unit", col("group"))
    units_df = groups_df.where("NOT is_large").selectExpr(
        "`group` AS unit", "bytes", "keys", "0L AS rank"
    )
    large_groups_df = groups_df.where("is_large").select("group", "keys")
    if num_large_groups := large_groups_df.count():
        members_df = lookup_join(
            staged_df,
            large_groups_df,
            ["group"],
            ["own"],
            num_large_groups * (64 + 8 * len(dimensions)),
        )
        members_df = materialize(
            members_df.withColumn("unit", expr("if(keys IS NULL, `group`, own)"))
        )
        row_units_df = (
            members_df.dropna(subset=["keys"])
            .groupBy("unit", "keys")
            .agg(F.sum("bytes").alias("bytes"))
        )
        units_df = materialize(
            units_df.unionByName(
                row_units_df.withColumn("rank", shiftrightunsigned("unit", 2) + 1)
            )
        )

    assignments_df = _build_partition_tree(
        units_df.withColumn("shard", lit(0)),
        len(dimensions),
        shards,
        total_bytes / shards,
        slack_bytes,
    )
    sharded_df = salted_left_join(
        members_df.select("row", "id", "own", "unit"),
        assignments_df.select("unit", "shard"),
        "unit",
        "own",
    )
    numbered_df = with_row_number(
        materialize(sharded_df), ["shard"], ["id", "own"], "place"
    )
    passthrough_columns = (
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    )
    return numbered_df.select(
        *passthrough_columns, "shard", (col("place") - 1).alias("slot")
    )


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[str],
    target_bytes: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write documents to a new directory as one Parquet file per ``shard``, each with about ``target_bytes`` of text."""
    key_column = unique_column_name(docs, "_row_key")
    size_column = unique_column_name(docs, "_bytes")
    keyed_df = docs.withColumn(key_column, row_key(id_column, text_column))
    metadata_df = keyed_df.select(
        key_column,
        *map(column, dimensions),
        octet_length(column(text_column)).alias(size_column),
    )
    assignments_df = assign_shards(
        metadata_df, dimensions, size_column, key_column, target_bytes
    )
    sharded_df = keyed_df.drop("shard").join(
        assignments_df.groupBy(key_column).agg(F.min("shard").alias("shard")),
        key_column,
    )
    sharded_df.repartition("shard").sortWithinPartitions("shard", key_column).drop(
        key_column
    ).write.partitionBy("shard").parquet(path)


def _coordinate(df: DataFrame, dimension: str) -> Column:
    if not isinstance(df.schema[dimension].dataType, (NumericType, TimestampType)):
        return xxhash64(column(dimension)).cast("double")
    value = column(dimension).cast("double")
    return when(
        F.abs(value) < float("inf"), value / 2
    )  # Halve the value so that differences cannot overflow.


def _bounds_aggregates(array_column: str, length: int) -> list[Column]:
    return [
        array(*(agg_fn(col(array_column)[axis]) for axis in range(length)))
        for agg_fn in (F.min, F.max)
    ]


def _split_keys(
    lower_bounds: Sequence[float | None], upper_bounds: Sequence[float | None]
) -> Column:
    keys = []
    for axis, (low, high) in enumerate(zip(lower_bounds, upper_bounds)):
        normalized = (
            coalesce((col("point")[axis] - low) / (high - low), lit(0))
            if low != high
            else lit(0)
        )
        position = (normalized * (2**_POSITION_BITS - 1)).cast("long")
        keys.append(shiftleft(position, _TIE_BITS) + pmod("group", lit(2**_TIE_BITS)))
    return array(*keys)


@dataclass
class _Node:
    """A k-d tree node covering shards ``[first, stop)``. ``bytes_before`` is the total size of all earlier shards.

    The median lies in the key range ``low`` to ``high`` on ``axis``, with ``bytes_below`` bytes below that range. If
    a group has to be split, ``inside`` holds its key, and ``low`` and ``high`` become row ranks within that group.
    """

    first: int
    stop: int
    bytes_before: int
    axis: int = 0
    low: int = 0
    high: int = -1
    bytes_below: int = 0
    inside: int | None = None

    @property
    def middle(self) -> int:
        return (self.first + self.stop) // 2

    @property
    def cut(self) -> tuple[int, int]:
        """The split point as ``(key, rank)``. Units at or above it go to the right child."""
        return (self.low, 0) if self.inside is None else (self.inside, self.low)

    def narrow(
        self, bins: pd.DataFrame, shard_bytes: float, slack_bytes: float
    ) -> None:
        """Narrow the search to the median's bin. Once one key remains, assign it to the side that minimizes imbalance.

        The target is cumulative from shard 0, so errors do not accumulate across splits.
        """
        target_bytes = self.middle * shard_bytes - self.bytes_before
        bin_sizes = bins.bytes.to_numpy()
        median_bin = min(
            int(np.searchsorted(self.bytes_below + np.cumsum(bin_sizes), target_bytes)),
            len(bin_sizes) - 1,
        )
        self.low, self.high = int(bins.low.iloc[median_bin]), int(
            bins.high.iloc[median_bin]
        )
        self.bytes_below += int(bin_sizes[:median_bin].sum())
        if self.low < self.high:
            return
        undershoot = target_bytes - self.bytes_below
        overshoot = self.bytes_below + bin_sizes[median_bin] - target_bytes
        if self.inside is None and min(undershoot, overshoot) > slack_bytes:
            self.inside, self.low, self.high = self.low, 0, _MAX_RANK
            return
        if overshoot <= undershoot:
            self.low, self.bytes_below = self.low + 1, self.bytes_below + int(
                bin_sizes[median_bin]
            )
        self.high = -1

    def children(self) -> tuple[_Node, _Node]:
        bytes_before_right = self.bytes_before + self.bytes_below
        return _Node(self.first, self.middle, self.bytes_before), _Node(
            self.middle, self.stop, bytes_before_right
        )


def _build_partition_tree(
    units_df: DataFrame,
    num_dimensions: int,
    shards: int,
    shard_bytes: float,
    slack_bytes: float,
) -> DataFrame:
    """Split the tree one whole level at a time. Until a unit reaches a leaf, ``shard`` is its node's first shard."""
    level, depth = [_Node(0, shards, 0)], 0
    while nodes := {node.first: node for node in level if node.stop - node.first > 1}:
        if depth and depth % _LEVELS_PER_CHECKPOINT == 0:
            units_df = materialize(units_df)
        for first_shard, min_keys, max_keys in (
            units_df.groupBy("shard")
            .agg(*_bounds_aggregates("keys", num_dimensions))
            .collect()
        ):
            if node := nodes.get(first_shard):
                node.axis = int(
                    np.argmax(
                        (np.array(max_keys) >> _TIE_BITS)
                        - (np.array(min_keys) >> _TIE_BITS)
                    )
                )
                node.low, node.high = min_keys[node.axis], max_keys[node.axis]
        while active_nodes := [
            node for node in nodes.values() if node.low <= node.high
        ]:
            for first_shard, bins in (
                _key_histograms(units_df, active_nodes)
                .toArrow()
                .to_pandas()
                .sort_values("low")
                .groupby("shard")
            ):
                nodes[first_shard].narrow(bins, shard_bytes, slack_bytes)

        splits = [
            (node.first, node.axis, *node.cut, node.middle) for node in nodes.values()
        ]
        splits = create_summary_df(
            units_df.sparkSession,
            splits,
            "shard int, axis int, cut long, cut_rank long, middle int",
        )
        child_shard = expr(
            "if(keys[axis] > cut OR keys[axis] = cut AND rank >= cut_rank, middle, shard)"
        )
        units_df = (
            units_df.join(broadcast(splits), "shard", "left")
            .withColumn("shard", child_shard)
            .select(units_df.columns)
        )
        level, depth = [
            child for node in nodes.values() for child in node.children()
        ], depth + 1
    return units_df


def _key_histograms(units_df: DataFrame, nodes: Sequence[_Node]) -> DataFrame:
    num_bins = max(_BINS_PER_PASS // len(nodes), _MIN_BINS_PER_NODE)
    search_ranges = [
        (
            node.first,
            node.axis,
            node.inside,
            node.low,
            node.high,
            (node.high - node.low) // num_bins + 1,
        )
        for node in nodes
    ]
    schema = "shard int, axis int, inside long, low long, high long, width long"
    return (
        units_df.join(
            broadcast(create_summary_df(units_df.sparkSession, search_ranges, schema)),
            "shard",
        )
        .withColumn(
            "key",
            expr(
                "CASE WHEN inside IS NULL THEN keys[axis] WHEN keys[axis] = inside THEN rank END"
            ),
        )
        .where("key BETWEEN low AND high")
        .groupBy("shard", expr("(key - low) DIV width").alias("bin"))
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("bytes").alias("bytes"),
        )
    )
