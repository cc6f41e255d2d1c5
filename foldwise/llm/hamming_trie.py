"""Hamming-distance self-join of 64-bit fingerprints, by traversing a binary trie against itself.

A node pair represents all fingerprint pairs in its two subtrees, and is pruned as soon as the two prefixes differ
in more bits than allowed. Spark traverses the top of the trie as a DataFrame of node pairs until both subtrees of a
pair are small. A task then traverses those two subtrees locally. Dense regions are expanded deeper, so no task ever
holds more than two subtrees of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    shiftrightunsigned,
    when,
)

from foldwise.llm.components import EDGES_SCHEMA, contract_edges
from foldwise.operators.reshaping import stack
from foldwise.runtime import materialize, ship_package
from foldwise.sources.outputs import create_summary_df

SUBTREE_SIZE = 2**15

_MAX_LEVELS_PER_ROUND = 4
_NODE_PAIR_BATCH_SIZE = 2**15
_FINGERPRINTS_PER_TASK = 2**20


def find_similarity_edges(
    fingerprints: DataFrame, max_distance: int, subtree_size: int = SUBTREE_SIZE
) -> DataFrame:
    """Return edges that connect, directly or transitively, any two ``fingerprint`` values within ``max_distance`` bits.

    The input must be distinct and materialized. Each task emits a spanning forest of the pairs that it finds.
    """
    spark = fingerprints.sparkSession
    ship_package(spark)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subtrees = (
            (a.values.to_numpy(), b.values.to_numpy())
            for batch in batches
            for a, b in zip(*batch.columns)
        )
        return contract_edges(
            pairs for a, b in subtrees for pairs in find_close_pairs(a, b, max_distance)
        )

    root = create_summary_df(
        spark, [(0, 0, fingerprints.count())], "a long, b long, size long"
    )
    frontier = root
    depth = 0
    subtree_pairs = []
    total_fingerprints = 0
    while True:
        is_small = col("size") <= subtree_size
        max_size, small_size_sum = frontier.agg(
            F.max("size"), F.sum(when(is_small, col("size")))
        ).first()
        if small_size_sum is not None:
            subtree_pairs.append(
                _with_subtrees(frontier.filter(is_small), fingerprints, depth)
            )
            total_fingerprints += 2 * small_size_sum
        if max_size <= subtree_size:
            break
        levels = min(
            math.ceil(math.log2(max_size / subtree_size)), _MAX_LEVELS_PER_ROUND
        )
        pairs, depth = (
            _expand_node_pairs(frontier.filter(~is_small), levels, max_distance),
            depth + levels,
        )
        frontier = materialize(_with_subtree_size(pairs, fingerprints, depth))

    num_tasks = max(
        2 * spark.sparkContext.defaultParallelism,
        total_fingerprints // _FINGERPRINTS_PER_TASK,
    )
    return (
        stack(subtree_pairs)
        .repartition(num_tasks, "a", "b")
        .select("below_a", "below_b")
        .mapInArrow(find_edges, EDGES_SCHEMA)
    )


def _bit_prefix(depth: int) -> Column:
    """Return the leading ``depth`` bits of a fingerprint. Uses two shifts because shifting by 64 is a no-op."""
    return shiftrightunsigned(
        shiftrightunsigned("fingerprint", (64 - depth) // 2), (65 - depth) // 2
    )


def _expand_node_pairs(pairs: DataFrame, levels: int, max_distance: int) -> DataFrame:
    """Expand node pairs into the unique descendant pairs whose prefixes are still within ``max_distance``."""
    for side in "ab":
        descendants = expr(
            f"transform(sequence(0, {2**levels - 1}), step -> shiftleft({side}, {levels}) | step)"
        )
        pairs = pairs.withColumn(f"next_{side}", explode(descendants))
    candidates = pairs.filter(
        f"(a != b OR next_a <= next_b) AND bit_count(next_a ^ next_b) <= {max_distance}"
    )
    return candidates.selectExpr("next_a AS a", "next_b AS b")


def _with_subtree_size(
    pairs: DataFrame, fingerprints: DataFrame, depth: int
) -> DataFrame:
    """Keep the pairs where both nodes exist, and add the fingerprint count of the larger subtree."""
    node_counts = fingerprints.groupBy(_bit_prefix(depth)).count()
    joined = pairs.join(node_counts.toDF("a", "size_a"), "a").join(
        node_counts.toDF("b", "size_b"), "b"
    )
    return joined.selectExpr("a", "b", "greatest(size_a, size_b) AS size")


def _with_subtrees(pairs: DataFrame, fingerprints: DataFrame, depth: int) -> DataFrame:
    prefixes = pairs.select(explode(array("a", "b")).alias("path")).distinct()
    members = fingerprints.select(_bit_prefix(depth).alias("path"), "fingerprint").join(
        prefixes, "path", "left_semi"
    )
    subtrees = members.groupBy("path").agg(collect_list("fingerprint"))
    return pairs.join(subtrees.toDF("a", "below_a"), "a").join(
        subtrees.toDF("b", "below_b"), "b"
    )


@dataclass(frozen=True)
class _PatriciaTrie:
    """A path-compressed binary trie. Internal nodes are stored first, followed by the leaves.

    A node's prefix is ``value`` masked by ``known``.
    """

    value: np.ndarray
    known: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, leaves: np.ndarray) -> _PatriciaTrie:
        """Build a trie from sorted, distinct, unsigned values, with one internal node per pair of adjacent values."""
        suffix_mask = leaves[1:] ^ leaves[:-1]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_mask |= suffix_mask >> shift
        value = np.append(leaves[:-1], leaves)
        prefix_mask = ~np.append(suffix_mask, np.zeros_like(leaves))
        start = np.searchsorted(leaves, value & prefix_mask)
        stop = np.searchsorted(leaves, value | ~prefix_mask, "right")
        # A node's parent is the deeper of the two internal nodes on either side of its leaf range.
        depth_before = np.pad(
            np.bitwise_count(~suffix_mask).astype(int), 1, constant_values=-1
        )
        is_left = depth_before[stop] > depth_before[start]
        is_right = depth_before[start] > depth_before[stop]
        children = np.empty((2, len(suffix_mask)), np.int64)
        children[0, stop[is_left] - 1] = np.flatnonzero(is_left)
        children[1, start[is_right] - 1] = np.flatnonzero(is_right)
        return cls(value, prefix_mask, children)


def find_close_pairs(
    subtree_a: np.ndarray, subtree_b: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield batches of pairs within ``max_distance`` across two same-depth subtrees, or within one if they are equal."""
    trie = _PatriciaTrie.of(np.unique(np.append(subtree_a, subtree_b).view(np.uint64)))
    num_internal_nodes = trie.children.shape[1]
    is_self_join = num_internal_nodes + 1 == len(subtree_a)
    pending = [
        trie.children if is_self_join else trie.children[:, [trie.known.argmin()]]
    ]
    while pending:
        pairs = pending.pop()
        if pairs.shape[1] > _NODE_PAIR_BATCH_SIZE:
            pending += np.array_split(pairs, 2, axis=1)
            continue
        a, b = pairs
        mask_a, mask_b = trie.known[a], trie.known[b]
        distances = np.bitwise_count((trie.value[a] ^ trie.value[b]) & mask_a & mask_b)
        candidates = np.flatnonzero(distances <= max_distance)
        shallower = np.where(mask_a <= mask_b, a, b)[candidates]
        deeper = (a + b)[candidates] - shallower
        is_leaf_pair = shallower >= num_internal_nodes
        if is_leaf_pair.any():
            yield trie.value[
                np.stack([shallower[is_leaf_pair], deeper[is_leaf_pair]])
            ].view(np.int64)
            shallower = shallower[~is_leaf_pair]
            deeper = deeper[~is_leaf_pair]
        if len(shallower):
            pending.append(
                np.stack(
                    [trie.children.take(shallower, axis=1).ravel(), np.tile(deeper, 2)]
                )
            )
