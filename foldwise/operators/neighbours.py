"""An exact k-nearest-neighbour join that uses spatial partitioning to avoid a cross join.

A k-d tree partitions the points into regions of roughly equal size. Each query first searches its home
region, which gives an upper bound on the distance to its k-th neighbour, and then only the other regions
within that bound. Duplicate rows are collapsed beforehand, regions with many points are sharded, and
regions with many queries are replicated, so both sides of every cogroup are bounded in size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.functions.sql_text import double_literal, quote_identifier
from foldwise.operators.boxes import KDNode
from foldwise.operators.ordering import top_n_per_group, cumulative_window
from foldwise.runtime import (
    collect_bounded,
    run_concurrently,
    materialize,
    ship_package,
)
from foldwise.sources.outputs import create_summary_df

# Distances within this tolerance of the k-th nearest distance count as ties.
TIE_TOLERANCE = 1e-9
MIN_REGION_POINTS = 4_000
REGION_POINTS = 200_000
MAX_REGIONS = 8_192
GROUP_POINTS = 1_000_000
GROUP_QUERIES = 100_000

_SAMPLES_PER_REGION = 32
_LEAF_SIZE = 256
_QUERY_BATCH = 8_192


def neighbour_means(
    queries_df: DataFrame,
    points_df: DataFrame,
    scales: Mapping[str, float],
    values: Sequence[str],
    k_values: Sequence[int],
) -> DataFrame:
    """Return ``n_neighbours`` and the neighbours' mean ``values`` per distinct query and ``k`` in ``k_values``.

    Queries are deduplicated before the search; use ``lookup_join`` on the ``scales`` columns to join results back.
    Distance is Euclidean over those columns, each divided by its scale. The neighbours are the k nearest
    points plus any ties with the k-th, so the result does not depend on ids or row order.
    """
    sum_exprs = (F.sum(col(value).cast("double")).alias(value) for value in values)
    distinct_points_df = points_df.groupBy(_place(scales)).agg(
        F.count("*").alias("_copies"), *sum_exprs
    )
    distinct_queries_df = materialize(
        queries_df.select(*scales)
        .distinct()
        .withColumn("_place_no", monotonically_increasing_id())
    )
    candidates_df = _find_candidate_pairs(
        distinct_queries_df.select("_place_no", _place(scales)),
        distinct_points_df,
        _LocalSearch(max(k_values), 1.0),
    )

    distance_window = cumulative_window(["_place_no"], ["distance"])
    full_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    kth_distances = {
        f"_reach_{k}": F.max(when(col("_nearer") < k, col("distance"))).over(
            full_window
        )
        for k in k_values
    }
    ranked_df = candidates_df.withColumn(
        "_nearer", F.sum("_copies").over(distance_window) - col("_copies")
    ).withColumns(kth_distances)

    def build_summary_sql(k: int) -> str:
        filter_clause = (
            f"FILTER (WHERE distance <= _reach_{k} + {double_literal(TIE_TOLERANCE)})"
        )
        mean_exprs = (
            f"sum({quote_identifier(v)}) {filter_clause} / sum(_copies) {filter_clause} AS {quote_identifier(v)}"
            for v in values
        )
        return f"struct({k} AS k, sum(_copies) {filter_clause} AS n_neighbours, {', '.join(mean_exprs)})"

    summaries = expr(
        f"array({', '.join(map(build_summary_sql, k_values))}) AS _summaries"
    )
    return (
        ranked_df.groupBy("_place_no")
        .agg(summaries)
        .join(distinct_queries_df, "_place_no")
        .select(*scales, inline("_summaries"))
    )


def knn_join(
    queries_df: DataFrame,
    points_df: DataFrame,
    key: str,
    scales: Mapping[str, float],
    k: int,
    radius_factor: float = 1.0,
) -> DataFrame:
    """Return each query row's ``k`` nearest points, with ``rank_no``, ``neighbour_id`` and exact ``distance``.

    A ``radius_factor`` below 1 trades accuracy for speed: bounding boxes beyond that fraction of the k-th
    distance are pruned, so each neighbour is at most 1 / radius_factor times as far as the true one.
    """
    coordinates_df = points_df.select(
        col(key).alias("neighbour_id"), _place(scales)
    ).withColumn("_hash", xxhash64("_place"))
    capped_points_df = top_n_per_group(
        coordinates_df, ["_hash", "_place"], ["neighbour_id"], k, "_copy"
    ).drop("_hash", "_copy")
    candidates_df = _find_candidate_pairs(
        queries_df.select(key, _place(scales)),
        capped_points_df.withColumn("_copies", lit(1)),
        _LocalSearch(k, radius_factor),
    )
    ranked_df = top_n_per_group(
        candidates_df, [key], ["distance", "neighbour_id"], k, "rank_no"
    )
    return ranked_df.select(key, "rank_no", "neighbour_id", "distance")


def _place(scales: Mapping[str, float]) -> Column:
    scaled_sql = ", ".join(
        f"{quote_identifier(column)} / {double_literal(scale)}"
        for column, scale in scales.items()
    )
    return expr(f"array({scaled_sql or '0D'}) AS _place")


def _coordinates_to_matrix(coordinates: pa.Array | pa.ChunkedArray) -> np.ndarray:
    coordinates = (
        coordinates.combine_chunks()
        if isinstance(coordinates, pa.ChunkedArray)
        else coordinates
    )
    return (
        coordinates.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(coordinates), -1)
    )


def _lists(row_indices: np.ndarray, values: pa.Array, size: int) -> pa.ListArray:
    """Group ``values`` into one list per row. Both inputs must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(size + 1)).astype(np.int32), values
    )


def _find_candidate_pairs(
    queries_df: DataFrame, points_df: DataFrame, search: _LocalSearch
) -> DataFrame:
    """Return candidate (query, point) pairs, a small superset of the nearest neighbours."""
    spark = queries_df.sparkSession
    ship_package(spark)
    points_df = materialize(points_df)
    tree = _partition_space(points_df)

    @arrow_udf("bigint")
    def find_home_region(coordinates: pa.Array) -> pa.Array:
        regions = np.zeros(len(coordinates), np.int64)
        for region, rows in tree.homes(_coordinates_to_matrix(coordinates)):
            regions[rows] = region
        return pa.array(regions)

    def make_region_job(df: DataFrame) -> Callable[[], DataFrame]:
        return lambda: materialize(df.withColumn("_region", find_home_region("_place")))

    key_cols = queries_df.drop("_place").columns
    points_df, queries_df = run_concurrently(
        spark, [make_region_job(points_df), make_region_job(queries_df)]
    )
    shard_counts_df = _measure_regions(points_df, tree)

    def assign_shards(df: DataFrame, hash_cols: Sequence[str]) -> DataFrame:
        shard = pmod(F.hash(*hash_cols), col("_shards"))
        return (
            df.join(broadcast(shard_counts_df), "_region")
            .withColumn("_shard", shard)
            .drop("_shards")
        )

    points_df = assign_shards(points_df, points_df.columns)
    first_pass_df = _search_shards(
        assign_shards(queries_df, key_cols).withColumn("_radius", lit(math.inf)),
        points_df,
        search,
    )
    if not tree.halves and shard_counts_df.where("_shards > 1").isEmpty():
        return first_pass_df.select(*key_cols, inline("_found"))

    @arrow_udf("array<bigint>")
    def find_regions_in_radius(coordinates: pa.Array, radii: pa.Array) -> pa.Array:
        search_radii = radii.to_numpy() * search.reach + 2 * TIE_TOLERANCE
        matches = list(
            tree.within(_coordinates_to_matrix(coordinates), search_radii.take)
        )
        query_indices = np.concatenate(
            [np.zeros(0, int), *(rows for _, rows in matches)]
        )
        regions = np.repeat(
            np.array([region for region, _ in matches], np.int64),
            [len(r) for _, r in matches],
        )
        order = np.argsort(query_indices, kind="stable")
        return _lists(query_indices[order], pa.array(regions[order]), len(coordinates))

    first_pass_df = materialize(first_pass_df)
    cross_shard_queries_df = (
        first_pass_df.select(
            *key_cols, "_place", "_radius", struct("_region", "_shard").alias("_home")
        )
        .withColumn(
            "_region",
            explode(find_regions_in_radius.asNondeterministic()("_place", "_radius")),
        )
        .join(broadcast(shard_counts_df), "_region")
        .withColumn("_shard", expr("explode(sequence(0, _shards - 1))"))
        .where("_home != (_region, _shard)")
        .drop("_home", "_shards")
    )
    second_pass_df = _search_shards(
        materialize(cross_shard_queries_df), points_df, search
    )
    return first_pass_df.unionByName(second_pass_df).select(*key_cols, inline("_found"))


def _partition_space(points_df: DataFrame) -> KDNode:
    """Build a k-d tree from a bounded sample of the points. Its splits affect load balance, never the result."""
    n_points = points_df.count()
    parallelism = points_df.sparkSession.sparkContext.defaultParallelism
    n_regions = min(
        max(
            n_points // REGION_POINTS,
            min(n_points // MIN_REGION_POINTS, 2 * parallelism),
        ),
        MAX_REGIONS,
    )
    if n_regions < 2:
        return KDNode(leaf=1)
    sample = (
        points_df.select("_place")
        .sample(min(1.0, n_regions * _SAMPLES_PER_REGION / n_points), seed=0)
        .toArrow()
    )
    return KDNode.around(
        _coordinates_to_matrix(sample["_place"]), _SAMPLES_PER_REGION * 3 // 2
    )


def _measure_regions(points_df: DataFrame, tree: KDNode) -> DataFrame:
    """Fit the bounding boxes of ``tree`` to the points in place, and return the ``_shards`` count per region."""
    extents_df = (
        points_df.select("_region", posexplode("_place"))
        .groupBy("_region", "pos")
        .agg(
            F.count("*").alias("n"),
            F.min("col").alias("low"),
            F.max("col").alias("high"),
        )
        .groupBy("_region", "n")
        .agg(expr("sort_array(collect_list((pos, low, high))) AS axes"))
        .select("_region", "n", "axes.low", "axes.high")
    )
    rows = collect_bounded(extents_df, "regions", 2 * MAX_REGIONS * _SAMPLES_PER_REGION)
    tree.shrink_to(
        {region: (np.array(low), np.array(high)) for region, _, low, high in rows}
    )
    shard_counts = ((region, math.ceil(n / GROUP_POINTS)) for region, n, _, _ in rows)
    return create_summary_df(
        points_df.sparkSession, shard_counts, "_region bigint, _shards int"
    )


def _search_shards(
    queries_df: DataFrame, points_df: DataFrame, search: _LocalSearch
) -> DataFrame:
    """Search each query row's assigned shard, add the candidates as ``_found`` and tighten its ``_radius``."""
    shard_keys = ["_region", "_shard"]
    group_keys = ["_region", "_shard", "_copy"]
    spark = queries_df.sparkSession
    query_counts = collect_bounded(
        queries_df.groupBy(shard_keys).count(),
        "shards",
        2 * MAX_REGIONS * _SAMPLES_PER_REGION,
    )
    replica_counts = [
        (region, shard, math.ceil(count / GROUP_QUERIES))
        for region, shard, count in query_counts
    ]
    # Groups are hash-partitioned, so use extra partitions to keep most tasks to at most one group.
    n_partitions = 3 * sum(count for _, _, count in replica_counts) + 1

    def group_by_replica(df: DataFrame, replica_id: Column):
        replica_counts_df = broadcast(
            create_summary_df(
                spark, replica_counts, "_region bigint, _shard int, _needed int"
            )
        )
        return (
            df.join(replica_counts_df, shard_keys)
            .withColumn("_copy", replica_id)
            .repartition(n_partitions, *group_keys)
            .groupBy(group_keys)
        )

    query_cols = queries_df.columns
    payload_cols = points_df.drop("_place", *shard_keys).columns
    candidates = array(struct(lit(0.0).alias("distance"), *payload_cols)).alias(
        "_found"
    )
    schema = StructType(
        [*queries_df.schema, *points_df.select(candidates).schema]
    ).toNullable()

    def search_group(query_table: pa.Table, point_table: pa.Table) -> pa.Table:
        return search.answer(
            query_table.select(query_cols), point_table, payload_cols
        ).cast(to_arrow_schema(schema))

    grouped_queries = group_by_replica(
        queries_df, pmod(xxhash64(*query_cols), col("_needed")).cast("int")
    )
    return grouped_queries.cogroup(
        group_by_replica(points_df, expr("explode(sequence(0, _needed - 1))"))
    ).applyInArrow(search_group, schema)


@dataclass(frozen=True)
class _LocalSearch:
    """Nearest-neighbour search within one task, applying the join's two passes to a local k-d tree."""

    k: int
    reach: float

    def answer(
        self, queries: pa.Table, points: pa.Table, payload_cols: Sequence[str]
    ) -> pa.Table:
        radii = queries["_radius"].to_numpy().copy()
        pairs = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        if queries.num_rows:
            point_counts = points["_copies"].to_numpy()
            pairs.extend(
                self._pairs(
                    _coordinates_to_matrix(queries["_place"]),
                    _coordinates_to_matrix(points["_place"]),
                    point_counts,
                    radii,
                )
            )
        query_indices, point_indices, distances = map(np.concatenate, zip(*pairs))
        fields = [
            pa.array(distances),
            *(
                points[name].take(point_indices).combine_chunks()
                for name in payload_cols
            ),
        ]
        candidates = _lists(
            query_indices,
            pa.StructArray.from_arrays(fields, ["distance", *payload_cols]),
            queries.num_rows,
        )
        updated_queries = queries.set_column(
            queries.column_names.index("_radius"), "_radius", pa.array(radii)
        )
        return updated_queries.append_column("_found", candidates)

    def _pairs(
        self,
        queries: np.ndarray,
        points: np.ndarray,
        point_counts: np.ndarray,
        radii: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of query indices (ascending), neighbour indices and distances."""
        tree = KDNode.around(points, max(_LEAF_SIZE, 4 * self.k))
        leaf_indices = dict(tree.homes(points))
        tree.shrink_to(
            {
                leaf: (points[rows].min(axis=0), points[rows].max(axis=0))
                for leaf, rows in leaf_indices.items()
            }
        )
        for start in range(0, len(queries), _QUERY_BATCH):
            batch_radii = radii[start : start + _QUERY_BATCH]
            query_indices, point_indices, distances = self._scan(
                queries[start : start + _QUERY_BATCH],
                points,
                tree,
                leaf_indices,
                batch_radii,
            )
            order = np.lexsort((distances, query_indices))
            query_indices = query_indices[order]
            point_indices = point_indices[order]
            distances = distances[order]
            running_counts = np.cumsum(point_counts[point_indices])
            reached_k = (
                running_counts
                - (running_counts - point_counts[point_indices])[
                    np.searchsorted(query_indices, query_indices)
                ]
                >= self.k
            )
            np.minimum.at(batch_radii, query_indices[reached_k], distances[reached_k])
            in_radius = distances <= batch_radii[query_indices] + TIE_TOLERANCE
            yield query_indices[in_radius] + start, point_indices[in_radius], distances[
                in_radius
            ]

    def _scan(
        self,
        queries: np.ndarray,
        points: np.ndarray,
        tree: KDNode,
        leaf_indices: dict[int, np.ndarray],
        radii: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        nearest_distances = np.full((len(queries), self.k), np.inf)
        home_leaves = np.zeros(len(queries), np.int64)
        pairs = []

        def search_leaf(leaf: int, rows: np.ndarray) -> None:
            squared_distances = sum(
                np.square(q[:, None] - p)
                for q, p in zip(queries[rows].T, points[leaf_indices[leaf]].T.copy())
            )
            distances = np.sqrt(squared_distances)
            nearest_distances[rows] = np.partition(
                np.hstack([nearest_distances[rows], distances]), self.k - 1
            )[:, : self.k]
            radii[rows] = np.minimum(radii[rows], nearest_distances[rows, -1])
            query_pos, point_pos = np.nonzero(
                distances <= radii[rows, None] + TIE_TOLERANCE
            )
            pairs.append(
                (
                    rows[query_pos],
                    leaf_indices[leaf][point_pos],
                    distances[query_pos, point_pos],
                )
            )

        for leaf, rows in tree.homes(queries):
            home_leaves[rows] = leaf
            search_leaf(leaf, rows)
        for leaf, rows in tree.within(
            queries, lambda rows: radii[rows] * self.reach + 2 * TIE_TOLERANCE
        ):
            search_leaf(leaf, rows[home_leaves[rows] != leaf])
        query_indices, point_indices, distances = map(np.concatenate, zip(*pairs))
        in_radius = distances <= radii[query_indices] + TIE_TOLERANCE
        return query_indices[in_radius], point_indices[in_radius], distances[in_radius]
