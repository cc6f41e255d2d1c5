"""Connected components of a graph with 64-bit node ids, using large-star/small-star (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from foldwise.llm.frames import salted_left_join
from foldwise.runtime import materialize, ship_package

EDGES_SCHEMA = "node long, root long"
EDGES_PER_TASK = 500_000


def contract_edges(
    edge_arrays: Iterable[np.ndarray], batch_size: int = EDGES_PER_TASK
) -> Iterator[pa.RecordBatch]:
    """Contract edge arrays of shape (2, n) to at most one edge per node in each batch, preserving connectivity."""
    buffer, count = [], 0
    for edges in edge_arrays:
        buffer.append(edges)
        count += edges.shape[1]
        if count >= batch_size:
            yield _to_star_edges(np.hstack(buffer))
            buffer, count = [], 0
    if count:
        yield _to_star_edges(np.hstack(buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        endpoints = root[endpoints]
    is_non_root = root != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[root[is_non_root]]}
    )


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Roots themselves are omitted. Each task first contracts about ``links_per_task`` edges locally. A logarithmic
    number of rounds follows, using salted joins to spread high-degree nodes across tasks.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_edges(
            (np.stack([ids.to_numpy() for ids in batch.columns]) for batch in batches),
            links_per_task,
        )

    ship_package(edges.sparkSession)
    edges = materialize(edges)
    edges = materialize(
        edges.coalesce(edges.count() // links_per_task + 1).mapInArrow(
            contract_partition, EDGES_SCHEMA
        )
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star_step(materialize(_large_star_step(edges))))
    return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest neighbour. Edges always point to their smaller endpoint."""
    joined = salted_left_join(
        edges,
        _min_root_per_node(edges).withColumnRenamed("node", "root"),
        "root",
        "node",
    )
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = salted_left_join(edges, _min_root_per_node(edges), "node", "root")
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots, and no root has an outgoing edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, leaving)")
    degrees = endpoints.groupBy("node").agg(
        F.max("leaving").alias("leaving"), F.count("*").alias("links")
    )
    return degrees.filter("leaving = 1 AND links > 1").count() == 0
