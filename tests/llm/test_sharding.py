"""Test that k-d tree sharding produces balanced, compact shards and preserves every row."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from foldwise.llm.sharding import assign_shards, write_shards
from tests.llm import plain


def test_shards_meet_target_size_with_disjoint_bounding_boxes(spark):
    df = spark.range(4_000).selectExpr(
        "id", "hash(id) AS x", "exp(hash(-id) / 4e8) AS y", "1 + id % 9 AS size"
    )
    shards = (
        assign_shards(df, ["x", "y"], "size", "id", target_bytes=3_000)
        .toPandas()
        .groupby("shard")
    )
    sizes = shards["size"].sum()
    low = shards[["x", "y"]].min()
    high = shards[["x", "y"]].max()
    assert len(sizes) == 7 and (sizes - sizes.mean()).abs().max() <= 9
    disjoint = [
        (high.loc[a] <= low.loc[b]) | (high.loc[b] <= low.loc[a])
        for a, b in combinations(range(7), 2)
    ]
    assert all(axes.any() for axes in disjoint)
    assert not all(axes.x for axes in disjoint) and not all(axes.y for axes in disjoint)


def reference_kd_tree(
    rows: pd.DataFrame,
    widths: pd.Series,
    start: int,
    stop: int,
    byte_offset: int,
    shard_bytes: float,
) -> pd.Series:
    """Assign shards by recursively splitting the widest dimension at the row closest to the cumulative byte target."""
    if stop - start == 1:
        return pd.Series(start, rows.index)
    middle = (start + stop) // 2
    rows = rows.sort_values(((rows.max() - rows.min())[widths.index] / widths).idxmax())
    prefix_sums = np.append(0, rows["size"].cumsum())
    split = np.abs(byte_offset + prefix_sums - middle * shard_bytes - 1e-9).argmin()
    left = reference_kd_tree(
        rows[:split], widths, start, middle, byte_offset, shard_bytes
    )
    return pd.concat(
        [
            left,
            reference_kd_tree(
                rows[split:],
                widths,
                middle,
                stop,
                byte_offset + prefix_sums[split],
                shard_bytes,
            ),
        ]
    ).sort_index()


def test_shards_match_reference_kd_tree_over_groups(spark):
    rng = np.random.default_rng(7)
    groups = pd.DataFrame(
        {"x": rng.normal(size=500), "y": rng.lognormal(size=500), "z": rng.random(500)}
    )
    groups["size"] = np.where(groups.index % 10, 2, 2 * rng.integers(15, 20, size=500))
    widths = (groups.max() - groups.min())[["x", "y", "z"]]
    shard_bytes = groups["size"].sum() / 6
    pairs = pd.concat(
        [groups.assign(family=groups.index, size=groups["size"] // 2)] * 2,
        ignore_index=True,
    )
    df = spark.createDataFrame(pairs.reset_index()).coalesce(2)
    sharded_df = assign_shards(
        df,
        list(widths.index),
        "size",
        "index",
        shards=6,
        together="family",
        tolerance=0.1,
    )
    assert 0.02 < groups["size"].max() / shard_bytes < 0.1
    assert list(sharded_df.toPandas().sort_values("index").shard) == 2 * list(
        reference_kd_tree(groups, widths, 0, 6, 0, shard_bytes)
    )


@pytest.mark.parametrize(
    ("tolerance", "sizes"), [(0.35, [50, 50]), (0.45, [40, 60]), (math.inf, [40, 60])]
)
def test_splits_group_only_when_tolerance_is_exceeded(spark, tolerance, sizes):
    df = spark.range(0, 100, 1, 1).selectExpr(
        "id AS doc_id", "int(id >= 40) AS family", "1 AS size"
    )
    assignments = assign_shards(
        df, ["family"], "size", shards=2, together="family", tolerance=tolerance
    ).toPandas()
    assert list(assignments.groupby("shard").size()) == sizes and set(
        assignments.shard[assignments.family == 0]
    ) == {0}


def test_colocates_small_groups_and_splits_oversized_group(spark):
    group_expr = "if(id % 3 = 0, -1, id % 701) AS family"
    df = spark.range(3_000).selectExpr(
        "id AS doc_id",
        group_expr,
        "if(id % 5 = 0, NULL, 'one') AS source",
        "10 AS size",
    )
    assignments = assign_shards(
        df, ["source"], "size", shards=4, together="family"
    ).toPandas()
    shards_per_group = assignments.groupby("family").shard.nunique()
    assert shards_per_group[-1] > 1 and set(shards_per_group.drop(-1)) == {1}
    assert (assignments.groupby("shard").size() - 750).abs().max() <= 4
    assert (assignments.groupby("shard").doc_id.rank() - 1 == assignments.slot).all()


def test_each_shard_is_written_as_one_file(docs_of, tmp_path):
    docs = docs_of(["ten bytes!"] * 40).selectExpr(
        "*", "if(doc_id % 2 = 0, 'de', 'fr') AS lang"
    )
    write_shards(docs, str(tmp_path / "shards"), ["lang"], target_bytes=200)
    files = [
        pd.read_parquet(path)
        for path in (tmp_path / "shards").glob("shard=*/*.parquet")
    ]
    assert sorted(list(file.doc_id) for file in files) == [
        list(range(0, 40, 2)),
        list(range(1, 40, 2)),
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs):
    edge_case_expr = "CASE doc_id WHEN 1 THEN double('nan') WHEN 2 THEN double('inf') WHEN 3 THEN -1.7e308 ELSE doc_id END"
    df = odd_docs.selectExpr(
        "*",
        "length(text) - 2 AS bytes",
        f"{edge_case_expr} AS point",
        "int(NULL) AS unit",
    )
    sharded_df = assign_shards(
        df.selectExpr("*", "'old' AS shard"),
        ["point", "unit", "a.b"],
        "bytes",
        shards=2,
    )
    assert sharded_df.columns == [*df.columns, "shard", "slot"]
    assert plain.count_rows(sharded_df, df.columns) == plain.count_rows(df)
    assert (
        sharded_df.where("shard IN (0, 1)").select("shard", "slot").distinct().count()
        == df.count()
    )
    assert assign_shards(df.limit(0), ["point"], "bytes", shards=2).collect() == []
    with pytest.raises(ValueError, match="either"):
        assign_shards(df, ["point"], "bytes")
