"""Tests that force the large-table code paths on small tables with a skewed key."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, spark_partition_id
from foldwise.operators import blocks, joins, neighbours, resampling
from foldwise.operators.blocks import BlockTable
from foldwise.operators.metrics import bounded_auc, binary_classification_summary
from foldwise.operators.ordering import SLICE_COLUMN, with_range_slices, running_totals
from foldwise.operators.quantiles import group_summary
from foldwise.plans.sql import load_job_sql
from foldwise.preprocessing import normal_model
from tests.support import assert_close, assert_same_rows, auc


@pytest.fixture
def no_broadcast(monkeypatch, as_if_large):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HEAVY_KEY_ROWS", 4)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_max_partition_fraction(df, column) -> float:
    sizes = [row["count"] for row in df.groupBy(column).count().collect()]
    return max(sizes) / sum(sizes)


def test_join_spreads_skewed_key_across_partitions(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr(joins, "HEAVY_KEY_ROWS", 500)
    df = spark.range(9_000).selectExpr(
        "id", "if(id % 3 = 0, NULL, id) AS key", "map(1, id) AS tags"
    )
    lookup_df = (
        df.select("key").distinct().selectExpr("key", "ifnull(key, -1) AS found")
    )
    for joined_df in (
        joins.lookup_join(df, lookup_df, ["key"], ["id"]),
        joins.natural_full_join(lookup_df, df.drop("tags")),
    ):
        assert (
            joined_df.count()
            == joined_df.where("found = ifnull(key, -1)").count()
            == 9_000
        )
        assert get_max_partition_fraction(joined_df, spark_partition_id()) < 0.2


def test_join_salts_both_sides_when_both_are_skewed(spark, no_broadcast):
    left_df, right_df = (
        spark.range(60).selectExpr(f"id AS {side}", "if(id < 50, 0, id) AS key")
        for side in ("a", "b")
    )
    (salts,) = joins.find_skewed_keys(
        {"left": left_df, "right": right_df}, ["key"]
    ).collect()
    assert salts.left_salts > 1 and salts.right_salts > 1
    joined_df = joins.natural_full_join(left_df, right_df.where("b < 55"))
    assert joined_df.count() == joined_df.distinct().count() == 50 * 50 + 10


def test_running_totals_split_skewed_group(spark, as_if_large):
    df = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, NULL, id % 50) AS g", "id", "id % 7 AS amount"
    )
    assert (
        get_max_partition_fraction(with_range_slices(df, ["g"], ["id"]), SLICE_COLUMN)
        < 0.2
    )
    actual = (
        running_totals(df, ["g"], [desc("id")], ["amount"])
        .toPandas()
        .sort_values("id", ascending=False)
    )
    groups = actual.groupby("g", dropna=False).amount
    assert_close(
        actual[["running_amount", "total_amount"]].T,
        [groups.cumsum(), groups.transform("sum")],
    )


def test_group_summary_is_unchanged_when_large_group_is_sliced(
    spark, as_if_large, monkeypatch
):
    df = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, NULL, id % 500) AS g", "nullif(id * id % 1009, 4) / 8 AS x"
    )
    expected = group_summary(df, ["g"], "x").toArrow()
    monkeypatch.setattr(joins, "HEAVY_KEY_ROWS", 50)
    assert_same_rows(group_summary(df, ["g"], "x").toArrow(), expected)


def test_block_sums_match_at_every_merge_depth(spark, monkeypatch):
    def summarise(block):
        for key in range(3):
            yield key, np.bincount(
                block["x"][block["x"] % 3 == key] % 10, minlength=12
            ).reshape(3, 4).T

    expected = dict(summarise({"x": np.arange(1_000)}))
    with BlockTable.pack(spark.range(0, 1_000, numPartitions=7), {"x": "id"}) as table:
        for name, limit in (("FAN_IN", 512), ("COLLECT_BYTES", 0), ("FAN_IN", 2)):
            monkeypatch.setattr(blocks, name, limit)
            actual = table.add_up(summarise, 288, lambda key, total: total + key)
            assert_close(
                [actual[key] - key for key in expected], list(expected.values())
            )


def test_plan_passes_batches_keys_by_task_memory_limit(monkeypatch):
    monkeypatch.setattr(blocks, "TASK_BYTES", 10)
    assert list(blocks.plan_passes([4, 6, 1, 20, 3])) == [
        range(0, 2),
        range(2, 3),
        range(3, 4),
        range(4, 5),
    ]
    assert list(blocks.plan_passes([])) == []


def test_fold_boundaries_are_unchanged_with_multiple_scans(spark, monkeypatch):
    df = spark.range(5_000).selectExpr("id", "if(id < 3, NULL, id % 3 = 0) AS stratum")
    expected = resampling.with_folds(df, "id", "stratum", {"fold": 7}).toArrow()
    monkeypatch.setattr(resampling, "LAST_SCAN_ROWS", 0)
    assert_same_rows(
        resampling.with_folds(df, "id", "stratum", {"fold": 7}).toArrow(), expected
    )
    sizes = (
        expected.to_pandas()
        .astype({"stratum": str})
        .groupby(["stratum", "fold"])
        .size()
        .unstack(fill_value=0)
    )
    assert sizes.shape == (3, 7) and (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()


def test_neighbours_are_exact_across_regions_shards_and_replicas(spark, monkeypatch):
    for name, limit in {
        "MIN_REGION_POINTS": 400,
        "GROUP_POINTS": 500,
        "GROUP_QUERIES": 80,
        "_QUERY_BATCH": 30,
    }.items():
        monkeypatch.setattr(neighbours, name, limit)
    rng = np.random.default_rng(0)

    def make_points(size: int) -> pd.DataFrame:
        coords = np.column_stack(
            [
                rng.integers(3, size=size),
                rng.normal(size=size),
                rng.lognormal(size=size),
            ]
        ).round(1)
        coords[: size // 3] = [1, 0.5, 0.5]
        return pd.DataFrame(coords, columns=list("abc")).assign(
            id=range(size), value=rng.random(size)
        )

    points = make_points(6_000)
    queries = make_points(300)
    scales = {"a": 1.0, "b": 2.0, "c": 0.5}
    queries.loc[299, "c"] = 1e6
    input_dfs = spark.createDataFrame(queries), spark.createDataFrame(points)
    means_by_coords = neighbours.neighbour_means(
        *input_dfs, scales, ["value"], [1, 12]
    ).toPandas()
    assert len(means_by_coords) == 2 * len(queries.drop_duplicates(list(scales)))
    actual = means_by_coords.merge(queries.drop(columns="value")).sort_values("id")
    deltas = queries[list(scales)].to_numpy()[:, None] - points[list(scales)].to_numpy()
    distances = np.linalg.norm(deltas / list(scales.values()), axis=-1)
    for k, group in actual.groupby("k"):
        is_neighbour = distances <= np.sort(distances)[:, [k - 1]] + 1e-9
        assert_close(
            group[["n_neighbours", "value"]].T,
            [
                is_neighbour.sum(axis=1),
                is_neighbour @ points.value / is_neighbour.sum(axis=1),
            ],
        )


def test_normal_model_is_unchanged_when_missingness_patterns_exceed_collect_limit(
    spark, monkeypatch
):
    values = (
        np.random.default_rng(1).normal(size=(3_000, 3))
        @ [[1, 0.5, 0], [0, 1, 0.3], [0, 0, 1]]
        + 1e6
    )
    values[[0, 1, 2, 2], [0, 1, 1, 2]] = np.nan
    df = spark.createDataFrame(pd.DataFrame(values, columns=list("abc"))).replace(
        float("nan"), None
    )
    expected = normal_model.NormalModel.fit(df, list("abc"))
    monkeypatch.setattr(normal_model, "MAX_COLLECTED_SUMS", 10)
    actual = normal_model.NormalModel.fit(df, list("abc"))
    assert_close(
        [actual.mean, *actual.covariance], [expected.mean, *expected.covariance]
    )


def test_exact_auc_shuffles_rows_once_regardless_of_ties(spark, as_if_large, capsys):
    score_expr = "CASE id % 6 WHEN 0 THEN 0D WHEN 1 THEN -0D WHEN 2 THEN 0.25D WHEN 3 THEN NULL ELSE sin(id % 700) END AS p"
    df = spark.range(3_000).selectExpr(
        "id % 5 AS g", "int(id % 7 < 3) AS y", score_expr
    )
    summary_df = binary_classification_summary(df, ["g"], "y", "p")
    input_pdf = df.toPandas().dropna()
    assert (
        len(re.findall(r"Exchange\nInput .*\bp#", get_query_plan(summary_df, capsys)))
        == 1
    )
    actual = summary_df.toPandas().sort_values("g")
    assert_close(
        actual.auc,
        [auc(group.y, group.p) for _, group in input_pdf.groupby("g")],
        1e-12,
    )
    assert set(actual.n_unscored) == {100}


def test_bounded_auc_is_exact_for_tightly_clustered_scores(spark):
    clustered_score_expr = "if(g = 0, id / 400, 0.5 + id / 1e9) AS p"
    df = spark.range(400).selectExpr(
        "id % 2 AS g", "int(id % 7 < 3) AS y", clustered_score_expr
    )
    input_pdf = df.toPandas()
    for row in bounded_auc(df, ["g"], "y", "p").collect():
        group = input_pdf[input_pdf.g == row.g]
        assert_close([row.auc_low, row.auc, row.auc_high], auc(group.y, group.p))
