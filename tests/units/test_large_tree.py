"""Tests for the exact DataFrame-backed decision tree, using synthetic data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from foldwise.learners.trees import large_tree
from foldwise.learners.trees.large_tree import grow_large_tree
from foldwise.learners.trees.subtrees import TreeLimits, grow_subtrees
from foldwise.learning.scoring import score
from foldwise.operators import joins
from tests.plain_trees import build_reference_category_tree, find_reference_leaf
from tests.support import assert_close


def test_depth_30_subtree_matches_reference():
    """The label flips every seven rows, so each split separates one run and ties with the negated feature's split."""
    pdf = pd.DataFrame({"a": np.arange(350.0), "y": np.arange(350) // 7 % 2}).eval(
        "mirror = -a"
    )
    cells = pa.Table.from_pandas(pdf.assign(node_no=1, n=1, n_positive=pdf.y))
    actual = grow_subtrees(cells, ["a", "mirror"], TreeLimits()).to_pylist()
    expected = build_reference_category_tree(pdf, "y", ["a", "mirror"], [])
    assert max(expected) >= 2**30 and {row["feature_no"] for row in actual} == {0, None}
    assert {
        row["node_no"]: (row["cut"], row["n"], row["n_positive"]) for row in actual
    } == {node_no: node[1:4] for node_no, node in expected.items()}


def test_tree_matches_reference_with_sliced_levels_and_shuffle_joins(
    spark, monkeypatch
):
    """The data is skewed: one of 150 shops has a third of the rows."""
    monkeypatch.setattr(large_tree, "TASK_CELLS", 50)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2_000)
    rng = np.random.default_rng(3)
    shop_ids = np.where(np.arange(900) % 3, rng.integers(150, size=900), 0)
    pdf = pd.DataFrame(
        {
            "id": range(900),
            "x": rng.normal(size=900).round(1),
            "shop": [f"é{i}" for i in shop_ids],
        }
    )
    pdf["y"] = (
        rng.random(900) < 0.1 + 0.5 * (shop_ids % 2) + 0.3 * (pdf.x > 0)
    ).astype(int)
    expected = build_reference_category_tree(pdf, "y", ["x"], ["shop"], depth=2)
    tree = grow_large_tree(
        spark.createDataFrame(pdf).coalesce(2),
        "id",
        "y",
        ["x"],
        ["shop"],
        TreeLimits(depth=2),
    )
    assert {row[0]: row[1:] for row in tree.nodes().collect()} == {
        node_no: node[:4] for node_no, node in expected.items()
    }
    assert {
        row.value: row.goes_left for row in tree.sets().where("node_no = 1").collect()
    } == {
        value: positive_rate <= expected[1].cut
        for value, positive_rate in expected[1].shares.items()
    }
    test_pdf = pd.concat(
        [
            pdf[:40],
            pd.DataFrame(
                {"id": [-1, -2], "x": [np.nan, 1], "shop": ["unseen", None], "y": 0}
            ),
        ]
    )
    leaves = [
        expected[find_reference_leaf(expected, row)]
        for _, row in test_pdf.sort_values("id").iterrows()
    ]
    scored_pdf = (
        score(spark.createDataFrame(test_pdf).coalesce(1), {"p": tree})
        .toPandas()
        .sort_values("id")
    )
    assert_close(scored_pdf.p, [leaf.n_positive / leaf.n for leaf in leaves])


def test_empty_input_yields_no_nodes_and_excessive_depth_is_rejected(spark):
    empty_df = spark.range(0).selectExpr("id", "1 AS y", "'a' AS shop")
    assert grow_large_tree(empty_df, "id", "y", [], ["shop"]).nodes().collect() == []
    with pytest.raises(ValueError, match="depth"):
        TreeLimits(depth=31)
