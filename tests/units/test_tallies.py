"""Tests that prediction scores are ranked in bounded slices rather than on a single node."""

import numpy as np
import pandas as pd
import pytest
from foldwise.learning import tallies
from foldwise.learning.base import PrecomputedScore
from foldwise.learning.data import TrainingData
from foldwise.learning.rows import ALL_ROWS
from foldwise.learning.scoring import (
    ScoringRequest,
    evaluate_models,
    permutation_importance,
)
from tests.support import assert_close, auc


def test_evaluation_collects_one_aggregated_row_regardless_of_slice_count(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    scores_pdf = pd.DataFrame(
        {
            "id": range(5_000),
            "y": rng.integers(2, size=5_000),
            "p": rng.random(5_000).round(2),
        }
    )
    df = spark.createDataFrame(scores_pdf)
    collect_results = []
    original_collect = type(df).collect

    def spy_collect(self):
        collect_results.append(original_collect(self))
        return collect_results[-1]

    monkeypatch.setattr(tallies, "SCORES_PER_SLICE", 500)
    monkeypatch.setattr(type(df), "collect", spy_collect)
    with TrainingData(df, "id", "y", ["p"]) as data:
        (metrics,) = evaluate_models(data, [ScoringRequest(PrecomputedScore("p"))])
    assert len(collect_results[-1]) == 1
    expected = [
        len(scores_pdf),
        auc(scores_pdf.y, scores_pdf.p),
        np.sqrt(np.mean((scores_pdf.y - scores_pdf.p) ** 2)),
    ]
    assert_close([metrics["n"], metrics["auc"], metrics["rmse"]], expected, 1e-11)


@pytest.fixture
def ranking_tasks(spark, monkeypatch):
    """Record the task count of each score-ranking shuffle, using 500 scores per slice."""
    df_class, task_counts = type(spark.range(1)), []
    original_repartition = df_class.repartitionById

    def spy_repartition(self, num_partitions, partition_id_col):
        if "slice" in self.columns:
            task_counts.append(num_partitions)
        return original_repartition(self, num_partitions, partition_id_col)

    monkeypatch.setattr(tallies, "SCORES_PER_SLICE", 500)
    monkeypatch.setattr(df_class, "repartitionById", spy_repartition)
    return task_counts


def make_random_scores(num_rows: int) -> pd.DataFrame:
    rng = np.random.default_rng(num_rows)
    return pd.DataFrame(
        {
            "id": range(num_rows),
            "y": rng.integers(2, size=num_rows),
            "p": rng.random(num_rows).round(3),
        }
    )


@pytest.mark.parametrize("unit", [1, 0.3])
def test_ranking_task_count_scales_with_score_count(spark, ranking_tasks, unit):
    for num_rows in (2_000, 8_000):
        scores_pdf = make_random_scores(num_rows)
        df = spark.createDataFrame(scores_pdf.assign(w=unit * (scores_pdf.id % 3)))
        with TrainingData(df, "id", "y", ["p"], weight="w") as data:
            (metrics,) = evaluate_models(data, [ScoringRequest(PrecomputedScore("p"))])
        repeated_pdf = scores_pdf.loc[
            scores_pdf.index.repeat(scores_pdf.id % 3)
        ].reset_index(drop=True)
        assert_close(metrics["auc"], auc(repeated_pdf.y, repeated_pdf.p), 1e-11)
    assert ranking_tasks == [1, 4]


def test_permutation_importance_is_independent_of_task_count(
    spark, ranking_tasks, monkeypatch
):
    with TrainingData(
        spark.createDataFrame(make_random_scores(4_000)), "id", "y", ["p"]
    ) as data:
        multi_task_importance = permutation_importance(
            data, PrecomputedScore("p"), shuffles=2
        )
        monkeypatch.setattr(tallies, "SCORES_PER_SLICE", 10**6)
        assert_close(
            multi_task_importance["p"],
            permutation_importance(data, PrecomputedScore("p"), shuffles=2)["p"],
            1e-11,
        )
    assert ranking_tasks == [6, 1]


def test_auc_is_computed_per_fold_across_bounded_tasks(spark, ranking_tasks):
    scores_pdf = make_random_scores(4_000).assign(fold=np.arange(4_000) % 3)
    with TrainingData(
        spark.createDataFrame(scores_pdf), "id", "y", ["p"], ["fold"]
    ) as data:
        *fold_metrics, empty_fold_metrics = evaluate_models(
            data,
            [
                ScoringRequest(PrecomputedScore("p"), ALL_ROWS.only("fold", fold))
                for fold in range(4)
            ],
        )
    assert_close(
        [metrics["auc"] for metrics in fold_metrics],
        [auc(fold_pdf.y, fold_pdf.p) for _, fold_pdf in scores_pdf.groupby("fold")],
        1e-11,
    )
    assert np.isnan(empty_fold_metrics["auc"]) and ranking_tasks == [8]


def test_shuffled_rows_partition_count_scales_with_row_count(spark, monkeypatch):
    parallelism = spark.sparkContext.defaultParallelism
    monkeypatch.setattr("foldwise.learning.data.SHUFFLED_BLOCK_ROWS", 50)
    monkeypatch.setattr("foldwise.learning.data.SHUFFLED_TASK_BYTES", 4_000)
    for num_partitions in (2 * parallelism, 4 * parallelism):
        with TrainingData(
            spark.createDataFrame(make_random_scores(100 * num_partitions)),
            "id",
            "y",
            ["p"],
        ) as data:
            table = data.shuffled_rows().table
            row_counts_df = table.map_partitions(
                lambda blocks: [(sum(len(block["label"]) for block in blocks),)],
                "n bigint",
            )
            row_counts = [row.n for row in row_counts_df.collect()]
        assert (
            len(row_counts) == num_partitions
            and sum(row_counts) == 100 * num_partitions
            and max(row_counts) < 160
        )


@pytest.mark.parametrize(
    "wanted", [ALL_ROWS.only("fold", 1), ALL_ROWS.without("fold", 1)]
)
def test_excluding_unscored_rows_from_shuffle_preserves_importance(
    spark, monkeypatch, wanted
):
    df = spark.createDataFrame(make_random_scores(9_000)).selectExpr(
        "*", "nullif(id % 3, 0) AS fold"
    )
    with TrainingData(df, "id", "y", ["p"], ["fold"]) as data:
        importance = permutation_importance(
            data, PrecomputedScore("p"), wanted, shuffles=2
        )
        assert data.shuffled_rows(wanted).entries == 6_000
        all_shuffled_rows = data.shuffled_rows()
        monkeypatch.setattr(data, "shuffled_rows", lambda rows: all_shuffled_rows)
        assert_close(
            importance["p"],
            permutation_importance(data, PrecomputedScore("p"), wanted, shuffles=2)[
                "p"
            ],
            1e-12,
        )
