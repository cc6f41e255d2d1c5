"""Tests for Python aggregators and tiled cross-products, using synthetic data."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from foldwise.learners.gaussian import NaiveBayes
from foldwise.learning.data import TrainingData
from foldwise.learning.rows import Folds
from foldwise.operators import aggregates, blocks, wide
from foldwise.operators.aggregates import Aggregate, aggregate_groups
from foldwise.operators.metrics import apply_scorers
from foldwise.operators.moments import independent_columns, compute_moments
from foldwise.operators.profiling import correlation_matrix
from foldwise.preprocessing.components import PrincipalComponents, fit_pca
from foldwise.selection.filtering import filter_features
from foldwise.selection.scorers import Anova
from tests.support import simulate_cores, assert_close, compute_two_sided_t_p_value


class BatchSizeAggregator(Aggregate):
    returns = "n bigint, most_at_once bigint"

    def start(self):
        return 0, 0

    def add(self, state, values):
        return self.merge(state, (len(values), len(values)))

    def merge(self, state, other):
        return state[0] + other[0], max(state[1], other[1])


@dataclass
class MaxAggregator(Aggregate):
    """Compute the maximum of the `figures` callable applied to the input columns."""

    figures: Callable[..., np.ndarray]
    returns = "score double"

    def start(self):
        return -np.inf

    def add(self, state, *columns):
        return max(state, float(self.figures(*columns).max()))

    def merge(self, state, other):
        return max(state, other)


@pytest.fixture(scope="module")
def frame(spark):
    column_exprs = [
        "if(id % 50 = 0, NULL, if(id % 50 = 1, double('nan'), 7)) AS key",
        "pmod(hash(id), 3) AS label",
    ]
    df = spark.range(0, 6_000, 1, 5).selectExpr("id", *column_exprs)
    return df.selectExpr(
        "*",
        "1e8 + hash(-id) / 2e9 + label / 20 AS x",
        "pmod(hash(id, 1), 100) / 100 AS p",
    )


def test_python_anova_matches_numpy_for_group_spanning_multiple_tasks(
    spark, frame, monkeypatch
):
    monkeypatch.setattr(aggregates, "FAN_IN", 2)
    group_pdf = frame.where("key = 7").toPandas()
    x = group_pdf.x - 1e8
    class_means = x.groupby(group_pdf.label).transform("mean")
    f_statistic = (((class_means - x.mean()) ** 2).sum() / 2) / (
        ((x - class_means) ** 2).sum() / (len(x) - 3)
    )
    with simulate_cores(spark, 3, batch_rows=500):
        anova_rows = aggregate_groups(
            frame, ["key"], ["x", "label", lit(1)], Anova()
        ).collect()
        (batch_stats,) = aggregate_groups(
            frame, [], ["x"], BatchSizeAggregator()
        ).collect()
    assert len(anova_rows) == 3 and batch_stats == (6_000, 500)
    assert_close([row.score for row in anova_rows if row.key == 7], [f_statistic], 1e-5)


def test_anova_handles_frequency_weights_and_undefined_cases():
    def run_anova(values, labels, counts):
        return Anova().finish(Anova().add({}, *map(np.array, (values, labels, counts))))

    f_statistic, p_value = run_anova([0, 1, 0, 1], [0, 0, 1, 1], [30, 10, 20, 20])
    r = np.corrcoef(np.repeat([[0, 1, 0, 1], [0, 0, 1, 1]], [30, 10, 20, 20], axis=1))[
        0, 1
    ]
    assert_close(
        [f_statistic, p_value],
        [78 * r * r / (1 - r * r), compute_two_sided_t_p_value(f_statistic**0.5, 78)],
    )
    assert (
        run_anova([1, 2], [0, 0], [5, 5])
        == run_anova([0.1, 0.7], [0, 1], [3, 3])
        == (None, None)
    )


def test_python_and_sql_resample_scorers_match(frame):
    scorers = {
        "python": MaxAggregator(lambda y, p: y - p),
        "sql": lambda y, p: F.max(y - p),
    }
    scores_pdf = apply_scorers(frame, ["label"], "label", "p", scorers).toPandas()
    scores_pdf = scores_pdf.set_index(["scorer", "label"]).sort_index()
    pd.testing.assert_frame_equal(scores_pdf.loc["python"], scores_pdf.loc["sql"])


def test_filter_features_applies_custom_scorer_per_fold(frame):
    df = frame.selectExpr(
        "id",
        "id % 2 + 1 AS fold",
        "label % 2 AS y",
        "p",
        "if(id = 0, 9, p) AS spiky",
        "x",
    )
    folds = Folds(("fold",), 2)
    max_scorer = MaxAggregator(lambda values, labels, counts: values)
    with TrainingData(df, "id", "y", ["p", "spiky", "x"], folds.columns) as data:
        result = filter_features(
            data, NaiveBayes(), folds, max_scorer, lambda row: row.score > 5
        )
    assert result.selected_in_folds == [("x",), ("spiky", "x")] and result.tests[
        "spiky"
    ] == (9, None)


def test_moments_of_1000_columns_match_numpy_with_small_task_memory_budget(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(blocks, "TASK_BYTES", 2 * 2**20)
    rng = np.random.default_rng(0)
    x = 1e4 + rng.normal(size=(1_500, 1_000)) + rng.normal(size=(1_500, 1))
    x[:, 500], x[:, 999] = 0.1, x[:, 3] - 2 * x[:, 700]
    columns = [f"c{i}" for i in range(1_000)]
    x_with_nan = np.vstack([x, np.r_[np.nan, x[0, 1:]]])
    pq.write_table(
        pa.Table.from_pandas(pd.DataFrame(x_with_nan, columns=columns)),
        tmp_path / "wide.parquet",
    )
    moments = compute_moments(
        spark.read.parquet(str(tmp_path / "wide.parquet")), columns
    )
    assert moments.n == len(x)
    np.testing.assert_allclose(moments.scatter / (len(x) - 1), np.cov(x.T), atol=1e-10)
    expected = np.linalg.eigvalsh(np.corrcoef(np.delete(x, 500, axis=1).T))[::-1]
    np.testing.assert_allclose(
        PrincipalComponents.from_moments(moments, columns).eigenvalues,
        expected,
        atol=1e-9,
    )
    assert sorted(set(range(1_000)) - set(independent_columns(moments.scatter))) == [
        500,
        999,
    ]


def test_wide_table_correlation_and_pca_handle_missing_values(spark, monkeypatch):
    monkeypatch.setattr(wide, "TILE_COLUMNS", 45)
    rng = np.random.default_rng(1)
    x = pd.DataFrame(
        1e6 + rng.normal(size=(400, 50)) + rng.normal(size=(400, 1))
    ).add_prefix("c")
    x = x.mask(rng.random(x.shape) < 0.003).assign(same=0.1, empty=np.nan)
    df = spark.createDataFrame(pa.Table.from_pandas(x.reset_index())).coalesce(2)
    corr_pdf = (
        correlation_matrix(df, list(x)).toPandas().set_index(["column_a", "column_b"])
    )
    assert_close(
        corr_pdf.correlation.unstack().loc[list(x), list(x)], (x - 1e6).corr(), 1e-7
    )
    assert_close(
        corr_pdf.n.unstack().loc[list(x), list(x)], x.notna().T.astype(int) @ x.notna()
    )

    pca = fit_pca(df, list(x)[:50])
    scores_pdf = pca.transform(df).toPandas().sort_values("index")[pca.outputs]
    assert list(scores_pdf.pc1.isna()) == list(x.iloc[:, :50].isna().any(axis=1))
    variances = np.linalg.eigvalsh(x.iloc[:, :50].dropna().corr())[::-1][
        : len(pca.outputs)
    ]
    np.testing.assert_allclose(scores_pdf.cov(), np.diag(variances), atol=1e-7)


def test_rare_indicator_is_dependent_unless_one_row_breaks_collinearity():
    """With two one-hot encodings over a billion rows, the last indicator is a linear combination of the others."""
    indicator_rows = np.array(
        [
            list(map(int, bits))
            for bits in ("10100", "10010", "01100", "01010", "01001", "10000")
        ]
    )
    for num_outliers, expected in ((0, [0, 1, 2, 3]), (1, [0, 1, 2, 3, 4])):
        counts = np.array(
            [333_333_331, 222_222_227, 111_111_113, 333_333_337, 3, num_outliers], float
        )
        assert (
            independent_columns(indicator_rows.T * counts @ indicator_rows) == expected
        )
