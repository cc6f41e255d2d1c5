"""Tests that computation shared across models or rows runs once and matches independently computed results."""

import pickle

import numpy as np
import pandas as pd
import pytest

from foldwise.learners.linear import boosting, likelihood, logistic
from foldwise.learners.neural import NeuralNet
from foldwise.learners.sparse.design import SparseDesign
from foldwise.learners.trees.boosting import NewtonBoost
from foldwise.learners.trees.forests import DepthLimitedTree
from foldwise.learning.base import FitRequest, Model, fit_all
from foldwise.learning.bins import Bins
from foldwise.learning.data import BlockSource, TrainingData
from foldwise.learning.rows import ALL_ROWS, Batch
from foldwise.learning.scoring import score
from foldwise.operators import blocks
from tests.support import assert_close, sigmoid

FEATURES = ("a", "b", "c")


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    rng = np.random.default_rng(5)
    a, b, c = rng.normal(size=(3, 3_000))
    y = (rng.random(3_000) < sigmoid(a - b)).astype(int)
    return pd.DataFrame(
        {
            "id": range(3_000),
            "a": a,
            "b": b,
            "c": c + a,
            "y": y,
            "fold": np.arange(3_000) % 3 + 1,
        }
    )


@pytest.fixture(scope="module")
def data(spark, rows):
    with TrainingData(
        spark.createDataFrame(rows), "id", "y", FEATURES, ["fold"]
    ) as training_data:
        yield training_data


def test_neural_nets_on_same_rows_share_one_scan(spark, data, monkeypatch):
    source = data.rows()
    rows_read = spark.sparkContext.accumulator(0)

    def read_spy(block, selection, read=source.read):
        rows_read.add(len(block["label"]))
        return read(block, selection)

    monkeypatch.setattr(
        data, "rows", lambda: BlockSource(source.table, read_spy, source.entries)
    )
    with pytest.warns(match="did not converge"):
        fit_all(
            data,
            [
                FitRequest(NeuralNet(hidden_units=units, max_passes=1))
                for units in (2, 3)
            ],
        )
    assert_close(rows_read.value, data.n_rows)


def test_bin_codes_do_not_depend_on_input_size():
    bins = Bins(("x",), (np.array([-1.0, 0.0, 2.5]),))
    values = np.array([np.nan, -np.inf, -1, -0.0, 0, 2.4, 2.5, np.inf])
    assert bins.code(0, np.tile(values, 500)).tolist() == [0, 1, 2, 3, 3, 3, 4, 4] * 500
    assert bins.code(0, values).tolist() == [0, 1, 2, 3, 3, 3, 4, 4]


def test_linear_boost_path_is_exact_with_fewer_derivative_evaluations_than_steps(
    data, rows, monkeypatch
):
    recorded_requests = []

    def derivatives_spy(data, requests):
        recorded_requests.extend(requests)
        return likelihood.derivatives(data, requests)

    monkeypatch.setattr(boosting, "derivatives", derivatives_spy)
    path = boosting.LinearBoost(steps=1_000).path(data)
    assert len(recorded_requests) < len(path)

    x = rows[list(FEATURES)].to_numpy()
    y = rows.y.to_numpy()
    design_matrix = np.column_stack([np.ones(len(x)), x - x.mean(axis=0)])
    coefficients = np.zeros(4)
    log_odds = np.full(len(y), np.log(y.mean() / (1 - y.mean())))
    for step in path:
        negative_gradient = (y - sigmoid(log_odds)) @ design_matrix
        slopes = negative_gradient / np.square(design_matrix).sum(axis=0)
        term = (slopes * negative_gradient).argmax()
        coefficients[term] += slopes[term] / 2
        log_odds += slopes[term] / 2 * design_matrix[:, term]
        loss = np.mean(np.logaddexp(0, log_odds) - y * log_odds)
        assert step.term == ["intercept", *FEATURES][term]
        assert_close([step.coefficient, step.loss], [coefficients[term], loss], 1e-9)


def test_margins_of_finished_runs_are_dropped_from_blocks(data, monkeypatch):
    original_updated = blocks.BlockTable.updated
    sizes = []

    def updated_spy(table, update_fn):
        updated_table = original_updated(table, update_fn)
        sizes.append(updated_table._blocks.selectExpr("sum(length(block))").first()[0])
        return updated_table

    monkeypatch.setattr("foldwise.learners.trees.boosting.PASSES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(blocks.BlockTable, "updated", updated_spy)
    fit_all(
        data,
        [
            FitRequest(NewtonBoost(rounds=3, depth=depth, subsample=0.75))
            for depth in (1, 2)
        ],
    )
    bytes_with_both_runs, bytes_with_one_run = sizes
    assert bytes_with_both_runs - bytes_with_one_run >= 8 * data.cells([]).entries


def test_candidates_of_different_depths_share_one_large_tree(data, rows, monkeypatch):
    requests = [
        FitRequest(DepthLimitedTree(depth=depth, min_leaf=1)) for depth in range(1, 13)
    ]
    unshared_models = fit_all(data, requests)
    monkeypatch.setattr("foldwise.learners.trees.model.LARGE_TREE_NODES", 20)
    pickled_models = pickle.dumps(fit_all(data, requests))
    assert len(pickled_models) < 1.3 * len(pickle.dumps(unshared_models[-1]))
    for size in (5, len(rows)):
        batch = Batch(
            size, {feature: rows[feature].to_numpy()[:size] for feature in FEATURES}
        )
        for model, expected in zip(
            pickle.loads(pickled_models), unshared_models, strict=True
        ):
            assert (model.predict(batch) == expected.predict(batch)).all()
            assert model.importance() == expected.importance()


def test_warm_started_folds_reach_same_solution_in_fewer_evaluations(data, monkeypatch):
    fit_requests = [
        FitRequest(logistic.ElasticNet(), ALL_ROWS.without("fold", fold))
        for fold in range(4)
    ]
    derivatives = likelihood.derivatives
    recorded_requests = []
    monkeypatch.setattr(
        likelihood,
        "derivatives",
        lambda data, requests: recorded_requests.extend(requests)
        or derivatives(data, requests),
    )
    cold_start_models = fit_all(data, fit_requests)
    cold_start_evaluations = len(recorded_requests)
    monkeypatch.setattr(logistic, "ROWS_WORTH_A_LEADER", 0)
    for model, expected in zip(fit_all(data, fit_requests), cold_start_models):
        assert_close(
            [model.intercept, *model.coefficients],
            [expected.intercept, *expected.coefficients],
            1e-11,
        )
    assert len(recorded_requests) - cold_start_evaluations < cold_start_evaluations


def test_sparse_block_deduplicates_shared_level_combinations(spark):
    df = spark.range(600).selectExpr(
        "id", "id % 2 AS y", "id AS ticket", "id % 2 AS sex", "id % 3 AS port"
    )
    with SparseDesign(df, "id", "y", [], ["ticket", "sex", "port"]).blocks(
        "ticket", {}, 1
    ) as table:
        counts = table.add_up(
            lambda block: [(0, np.bincount(block["combination"]))], 48
        )
    assert counts[0].tolist() == [100] * 6


def test_scoring_coalesces_small_batches_and_preserves_rows(spark, settings):
    class IdPlusBatchSizeModel(Model):
        features = ("id",)

        def predict(self, batch):
            return batch.columns["id"] + batch.size

    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "77"}):
        predictions = score(
            spark.range(0, 1_000, numPartitions=1), {"shifted": IdPlusBatchSizeModel()}
        ).collect()
    assert predictions == [(i, i + 1_000) for i in range(1_000)]


def test_partial_sums_are_emitted_in_size_limited_batches():
    batches = list(
        blocks._to_key_value_batches(
            (key, np.full(2**17, key, float)) for key in range(30)
        )
    )
    assert max(batch.nbytes for batch in batches) < 6 * 2**20
    actual = [
        (key, pickle.loads(value).mean()) for key, value in blocks._pairs(iter(batches))
    ]
    assert actual == [(key, key) for key in range(30)]


def test_scoring_deduplicates_rows_in_same_bin(spark):
    bins = Bins(("x",), (np.array([10.0, 500.0]),))

    class BinCodeAndBatchSizeModel(Model):
        features, constant_within = ("x",), bins

        def predict(self, batch):
            return bins.encode(batch)[0] + 10.0 * batch.size

    df = spark.range(0, 1_000, numPartitions=1).selectExpr("nullif(id, 0) AS x")
    predictions = [
        row.both for row in score(df, {"both": BinCodeAndBatchSizeModel()}).collect()
    ]
    assert predictions == [40] + [41] * 9 + [42] * 490 + [43] * 500


def test_booster_stage_predictions_on_distinct_cells_match_full_batch(data, rows):
    batch = Batch(
        2 * len(rows), {feature: np.tile(rows[feature], 2) for feature in FEATURES}
    )
    cells, inverse_indices = data.bins.distinct(batch)
    assert cells.size <= len(rows)
    for model in fit_all(
        data, [FitRequest(NewtonBoost(rounds=rounds, depth=2)) for rounds in (1, 2)]
    ):
        assert (
            model.predict(cells).take(inverse_indices) == model.predict(batch)
        ).all()
