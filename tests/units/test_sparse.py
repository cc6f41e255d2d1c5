"""Tests for the sparse elastic net and its optimiser on synthetic data."""

import numpy as np
import pandas as pd
import pytest

from foldwise.learners.linear.quadratic import minimise_quadratic
from foldwise.learners.sparse import design
from foldwise.learners.sparse.design import SparseDesign
from foldwise.learners.sparse.logistic import (
    TOLERANCE,
    SparseElasticNet,
    SparseModel,
    fit_sparse,
)
from foldwise.learners.sparse.objective import SparseProblem
from foldwise.learning.data import TrainingData
from foldwise.learning.descent import L1Optimizer, ObjectiveEvaluation, run_optimizers
from foldwise.learning.rows import ALL_ROWS, Folds
from foldwise.learning.scoring import score
from foldwise.learning.tuning import SearchSpec, tune
from foldwise.operators import joins
from foldwise.sources.outputs import OutputFolder
from tests.support import (
    assert_close,
    auc,
    compute_elastic_net_subgradient,
    fit_reference_logistic_regression,
    sigmoid,
    add_intercept,
)

NUMBERS = ["x", "same"]
CATEGORIES = ["shop", "colour", "street"]


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    """Skewed data: one shop has a third of the rows. Other shops and all streets have about five rows each."""
    rng = np.random.default_rng(9)
    shop = np.where(np.arange(1_500) % 3, rng.integers(200, size=1_500), 0)
    street = rng.integers(300, size=1_500)
    x = rng.normal(50, 9, 1_500)
    colour = rng.choice(np.array(["red", "RED", "", None]), 1_500)
    log_odds = (
        (x - 50) / 9
        + 2 * rng.normal(size=200)[shop]
        + rng.normal(size=300)[street]
        + (colour == "red")
    )
    pdf = pd.DataFrame(
        {
            "x": x,
            "same": 3.0,
            "shop": shop.astype(str),
            "colour": colour,
            "street": street,
        }
    )
    y = (rng.random(1_500) < sigmoid(log_odds)).astype(int)
    return pdf.assign(
        id=pdf.index,
        x=pdf.x.where(pdf.index % 7 > 0),
        y=y,
        fold=rng.integers(1, 4, size=1_500),
    )


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows).replace(float("nan"), None).coalesce(2).cache()


def build_dense_design_matrix(
    training_rows: pd.DataFrame, rows: pd.DataFrame
) -> pd.DataFrame:
    x = ((rows.x - training_rows.x.mean()) / training_rows.x.std(ddof=0)).fillna(0)
    dummies = pd.get_dummies(
        rows[CATEGORIES], columns=CATEGORIES, prefix_sep="=", dtype=float
    )
    return dummies.assign(intercept=1.0, x=x, same=0.0)


def get_coefficients(model: SparseModel, design_matrix: pd.DataFrame) -> pd.Series:
    level_coefficients = {
        f"{row.column_name}={row.value}": row.coefficient
        for row in model.levels.collect()
    }
    dense_coefficients = {"intercept": model.intercept} | dict(
        zip(model.numbers, model.number_coefficients)
    )
    return pd.Series(level_coefficients | dense_coefficients).reindex(
        design_matrix.columns, fill_value=0.0
    )


@pytest.mark.parametrize("wide", [("street",), ("street", "shop")])
def test_coefficients_satisfy_optimality_conditions(
    spark, frame, rows, monkeypatch, tmp_path, wide
):
    monkeypatch.setattr(design, "BLOCK_ROWS", 400)
    monkeypatch.setattr(design, "CROWDED_LEVEL_ROWS", 100)
    monkeypatch.setattr(design, "MAX_NARROW_LEVELS", 10 if len(wide) > 1 else 1_000)
    training = ALL_ROWS.without("fold", 1)
    held_out = ALL_ROWS.only("fold", 1)
    problems = [
        SparseProblem(3, 0.3, training, held_out),
        SparseProblem(3, 0),
        SparseProblem(2, 1),
    ]
    sparse_design = SparseDesign(frame, "id", "y", NUMBERS, CATEGORIES, ["fold"])
    assert sparse_design.wide == wide and (len(sparse_design.shared_rows) == 7) == (
        len(wide) > 1
    )
    fits = fit_sparse(sparse_design, problems)

    for i, problem in reversed(list(enumerate(problems))):
        is_training = (rows.fold != 1) | (i > 0)
        design_matrix = build_dense_design_matrix(rows[is_training], rows)
        coefficients = get_coefficients(fits.model(i), design_matrix)
        subgradient = compute_elastic_net_subgradient(
            design_matrix[is_training],
            rows.y[is_training],
            coefficients,
            problem.l1,
            problem.l2,
        )
        row_counts = design_matrix.sum().where(
            design_matrix.columns.str.contains("="), len(rows)
        )
        assert (subgradient.abs() <= TOLERANCE * np.sqrt(row_counts)).all() and (
            coefficients != 0
        ).sum() > 5
    assert (coefficients[design_matrix[is_training].abs().sum() == 0] == 0).all()

    probabilities = sigmoid(design_matrix @ coefficients)
    assert_close(
        fits.mean_held_out_loss([0]),
        -np.log(np.abs(1 - rows.y - probabilities))[~is_training].mean(),
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0 if len(wide) > 1 else 10**6)
    saved_model = fits.model(0).save(OutputFolder(spark, str(tmp_path)), "net")
    assert_close(
        score(frame, {"p": saved_model}).toPandas().sort_values("id").p, probabilities
    )


def test_zero_penalty_matches_logistic_regression(frame, rows):
    fits = fit_sparse(
        SparseDesign(frame, "id", "y", ["x"], ["colour"]),
        [SparseProblem(0)],
        tolerance=1e-7,
    )
    design_matrix = add_intercept(
        build_dense_design_matrix(rows, rows)[
            ["x", "colour=red", "colour=RED", "colour="]
        ]
    )
    expected = sigmoid(
        design_matrix @ fit_reference_logistic_regression(design_matrix, rows.y)[0]
    )
    assert_close(
        score(frame, {"p": fits.model(0)}).toPandas().sort_values("id").p,
        expected,
        1e-5,
    )


def test_sparse_elastic_net_supports_tuning(frame, rows):
    encoded_df = frame.selectExpr("id", "y", "fold", "x", "int(shop) AS shop")
    folds = Folds(("fold",), 3)
    candidates = [SparseElasticNet(penalty=1_000), SparseElasticNet(penalty=0.5)]
    with TrainingData(
        encoded_df, "id", "y", ["x", "shop"], folds.columns, categories=["shop"]
    ) as training_data:
        (result,) = tune(
            training_data, [SearchSpec(candidates, folds.resamples()[:1], "log_loss")]
        )
    predictions = score(encoded_df, {"p": result.refitted()}).toPandas()
    assert (
        result.best == 1
        and auc(predictions.y, predictions.p) > auc(rows.y, rows.x.fillna(50)) + 0.15
    )


def test_rejects_invalid_problems(frame):
    with pytest.raises(ValueError, match="mixing"):
        SparseProblem(1, mixing=2)
    with pytest.raises(ValueError, match="only once"):
        SparseDesign(frame, "id", "y", ["x"], ["x"])
    with pytest.raises(ValueError, match="no rows"):
        fit_sparse(
            SparseDesign(frame.limit(0), "id", "y", [], ["shop"]), [SparseProblem(1)]
        )


@pytest.mark.parametrize("seed", range(20))
def test_l1_optimizer_finds_minimum_of_penalised_quadratic(seed):
    rng = np.random.default_rng(seed)
    design_matrix = rng.normal(size=(40, 12)) * rng.lognormal(size=12) + rng.normal(
        size=(40, 1)
    )
    hessian = design_matrix.T @ design_matrix
    linear_term = design_matrix.T @ rng.normal(size=40)
    l1 = rng.choice([0, 3.0], 12)
    optimizer = L1Optimizer(np.zeros(12), l1, tolerance=1e-6)

    def evaluate(trial_points: dict) -> dict:
        x = trial_points[0]
        return {
            0: ObjectiveEvaluation(
                x @ hessian @ x / 2 - linear_term @ x,
                hessian @ x - linear_term,
                np.diag(hessian),
            )
        }

    assert run_optimizers([optimizer], evaluate, max_passes=150)
    np.testing.assert_allclose(
        optimizer.point, minimise_quadratic(hessian, linear_term, "free", l1), atol=1e-5
    )
