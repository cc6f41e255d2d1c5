"""Shared test helpers and NumPy/pandas reference implementations to compare the library against."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.sql import SparkSession

BASIC_FEATURE_COLUMNS = ["pclass", "female", "age", "sibsp", "parch", "fare"]
NUMERIC_COLUMNS = ["pclass", "age", "sibsp", "parch", "fare"]

_QUADRATURE = np.polynomial.legendre.leggauss(400)


@dataclass(frozen=True)
class InputTables:
    """A folder of input tables, read without Spark."""

    folder: str

    def read(self, name: str) -> pd.DataFrame:
        return pd.read_parquet(f"{self.folder}/{name}.parquet")

    def _people(self, name: str) -> pd.DataFrame:
        passengers = self.read(name).set_index("passenger_id").sort_index()
        return passengers.assign(female=(passengers.sex == "female").astype(int))

    @property
    def train(self) -> pd.DataFrame:
        return self._people("passengers_train")

    @property
    def test(self) -> pd.DataFrame:
        return self._people("passengers_test")

    @property
    def pooled(self) -> pd.DataFrame:
        return pd.concat({False: self.test, True: self.train}, names=["is_train"])

    @property
    def scores(self) -> pd.DataFrame:
        return self.read("member_scores").dropna().drop_duplicates()

    def query(self, sql: str) -> pa.Table:
        with duckdb.connect() as conn:
            for path in Path(self.folder).glob("*.parquet"):
                conn.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
            return conn.sql(sql).to_arrow_table()


def job(function: Callable, prepared: bool = False, **settings) -> pytest.MarkDecorator:
    """Mark the job whose result the ``ran`` fixture returns. A ``prepared`` job resumes from stored features."""
    return pytest.mark.job(function=function, prepared=prepared, settings=settings)


@contextmanager
def simulate_cores(spark: SparkSession, cores: int, batch_rows: int) -> Iterator[None]:
    """Temporarily set parallelism and shuffle partitions to ``cores`` and the Arrow batch size to ``batch_rows``."""
    overrides = {
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SparkContext, "defaultParallelism", cores)
        try:
            for name, value in overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.set(name, value)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats must agree to nine digits."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-11,
                err_msg=field.name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def assert_close(actual, expected, tolerance: float = 1e-8) -> None:
    actual = np.asarray(actual, float)
    expected = np.asarray(expected, float)
    np.testing.assert_allclose(actual, expected, rtol=tolerance, atol=tolerance / 100)


def auc(labels, scores) -> float:
    """Compute ROC AUC from the mean rank of the positives. Return NaN unless both classes are present."""
    is_positive = np.asarray(labels) == 1
    if is_positive.all() or not is_positive.any():
        return math.nan
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def assert_learned(tables: InputTables, probability: pd.Series) -> None:
    """Assert that held-out passenger probabilities clearly beat the sex-only AUC without suggesting label leakage."""
    passengers = tables.train.loc[probability.index]
    assert probability.between(0, 1).all()
    assert (
        auc(passengers.survived, passengers.female) + 0.03
        <= auc(passengers.survived, probability)
        < 0.95
    ), probability.name


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def logit(probability):
    return np.log(probability / (1 - probability))


def add_intercept(features) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), np.asarray(features, float)])


def fit_reference_logistic_regression(
    design, labels, weight=1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression with Newton's method and return the coefficients and standard errors."""
    design, labels, coefficients = (
        np.asarray(design, float),
        np.asarray(labels, float),
        np.zeros(np.shape(design)[1]),
    )
    for _ in range(30):
        prob = sigmoid(design @ coefficients)
        hessian = (design.T * (weight * prob * (1 - prob))) @ design
        coefficients += np.linalg.solve(hessian, design.T @ (weight * (labels - prob)))
    return coefficients, np.sqrt(np.diag(np.linalg.inv(hessian)))


def compute_elastic_net_subgradient(
    design: pd.DataFrame, labels, coefficients: pd.Series, l1: float, l2: float
) -> pd.Series:
    """Return the minimum-norm subgradient of the penalised summed logistic loss for each coefficient."""
    return compute_min_norm_subgradient(
        design.T @ (sigmoid(design @ coefficients) - labels), coefficients, l1, l2
    )


def compute_min_norm_subgradient(
    gradient: pd.Series, coefficients: pd.Series, l1: float, l2: float
) -> pd.Series:
    smooth_grad = gradient + l2 * coefficients
    subgradient = (smooth_grad + l1 * np.sign(coefficients)).where(
        coefficients != 0, smooth_grad - smooth_grad.clip(-l1, l1)
    )
    subgradient["intercept"] = gradient["intercept"]
    return subgradient


def compute_two_sided_t_p_value(statistic: float, dof: int) -> float:
    """Compute the p-value by numerical integration: with t = sqrt(dof) tan(a), the density of a is a power of cos(a)."""
    points, weights = _QUADRATURE

    def integrate_tail(angle: float) -> float:
        half_width = (math.pi / 2 - angle) / 2
        return (
            half_width
            * weights
            @ np.cos(angle + half_width * (points + 1)) ** (dof - 1)
        )

    return integrate_tail(math.atan(abs(statistic) / math.sqrt(dof))) / integrate_tail(
        0
    )


def read_csv_folder(folder: Path) -> pd.DataFrame:
    return pd.concat(pd.read_csv(part) for part in sorted(folder.glob("part-*.csv")))
