"""Principal component analysis (PCA) and independent component analysis (ICA) of standardised columns."""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import permutations
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from foldwise.functions.sql_text import (
    double_literal,
    quote_identifier,
    weighted_sum_sql,
)
from foldwise.operators.blocks import Block, BlockTable
from foldwise.operators.moments import Moments, compute_moments
from foldwise.operators.wide import as_matrix, as_vector
from foldwise.runtime import ship_package, ensure_min_partitions

DEFAULT_EXPLAINED_VARIANCE = 0.95
# Expected value of ln(cosh(x)) for a standard normal x.
NORMAL_LOG_COSH = 0.374567
MAX_ROTATION_STEPS = 200
# Projections with more weights than this use matrix multiplication on Arrow batches instead of generated code.
MAX_SQL_WEIGHTS = 1_000


@dataclass(frozen=True, eq=False)
class Projection:
    """Adds linear combinations of centred columns. The outputs are null if any input column is null."""

    columns: tuple[str, ...]
    means: np.ndarray
    weights: np.ndarray
    prefix: str

    @property
    def outputs(self) -> list[str]:
        return [f"{self.prefix}{i}" for i in range(1, self.weights.shape[1] + 1)]

    def transform(self, df: DataFrame) -> DataFrame:
        if self.weights.size > MAX_SQL_WEIGHTS:
            return self._multiplied(df)
        centred = [
            f"({quote_identifier(column)} - {double_literal(mean)})"
            for column, mean in zip(self.columns, self.means)
        ]
        weighted_sums = (
            expr(weighted_sum_sql(centred, weights)) for weights in self.weights.T
        )
        return df.withColumns(dict(zip(self.outputs, weighted_sums)))

    def _multiplied(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)

        @arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            scores = pa.array(
                ((as_matrix(vectors) - self.means) @ self.weights).ravel(),
                from_pandas=True,
            )
            return pa.FixedSizeListArray.from_arrays(
                scores, self.weights.shape[1]
            ).cast(pa.list_(pa.float64()))

        projected_df = df.withColumn("_scores", project(as_vector(self.columns))).drop(
            *self.outputs
        )
        output_exprs = (
            f"_scores[{i}] AS {quote_identifier(name)}"
            for i, name in enumerate(self.outputs)
        )
        return projected_df.selectExpr("*", *output_exprs).drop("_scores")


@dataclass(frozen=True, eq=False)
class PrincipalComponents:
    """Eigenvectors of a correlation matrix, in descending order of eigenvalue. Constant columns are excluded.

    For reproducibility, each eigenvector's sign is chosen so that its largest-magnitude loading is positive.
    """

    columns: tuple[str, ...]
    means: np.ndarray
    deviations: np.ndarray
    correlations: np.ndarray
    eigenvalues: np.ndarray
    loadings: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> PrincipalComponents:
        """Fit on the rows with no missing values in ``columns``."""
        return cls.from_moments(compute_moments(df, columns), columns)

    @classmethod
    def from_moments(
        cls, moments: Moments, columns: Sequence[str]
    ) -> PrincipalComponents:
        non_constant = np.flatnonzero(np.diag(moments.scatter) > 0)
        norms = np.sqrt(np.diag(moments.scatter)[non_constant])
        correlations = moments.scatter[np.ix_(non_constant, non_constant)] / np.outer(
            norms, norms
        )
        eigenvalues, loadings = np.linalg.eigh(correlations)
        for loading in loadings.T:
            loading *= np.sign(
                loading[np.argmax(np.abs(loading) >= np.abs(loading).max() - 1e-12)]
            )
        return cls(
            tuple(columns[i] for i in non_constant),
            moments.mean[non_constant],
            norms / np.sqrt(max(moments.n - 1, 1)),
            correlations,
            np.maximum(eigenvalues[::-1], 0),
            loadings[:, ::-1],
        )

    def count_for(self, explained_variance: float = DEFAULT_EXPLAINED_VARIANCE) -> int:
        return count_components_for_variance(self.eigenvalues, explained_variance)

    def projection(self, n_components: int) -> Projection:
        """Return the projection onto the leading components, with output columns ``pc1``, ``pc2``, etc."""
        return Projection(
            self.columns,
            self.means,
            self.loadings[:, :n_components] / self.deviations[:, None],
            "pc",
        )

    def variable_report(self) -> list[dict[str, Any]]:
        """Return each variable's coordinate, squared cosine and contribution for every component."""
        return [
            {
                "component_no": component_no,
                "variable": column,
                "eigenvalue": eigenvalue,
                "variance_share": eigenvalue / len(self.columns),
                "coordinate": loading * eigenvalue**0.5,
                "cos2": loading**2 * eigenvalue,
                "contribution": 100 * loading**2,
            }
            for component_no, eigenvalue in enumerate(
                self.eigenvalues.tolist(), start=1
            )
            for column, loading in zip(
                self.columns, self.loadings[:, component_no - 1].tolist()
            )
        ]


def count_components_for_variance(
    eigenvalues: np.ndarray, explained_variance: float
) -> int:
    """Return the number of components needed to reach the explained variance ratio, given descending eigenvalues."""
    preceding_variance = np.cumsum(eigenvalues) - eigenvalues
    return int(
        (preceding_variance < explained_variance * eigenvalues.sum() - 1e-12).sum()
    )


def fit_pca(
    df: DataFrame,
    columns: Sequence[str],
    explained_variance: float = DEFAULT_EXPLAINED_VARIANCE,
) -> Projection:
    components = PrincipalComponents.fit(df, columns)
    return components.projection(components.count_for(explained_variance))


def fit_ica(df: DataFrame, columns: Sequence[str], n_components: int = 3) -> Projection:
    """Fit ICA by rotating the leading whitened principal components to a local maximum of non-Gaussianity.

    Uses the contrast function of Hyvärinen and Oja (2000). Each iteration picks the best of several Newton
    step sizes and a small perturbation in each plane. The perturbations help to escape saddle points.
    """
    components = PrincipalComponents.fit(df, columns)
    if (components.eigenvalues > 1e-10).sum() < n_components:
        raise ValueError(
            f"The columns do not have {n_components} independent directions."
        )
    weights = components.projection(n_components).weights / np.sqrt(
        components.eigenvalues[:n_components]
    )
    whitening = Projection(components.columns, components.means, weights, "ic")
    whitened_df = whitening.transform(df.dropna(subset=list(columns))).select(
        whitening.outputs
    )

    perturbations = []
    for i, j in permutations(range(n_components), 2):
        perturbations.append(np.zeros((n_components, n_components)))
        perturbations[-1][i, j] = 0.02
        perturbations[-1][j, i] = -0.02
    with BlockTable.pack(
        ensure_min_partitions(whitened_df), {"scores": whitening.outputs}
    ) as table:
        n = table.add_up(lambda block: [(0, [block["scores"].shape[1]])], 8)[0][0]
        # The scores have sample variance 1; the contrast assumes population variance 1.
        rotation = np.eye(n_components) * np.sqrt(n / (n - 1))
        contrast, angles = _compute_contrasts(table, [rotation])[0]
        for _ in range(MAX_ROTATION_STEPS):
            candidates = [
                _cayley_rotation(step) @ rotation
                for step in [
                    *(size * angles for size in (0.25, 0.5, 1, 2)),
                    *perturbations,
                ]
            ]
            results = _compute_contrasts(table, candidates)
            best_index = max(results, key=lambda index: results[index][0])
            if results[best_index][0] <= contrast + 1e-9:
                break
            rotation, (contrast, angles) = candidates[best_index], results[best_index]
        else:
            warnings.warn(
                f"The independent components did not converge in {MAX_ROTATION_STEPS} steps.",
                stacklevel=2,
            )
    return Projection(components.columns, components.means, weights @ rotation.T, "ic")


def _cayley_rotation(angles: np.ndarray) -> np.ndarray:
    """Convert a skew-symmetric matrix of small angles to a rotation matrix using the Cayley transform."""
    identity = np.eye(len(angles))
    return np.linalg.solve(identity - angles / 2, identity + angles / 2)


def _compute_contrasts(
    table: BlockTable, rotations: Sequence[np.ndarray]
) -> dict[int, tuple[float, np.ndarray]]:
    """Return each rotation's contrast value and its Newton step angle in every plane."""

    def compute_partial_sums(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        for i, rotation in enumerate(rotations):
            y = rotation @ block["scores"]
            gradient = np.tanh(y)
            log_cosh = (np.abs(y) - np.log1p(np.abs(gradient))).sum(axis=1)
            yield i, np.vstack(
                [
                    np.full(len(y), y.shape[1]),
                    log_cosh,
                    gradient @ y.T,
                    (1 - gradient**2) @ y.T**2,
                ]
            )

    def finalise(_: int, sums: np.ndarray) -> tuple[float, np.ndarray]:
        means = sums / sums[0, 0]
        excess = means[1] - NORMAL_LOG_COSH
        first_order, second_order = np.sign(excess)[:, None] * np.array(
            np.split(means[2:], 2)
        )
        curvature = second_order - np.diag(first_order)[:, None]
        angles = (first_order - first_order.T) / np.maximum(
            np.abs(curvature + curvature.T), 1e-6
        )
        return float(np.abs(excess).sum()), np.clip(angles, -0.5, 0.5)

    return table.add_up(
        compute_partial_sums, len(rotations) * 4 * rotations[0].nbytes, finalise
    )
