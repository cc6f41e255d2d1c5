"""PCA whitening: project embeddings onto their leading principal components and scale each to unit variance.

The covariance matrix is never materialized. Each pass multiplies every block's centred vectors X by a thin matrix Q
and sums ``X.T @ (X @ Q)``, so task results and driver memory scale only with dimensions times components.
``subspace`` computes residual-checked eigenvectors from these products. The transform is one pass with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, forall, size, when

from foldwise.functions.sql_text import quote_identifier
from foldwise.llm.frames import column, with_computed
from foldwise.llm.subspace import leading_eigenpairs
from foldwise.operators.blocks import Block, BlockTable
from foldwise.runtime import materialize

# Minimum and maximum number of vector elements per task. The minimum applies only if there is enough data.
_FEWEST_PER_TASK, _MOST_PER_TASK = 2**20, 2**25
# Components with less than this fraction of the largest variance are treated as rounding error.
_VARIANCE_TOLERANCE = 1e-10


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and all its elements are finite."""
    return forall(vector, lambda x: F.abs(x.cast("double")) < math.inf).eqNullSafe(True)


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """Whitening model fitted on ``n`` vectors.

    ``components`` has one unit-norm column per entry of ``variances``, which is in descending order.
    ``identity_error`` is the maximum elementwise difference between the whitened covariance and the identity matrix.
    """

    n: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    components: np.ndarray
    identity_error: float = 0.0
    passes: int = 0

    @property
    def explained(self) -> np.ndarray:
        return self.variances / (self.total_variance or 1)

    def transform(
        self, df: DataFrame, vector_column: str = "embedding", output: str = "whitened"
    ) -> DataFrame:
        """Add an array column of whitened components, which is null for invalid vectors.

        Returns one row per input row, so empty input gives empty output. Dimensions beyond those fitted are ignored.
        """
        mean = self.sums / max(self.n, 1)
        weights = self.components / np.sqrt(self.variances)

        def whiten(vectors: pa.Array) -> list[pa.Array]:
            whitened = np.einsum(
                "rd,dc->rc", _to_padded_matrix(vectors, len(mean)) - mean, weights
            )
            offsets = pa.array(
                np.arange(len(vectors) + 1) * len(self.variances), pa.int32()
            )
            return [
                pa.ListArray.from_arrays(
                    offsets, whitened.ravel(), mask=vectors.is_null()
                )
            ]

        valid_vector = when(
            is_valid_vector(column(vector_column)), column(vector_column)
        )
        return with_computed(
            df, whiten, [valid_vector], f"{quote_identifier(output)} array<double>"
        )


def fit_whitening(
    df: DataFrame,
    vector_column: str = "embedding",
    components: int = 64,
    tolerance: float = 1e-13,
    max_passes: int = 500,
) -> WhiteningModel:
    """Fit on all valid vectors, including duplicates, using the population covariance (divisor n).

    Shorter vectors are zero-padded to the longest. Zero-variance directions are dropped, so there may be fewer
    ``components`` than requested, and none for empty input or a single vector. Components with equal variance may
    form any orthonormal basis of their subspace. Each component's largest-magnitude element is positive. Raises an
    error if the residual does not converge to ``tolerance`` within ``max_passes``.
    """
    if components < 1:
        raise ValueError("Ask for at least one component.")
    vectors = materialize(
        df.select(column(vector_column).alias("vector")).filter(
            is_valid_vector(col("vector"))
        )
    )
    n, dim = vectors.agg(count("*"), F.max(size("vector"))).first()
    if not dim:
        return WhiteningModel(n, np.zeros(0), 0.0, np.zeros(0), np.zeros((0, 0)))

    def to_block(batch: pa.RecordBatch) -> Block:
        matrix_f64 = _to_padded_matrix(batch["vector"], dim)
        with np.errstate(over="ignore"):
            matrix_f32 = matrix_f64.astype(np.float32)
        return {
            "vectors": matrix_f32 if (matrix_f32 == matrix_f64).all() else matrix_f64
        }

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        min(parallelism, math.ceil(n * dim / _FEWEST_PER_TASK)),
        math.ceil(n * dim / _MOST_PER_TASK),
    )
    with BlockTable.of_batches(
        vectors.coalesce(n_partitions), to_block, n_partitions
    ) as blocks:
        sums = blocks.add_up(
            lambda block: [(0, block["vectors"].sum(axis=0, dtype=float))], 8 * dim
        )[0]
        covariance = _CovarianceOperator(blocks, sums / n, n)
        eigenpairs = leading_eigenpairs(
            covariance.times, dim, components, tolerance, max_passes
        )

    noise_floor = np.square(4 * np.spacing(np.linalg.norm(sums / n)))
    has_variance = eigenpairs.values > max(
        _VARIANCE_TOLERANCE * eigenpairs.values[0], noise_floor
    )
    variances = eigenpairs.values[has_variance]
    axes = eigenpairs.vectors[:, has_variance]
    whitened_cov = (
        axes.T
        @ eigenpairs.products[:, has_variance]
        / np.outer(np.sqrt(variances), np.sqrt(variances))
    )
    identity_error = float(np.abs(whitened_cov - np.eye(len(variances))).max(initial=0))
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))])
    return WhiteningModel(
        n,
        sums,
        covariance.trace,
        variances,
        axes * signs,
        identity_error,
        eigenpairs.passes,
    )


@dataclass
class _CovarianceOperator:
    """Matrix-free linear operator for the covariance. ``trace`` is populated by the first multiplication."""

    blocks: BlockTable
    mean: np.ndarray
    n: int
    trace: float = 0.0

    def times(self, matrix: np.ndarray) -> np.ndarray:
        mean = self.mean

        def compute_partial_sums(block: Block) -> Iterator[tuple[int, np.ndarray]]:
            centred = block["vectors"] - mean
            yield 0, np.column_stack(
                [
                    centred.T @ (centred @ matrix),
                    np.einsum("rd,rd->d", centred, centred),
                ]
            )

        moments = (
            self.blocks.add_up(compute_partial_sums, matrix.nbytes + mean.nbytes)[0]
            / self.n
        )
        self.trace = float(moments[:, -1].sum())
        return moments[:, :-1]


def _to_padded_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Return a float64 matrix with one row per vector, zero-padded or truncated to ``dim`` columns."""
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy()
    matrix = np.zeros((len(vectors), max(dim, sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(
        zero_copy_only=False
    )
    return matrix[:, :dim]
