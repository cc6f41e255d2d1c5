"""Means and cross-products: the sufficient statistics for fitting scalers, projections and regressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from foldwise.functions.sql_text import double_literal, quote_identifier
from foldwise.operators.wide import as_vector, cross_product_tiles, assemble_tiles
from foldwise.runtime import collect_bounded

# A sum of squares reduced below this fraction of its original value is treated as rounding error, not variance.
RELATIVE_TOLERANCE = 1e-11
# Above this column count, cross-products are computed as tiled matrix products instead of SQL aggregates.
MAX_SQL_COLUMNS = 40

# Up to this column count, one aggregate per column pair stays within Spark's code generation limits.
_MAX_PAIRED_COLUMNS = 11
_ELIMINATION_BLOCK_SIZE = 64
# Floating-point cancellation limits the precision of a difference of sums to about this fraction of their magnitude.
_CANCELLATION_TOLERANCE = 1e-14


@dataclass(frozen=True)
class ColumnStats:
    """Summary statistics of a column's non-null values. If there are none, all fields except ``n`` are None."""

    n: int
    low: float | None
    high: float | None
    mean: float | None
    sd: float | None

    @property
    def varies(self) -> bool:
        return self.n > 1 and self.low < self.high

    @property
    def scale(self) -> float:
        """The sample standard deviation, or 1 if it is zero or undefined."""
        return self.sd if self.varies else 1.0


def column_stats(frame: DataFrame, columns: Sequence[str]) -> dict[str, ColumnStats]:
    """Compute the count, min, max, mean and sample standard deviation of each column in a single aggregation."""
    if not columns:
        return {}
    cast_exprs = (f"double({quote_identifier(column)})" for column in columns)
    agg_exprs = (
        F.expr(f"struct(count({x}), min({x}), max({x}), avg({x}), stddev_samp({x}))")
        for x in cast_exprs
    )
    return {
        column: ColumnStats(*row)
        for column, row in zip(columns, frame.agg(*agg_exprs).first())
    }


@dataclass(frozen=True)
class Moments:
    """Total weight, means and centred cross-products (scatter matrix) of a set of rows."""

    n: float
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, n_columns: int) -> Moments:
        return cls(0.0, np.zeros(n_columns), np.zeros((n_columns, n_columns)))

    @classmethod
    def of(cls, rows: np.ndarray) -> Moments:
        """Compute the moments of a small in-memory array, such as model scores per resample."""
        centred = rows - rows.mean(axis=0)
        has_variance = np.ptp(rows, axis=0) > 0
        return cls(
            len(rows),
            rows.mean(axis=0),
            centred.T @ centred * np.outer(has_variance, has_variance),
        )

    @classmethod
    def from_products(cls, sums: Sequence[float], origin: np.ndarray) -> Moments:
        """Build moments from one value of the ``products`` column returned by ``cross_products``."""
        products = np.reshape(sums, (len(origin) + 1, -1))
        n = products[0, 0]
        sums = products[0, 1:]
        shifted_gram = products[1:, 1:]
        scatter = shifted_gram - np.outer(sums, sums) / n
        has_variance = np.diag(scatter) > RELATIVE_TOLERANCE * np.diag(shifted_gram)
        return cls(n, origin + sums / n, scatter * np.outer(has_variance, has_variance))

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        delta = other.mean - self.mean
        other_fraction = other.n / n if n else 0.0
        between_scatter = np.outer(delta, delta) * self.n * other_fraction
        return Moments(
            n,
            self.mean + delta * other_fraction,
            self.scatter + other.scatter + between_scatter,
        )

    @property
    def gram(self) -> np.ndarray:
        """The Gram matrix (uncentred cross-products)."""
        return self.scatter + self.n * np.outer(self.mean, self.mean)


def column_means(frame: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Return the mean of each column, or 0 for a column with no non-null values."""
    means_df = frame.selectExpr(
        *(f"ifnull(avg(double({quote_identifier(column)})), 0)" for column in columns)
    )
    return np.array(means_df.first(), float)


def cross_products(
    frame: DataFrame,
    columns: Sequence[str],
    origin: np.ndarray,
    by: Sequence[str],
    weight_col: str | None = None,
) -> DataFrame:
    """Compute each group's cross-product matrix of ``[1, columns - origin]`` as a row-major ``products`` array.

    Null values contribute zero. Narrow inputs use one aggregate per column pair. Wider inputs also group by
    matrix row, so the number of aggregates grows linearly rather than quadratically with the column count.
    """
    shifted_exprs = [
        f"ifnull({quote_identifier(column)} - {double_literal(shift)}, 0)"
        for column, shift in zip(columns, origin)
    ]
    aliases = [f"_x{position}" for position in range(len(columns) + 1)]
    shifted_df = frame.selectExpr(
        *map(quote_identifier, by),
        f"double({quote_identifier(weight_col) if weight_col else 1}) AS _w",
        *(f"{expr} AS {alias}" for expr, alias in zip(["1D", *shifted_exprs], aliases)),
    ).filter("_w > 0")
    if len(columns) <= _MAX_PAIRED_COLUMNS:
        sum_exprs = (
            f"sum(_w * {min(a, b)} * {max(a, b)})" for a in aliases for b in aliases
        )
        return (
            shifted_df.groupBy(*by)
            .agg(F.expr(f"array({', '.join(sum_exprs)}) AS products"))
            .filter("products[0] > 0")
        )
    stack_args = ", ".join(
        f"{position}, _w * {alias}" for position, alias in enumerate(aliases)
    )
    return (
        shifted_df.selectExpr(
            "*", f"stack({len(aliases)}, {stack_args}) AS (_line, _factor)"
        )
        .groupBy(*by, "_line")
        .agg(
            F.expr(
                f"array({', '.join(f'sum(_factor * {alias})' for alias in aliases)}) AS _sums"
            )
        )
        .groupBy(*by)
        .agg(
            F.expr(
                "flatten(sort_array(collect_list((_line, _sums)))._sums) AS products"
            )
        )
        .filter("size(products) > 0")
    )


def group_moments(
    frame: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    weight_col: str | None = None,
    origin: np.ndarray | None = None,
) -> dict[tuple, Moments]:
    """Collect the moments of the complete rows for a small number of groups, such as classes or folds.

    Values are shifted by ``origin`` for numerical stability. Pass any point near the data to
    avoid the extra scan that computes the means.
    """
    complete_df = frame.dropna(subset=list(columns))
    origin = column_means(complete_df, columns) if origin is None else origin
    rows = collect_bounded(
        cross_products(complete_df, columns, origin, by, weight_col), "groups"
    )
    return {
        tuple(row[:-1]): Moments.from_products(row.products, origin) for row in rows
    }


def compute_moments(
    frame: DataFrame, columns: Sequence[str], origin: np.ndarray | None = None
) -> Moments:
    """Compute the moments of the rows with no missing values in ``columns``. Scales to thousands of columns."""
    if len(columns) <= MAX_SQL_COLUMNS:
        return group_moments(frame, columns, [], origin=origin).get(
            (), Moments.empty(len(columns))
        )
    vectors_df = frame.select(
        as_vector(columns).alias("numbers"), array().cast("array<int>").alias("ones")
    )
    complete_df = vectors_df.filter("array_contains(numbers, double('nan')) IS FALSE")
    if (first_row := complete_df.first()) is None:
        return Moments.empty(len(columns))
    origin = np.array(first_row.numbers) if origin is None else origin
    return Moments.from_products(
        assemble_tiles(
            cross_product_tiles(complete_df, len(columns), origin), len(columns)
        ),
        origin,
    )


def solve(products: np.ndarray, columns: Sequence[int], rhs: np.ndarray) -> np.ndarray:
    """Solve the normal equations for ``columns``, rescaled to unit norm. All other coefficients are 0."""
    columns = list(columns)
    norms = np.sqrt(np.diag(products)[columns])
    normalized = products[np.ix_(columns, columns)] / np.outer(norms, norms)
    solution = np.zeros(len(products))
    solution[columns] = np.linalg.solve(normalized, rhs[columns] / norms) / norms
    return solution


def independent_columns(products: np.ndarray) -> list[int]:
    """Return the indices of the columns that are linearly independent of earlier ones, given their cross-products.

    Columns are orthogonalized against the selected ones in blocks, so nearly all the work is matrix multiplication.
    """
    norms = np.sqrt(np.abs(np.diag(products)))
    selected = []
    # Each row holds the coefficients that combine the columns into one orthonormal basis vector.
    basis = np.zeros(products.shape)
    for start in range(0, len(products), _ELIMINATION_BLOCK_SIZE):
        stop = min(start + _ELIMINATION_BLOCK_SIZE, len(products))
        projections = basis[: len(selected), :start] @ products[:start, start:stop]
        residual = products[start:stop, start:stop] - projections.T @ projections
        coefficients = np.hstack(
            [-projections.T @ basis[: len(selected), :start], np.eye(stop - start)]
        )
        for i, column in enumerate(range(start, stop)):
            pivot = residual[i, i]
            cancellation_scale = np.abs(coefficients[i]) @ norms[:stop]
            if pivot > max(
                RELATIVE_TOLERANCE * products[column, column],
                _CANCELLATION_TOLERANCE * cancellation_scale**2,
            ):
                basis[len(selected), :stop] = coefficients[i] / np.sqrt(pivot)
                selected.append(column)
                coefficients[i + 1 :] -= np.outer(
                    residual[i, i + 1 :] / pivot, coefficients[i]
                )
                residual = residual - np.outer(residual[i], residual[i]) / pivot
    return selected
