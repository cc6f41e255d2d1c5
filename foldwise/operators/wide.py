"""Cross-product matrices for tables with thousands of columns, aggregated and stored as square tiles.

SQL aggregates would need one expression per column pair. Instead, each task multiplies column stripes as matrices
and Spark merges the partial products by tile. Each pass handles only as many tiles as fit in a task's memory.
Stripes of indicator columns store only their nonzero rows, which keeps sparse tables cheap to process.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, posexplode

from foldwise.functions.sql_text import quote_identifier
from foldwise.operators.aggregates import Aggregate, aggregate_by_mapper
from foldwise.operators.blocks import plan_passes
from foldwise.operators.reshaping import stack

TILE_COLUMNS = 240

_ROW_BATCH_SIZE = 2_048
# A centered sum of squares below this fraction of the uncentered sum is rounding error, not variance.
_ROUNDING_TOLERANCE = 1e-11


class ColumnStripe(NamedTuple):
    """A block of consecutive columns. ``rows`` holds the ascending indices of stored rows; all others are zero."""

    rows: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class Tiling:
    """A layout of ``stripes`` column stripes, each ``size`` columns wide. The last stripe is zero-padded."""

    stripes: int
    size: int

    @classmethod
    def of(cls, width: int, max_size: int | None = None) -> Tiling:
        num_stripes = math.ceil(width / (max_size or TILE_COLUMNS))
        return cls(num_stripes, math.ceil(width / num_stripes))

    def cut(
        self,
        dense: np.ndarray,
        row_indices: np.ndarray | None = None,
        col_indices: np.ndarray | None = None,
    ) -> list[ColumnStripe]:
        """Split a matrix into column stripes.

        The matrix consists of ``dense`` followed by indicator columns that are 1 at ``(row_indices, col_indices)``.
        """
        stripes = []
        for stripe_index in range(self.stripes):
            dense_block = dense[
                :, stripe_index * self.size : (stripe_index + 1) * self.size
            ]
            sparse_entries = (
                np.flatnonzero(col_indices // self.size == stripe_index)
                if col_indices is not None
                else ()
            )
            rows = (
                np.arange(len(dense))
                if dense_block.size
                else np.unique(row_indices[sparse_entries])
            )
            values = np.zeros((len(rows), self.size))
            values[:, : dense_block.shape[1]] = dense_block[rows]
            if len(sparse_entries):
                values[
                    np.searchsorted(rows, row_indices[sparse_entries]),
                    col_indices[sparse_entries] % self.size,
                ] = 1
            stripes.append(ColumnStripe(rows, values))
        return stripes


@dataclass(frozen=True)
class _CrossProductAggregate(Aggregate):
    size: int

    returns: ClassVar[str] = "products array<double>"

    def start(self) -> np.ndarray:
        return np.zeros((self.size, self.size))

    def add(
        self, state: np.ndarray, left: ColumnStripe, right: ColumnStripe
    ) -> np.ndarray:
        _, left_indices, right_indices = np.intersect1d(
            left.rows, right.rows, assume_unique=True, return_indices=True
        )
        if len(left_indices) == len(left.rows) == len(right.rows):
            left_indices = right_indices = slice(None)
        return self.merge(
            state, left.values[left_indices].T @ right.values[right_indices]
        )

    def merge(self, state: np.ndarray, other: np.ndarray) -> np.ndarray:
        state += other
        return state

    def finish(self, state: np.ndarray) -> np.ndarray:
        return state.ravel()


@dataclass(frozen=True)
class _PairwiseCorrelationAggregate(_CrossProductAggregate):
    """Computes correlations from stripes holding three blocks: non-null indicators, values and squared values."""

    returns: ClassVar[str] = "n array<bigint>, correlation array<double>"

    def finish(self, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        (n, y, yy), (x, xy, _), (xx, _, _) = (
            np.hsplit(block_row, 3) for block_row in np.vsplit(state, 3)
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            centered_xx = xx - x * x / n
            centered_yy = yy - y * y / n
            correlation = np.clip(
                (xy - x * y / n) / np.sqrt(centered_xx) / np.sqrt(centered_yy), -1, 1
            )
        both_vary = (centered_xx > _ROUNDING_TOLERANCE * xx) & (
            centered_yy > _ROUNDING_TOLERANCE * yy
        )
        return (
            n.astype(np.int64).ravel(),
            np.where(both_vary, correlation, np.nan).ravel(),
        )


def as_vector(columns: Sequence[str]) -> Column:
    return expr(
        f"CAST(array({', '.join(f'double({quote_identifier(column)})' for column in columns)}) AS array<double>)"
    )


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow array of vectors to a matrix with one row per vector. Null elements become NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def cross_product_tiles(
    vectors: DataFrame, width: int, origin: np.ndarray
) -> DataFrame:
    """Compute the cross-product matrix of an intercept and ``width`` features, as tiles on and above the diagonal.

    A row's features are the ``numbers`` array minus ``origin``, followed by sparse indicators. The ``ones`` array
    holds the feature indices of the indicators set to 1. Each output row has the stripe indices ``first`` and
    ``second`` in ``Tiling.of(width + 1)``, and the tile's ``products`` in row-major order.
    """
    tiling = Tiling.of(width + 1)

    def build_stripes(batch: pa.RecordBatch) -> list[ColumnStripe]:
        dense = np.column_stack(
            [np.ones(len(batch)), as_matrix(batch["numbers"]) - origin]
        )
        active_indices = batch["ones"]
        return tiling.cut(
            dense,
            pc.list_parent_indices(active_indices).to_numpy(),
            active_indices.flatten().to_numpy() + 1,
        )

    return _aggregate_tiles(
        vectors.select("numbers", "ones"),
        tiling,
        build_stripes,
        _CrossProductAggregate(tiling.size),
    )


def assemble_tiles(tiles_df: DataFrame, width: int) -> np.ndarray:
    """Collect the output of ``cross_product_tiles`` into a full matrix, whose size depends only on the feature count."""
    tiling = Tiling.of(width + 1)
    matrix = np.zeros((tiling.stripes, tiling.size) * 2)
    for first, second, products in zip(
        *tiles_df.select("first", "second", "products").toArrow().columns
    ):
        tile = products.values.to_numpy().reshape(tiling.size, -1)
        (
            matrix[first.as_py(), :, second.as_py()],
            matrix[second.as_py(), :, first.as_py()],
        ) = (tile, tile.T)
    return matrix.reshape(tiling.stripes * tiling.size, -1)[: width + 1, : width + 1]


def pairwise_correlations(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``correlation`` for each pair of column indices ``a <= b`` over the ``n`` rows where both are non-null.

    Only one value per column is collected to the driver. It is used to shift the data for numerical stability.
    """
    tiling = Tiling.of(len(columns), TILE_COLUMNS // 3)
    vectors = frame.select(as_vector(columns).alias("numbers"))
    first_values_df = (
        vectors.select(posexplode("numbers"))
        .dropna()
        .groupBy("pos")
        .agg(F.first("col"))
    )
    origin = np.zeros(len(columns))
    for index, value in first_values_df.collect():
        origin[index] = value

    def build_stripes(batch: pa.RecordBatch) -> list[ColumnStripe]:
        stripes = []
        for rows, values in tiling.cut(as_matrix(batch["numbers"]) - origin):
            zero_filled = np.nan_to_num(values)
            stripes.append(
                ColumnStripe(
                    rows,
                    np.hstack([~np.isnan(values), zero_filled, np.square(zero_filled)]),
                )
            )
        return stripes

    return (
        _aggregate_tiles(
            vectors,
            tiling,
            build_stripes,
            _PairwiseCorrelationAggregate(3 * tiling.size),
        )
        .selectExpr("first", "second", "posexplode(arrays_zip(n, correlation))")
        .selectExpr(
            f"int(first * {tiling.size} + pos DIV {tiling.size}) AS a",
            f"second * {tiling.size} + pos % {tiling.size} AS b",
            "col.n",
            "nanvl(col.correlation, NULL) AS correlation",
        )
        .filter(f"a <= b AND b < {len(columns)}")
    )


def _aggregate_tiles(
    frame: DataFrame,
    tiling: Tiling,
    build_stripes: Callable[[pa.RecordBatch], Sequence[ColumnStripe]],
    aggregate: _CrossProductAggregate,
) -> DataFrame:
    stripe_pairs = list(combinations_with_replacement(range(tiling.stripes), 2))

    def aggregate_pass(pass_pairs: Sequence[tuple[int, int]]) -> DataFrame:
        def map_batch(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[tuple[int, int], tuple[ColumnStripe, ColumnStripe]]]:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                stripes = build_stripes(batch.slice(start, _ROW_BATCH_SIZE))
                yield from (
                    ((first, second), (stripes[first], stripes[second]))
                    for first, second in pass_pairs
                )

        return aggregate_by_mapper(frame, map_batch, "first int, second int", aggregate)

    return stack(
        aggregate_pass(stripe_pairs[pass_range.start : pass_range.stop])
        for pass_range in plan_passes([8 * aggregate.size**2] * len(stripe_pairs))
    )
