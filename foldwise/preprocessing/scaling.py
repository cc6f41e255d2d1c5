"""Shifting and scaling columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from foldwise.functions.sql_text import quote_identifier
from foldwise.operators.moments import column_stats


@dataclass(frozen=True)
class Scaler:
    """Scales columns as ``(value - shift) / divisor + offset``. A column whose shift is None becomes null."""

    shifts: dict[str, float | None]
    divisors: dict[str, float]
    offset: float = 0.0

    def transform(self, frame: DataFrame) -> DataFrame:
        return frame.withColumns(
            {
                c: (col(c) - lit(shift)) / self.divisors[c] + self.offset
                for c, shift in self.shifts.items()
            }
        )


def fit_standard_scaler(
    frame: DataFrame, columns: Sequence[str], center: bool = True, scale: bool = True
) -> Scaler:
    """Fit a scaler that subtracts the mean and divides by the sample standard deviation (1 if zero or undefined)."""
    stats = column_stats(frame, columns)
    shifts = {
        column: col_stats.mean if center else 0.0 for column, col_stats in stats.items()
    }
    return Scaler(
        shifts,
        {
            column: col_stats.scale if scale else 1.0
            for column, col_stats in stats.items()
        },
    )


def fit_min_max_scaler(frame: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler that maps the training range to [0, 1], without clipping new data. Constant columns become 0."""
    stats = column_stats(frame, columns)
    ranges = {
        c: col_stats.high - col_stats.low if col_stats.varies else float("inf")
        for c, col_stats in stats.items()
    }
    return Scaler({c: col_stats.low for c, col_stats in stats.items()}, ranges)


def fit_rebase(frame: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler that shifts each column so that its training minimum is 1."""
    stats = column_stats(frame, columns)
    return Scaler(
        {c: col_stats.low for c, col_stats in stats.items()},
        dict.fromkeys(columns, 1.0),
        offset=1.0,
    )


@dataclass(frozen=True)
class SpatialSign:
    """Divides each row by its L2 norm to reduce the influence of outliers. All-zero rows are left unchanged."""

    columns: tuple[str, ...]

    def transform(self, frame: DataFrame) -> DataFrame:
        sum_squares_sql = " + ".join(
            f"pow({quote_identifier(column)}, 2)" for column in self.columns
        )
        normalised = {
            column: expr(f"{quote_identifier(column)} / if(_length = 0, 1, _length)")
            for column in self.columns
        }
        return (
            frame.withColumn("_length", expr(f"sqrt({sum_squares_sql})"))
            .withColumns(normalised)
            .drop("_length")
        )
