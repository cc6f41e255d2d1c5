"""Unions, row filters, column conversions and pivots between long and wide format."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from foldwise.functions.sql_text import quote_identifier
from foldwise.runtime import collect_bounded

MAX_WIDE_COLUMNS = 10_000

# Takes a DataFrame and column names, and returns the DataFrame with those columns replaced.
Conversion = Callable[[DataFrame, Sequence[str]], DataFrame]


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def union_train_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test sets with a leading ``is_train`` flag. Duplicate rows are kept."""
    datasets = ((train_df, True), (test_df, False))
    return stack(
        frame.select(lit(is_train).alias("is_train"), "*")
        for frame, is_train in datasets
    )


def drop_matching(frame: DataFrame, column: str, pattern: str) -> DataFrame:
    """Drop rows where ``column`` contains a match for the regex. Rows where it is null are kept."""
    return frame.filter(~col(quote_identifier(column)).rlike(pattern).eqNullSafe(True))


def convert_by_type(
    frame: DataFrame, conversions: Mapping[str, Conversion]
) -> DataFrame:
    """Convert all columns of each listed type, such as ``double``. No column is converted twice."""
    original_dtypes = frame.dtypes
    for source_type, convert in conversions.items():
        if columns := [
            column for column, dtype in original_dtypes if dtype == source_type
        ]:
            frame = convert(frame, columns)
    return frame


def columnwise_conversion(expression: Callable[[Column], Column]) -> Conversion:
    """Return a conversion that applies ``expression`` to each selected column."""
    return lambda frame, columns: frame.withColumns(
        {column: expression(col(quote_identifier(column))) for column in columns}
    )


def collect_distinct_values(frame: DataFrame, column: str) -> list:
    """Collect the sorted, distinct non-null values of a low-cardinality column, such as model or run names."""
    rows = collect_bounded(
        frame.select(column).dropna().distinct(),
        f"values of {column}",
        MAX_WIDE_COLUMNS,
    )
    return sorted(row[0] for row in rows)


def pivot_wider(
    frame: DataFrame,
    key: Sequence[str],
    name_column: str,
    value_column: str,
    columns: Sequence[str] | Mapping[str, Any],
) -> DataFrame:
    """Pivot to one row per key and one column per pivot value, in a single shuffle that also deduplicates.

    ``columns`` lists the values of ``name_column`` to pivot, or maps output column names to them.
    Rows with other values are ignored.
    """
    pivot_values = (
        columns
        if isinstance(columns, Mapping)
        else {column: column for column in columns}
    )
    agg_exprs = (
        F.max(when(col(name_column) == pivot_value, col(value_column))).alias(alias)
        for alias, pivot_value in pivot_values.items()
    )
    return (
        frame.filter(col(name_column).isin(list(pivot_values.values())))
        .groupBy(*key)
        .agg(*agg_exprs)
    )


def pivot_longer(
    frame: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    name_column: str,
    value_column: str,
    data_type: str,
) -> DataFrame:
    """Unpivot to one row per input row and listed column, casting the values to ``data_type``."""
    structs = (
        struct(lit(c).alias(name_column), col(c).cast(data_type).alias(value_column))
        for c in columns
    )
    return frame.select(*id_columns, inline(array(*structs)))
