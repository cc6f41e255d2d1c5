"""Categorical encoding at any cardinality: integer codes, dummy columns and handling of unseen values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from foldwise.functions.values import indicator
from foldwise.operators.joins import lookup_join, estimate_row_bytes
from foldwise.operators.ordering import with_row_number
from foldwise.operators.reshaping import MAX_WIDE_COLUMNS, pivot_longer
from foldwise.runtime import collect_bounded, materialize

LEVEL_SCHEMA = "column_name string, value string, code bigint"


def distinct_levels(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct non-null values of each column as strings, in a single scan."""
    return (
        pivot_longer(frame, [], columns, "column_name", "value", "string")
        .dropna()
        .distinct()
    )


def index_levels(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``distinct_levels`` with a 1-based ``code`` per column, assigned in UTF-8 byte order."""
    return with_row_number(
        distinct_levels(frame, columns), ["column_name"], ["value"], "code"
    )


@dataclass(frozen=True)
class LevelTable:
    """A lookup table of categorical levels, kept as a DataFrame because cardinality may grow with the row count.

    Its methods take the row ``key``, which is used to salt the join when a very frequent level causes skew.
    """

    table: DataFrame
    counts: dict[str, int]
    sizes: dict[str, int]

    @classmethod
    def of(cls, levels_df: DataFrame) -> LevelTable:
        stats_df = levels_df.groupBy("column_name").agg(
            count("*"), F.sum(estimate_row_bytes(levels_df.drop("column_name")))
        )
        rows = collect_bounded(stats_df, "columns")
        return cls(
            levels_df,
            {row[0]: row[1] for row in rows},
            {row[0]: row[2] for row in rows},
        )

    @classmethod
    def fit(cls, frame: DataFrame, columns: Sequence[str]) -> LevelTable:
        return cls.of(materialize(index_levels(frame, columns)))

    def encode(
        self, frame: DataFrame, key: Sequence[str], columns: Sequence[str]
    ) -> DataFrame:
        """Add ``<column>_code`` for each column. Null and unseen values get a null code."""
        for column in columns:
            frame = self.translate(
                frame, key, column, column, "value", "code", f"{column}_code"
            )
        return frame

    def dummies(self, columns: Sequence[str], first_code: int = 2) -> dict[str, Column]:
        """Return a 0/1 expression ``<column>_<code>`` over encoded rows for each level, starting at ``first_code``.

        Names use the code rather than the value because Spark column names are case-insensitive.
        """
        if sum(self.counts.get(column, 0) for column in columns) > MAX_WIDE_COLUMNS:
            raise ValueError(
                f"There are more than {MAX_WIDE_COLUMNS} levels; use a sparse design instead."
            )
        levels = (
            (column, code)
            for column in columns
            for code in range(first_code, self.counts.get(column, 0) + 1)
        )
        return {
            f"{column}_{code}": indicator(col(f"{column}_code") == code)
            for column, code in levels
        }

    def decode(
        self, frame: DataFrame, key: Sequence[str], columns: Sequence[str]
    ) -> DataFrame:
        """Restore each column's string values from its ``<column>_code``."""
        for column in columns:
            frame = self.translate(
                frame, key, column, f"{column}_code", "code", "value", column
            )
        return frame

    def mask_unseen(
        self, frame: DataFrame, key: Sequence[str], columns: Sequence[str]
    ) -> DataFrame:
        """Replace unseen values with null, and count the replacements per row in ``masked``."""
        frame = frame.withColumn("masked", lit(0))
        for column in columns:
            frame = self.translate(
                frame, key, column, column, "value", "column_name", "_seen"
            )
            is_unseen = isnull("_seen") & isnotnull(column)
            updates = {
                column: when(~is_unseen, col(column)),
                "masked": col("masked") + indicator(is_unseen),
            }
            frame = frame.withColumns(updates).drop("_seen")
        return frame

    def translate(
        self,
        frame: DataFrame,
        key: Sequence[str],
        column: str,
        input_col: str,
        match_col: str,
        value_col: str,
        output_col: str,
    ) -> DataFrame:
        """Join ``input_col`` to ``match_col`` in the levels of ``column``, adding ``value_col`` as ``output_col``."""
        levels_df = self.table.filter(col("column_name") == column)
        levels_df = levels_df.selectExpr(
            f"{match_col} AS _given", f"{value_col} AS _found"
        )
        keyed_df = frame.withColumn(
            "_given", col(input_col).cast(levels_df.schema["_given"].dataType)
        )
        joined_df = lookup_join(
            keyed_df, levels_df, ["_given"], key, self.sizes.get(column, 0)
        )
        return joined_df.withColumn(output_col, col("_found")).drop("_given", "_found")


def replace_by_codes(
    frame: DataFrame, columns: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Replace each column's values with integer codes, using levels fitted on ``frame`` itself."""
    encoded_df = LevelTable.fit(frame, columns).encode(frame, key, columns)
    return encoded_df.withColumns(
        {column: col(f"{column}_code") for column in columns}
    ).select(frame.columns)


def dummy_name(column: Column, value: Column) -> Column:
    """Build the name of a level's dummy column, such as ``deck=B``."""
    return concat(column, lit("="), value)


def design_matrix(
    frame: DataFrame,
    key: Sequence[str],
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    levels: LevelTable,
) -> DataFrame:
    """Build a sparse design matrix with one row per non-zero entry: numeric columns first, then dummies.

    The first level of each category is dropped. Null numeric values are kept as null entries; unseen levels set no dummy.
    """

    def make_entry(column_no: Column, feature: Column, value: Column) -> Column:
        return struct(
            column_no.cast("int").alias("column_no"),
            feature.alias("feature"),
            value.cast("double").alias("value"),
        )

    entries = [
        make_entry(lit(i), lit(column), col(column))
        for i, column in enumerate(numeric_cols, start=1)
    ]
    column_offset = len(numeric_cols)
    for column in categorical_cols:
        code = col(f"{column}_code")
        entries.append(
            make_entry(
                code + (column_offset - 1),
                dummy_name(lit(column), col(column)),
                indicator(code > 1),
            )
        )
        column_offset += max(levels.counts.get(column, 0) - 1, 0)
    return (
        levels.encode(frame, key, categorical_cols)
        .select(*key, inline(array(*entries)))
        .filter("NOT value <=> 0")
    )


def collapse_rare_levels(
    frame: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    min_rows: int,
    fallback: str,
) -> DataFrame:
    """Replace nulls, and values that occur in fewer than ``min_rows`` rows, with ``fallback``."""
    grouped = (
        pivot_longer(frame, [], columns, "column_name", "value", "string")
        .dropna()
        .groupBy("column_name", "value")
    )
    frequent_levels = LevelTable.of(
        materialize(grouped.count().filter(col("count") >= min_rows).drop("count"))
    )
    return (
        frequent_levels.mask_unseen(frame, key, columns)
        .select(frame.columns)
        .fillna(fallback, list(columns))
    )
