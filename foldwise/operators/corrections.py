"""Manual cell-level corrections.

Each correction has a row key, a ``column_name``, a string ``new_value`` (null clears the cell),
an ``issued_at`` and a unique ``override_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from foldwise.functions.text import parse_plain_number
from foldwise.functions.values import indicator
from foldwise.operators.joins import lookup_join


def _validation_error(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return the error code for a correction with an unknown column or unparseable value, or null if it is valid."""
    column_name = col("column_name")
    new_value = col("new_value")
    error = when(~column_name.isin(list(columns)), "unknown_column")
    for column, data_type in df.select(*columns).dtypes:
        if data_type != "string":
            is_unparseable = (
                new_value.isNotNull()
                & parse_plain_number(new_value, data_type).isNull()
            )
            error = error.when((column_name == column) & is_unparseable, "bad_number")
    return error


def apply_corrections(
    df: DataFrame, corrections_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Apply the latest valid correction to each cell, and count each row's corrected cells in ``overridden``."""
    version = struct("issued_at", "override_id", "new_value")
    latest_df = (
        corrections_df.filter(_validation_error(df, columns).isNull())
        .groupBy(key)
        .agg(
            *(
                F.max(when(col("column_name") == column, version)).alias(f"_{column}")
                for column in columns
            )
        )
    )
    updates, override_count = {}, lit(0)
    for column, data_type in df.select(*columns).dtypes:
        correction = col(f"_{column}")
        updates[column] = when(correction.isNull(), col(column)).otherwise(
            correction["new_value"].cast(data_type)
        )
        override_count += indicator(correction.isNotNull())
    corrected_df = df.join(latest_df, key, "left").withColumns(
        updates | {"overridden": override_count}
    )
    return corrected_df.select(*df.columns, "overridden")


def find_rejected_corrections(
    df: DataFrame, corrections_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the deduplicated corrections that are invalid or match no row, with a rejection ``reason``."""
    unmatched_keys_df = (
        corrections_df.select(key)
        .distinct()
        .join(df, key, "anti")
        .withColumn("_unknown", lit(True))
    )
    reason = coalesce(
        _validation_error(df, columns), when(col("_unknown"), "unknown_row")
    )
    flagged_df = lookup_join(
        corrections_df, unmatched_keys_df, [key], corrections_df.columns
    )
    return (
        flagged_df.select(*corrections_df.columns, reason.alias("reason"))
        .dropna(subset=["reason"])
        .distinct()
    )
