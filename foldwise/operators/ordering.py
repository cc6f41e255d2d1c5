"""Exact ranks and running totals that avoid shuffling an entire group to a single task.

A window partitioned by model or by class would sort each group on a single core. Instead, rows are
range-partitioned into evenly sized slices, window functions run within each slice, and only the
per-slice totals are exchanged between slices.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    first,
    isnull,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from foldwise.runtime import materialize

SLICE_COLUMN = "_slice"

SortOrder = Sequence[Column | str]


def cumulative_window(by: Sequence[str], order: SortOrder) -> WindowSpec:
    """Return a window spanning from the first row of each group to the current row."""
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def with_range_slices(
    frame: DataFrame, by: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add a slice number that is non-decreasing in ``order`` within each group.

    Tied rows share a slice, so aggregate duplicate values first to avoid skew. Spark resamples the range
    boundaries for every plan, so materialize the result before reading it more than once.
    """
    return frame.repartitionByRange(*by, *order).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )


def with_quantile_slices(
    frame: DataFrame, column: str, sample_df: DataFrame
) -> DataFrame:
    """Add a slice number by bucketizing a numeric column on the approximate quantiles of ``sample_df``.

    Each quantile value gets its own odd-numbered slice, so a very frequent value does not skew a slice that
    contains other values. Null values get a null slice.
    """
    # Import lazily: workers also load this module, and importing MLlib takes about a second.
    from pyspark.ml.feature import Bucketizer

    n_buckets = 4 * int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    quantiles = sample_df.approxQuantile(
        column, [i / n_buckets for i in range(1, n_buckets)], 0.25 / n_buckets
    )
    splits = [-math.inf]
    for boundary in sorted({0.0, *quantiles}):
        if splits[-1] < boundary and math.nextafter(boundary, math.inf) < math.inf:
            # Use -0.0 for zero because Bucketizer's binary search distinguishes -0.0 from 0.0.
            splits += [boundary or -0.0, math.nextafter(boundary, math.inf)]
    bucketizer = Bucketizer(
        splits=[*splits, math.inf],
        inputCol=column,
        outputCol=SLICE_COLUMN,
        handleInvalid="keep",
    )
    return bucketizer.transform(frame).withColumn(
        SLICE_COLUMN, col(SLICE_COLUMN).cast("int")
    )


def running_totals(
    frame: DataFrame, by: Sequence[str], order: SortOrder, amounts: Sequence[str]
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<amount>`` and the group total ``total_<amount>``."""
    sliced_df = materialize(with_range_slices(frame, by, order))
    if sliced_df.rdd.getNumPartitions() > 1:
        return sliced_running_totals(sliced_df, by, order, amounts)
    return windowed_running_totals(sliced_df, [*by, SLICE_COLUMN], order, amounts).drop(
        SLICE_COLUMN
    )


def windowed_running_totals(
    frame: DataFrame, by: Sequence[str], order: SortOrder, amounts: Sequence[str]
) -> DataFrame:
    """Compute ``running_totals`` with a plain window, for groups known to fit in a single task."""
    running_window = cumulative_window(by, order)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        f"running_{amount}": F.sum(amount).over(running_window) for amount in amounts
    }
    return frame.withColumns(
        totals
        | {f"total_{amount}": F.sum(amount).over(full_window) for amount in amounts}
    )


def sliced_running_totals(
    sliced_df: DataFrame, by: Sequence[str], order: SortOrder, amounts: Sequence[str]
) -> DataFrame:
    """Compute ``running_totals`` for rows that already have a deterministic slice number."""
    slice_sums_df = sliced_df.groupBy(*by, SLICE_COLUMN).agg(
        *(F.sum(amount).alias(amount) for amount in amounts)
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    full_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Avoid a join by prepending a header row to each slice with the sum of preceding slices and the group total.
    headers_df = slice_sums_df.select(
        *by,
        SLICE_COLUMN,
        lit(True).alias("_header"),
        *(F.sum(amount).over(preceding_window).alias(amount) for amount in amounts),
        *(
            F.sum(amount).over(full_window).alias(f"total_{amount}")
            for amount in amounts
        ),
    )
    slice_window = cumulative_window(
        [*by, SLICE_COLUMN], [desc_nulls_last("_header"), *order]
    )
    totals = {
        f"running_{amount}": F.sum(amount).over(slice_window) for amount in amounts
    }
    totals |= {
        f"total_{amount}": first(f"total_{amount}").over(slice_window)
        for amount in amounts
    }
    return (
        sliced_df.unionByName(headers_df, allowMissingColumns=True)
        .withColumns(totals)
        .filter(isnull("_header"))
        .drop(SLICE_COLUMN, "_header")
    )


def with_row_number(
    frame: DataFrame, by: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based, 64-bit row number within each group, sorted by ``order``."""
    numbered_df = running_totals(frame.withColumn("_one", lit(1)), by, order, ["_one"])
    return numbered_df.select(*frame.columns, col("running__one").alias(output_col))


def top_n_per_group(
    frame: DataFrame, by: Sequence[str], order: SortOrder, n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``output_col``.

    Spark applies the limit both before and after the shuffle, so no task receives an entire large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return frame.withColumn(output_col, row_number).filter(col(output_col) <= n)


def latest_per_key(
    frame: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``order``. Aggregates partially before the shuffle."""
    value_cols = [column for column in frame.columns if column not in key]
    latest_df = frame.groupBy(*key).agg(
        max_by(struct(*value_cols), struct(*order)).alias("_latest")
    )
    return latest_df.select(*key, "_latest.*").select(frame.columns)
