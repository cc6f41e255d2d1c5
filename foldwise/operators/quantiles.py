"""Exact quantiles and derived summary statistics, for any number and size of groups.

Values are pre-aggregated into counts before the shuffle and then ranked in slices, so no task has to
hold an entire large group. Quantile q is linearly interpolated at 0-based position q(n - 1) of the sorted values.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, xxhash64

from foldwise.functions.distributions import t_critical
from foldwise.functions.sql_text import double_literal
from foldwise.operators.joins import find_skewed_keys, lookup_join
from foldwise.operators.ordering import running_totals, windowed_running_totals
from foldwise.operators.reshaping import pivot_longer
from foldwise.runtime import collect_bounded, materialize

WHISKER_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9
MIN_DENSITY = 1e-12


def _count_values(frame: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    value = col(column).cast("double").alias("_value")
    return frame.groupBy(*by, value).agg(
        count(column).alias("n"), count("*").alias("n_rows")
    )


def _quantile(q: float, count_column: str = "n") -> Column:
    position = f"{double_literal(q)} * (total_{count_column} - 1)"
    lower = f"min(_value) FILTER (WHERE {count_column} > 0 AND running_{count_column} > floor({position}))"
    upper = f"min(_value) FILTER (WHERE {count_column} > 0 AND running_{count_column} > ceil({position}))"
    return expr(f"{lower} + max({position} - floor({position})) * ({upper} - {lower})")


def _summarise_value_counts(
    counts_df: DataFrame,
    by: Sequence[str],
    running_totals_fn: Callable[..., DataFrame] = running_totals,
) -> DataFrame:
    cumulative_df = running_totals_fn(
        counts_df.withColumn("sum", expr("n * _value")), by, ["_value"], ["n", "sum"]
    )
    summary_df = cumulative_df.groupBy(*by).agg(
        F.sum("n").alias("n"),
        expr("sum(n_rows - n) AS n_missing"),
        F.min("_value").alias("min_value"),
        _quantile(0.25).alias("q1"),
        _quantile(0.5).alias("median"),
        expr("max(try_divide(total_sum, total_n)) AS mean"),
        _quantile(0.75).alias("q3"),
        F.max("_value").alias("max_value"),
        expr("sum(n * pow(_value - try_divide(total_sum, total_n), 2)) AS squares"),
    )
    # Special-case constant groups so that floating-point error cannot produce a nonzero standard deviation.
    return summary_df.withColumns(
        {
            "mean": expr("if(min_value = max_value, min_value, mean)"),
            "sd": expr(
                "sqrt(try_divide(if(min_value = max_value, 0, squares), n - 1))"
            ),
        }
    ).drop("squares")


def medians(
    frame: DataFrame, columns: Sequence[str], conditions: Sequence[str] = ("true",)
) -> list[dict[str, float]]:
    """Return column medians over the rows matching each SQL condition, omitting columns with no values in those rows."""
    indicators = {
        f"n_{index}": expr(f"int({condition})")
        for index, condition in enumerate(conditions)
    }
    long_df = pivot_longer(
        frame.withColumns(indicators),
        list(indicators),
        columns,
        "column_name",
        "_value",
        "double",
    )
    counts_df = (
        long_df.dropna(subset=["_value"])
        .groupBy("column_name", "_value")
        .agg(*(F.sum(name).alias(name) for name in indicators))
    )
    cumulative_df = running_totals(
        counts_df, ["column_name"], ["_value"], list(indicators)
    )
    rows = collect_bounded(
        cumulative_df.groupBy("column_name").agg(
            *(_quantile(0.5, name).alias(name) for name in indicators)
        ),
        "columns",
    )
    return [
        {row.column_name: row[name] for row in rows if row[name] is not None}
        for name in indicators
    ]


def group_summary(
    frame: DataFrame, by: Sequence[str], column: str, confidence: float = 0.95
) -> DataFrame:
    """Compute counts, range, quartiles, mean, sample standard deviation and a t interval for the mean per group.

    Only skewed groups with very many distinct values are sliced; the rest are ranked in a single shuffle.
    """
    counts_df = materialize(
        _count_values(frame, by, column).withColumn("_group", xxhash64(*by))
    )
    skewed_keys_df = broadcast(find_skewed_keys({"values": counts_df}, ["_group"]))
    summary_df = _summarise_value_counts(
        counts_df.join(skewed_keys_df, "_group", "anti"), by, windowed_running_totals
    )
    if not skewed_keys_df.isEmpty():
        summary_df = summary_df.unionByName(
            _summarise_value_counts(
                counts_df.join(skewed_keys_df, "_group", "semi"), by
            )
        )
    margin_of_error = t_critical(col("n") - 1, confidence) * expr(
        "try_divide(sd, sqrt(n))"
    )
    return summary_df.withColumns(
        {
            "ci_low": col("mean") - margin_of_error,
            "ci_high": col("mean") + margin_of_error,
        }
    )


def box_stats(frame: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Compute box plot statistics per group: quartiles, whisker ends and outlier counts on each side."""
    counts_df = materialize(_count_values(frame.dropna(subset=[column]), by, column))
    quartiles_df = _summarise_value_counts(counts_df, by).select(
        *by, "q1", "median", "q3"
    )
    fence_offset = f"{double_literal(WHISKER_IQR_MULTIPLIER)} * (q3 - q1)"
    is_low_outlier = f"_value < q1 - {fence_offset} - {double_literal(FENCE_TOLERANCE)}"
    is_high_outlier = (
        f"_value > q3 + {fence_offset} + {double_literal(FENCE_TOLERANCE)}"
    )
    return (
        lookup_join(counts_df, quartiles_df, by, ["_value"])
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n"),
            *(F.max(quartile).alias(quartile) for quartile in ("q1", "median", "q3")),
            expr(f"min(_value) FILTER (WHERE NOT {is_low_outlier}) AS whisker_low"),
            expr(f"max(_value) FILTER (WHERE NOT {is_high_outlier}) AS whisker_high"),
            expr(f"sum(if({is_low_outlier}, n, 0)) AS n_below"),
            expr(f"sum(if({is_high_outlier}, n, 0)) AS n_above"),
        )
    )


def kernel_density(
    frame: DataFrame, by: Sequence[str], column: str, num_points: int = 50
) -> DataFrame:
    """Estimate a Gaussian kernel density per group on a uniform grid extending three bandwidths beyond the data.

    The bandwidth follows Silverman's rule of thumb. Groups with only one distinct value are omitted.
    """
    counts_df = materialize(_count_values(frame.dropna(subset=[column]), by, column))
    grid_params_df = (
        _summarise_value_counts(counts_df, by)
        .filter("min_value < max_value")
        .withColumn(
            "bandwidth",
            expr(
                "0.9D * if(q1 = q3, sd, least(sd, (q3 - q1) / 1.34D)) * pow(n, -0.2D)"
            ),
        )
        .select(
            *by,
            "bandwidth",
            expr("min_value - 3 * bandwidth AS first_x"),
            expr(f"(max_value - min_value + 6 * bandwidth) / {num_points - 1} AS step"),
        )
    )
    kernel = "exp(-0.5D * ((x - _value) / bandwidth) * ((x - _value) / bandwidth))"
    density = f"sum(n * {kernel}) / (sum(n) * max(bandwidth) * {double_literal(math.sqrt(2 * math.pi))})"
    return (
        lookup_join(counts_df, grid_params_df, by, ["_value"])
        .dropna(subset=["bandwidth"])
        .withColumn("point_no", expr(f"explode(sequence(1, {num_points}))"))
        .withColumn("x", expr("first_x + (point_no - 1) * step"))
        .groupBy(*by, "point_no")
        .agg(
            F.max("bandwidth").alias("bandwidth"),
            F.max("x").alias("x"),
            expr(f"greatest({density}, {double_literal(MIN_DENSITY)}) AS density"),
        )
    )
