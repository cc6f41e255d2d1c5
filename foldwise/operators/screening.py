"""Model-free feature screening: near-zero variance, linear dependencies and one-way ANOVA."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
    try_divide,
    when,
)

from foldwise.functions.distributions import MIN_P_VALUE, apply_as_udf, f_upper_tail
from foldwise.functions.values import clip
from foldwise.operators.encoding import dummy_name
from foldwise.operators.moments import independent_columns, compute_moments, solve
from foldwise.operators.ordering import cumulative_window
from foldwise.operators.reshaping import pivot_longer
from foldwise.runtime import collect_bounded

# A feature has near-zero variance if its most common value is over 19 times as frequent as the second
# most common (95:5) and its distinct count is at most 10% of the row count.
FREQUENCY_RATIO_LIMIT = 19
PERCENT_UNIQUE_LIMIT = 10
MAX_CLASSES = 100


def screen_near_zero_variance(
    frame: DataFrame,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str] = (),
    label: str | None = None,
) -> DataFrame:
    """Flag features that are constant, nearly constant, or constant within a class. Nulls are ignored.

    Each level of a categorical column is treated as a binary feature. Its metrics come from the level's
    row counts, so the dummy columns are never materialized.
    """
    labelled_df = frame.withColumn("_class", col(label) if label else lit(0))
    class_sizes = dict(
        collect_bounded(labelled_df.groupBy("_class").count(), "classes", MAX_CLASSES)
    )
    total_rows = sum(class_sizes.values())
    class_count_columns = [f"class_{index}" for index in range(len(class_sizes))]

    def count_values_by_class(columns: Sequence[str], data_type: str) -> DataFrame:
        class_conditions = (
            col("_class").eqNullSafe(class_value) & isnotnull("value")
            for class_value in class_sizes
        )
        return (
            pivot_longer(
                labelled_df, ["_class"], columns, "column_name", "value", data_type
            )
            .groupBy("column_name", "value")
            .agg(
                count("value").alias("n"),
                *(
                    count_if(condition).alias(name)
                    for condition, name in zip(class_conditions, class_count_columns)
                ),
            )
        )

    # n rows have at most sqrt(2n) distinct frequencies, so the window partitions below stay small.
    features_df = (
        count_values_by_class(numeric_columns, "double")
        .groupBy("column_name", "n")
        .agg(
            count("value").alias("n_values"),
            *(expr(f"count_if({c} > 0) AS {c}") for c in class_count_columns),
        )
        .withColumn(
            "as_common",
            F.sum("n_values").over(cumulative_window(["column_name"], [desc("n")])),
        )
        .groupBy("column_name")
        .agg(
            F.sum("n_values").alias("n_distinct"),
            expr(
                "try_divide(max(n), max(n) FILTER (WHERE as_common > 1)) AS freq_ratio"
            ),
            expr(
                " OR ".join(["false", *(f"sum({c}) < 2" for c in class_count_columns)])
            ).alias("class_constant"),
        )
        .withColumns({"feature": col("column_name"), "level": lit(None).cast("string")})
    )
    if categorical_columns:
        class_constant_conditions = (
            f"{c} IN (0, {size})"
            for c, size in zip(class_count_columns, class_sizes.values())
        )
        level_counts_df = count_values_by_class(categorical_columns, "string").dropna(
            subset=["value"]
        )
        features_df = features_df.unionByName(
            level_counts_df.select(
                "column_name",
                col("value").alias("level"),
                dummy_name(col("column_name"), col("value")).alias("feature"),
                expr(f"if(n < {total_rows}, 2L, 1L) AS n_distinct"),
                expr(
                    f"try_divide(greatest(n, {total_rows} - n), least(n, {total_rows} - n)) AS freq_ratio"
                ),
                expr(" OR ".join(["false", *class_constant_conditions])).alias(
                    "class_constant"
                ),
            )
        )
    near_zero_condition = f"freq_ratio > {FREQUENCY_RATIO_LIMIT} AND 100 * n_distinct <= {PERCENT_UNIQUE_LIMIT * total_rows}"
    return features_df.selectExpr(
        "feature",
        "column_name",
        "level",
        "freq_ratio",
        f"try_divide(100 * n_distinct, {total_rows}) AS percent_unique",
        "n_distinct < 2 AS is_constant",
        f"n_distinct < 2 OR ({near_zero_condition}) AS near_zero",
        "class_constant",
    )


def find_linear_dependencies(
    frame: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    """Map each linearly dependent column to the earlier columns it is a combination of.

    Only complete rows are used, and the combinations have no intercept.
    """
    gram = compute_moments(frame, columns).gram
    independent_indices = independent_columns(gram)
    norms = np.sqrt(np.diag(gram))
    dependencies = {}
    for index in sorted(set(range(len(columns))) - set(independent_indices)):
        coefficients = solve(
            gram, [i for i in independent_indices if i < index], gram[index]
        )
        contributing_mask = np.abs(coefficients) * norms > 1e-7 * norms[index]
        dependencies[columns[index]] = [
            columns[i] for i in np.flatnonzero(contributing_mask)
        ]
    return dependencies


def analysis_of_variance(
    frame: DataFrame,
    label: str,
    columns: Sequence[str],
    fold_column: str,
    num_folds: int,
) -> DataFrame:
    """Run a one-way ANOVA F-test of each feature by class, once per ``left_out`` fold. Fold 0 uses all rows.

    The table is scanned once; the tests are derived from per-fold counts, means and variances.
    """
    fold_stats_df = (
        pivot_longer(frame, [label, fold_column], columns, "feature", "value", "double")
        .groupBy("feature", label, fold_column)
        .agg(
            count("value").alias("n"),
            avg("value").alias("mean"),
            expr("var_pop(value) * count(value) AS squares"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn("left_out", expr(f"explode(sequence(0, {num_folds}))"))
        .filter(col("left_out") != col(fold_column))
    )
    feature_window = Window.partitionBy("feature", "left_out")
    class_window = Window.partitionBy("feature", "left_out", label)
    total, n = F.sum(expr("n * mean")), F.sum("n")
    sum_of_squares_df = (
        fold_stats_df.withColumn(
            "grand_mean", try_divide(total.over(feature_window), n.over(feature_window))
        )
        .withColumn(
            "class_mean", try_divide(total.over(class_window), n.over(class_window))
        )
        .withColumn(
            "varies", F.min("low").over(class_window) < F.max("high").over(class_window)
        )
        .groupBy("feature", "left_out")
        .agg(
            n.alias("n"),
            count_distinct(when(col("n") > 0, col(label))).alias("classes"),
            expr("sum(n * pow(class_mean - grand_mean, 2)) AS among"),
            expr(
                "sum(squares + n * pow(mean - class_mean, 2)) FILTER (WHERE varies) AS inside"
            ),
        )
    )
    f_statistic = expr("try_divide(among * (n - classes), inside * (classes - 1))")
    p_value = apply_as_udf(
        f_upper_tail, f_statistic, expr("classes - 1"), expr("n - classes")
    )
    results_df = sum_of_squares_df.select(
        "feature",
        "left_out",
        f_statistic.alias("f_statistic"),
        p_value.alias("p_value"),
    )
    return results_df.withColumn("p_value", clip(col("p_value"), MIN_P_VALUE))
