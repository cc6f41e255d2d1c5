"""Exact classification metrics for each group of scored rows.

Label 1 is the positive class, and a score of 0.5 or higher is a positive prediction. Rows with a null
score are counted separately and excluded from the metrics.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    inline,
    isnotnull,
    lit,
    posexplode,
    row_number,
    spark_partition_id,
    stddev_samp,
    struct,
    when,
)

from foldwise.functions import distributions
from foldwise.functions.distributions import MIN_P_VALUE, apply_as_udf
from foldwise.functions.sql_text import double_literal, quote_identifier
from foldwise.functions.values import CLASS_THRESHOLD, clip
from foldwise.operators.aggregates import Aggregate, aggregate_groups
from foldwise.operators.joins import lookup_join
from foldwise.operators.ordering import (
    SLICE_COLUMN,
    running_totals,
    cumulative_window,
    with_quantile_slices,
)
from foldwise.operators.reshaping import pivot_longer, stack
from foldwise.runtime import collect_bounded, materialize

Scorer = Callable[[Column, Column], Column] | Aggregate

_TOTAL_COUNT_SQL = "(tp + fp + fn + tn)"
# SQL expression for each rate in terms of the confusion matrix counts. Division by zero yields null.
CONFUSION_RATES = {
    "accuracy": f"try_divide(tp + tn, {_TOTAL_COUNT_SQL})",
    "kappa": (
        "try_divide(2 * (double(tp) * tn - double(fp) * fn), "
        "double(tp + fp) * (fp + tn) + double(tp + fn) * (fn + tn))"
    ),
    "sensitivity": "try_divide(tp, tp + fn)",
    "specificity": "try_divide(tn, tn + fp)",
    "ppv": "try_divide(tp, tp + fp)",
    "npv": "try_divide(tn, tn + fn)",
    "prevalence": f"try_divide(tp + fn, {_TOTAL_COUNT_SQL})",
    "detection_rate": f"try_divide(tp, {_TOTAL_COUNT_SQL})",
    "detection_prevalence": f"try_divide(tp + fp, {_TOTAL_COUNT_SQL})",
    "balanced_accuracy": "(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2",
}

_PAIR_COUNT_SQL = "(double(n_positive) * n_negative)"
_THRESHOLD_SQL = double_literal(CLASS_THRESHOLD)


def _class_counts(label_col: str, score_col: str) -> list[Column]:
    has_score = f"{quote_identifier(score_col)} IS NOT NULL"
    is_positive = f"{quote_identifier(label_col)} = 1"
    return [
        expr(f"count_if({has_score} AND {is_positive}) AS positives"),
        expr(f"count_if({has_score} AND NOT {is_positive}) AS negatives"),
    ]


def binary_classification_summary(
    df: DataFrame,
    by: Sequence[str],
    label_col: str,
    score_col: str,
    sample_df: DataFrame | None = None,
) -> DataFrame:
    """Compute class counts, exact AUC (ties count as half), sensitivity and specificity per group.

    Concordant pairs are counted within slices of the score range and then across slices, so the rows are shuffled
    only once. ``sample_df`` should have a similar score distribution to ``df`` and be cheaper to scan.
    """
    sliced_df = with_quantile_slices(
        df.select(*by, label_col, score_col),
        score_col,
        df if sample_df is None else sample_df,
    )
    is_tied_slice = expr(f"ifnull({SLICE_COLUMN} % 2 = 1, true)")
    # A slice of tied scores needs no sorting, so it can be salted across tasks to avoid skew.
    partition_cols = [*by, SLICE_COLUMN, "_origin"]
    score_counts_df = (
        sliced_df.withColumn("_origin", when(is_tied_slice, spark_partition_id()))
        .repartition(*partition_cols)
        .groupBy(*partition_cols, col(score_col).alias("_score"))
        .agg(count("*").alias("rows"), *_class_counts(label_col, score_col))
        .withColumn(
            "at_or_below",
            F.sum("negatives").over(cumulative_window(partition_cols, ["_score"])),
        )
    )
    concordant_pairs = expr("sum(positives * (at_or_below - negatives / 2))")
    slice_counts_df = score_counts_df.groupBy(*by, SLICE_COLUMN).agg(
        *(
            F.sum(count_col).alias(count_col)
            for count_col in ("rows", "positives", "negatives")
        ),
        when(is_tied_slice, expr("sum(positives) * (sum(negatives) / 2)"))
        .otherwise(concordant_pairs)
        .alias("won"),
        expr(f"sum(if(_score >= {_THRESHOLD_SQL}, positives, 0)) AS tp"),
        expr(f"sum(if(_score < {_THRESHOLD_SQL}, negatives, 0)) AS tn"),
    )
    return (
        slice_counts_df.withColumn(
            "at_or_below",
            F.sum("negatives").over(cumulative_window(by, [SLICE_COLUMN])),
        )
        .groupBy(*by)
        .agg(
            *(F.sum(count_col).alias(count_col) for count_col in ("rows", "tp", "tn")),
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            expr("sum(won + double(positives) * (at_or_below - negatives)) AS won"),
        )
        .selectExpr(
            *map(quote_identifier, by),
            "rows - n_positive - n_negative AS n_unscored",
            "n_positive",
            "n_negative",
            f"try_divide(won, {_PAIR_COUNT_SQL}) AS auc",
            "try_divide(tp, n_positive) AS sensitivity",
            "try_divide(tn, n_negative) AS specificity",
        )
    )


def auc_by_column(
    df: DataFrame, label_col: str, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return the exact AUC of each score column, or None if either class is missing."""
    scores = array(*(col(column).cast("double") for column in columns))
    exploded_df = df.select(label_col, posexplode(scores).alias("_column", "_cell"))
    summary_df = binary_classification_summary(
        exploded_df, ["_column"], label_col, "_cell"
    ).select("_column", "auc")
    auc_by_position = dict(collect_bounded(summary_df, "columns"))
    return {
        column: auc_by_position.get(position) for position, column in enumerate(columns)
    }


def bounded_auc(
    df: DataFrame,
    by: Sequence[str],
    label_col: str,
    probability_col: str,
    max_width: float = 0.002,
) -> DataFrame:
    """Approximate AUC from a probability histogram, with guaranteed bounds at most ``max_width`` apart.

    The only error comes from pairs that share a bin containing multiple distinct scores. Groups with
    too many such pairs fall back to the exact AUC.
    """
    bin_index = floor(col(probability_col) * round(4 / max_width)).alias("_bin")
    histogram_df = df.groupBy(*by, bin_index).agg(
        *_class_counts(label_col, probability_col),
        (F.min(probability_col) < F.max(probability_col)).alias("mixed"),
    )
    estimates_df = materialize(
        histogram_df.withColumn(
            "at_or_below", F.sum("negatives").over(cumulative_window(by, ["_bin"]))
        )
        .groupBy(*by)
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            expr("sum(positives * (at_or_below - negatives / 2)) AS won"),
            expr("sum(if(mixed, double(positives) * negatives, 0)) AS doubtful"),
        )
        .selectExpr(
            "*",
            f"try_divide(won, {_PAIR_COUNT_SQL}) AS auc",
            f"try_divide(doubtful, {_PAIR_COUNT_SQL}) AS doubt",
        )
    )
    is_too_wide = expr(f"ifnull(doubt > {double_literal(max_width)}, false)")
    if not estimates_df.filter(is_too_wide).isEmpty():
        fallback_df = lookup_join(
            df,
            estimates_df.select(*by, is_too_wide.alias("_too_wide")),
            by,
            [probability_col],
        ).filter("_too_wide")
        exact_df = binary_classification_summary(
            fallback_df, by, label_col, probability_col
        ).withColumn("doubt", lit(0.0))
        estimates_df = estimates_df.filter(~is_too_wide).unionByName(
            exact_df, allowMissingColumns=True
        )
    return estimates_df.selectExpr(
        *map(quote_identifier, by),
        "n_positive",
        "n_negative",
        "auc",
        "auc - doubt / 2 AS auc_low",
        "auc + doubt / 2 AS auc_high",
    )


def roc_curve(
    df: DataFrame, by: Sequence[str], label_col: str, score_col: str
) -> DataFrame:
    """Return one ROC point per distinct score threshold (inclusive), numbered in descending score order."""
    counts_df = (
        df.dropna(subset=[score_col])
        .groupBy(*by, col(score_col).alias("threshold"))
        .agg(*_class_counts(label_col, score_col), lit(1).alias("points"))
    )
    return running_totals(
        counts_df, by, [desc("threshold")], ["points", "positives", "negatives"]
    ).selectExpr(
        *map(quote_identifier, by),
        "running_points AS point_no",
        "threshold",
        "running_positives AS tp",
        "running_negatives AS fp",
        "try_divide(running_positives, total_positives) AS tpr",
        "try_divide(running_negatives, total_negatives) AS fpr",
    )


def confusion_counts(
    df: DataFrame, by: Sequence[str], label_col: str, score_col: str
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn``, ``tn`` and ``n_unscored`` per group. Supports streaming DataFrames."""
    predicted_positive = f"{quote_identifier(score_col)} >= {_THRESHOLD_SQL}"
    is_positive = f"{quote_identifier(label_col)} = 1"
    return df.groupBy(*by).agg(
        expr(f"count_if({predicted_positive} AND {is_positive}) AS tp"),
        expr(f"count_if({predicted_positive} AND NOT {is_positive}) AS fp"),
        expr(f"count_if(NOT {predicted_positive} AND {is_positive}) AS fn"),
        expr(f"count_if(NOT {predicted_positive} AND NOT {is_positive}) AS tn"),
        expr(f"count_if({quote_identifier(score_col)} IS NULL) AS n_unscored"),
    )


def with_rates(
    counts_df: DataFrame, rates: Sequence[str] = tuple(CONFUSION_RATES)
) -> DataFrame:
    """Add a column for each of the given rates to the confusion counts."""
    return counts_df.withColumns({rate: expr(CONFUSION_RATES[rate]) for rate in rates})


def with_accuracy_tests(counts_df: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Add the Clopper-Pearson interval for accuracy and two p-values to the confusion counts.

    ``accuracy_p`` tests whether the model outperforms always predicting the majority class.
    ``mcnemar_p`` tests whether false positives and false negatives are equally likely.
    """
    n_correct = expr("tp + tn")
    n_incorrect = expr("fp + fn")
    tail_probability = lit((1 - confidence) / 2)
    no_information_rate = expr(
        f"try_divide(greatest(tp + fn, fp + tn), {_TOTAL_COUNT_SQL})"
    )
    mcnemar_statistic = expr("try_divide(pow(abs(fp - fn) - 1, 2), fp + fn)")
    lower_bound = apply_as_udf(
        distributions.beta_quantile, tail_probability, n_correct, n_incorrect + 1
    )
    upper_bound = apply_as_udf(
        distributions.beta_quantile, 1 - tail_probability, n_correct + 1, n_incorrect
    )
    results_df = counts_df.withColumns(
        {
            "accuracy_low": coalesce(lower_bound, lit(0.0)),
            "accuracy_high": coalesce(upper_bound, lit(1.0)),
            "no_information_rate": no_information_rate,
            "accuracy_p": apply_as_udf(
                distributions.binomial_upper_tail,
                n_correct,
                n_correct + n_incorrect,
                no_information_rate,
            ),
            "mcnemar_p": apply_as_udf(
                distributions.chi_square_upper_tail, mcnemar_statistic
            ),
        }
    )
    return results_df.withColumns(
        {p: clip(col(p), MIN_P_VALUE) for p in ("accuracy_p", "mcnemar_p")}
    )


def leaderboard(counts_df: DataFrame, model_col: str) -> DataFrame:
    """Rank the models on each rate and flag the most accurate model as the winner."""
    rates_df = pivot_longer(
        with_rates(counts_df),
        [model_col, "accuracy"],
        list(CONFUSION_RATES),
        "metric",
        "value",
        "double",
    )
    metric_window = Window.partitionBy("metric")
    rank = F.rank().over(metric_window.orderBy(F.round("value", 9).desc()))
    is_winner = (
        row_number().over(
            metric_window.orderBy(F.round("accuracy", 9).desc(), model_col)
        )
        == 1
    )
    return rates_df.select(
        model_col,
        "metric",
        "value",
        when(isnotnull("value"), rank).alias("place"),
        is_winner.alias("is_winner"),
    )


def apply_scorers(
    df: DataFrame,
    by: Sequence[str],
    label_col: str,
    score_col: str,
    scorers: Mapping[str, Scorer],
) -> DataFrame:
    """Evaluate the named scorers and return one row per group and scorer.

    A scorer either maps the 0/1 label and the score to an aggregate Column, or is a Python ``Aggregate`` that takes
    them as two arrays and returns one value. Both use partial aggregation, so groups can be of any size.
    """
    binary_label = (col(label_col) == 1).cast("int")
    scored_df = df.dropna(subset=[score_col])
    result_dfs = [
        aggregate_groups(
            scored_df, by, [binary_label, score_col], _CountingScorer(scorer)
        ).withColumn("scorer", lit(name))
        for name, scorer in scorers.items()
        if isinstance(scorer, Aggregate)
    ]
    if sql_aggregates := [
        struct(
            lit(name).alias("scorer"),
            scorer(binary_label, col(score_col)).cast("double").alias("value"),
        )
        for name, scorer in scorers.items()
        if not isinstance(scorer, Aggregate)
    ]:
        aggregated_df = scored_df.groupBy(*by).agg(
            count("*").alias("n"), array(*sql_aggregates).alias("all")
        )
        result_dfs.append(aggregated_df.select(*by, "n", inline("all")))
    return stack(result_dfs).select(*by, "scorer", "n", "value")


@dataclass(frozen=True)
class _CountingScorer(Aggregate):
    scorer: Aggregate

    returns: ClassVar[str] = "n bigint, value double"

    def start(self) -> tuple:
        return 0, self.scorer.start()

    def add(self, state: tuple, labels: np.ndarray, scores: np.ndarray) -> tuple:
        return state[0] + len(scores), self.scorer.add(state[1], labels, scores)

    def merge(self, state: tuple, other: tuple) -> tuple:
        return state[0] + other[0], self.scorer.merge(state[1], other[1])

    def finish(self, state: tuple) -> tuple:
        return state[0], self.scorer.finish(state[1])


def residual_summary(
    df: DataFrame, by: Sequence[str], residual_col: str, views: Mapping[str, Column]
) -> DataFrame:
    """Compute the count, mean and sample standard deviation of the residuals per bucket of each named view."""
    buckets = (
        struct(lit(name).alias("view_name"), bucket.cast("string").alias("bucket"))
        for name, bucket in views.items()
    )
    return (
        df.select(*by, residual_col, inline(array(*buckets)))
        .groupBy(*by, "view_name", "bucket")
        .agg(
            count("*").alias("n"),
            avg(residual_col).alias("mean_residual"),
            stddev_samp(residual_col).alias("sd_residual"),
        )
    )
