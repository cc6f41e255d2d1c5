"""Evaluate and compare models using their stored out-of-fold predictions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr

from foldwise.functions.values import log_loss, squared_error
from foldwise.operators import comparison, metrics, quantiles
from foldwise.operators.comparison import RESAMPLE_KEYS
from foldwise.operators.metrics import Scorer
from foldwise.plans.passengers import KEY, LABEL, load_train, member_scores
from foldwise.runtime import collect_bounded, run_concurrently, materialize
from foldwise.sources.outputs import OutputFolder
from foldwise.sources.tables import read_table

DEFAULT_SCORERS: dict[str, Scorer] = {
    "squared_error": lambda label, probability: avg(squared_error(label, probability)),
    "log_loss": lambda label, probability: avg(log_loss(label, probability)),
}


def _summarize_member_scores(
    spark: SparkSession, data_dir: str, group_cols: list[str]
) -> DataFrame:
    with_duplicates_df = read_table(spark, data_dir, "member_scores")
    return metrics.binary_classification_summary(
        member_scores(spark, data_dir),
        group_cols,
        LABEL,
        "probability",
        with_duplicates_df,
    )


def _get_model_resample_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _summarize_member_scores(spark, data_dir, ["model", *RESAMPLE_KEYS])


def _write_report_by_model(
    values: DataFrame, key: list[str], out: OutputFolder, name: str
) -> None:
    """Pivot metric values to one column per model and write them as a report."""
    rows_by_key: dict[tuple, dict] = {}
    for *key_values, model, value in sorted(
        collect_bounded(values.select(*key, "model", "value"), "metric values")
    ):
        rows_by_key.setdefault(tuple(key_values), dict(zip(key, key_values)))[
            model
        ] = value
    out.write_report(name, rows_by_key.values())


def confusion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy with an exact confidence interval, kappa and p-values per model and repeat."""
    counts_df = metrics.confusion_counts(
        member_scores(spark, data_dir), ["model", "repeat_no"], LABEL, "probability"
    )
    return metrics.with_accuracy_tests(
        metrics.with_rates(counts_df, ["accuracy", "kappa"])
    ).select(
        *(
            "model",
            "repeat_no",
            "tp",
            "fp",
            "fn",
            "tn",
            "accuracy",
            "accuracy_low",
            "accuracy_high",
        ),
        *("kappa", "no_information_rate", "accuracy_p", "mcnemar_p"),
    )


def model_leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank models on each confusion matrix metric and write a report with one column per model."""
    out = OutputFolder.for_job(spark, "model_leaderboard", out_dir)
    counts_df = metrics.confusion_counts(
        member_scores(spark, data_dir), ["model"], LABEL, "probability"
    )
    leaderboard_df = materialize(metrics.leaderboard(counts_df, "model"))
    _write_report_by_model(leaderboard_df, ["metric"], out, "metric_by_model")
    return leaderboard_df


def auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact AUC from both its probabilities and its predicted labels."""
    return _summarize_member_scores(spark, data_dir, ["model"]).selectExpr(
        *("model", "n_positive", "n_negative", "auc"),
        "greatest(auc, 1 - auc) AS oriented_auc",
        "(sensitivity + specificity) / 2 AS label_auc",
    )


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate AUC per model and repeat without sorting, with lower and upper bounds on the exact value."""
    return metrics.bounded_auc(
        member_scores(spark, data_dir), ["model", "repeat_no"], LABEL, "probability"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's true and false positive rates at every distinct probability threshold."""
    return metrics.roc_curve(
        member_scores(spark, data_dir), ["model"], LABEL, "probability"
    )


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of each model's predicted probabilities."""
    return quantiles.kernel_density(
        member_scores(spark, data_dir), ["model"], "probability"
    )


def custom_score(
    spark: SparkSession, data_dir: str, scorers: Mapping[str, Scorer] = DEFAULT_SCORERS
) -> DataFrame:
    """Evaluate the given scorers for each model and resample."""
    return metrics.apply_scorers(
        member_scores(spark, data_dir),
        ["model", *RESAMPLE_KEYS],
        LABEL,
        "probability",
        scorers,
    )


def residual_diagnostics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write row-level residuals and summarize them per model by fitted value, passenger class, sex and age."""
    out = OutputFolder.for_job(spark, "residual_diagnostics", out_dir)
    scored_df = member_scores(spark, data_dir).join(
        load_train(spark, data_dir).select(KEY, "pclass", "sex", "age"), KEY
    )
    residuals_df = out.write_table(
        "residuals", scored_df.withColumn("residual", col(LABEL) - col("probability"))
    )
    segment_exprs = {
        "fitted": expr("least(floor(10 * probability), 9)"),
        "pclass": col("pclass"),
        "sex": col("sex"),
        "age": expr("ifnull(string(floor(age / 10)), 'missing')"),
    }
    return metrics.residual_summary(residuals_df, ["model"], "residual", segment_exprs)


def collect_resamples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AUC, sensitivity and specificity per model and resample in long format."""
    return comparison.unpivot_metrics(_get_model_resample_metrics(spark, data_dir))


def paired_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired difference test for each pair of models over their shared resamples."""
    with_both_classes_df = _get_model_resample_metrics(spark, data_dir).dropna(
        subset=["auc"]
    )
    return comparison.paired_differences(
        comparison.unpivot_metrics(with_both_classes_df)
    )


def model_comparison_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize each model's metrics across resamples, and write pairwise differences and correlations."""
    out = OutputFolder.for_job(spark, "model_comparison_report", out_dir)
    metrics_df = materialize(collect_resamples(spark, data_dir))

    def write_pairwise_comparisons() -> None:
        differences_df = out.write_table(
            "paired_differences", comparison.paired_differences(metrics_df)
        )
        out.write_csv(
            "auc_correlations",
            differences_df.filter("metric = 'auc'").select(
                "model_a", "model_b", "correlation"
            ),
        )

    write_resample_metrics = partial(
        _write_report_by_model,
        metrics_df,
        ["metric", *RESAMPLE_KEYS],
        out,
        "resample_metrics",
    )
    summarize_metrics = partial(
        quantiles.group_summary, metrics_df, ["model", "metric"], "value"
    )
    summary_df, *_ = run_concurrently(
        spark, [summarize_metrics, write_resample_metrics, write_pairwise_comparisons]
    )
    return summary_df.withColumnRenamed("n", "n_resamples").drop("n_missing", "sd")


def two_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC, sensitivity and specificity per tuning candidate and resample."""
    scores_df = read_table(spark, data_dir, "tuning_scores")
    return metrics.binary_classification_summary(
        scores_df.distinct(),
        ["candidate_id", *RESAMPLE_KEYS],
        LABEL,
        "probability",
        scores_df,
    )


def tuning_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and spread of each candidate's metrics, and flag the best candidate per model."""
    candidates_df = read_table(spark, data_dir, "tuning_candidates")
    return comparison.tuning_profile(two_class_summary(spark, data_dir), candidates_df)


def adaptive_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report after how many resamples each candidate could have been eliminated as significantly worse."""
    candidates_df = read_table(spark, data_dir, "tuning_candidates")
    return comparison.replay_races(two_class_summary(spark, data_dir), candidates_df)
