"""Jobs and helpers that fill the submission template, write submissions and compare them with earlier runs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from foldwise.functions.values import predicted_class
from foldwise.operators.runs import (
    diff_runs,
    inversion_report,
    match_template,
    swap_flipped,
)
from foldwise.plans.passengers import BASELINE_RUN, KEY, LABEL, load_prediction_runs
from foldwise.runtime import run_concurrently, materialize
from foldwise.sources.outputs import OutputFolder
from foldwise.sources.tables import read_table


def prediction_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, changed, added and removed predictions for each pair of stored runs."""
    return diff_runs(load_prediction_runs(spark, data_dir), KEY)


def inversion_guard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    accepted_run: str = BASELINE_RUN,
) -> DataFrame:
    """Invert the labels of runs that mostly disagree with ``accepted_run``, and write each run's submission."""
    out = OutputFolder.for_job(spark, "inversion_guard", out_dir)
    runs_df = materialize(
        load_prediction_runs(spark, data_dir)
        .select("run_name", KEY, "prediction")
        .distinct()
    )
    report_df = out.write_table(
        "agreement", inversion_report(runs_df, KEY, accepted_run)
    )
    corrected_df = swap_flipped(runs_df, report_df, KEY).withColumnRenamed(
        "prediction", LABEL
    )
    out.write_csv("submissions", corrected_df.drop("flipped"), ["run_name"])
    return corrected_df


def fill_template(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    runs: Sequence[str] = ("run_4", BASELINE_RUN),
) -> DataFrame:
    """Fill each template id from the first of ``runs`` that has a prediction for it, and write the submission."""
    out = OutputFolder.for_job(spark, "fill_template", out_dir)
    template_df = read_table(spark, data_dir, "submission_template")
    matched_df = materialize(
        match_template(template_df, load_prediction_runs(spark, data_dir), KEY, runs)
    )
    filled_df = matched_df.filter("in_template").select(
        KEY, col("prediction").alias(LABEL), "source_run"
    )
    outputs = {
        "submission": filled_df.drop("source_run"),
        "unfilled_ids": filled_df.filter(isnull(LABEL)).select(KEY),
        "outside_template": matched_df.filter("NOT in_template").drop("in_template"),
    }
    run_concurrently(
        spark, (partial(out.write_csv, name, df) for name, df in outputs.items())
    )
    return filled_df


def with_prediction(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn("prediction", predicted_class(col("probability")))


def join_to_template(scored_df: DataFrame, data_dir: str) -> DataFrame:
    """Left join the scored rows onto the template ids and add ``prediction``. Unmatched ids get nulls."""
    template_df = read_table(
        scored_df.sparkSession, data_dir, "submission_template"
    ).select(KEY)
    return materialize(with_prediction(template_df.join(scored_df, KEY, "left")))


def count_changes_from_baseline(submission_df: DataFrame, data_dir: str) -> dict:
    """Count unchanged, changed, added and removed predictions relative to the baseline run."""
    baseline_df = load_prediction_runs(submission_df.sparkSession, data_dir).filter(
        col("run_name") == BASELINE_RUN
    )
    combined_df = baseline_df.unionByName(
        submission_df.select(KEY, lit("new").alias("run_name"), "prediction")
    )
    counts = diff_runs(combined_df, KEY, [(BASELINE_RUN, "new")]).first()
    return counts.asDict() if counts else {"n_same": 0, "n_changed": 0}


def write_submission(
    submission_df: DataFrame, out: OutputFolder, name: str = "submission"
) -> None:
    """Write ids and predicted classes as a CSV with a header."""
    out.write_csv(name, submission_df.select(KEY, col("prediction").alias(LABEL)))


def submit(
    submission_df: DataFrame, data_dir: str, out: OutputFolder, name: str = "submission"
) -> None:
    """Write the submission and a ``<name>_changes`` report comparing it with the baseline run."""
    run_concurrently(
        out.spark,
        [
            lambda: write_submission(submission_df, out, name),
            lambda: out.write_report(
                f"{name}_changes",
                [count_changes_from_baseline(submission_df, data_dir)],
            ),
        ],
    )
