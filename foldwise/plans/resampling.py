"""Random splits, cross-validation folds and bootstrap samples of the labelled passengers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, posexplode

from foldwise.functions.randomness import DEFAULT_SEED
from foldwise.operators import resampling
from foldwise.plans.passengers import KEY, LABEL, load_train
from foldwise.runtime import run_concurrently, ensure_min_partitions
from foldwise.sources.outputs import OutputFolder
from foldwise.sources.tables import read_table


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Create exact 75% and 80% stratified splits, and write training and holdout tables for each."""
    out = OutputFolder.for_job(spark, "stratified_split", out_dir)
    train_df = read_table(spark, data_dir, "passengers_train")
    flag_columns = {percent: f"in_train_{percent}" for percent in (75, 80)}
    split_df = resampling.with_splits(
        train_df,
        KEY,
        LABEL,
        {flag: percent / 100 for percent, flag in flag_columns.items()},
        seed,
    )
    tables = {
        f"split_{percent}/{subset}": split_df.filter(col(flag) == in_train).select(
            train_df.columns
        )
        for percent, flag in flag_columns.items()
        for subset, in_train in (("training", True), ("holdout", False))
    }
    run_concurrently(
        spark, (partial(out.write_table, name, df) for name, df in tables.items())
    )
    return split_df.select(KEY, LABEL, *flag_columns.values())


def repeated_folds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folds: int = 5,
    repeats: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign passengers to repeated stratified folds and write the assignments.

    The model jobs derive identical folds from the same seed, so they do not need to join to this table.
    """
    out = OutputFolder.for_job(spark, "repeated_folds", out_dir)
    columns = resampling.fold_columns(repeats)
    folds_df = resampling.with_folds(
        load_train(spark, data_dir), KEY, LABEL, dict.fromkeys(columns, folds), seed
    )
    assignments_df = folds_df.select(KEY, LABEL, posexplode(array(*columns)))
    return out.write_table(
        "folds",
        assignments_df.selectExpr(KEY, "pos + 1 AS repeat_no", LABEL, "col AS fold_no"),
    )


def bootstrap_samples(
    spark: SparkSession, data_dir: str, samples: int = 25, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw bootstrap samples as per-passenger draw counts. Passengers absent from a sample are out-of-bag."""
    train_df = ensure_min_partitions(
        load_train(spark, data_dir).select(KEY, LABEL), KEY
    )
    return resampling.bootstrap_samples(train_df, [KEY], samples, seed)
