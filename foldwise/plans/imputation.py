"""Jobs that impute missing values in the passenger tables, from simple to model-based methods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from foldwise.functions.randomness import DEFAULT_SEED
from foldwise.functions.text import blank_to_null
from foldwise.learning.bins import DEFAULT_BINS
from foldwise.operators.joins import fill_nulls_from
from foldwise.plans import passengers
from foldwise.plans.passengers import (
    BASIC_FEATURES,
    KEY,
    CONTINUOUS_COLUMNS,
    NUMERIC_COLUMNS,
    COMBINED_KEY,
    count_nulls,
    load_train,
    pooled,
)
from foldwise.preprocessing.imputation import (
    fit_bagged_imputer,
    fit_median_imputer,
    fit_knn_imputer,
    fit_regression_imputer,
)
from foldwise.preprocessing.normal_model import Bounds, NormalModel, validate_bounds
from foldwise.runtime import ensure_min_partitions
from foldwise.sources.outputs import OutputFolder

VALUE_BOUNDS = {"age": (0, 90), "fare": (0, None)}


def _with_filled_count(imputed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``gaps_before`` with ``filled``, the number of values imputed in each row.

    Nulls can remain where a column had no observed values to impute from.
    """
    return imputed_df.withColumn(
        "filled", col("gaps_before") - count_nulls(columns)
    ).drop("gaps_before")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute age and fare with their training medians, and blank categorical values with constants."""
    defaults = {
        "cabin": passengers.MISSING_CATEGORY,
        "embarked": passengers.DEFAULT_PORT,
    }
    columns = [*CONTINUOUS_COLUMNS, *defaults]
    combined_df = pooled(spark, data_dir).withColumns(
        {column: blank_to_null(col(column)) for column in defaults}
    )
    input_df = combined_df.select(
        *COMBINED_KEY, *columns, count_nulls(columns).alias("gaps_before")
    )
    imputer = fit_median_imputer(load_train(spark, data_dir), CONTINUOUS_COLUMNS)
    return _with_filled_count(imputer.transform(input_df).fillna(defaults), columns)


def patch_from_companions(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ("fare", "embarked")
) -> DataFrame:
    """Impute a missing fare or port from passengers on the same ticket, if all their non-null values match."""
    cleaned_columns = {
        column: blank_to_null(col(column)) for column in ("ticket", "cabin", "embarked")
    }
    combined_df = pooled(spark, data_dir).withColumns(cleaned_columns)
    combined_df = combined_df.select(
        *COMBINED_KEY, "ticket", *columns, count_nulls(columns).alias("gaps_before")
    )
    unique_value_aggs = (
        when(F.min(column) == F.max(column), F.min(column)).alias(column)
        for column in columns
    )
    tickets_df = (
        combined_df.dropna(subset=["ticket"])
        .groupBy("ticket")
        .agg(*unique_value_aggs, F.max("gaps_before").alias("gaps"))
    )
    imputed_df = fill_nulls_from(
        combined_df, tickets_df.filter("gaps > 0"), ["ticket"], columns, COMBINED_KEY
    )
    return _with_filled_count(imputed_df.drop("ticket"), columns)


def impute_em(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute age and fare with their conditional means under a multivariate normal model, and save the model."""
    combined_df = pooled(spark, data_dir)
    model = NormalModel.fit(combined_df, NUMERIC_COLUMNS)
    OutputFolder.for_job(spark, "impute_em", out_dir).save("normal_model", model)
    return model.fill_with_means(combined_df, CONTINUOUS_COLUMNS).select(
        *COMBINED_KEY, "age", "age_sd", "fare", "fare_sd"
    )


def impute_em_draws(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Impute age, fare and port by sampling from a multivariate normal model, which preserves their variance."""
    columns = [*CONTINUOUS_COLUMNS, "embarked"]
    combined_df = pooled(spark, data_dir).withColumn(
        "embarked", blank_to_null(col("embarked"))
    )
    model = NormalModel.fit_bootstrap(
        combined_df, COMBINED_KEY, NUMERIC_COLUMNS, ["embarked"], seed
    )
    imputed_df = model.fill_with_draws(
        combined_df.withColumn("drawn", count_nulls(columns)),
        COMBINED_KEY,
        columns,
        seed,
    )
    return imputed_df.select(*COMBINED_KEY, *columns, "drawn")


def impute_within_bounds(
    spark: SparkSession,
    data_dir: str,
    bounds: Bounds = VALUE_BOUNDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Impute age and fare with random draws constrained to ``bounds``, to rule out impossible values."""
    bounds = dict.fromkeys(CONTINUOUS_COLUMNS, (None, None)) | dict(bounds)
    validate_bounds(bounds)
    combined_df = pooled(spark, data_dir).withColumn(
        "drawn", count_nulls(CONTINUOUS_COLUMNS)
    )
    imputed_df = NormalModel.fit(combined_df, NUMERIC_COLUMNS).fill_within_bounds(
        combined_df, COMBINED_KEY, bounds, seed
    )
    return imputed_df.select(*COMBINED_KEY, *CONTINUOUS_COLUMNS, "drawn")


def impute_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute age and fare by regressing each on the other plus ``pclass``, ``female`` and ``parch``."""
    combined_df = pooled(spark, data_dir)
    shared_predictors = ["pclass", "female", "parch"]
    imputer = fit_regression_imputer(
        combined_df,
        {"age": [*shared_predictors, "fare"], "fare": [*shared_predictors, "age"]},
    )
    imputed_df = imputer.transform(
        combined_df.withColumn("gaps_before", count_nulls(CONTINUOUS_COLUMNS))
    )
    return imputed_df.select(
        *COMBINED_KEY,
        *CONTINUOUS_COLUMNS,
        (count_nulls(CONTINUOUS_COLUMNS) < col("gaps_before")).alias("filled"),
    )


def impute_knn(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Impute each training row's missing values with the mean of its ``k`` nearest complete neighbours."""
    train_df = load_train(spark, data_dir).select(KEY, *NUMERIC_COLUMNS)
    return (
        fit_knn_imputer(train_df, NUMERIC_COLUMNS, k)
        .with_counts(train_df)
        .select(KEY, *CONTINUOUS_COLUMNS, "n_neighbours")
    )


def impute_bagged(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    max_bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Impute age and fare with bagged regression trees fitted on the training table."""
    imputer = fit_bagged_imputer(
        load_train(spark, data_dir),
        KEY,
        BASIC_FEATURES,
        CONTINUOUS_COLUMNS,
        seed=seed,
        max_bins=max_bins,
    )
    combined_df = pooled(spark, data_dir).select(
        *COMBINED_KEY,
        *BASIC_FEATURES,
        count_nulls(CONTINUOUS_COLUMNS).alias("gaps_before"),
    )
    input_df = combined_df.withColumns(
        {f"{column}_fit": lit(None).cast("double") for column in CONTINUOUS_COLUMNS}
    )
    imputed_df = _with_filled_count(
        imputer.with_predictions(ensure_min_partitions(input_df, KEY)),
        CONTINUOUS_COLUMNS,
    )
    return imputed_df.select(
        *COMBINED_KEY, *CONTINUOUS_COLUMNS, "age_fit", "fare_fit", "filled"
    )
