"""Data profiling and exploratory analysis jobs for the passenger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldwise.functions.text import fill_blank
from foldwise.functions.values import indicator
from foldwise.operators import profiling, quantiles
from foldwise.operators.metrics import auc_by_column
from foldwise.operators.screening import (
    find_linear_dependencies,
    screen_near_zero_variance,
)
from foldwise.plans import passengers
from foldwise.plans.passengers import (
    BASIC_FEATURES,
    KEY,
    LABEL,
    NUMERIC_COLUMNS,
    load_train,
    pooled,
)
from foldwise.preprocessing.components import PrincipalComponents
from foldwise.runtime import collect_bounded, run_concurrently, ensure_min_partitions
from foldwise.sources.outputs import create_summary_df
from foldwise.sources.tables import read_table


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing count, distinct count, range and mean of every training column."""
    return profiling.profile_columns(read_table(spark, data_dir, "passengers_train"))


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every training column's distinct count and quartiles in one scan, without shuffling rows."""
    return profiling.sketch_columns(
        read_table(spark, data_dir, "passengers_train"), [LABEL, *NUMERIC_COLUMNS]
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each categorical column's values by frequency, with their train and test counts."""
    count_conditions = {"n_train": col("is_train"), "n_test": ~col("is_train")}
    return profiling.value_counts(
        pooled(spark, data_dir),
        ["sex", "ticket", "cabin", "embarked"],
        count_conditions,
    )


def crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passengers and survivors by deck and port, including empty combinations."""
    port = fill_blank(col("embarked"), passengers.MISSING_CATEGORY)
    train_df = load_train(spark, data_dir).withColumns(
        {"deck": passengers.extract_deck(), "port": port}
    )
    return profiling.crosstab(train_df, "deck", "port", {"n_survived": col(LABEL) == 1})


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise age by ticket: exact quartiles, and the mean with its 95% confidence interval."""
    return quantiles.group_summary(
        load_train(spark, data_dir).dropna(subset=["ticket"]), ["ticket"], "age"
    ).drop("sd")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for fare by ticket class and label."""
    return quantiles.box_stats(load_train(spark, data_dir), ["pclass", LABEL], "fare")


def histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Compute an age histogram for each label, using the same equal-width bins."""
    return profiling.histogram(load_train(spark, data_dir), [LABEL], "age", bins)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns, including the label."""
    return profiling.correlation_matrix(
        ensure_min_partitions(load_train(spark, data_dir), KEY),
        [LABEL, *BASIC_FEATURES],
    )


def missingness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column and rows per missingness pattern, separately for train and test."""
    columns = ["age", "ticket", "fare", "cabin", "embarked"]
    return profiling.missingness(pooled(spark, data_dir), ["is_train"], columns)


def pca_variable_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the loading of each numeric variable on each principal component."""
    report = PrincipalComponents.fit(
        load_train(spark, data_dir), BASIC_FEATURES
    ).variable_report()
    return create_summary_df(
        spark,
        (record.values() for record in report),
        "component_no int, variable string, eigenvalue double, variance_share double, coordinate double, "
        "cos2 double, contribution double",
    )


def feature_screening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen features by univariate AUC, near-zero variance and exact linear dependence."""
    derived_features = {
        "has_cabin": indicator(col("cabin") != ""),
        "family_size": passengers.family_size(),
        "large_family": indicator(
            passengers.family_size() > passengers.SMALL_FAMILY_LIMIT
        ),
    }
    train_df = load_train(spark, data_dir).withColumns(derived_features)
    features = [*BASIC_FEATURES, *derived_features]
    aucs, variance_stats, dependencies = run_concurrently(
        spark,
        [
            lambda: auc_by_column(train_df, LABEL, features),
            lambda: collect_bounded(
                screen_near_zero_variance(train_df, features), "features"
            ),
            lambda: find_linear_dependencies(train_df, features),
        ],
    )
    rows = (
        (
            row.feature,
            (
                None
                if aucs[row.feature] is None
                else max(aucs[row.feature], 1 - aucs[row.feature])
            ),
            row.freq_ratio,
            row.percent_unique,
            row.near_zero,
            row.feature in dependencies,
            (
                ",".join(dependencies[row.feature])
                if row.feature in dependencies
                else None
            ),
        )
        for row in variance_stats
    )
    return create_summary_df(
        spark,
        rows,
        "feature string, importance double, freq_ratio double, percent_unique double, near_zero boolean, "
        "redundant boolean, depends_on string",
    )
