"""Jobs that fit and apply transforms to the passenger columns: filters, scalers, power transforms and projections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit, posexplode

from foldwise.functions.text import fill_blank
from foldwise.functions.values import indicator
from foldwise.operators.screening import screen_near_zero_variance
from foldwise.plans import passengers
from foldwise.plans.passengers import (
    BASIC_FEATURES,
    KEY,
    LABEL,
    CONTINUOUS_COLUMNS,
    NUMERIC_COLUMNS,
    COMBINED_KEY,
    load_train,
    pooled,
)
from foldwise.preprocessing.chain import fit_chain
from foldwise.preprocessing.components import fit_ica, fit_pca
from foldwise.preprocessing.power import fit_power_transform
from foldwise.preprocessing.scaling import fit_min_max_scaler, fit_rebase
from foldwise.runtime import collect_bounded, materialize
from foldwise.sources.outputs import OutputFolder

DEFAULT_STEPS = ("spatial_sign", "median_fill", "scale", "center", "drop_constant")


def drop_uninformative_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag low-variance numeric and dummy features, and write the train and test rows without them to ``reduced``."""
    out = OutputFolder.for_job(spark, "drop_uninformative_columns", out_dir)
    combined_df = pooled(spark, data_dir).withColumns(
        {
            "deck": passengers.extract_deck(),
            "embarked": fill_blank(col("embarked"), passengers.MISSING_CATEGORY),
        }
    )
    flags_df = screen_near_zero_variance(
        combined_df.filter("is_train"),
        NUMERIC_COLUMNS,
        ["sex", "deck", "embarked"],
        LABEL,
    )
    flags_df = materialize(
        flags_df.withColumn(
            "kept", expr("NOT (is_constant OR near_zero OR class_constant)")
        )
    )
    # A retained dummy covers at least 5% of the rows, so each categorical column yields at most 20.
    selected = {}
    for row in sorted(collect_bounded(flags_df.filter("kept"), "kept features")):
        # Spark cannot write two columns whose names differ only in case.
        name = (
            f"{row.feature} ({len(selected) + 1})"
            if row.feature.lower() in selected
            else row.feature
        )
        source_col = col(row.column_name)
        selected[name.lower()] = (
            source_col if row.level is None else indicator(source_col == row.level)
        ).alias(name)
    out.write_table(
        "reduced", combined_df.select(*COMBINED_KEY, *selected.values()), ["is_train"]
    )
    return flags_df.select(
        "feature", "is_constant", "near_zero", "class_constant", "kept"
    )


def range_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale age and fare using their training range, and rebase ``sibsp`` and ``parch`` to start at 1."""
    train_df = load_train(spark, data_dir)
    count_columns = ["sibsp", "parch"]
    scaled_df = fit_min_max_scaler(train_df, CONTINUOUS_COLUMNS).transform(
        pooled(spark, data_dir)
    )
    rebased_df = fit_rebase(train_df, count_columns).transform(scaled_df)
    return rebased_df.selectExpr(
        *COMBINED_KEY,
        *(f"{c} AS {c}_scaled" for c in CONTINUOUS_COLUMNS),
        *(f"int({c}) AS {c}_index" for c in count_columns),
    )


def _apply_power_transform(
    fit_df: DataFrame, combined_df: DataFrame, family: str
) -> DataFrame:
    transformer = fit_power_transform(fit_df, CONTINUOUS_COLUMNS, family)
    columns = []
    for column, power in transformer.powers.items():
        columns += [
            lit(power).cast("double").alias(f"{column}_lambda"),
            col(column).alias(f"{column}_t"),
        ]
    return transformer.transform(combined_df).select(*COMBINED_KEY, *columns)


def yeo_johnson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a Yeo-Johnson transform, fitted on the train and test rows, to age and fare. Values may have any sign."""
    combined_df = pooled(spark, data_dir)
    return _apply_power_transform(combined_df, combined_df, "yeo_johnson")


def box_cox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a Box-Cox transform to age and fare, skipping a column unless all its training values are positive."""
    return _apply_power_transform(
        load_train(spark, data_dir), pooled(spark, data_dir), "box_cox"
    )


def exponential_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an exponential transform, fitted on the training rows, to make age and fare more normally distributed."""
    return _apply_power_transform(
        load_train(spark, data_dir), pooled(spark, data_dir), "exponential"
    )


def preprocess_chain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    steps: Sequence[str] = DEFAULT_STEPS,
) -> DataFrame:
    """Fit ``steps`` on the training table, save the chain if possible, and apply it to the train and test rows.

    Columns dropped by a step are returned as nulls to keep the output schema stable.
    """
    chain = fit_chain(load_train(spark, data_dir), KEY, NUMERIC_COLUMNS, steps, LABEL)
    if chain.is_portable:
        OutputFolder.for_job(spark, "preprocess_chain", out_dir).save("chain", chain)
    exprs = (
        f"double({c if c in chain.outputs else 'NULL'}) AS {c}"
        for c in dict.fromkeys(NUMERIC_COLUMNS + chain.outputs)
    )
    return chain.transform(pooled(spark, data_dir)).selectExpr(
        *COMBINED_KEY, *exprs, "sex"
    )


def pca_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project complete rows onto the principal components that explain 95% of the training variance."""
    features = [*BASIC_FEATURES, "family_size"]
    complete_df = (
        pooled(spark, data_dir)
        .withColumn("family_size", passengers.family_size())
        .dropna(subset=features)
    )
    projection = fit_pca(complete_df.filter("is_train"), features)
    scores = posexplode(array(*projection.outputs).cast("array<double>"))
    projected_df = projection.transform(complete_df).select(*COMBINED_KEY, scores)
    return projected_df.selectExpr(
        *COMBINED_KEY, "pos + 1 AS component_no", "col AS score"
    )


def ica_features(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Project complete rows onto independent components fitted on the training rows."""
    projection = fit_ica(load_train(spark, data_dir), NUMERIC_COLUMNS, count)
    complete_df = pooled(spark, data_dir).dropna(subset=list(NUMERIC_COLUMNS))
    return projection.transform(complete_df).select(*COMBINED_KEY, *projection.outputs)
