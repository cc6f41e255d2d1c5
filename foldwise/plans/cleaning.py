"""Clean raw passenger columns and encode categorical features."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from foldwise.functions.text import (
    MatchMode,
    apply_rules,
    first_match,
    first_token,
    first_char,
)
from foldwise.functions.values import map_values, recode, truncate
from foldwise.operators import encoding, joins, reshaping
from foldwise.operators.encoding import (
    LevelTable,
    index_levels,
    distinct_levels,
    collapse_rare_levels,
    replace_by_codes,
)
from foldwise.operators.reshaping import (
    Conversion,
    drop_matching,
    columnwise_conversion,
    union_train_test,
)
from foldwise.plans import passengers
from foldwise.plans.passengers import (
    KEY,
    LABEL,
    CONTINUOUS_COLUMNS,
    NUMERIC_COLUMNS,
    COMBINED_KEY,
    load_train,
    pooled,
    load_test,
)
from foldwise.preprocessing.scaling import fit_standard_scaler
from foldwise.runtime import run_concurrently, materialize
from foldwise.sources.outputs import OutputFolder
from foldwise.sources.tables import read_table

CODED_COLUMNS = ("sex", "ticket", "cabin", "embarked")
INTEGER_CONVERSIONS = {
    "double": columnwise_conversion(truncate),
    "string": partial(replace_by_codes, key=COMBINED_KEY),
}
TITLE_PATTERN = "|".join(passengers.TITLE_RULES)

_CLEAN_FIELDS = (
    "pclass int, title string, sex string, age_z double, sibsp int, parch int, fare_z double, deck string, "
    "embarked string"
)
_CLEAN_SCHEMAS = {
    "train_clean": f"{KEY} bigint, {LABEL} string, {_CLEAN_FIELDS}",
    "test_clean": f"{KEY} bigint, {_CLEAN_FIELDS}",
}


def clean_passengers(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add title and deck columns, and standardize age and fare with a scaler fitted on ``train_df``."""
    scaled_df = fit_standard_scaler(train_df, CONTINUOUS_COLUMNS).transform(df)
    renamed_df = scaled_df.withColumnsRenamed(
        {column: f"{column}_z" for column in CONTINUOUS_COLUMNS}
    )
    return renamed_df.withColumns(
        {"title": passengers.extract_title(), "deck": passengers.extract_deck()}
    )


def load_encoded_training_data(
    data_dir: str, spark: SparkSession, features: Sequence[str]
) -> DataFrame:
    """Clean, ordinal-encode and materialize the training data. Missing values are not imputed."""
    categorical_cols = ["title", "sex", "deck", "embarked"]
    train_df = load_train(spark, data_dir)
    clean_df = materialize(
        clean_passengers(train_df, train_df).drop("name", "ticket", "cabin")
    )
    return materialize(
        LevelTable.fit(clean_df, categorical_cols)
        .encode(clean_df, [KEY], categorical_cols)
        .select(KEY, LABEL, *features)
    )


def clean_and_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, resume: bool = False
) -> DataFrame:
    """Clean the train and test tables, export each as CSV with a header and read the exports back.

    If ``resume`` is set and ``out_dir`` already contains a complete export, that export is reused.
    """
    out = OutputFolder.for_job(spark, "clean_and_export", out_dir)
    if not (resume and all(map(out.has_table, _CLEAN_SCHEMAS))):
        clean_df = clean_passengers(
            pooled(spark, data_dir), load_train(spark, data_dir)
        )
        clean_df = clean_df.withColumn(
            LABEL, when(col(LABEL) == 1, "Yes").otherwise("No")
        )

        def export_split(name: str, is_train: bool) -> None:
            columns = StructType.fromDDL(_CLEAN_SCHEMAS[name]).names
            out.write_csv(
                name, clean_df.filter(col("is_train") == is_train).select(columns)
            )

        run_concurrently(
            spark,
            [
                partial(export_split, "train_clean", True),
                partial(export_split, "test_clean", False),
            ],
        )
    return union_train_test(
        *(out.read_csv(name, schema) for name, schema in _CLEAN_SCHEMAS.items())
    )


def natural_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join train and test on their shared features to identify passengers present in both."""
    deck = first_char(col("cabin")).alias("deck")
    join_cols = [
        "pclass",
        "name",
        "sex",
        "age",
        "sibsp",
        "parch",
        "fare",
        deck,
        "embarked",
    ]
    train_df = load_train(spark, data_dir).select(
        col(KEY).alias("train_id"), LABEL, *join_cols
    )
    test_df = load_test(spark, data_dir).select(col(KEY).alias("test_id"), *join_cols)
    return joins.natural_full_join(train_df, test_df).select(
        "train_id", "test_id", LABEL, *test_df.columns[1:]
    )


def mask_unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace test values not seen in training with null, so a fitted model can score the rows safely."""
    columns = ["parch", "deck", "embarked", "ticket"]
    train_df, test_df = (
        load(spark, data_dir).withColumn("deck", first_char(col("cabin")))
        for load in (load_train, load_test)
    )
    levels = LevelTable.of(materialize(distinct_levels(train_df, columns)))
    recoded_df = test_df.replace(passengers.PARCH_REPLACEMENTS, subset=["parch"])
    return levels.mask_unseen(recoded_df.select(KEY, *columns), [KEY], columns)


def normalize_title(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, str] = passengers.TITLE_RULES,
    mode: MatchMode = "word",
) -> DataFrame:
    """Map names to titles using ordered rules, and include the substring-match result for comparison."""
    name = col("name")
    return (
        pooled(spark, data_dir)
        .withColumn("matched", first_match(name, list(rules), mode))
        .select(
            *COMBINED_KEY,
            "matched",
            recode(col("matched"), rules, otherwise=name).alias("title"),
            apply_rules(name, rules, "substring").alias("substring_title"),
        )
    )


def family_group(
    spark: SparkSession,
    data_dir: str,
    surname: Column | None = None,
    size: Column | None = None,
    min_rows: int = 3,
) -> DataFrame:
    """Label large families by surname, collapsing groups with fewer than ``min_rows`` rows into the unknown level.

    Pass ``surname`` or ``size`` to override the default surname or family size expression.
    """
    family_df = pooled(spark, data_dir).select(
        *COMBINED_KEY,
        (first_token(col("name"), "[,.]") if surname is None else surname).alias(
            "surname"
        ),
        (passengers.family_size() if size is None else size).alias("family_size"),
        passengers.household_size().alias("household_size"),
    )
    name_exprs = {
        f"{group_type}_name": when(
            col(f"{group_type}_size") > passengers.SMALL_FAMILY_LIMIT, col("surname")
        )
        for group_type in ("family", "household")
    }
    collapsed_df = collapse_rare_levels(
        family_df.withColumns(name_exprs),
        COMBINED_KEY,
        list(name_exprs),
        min_rows,
        passengers.UNKNOWN_FAMILY,
    )
    size_label = passengers.bucket_family_size(col("family_size")).alias("size_label")
    return collapsed_df.select(
        *COMBINED_KEY,
        "surname",
        "family_size",
        size_label,
        "family_name",
        "household_size",
        "household_name",
    )


def ordinal_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ordinal-encode categorical columns consistently across train and test, and write the ``levels`` table."""
    out = OutputFolder.for_job(spark, "ordinal_encode", out_dir)
    combined_df = pooled(spark, data_dir).select(*COMBINED_KEY, *CODED_COLUMNS)
    levels = LevelTable.of(
        out.write_table(
            "levels", index_levels(combined_df, CODED_COLUMNS), ["column_name"]
        )
    )
    return levels.encode(combined_df, COMBINED_KEY, CODED_COLUMNS).drop(*CODED_COLUMNS)


def ordinal_decode(encoded_df: DataFrame, out_dir: str) -> DataFrame:
    """Decode ordinal codes to strings using the ``levels`` table that ``ordinal_encode`` wrote to ``out_dir``."""
    levels_df = OutputFolder(encoded_df.sparkSession, out_dir).read_table(
        "levels", encoding.LEVEL_SCHEMA
    )
    return LevelTable.of(levels_df).decode(encoded_df, [KEY], CODED_COLUMNS)


def _extract_surname(name: str) -> str:
    return re.split("[,.]", name, maxsplit=1)[0]


def convert_by_type(
    spark: SparkSession,
    data_dir: str,
    surname_fn: Callable[[str], str] = _extract_surname,
    conversions: Mapping[str, Conversion] = INTEGER_CONVERSIONS,
) -> DataFrame:
    """Derive surnames with ``surname_fn``, then convert each column based on its data type (to integers by default)."""
    combined_df = pooled(spark, data_dir).drop("ticket", "female")
    column_order = combined_df.columns
    column_order.insert(column_order.index("name") + 1, "surname")
    with_surname_df = combined_df.withColumn(
        "surname", map_values(col("name"), surname_fn, "string")
    ).select(column_order)
    return reshaping.convert_by_type(materialize(with_surname_df), conversions)


def filter_by_pattern(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    column: str = "name",
    pattern: str = TITLE_PATTERN,
) -> DataFrame:
    """Drop rows where ``column`` matches ``pattern``. By default, this returns passengers with no known title."""
    df = (
        read_table(spark, data_dir, table)
        if table
        else pooled(spark, data_dir).drop("female")
    )
    return drop_matching(df, column, pattern)


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse design matrix for train and test, with dummy variables for the levels seen in training."""
    combined_df = passengers.with_dummy_categories(pooled(spark, data_dir))
    categorical_cols = passengers.ONE_HOT_COLUMNS
    levels = LevelTable.fit(combined_df.filter("is_train"), categorical_cols)
    return encoding.design_matrix(
        combined_df, COMBINED_KEY, NUMERIC_COLUMNS, categorical_cols, levels
    )
