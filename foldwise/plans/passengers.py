"""Shared definitions for the passenger tables: keys, derived columns and loaders for data and predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, try_add

from foldwise.functions.text import apply_rules, fill_blank, first_char
from foldwise.functions.values import bucketize, indicator
from foldwise.operators.reshaping import union_train_test
from foldwise.sources.tables import read_table

KEY = "passenger_id"
LABEL = "survived"
# Ids are only unique within each table, so the train/test union needs a composite key.
COMBINED_KEY = ("is_train", KEY)

CONTINUOUS_COLUMNS = ("age", "fare")
NUMERIC_COLUMNS = ("pclass", "age", "sibsp", "parch", "fare")
BASIC_FEATURES = ("pclass", "female", "age", "sibsp", "parch", "fare")
CATEGORICAL_COLUMNS = ("title", "sex", "deck", "embarked")
ONE_HOT_COLUMNS = ("sex", "deck", "embarked")

# Maps words in a name to normalised titles. The first matching rule takes precedence.
TITLE_RULES = {
    "Mr": "Mr",
    "Mrs": "Mrs",
    "Mme": "Mrs",
    "Miss": "Miss",
    "Ms": "Miss",
    "Mlle": "Miss",
    "Capt": "Mr",
    "Major": "Mr",
    "Col": "Mr",
    "Master": "Master",
    "Rev": "Mr",
    "Dr": "Mr",
    "Don": "Mr",
    "Countess": "Mrs",
    "Jonkheer": "Mr",
}
# Fill values for a blank category and a missing embarkation port.
MISSING_CATEGORY = "None"
DEFAULT_PORT = "S"
# Families above this size are 'Large'; the others are 'Unknown'.
SMALL_FAMILY_LIMIT = 4
UNKNOWN_FAMILY = "Unknown"
# Maps a parent/child count that only occurs in the test set to a value seen in training.
PARCH_REPLACEMENTS = {9: 6}
# The stored run that new predictions are compared against.
BASELINE_RUN = "run_2"


def with_female(df: DataFrame) -> DataFrame:
    return df.withColumn("female", indicator(col("sex") == "female"))


def load_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training table and add a 0/1 ``female`` column."""
    return with_female(read_table(spark, data_dir, "passengers_train"))


def load_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the test table and add a 0/1 ``female`` column."""
    return with_female(read_table(spark, data_dir, "passengers_test"))


def pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the train and test tables, with an ``is_train`` flag."""
    return union_train_test(load_train(spark, data_dir), load_test(spark, data_dir))


def extract_title() -> Column:
    """Extract the title from ``name``, falling back to the full name if no rule matches."""
    return apply_rules(col("name"), TITLE_RULES)


def extract_deck() -> Column:
    return fill_blank(first_char(col("cabin")), MISSING_CATEGORY)


def with_categories(df: DataFrame) -> DataFrame:
    """Add ``title`` and ``deck``, and replace null ``embarked`` values with an empty string."""
    return df.withColumns(
        {
            "title": extract_title(),
            "deck": extract_deck(),
            "embarked": coalesce("embarked", lit("")),
        }
    )


def with_dummy_categories(df: DataFrame) -> DataFrame:
    """Add ``deck``, and fill blank ``embarked`` values with the default port."""
    return df.withColumns(
        {"deck": extract_deck(), "embarked": fill_blank(col("embarked"), DEFAULT_PORT)}
    )


def family_size() -> Column:
    """Return ticket class plus the sibling/spouse count, which is high for large families in cheaper classes."""
    return try_add("pclass", "sibsp")


def household_size() -> Column:
    """Return the number of relatives aboard plus one for the passenger."""
    return col("sibsp") + col("parch") + 1


def bucket_family_size(size: Column) -> Column:
    return bucketize(size, [SMALL_FAMILY_LIMIT], [UNKNOWN_FAMILY, "Large"])


def count_nulls(columns: Sequence[str]) -> Column:
    """Count the nulls across ``columns`` in each row."""
    return sum((indicator(isnull(column)) for column in columns), lit(0))


def member_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each model's stored held-out probabilities, dropping nulls and duplicates."""
    return (
        read_table(spark, data_dir, "member_scores")
        .drop("scored_at")
        .dropna(subset=["probability"])
        .distinct()
    )


def load_prediction_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load past submissions, with the predicted class as ``prediction``."""
    return read_table(spark, data_dir, "past_submissions").select(
        KEY, "run_name", col(LABEL).alias("prediction")
    )
