"""Build the imputed numeric feature table used as input to the model jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit, xxhash64

from foldwise.functions.randomness import DEFAULT_SEED
from foldwise.functions.text import fill_blank
from foldwise.operators.encoding import LEVEL_SCHEMA, LevelTable, index_levels
from foldwise.operators.profiling import fingerprint
from foldwise.operators.screening import screen_near_zero_variance
from foldwise.plans import passengers
from foldwise.plans.passengers import (
    KEY,
    LABEL,
    CONTINUOUS_COLUMNS,
    COMBINED_KEY,
    pooled,
)
from foldwise.preprocessing.chain import PreprocessingChain
from foldwise.preprocessing.normal_model import NormalModel
from foldwise.preprocessing.power import fit_power_transform
from foldwise.preprocessing.scaling import fit_standard_scaler
from foldwise.runtime import (
    collect_bounded,
    run_concurrently,
    materialize,
    ensure_min_partitions,
)
from foldwise.sources.outputs import OutputFolder

FEATURES = (
    "pclass",
    "title_code",
    "sex_code",
    "age_z",
    "sibsp",
    "parch",
    "fare_z",
    "deck_code",
    "embarked_code",
    "family_size",
    "family_code",
)

_RAW_INPUT_COLUMNS = (
    *COMBINED_KEY,
    LABEL,
    *passengers.NUMERIC_COLUMNS,
    "name",
    "sex",
    "cabin",
    "embarked",
)
_CATEGORICAL_COLUMNS = ("title", "sex", "deck", "embarked", "family")
_IMPUTED_COLUMNS = ("age_z", "fare_z", "embarked_code")
# The family columns are derived from class and sibling count, so they add no information for the imputer.
_IMPUTER_NUMERIC_COLUMNS = (
    "pclass",
    "title_code",
    "sex_code",
    "age_z",
    "sibsp",
    "parch",
    "fare_z",
    "deck_code",
)


def get_features_excluding(*excluded: str) -> tuple[str, ...]:
    return tuple(feature for feature in FEATURES if feature not in excluded)


@dataclass(frozen=True)
class FeaturePreprocessor:
    """Fitted scaling and imputer, with the settings and input fingerprint used. The level table is stored separately."""

    scaling: PreprocessingChain
    imputer: NormalModel
    seed: int
    blank_port: str | None
    data_version: tuple


def prepare_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    blank_port: str | None = None,
) -> DataFrame:
    """Transform the raw train and test tables into eleven numeric features with no missing values.

    Categories are ordinal-encoded, age and fare are power-transformed and standardized, and missing values are
    sampled from a multivariate normal model. All steps are fitted on train and test combined, without the label.
    If ``blank_port`` is set, it fills missing ports instead of a sampled value. The raw tables are scanned once.
    """
    out = OutputFolder.for_job(spark, "prepare_features", out_dir)
    combined_df = materialize(
        _derive_categories(
            ensure_min_partitions(pooled(spark, data_dir), KEY), blank_port
        )
    )

    def fit_levels() -> LevelTable:
        return LevelTable.of(
            out.write_table("levels", index_levels(combined_df, _CATEGORICAL_COLUMNS))
        )

    def fit_scaling() -> PreprocessingChain:
        power_transform = fit_power_transform(
            combined_df, CONTINUOUS_COLUMNS, "yeo_johnson"
        )
        return PreprocessingChain(
            (
                power_transform,
                fit_standard_scaler(
                    power_transform.transform(combined_df), CONTINUOUS_COLUMNS
                ),
            ),
            CONTINUOUS_COLUMNS,
            CONTINUOUS_COLUMNS,
        )

    def write_variance_report() -> None:
        variance_df = screen_near_zero_variance(combined_df, CONTINUOUS_COLUMNS).select(
            "feature", "freq_ratio", "percent_unique", "near_zero"
        )
        out.write_report(
            "variation",
            (row.asDict() for row in collect_bounded(variance_df, "columns")),
        )

    levels, scaling, data_version, *_ = run_concurrently(
        spark,
        [
            fit_levels,
            fit_scaling,
            lambda: _fingerprint_raw_rows(combined_df),
            write_variance_report,
            lambda: validate_ids_and_labels(combined_df),
        ],
    )
    encoded_df = materialize(_encode_and_scale(combined_df, levels, scaling))
    imputer = NormalModel.fit_bootstrap(
        encoded_df, COMBINED_KEY, _IMPUTER_NUMERIC_COLUMNS, ["embarked_code"], seed
    )
    preprocessor = FeaturePreprocessor(scaling, imputer, seed, blank_port, data_version)
    prepared_df = out.write_table(
        "prepared", _impute_missing(encoded_df, preprocessor), ["is_train"]
    )
    out.save("preparation", preprocessor)
    return prepared_df


def prepare_new_rows(
    df: DataFrame, out_dir: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Transform new passengers using the artifacts saved by ``prepare_features``, retaining ``passthrough_cols``.

    Unseen levels are not assigned a code. Each row is transformed independently of the others.
    """
    out = OutputFolder(df.sparkSession, out_dir)
    preprocessor = out.load("preparation")
    levels = LevelTable.of(out.read_table("levels", LEVEL_SCHEMA))
    input_df = df.withColumn("is_train", lit(False))
    if LABEL not in passthrough_cols:
        input_df = input_df.withColumn(LABEL, lit(None).cast("int"))
    extra_cols = [column for column in passthrough_cols if column != LABEL]
    categorized_df = _derive_categories(input_df, preprocessor.blank_port, extra_cols)
    return _impute_missing(
        _encode_and_scale(categorized_df, levels, preprocessor.scaling),
        preprocessor,
        extra_cols,
    )


def get_prepared_tables(
    data_dir: str,
    out: OutputFolder,
    seed: int = DEFAULT_SEED,
    blank_port: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return a job's prepared train and test DataFrames, reusing a previous run's output if it is up to date."""
    features_folder = out.folder("features")
    saved_preprocessor = features_folder.load_if_saved("preparation")
    is_reusable = (
        saved_preprocessor is not None
        and (saved_preprocessor.seed, saved_preprocessor.blank_port)
        == (seed, blank_port)
        and features_folder.has_table("prepared")
    )
    if not is_reusable or saved_preprocessor.data_version != get_input_fingerprint(
        data_dir, out.spark
    ):
        prepare_features(out.spark, data_dir, features_folder.root, seed, blank_port)
    feature_schema = ", ".join(
        f"{feature} {'double' if feature.endswith('_z') else 'int'}"
        for feature in FEATURES
    )
    prepared_df = features_folder.read_table(
        "prepared", f"is_train boolean, {KEY} bigint, {LABEL} int, {feature_schema}"
    )
    return prepared_df.filter("is_train").drop("is_train"), prepared_df.filter(
        "NOT is_train"
    ).drop("is_train", LABEL)


def get_input_fingerprint(data_dir: str, spark: SparkSession) -> tuple:
    """Return a fingerprint that changes whenever a raw value used by the prepared features changes."""
    return _fingerprint_raw_rows(_derive_categories(pooled(spark, data_dir), None))


def validate_ids_and_labels(combined_df: DataFrame) -> None:
    """Raise ``ValueError`` if a table has a null or duplicate ID, or a training label other than 0 or 1."""
    is_invalid_label = expr(f"is_train AND NOT ifnull({LABEL} IN (0, 1), false)")
    id_counts_df = combined_df.groupBy(*COMBINED_KEY).agg(
        count("*").alias("n"), count_if(is_invalid_label).alias("bad_labels")
    )
    n_invalid_ids, n_invalid_labels = id_counts_df.selectExpr(
        f"count_if(n > 1 OR {KEY} IS NULL)", "sum(bad_labels)"
    ).first()
    if n_invalid_ids:
        raise ValueError(
            f"{n_invalid_ids} passenger ids are missing or occur more than once in a table."
        )
    if n_invalid_labels:
        raise ValueError(
            f"{n_invalid_labels} training rows have a label other than 0 or 1."
        )


def _fingerprint_raw_rows(categorized_df: DataFrame) -> tuple:
    return fingerprint(categorized_df.select("raw_hash"))


def _derive_categories(
    df: DataFrame, blank_port: str | None, extra_cols: Sequence[str] = ()
) -> DataFrame:
    derived_cols = {
        "title": passengers.extract_title(),
        "deck": passengers.extract_deck(),
        "embarked": fill_blank(col("embarked"), blank_port),
        "family_size": passengers.family_size(),
        "family": passengers.bucket_family_size(passengers.family_size()),
        "raw_hash": xxhash64(*_RAW_INPUT_COLUMNS),
    }
    return df.withColumns(derived_cols).select(
        *COMBINED_KEY,
        LABEL,
        *passengers.NUMERIC_COLUMNS,
        "sex",
        *derived_cols,
        *extra_cols,
    )


def _encode_and_scale(
    categorized_df: DataFrame, levels: LevelTable, scaling: PreprocessingChain
) -> DataFrame:
    encoded_df = scaling.transform(
        levels.encode(categorized_df, COMBINED_KEY, _CATEGORICAL_COLUMNS)
    ).drop(*_CATEGORICAL_COLUMNS, "raw_hash")
    downcast_df = encoded_df.withColumns(
        {
            f"{category}_code": expr(f"int({category}_code)")
            for category in _CATEGORICAL_COLUMNS
        }
    )
    return downcast_df.withColumnsRenamed(
        {column: f"{column}_z" for column in CONTINUOUS_COLUMNS}
    )


def _impute_missing(
    encoded_df: DataFrame,
    preprocessor: FeaturePreprocessor,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Flag and impute missing values. Samples are keyed by passenger ID and drawn per row, so no join is needed."""
    flagged_df = encoded_df.withColumn(
        "imputed", passengers.count_nulls(_IMPUTED_COLUMNS) > 0
    )
    imputed_df = preprocessor.imputer.fill_with_draws(
        flagged_df, COMBINED_KEY, _IMPUTED_COLUMNS, preprocessor.seed
    )
    return imputed_df.select(*COMBINED_KEY, LABEL, *FEATURES, "imputed", *extra_cols)
