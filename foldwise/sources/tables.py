"""Input tables and their declared schemas. Each table is a file or folder named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PASSENGER_FIELDS = (
    "pclass int, name string, sex string, age double, sibsp int, parch int, "
    "ticket string, fare double, cabin string, embarked string"
)

SCHEMAS = {
    "passengers_train": f"passenger_id bigint, survived int, {_PASSENGER_FIELDS}",
    "passengers_test": f"passenger_id bigint, {_PASSENGER_FIELDS}",
    "manifest_lines": "file_id bigint, line_no int, layout string, line string, sent_at timestamp_ntz",
    "cell_overrides": (
        "override_id bigint, passenger_id bigint, column_name string, new_value string, "
        "issued_at timestamp_ntz"
    ),
    "submission_template": "passenger_id bigint, survived int",
    "past_submissions": "passenger_id bigint, run_name string, survived int, written_at timestamp_ntz",
    "member_scores": (
        "passenger_id bigint, model string, repeat_no int, fold_no int, survived int, "
        "probability double, scored_at timestamp_ntz"
    ),
    "tuning_scores": (
        "passenger_id bigint, candidate_id bigint, repeat_no int, fold_no int, survived int, "
        "probability double"
    ),
    "tuning_candidates": "candidate_id bigint, model string, settings string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
