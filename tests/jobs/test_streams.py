"""Test that streaming jobs resume after a restart without losing or duplicating rows."""

import shutil

import pandas as pd
import pyarrow.parquet as pq
import pytest

from foldwise.plans import streams
from foldwise.plans.sql import load_job_sql
from tests.support import (
    BASIC_FEATURE_COLUMNS,
    assert_close,
    fit_reference_logistic_regression,
    sigmoid,
    add_intercept,
)


def write_to_landing(tables, name: str, landing_dir, part: int) -> None:
    """Write the even (part 0) or odd (part 1) rows of a table to the landing directory."""
    table = pq.read_table(f"{tables.folder}/{name}.parquet")
    (landing_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table[part::2], landing_dir / f"{name}.parquet" / f"part-{part}.parquet"
    )


def test_restart_scores_new_passengers_exactly_once_with_saved_model(
    spark, any_tables, tmp_path
):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    write_to_landing(any_tables, "passengers_test", landing_dir, 0)
    training_copy = landing_dir / "passengers_train.parquet"
    shutil.copy(f"{any_tables.folder}/passengers_train.parquet", training_copy)
    streams.stream_score_passengers(spark, str(landing_dir), output_dir)
    training_copy.unlink()
    write_to_landing(any_tables, "passengers_test", landing_dir, 1)
    result = (
        streams.stream_score_passengers(spark, str(landing_dir), output_dir)
        .toPandas()
        .sort_values("passenger_id")
    )

    train = any_tables.train
    medians = any_tables.train[BASIC_FEATURE_COLUMNS].median()
    coefficients, _ = fit_reference_logistic_regression(
        add_intercept(train[BASIC_FEATURE_COLUMNS].fillna(medians)), train.survived
    )
    assert list(result.passenger_id) == list(any_tables.test.index)
    assert_close(
        result.probability,
        sigmoid(
            add_intercept(any_tables.test[BASIC_FEATURE_COLUMNS].fillna(medians))
            @ coefficients
        ),
    )
