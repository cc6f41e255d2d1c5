"""Check jobs on dummy-encoded, sparse and nominal features against NumPy and pandas references."""

import numpy as np
import pandas as pd

from foldwise.plans import holdout
from foldwise.plans.resampling import repeated_folds
from foldwise.plans.sql import load_job_sql
from tests.support import (
    NUMERIC_COLUMNS,
    assert_learned,
    auc,
    job,
)

CATEGORICAL_COLUMNS = ["title", "sex", "deck", "embarked"]


def with_categories(tables) -> pd.DataFrame:
    titles = (
        tables.query(load_job_sql("normalize_title"))
        .to_pandas()
        .set_index(["is_train", "passenger_id"])
    )
    passengers = tables.pooled.join(titles[["title", "matched"]])
    return passengers.assign(
        deck=passengers.cabin.fillna("").str[:1].replace("", "None"),
        embarked=passengers.embarked.fillna(""),
    )


def get_fold_assignments(spark, tables) -> pd.DataFrame:
    return (
        repeated_folds(spark, tables.folder)
        .toPandas()
        .set_index(["passenger_id", "repeat_no"])
        .fold_no.unstack()
    )


@job(holdout.fit_category_ensembles)
def test_categorical_ensembles_generalize_to_holdout(tables, ran):
    holdout_scores = (
        ran.frame.query("role == 'holdout'")
        .set_index("passenger_id")
        .drop(columns="role")
    )
    assert len(ran.frame.dropna()) == len(holdout_scores) + len(tables.test)
    for model in holdout_scores:
        assert_learned(tables, holdout_scores[model])
