"""Tests that feature preparation avoids expensive per-row work and matches reference results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from foldwise.functions.text import first_match
from foldwise.operators.moments import cross_products
from tests.support import assert_close


def test_first_match_finds_words_without_tokenizing(spark, capsys):
    expected = {
        "Mrs Mr": "Mr",
        "Mrs.": "Mrs",
        "Mrx 1Mr\n": "Mr",
        "😀Mr": "Mr",
        "𠮷Mr": None,
        "Mr𠮷": None,
        "": None,
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    result_df = df.select(
        "text",
        first_match(col("text"), ["", "M.", "Mrs.", "Mrs Mr", "Mr", "Mrs"]).alias(
            "word"
        ),
    )
    assert dict(result_df.collect()) == expected
    result_df.explain()
    assert "regexp_extract_all" not in capsys.readouterr().out


@pytest.mark.parametrize("size", [11, 12])
def test_cross_products_explodes_rows_only_for_wide_inputs(spark, capsys, size):
    features_pdf = pd.DataFrame(
        np.random.default_rng(0).normal(size=(60, size))
    ).add_prefix("x")
    weights = np.arange(60) % 3
    df = spark.createDataFrame(features_pdf.assign(w=weights)).withColumn(
        "x0", expr("if(x0 > 0, x0, NULL)")
    )
    result_df = cross_products(df, list(features_pdf), np.ones(size), [], "w")
    design_matrix = np.column_stack(
        [
            np.ones(60),
            (
                features_pdf.assign(x0=features_pdf.x0.where(features_pdf.x0 > 0)) - 1
            ).fillna(0),
        ]
    )
    assert_close(
        result_df.first().products,
        (design_matrix.T * weights @ design_matrix).ravel(),
        1e-10,
    )
    assert not cross_products(
        df.where("w = 0"), list(features_pdf), np.ones(size), [], "w"
    ).collect()
    result_df.explain()
    assert ("Generate" in capsys.readouterr().out) == (size == 12)
