"""Tests for fitted transforms on degenerate columns and for the full preprocessing chain."""

import numpy as np
import pytest

from foldwise.operators.joins import fill_nulls_from
from foldwise.operators.profiling import correlation_matrix, histogram
from foldwise.operators.reshaping import (
    convert_by_type,
    drop_matching,
    columnwise_conversion,
)
from foldwise.operators.screening import (
    analysis_of_variance,
    find_linear_dependencies,
    screen_near_zero_variance,
)
from foldwise.preprocessing.chain import fit_chain
from foldwise.preprocessing.components import PrincipalComponents
from foldwise.preprocessing.imputation import fit_median_imputer, fit_knn_imputer
from foldwise.preprocessing.normal_model import NormalModel
from foldwise.preprocessing.power import fit_power_transform
from foldwise.preprocessing.scaling import fit_min_max_scaler, fit_standard_scaler
from tests.support import assert_close


@pytest.fixture(scope="module")
def frame(spark):
    return spark.range(0, 300, numPartitions=3).selectExpr(
        "id",
        "int(id % 2) AS y",
        "exp(id / 60) AS skewed",
        "double(id % 7) AS steps",
        "if(id % 10 = 0, NULL, id / 3 + id % 5) AS gappy",
        "0.1D AS same",
        "double(NULL) AS empty",
        "double(id = 1 OR id = 2) AS rare",
        "y * steps AS flat_in_one_class",
        "skewed - 2 * steps AS mixed",
    )


def test_transforms_handle_constant_and_all_null_columns(frame):
    degenerate_columns = ["same", "empty"]
    for fit_scaler in (fit_standard_scaler, fit_min_max_scaler):
        assert_close(
            fit_scaler(frame, degenerate_columns)
            .transform(frame)
            .select(degenerate_columns)
            .first(),
            [0, None],
        )
    assert fit_median_imputer(frame, degenerate_columns).values == {"same": 0.1}
    for family, power in {"yeo_johnson": 1, "box_cox": None, "exponential": 0}.items():
        assert fit_power_transform(
            frame, degenerate_columns, family
        ).powers == dict.fromkeys(degenerate_columns, power)
    assert PrincipalComponents.fit(frame, ["skewed", "same", "steps"]).columns == (
        "skewed",
        "steps",
    )


def test_invalid_strings_cast_to_null_and_only_nulls_are_filled(spark):
    input_df = spark.createDataFrame(
        [(1, "1.5"), (2, "n/a"), (3, None)], "id int, x string"
    )
    fallback_df = spark.createDataFrame(
        [(2, 7.0), (1, 8.0), (4, 9.0)], "id int, x double"
    )
    conversions = {
        "string": columnwise_conversion(lambda text: text.try_cast("double")),
        "double": columnwise_conversion(lambda x: -x),
    }
    filled_df = fill_nulls_from(
        convert_by_type(input_df, conversions), fallback_df, ["id"], ["x"]
    )
    assert dict(filled_df.collect()) == {1: 1.5, 2: 7.0, 3: None}


def test_drop_matching_matches_pattern_anywhere_in_string(spark):
    names_df = spark.createDataFrame(
        [("a\nDrake",), ("dr",), ("",), (None,)], "name string"
    )
    assert [row.name for row in drop_matching(names_df, "name", "Dr|Mr").collect()] == [
        "dr",
        "",
        None,
    ]


def test_box_cox_selects_log_transform_and_skips_columns_with_zeros(frame):
    assert fit_power_transform(frame, ["skewed", "steps"], "box_cox").powers == {
        "skewed": 0,
        "steps": None,
    }


def test_summary_statistics_handle_constant_and_all_null_columns(frame):
    correlations = {
        (row[0], row[1]): row[2:]
        for row in correlation_matrix(frame, ["same", "empty", "steps"]).collect()
    }
    assert (
        correlations["same", "steps"],
        correlations["steps", "empty"],
        len(correlations),
    ) == ((300, None), (0, None), 9)
    assert [
        row.n for row in histogram(frame, [], "same", 3).orderBy("bin_no").collect()
    ] == [300, 0, 0]
    assert histogram(frame, ["y"], "empty", 3).isEmpty()
    single_fold_df = frame.selectExpr("*", "y / 10 AS copy", "1 AS fold")
    anova_df = analysis_of_variance(
        single_fold_df, "y", ["same", "empty", "copy"], "fold", 1
    )
    assert [row[2:] for row in anova_df.collect()] == [(None, None)] * 3


def test_screening_classifies_uninformative_columns(frame):
    screening_df = screen_near_zero_variance(
        frame, ["steps", "same", "empty", "rare", "flat_in_one_class"], label="y"
    )
    assert {
        row.feature: (row.is_constant, row.near_zero, row.class_constant)
        for row in screening_df.collect()
    } == {
        "steps": (False, False, False),
        "same": (True, True, True),
        "empty": (True, True, True),
        "rare": (False, True, False),
        "flat_in_one_class": (False, False, True),
    }
    columns = ["skewed", "same", "steps", "mixed", "zero"]
    dependencies = find_linear_dependencies(frame.selectExpr("*", "0 AS zero"), columns)
    assert dependencies == {"mixed": ["skewed", "steps"], "zero": []}


def test_normal_model_handles_collinear_and_constant_columns(frame):
    input_df = frame.selectExpr("*", "if(id % 9 = 0, NULL, mixed) AS hidden")
    model = NormalModel.fit(input_df, ["skewed", "same", "steps", "mixed", "hidden"])
    imputed = model.fill_with_draws(input_df, ["id"], ["hidden"]).toPandas()
    np.testing.assert_allclose(imputed.hidden, imputed.mixed, atol=1e-3)


def test_categorical_imputation_follows_conditional_distribution(spark):
    kind_expr = "CASE WHEN id % 3 = 0 THEN NULL WHEN side = 1 THEN 'a' WHEN id % 8 = 0 THEN 'b' ELSE 'c' END AS kind"
    input_df = spark.range(6_000).selectExpr("id", "id % 2 AS side", kind_expr)
    imputed = (
        NormalModel.fit(input_df, ["side"], ["kind"])
        .fill_with_draws(input_df, ["id"], ["kind"])
        .toPandas()
    )
    proportions = (
        imputed[imputed.id % 3 == 0]
        .groupby("side")
        .kind.value_counts(normalize=True)
        .to_dict()
    )
    assert proportions == pytest.approx(
        {(1, "a"): 1, (0, "b"): 0.25, (0, "c"): 0.75}, abs=0.05
    )


def test_knn_imputer_fills_all_null_rows_and_keeps_nulls_without_donors(frame):
    input_df = frame.selectExpr("id", "gappy", "gappy * 2 AS twice", "empty")
    imputed_row = (
        fit_knn_imputer(input_df, ["gappy", "twice"])
        .with_counts(input_df)
        .where("id = 0")
        .first()
    )
    assert_close(
        [imputed_row.gappy, imputed_row.n_neighbours],
        [input_df.toPandas().gappy.mean(), 270],
    )
    unfilled_df = fit_knn_imputer(input_df, ["id", "empty"]).with_counts(input_df)
    assert unfilled_df.where("empty IS NULL AND n_neighbours = 0").count() == 300


def test_chain_applies_steps_in_fixed_order(frame):
    filters = ["drop_class_constant", "drop_near_constant"]
    steps = [
        "spatial_sign",
        "ica",
        "median_fill",
        "range",
        "box_cox",
        "rebase",
        *filters,
    ]
    chain = fit_chain(
        frame,
        "id",
        ["skewed", "steps", "gappy", "same", "rare", "flat_in_one_class"],
        steps,
        "y",
    )
    transformed = chain.transform(frame).toPandas()
    assert list(transformed.columns) == [
        "id",
        "y",
        "empty",
        "mixed",
        "ic1",
        "ic2",
        "ic3",
    ]
    assert_close((transformed[list(chain.outputs)] ** 2).sum(axis=1), 1)
    with pytest.raises(ValueError, match="polish"):
        fit_chain(frame, "id", ["steps"], ["center", "polish"])


@pytest.mark.parametrize("step", ["neighbour_fill", "bagged_fill"])
def test_chain_supports_model_based_imputation(frame, step):
    imputed = (
        fit_chain(frame, "id", ["skewed", "gappy"], [step]).transform(frame).toPandas()
    )
    assert len(imputed) == 300 and (imputed.gappy - imputed.id / 3).abs().max() < 10
