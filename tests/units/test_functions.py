"""Tests for column functions and distributions. All names and CSV lines are synthetic."""

import csv
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from foldwise.functions import distributions, randomness, text, values
from foldwise.functions.sql_text import (
    bucket_index_sql,
    double_literal,
    quote_identifier,
)
from tests.support import assert_close, compute_two_sided_t_p_value


def apply(spark, column_fn, inputs, data_type="string"):
    df = spark.createDataFrame(
        [(value,) for value in inputs], f"x {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(column_fn(col("x"))).collect()]


def test_first_matching_rule_applies_regardless_of_match_position(spark):
    rules = {"Mr": "man", "Mrs": "woman", "Don": "man"}
    names = ["A, Mrs. B", "Mrs (Mr)", "Dona", "𠮷Mr", "mr", "", None]
    assert apply(spark, lambda x: text.apply_rules(x, rules), names) == [
        "woman",
        "man",
        "Dona",
        "𠮷Mr",
        "mr",
        "",
        None,
    ]
    assert apply(spark, lambda x: text.apply_rules(x, rules, "substring"), names) == [
        "man"
    ] * 4 + ["mr", "", None]
    with pytest.raises(ValueError, match="mode"):
        text.first_match(col("x"), ["Mr"], "fuzzy")


def test_csv_parsing_matches_standard_library(spark):
    lines = ['a,"b,c","d""e",', '"",""""', ",,", '"𠮷",x y']
    actual = apply(
        spark, lambda x: transform(text.split_csv_fields(x), text.unquote), lines
    )
    assert actual == list(csv.reader(lines))


def test_parses_only_plain_numbers_within_type_range(spark):
    inputs = ["-007", "2147483648", "1.5", "1.", "+1", "1 ", "1\n", "NaN", "1d", None]
    assert (
        apply(spark, lambda x: text.parse_plain_number(x, "int"), inputs)
        == [-7] + [None] * 9
    )
    assert (
        apply(spark, lambda x: text.parse_plain_number(x, "double"), inputs)
        == [-7, 2147483648, 1.5] + [None] * 7
    )


def test_value_functions_preserve_nulls(spark):
    numbers = [0.0, 0.5, 4.0, 4.5, None]
    assert apply(spark, values.predicted_class, numbers, "double") == [0, 1, 1, 1, None]
    assert apply(spark, lambda x: values.clip(x, 0.25, 4.0), numbers, "double") == [
        0.25,
        0.5,
        4,
        4,
        None,
    ]
    assert apply(
        spark, lambda x: values.bucketize(x, [0, 4], "abc"), numbers, "double"
    ) == ["a", "b", "b", "c", None]
    assert apply(spark, lambda x: values.recode(x, {4.5: 4.0}), numbers, "double") == [
        0,
        0.5,
        4,
        4,
        None,
    ]
    assert apply(
        spark, lambda x: values.map_values(x, math.ceil, "int"), numbers, "double"
    ) == [0, 1, 4, 5, None]
    assert apply(
        spark, values.truncate, [0.9, -4.25, 2.0**63, -(2.0**63)], "double"
    ) == [0, -4, None, -(2**63)]


def test_generated_sql_evaluates_to_exact_values(spark):
    numbers = [0.1 + 0.2, -5e-324, 1e300, math.inf]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(double_literal, numbers))}").first())
        == numbers
    )
    quoted_name = quote_identifier("a`b.c")
    df = (
        spark.range(6)
        .selectExpr(f"id AS {quoted_name}")
        .selectExpr(bucket_index_sql(quoted_name, ["1", "3", "3"]))
    )
    assert [row[0] for row in df.collect()] == [0, 0, 1, 1, 3, 3]


def test_keyed_samples_have_expected_moments_and_are_uncorrelated(spark):
    samples_df = spark.range(100_000).select(
        randomness.uniform(["id"], 1, "a").alias("u"),
        randomness.standard_normal(["id"], 1, "a").alias("z"),
        randomness.standard_normal(["id"], 2, "a").alias("other_seed"),
    )
    actual = samples_df.withColumn("times", randomness.bootstrap_count("u")).toPandas()
    np.testing.assert_allclose(
        [actual.mean(), actual.var()], [[0.5, 0, 0, 1], [1 / 12, 1, 1, 1]], atol=0.02
    )
    np.testing.assert_allclose(
        actual[["u", "z", "other_seed"]].corr(), np.eye(3), atol=0.02
    )


@settings(deadline=None, database=None)
@given(st.integers(1, 300), st.floats(0, 1), st.floats(0.001, 0.999))
def test_binomial_upper_tail_matches_pmf_sum(trials, success_fraction, prob):
    successes = round(success_fraction * trials)
    terms = (
        math.comb(trials, k) * prob**k * (1 - prob) ** (trials - k)
        for k in range(successes, trials + 1)
    )
    assert_close(distributions.binomial_upper_tail(successes, trials, prob), sum(terms))


def test_tails_stay_accurate_for_a_trillion_rows():
    n = 10**12
    assert_close(
        distributions.binomial_upper_tail(n / 2 + 10**6, n, 0.5),
        math.erfc((2 - 1e-6) / math.sqrt(2)) / 2,
        1e-6,
    )
    assert_close(
        distributions.beta_quantile(0.025, 0.8 * n, 0.2 * n + 1),
        0.8 - 1.959964 * 0.4e-6,
        1e-10,
    )
    assert_close(distributions.f_upper_tail(4.0, 1, n), math.erfc(math.sqrt(2)), 1e-3)


def test_t_critical_is_accurate_within_and_beyond_lookup_table(spark):
    dofs = [1, 2, 30, 200, 201, 5_000]
    actual = apply(spark, distributions.t_critical, [-1, 0, *dofs], "bigint")
    assert actual[:2] == [None, None]
    assert_close(
        [
            compute_two_sided_t_p_value(value, dof)
            for value, dof in zip(actual[2:], dofs)
        ],
        0.05,
        1e-9,
    )
