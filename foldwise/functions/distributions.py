"""Tail probabilities and quantiles for hypothesis tests and confidence intervals, which Spark SQL lacks.

The functions operate on NumPy arrays; use ``apply_as_udf`` to apply one to columns of an aggregated DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, expr, get, lit, when

from foldwise.functions.sql_text import double_literal
from foldwise.runtime import ship_package

MIN_P_VALUE = 1e-12

_MAX_TABULATED_DF = 200
_log_gamma = np.vectorize(math.lgamma, otypes=[float])
_erfc = np.vectorize(math.erfc, otypes=[float])


def beta_cdf(x: ArrayLike, a: ArrayLike, b: ArrayLike) -> np.ndarray:
    """Compute the regularised incomplete beta function. Return NaN unless both shape parameters are positive."""
    x, a, b = np.broadcast_arrays(*(np.asarray(value, float) for value in (x, a, b)))
    is_valid = (a > 0) & (b > 0) & ~np.isnan(x)
    result = np.where(is_valid, x >= 1, np.nan)
    is_interior = is_valid & (x > 0) & (x < 1)
    x, a, b = x[is_interior], a[is_interior], b[is_interior]
    # Compute x^a (1 - x)^b / B(a, b) around the mean to avoid catastrophic cancellation for large shape parameters.
    delta = x * (a + b) - a
    log_powers = a * _log_ratio(x * (a + b), a, delta) + b * _log_ratio(
        (1 - x) * (a + b), b, -delta
    )
    remainders = (
        _stirling_remainder(a + b) - _stirling_remainder(a) - _stirling_remainder(b)
    )
    prefactor = np.exp(log_powers + remainders) * np.sqrt(
        a * b / (a + b) / (2 * math.pi)
    )
    is_reflected = x > (a + 1) / (a + b + 2)
    x, a, b = (
        np.where(is_reflected, 1 - x, x),
        np.where(is_reflected, b, a),
        np.where(is_reflected, a, b),
    )
    tail = prefactor / (a * _beta_continued_fraction(x, a, b))
    result[is_interior] = np.where(is_reflected, 1 - tail, tail)
    return result


def _log_ratio(
    numerator: np.ndarray, denominator: np.ndarray, difference: np.ndarray
) -> np.ndarray:
    is_close = np.abs(difference) < denominator / 2
    return np.where(
        is_close,
        np.log1p(is_close * difference / denominator),
        np.log(numerator / denominator),
    )


def _stirling_remainder(z: np.ndarray) -> np.ndarray:
    """Return ln(Gamma(z)) minus its Stirling approximation."""
    direct = _log_gamma(z) - (z - 0.5) * np.log(z) + z - math.log(2 * math.pi) / 2
    return np.where(z < 100, direct, (1 / 12 - (1 / 360 - 1 / 1260 / z**2) / z**2) / z)


def _beta_continued_fraction(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Evaluate the continued fraction of the incomplete beta function (DLMF 8.17.22) using Lentz's method."""
    value = np.ones_like(x)
    numerator_ratio = np.ones_like(x)
    denominator_ratio = np.zeros_like(x)
    converged = np.zeros(x.shape, bool)
    m = 0
    while not converged.all():
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        m += 1
        even_term = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        factor = np.ones_like(x)
        for term in (odd_term, even_term):
            denominator_ratio = 1 / (1 + term * denominator_ratio)
            numerator_ratio = 1 + term / numerator_ratio
            factor *= numerator_ratio * denominator_ratio
        value = np.where(converged, value, value * factor)
        converged |= ~(np.abs(factor - 1) > 1e-14)
    return value


def beta_quantile(chance: ArrayLike, a: ArrayLike, b: ArrayLike) -> np.ndarray:
    """Invert ``beta_cdf`` with respect to its first argument using bisection."""
    chance, a, b = np.broadcast_arrays(chance, a, b)
    x = np.where((a > 0) & (b > 0), 0.5, np.nan)
    for exponent in range(2, 54):
        x = x + np.where(beta_cdf(x, a, b) < chance, 1, -1) * 0.5**exponent
    return x


def binomial_upper_tail(
    successes: ArrayLike, trials: ArrayLike, chance: ArrayLike
) -> np.ndarray:
    successes = np.asarray(successes, float)
    return np.where(
        successes <= 0, 1.0, beta_cdf(chance, successes, trials - successes + 1)
    )


def f_upper_tail(
    statistic: ArrayLike, degrees_above: ArrayLike, degrees_below: ArrayLike
) -> np.ndarray:
    numerator_dof = np.asarray(degrees_above, float)
    denominator_dof = np.asarray(degrees_below, float)
    return beta_cdf(
        denominator_dof / (denominator_dof + numerator_dof * statistic),
        denominator_dof / 2,
        numerator_dof / 2,
    )


def t_two_sided_p_value(statistic: ArrayLike, degrees: ArrayLike) -> np.ndarray:
    return f_upper_tail(np.square(statistic), 1, degrees)


def chi_square_upper_tail(statistic: ArrayLike) -> np.ndarray:
    """Return the chi-square upper tail probability for one degree of freedom."""
    return _erfc(np.sqrt(np.asarray(statistic, float) / 2))


def apply_as_udf(func: Callable[..., np.ndarray], *cols: Column) -> Column:
    """Apply a function from this module to columns as an Arrow UDF. NaN results become null."""
    ship_package(SparkSession.active())

    @arrow_udf("double")
    def apply(*arrays: pa.Array) -> pa.Array:
        with np.errstate(all="ignore"):
            result = func(*(array.to_numpy(zero_copy_only=False) for array in arrays))
        return pa.array(result, mask=np.isnan(result))

    return apply(*(col.cast("double") for col in cols))


@cache
def _t_critical_values(confidence: float) -> np.ndarray:
    degrees = np.arange(1, _MAX_TABULATED_DF + 1)
    x = beta_quantile(1 - confidence, degrees / 2, 0.5)
    return np.sqrt(degrees * (1 - x) / x)


def t_critical(degrees: Column, confidence: float = 0.95) -> Column:
    """Return the two-sided critical value of the t distribution, or null below one degree of freedom.

    Needs no Python worker, so it scales to very many groups. Small degrees of freedom use a lookup table;
    large ones use a series expansion around the normal quantile (Abramowitz and Stegun 26.7.5).
    """
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    series = lit(0.0)
    for coefficient in (
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (z**3 + z) / 4,
    ):
        series = (series + coefficient) / degrees
    lookup = expr(
        f"array({', '.join(map(double_literal, _t_critical_values(confidence)))})"
    )
    return when(degrees > _MAX_TABULATED_DF, z + series).otherwise(
        get(lookup, (degrees - 1).cast("int"))
    )
