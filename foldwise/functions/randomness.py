"""Deterministic random numbers derived from a seed and a row key.

Unlike ``rand()``, the values are stable across row ordering, partitioning and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import cos, expr, lit, ln, shiftrightunsigned, sqrt, xxhash64

DEFAULT_SEED = 11111

# P(X <= k) for X ~ Poisson(1); the probability of a larger count is below 1e-14.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(17)))

Keys = Sequence[Column | str]


def row_hash(keys: Keys, seed: int, salt: str) -> Column:
    """Return a seeded 64-bit hash of the key columns. Different salts produce independent hashes."""
    return xxhash64(lit(f"{seed}:{salt}"), *keys)


def uniform(keys: Keys, seed: int, salt: str) -> Column:
    """Return a uniform sample in the open interval (0, 1)."""
    return (shiftrightunsigned(row_hash(keys, seed, salt), 12) + 0.5) / float(2**52)


def standard_normal(keys: Keys, seed: int, salt: str) -> Column:
    """Return a standard normal sample using the Box-Muller transform."""
    radius = sqrt(-2.0 * ln(uniform(keys, seed, f"{salt}:radius")))
    return radius * cos(2.0 * math.pi * uniform(keys, seed, f"{salt}:angle"))


def bootstrap_count(uniform_col: str) -> Column:
    """Return how many times a row appears in a bootstrap sample, given the name of a uniform random column.

    Uses the Poisson bootstrap (mean 1), so the total row count is not needed.
    """
    cases = " ".join(
        f"WHEN {uniform_col} < {cdf!r}D THEN {k}" for k, cdf in enumerate(_POISSON_CDF)
    )
    return expr(f"CASE {cases} ELSE {len(_POISSON_CDF)} END")
