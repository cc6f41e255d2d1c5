"""SQL string builders for expressions with hundreds of terms, which Spark can then parse in a single call."""

from __future__ import annotations

import math
from collections.abc import Sequence


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Format a double as a Spark SQL literal that round-trips exactly."""
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"double('{value!r}')"


def weighted_sum_sql(
    terms: Sequence[str], weights: Sequence[float], constant: float = 0.0
) -> str:
    """Build SQL for ``constant + weight * term + ...``, summed from left to right."""
    products = (
        f"{double_literal(weight)} * {term}"
        for term, weight in zip(terms, weights, strict=True)
    )
    return "(" + " + ".join([double_literal(constant), *products]) + ")"


def bucket_index_sql(value: str, boundaries: Sequence[str], passed: int = 0) -> str:
    """Build a SQL binary search that counts the ascending ``boundaries`` strictly below ``value``."""
    if not boundaries:
        return str(passed)
    middle = len(boundaries) // 2
    left_sql = bucket_index_sql(value, boundaries[:middle], passed)
    right_sql = bucket_index_sql(value, boundaries[middle + 1 :], passed + middle + 1)
    return f"if({value} <= {boundaries[middle]}, {left_sql}, {right_sql})"
