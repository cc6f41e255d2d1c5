"""Column expressions for recoding, bucketing and probability arithmetic."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    create_map,
    exp,
    lit,
    ln,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CLASS_THRESHOLD = 0.5
PROBABILITY_EPSILON = 0.001


def recode(
    value: Column, mapping: Mapping[Any, Any], otherwise: Column | None = None
) -> Column:
    """Replace values using ``mapping``. Unmapped values fall back to ``otherwise``, or are unchanged by default."""
    lookup = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return coalesce(
        try_element_at(lookup, value), value if otherwise is None else otherwise
    )


def map_values(value: Column, func: Callable[[Any], Any], data_type: str) -> Column:
    """Apply a Python function to every non-null value, for logic that built-in functions cannot express.

    The function is called once per distinct value in each Arrow batch.
    """
    result_type = to_arrow_type(DataType.fromDDL(data_type))

    @arrow_udf(data_type)
    def apply(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        return pa.array(
            [func(item) for item in encoded.dictionary.to_pylist()], result_type
        ).take(encoded.indices)

    return apply(value)


def bucketize(
    value: Column, upper_limits: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the value's bucket label. Upper limits are inclusive, the last bucket is unbounded, and null stays null."""
    if len(labels) != len(upper_limits) + 1:
        raise ValueError("Give one label more than there are limits.")
    bucket = when(value > upper_limits[-1], labels[-1])
    for limit, label in zip(upper_limits, labels):
        bucket = bucket.when(value <= limit, label)
    return bucket


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def clip(
    value: Column, low: float | Column, high: float | Column = float("inf")
) -> Column:
    """Clip a value to the given bounds. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def truncate(value: Column) -> Column:
    """Truncate a number toward zero to a 64-bit integer, returning null on overflow."""
    return when((value >= -(2.0**63)) & (value < 2.0**63), value.try_cast("long"))


def predicted_class(probability: Column, threshold: float = CLASS_THRESHOLD) -> Column:
    """Return 1 at or above the threshold and 0 below it. Nulls are preserved."""
    return (probability >= threshold).cast("int")


def log_odds(probability: Column, eps: float = PROBABILITY_EPSILON) -> Column:
    """Return the log odds of a probability, after clipping it to ``[eps, 1 - eps]``."""
    clipped = clip(probability, eps, 1 - eps)
    return ln(clipped / (1 - clipped))


def logistic(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def squared_error(label: Column, probability: Column) -> Column:
    return (label - probability) ** 2


def log_loss(
    label: Column, probability: Column, eps: float = PROBABILITY_EPSILON
) -> Column:
    """Return the per-row log loss for a 0/1 label, with the probability clipped to ``[eps, 1 - eps]``."""
    clipped = clip(probability, eps, 1 - eps)
    return -ln(when(label == 1, clipped).otherwise(1 - clipped))
