"""A fitted linear classifier."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Any

import numpy as np

from foldwise.functions.sql_text import (
    double_literal,
    quote_identifier,
    weighted_sum_sql,
)
from foldwise.learning.base import Model
from foldwise.learning.rows import Batch


def fill_nulls_sql(
    features: tuple[str, ...], fill_values: tuple[float, ...] | None
) -> list[str]:
    """Return a SQL expression per feature that replaces nulls with its fill value, if it has one."""
    return [
        (
            quote_identifier(feature)
            if math.isnan(fill_value)
            else f"ifnull({quote_identifier(feature)}, {double_literal(fill_value)})"
        )
        for feature, fill_value in zip(
            features, fill_values or [math.nan] * len(features)
        )
    ]


@dataclass(frozen=True, eq=False)
class LinearModel(Model):
    """A linear classifier with coefficients on the original feature scale.

    ``means`` and ``deviations`` describe the training rows. ``standard_errors``, if available, lists the intercept first.
    """

    features: tuple[str, ...]
    intercept: float
    coefficients: np.ndarray
    means: np.ndarray
    deviations: np.ndarray
    fills: tuple[float, ...] | None = None
    standard_errors: np.ndarray | None = None

    def predict(self, batch: Batch) -> np.ndarray:
        # Accumulate term by term: a matrix product may round identical rows differently and break tied scores.
        feature_values = (
            batch.matrix(self.features, self.fills)
            if self.fills
            else [batch.columns[f] for f in self.features]
        )
        log_odds = np.full(batch.size, self.intercept, float)
        for coefficient, values in zip(self.coefficients, feature_values):
            log_odds += coefficient * np.asarray(values, float)
        return 1 / (1 + np.exp(-np.maximum(log_odds, -700)))

    def sql(self) -> str:
        return f"1 / (1 + exp(-{self.log_odds_sql()}))"

    def log_odds_sql(self) -> str:
        return weighted_sum_sql(
            fill_nulls_sql(self.features, self.fills), self.coefficients, self.intercept
        )

    def standardised(self) -> dict[str, float]:
        """Return the ``intercept`` and coefficients for features scaled to mean 0 and population standard deviation 1."""
        slopes = dict(
            zip(self.features, (self.coefficients * self.deviations).tolist())
        )
        return {
            "intercept": float(self.intercept + self.coefficients @ self.means)
        } | slopes

    def importance(self) -> dict[str, float]:
        return dict(
            zip(self.features, np.abs(self.coefficients * self.deviations).tolist())
        )

    def coefficient_report(self) -> list[dict[str, Any]]:
        """Return each term's estimate and standard error. A dropped feature has estimate 0 and no standard error."""
        estimates = [self.intercept, *self.coefficients]
        std_errors = (
            [math.nan] * len(estimates)
            if self.standard_errors is None
            else self.standard_errors
        )
        return [
            {
                "term": term,
                "coefficient": float(estimate),
                "std_error": None if math.isnan(std_error) else float(std_error),
            }
            for term, estimate, std_error in zip(
                ["intercept", *self.features], estimates, std_errors
            )
        ]
