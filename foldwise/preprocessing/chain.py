"""A configurable pipeline of preprocessing steps, fitted once and always applied in a fixed order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from foldwise.operators.moments import column_stats
from foldwise.operators.screening import screen_near_zero_variance
from foldwise.preprocessing.components import Projection, fit_ica, fit_pca
from foldwise.preprocessing.imputation import (
    KnnImputer,
    fit_bagged_imputer,
    fit_median_imputer,
    fit_knn_imputer,
)
from foldwise.preprocessing.power import fit_power_transform
from foldwise.preprocessing.scaling import (
    SpatialSign,
    fit_min_max_scaler,
    fit_rebase,
    fit_standard_scaler,
)
from foldwise.runtime import collect_bounded

# Supported steps in execution order: filters, power transforms, scaling, imputation, projections.
# ``standardise`` is equivalent to ``center`` plus ``scale``, except that its statistics include imputed values.
STEP_ORDER = (
    "drop_constant",
    "drop_near_constant",
    "drop_class_constant",
    "rebase",
    "box_cox",
    "yeo_johnson",
    "exponential",
    "center",
    "scale",
    "range",
    "neighbour_fill",
    "bagged_fill",
    "median_fill",
    "standardise",
    "pca",
    "ica",
    "spatial_sign",
)


class Transform(Protocol):
    def transform(self, df: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class DropColumns:
    columns: tuple[str, ...]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.columns)


@dataclass(frozen=True)
class PreprocessingChain:
    """A sequence of fitted steps with its input and output feature columns. Other columns pass through unchanged."""

    steps: tuple[Transform, ...]
    inputs: tuple[str, ...]
    outputs: tuple[str, ...]

    def transform(self, df: DataFrame) -> DataFrame:
        for step in self.steps:
            df = step.transform(df)
        return df

    @property
    def is_portable(self) -> bool:
        """Whether the chain can be saved. KNN imputation prevents this because it references the donor DataFrame."""
        return not any(isinstance(step, KnnImputer) for step in self.steps)

    def followed_by(self, step: Transform) -> PreprocessingChain:
        """Return a new chain with ``step`` appended. A projection's components replace its input columns."""
        if isinstance(step, Projection):
            return PreprocessingChain(
                (*self.steps, step, DropColumns(self.outputs)),
                self.inputs,
                tuple(step.outputs),
            )
        dropped = step.columns if isinstance(step, DropColumns) else ()
        return PreprocessingChain(
            (*self.steps, step),
            self.inputs,
            tuple(c for c in self.outputs if c not in dropped),
        )


def validate_steps(steps: Sequence[str]) -> None:
    if unknown := [step for step in steps if step not in STEP_ORDER]:
        raise ValueError(
            f"Unknown preprocessing steps {unknown}; choose from {', '.join(STEP_ORDER)}."
        )


def fit_chain(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    steps: Sequence[str],
    label: str | None = None,
) -> PreprocessingChain:
    """Fit each requested step on the output of the previous steps. Only ``drop_class_constant`` requires ``label``."""
    validate_steps(steps)
    if "drop_class_constant" in steps and label is None:
        raise ValueError("The step drop_class_constant needs a label.")
    chain = PreprocessingChain((), tuple(columns), tuple(columns))
    ordered_steps = [name for name in STEP_ORDER if name in steps]
    if "center" in steps and "scale" in steps:
        # Combine centring and scaling so that they need only one scan.
        ordered_steps = [
            "standardise" if name == "center" else name
            for name in ordered_steps
            if name != "scale"
        ]
    for name in ordered_steps:
        if chain.outputs:
            chain = chain.followed_by(
                _fit_step(name, chain.transform(df), key, list(chain.outputs), label)
            )
    return chain


def _fit_step(
    name: str, df: DataFrame, key: str, columns: list[str], label: str | None
) -> Transform:
    match name:
        case "drop_constant":
            return DropColumns(
                tuple(
                    c
                    for c, stats in column_stats(df, columns).items()
                    if not stats.varies
                )
            )
        case "drop_near_constant" | "drop_class_constant":
            flag_column = (
                "near_zero" if name == "drop_near_constant" else "class_constant"
            )
            flagged_df = screen_near_zero_variance(df, columns, label=label).filter(
                flag_column
            )
            return DropColumns(
                tuple(row.feature for row in collect_bounded(flagged_df, "columns"))
            )
        case "rebase":
            return fit_rebase(df, columns)
        case "center" | "scale" | "standardise":
            return fit_standard_scaler(
                df, columns, center=name != "scale", scale=name != "center"
            )
        case "range":
            return fit_min_max_scaler(df, columns)
        case "neighbour_fill":
            return fit_knn_imputer(df, columns)
        case "bagged_fill":
            return fit_bagged_imputer(df, key, columns, columns)
        case "median_fill":
            return fit_median_imputer(df, columns)
        case "pca":
            return fit_pca(df, columns)
        case "ica":
            return fit_ica(df, columns, min(3, len(columns)))
        case "spatial_sign":
            return SpatialSign(tuple(columns))
        case _:
            return fit_power_transform(df, columns, name)
