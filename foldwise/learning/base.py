"""Base classes for learners and fitted models. Subclass both to add a custom learner."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass, fields
from functools import partial
from typing import ClassVar, NamedTuple, TypeVar

import numpy as np
from pyspark.sql import DataFrame

from foldwise.functions.sql_text import quote_identifier
from foldwise.learning.bins import Bins
from foldwise.learning.data import TrainingData
from foldwise.learning.rows import ALL_ROWS, Batch, RowSelection
from foldwise.runtime import run_concurrently

T = TypeVar("T")


class Model(ABC):
    """A fitted model that predicts the probability of class 1, or a value for a numeric label.

    ``features`` lists the columns that the model actually reads.
    """

    features: tuple[str, ...]

    @abstractmethod
    def predict(self, batch: Batch) -> np.ndarray:
        """Return one prediction per row, with NaN for rows that cannot be scored."""

    def sql(self) -> str | None:
        """Return the prediction as a SQL expression if a compact one exists, so scoring can run without Python."""
        return None

    def attach(
        self, df: DataFrame, rows: RowSelection, name: str
    ) -> tuple[DataFrame, Model]:
        """Add the scores of ``rows`` as column ``name``, and return the DataFrame with a model that reads them.

        This is a no-op by default. Models that score whole DataFrames override it.
        """
        return df, self

    def importance(self) -> dict[str, float]:
        """Return a non-negative importance per feature, in model-specific units."""
        raise NotImplementedError(
            f"{type(self).__name__} has no importance; use permutation_importance."
        )

    @property
    def constant_within(self) -> Bins | None:
        """The bins whose codes fully determine the prediction, if any."""
        return None

    @property
    def is_portable(self) -> bool:
        """Whether the model can be shipped to executors to run ``predict`` there."""
        return True

    @property
    def can_be_saved(self) -> bool:
        return self.is_portable


class SessionModel(Model):
    """A model bound to the Spark session, such as an MLlib model, which can only score through ``attach``."""

    @property
    def is_portable(self) -> bool:
        return False

    def predict(self, batch: Batch) -> np.ndarray:
        raise TypeError(
            f"{type(self).__name__} cannot run inside a task; pass it to score() or assess()."
        )

    @abstractmethod
    def attach(
        self, df: DataFrame, rows: RowSelection, name: str
    ) -> tuple[DataFrame, Model]: ...


@dataclass(frozen=True)
class PrecomputedScore(Model):
    """A model that reads its prediction from an existing column."""

    column: str

    @property
    def features(self) -> tuple[str, ...]:
        return (self.column,)

    def predict(self, batch: Batch) -> np.ndarray:
        return batch.columns[self.column]

    def sql(self) -> str:
        return quote_identifier(self.column)


@dataclass(frozen=True, kw_only=True)
class Learner(ABC):
    """A training algorithm and its hyperparameters.

    ``features`` restricts it to a subset of the data's features. ``fills`` gives an imputation value for each
    feature of the data; without it, trees learn where to route missing values and other learners skip those rows.
    """

    features: tuple[str, ...] | None = None
    fills: tuple[float, ...] | None = None

    # Whether batched fits share table scans, so that an extra fit only adds computation.
    shares_passes: ClassVar[bool] = True
    # Whether the learner trains on pre-aggregated cell counts instead of individual rows.
    reads_cells: ClassVar[bool] = False

    @staticmethod
    @abstractmethod
    def fit_many(data: TrainingData, requests: Sequence[FitRequest]) -> list[Model]:
        """Return one model per request. All learners that share this function are batched into a single call."""

    def fit(self, data: TrainingData, rows: RowSelection = ALL_ROWS) -> Model:
        return fit_all(data, [FitRequest(self, rows)])[0]

    def grid(self, size: int, n_features: int) -> list[Learner]:
        """Return up to ``size`` hyperparameter variants for grid search, simplest first."""
        return [self]

    def random_variant(self, n_features: int, rng: np.random.Generator) -> Learner:
        variants = self.grid(100, n_features)
        return variants[rng.integers(len(variants))]

    def limited_to(self, n_features: int) -> Learner:
        """Return the closest variant that is valid with only ``n_features`` features."""
        return self

    def features_in(self, data: TrainingData) -> tuple[str, ...]:
        selected = data.features if self.features is None else self.features
        if unknown := set(selected) - set(data.features):
            raise ValueError(f"The training data has no feature {sorted(unknown)}.")
        return selected

    def fills_in(self, data: TrainingData) -> tuple[float, ...] | None:
        """Return the imputation values for the features that this learner uses."""
        return self.fills and tuple(
            self.fills[data.features.index(f)] for f in self.features_in(data)
        )

    def settings(self) -> str:
        """Format the hyperparameters as semicolon-separated ``name=value`` pairs."""
        param_names = (
            f.name
            for f in fields(self)
            if f.name not in ("features", "fills") and f.repr
        )
        return ";".join(f"{name}={getattr(self, name)}" for name in param_names)


@dataclass(frozen=True, kw_only=True)
class SingleFitLearner(Learner):
    """A learner that fits one model at a time. Multiple fits run as concurrent Spark jobs."""

    shares_passes: ClassVar[bool] = False

    @abstractmethod
    def fit_one(self, data: TrainingData, rows: RowSelection) -> Model: ...

    @staticmethod
    def fit_many(data: TrainingData, requests: Sequence[FitRequest]) -> list[Model]:
        return run_concurrently(
            data.spark,
            (partial(learner.fit_one, data, rows) for learner, rows in requests),
        )


class FitRequest(NamedTuple):
    learner: Learner
    rows: RowSelection = ALL_ROWS


def group_by_key(
    items: Iterable[T], key: Callable[[T], Hashable]
) -> dict[Hashable, list[T]]:
    groups: dict[Hashable, list[T]] = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    return groups


def fit_all(data: TrainingData, requests: Sequence[FitRequest]) -> list[Model]:
    """Fit each distinct request once. Requests are grouped by ``fit_many``, and the groups run concurrently."""
    groups = group_by_key(
        dict.fromkeys(requests), lambda request: request.learner.fit_many
    )
    results = run_concurrently(
        data.spark,
        (partial(fit_many, data, group) for fit_many, group in groups.items()),
    )
    models = {
        request: model
        for group, result in zip(groups.values(), results)
        for request, model in zip(group, result)
    }
    return [models[request] for request in requests]


def evenly_spaced_ints(low: int, high: int, size: int) -> list[int]:
    """Return up to ``size`` evenly spaced integers from ``low`` to ``high``, or just ``high`` if ``size`` is 1."""
    return sorted(
        {
            round(value)
            for value in np.linspace(high, min(low, high), max(size, 1)).tolist()
        }
    )
