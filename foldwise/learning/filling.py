"""Missing value imputation, fitted within each fold to avoid leakage from held-out rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from foldwise.learning.base import FitRequest, Learner, Model, fit_all
from foldwise.learning.data import TrainingData
from foldwise.learning.rows import RowSelection
from foldwise.operators.quantiles import medians


@dataclass(frozen=True, kw_only=True)
class MedianImputedLearner(Learner):
    """Fits ``learner`` with missing values in ``columns`` imputed by their medians over the training rows."""

    learner: Learner
    columns: tuple[str, ...]

    @property
    def reads_cells(self) -> bool:
        return self.learner.reads_cells

    def grid(self, size: int, n_features: int) -> list[Learner]:
        return [
            replace(self, learner=variant)
            for variant in self.learner.grid(size, n_features)
        ]

    def settings(self) -> str:
        return self.learner.settings()

    @staticmethod
    def fit_many(data: TrainingData, requests: Sequence[FitRequest]) -> list[Model]:
        selections = list(dict.fromkeys(rows for _, rows in requests))
        columns = sorted(
            {column for wrapper, _ in requests for column in wrapper.columns}
        )
        medians_by_selection = dict(
            zip(
                selections,
                medians(data.frame, columns, [rows.sql() for rows in selections]),
            )
        )

        def build_imputed_request(
            wrapper: MedianImputedLearner, rows: RowSelection
        ) -> FitRequest:
            fill_values = (
                (
                    medians_by_selection[rows].get(f, 0.0)
                    if f in wrapper.columns
                    else math.nan
                )
                for f in data.features
            )
            features = wrapper.features or wrapper.learner.features
            return FitRequest(
                replace(wrapper.learner, features=features, fills=tuple(fill_values)),
                rows,
            )

        return fit_all(data, [build_imputed_request(*request) for request in requests])
