"""Row selections defined by fold columns, and the in-memory batches that tasks read them into."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

import numpy as np

from foldwise.functions.keyed_draws import KeyedRandom
from foldwise.functions.sql_text import quote_identifier

# When each resample has its own preprocessing, this tag identifies which preprocessed view of the rows to use.
VIEW_COLUMN = "_view"


@dataclass(frozen=True)
class RowSelection:
    """A row filter made of conditions on integer tag columns, such as "not in fold 3".

    If ``times`` is set, it names the tag column that holds the number of times each row counts in a fit.
    """

    conditions: tuple[tuple[str, int, bool], ...] = ()
    times: str | None = None

    def only(self, tag: str, value: int) -> RowSelection:
        return replace(
            self, conditions=tuple(sorted({*self.conditions, (tag, int(value), True)}))
        )

    def without(self, tag: str, value: int) -> RowSelection:
        return replace(
            self, conditions=tuple(sorted({*self.conditions, (tag, int(value), False)}))
        )

    def drawn(self, tag: str) -> RowSelection:
        return replace(self.without(tag, 0), times=tag)

    @property
    def tags(self) -> list[str]:
        return [tag for tag, _, _ in self.conditions]

    @property
    def view_no(self) -> int:
        return next(value for tag, value, _ in self.conditions if tag == VIEW_COLUMN)

    @property
    def unviewed(self) -> RowSelection:
        return replace(
            self,
            conditions=tuple(
                condition
                for condition in self.conditions
                if condition[0] != VIEW_COLUMN
            ),
        )

    def sql(self) -> str:
        predicates = [
            f"int({quote_identifier(tag)}) {'=' if is_equal else '!='} {value}"
            for tag, value, is_equal in self.conditions
        ]
        return " AND ".join(predicates) or "true"

    def count_sql(self) -> str:
        """Return a SQL expression for the number of times a row counts, which is 0 outside the selection."""
        return (
            f"if({self.sql()}, {quote_identifier(self.times) if self.times else 1}, 0)"
        )

    def positions(self, tags: Mapping[str, np.ndarray], size: int) -> np.ndarray:
        mask = np.ones(size, bool)
        for tag, value, is_equal in self.conditions:
            mask &= (tags[tag] == value) == is_equal
        return np.repeat(
            np.flatnonzero(mask),
            tags[self.times][mask].astype(int) if self.times else 1,
        )


ALL_ROWS = RowSelection()


@dataclass(frozen=True)
class Resample:
    repeat_no: int
    fold_no: int
    training: RowSelection
    held_out: RowSelection


@dataclass(frozen=True)
class Folds:
    """Cross-validation folds, with one column per repeat holding fold numbers from 1 to ``count``."""

    columns: tuple[str, ...]
    count: int

    @property
    def sizes(self) -> dict[str, int]:
        """The number of folds per column, in the format that the fold assignment functions expect."""
        return dict.fromkeys(self.columns, self.count)

    def resamples(self, within: RowSelection = ALL_ROWS) -> list[Resample]:
        return [
            Resample(
                repeat_no,
                fold_no,
                within.without(column, fold_no),
                within.only(column, fold_no),
            )
            for repeat_no, column in enumerate(self.columns, start=1)
            for fold_no in range(1, self.count + 1)
        ]


def out_of_bag_resamples(
    columns: Sequence[str], within: RowSelection = ALL_ROWS
) -> list[Resample]:
    """Return one resample per bootstrap count column, training on the sample and holding out the out-of-bag rows."""
    return [
        Resample(repeat_no, 1, within.drawn(column), within.only(column, 0))
        for repeat_no, column in enumerate(columns, start=1)
    ]


@dataclass
class Batch:
    """A columnar batch of rows within a task. Missing values are NaN; a row may represent ``count`` identical rows.

    ``key`` is a hash that identifies each row regardless of partitioning and determines its random draws.
    """

    size: int
    columns: Mapping[str, np.ndarray]
    label: np.ndarray | None = None
    weight: np.ndarray | None = None
    count: np.ndarray | None = None
    key: np.ndarray | None = None
    _remembered: dict[int, tuple[Any, Any]] = field(default_factory=dict)

    def matrix(
        self, features: Sequence[str], fill_values: Sequence[float] | None = None
    ) -> np.ndarray:
        """Return a matrix of shape (features, rows), imputing missing values with ``fill_values`` if given."""
        values = np.array(
            [self.columns[feature] for feature in features], float
        ).reshape(len(features), self.size)
        if fill_values is not None:
            for feature_values, fill_value in zip(values, fill_values):
                feature_values[np.flatnonzero(np.isnan(feature_values))] = fill_value
        return values

    def draws(self, *seeds: int | str) -> KeyedRandom:
        return KeyedRandom.of(self.key, *seeds)

    def check_two_classes(self) -> None:
        if not ((self.label == 0) | (self.label == 1)).all():
            raise ValueError("This learner needs a label of 0 or 1.")

    def remember(self, owner: Any, compute: Callable[[], Any]) -> Any:
        """Memoize ``compute`` by the identity of ``owner``, so all models that share it reuse the result."""
        if id(owner) not in self._remembered:
            self._remembered[id(owner)] = (owner, compute())
        return self._remembered[id(owner)][1]
