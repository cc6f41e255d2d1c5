"""Quasi-Newton optimization over Spark aggregates, for problems with too many features for a full Hessian.

Implements L-BFGS with the orthant-wise extension for L1 penalties (OWL-QN, Andrew and Gao 2007). Each problem
stores only a few vectors of its own dimension. All problems step together, so they share each pass over the table.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np

_SUFFICIENT_DECREASE = 1e-4
# Relative tolerance below which two sums over many rows differ only by floating-point error.
_ROUNDING_TOLERANCE = 1e-13


class ObjectiveEvaluation(NamedTuple):
    """The value, gradient and Hessian diagonal of the smooth part of an objective at one point.

    The diagonal is only used to scale the steps, so any positive estimate is sufficient.
    """

    value: float
    gradient: np.ndarray
    curvature: np.ndarray


def min_norm_subgradient(
    point: np.ndarray, gradient: np.ndarray, l1: np.ndarray | float
) -> np.ndarray:
    """Return the subgradient of the penalized objective closest to 0 in each coordinate. It is 0 at a minimum."""
    return np.where(
        point != 0,
        gradient + np.sign(point) * l1,
        gradient - np.clip(gradient, -l1, l1),
    )


class L1Optimizer:
    """Minimizes a smooth function plus ``l1 @ abs(point)`` until every subgradient component is within ``tolerance``.

    Evaluate the function at ``trial`` and pass the result to ``step``. ``point`` is the best point so far.
    """

    def __init__(
        self,
        start: np.ndarray,
        l1: np.ndarray | float,
        tolerance: np.ndarray | float,
        history_size: int = 16,
    ):
        self.point = self.trial = start
        self.is_done = False
        self._l1 = l1
        self._tolerance = tolerance
        self._history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=history_size)
        self._at_point: ObjectiveEvaluation | None = None

    def step(self, trial_eval: ObjectiveEvaluation) -> None:
        objective = trial_eval.value + float(np.sum(self._l1 * np.abs(self.trial)))
        if self._at_point is not None:
            displacement = self.trial - self.point
            expected_decrease = -float(self._steepest @ displacement)
            actual_decrease = self._objective - objective
            if not actual_decrease >= _SUFFICIENT_DECREASE * max(
                expected_decrease, 0
            ) - _ROUNDING_TOLERANCE * abs(self._objective):
                backtrack_factor = (
                    expected_decrease / (expected_decrease - actual_decrease) / 2
                    if expected_decrease > max(actual_decrease, 0)
                    else 0
                )
                self._try(self._direction * min(max(backtrack_factor, 0.1), 0.5))
                return
            self._history.append(
                (displacement, trial_eval.gradient - self._at_point.gradient)
            )
        self.point, self._at_point, self._objective = self.trial, trial_eval, objective
        self._steepest = min_norm_subgradient(self.point, trial_eval.gradient, self._l1)
        self.is_done = bool((np.abs(self._steepest) <= self._tolerance).all())
        if not self.is_done:
            self._try(self._newton_direction())

    def _try(self, direction: np.ndarray) -> None:
        """Set the next trial point. Penalized coordinates are clipped at 0 and leave it only in a descent direction."""
        orthant = np.where(self.point != 0, self.point, -self._steepest)
        trial = self.point + direction
        self._direction, self.trial = direction, np.where(
            (trial * orthant > 0) | (self._l1 == 0), trial, 0
        )

    def _newton_direction(self) -> np.ndarray:
        """Compute the search direction by two-loop recursion (Nocedal 1980) over the coordinates not fixed at 0."""
        is_free = (self.point != 0) | (self._steepest != 0) | (self._l1 == 0)
        free = slice(None) if is_free.all() else np.flatnonzero(is_free)
        pairs = [(s[free], y[free]) for s, y in self._history]
        pairs = [(s, y, sy) for s, y in pairs if (sy := s @ y) > 0]
        step = -self._steepest[free]
        inv_hessian_diag = 1 / self._at_point.curvature[free]
        alphas = []
        for s, y, sy in reversed(pairs):
            alphas.append(s @ step / sy)
            step -= alphas[-1] * y
        step *= inv_hessian_diag * (
            pairs[-1][2] / (inv_hessian_diag @ np.square(pairs[-1][1]))
            if pairs
            else 0.5
        )
        for (s, y, sy), alpha in zip(pairs, reversed(alphas)):
            step += (alpha - y @ step / sy) * s
        direction = np.zeros_like(self.point)
        direction[free] = step
        return direction


def run_optimizers(
    optimizers: Sequence[L1Optimizer],
    evaluate: Callable[[Mapping[int, np.ndarray]], Mapping[int, ObjectiveEvaluation]],
    max_passes: int,
) -> bool:
    """Step the optimizers for up to ``max_passes`` passes and return whether all of them converged.

    ``evaluate`` receives the trial points of the unconverged optimizers, keyed by index.
    """
    for _ in range(max_passes):
        if trials := {
            idx: optimizer.trial
            for idx, optimizer in enumerate(optimizers)
            if not optimizer.is_done
        }:
            for idx, evaluation in evaluate(trials).items():
                optimizers[idx].step(evaluation)
    return all(optimizer.is_done for optimizer in optimizers)
