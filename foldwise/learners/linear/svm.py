"""A linear support vector classifier, fitted by Newton's method on a smoothed hinge loss of increasing sharpness.

With sharpness s, ln(1 + exp(s (1 - margin))) / s exceeds the hinge loss by at most ln(2) / s. This is a logistic
loss with a margin offset, so the logistic solver applies and needs far fewer passes than a subgradient method.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from foldwise.learners.linear.likelihood import (
    DesignSpec,
    LogisticProblem,
    compute_design_stats,
    solve,
)
from foldwise.learners.linear.model import LinearModel
from foldwise.learning.base import FitRequest, Learner, Model
from foldwise.learning.data import TrainingData

SHARPNESS_SCHEDULE = (2, 8, 32, 128, 512)


@dataclass(frozen=True, eq=False)
class CalibratedSvmModel(LinearModel):
    """An SVM calibrated by logistic regression on the margin (Platt 1999).

    ``plane`` is the separating hyperplane; its log odds are the uncalibrated margin.
    """

    plane: LinearModel | None = None


@dataclass(frozen=True, kw_only=True)
class LinearSvm(Learner):
    """Minimises ``|w|^2 / 2 + cost * sum(hinge loss)`` on features standardised over the training rows."""

    cost: float = 1.0

    def grid(self, size: int, n_features: int) -> list[Learner]:
        return [
            replace(self, cost=self.cost * 2.0 ** (step - size // 2))
            for step in range(size)
        ]

    @staticmethod
    def fit_many(data: TrainingData, fits: Sequence[FitRequest]) -> list[Model]:
        design_stats = compute_design_stats(
            data, [DesignSpec.of(data, fit) for fit in fits]
        )
        ridge_penalties = [
            np.square(stats.deviations)
            / (fit.learner.cost * max(stats.derivatives.n - 1, 1))
            for fit, stats in zip(fits, design_stats)
        ]
        solution_paths: list[list[np.ndarray]] = [[] for _ in fits]
        for sharpness in SHARPNESS_SCHEDULE:
            problems = []
            for stats, ridge, path in zip(
                design_stats, ridge_penalties, solution_paths
            ):
                offset_stats = replace(
                    stats, design=replace(stats.design, handicap=sharpness)
                )
                # The parameters are the hyperplane coefficients multiplied by the sharpness.
                problem = LogisticProblem(
                    offset_stats, stats.varying, ridge=ridge / sharpness, tolerance=0.02
                )
                problems.append(
                    problem.start_from(
                        sharpness * _extrapolate_solution(path, len(ridge))
                    )
                )
            solve(data, problems)
            for path, problem in zip(solution_paths, problems):
                path.append(problem.point / sharpness)

        calibration_bases = (
            np.array([np.eye(len(path[-1]))[0], path[-1]]) for path in solution_paths
        )
        calibrations = [
            LogisticProblem(stats, [0, 1], basis=basis)
            for stats, basis in zip(design_stats, calibration_bases)
        ]
        solve(data, calibrations)
        return [
            CalibratedSvmModel(
                **vars(calibration.origin.model(calibration.coefficients)),
                plane=calibration.origin.model(path[-1]),
            )
            for calibration, path in zip(calibrations, solution_paths)
        ]


def _extrapolate_solution(path: Sequence[np.ndarray], n_params: int) -> np.ndarray:
    """Extrapolate the next solution from the previous ones, for use as a warm start.

    The distance to the limit is proportional to the smoothing, which shrinks by a factor of four per stage.
    """
    if len(path) < 2:
        return path[-1] if path else np.zeros(n_params)
    return path[-1] + (path[-1] - path[-2]) / 4
