"""Logistic regression, unpenalised or with an elastic-net penalty."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

import numpy as np

from foldwise.learners.linear.likelihood import (
    DesignSpec,
    DesignStats,
    LogisticProblem,
    compute_design_stats,
    solve,
)
from foldwise.learners.linear.model import LinearModel
from foldwise.learning.base import FitRequest, Learner, Model, group_by_key
from foldwise.learning.data import TrainingData
from foldwise.operators.moments import independent_columns

# Minimum rows times fits at which warm starts save enough computation to justify a few extra passes.
ROWS_WORTH_A_LEADER = 20_000_000

# Row selections whose mean gradients at zero differ by less than this have nearly the same solution.
_WARM_START_MAX_GRADIENT_GAP = 0.02
# Below this loss the classes are almost separable, and the coefficients are too large to use as a warm start.
_WARM_START_MIN_LOSS = 0.01


@dataclass(frozen=True, kw_only=True)
class Logistic(Learner):
    """Maximum-likelihood logistic regression with an intercept. Features collinear with earlier ones are dropped.

    Fitting stops after a step smaller than ``tolerance``; the remaining error is roughly its square.
    """

    tolerance: float = field(default=1e-7, repr=False)

    def problem(self, origin: DesignStats) -> LogisticProblem:
        return LogisticProblem(
            origin, independent_columns(origin.gram), tolerance=self.tolerance
        )

    def model(self, problem: LogisticProblem) -> LinearModel:
        free_idx = np.ix_(problem.free, problem.free)
        covariance = np.zeros_like(problem.last.hessian)
        covariance[free_idx] = np.linalg.pinv(
            problem.last.n * problem.last.hessian[free_idx], hermitian=True
        )
        return problem.origin.model(problem.point, covariance)

    @staticmethod
    def fit_many(data: TrainingData, fits: Sequence[FitRequest]) -> list[Model]:
        design_stats = compute_design_stats(
            data, [DesignSpec.of(data, fit) for fit in fits]
        )
        problems = [
            fit.learner.problem(stats) for fit, stats in zip(fits, design_stats)
        ]
        if len(problems) * data.rows().entries < ROWS_WORTH_A_LEADER:
            solve(data, problems)
        else:
            indices_by_learner = group_by_key(
                range(len(fits)), lambda idx: fits[idx].learner
            ).values()
            _solve_with_warm_starts(
                data,
                [[problems[idx] for idx in indices] for indices in indices_by_learner],
            )
        return [fit.learner.model(problem) for fit, problem in zip(fits, problems)]


def _solve_with_warm_starts(
    data: TrainingData, problem_groups: Sequence[Sequence[LogisticProblem]]
) -> None:
    """Solve each learner's first problem, then use it to warm-start that learner's other row selections.

    Only ridge-penalised problems are warm-started: their solution is unique, so the starting point
    affects only the number of steps.
    """
    ridge_groups = [group for group in problem_groups if group[0].ridge.any()]
    solve(
        data,
        [
            problem
            for group in problem_groups
            for problem in (group[:1] if group[0].ridge.any() else group)
        ],
    )
    for reference, *candidates in ridge_groups:
        for candidate in candidates:
            if _can_warm_start(reference, candidate):
                candidate.start_from(reference.point)
    solve(data, [problem for group in ridge_groups for problem in group[1:]])


def _can_warm_start(reference: LogisticProblem, candidate: LogisticProblem) -> bool:
    gradient_gap = np.abs(
        reference.origin.derivatives.gradient - candidate.origin.derivatives.gradient
    ).max()
    return (
        reference.free == candidate.free
        and gradient_gap < _WARM_START_MAX_GRADIENT_GAP
        and reference.last.loss > _WARM_START_MIN_LOSS
    )


@dataclass(frozen=True, kw_only=True)
class ElasticNet(Logistic):
    """Logistic regression that adds ``penalty * (mixing * sum|b| + (1 - mixing) * sum(b^2) / 2)`` to the mean loss.

    The coefficients b refer to features standardised on the training rows; the intercept is not penalised.
    """

    mixing: float = 0.5
    penalty: float = 0.01

    def problem(self, origin: DesignStats) -> LogisticProblem:
        deviations = origin.deviations
        lasso = self.mixing * deviations
        ridge = (1 - self.mixing) * np.square(deviations)
        return LogisticProblem(
            origin,
            origin.varying,
            self.penalty * lasso,
            self.penalty * ridge,
            tolerance=self.tolerance,
        )

    def model(self, problem: LogisticProblem) -> LinearModel:
        return problem.origin.model(problem.point)

    def grid(self, size: int, n_features: int) -> list[Learner]:
        return [
            replace(self, penalty=float(f"{penalty:.3g}"))
            for penalty in np.geomspace(0.001, 0.1, size)[::-1]
        ]
