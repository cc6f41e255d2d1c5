"""Per-block contribution to the penalised logistic loss, given the shared coefficients.

With the shared coefficients fixed, each level owned by the block is a one-dimensional problem that is solved
locally. The remaining objective is a smooth convex function of the shared coefficients alone. Passes are stateless,
so a lost block can simply be recomputed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from foldwise.learners.sparse.design import Standardizer
from foldwise.learning.descent import min_norm_subgradient
from foldwise.learning.rows import ALL_ROWS, RowSelection
from foldwise.operators.blocks import Block

# Without a penalty, the coefficient of a single-class level diverges; at this cap its loss is negligible.
_MAX_COEFFICIENT = 30.0
_MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class SparseProblem:
    """The summed loss over ``rows`` plus ``penalty * (mixing * |b| + (1 - mixing) * b^2 / 2)`` for each term.

    The intercept is not penalised. The loss is also evaluated on the ``held_out`` rows.
    """

    penalty: float
    mixing: float = 0.5
    rows: RowSelection = ALL_ROWS
    held_out: RowSelection | None = None

    def __post_init__(self) -> None:
        if self.penalty < 0 or not 0 <= self.mixing <= 1:
            raise ValueError(
                "The penalty cannot be negative, and the mixing has to be between 0 and 1."
            )

    @property
    def l1(self) -> float:
        return self.penalty * self.mixing

    @property
    def l2(self) -> float:
        return self.penalty * (1 - self.mixing)


class BlockRows:
    """A view of a block shared by all problems with the same row selection. Unselected rows get weight 0."""

    def __init__(
        self,
        block: Block,
        tags: tuple[str, ...],
        rows: RowSelection,
        scaler: Standardizer,
    ):
        self._block = block
        self._tags = dict(zip(tags, block["tags"]))
        self.label = block["label"]
        self.level = block["level"]
        self.codes = block["codes"].astype(np.intp)
        if not ((self.label == 0) | (self.label == 1)).all():
            raise ValueError("This learner needs a label of 0 or 1.")
        self.combination = block["combination"].astype(np.intp)
        self.owned = slice(len(self.level))
        self.weight = self._weight_of(rows)
        self.terms = scaler.terms(block["numbers"])

    def solve(
        self, problem_idx: int, problem: SparseProblem, shared_coefs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal coefficient of each owned level and the resulting log odds of each row."""
        return self._solved(problem_idx, problem, shared_coefs)[:2]

    def slopes(
        self, problem_idx: int, problem: SparseProblem, shared_coefs: np.ndarray
    ) -> np.ndarray:
        """Return a two-row array: the gradient followed by the objective, and the Hessian diagonal followed by 0."""
        local_coefs, margin, prob = self._solved(problem_idx, problem, shared_coefs)
        neg_prob = 1 - prob
        gradients = self.weight * (prob - self.label)
        hessians = self.weight * prob * neg_prob
        combination_sums = (
            np.bincount(self.combination, values) for values in (gradients, hessians)
        )
        sums = np.array(
            [
                sum(np.bincount(c, values, len(shared_coefs) + 1) for c in self.codes)
                for values in combination_sums
            ]
        )
        sums[:, : len(self.terms)] = self.terms @ gradients, self._squares @ hessians
        losses = (
            np.maximum(margin, 0)
            - self.label * margin
            - np.log(np.maximum(prob, neg_prob))
        )
        sums[0, -1] = (
            self.weight @ losses
            + problem.l1 * np.abs(local_coefs).sum()
            + problem.l2 * local_coefs @ local_coefs / 2
        )
        return sums

    def held_out_loss(
        self, problem_idx: int, problem: SparseProblem, shared_coefs: np.ndarray
    ) -> np.ndarray:
        """Return the summed loss and total weight of the held-out rows."""
        weight = self._weight_of(problem.held_out)
        return np.array(
            [
                weight
                @ self._losses(self.solve(problem_idx, problem, shared_coefs)[1]),
                weight.sum(),
            ]
        )

    def outdated_levels(
        self,
        problem_idx: int,
        problem: SparseProblem,
        shared_coefs: np.ndarray,
        tolerance: float,
    ) -> int:
        """Count the owned levels whose stored coefficients no longer meet the convergence tolerance."""
        stored_coefs = np.zeros(len(self._block["names"]))
        if "stored" in self._block:
            stored_coefs[self.level] = self._block["stored"][problem_idx, self.owned]
        prob = _sigmoid(
            self._margin(problem_idx, shared_coefs)[self.owned]
            + stored_coefs.take(self.level)
        )
        gradient = np.bincount(
            self.level, self.weight[self.owned] * (prob - self.label[self.owned])
        )
        subgradient = min_norm_subgradient(
            stored_coefs, gradient + problem.l2 * stored_coefs, problem.l1
        )
        return np.count_nonzero(
            np.abs(subgradient) > tolerance * np.sqrt(np.bincount(self.level))
        )

    @cached_property
    def _squares(self) -> np.ndarray:
        return np.square(self.terms)

    def _solved(
        self, problem_idx: int, problem: SparseProblem, shared_coefs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like ``solve``, but also return each row's probability. Only rows of active (nonzero) levels are updated."""
        margin = self._margin(problem_idx, shared_coefs)
        prob = _sigmoid(margin)
        grad_at_zero = np.bincount(
            self.level, (self.weight * (prob - self.label))[self.owned]
        )
        local_coefs = np.zeros(len(grad_at_zero))
        is_active = np.abs(grad_at_zero) > problem.l1
        active_levels = np.flatnonzero(is_active)
        active_rows = np.flatnonzero(is_active.take(self.level))
        level = (is_active.cumsum() - 1).take(self.level.take(active_rows))
        active_margin = margin.take(active_rows)
        row_values = (
            values.take(active_rows) for values in (prob, self.label, self.weight)
        )
        local_coefs[active_levels] = active_coefs = _solve_level_coefficients(
            level,
            -np.sign(grad_at_zero.take(active_levels)),
            active_margin,
            *row_values,
            problem,
        )
        active_margin += active_coefs.take(level)
        margin[active_rows], prob[active_rows] = active_margin, _sigmoid(active_margin)
        return local_coefs, margin, prob

    def _weight_of(self, rows: RowSelection) -> np.ndarray:
        n_rows = len(self.label)
        return self._block["weight"] * np.bincount(
            rows.positions(self._tags, n_rows), minlength=n_rows
        )

    def _margin(self, problem_idx: int, shared_coefs: np.ndarray) -> np.ndarray:
        level_effects = np.append(0, shared_coefs[1:]).take(self.codes).sum(axis=0)
        margin = shared_coefs[: len(self.terms)] @ self.terms + level_effects.take(
            self.combination
        )
        return (
            margin + self._block["offsets"][problem_idx]
            if "offsets" in self._block
            else margin
        )

    def _losses(self, margin: np.ndarray) -> np.ndarray:
        return (
            np.log1p(np.exp(-np.abs(margin)))
            + np.maximum(margin, 0)
            - self.label * margin
        )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margin))


def _solve_level_coefficients(
    level: np.ndarray,
    sign: np.ndarray,
    margin: np.ndarray,
    prob: np.ndarray,
    label: np.ndarray,
    weight: np.ndarray,
    problem: SparseProblem,
) -> np.ndarray:
    """Solve for the active levels' coefficients, given their ``sign``, by Newton's method with a bisection fallback."""
    magnitude = np.zeros(len(sign))
    low = np.zeros(len(sign))
    high = np.full(len(sign), _MAX_COEFFICIENT)
    for _ in range(_MAX_NEWTON_STEPS):
        gradient = (
            sign * np.bincount(level, weight * (prob - label))
            + problem.l1
            + problem.l2 * magnitude
        )
        hessian = np.bincount(level, weight * prob * (1 - prob)) + max(
            problem.l2, 1e-300
        )
        # The magnitude is inside its bracket, so min/max can narrow it; selecting on the gradient's sign is far slower.
        low = np.maximum(low, magnitude * (gradient < 0))
        high = np.minimum(high, magnitude + _MAX_COEFFICIENT * (gradient <= 0))
        candidate = magnitude - gradient / hessian
        previous = magnitude
        magnitude = np.where(
            (low <= candidate) & (candidate <= high), candidate, (low + high) / 2
        )
        if np.abs(magnitude - previous).max(initial=0) < 1e-7:
            break
        prob = _sigmoid(margin + (sign * magnitude).take(level))
    return sign * magnitude
