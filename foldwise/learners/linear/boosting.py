"""Componentwise linear boosting (Bühlmann and Hothorn 2007).

Each step needs the gradient at the previous step's coefficients, which would naively cost one data pass per step.
Instead, a segment of the path is estimated from a quadratic approximation of the loss, a single pass evaluates the
derivatives at all of its points, and the segment is recomputed from those. At least one more step converges per pass,
and a segment usually converges in a few passes. Late steps are tiny, so many share one fourth-order Taylor expansion.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np

from foldwise.learners.linear.likelihood import (
    Derivatives,
    DesignSpec,
    DesignStats,
    derivatives,
    compute_design_stats,
    iter_tiles,
)
from foldwise.learning.base import FitRequest, Learner, Model, group_by_key
from foldwise.learning.data import TrainingData
from foldwise.learning.rows import ALL_ROWS, RowSelection
from foldwise.operators.blocks import Block, plan_passes

_MIN_SEGMENT_STEPS = 64
# The fourth-derivative tensor has n_terms^4 entries, so larger models evaluate each point separately.
_MAX_EXPANSION_TERMS = 16
# Only assign points within this fraction of an expansion's radius, since they may still shift slightly.
_TARGET_RADIUS_FRACTION = 0.75
# Beyond this distance from the expansion point, higher-order terms can make extrapolation unreliable.
_MAX_EXTRAPOLATION_DISTANCE = 0.1


class BoostingStep(NamedTuple):
    """The term updated by a boosting step, its cumulative coefficient and the mean loss after the update."""

    term: str
    coefficient: float
    loss: float


@dataclass(frozen=True, kw_only=True)
class LinearBoost(Learner):
    """Componentwise boosting: each step fits the best centred term to the residuals and adds it, scaled by ``shrinkage``.

    A path has converged when every point is within ``tolerance`` of where its derivatives were evaluated;
    the remaining error is roughly ``tolerance ** 2``. A fourth-order expansion achieves the same error up to
    a distance of ``sqrt(tolerance)``.
    """

    steps: int = 100
    shrinkage: float = 0.5
    tolerance: float = field(default=1e-6, repr=False)

    def grid(self, size: int, n_features: int) -> list[Learner]:
        return [
            replace(self, steps=math.ceil(self.steps / 5) * multiple)
            for multiple in range(1, size + 1)
        ]

    def path(
        self, data: TrainingData, rows: RowSelection = ALL_ROWS
    ) -> list[BoostingStep]:
        return _solve_paths(data, [FitRequest(self, rows)])[0].steps()

    @staticmethod
    def fit_many(data: TrainingData, fits: Sequence[FitRequest]) -> list[Model]:
        """Fit all requests, sharing one boosting path among those that differ only in their number of steps."""
        groups = list(
            group_by_key(
                fits, lambda fit: FitRequest(replace(fit.learner, steps=0), fit.rows)
            ).values()
        )
        paths = _solve_paths(
            data, [max(group, key=lambda fit: fit.learner.steps) for group in groups]
        )
        models = {
            f: path.origin.model(path.points[f.learner.steps])
            for group, path in zip(groups, paths)
            for f in group
        }
        return [models[fit] for fit in fits]


class _TaylorExpansion(NamedTuple):
    """Taylor expansion of the loss around ``anchor``, valid within a radius of ``reach``."""

    anchor: np.ndarray
    reach: float
    lower: Derivatives
    higher: tuple[np.ndarray, ...] = ()

    def covers(self, point: np.ndarray) -> bool:
        return np.abs(point - self.anchor).max() <= self.reach

    def loss_and_gradient(self, point: np.ndarray) -> tuple[float, np.ndarray]:
        delta = point - self.anchor
        grad_terms = [self.lower.gradient, self.lower.hessian @ delta]
        if self.higher and np.abs(delta).max() <= max(
            self.reach, _MAX_EXTRAPOLATION_DISTANCE
        ):
            grad_terms += [
                self.higher[0] @ delta @ delta / 2,
                self.higher[1] @ delta @ delta @ delta / 6,
            ]
        return self.lower.loss + sum(
            delta @ term / order for order, term in enumerate(grad_terms, start=1)
        ), sum(grad_terms)


class _BoostingPath:
    def __init__(self, learner: LinearBoost, origin: DesignStats):
        self.learner, self.origin = learner, origin
        n_terms = len(origin.means)
        # Row j is the update direction for centred term j; row 0 updates only the intercept.
        self.directions = np.eye(n_terms)
        self.directions[1:, 0] = -origin.means[1:]
        variances = np.square([1.0, *origin.deviations[1:]])
        self.inverse_squares = np.divide(
            1, variances, out=np.zeros(n_terms), where=variances > 0
        )
        positive_rate = min(max(origin.positive_share, 1e-12), 1 - 1e-12)
        self.points = np.zeros((learner.steps + 1, n_terms))
        self.points[0, 0] = math.log(positive_rate / (1 - positive_rate))
        self.terms = np.zeros(learner.steps, int)
        self.known: dict[int, _TaylorExpansion] = {}
        self.settled = 0
        self.reach = math.sqrt(learner.tolerance)

    def trace(self) -> list[tuple[list[int], np.ndarray]]:
        """Compute the next path segment and return the steps that need a new expansion as ``(steps, anchor)`` groups."""
        while self.settled < len(self.points):
            segment = range(self.settled, len(self.points))[
                : max(_MIN_SEGMENT_STEPS, self.settled // 3)
            ]
            self._follow(segment)
            if unconverged := [step for step in segment if not self._is_covered(step)]:
                self.settled = unconverged[0]
                return list(self._grouped(unconverged))
            self.settled = segment.stop
        return []

    def record(
        self,
        steps: list[int],
        anchor: np.ndarray,
        lower: Derivatives,
        higher: tuple[np.ndarray, ...],
    ) -> None:
        if higher and (max_fourth_derivative := np.abs(higher[-1]).max()):
            # Outliers inflate the fourth derivatives, which shrinks the radius where the expansion is valid.
            self.reach = min(
                self.reach,
                math.sqrt(self.learner.tolerance)
                * (6 / max_fourth_derivative) ** (1 / 3),
            )
        radius = self.reach if higher else self.learner.tolerance
        self.known |= dict.fromkeys(
            steps, _TaylorExpansion(anchor, radius, lower, higher)
        )

    def _is_covered(self, step: int) -> bool:
        return step in self.known and self.known[step].covers(self.points[step])

    def _grouped(self, steps: list[int]) -> Iterator[tuple[list[int], np.ndarray]]:
        n_terms = self.points.shape[1]
        # Break-even point: evaluating this many points separately costs about as much as one expansion.
        min_group_size = (
            2 + n_terms**2 // 25 if n_terms <= _MAX_EXPANSION_TERMS else math.inf
        )
        while steps:
            low, high = (
                ufunc.accumulate(self.points[steps])
                for ufunc in (np.minimum, np.maximum)
            )
            count = np.count_nonzero(
                (high - low).max(axis=1) / 2 <= _TARGET_RADIUS_FRACTION * self.reach
            )
            count = count if count >= min_group_size else 1
            yield steps[:count], (low[count - 1] + high[count - 1]) / 2
            steps = steps[count:]

    def _follow(self, segment: range) -> None:
        expansion = self.known.get(
            segment.start - 1,
            _TaylorExpansion(0 * self.points[0], 0.0, self.origin.derivatives),
        )
        for step in segment:
            if (
                expansion.higher
                and expansion.covers(self.points[step])
                and not self._is_covered(step)
            ):
                self.known[step] = expansion
            if step == self.learner.steps:
                return
            expansion = self.known.get(step, expansion)
            neg_gradient = (
                -self.directions @ expansion.loss_and_gradient(self.points[step])[1]
            )
            slopes = neg_gradient * self.inverse_squares
            gains = slopes * neg_gradient
            term = self.terms[step] = np.argmax(gains >= gains.max() * (1 - 1e-10))
            self.points[step + 1] = (
                self.points[step]
                + self.learner.shrinkage * slopes[term] * self.directions[term]
            )

    def steps(self) -> list[BoostingStep]:
        design = self.origin.design
        names = ["intercept", *design.features]
        scales = [1.0, *design.scales]
        coefficients = self.points - self.points[0]
        coefficients[:, 0] = coefficients @ self.origin.means
        steps = []
        for step, term in enumerate(self.terms, start=1):
            loss, _ = self.known[step].loss_and_gradient(self.points[step])
            steps.append(
                BoostingStep(
                    names[term],
                    float(coefficients[step, term] / scales[term]),
                    float(loss),
                )
            )
        return steps


def _solve_paths(data: TrainingData, fits: Sequence[FitRequest]) -> list[_BoostingPath]:
    design_stats = compute_design_stats(
        data, [DesignSpec.of(data, fit) for fit in fits]
    )
    paths = [
        _BoostingPath(fit.learner, stats) for fit, stats in zip(fits, design_stats)
    ]
    while pending := [
        (path, steps, anchor) for path in paths for steps, anchor in path.trace()
    ]:
        lower_derivs = derivatives(
            data, [(path.origin.design, anchor) for path, _, anchor in pending]
        )
        higher_requests = [
            (path.origin.design, anchor)
            for path, steps, anchor in pending
            if len(steps) > 1
        ]
        higher_derivs = iter(_compute_higher_derivatives(data, higher_requests))
        for (path, steps, anchor), lower in zip(pending, lower_derivs):
            path.record(
                steps,
                anchor,
                lower,
                (
                    tuple(tensor / lower.n for tensor in next(higher_derivs))
                    if len(steps) > 1
                    else ()
                ),
            )
    return paths


def _compute_higher_derivatives(
    data: TrainingData, requests: Sequence[tuple[DesignSpec, np.ndarray]]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Compute the third and fourth derivatives of the total loss for each ``(design, point)`` request."""
    source = data.rows()
    result_bytes = [8 * len(point) ** 4 for _, point in requests]
    read, results = source.read, {}
    for pass_indices in plan_passes(result_bytes):

        def aggregate_block(
            block: Block, pass_indices=pass_indices
        ) -> Iterator[tuple[int, np.ndarray]]:
            for design, indices in group_by_key(
                pass_indices, lambda i: requests[i][0]
            ).items():
                terms, weight = design.take(read(block, design.rows))
                yield from zip(
                    indices,
                    _higher_derivative_sums(
                        terms, weight, np.array([requests[i][1] for i in indices])
                    ),
                )

        for i, sums in source.table.add_up(
            aggregate_block, sum(result_bytes[i] for i in pass_indices)
        ).items():
            n_terms = len(requests[i][1])
            pair_index = np.zeros((n_terms, n_terms), int)
            pair_index[np.triu_indices(n_terms)] = pair_index.T[
                np.triu_indices(n_terms)
            ] = np.arange(len(sums))
            results[i] = (
                sums[:, :n_terms][pair_index],
                sums[:, n_terms:][pair_index][..., pair_index],
            )
    return [results[i] for i in range(len(requests))]


def _higher_derivative_sums(
    terms: np.ndarray, weight: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """For each point and term pair, return the summed third derivatives (per term), then the fourth (per term pair)."""
    row_idx, col_idx = np.triu_indices(len(terms))
    sums = np.zeros((len(points), len(row_idx), len(terms) + len(row_idx)))
    for tile in iter_tiles(len(weight), 2 * len(row_idx)):
        tile_terms = terms[:, tile]
        pairs = tile_terms[row_idx] * tile_terms[col_idx]
        tanh_half_logit = np.tanh(points @ tile_terms / 2)
        variance = (1 - tanh_half_logit**2) / 4
        third_derivs = -weight[tile] * variance * tanh_half_logit
        fourth_derivs = weight[tile] * variance * (1 - 6 * variance)
        for total, third, fourth in zip(sums, third_derivs, fourth_derivs):
            total += np.hstack(
                [pairs @ (tile_terms * third).T, pairs @ (pairs * fourth).T]
            )
    return sums
