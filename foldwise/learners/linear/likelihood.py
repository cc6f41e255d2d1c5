"""Newton's method on the logistic loss, batched over many models.

One pass computes the loss, gradient and Hessian of every model, so a full grid over all folds converges
in a few passes. The aggregates grow quadratically with the feature count, so this suits up to a few hundred features.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np

from foldwise.learners.linear.model import LinearModel
from foldwise.learners.linear.quadratic import Bounds, minimise_quadratic
from foldwise.learning.base import FitRequest, group_by_key
from foldwise.learning.data import TrainingData
from foldwise.learning.rows import Batch, RowSelection
from foldwise.operators.blocks import Block, plan_passes
from foldwise.operators.moments import RELATIVE_TOLERANCE

MAX_NEWTON_STEPS = 60

_POINTS_PER_KEY = 64
# Rows are processed in tiles of about this many elements, so that each tile fits in the CPU cache.
_TILE_ELEMENTS = 2**17
_PRODUCT_BATCH_SIZE = 256
_FACTORS_PER_LOG = 16
# Log odds are clipped at this value to keep exp() from overflowing.
_MAX_LOG_ODDS = 700


@dataclass(frozen=True)
class DesignSpec:
    """Specification of a design matrix over the complete rows of a row selection.

    The terms are an intercept and the features, shifted and scaled for numerical stability.
    ``handicap`` is a margin offset subtracted from each row's log odds for its true class.
    """

    rows: RowSelection
    features: tuple[str, ...]
    shifts: tuple[float, ...]
    scales: tuple[float, ...]
    fills: tuple[float, ...] | None = None
    handicap: float = 0.0

    @classmethod
    def of(cls, data: TrainingData, fit: FitRequest) -> DesignSpec:
        features = fit.learner.features_in(data)
        stats = [data.stats_for(fit.rows)[feature] for feature in features]
        shifts = tuple(s.mean or 0.0 for s in stats)
        scales = tuple(s.scale for s in stats)
        return cls(fit.rows, features, shifts, scales, fit.learner.fills_in(data))

    def terms(self, batch: Batch) -> np.ndarray:
        """Return the design matrix with shape ``(n_terms, n_rows)``."""
        terms = np.ones((len(self.features) + 1, batch.size))
        shifts = np.reshape(self.shifts, (-1, 1))
        scales = np.reshape(self.scales, (-1, 1))
        np.subtract(batch.matrix(self.features, self.fills), shifts, out=terms[1:])
        terms[1:] /= scales
        return terms

    def take(self, batch: Batch) -> tuple[np.ndarray, np.ndarray]:
        """Return the design matrix with missing values set to 0, and the row weights (0 for incomplete rows)."""
        batch.check_two_classes()
        terms = self.terms(batch)
        is_missing = np.isnan(terms)
        terms[is_missing] = 0
        return terms, batch.weight * ~is_missing.any(axis=0)


class Derivatives(NamedTuple):
    """The mean loss with its gradient and Hessian at one point, over rows of total weight ``n``."""

    n: float
    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


@dataclass(frozen=True)
class DesignStats:
    """A design and its loss derivatives at zero, from which the moments of its terms are derived."""

    design: DesignSpec
    derivatives: Derivatives

    @property
    def gram(self) -> np.ndarray:
        """Gram matrix of the terms, normalised by the total row weight."""
        return 4 * self.derivatives.hessian

    @property
    def means(self) -> np.ndarray:
        return self.gram[0]

    @property
    def deviations(self) -> np.ndarray:
        """Population standard deviation of each term, exactly 0 for a constant term."""
        mean_squares = np.diag(self.gram)
        variances = mean_squares - np.square(self.means)
        return np.sqrt(
            np.where(variances > RELATIVE_TOLERANCE * mean_squares, variances, 0)
        )

    @property
    def varying(self) -> list[int]:
        """Indices of the intercept and all non-constant terms."""
        return [0, *np.flatnonzero(self.deviations)]

    @property
    def positive_share(self) -> float:
        return 0.5 - self.derivatives.gradient[0]

    def model(
        self, point: np.ndarray, covariance: np.ndarray | None = None
    ) -> LinearModel:
        """Build a model from the term coefficients, converted back to the original feature scale."""
        design = self.design
        shifts = np.array(design.shifts)
        scales = np.array(design.scales)
        to_original_scale = np.diag([1.0, *(1 / scales)])
        to_original_scale[0, 1:] = -shifts / scales
        coefficients = to_original_scale @ point
        std_errors = None
        if covariance is not None:
            variances = np.diag(to_original_scale @ covariance @ to_original_scale.T)
            std_errors = np.sqrt(np.where(variances > 0, variances, np.nan))
        means = shifts + scales * self.means[1:]
        deviations = scales * self.deviations[1:]
        return LinearModel(
            design.features,
            float(coefficients[0]),
            coefficients[1:],
            means,
            deviations,
            design.fills,
            std_errors,
        )


def compute_design_stats(
    data: TrainingData, designs: Sequence[DesignSpec]
) -> list[DesignStats]:
    """Compute the statistics of all designs in one pass, evaluating each distinct design once."""
    distinct_designs = list(dict.fromkeys(designs))
    results = derivatives(
        data,
        [(design, np.zeros(len(design.features) + 1)) for design in distinct_designs],
    )
    stats_by_design = {
        design: DesignStats(design, at_zero)
        for design, at_zero in zip(distinct_designs, results)
    }
    return [stats_by_design[design] for design in designs]


def derivatives(
    data: TrainingData, questions: Sequence[tuple[DesignSpec, np.ndarray]]
) -> list[Derivatives]:
    """Compute the loss derivatives for each ``(design, point)`` pair, sharing passes over the data."""
    chunks = [
        (design, indices[start : start + _POINTS_PER_KEY])
        for design, indices in group_by_key(
            range(len(questions)), lambda idx: questions[idx][0]
        ).items()
        for start in range(0, len(indices), _POINTS_PER_KEY)
    ]
    chunk_bytes = [
        8 * len(indices) * (len(design.features) + 2) ** 2 for design, indices in chunks
    ]
    source = data.rows()
    read_batch, results = source.read, {}
    for pass_keys in plan_passes(chunk_bytes):
        points = {
            key: np.array([questions[idx][1] for idx in chunks[key][1]])
            for key in pass_keys
        }
        keys_by_design = group_by_key(pass_keys, lambda key: chunks[key][0])

        def aggregate_block(
            block: Block, points=points, keys_by_design=keys_by_design
        ) -> Iterator[tuple[int, np.ndarray]]:
            for design, keys in keys_by_design.items():
                batch = read_batch(block, design.rows)
                terms, weight = design.take(batch)
                yield from (
                    (
                        key,
                        _derivative_sums(
                            terms, batch.label, weight, points[key], design.handicap
                        ),
                    )
                    for key in keys
                )

        for key, chunk_sums in source.table.add_up(
            aggregate_block, sum(chunk_bytes[key] for key in pass_keys)
        ).items():
            for idx, sums in zip(chunks[key][1], chunk_sums):
                if (n := sums[-1, 0]) > 0:
                    upper = np.triu(sums[:-1, :-1]) / n
                    results[idx] = Derivatives(
                        n,
                        sums[-1, -1] / n,
                        sums[:-1, -1] / n,
                        upper + np.triu(upper, 1).T,
                    )
    if len(results) < len(questions):
        raise ValueError("There are no complete rows to fit a linear model on.")
    return [results[idx] for idx in range(len(questions))]


def iter_tiles(rows: int, lines: int) -> Iterator[slice]:
    """Return cache-sized row slices for a computation that holds ``lines`` values per row."""
    tile_size = 512 * max(round(_TILE_ELEMENTS / lines / 512), 1)
    return (slice(start, start + tile_size) for start in range(0, rows, tile_size))


def _derivative_sums(
    terms: np.ndarray,
    label: np.ndarray,
    weight: np.ndarray,
    points: np.ndarray,
    handicap: float,
) -> np.ndarray:
    """Return one packed matrix of weighted sums per point.

    Each holds the Hessian's upper triangle, the gradient in the last column, and the total weight
    and loss in the first and last entries of the last row.
    """
    n_terms = len(terms)
    sums = np.zeros((len(points), n_terms + 1, n_terms + 1))
    hessian_upper = np.zeros((len(points), n_terms * (n_terms + 1) // 2))
    term_groups = list(batched(range(n_terms), max(_PRODUCT_BATCH_SIZE // n_terms, 1)))
    for tile in iter_tiles(
        len(label), len(points) + min(hessian_upper.shape[1], _PRODUCT_BATCH_SIZE)
    ):
        # Negating the terms of positive rows gives the log odds of the wrong class for every row.
        signed_terms = terms[:, tile] * (1 - 2 * label[tile])
        weighted_terms = signed_terms * weight[tile]
        error_log_odds = points @ signed_terms
        if handicap:
            error_log_odds += handicap
        if (max_log_odds := error_log_odds.max()) > _MAX_LOG_ODDS:
            sums[:, -1, -1] += (
                np.maximum(error_log_odds - _MAX_LOG_ODDS, 0) @ weight[tile]
            )
            error_log_odds = np.minimum(error_log_odds, _MAX_LOG_ODDS)
        odds = np.exp(error_log_odds, out=error_log_odds)
        odds_plus_one = odds + 1
        error_prob = np.divide(odds, odds_plus_one, out=odds)
        sums[:, :n_terms, -1] += error_prob @ weighted_terms.T
        variance = np.divide(error_prob, odds_plus_one, out=error_prob)
        products = (
            np.concatenate(
                [signed_terms[term:] * weighted_terms[term] for term in group]
            )
            for group in term_groups
        )
        hessian_upper += np.hstack(
            [variance @ group_products.T for group_products in products]
        )
        sums[:, -1, -1] += _weighted_log_sum(
            odds_plus_one, weight[tile], max_log_odds + 1
        )
    sums[:, *np.triu_indices(n_terms)] = hessian_upper
    sums[:, -1, 0] = weight.sum()
    return sums


def _weighted_log_sum(
    factors: np.ndarray, weight: np.ndarray, max_log: float
) -> np.ndarray:
    """Compute ``log(factors) @ weight``.

    If the weights are equal and the products cannot overflow, factors are multiplied in groups to take fewer logarithms.
    """
    if (
        len(weight) % _FACTORS_PER_LOG
        or max_log * _FACTORS_PER_LOG > _MAX_LOG_ODDS
        or np.ptp(weight)
    ):
        return np.log(factors) @ weight
    return weight[0] * np.log(
        factors.reshape(len(factors), _FACTORS_PER_LOG, -1).prod(axis=1)
    ).sum(axis=1)


@dataclass
class LogisticProblem:
    """Minimise the mean loss plus ``lasso'|b| + ridge'b^2 / 2`` over the ``free`` entries of the parameter vector b.

    The parameters are the term coefficients or, given a ``basis``, the weights of its row vectors. After
    ``solve``, ``point`` holds the solution and ``last`` the derivatives at the last accepted iterate.
    """

    origin: DesignStats
    free: Sequence[int]
    lasso: np.ndarray | float = 0.0
    ridge: np.ndarray | float = 0.0
    bounds: Bounds = "free"
    tolerance: float = 1e-8
    basis: np.ndarray | None = None

    def __post_init__(self) -> None:
        self.basis = (
            np.eye(len(self.origin.means)) if self.basis is None else self.basis
        )
        n_params = len(self.basis)
        self.free = list(self.free)
        self.lasso = np.broadcast_to(self.lasso, n_params)
        self.ridge = np.broadcast_to(self.ridge, n_params)
        self.point = self._accepted = np.zeros(n_params)
        self.last = self.origin.derivatives
        self._objective = np.inf

    @property
    def coefficients(self) -> np.ndarray:
        return self.point @ self.basis

    def start_from(self, point: np.ndarray) -> LogisticProblem:
        self.point = self._accepted = point
        return self

    def step(self, derivs: Derivatives) -> bool:
        """Take a Newton step or backtrack, given the derivatives at ``point``. Return True on convergence."""
        objective = (
            derivs.loss
            + self.lasso @ np.abs(self.point)
            + self.ridge @ np.square(self.point) / 2
        )
        if objective > self._objective + 1e-12:
            self.point = self._accepted + (self.point - self._accepted) / 3
            return False
        is_feasible = self.bounds != "simplex" or self.point.any()
        self._accepted = self.point
        self._objective = objective if is_feasible else np.inf
        self.last = derivs
        free = self.free
        directions = self.basis[self.free]
        hessian = directions @ derivs.hessian @ directions.T
        start = self.point[free]
        penalised_hessian = hessian + np.diag(self.ridge[free])
        linear_term = hessian @ start - directions @ derivs.gradient
        self.point = np.zeros_like(self.point)
        self.point[free] = minimise_quadratic(
            penalised_hessian, linear_term, self.bounds, self.lasso[free], start
        )
        # Measure the step in the Hessian norm, which also shrinks when the classes are perfectly separable.
        delta = self.point[free] - start
        return delta @ penalised_hessian @ delta < self.tolerance**2


def solve(data: TrainingData, problems: Sequence[LogisticProblem]) -> None:
    """Run Newton's method with backtracking until every problem converges, warning if the step limit is reached."""

    def try_solve_from_origin(problem: LogisticProblem) -> bool:
        starts_at_origin = (
            not problem.point.any() and not problem.origin.design.handicap
        )
        return starts_at_origin and problem.step(problem.origin.derivatives)

    problems = [problem for problem in problems if not try_solve_from_origin(problem)]
    for _ in range(MAX_NEWTON_STEPS):
        if not problems:
            return
        results = derivatives(
            data,
            [(problem.origin.design, problem.coefficients) for problem in problems],
        )
        problems = [
            problem
            for problem, derivs in zip(problems, results)
            if not problem.step(derivs)
        ]
    if problems:
        warnings.warn(
            f"{len(problems)} fits did not converge in {MAX_NEWTON_STEPS} steps.",
            stacklevel=2,
        )
