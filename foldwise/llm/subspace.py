"""Compute leading eigenvectors by Chebyshev-filtered subspace iteration (Zhou, Saad, Tiago and Chelikowsky 2006).

The matrix is accessed only through products with a small block of vectors, each costing one pass over a table. The
Chebyshev filter is bounded by 1 on the unwanted part of the spectrum and grows as fast as any polynomial can above
it, so close eigenvalues separate in about the square root of the number of passes that power iteration would need.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_OVERSAMPLING_COLUMNS = 16
_FIRST_DEGREE, _HIGHEST_DEGREE = 4, 12
# Beyond this growth factor, the dominant direction would swamp the others before reorthogonalization.
_MAX_FILTER_GROWTH = 1e6


class Eigenpairs(NamedTuple):
    """Eigenpairs by descending eigenvalue. ``residual`` bounds every ``|A v - value v|``, relative to the largest value."""

    values: np.ndarray
    vectors: np.ndarray
    products: np.ndarray
    residual: float
    passes: int


def leading_eigenpairs(
    matmul: Callable[[np.ndarray], np.ndarray],
    dim: int,
    num_eigenpairs: int,
    tolerance: float,
    max_passes: int,
) -> Eigenpairs:
    """Compute the leading eigenpairs of a positive semi-definite matrix.

    Repeats filtering, QR and Rayleigh-Ritz until the residual is within ``tolerance``. If an eigenvalue cluster
    larger than the subspace stalls convergence, the subspace size is doubled.
    """
    rng = np.random.default_rng(0)
    matrix = _MatrixOperator(matmul, rng.normal(size=dim))
    block = rng.normal(size=(dim, min(dim, 2 * num_eigenpairs + _OVERSAMPLING_COLUMNS)))
    degree = 0
    prev_residual = math.inf
    while True:
        basis = np.linalg.qr(block).Q
        products = matrix.times(basis)
        ritz_values, rotation = np.linalg.eigh(basis.T @ products)
        ritz_values = ritz_values[::-1]
        basis = basis @ rotation[:, ::-1]
        products = products @ rotation[:, ::-1]
        residual = np.linalg.norm(
            (products - basis * ritz_values)[:, :num_eigenpairs], axis=0
        ).max() / (ritz_values[0] or 1)
        if residual <= tolerance:
            return Eigenpairs(
                ritz_values[:num_eigenpairs],
                basis[:, :num_eigenpairs],
                products[:, :num_eigenpairs],
                float(residual),
                matrix.passes,
            )
        if matrix.passes >= max_passes:
            raise RuntimeError(
                f"After {matrix.passes} passes the residual is {residual:.1e}, not {tolerance:.1e}."
            )

        has_stalled = degree == _HIGHEST_DEGREE and residual > prev_residual / 10
        high = max(ritz_values[-1], ritz_values[0] / _MAX_FILTER_GROWTH)
        low = min(matrix.lowest_eigenvalue(), 0.99 * high)
        # Log amplification per polynomial degree of the last requested eigenvector, relative to the damped interval.
        growth_rate = math.acosh(
            max(
                (2 * ritz_values[:num_eigenpairs][-1] - high - low) / (high - low),
                1.001,
            )
        )
        degree = min(
            math.ceil(math.log(10 * residual / tolerance) / growth_rate),
            degree + _FIRST_DEGREE,
            _HIGHEST_DEGREE,
        )
        block = _apply_chebyshev_filter(matrix, basis, products, low, high, degree)
        prev_residual = residual
        if has_stalled:
            block = np.hstack([block, rng.normal(size=block.shape)])[:, :dim]


def _apply_chebyshev_filter(
    matrix: _MatrixOperator,
    basis: np.ndarray,
    products: np.ndarray,
    low: float,
    high: float,
    degree: int,
):
    """Apply the Chebyshev polynomial for ``[low, high]`` to the basis using the three-term recurrence."""
    centre = (high + low) / 2
    radius = (high - low) / 2
    previous = basis
    current = (products - centre * basis) / radius
    for _ in range(degree - 1):
        if np.abs(current).max() > _MAX_FILTER_GROWTH:
            break
        previous, current = (
            current,
            2 * (matrix.times(current) - centre * current) / radius - previous,
        )
    return current


class _MatrixOperator:
    """Matrix operator that counts passes and adds a Lanczos vector to each one to estimate the lowest eigenvalue."""

    def __init__(self, matmul: Callable[[np.ndarray], np.ndarray], start: np.ndarray):
        self.passes = 0
        self._multiply = matmul
        self._rider = start[:, None] / np.linalg.norm(start)
        self._krylov = self._products = np.empty((len(start), 0))

    def times(self, block: np.ndarray) -> np.ndarray:
        self.passes += 1
        products, lanczos_product = np.hsplit(
            self._multiply(np.hstack([block, self._rider])), [block.shape[1]]
        )
        self._krylov, self._products = np.hstack(
            [self._krylov, self._rider]
        ), np.hstack([self._products, lanczos_product])
        self._rider = np.linalg.qr(np.hstack([self._krylov, lanczos_product])).Q[
            :, self._krylov.shape[1] :
        ]
        return products

    def lowest_eigenvalue(self) -> float:
        """Return a conservative estimate. An overestimate only slows convergence until later passes correct it."""
        ritz_values, rotation = np.linalg.eigh(self._krylov.T @ self._products)
        return max(
            ritz_values[0]
            - np.linalg.norm(
                (self._products - ritz_values[0] * self._krylov) @ rotation[:, 0]
            ),
            0.0,
        )
