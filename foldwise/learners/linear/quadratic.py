"""Solver for the small constrained quadratic programs in Newton steps and least-squares blending."""

from __future__ import annotations

from typing import Literal

import numpy as np

Bounds = Literal["free", "non_negative", "simplex"]


def minimise_quadratic(
    hessian: np.ndarray,
    linear_term: np.ndarray,
    bounds: Bounds = "free",
    lasso: np.ndarray | None = None,
    start: np.ndarray | None = None,
) -> np.ndarray:
    """Minimise ``x'Hx / 2 - linear_term'x + lasso'|x|`` with an active-set method, which gives exact zeros.

    ``simplex`` constrains x to be non-negative and sum to 1.
    """
    n_params = len(linear_term)
    lasso = np.zeros(n_params) if lasso is None else lasso
    x = np.zeros(n_params) if start is None else start.copy()
    if bounds == "simplex" and not np.isclose(x.sum(), 1):
        x = np.full(n_params, 1 / n_params)
    is_nonsmooth = (lasso > 0) | (bounds != "free")
    signs = np.sign(x)
    active = (x != 0) | ~is_nonsmooth
    tolerance = 1e-11 * np.abs(linear_term).max(initial=0)
    for _ in range(20 * n_params + 20):
        candidate, multiplier = _solve_active_set(
            hessian, linear_term - lasso * signs, active, bounds == "simplex"
        )
        sign_changes = np.flatnonzero(active & is_nonsmooth & (candidate * signs < 0))
        if len(sign_changes):
            step_sizes = x[sign_changes] / (x[sign_changes] - candidate[sign_changes])
            leaving = sign_changes[step_sizes.argmin()]
            x += step_sizes.min() * (candidate - x)
            x[leaving], active[leaving] = 0, False
            continue
        x = candidate
        neg_gradient = linear_term - hessian @ x - multiplier
        kkt_violation = np.where(
            active,
            0,
            (np.abs(neg_gradient) if bounds == "free" else neg_gradient) - lasso,
        )
        if kkt_violation.max(initial=0) <= tolerance:
            break
        entering = kkt_violation.argmax()
        active[entering] = True
        signs[entering] = np.sign(neg_gradient[entering])
    return x


def _solve_active_set(
    hessian: np.ndarray, linear_term: np.ndarray, active: np.ndarray, sums_to_one: bool
) -> tuple[np.ndarray, float]:
    """Return the minimiser with inactive coordinates fixed at 0, and the Lagrange multiplier of the sum constraint."""
    matrix = hessian[active][:, active]
    rhs = linear_term[active]
    if sums_to_one:
        matrix = np.pad(matrix, (0, 1), constant_values=1)
        matrix[-1, -1] = 0
        rhs = np.append(rhs, 1)
    solution = np.linalg.lstsq(matrix, rhs, rcond=1e-14)[0]
    x = np.zeros(len(linear_term))
    x[active] = solution[: active.sum()]
    return x, solution[-1] if sums_to_one else 0.0
