"""Deterministic per-key sampling from a box-truncated multivariate normal distribution.

Clipping unconstrained samples would concentrate mass on the bounds, so the truncated distribution is sampled directly.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

from foldwise.functions.keyed_draws import KeyedRandom

MAX_PROPOSALS = 40
GIBBS_SWEEPS = 60

# Beyond this many standard deviations the tail probability underflows, so a Rayleigh approximation is used.
_TAIL_THRESHOLD = 30.0
_erfc = np.vectorize(math.erfc, otypes=[float])
_normal_quantile = np.vectorize(NormalDist().inv_cdf, otypes=[float])


def truncated_quantile(
    prob: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return quantiles of a standard normal truncated to [``low``, ``high``]. Stable even in the extreme tails."""
    # Reflect upper-tail intervals into the lower tail, where small probabilities retain their precision.
    is_upper = low > -high
    prob, low, high = np.where(is_upper, [1 - prob, -high, -low], [prob, low, high])
    cdf_low, cdf_high = _erfc(-np.array([low, high]) / math.sqrt(2)) / 2
    quantiles = _normal_quantile(
        np.clip(cdf_low + prob * (cdf_high - cdf_low), 1e-300, 1 - 1e-16)
    )
    in_tail = high < -_TAIL_THRESHOLD
    cdf_ratio = prob[in_tail] + (1 - prob[in_tail]) * np.exp(
        (high[in_tail] - low[in_tail]) * (high[in_tail] + low[in_tail]) / 2
    )
    quantiles[in_tail] = -np.sqrt(np.square(high[in_tail]) - 2 * np.log(cdf_ratio))
    return np.where(is_upper, -1, 1) * np.clip(quantiles, low, high)


def sample_truncated_normal(
    means: np.ndarray,
    cholesky: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    rng: KeyedRandom,
) -> np.ndarray:
    """Draw one sample per row of ``means`` with covariance ``cholesky @ cholesky.T``, truncated to [``low``, ``high``].

    ``cholesky`` is lower triangular. Uses exact rejection sampling: each proposal truncates the first variable and
    is accepted if the others are within bounds. Rows for which every proposal is rejected fall back to Gibbs sampling.
    A zero-variance variable takes its mean, clipped to its bounds.
    """
    n_dims = len(cholesky)
    is_fixed = ~cholesky.any(axis=1)
    samples = np.where(is_fixed, np.clip(means, low, high), means)
    means, pending = samples.copy(), np.arange(len(means))
    for attempt in range(MAX_PROPOSALS):
        limits = np.full(
            (2, len(pending), n_dims), np.reshape([-np.inf, np.inf], (2, 1, 1))
        )
        if not is_fixed[0]:
            limits[..., 0] = (
                np.array([[low[0]], [high[0]]]) - means[pending, 0]
            ) / cholesky[0, 0]
        noise = truncated_quantile(
            rng[pending].random((len(pending), n_dims), attempt * n_dims), *limits
        )
        samples[pending] = means[pending] + np.einsum("rj,ij->ri", noise, cholesky)
        pending = pending[
            ((samples[pending] < low) | (samples[pending] > high))[:, 1:].any(axis=1)
        ]
        if not len(pending):
            return np.clip(samples, low, high)
    samples[pending] = _gibbs_sample(
        np.clip(samples[pending], low, high),
        means[pending],
        cholesky,
        low,
        high,
        rng[pending],
    )
    return np.clip(samples, low, high)


def _gibbs_sample(
    samples: np.ndarray,
    means: np.ndarray,
    cholesky: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    rng: KeyedRandom,
) -> np.ndarray:
    """Run Gibbs sweeps over the axes (to move along bounds) and the Cholesky columns (to follow correlations)."""
    covariance = cholesky @ cholesky.T
    scales = np.sqrt(np.where(np.diag(covariance) > 0, np.diag(covariance), 1))
    precision = np.linalg.inv(
        covariance / np.outer(scales, scales) + 1e-12 * np.eye(len(cholesky))
    ) / np.outer(scales, scales)
    directions = [
        vector
        for vector in (*np.diag(np.sqrt(np.diag(covariance))), *cholesky.T)
        if vector.any()
    ]
    uniforms = rng.random(
        (len(samples), GIBBS_SWEEPS * len(directions)), MAX_PROPOSALS * len(cholesky)
    )
    for prob, direction in zip(uniforms.T, directions * GIBBS_SWEEPS):
        precision_direction, is_nonzero = precision @ direction, direction != 0
        step_std = (direction @ precision_direction) ** -0.5
        step_mean = (
            np.einsum("rj,j->r", means - samples, precision_direction) * step_std**2
        )
        step_bounds = np.sort(
            [
                (bound - samples)[:, is_nonzero] / direction[is_nonzero]
                for bound in (low, high)
            ],
            axis=0,
        )
        limits = (step_bounds[0].max(axis=1) - step_mean) / step_std, (
            step_bounds[1].min(axis=1) - step_mean
        ) / step_std
        step = step_mean + step_std * truncated_quantile(prob, *limits)
        samples = np.clip(samples + np.outer(step, direction), low, high)
    return samples
