"""Bootstrap and subsample counts for cells (groups of identical rows).

Each count is drawn by inverse transform sampling, keyed by seed, tree and cell, so it does not depend on which task
or block holds the cell. Tasks redraw the counts on every pass, so small cells use a precomputed quantile table and
large cells use a skewness-corrected normal approximation (Cornish and Fisher 1938).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from statistics import NormalDist

import numpy as np

from foldwise.functions.keyed_draws import KeyedRandom

_N_QUANTILES = 2_048
# At or above this variance, the corrected normal approximation is accurate to the quantile table's resolution.
_NORMAL_APPROX_MIN_VARIANCE = 16
_MOST_TABULATED_ROWS = 4_096
_LARGEST_TABULATED_DRAW = 80


@dataclass(frozen=True, eq=False)
class _CountDistribution:
    """Distribution of a cell's sample count: per-row mean, variance and skew, and a quantile table for small cells."""

    mean: float
    variance: float
    skew: float
    table: np.ndarray

    @classmethod
    def of(
        cls, mean: float, variance: float, skew: float, pmf: Callable[[int, int], float]
    ) -> _CountDistribution:
        cell_sizes = range(
            min(math.ceil(_NORMAL_APPROX_MIN_VARIANCE / variance), _MOST_TABULATED_ROWS)
        )
        cdfs = (
            np.cumsum([pmf(size, k) for k in range(_LARGEST_TABULATED_DRAW)])
            for size in cell_sizes
        )
        return cls(
            mean,
            variance,
            skew,
            np.array([np.searchsorted(cdf, _levels()) for cdf in cdfs], np.uint8),
        )

    def quantiles(self, random_bits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return one row of sampled counts for each column of 16-bit random integers."""
        quantile_idx = np.ascontiguousarray(random_bits.T) & (_N_QUANTILES - 1)
        samples = self.table.take(
            counts * _N_QUANTILES + quantile_idx, mode="clip"
        ).astype(np.int64)
        if len(large_cells := np.flatnonzero(counts >= len(self.table))):
            n = counts[large_cells]
            z = _normal_quantiles().take(quantile_idx[:, large_cells])
            # Subtract the extra variance introduced by rounding and the skew term.
            stddev = np.sqrt(
                np.maximum(n * self.variance - 1 / 12 - self.skew**2 / 18, 0)
            )
            samples[:, large_cells] = np.rint(
                np.maximum(n * self.mean + stddev * z + self.skew / 6 * (z * z - 1), 0)
            )
        return samples


def _levels() -> np.ndarray:
    return (np.arange(_N_QUANTILES) + 0.5) / _N_QUANTILES


@cache
def _normal_quantiles() -> np.ndarray:
    quantiles = np.array(list(map(NormalDist().inv_cdf, _levels())))
    return quantiles / quantiles.std()


@cache
def _poisson_distribution() -> _CountDistribution:
    return _CountDistribution.of(
        1, 1, 1, lambda mean, k: math.exp(-mean) * (mean**k / math.factorial(k))
    )


@cache
def _binomial_distribution(share: float) -> _CountDistribution:
    def pmf(n: int, k: int) -> float:
        return math.comb(n, k) * share**k * (1 - share) ** max(n - k, 0)

    return _CountDistribution.of(share, share * (1 - share), 1 - 2 * share, pmf)


def bootstrap_counts(
    draws: KeyedRandom, counts: np.ndarray, n_trees: int, first_tree: int = 0
) -> np.ndarray:
    """Return Poisson bootstrap counts of shape (trees, cells). A sum of per-row Poisson counts is also Poisson."""
    return _poisson_distribution().quantiles(draws.shorts(n_trees, first_tree), counts)


def subsample_counts(
    draws: KeyedRandom, counts: np.ndarray, share: float
) -> np.ndarray:
    """Return per-cell counts when each row is sampled with probability ``share``, where 0 < share < 1."""
    minority_counts = _binomial_distribution(min(share, 1 - share)).quantiles(
        draws.shorts(1), counts
    )[0]
    return minority_counts if share <= 0.5 else counts - minority_counts
