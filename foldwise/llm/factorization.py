"""A second-order factorization machine (Rendle, 2010) for binary features.

Rows are sparse, so the cost scales with the number of active features rather than the total feature count.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from foldwise.llm.texts import sizes_to_offsets, concat_ranges

_BATCH_SIZE = 256
# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
_MOMENTUM, _ENERGY = 0.9, 0.999


@dataclass(frozen=True, eq=False)
class SparseRows:
    """A binary matrix in CSR layout. Row ``i`` has the distinct features ``features[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    features: np.ndarray

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        return SparseRows(
            sizes_to_offsets(sizes),
            self.features[concat_ranges(self.offsets[rows], sizes)],
        )

    def counts(self, rows: np.ndarray, num_features: int) -> np.ndarray:
        """Count how many of the given rows contain each feature."""
        counts = np.zeros(num_features, np.int64)
        for batch in np.array_split(rows, len(rows) // _BATCH_SIZE + 1):
            np.add.at(counts, self.take(batch).features, 1)
        return counts

    def sum_by_row(self, feature_values: np.ndarray) -> np.ndarray:
        non_empty = np.diff(self.offsets) > 0
        sums = np.zeros(len(non_empty))
        sums[non_empty] = np.add.reduceat(
            feature_values.take(self.features),
            self.offsets[:-1][non_empty],
            dtype=float,
        )
        return sums

    def sum_by_feature(self, row_values: np.ndarray, num_features: int) -> np.ndarray:
        return np.bincount(
            self.features, np.repeat(row_values, np.diff(self.offsets)), num_features
        )


@dataclass(frozen=True, eq=False)
class FactorizationMachine:
    """Models log odds as the bias plus the active features' weights and the pairwise dot products of their factors."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean logistic loss with respect to the bias, weights and factors."""
        probabilities, factor_sums = self._forward(rows)
        errors = (probabilities - labels) / len(labels)
        weight_grad = rows.sum_by_feature(errors, len(self.weights))
        factor_grad = -weight_grad * self.factors.T
        for grad, sums in zip(factor_grad, factor_sums):
            grad += rows.sum_by_feature(errors * sums, len(self.weights))
        return [errors.sum(keepdims=True), weight_grad, factor_grad.T]

    @cached_property
    def _alone(self) -> np.ndarray:
        return self.weights - np.einsum("fk,fk->f", self.factors, self.factors) / 2

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return probabilities and factor sums. The pairwise term equals (squared sum - sum of squares) / 2."""
        factor_sums = [rows.sum_by_row(factor) for factor in self.factors.T]
        log_odds = (
            self.bias
            + rows.sum_by_row(self._alone)
            + sum(sums**2 for sums in factor_sums) / 2
        )
        return (1 + np.tanh(log_odds / 2)) / 2, factor_sums


def fit_factorization_machine(
    rows: SparseRows,
    labels: np.ndarray,
    weight_prior_std: np.ndarray,
    factor_prior_std: np.ndarray,
    rank: int,
    epochs: int = 10,
    min_steps: int = 500,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> FactorizationMachine:
    """Fit the maximum a posteriori (MAP) model under Gaussian priors, using mini-batch Adam.

    ``weight_prior_std`` and ``factor_prior_std`` hold the prior standard deviation of each feature's weight and
    factors. Parameters are optimised in those units. Each step updates only the features in its batch, and a
    feature's prior penalty is split across the rows that contain it. Unseen features stay at the prior mean of 0.
    """
    rng = np.random.default_rng(seed)
    num_features = len(weight_prior_std)
    counts = rows.counts(np.arange(len(labels)), num_features)
    # Smooth with five pseudo-observations, 10% positive, to keep the bias finite and low when there are no examples.
    prior_odds = (labels.sum() + 0.5) / (len(labels) - labels.sum() + 4.5)
    bias = np.array([[np.log(prior_odds)], [0.0], [0.0]])
    # Optimiser state per feature: the values, first moments and second moments of its weight and factors.
    adam_state = np.zeros((num_features, 3, 1 + rank), np.float32)
    adam_state[counts > 0, 0, 1:] = rng.normal(
        0, 0.05, (np.count_nonzero(counts), rank)
    )
    scales = np.array([weight_prior_std, *[factor_prior_std] * rank], np.float32)
    update_counts = np.zeros(num_features, np.float32)
    local_index = np.zeros(num_features, np.intp)

    steps = (
        max(min_steps, epochs * len(labels) // _BATCH_SIZE)
        if 0 < labels.sum() < len(labels)
        else 0
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        batch = rows.take(batch_indices)
        active, batch_counts = np.unique(batch.features, return_counts=True)
        active = active.astype(np.intp)
        local_index[active] = np.arange(len(active))
        update_counts[active] += 1
        state = adam_state.take(active, axis=0).transpose(1, 2, 0).copy()
        scale = scales.take(active, axis=1)
        params = state[0] * scale
        model = FactorizationMachine(bias[0], params[0], params[1:].T)
        reindexed = SparseRows(batch.offsets, local_index.take(batch.features))
        bias_grad, weight_grad, factor_grad = model.gradients(
            reindexed, labels[batch_indices]
        )
        l2_penalty = (batch_counts / counts[active] / _BATCH_SIZE).astype(np.float32)
        grad = (
            np.vstack([weight_grad, factor_grad.T], dtype=np.float32) * scale
            + state[0] * l2_penalty
        )
        decayed_rate = learning_rate * (1 - step / steps)
        _adam_step(bias, bias_grad, decayed_rate, step)
        _adam_step(state, grad, decayed_rate, update_counts[active])
        adam_state[active] = state.transpose(2, 0, 1)
    scales *= adam_state[:, 0].T
    return FactorizationMachine(bias[0], scales[0], scales[1:].T)


def _adam_step(
    state: np.ndarray, grad: np.ndarray, learning_rate: float, steps: np.ndarray | int
) -> None:
    """Update parameters and moments in place. ``steps`` is each parameter's update count, including this one."""
    params, m, v = state
    m += (1 - _MOMENTUM) * (grad - m)
    v += (1 - _ENERGY) * (grad**2 - v)
    params -= (
        learning_rate
        * (1 - _ENERGY**steps) ** 0.5
        / (1 - _MOMENTUM**steps)
        * m
        / (np.sqrt(v) + 1e-12)
    )
