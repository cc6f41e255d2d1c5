"""A neural network with one hidden layer, fitted by damped Gauss-Newton steps (Levenberg-Marquardt).

A small network converges in about a dozen passes, shared across all folds and network sizes. MLlib's multilayer
perceptron needs many more passes per fit, and supports neither row weights nor weight decay.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

from foldwise.learners.linear.likelihood import DesignSpec, iter_tiles
from foldwise.learning.base import FitRequest, Learner, Model, group_by_key
from foldwise.learning.data import TrainingData
from foldwise.learning.rows import Batch
from foldwise.operators.blocks import Block, plan_passes


@dataclass(frozen=True, eq=False)
class NeuralNetModel(Model):
    """A fitted network. ``weights`` holds the output layer's bias and weights, followed by those of each hidden unit."""

    design: DesignSpec
    hidden_units: int
    weights: np.ndarray

    @property
    def features(self) -> tuple[str, ...]:
        return self.design.features

    def predict(self, batch: Batch) -> np.ndarray:
        return 0.5 + np.tanh(self._forward(self.design.terms(batch))[1] / 2) / 2

    def sums(
        self, terms: np.ndarray, weight: np.ndarray, label: np.ndarray
    ) -> np.ndarray:
        """Return a packed matrix of weighted sums.

        It holds the Gauss-Newton matrix, the gradient in the last column, and the total weight
        and loss in the first and last entries of the last row.
        """
        n_units = self.hidden_units
        n_params = len(self.weights)
        output_weights, hidden_weights = np.split(self.weights, [n_units + 1])
        activations = np.tanh(hidden_weights.reshape(n_units, -1) @ terms)
        output_grads = np.vstack([terms[0], activations])
        hidden_grads = output_weights[1:, None] * (1 - activations**2)
        log_odds = output_weights @ output_grads
        prob = 0.5 + np.tanh(log_odds / 2) / 2
        residuals = weight * (prob - label)
        sqrt_weight = np.sqrt(weight * prob * (1 - prob))
        sums = np.zeros((n_params + 1, n_params + 1))
        sums[:-1, -1] = np.append(
            output_grads @ residuals, (hidden_grads * residuals) @ terms.T
        )
        sums[-1, 0] = weight.sum()
        sums[-1, -1] = weight @ (np.logaddexp(0, log_odds) - label * log_odds)
        # Scaling each row by the square root of its weight gives a symmetric product J @ J.T, which halves the work.
        output_grads *= sqrt_weight
        hidden_grads *= sqrt_weight
        for tile in iter_tiles(len(label), n_params):
            jacobian = np.empty((n_params, len(sqrt_weight[tile])))
            jacobian[: n_units + 1] = output_grads[:, tile]
            hidden_jacobian = jacobian[n_units + 1 :].reshape(n_units, len(terms), -1)
            np.multiply(
                hidden_grads[:, None, tile], terms[:, tile], out=hidden_jacobian
            )
            sums[:-1, :-1] += jacobian @ jacobian.T
        return sums

    def _forward(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        output_weights, hidden_weights = np.split(self.weights, [self.hidden_units + 1])
        activations = np.tanh(
            np.einsum("ut,tr->ur", hidden_weights.reshape(self.hidden_units, -1), terms)
        )
        return activations, output_weights[0] + np.einsum(
            "u,ur->r", output_weights[1:], activations
        )


@dataclass(frozen=True, kw_only=True)
class NeuralNet(Learner):
    """Minimises the mean logistic loss plus ``decay`` times half the sum of squared weights.

    Training stops once a step changes the objective by less than ``tolerance``, or with a warning after ``max_passes``.
    """

    hidden_units: int = 3
    decay: float = 1e-4
    tolerance: float = 1e-4
    max_passes: int = 200

    def grid(self, size: int, n_features: int) -> list[Learner]:
        return [replace(self, hidden_units=3 + 2 * step) for step in range(size)]

    @staticmethod
    def fit_many(data: TrainingData, fits: Sequence[FitRequest]) -> list[Model]:
        source = data.rows()
        optimisers = [_NetworkOptimizer(data, fit) for fit in fits]
        read_batch = source.read
        while active := [
            optimiser for optimiser in optimisers if optimiser.passes_left
        ]:
            result_bytes = [
                8 * (len(optimiser.trial.weights) + 1) ** 2 for optimiser in active
            ]
            for pass_keys in plan_passes(result_bytes):
                trials = {key: active[key].trial for key in pass_keys}

                def aggregate_block(
                    block: Block, trials=trials
                ) -> Iterator[tuple[int, np.ndarray]]:
                    for design, keys in group_by_key(
                        trials, lambda key: trials[key].design
                    ).items():
                        batch = read_batch(block, design.rows)
                        terms, weight = design.take(batch)
                        yield from (
                            (key, trials[key].sums(terms, weight, batch.label))
                            for key in keys
                        )

                sums_by_key = source.table.add_up(
                    aggregate_block, sum(result_bytes[key] for key in pass_keys)
                )
                for key in pass_keys:
                    active[key].step(sums_by_key.get(key))
        if n_unconverged := sum(not optimiser.has_settled for optimiser in optimisers):
            warnings.warn(
                f"{n_unconverged} networks did not converge within their passes.",
                stacklevel=2,
            )
        return [optimiser.best for optimiser in optimisers]


class _NetworkOptimizer:
    def __init__(self, data: TrainingData, fit: FitRequest):
        design = DesignSpec.of(data, fit)
        n_units = fit.learner.hidden_units
        weights = np.random.default_rng(data.seed).uniform(
            -0.3, 0.3, 1 + n_units * (len(design.features) + 2)
        )
        self.best = self.trial = NeuralNetModel(design, n_units, weights)
        self.decay = fit.learner.decay
        self.tolerance = fit.learner.tolerance
        self.passes_left = fit.learner.max_passes
        self.objective = np.inf
        self.damping = 0.1
        self.at_best = None
        self.has_settled = False

    def step(self, sums: np.ndarray | None) -> None:
        """Accept the trial and reduce damping if the objective improved; otherwise retry from the best model with more damping."""
        if sums is None or sums[-1, 0] == 0:
            raise ValueError("There are no complete rows to fit a network on.")
        means = sums / sums[-1, 0]
        objective = (
            means[-1, -1] + self.decay * self.trial.weights @ self.trial.weights / 2
        )
        self.has_settled = abs(self.objective - objective) < self.tolerance
        self.passes_left = 0 if self.has_settled else self.passes_left - 1
        if objective < self.objective:
            self.best = self.trial
            self.at_best = means
            self.objective = objective
            self.damping = self.damping / 3
        else:
            self.damping *= 6
        damped_hessian = self.at_best[:-1, :-1] + (self.decay + self.damping) * np.eye(
            len(self.best.weights)
        )
        gradient = self.at_best[:-1, -1] + self.decay * self.best.weights
        self.trial = replace(
            self.best,
            weights=self.best.weights - np.linalg.solve(damped_hessian, gradient),
        )
