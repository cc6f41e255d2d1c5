"""Elastic-net logistic regression on a sparse design, fitting many penalties and folds in shared passes.

The shared coefficients are fitted with a quasi-Newton method, one pass per step, without building a term-by-term
matrix. The coefficients of a wide (high-cardinality) category stay local to its blocks and are output as a table.
Multiple wide categories are fitted by block coordinate descent, each with the others fixed, until all converge.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import cycle, islice
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from foldwise.functions.sql_text import (
    double_literal,
    quote_identifier,
    weighted_sum_sql,
)
from foldwise.functions.values import logistic
from foldwise.learners.sparse.design import Standardizer, SparseDesign
from foldwise.learners.sparse.objective import BlockRows, SparseProblem
from foldwise.learning.base import (
    FitRequest,
    Learner,
    Model,
    SessionModel,
    PrecomputedScore,
    group_by_key,
)
from foldwise.learning.data import WEIGHT_COLUMN, TrainingData
from foldwise.learning.descent import L1Optimizer, ObjectiveEvaluation, run_optimizers
from foldwise.learning.rows import RowSelection
from foldwise.operators.blocks import Block, BlockTable, plan_passes
from foldwise.operators.encoding import LevelTable
from foldwise.operators.reshaping import stack
from foldwise.runtime import materialize
from foldwise.sources.outputs import OutputFolder, create_summary_df

# A fit has converged when no term's subgradient exceeds this value times the square root of the term's row count.
TOLERANCE = 0.004
MAX_PASSES = 500
MAX_INNER_ITERATIONS = 60


@dataclass(frozen=True, eq=False)
class SparseModel(SessionModel):
    """A fitted sparse logistic regression model.

    ``levels`` holds each level's nonzero ``coefficient``. Scoring looks them up, so it scales to any cardinality.
    ``categories`` maps each categorical column to its data type. Rows to score must include the ``key`` column,
    which is used to salt skewed levels.
    """

    key: str
    numbers: tuple[str, ...]
    categories: Mapping[str, str]
    scaling: Standardizer
    number_coefficients: np.ndarray
    intercept: float
    levels: DataFrame | None

    @property
    def features(self) -> tuple[str, ...]:
        return *self.numbers, *self.categories

    def attach(
        self, df: DataFrame, rows: RowSelection, name: str
    ) -> tuple[DataFrame, Model]:
        level_table = LevelTable.of(self.levels)
        input_columns = df.columns
        centred = [
            f"ifnull({quote_identifier(n)} - {double_literal(mean)}, 0)"
            for n, mean in zip(self.numbers, self.scaling.means)
        ]
        log_odds = expr(
            weighted_sum_sql(
                centred, self.number_coefficients * self.scaling.factors, self.intercept
            )
        )
        for idx, (category, data_type) in enumerate(self.categories.items()):
            # Cast to the training-time type first, so that the value's string form matches the fitted level.
            df = df.withColumn(
                "_value", col(quote_identifier(category)).cast(data_type)
            )
            df = level_table.translate(
                df,
                [self.key],
                category,
                "_value",
                "value",
                "coefficient",
                f"_term_{idx}",
            )
            log_odds += expr(f"ifnull(_term_{idx}, 0)")
        return df.select(
            *input_columns, logistic(log_odds).alias(name)
        ), PrecomputedScore(name)

    def save(self, output: OutputFolder, name: str) -> SparseModel:
        """Save the model as ``<name>.model`` and the table ``<name>_levels``, and return the reloaded copy."""
        output.write_table(f"{name}_levels", self.levels)
        output.save(name, replace(self, levels=None))
        return self.load(output, name)

    @staticmethod
    def load(output: OutputFolder, name: str) -> SparseModel:
        return replace(output.load(name), levels=output.read_table(f"{name}_levels"))


@dataclass(frozen=True, eq=False)
class SparseFits:
    """Solutions to a set of problems. ``levels`` holds each level's ``n_rows`` and per-problem ``coefficients``."""

    design: SparseDesign
    problems: Sequence[SparseProblem]
    scalings: Mapping[RowSelection, Standardizer]
    shared: np.ndarray
    levels: DataFrame
    held_out: Mapping[int, np.ndarray]

    def mean_held_out_loss(self, problem_indices: Sequence[int]) -> float | None:
        """Return the weighted mean loss over the pooled held-out rows of the given problems."""
        loss, weight = sum((self.held_out[idx] for idx in problem_indices), np.zeros(2))
        return float(loss / weight) if weight else None

    def model(self, problem_idx: int) -> SparseModel:
        design = self.design
        scaler = self.scalings[self.problems[problem_idx].rows]
        intercept, *coefs = self.shared[problem_idx, : 1 + len(design.numbers)].tolist()
        levels_df = self.levels.selectExpr(
            "column_name", "value", f"coefficients[{problem_idx}] AS coefficient"
        )
        levels_df = levels_df.filter("coefficient != 0")
        return SparseModel(
            design.key,
            design.numbers,
            design.categories,
            scaler,
            np.array(coefs),
            intercept,
            levels_df,
        )


@dataclass(frozen=True)
class _TaskSpec:
    """The problem definitions shipped to executor tasks."""

    problems: Sequence[SparseProblem]
    scalings: Mapping[RowSelection, Standardizer]
    tags: tuple[str, ...]

    def each(
        self, method: Callable, coefs: Mapping[int, np.ndarray], block: Block
    ) -> Iterator[tuple[int, Any]]:
        """Apply a ``BlockRows`` method to each problem in ``coefs``, yielding the problem index and the result."""
        for rows, indices in group_by_key(
            coefs, lambda idx: self.problems[idx].rows
        ).items():
            block_rows = BlockRows(block, self.tags, rows, self.scalings[rows])
            yield from (
                (idx, method(block_rows, idx, self.problems[idx], coefs[idx]))
                for idx in indices
            )


def fit_sparse(
    design: SparseDesign,
    problems: Sequence[SparseProblem],
    tolerance: float = TOLERANCE,
) -> SparseFits:
    """Solve all problems. A level absent from a problem's rows gets a coefficient of 0 in that problem."""
    spec = _TaskSpec(
        problems,
        design.scalings(list(dict.fromkeys(problem.rows for problem in problems))),
        design.tags,
    )
    coefs = {idx: np.zeros(len(design.shared_rows)) for idx in range(len(problems))}
    fitted_dfs: dict[str, DataFrame] = {}
    n_converged = 0
    for category in islice(cycle(design.wide), MAX_INNER_ITERATIONS):
        with design.blocks(category, fitted_dfs, len(problems)) as blocks:
            count_stale = partial(
                spec.each,
                partial(BlockRows.outdated_levels, tolerance=tolerance),
                coefs,
            )
            if category in fitted_dfs and not any(
                blocks.add_up(count_stale, 8 * len(problems)).values()
            ):
                n_converged += 1
            else:
                coefs, n_converged = (
                    _fit_shared_coefficients(
                        blocks, spec, coefs, tolerance * design.shared_rows**0.5
                    ),
                    1,
                )
                fitted_dfs[category] = materialize(
                    _fit_local_coefficients(blocks, spec, coefs)
                )
                eval_coefs = {
                    idx: coef for idx, coef in coefs.items() if problems[idx].held_out
                }
                held_out = blocks.add_up(
                    partial(spec.each, BlockRows.held_out_loss, eval_coefs),
                    16 * len(problems),
                )
        if n_converged == len(design.wide):
            break
    else:
        warnings.warn(
            f"The wide categories did not settle in {MAX_INNER_ITERATIONS} turns.",
            stacklevel=2,
        )

    shared_coefs = np.array(list(coefs.values()))
    shared_df = create_summary_df(
        design.spark,
        enumerate(shared_coefs.T.tolist()),
        "code int, coefficients array<double>",
    )
    local_dfs = (
        df.withColumn("column_name", lit(category))
        for category, df in fitted_dfs.items()
    )
    levels_df = stack([design.shared.join(shared_df, "code").drop("code"), *local_dfs])
    return SparseFits(
        design, problems, spec.scalings, shared_coefs, levels_df, held_out
    )


def _fit_shared_coefficients(
    blocks: BlockTable,
    spec: _TaskSpec,
    initial_coefs: Mapping[int, np.ndarray],
    tolerance: np.ndarray,
) -> dict[int, np.ndarray]:
    is_penalised = np.arange(len(tolerance)) > 0
    optimizers = [
        L1Optimizer(initial_coefs[idx], problem.l1 * is_penalised, tolerance)
        for idx, problem in enumerate(spec.problems)
    ]

    def evaluate(coefs: Mapping[int, np.ndarray]) -> dict[int, ObjectiveEvaluation]:
        indices = list(coefs)
        result_bytes = 16 * (len(tolerance) + 1)
        evaluations = {}
        for batch in plan_passes([result_bytes] * len(indices)):
            compute_derivatives = partial(
                spec.each,
                BlockRows.slopes,
                {indices[i]: coefs[indices[i]] for i in batch},
            )
            for idx, (gradient, hessian_diag) in blocks.add_up(
                compute_derivatives, result_bytes * len(batch)
            ).items():
                l2 = spec.problems[idx].l2 * is_penalised
                objective = gradient[-1] + l2 @ np.square(coefs[idx]) / 2
                evaluations[idx] = ObjectiveEvaluation(
                    objective,
                    gradient[:-1] + l2 * coefs[idx],
                    np.maximum(hessian_diag[:-1] + l2, 1e-6),
                )
        return evaluations

    if not run_optimizers(optimizers, evaluate, MAX_PASSES):
        warnings.warn(
            f"A sparse model did not converge in {MAX_PASSES} passes.", stacklevel=3
        )
    return {idx: optimizer.point for idx, optimizer in enumerate(optimizers)}


def _fit_local_coefficients(
    blocks: BlockTable, spec: _TaskSpec, shared_coefs: Mapping[int, np.ndarray]
) -> DataFrame:
    def solve_block(block: Block) -> Iterator[tuple]:
        solutions = {
            idx: local_coefs
            for idx, (local_coefs, _) in spec.each(BlockRows.solve, shared_coefs, block)
        }
        coefficients = np.column_stack([solutions[idx] for idx in shared_coefs])
        return zip(
            block["names"].to_pylist(),
            np.bincount(block["level"]).tolist(),
            coefficients,
        )

    return blocks.flat_map(
        solve_block, "value string, n_rows bigint, coefficients array<double>"
    )


@dataclass(frozen=True, kw_only=True)
class SparseElasticNet(Learner):
    """Sparse elastic-net logistic regression learner that one-hot encodes the data's ``categories``.

    ``penalty`` is relative to the summed loss, so a level's shrinkage depends only on that level's rows.
    """

    penalty: float = 4.0
    mixing: float = 0.5

    def grid(self, size: int, n_features: int) -> list[Learner]:
        return [
            replace(self, penalty=self.penalty * 2.0 ** ((size - 1) / 2 - step))
            for step in range(size)
        ]

    @staticmethod
    def fit_many(data: TrainingData, fits: Sequence[FitRequest]) -> list[Model]:
        models = {}
        for features, group in group_by_key(
            fits, lambda fit: fit.learner.features_in(data)
        ).items():
            features_by_type = [
                [f for f in features if (f in data.categories) == is_category]
                for is_category in (False, True)
            ]
            design = SparseDesign(
                data.frame,
                data.key,
                data.label,
                *features_by_type,
                data.tags,
                WEIGHT_COLUMN,
            )
            solutions = fit_sparse(
                design,
                [
                    SparseProblem(learner.penalty, learner.mixing, rows)
                    for learner, rows in group
                ],
            )
            models |= {fit: solutions.model(idx) for idx, fit in enumerate(group)}
        return [models[fit] for fit in fits]
