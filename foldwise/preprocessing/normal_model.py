"""Missing value imputation with a multivariate normal model fitted by expectation-maximisation (EM).

A single scan aggregates the table into cross-product sums per missingness pattern. These sufficient
statistics are all that the EM iterations need, regardless of row count (Honaker, King and Blackwell 2011).
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    get,
    least,
    lit,
    struct,
    transform,
)

from foldwise.functions.keyed_draws import KeyedRandom
from foldwise.functions.randomness import (
    DEFAULT_SEED,
    bootstrap_count,
    row_hash,
    standard_normal,
    uniform,
)
from foldwise.functions.sql_text import quote_identifier
from foldwise.functions.truncated_normal import sample_truncated_normal
from foldwise.functions.values import clip
from foldwise.operators.blocks import Block, BlockTable
from foldwise.operators.moments import RELATIVE_TOLERANCE, column_means, cross_products
from foldwise.runtime import (
    collect_bounded,
    materialize,
    ship_package,
    ensure_min_partitions,
)

# Each level adds a model variable. Categorical columns with more levels are rejected; pool rare levels first.
MAX_LEVELS = 200
# Maximum number of sums collected to the driver. Above this, each EM iteration is a Spark pass over the patterns.
MAX_COLLECTED_SUMS = 200_000
MAX_ITERATIONS = 1_000

# Lower and upper bounds on each column's sampled values; None means unbounded on that side.
Bounds = Mapping[str, tuple[float | None, float | None]]
# Conditional variance at or below this fraction of a variable's total variance is treated as zero.
_VARIANCE_TOLERANCE = 1e-9


def validate_bounds(bounds: Bounds) -> np.ndarray:
    """Validate the bounds and return them as two rows (lower, upper), with infinity for unbounded sides."""
    intervals = [
        (-np.inf if low is None else low, np.inf if high is None else high)
        for low, high in bounds.values()
    ]
    for column, (low, high) in zip(bounds, intervals):
        if not (low <= high and low < np.inf and high > -np.inf):
            raise ValueError(
                f"No value of {column} lies between the bounds {low} and {high}."
            )
    return np.array(intervals, float).T


@dataclass(frozen=True, eq=False)
class NormalModel:
    """Mean and covariance of numeric columns followed by one-hot encoded categoricals (first level dropped)."""

    numbers: tuple[str, ...]
    levels: dict[str, tuple]
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numbers: Sequence[str],
        categories: Sequence[str] = (),
        weight: str | None = None,
    ) -> NormalModel:
        """Fit the model by maximising the observed-data likelihood."""
        levels = {column: _get_levels_by_frequency(df, column) for column in categories}
        values = {
            f"_value_{i}": value
            for i, value in enumerate(_build_variable_columns(numbers, levels))
        }
        missing_pattern = concat(
            *(expr(f"if({name} IS NULL, '?', '.')") for name in values)
        )
        encoded_df = df.withColumns(values).withColumn("_gaps", missing_pattern)
        origin = column_means(encoded_df, list(values))
        patterns_df = cross_products(
            encoded_df, list(values), origin, ["_gaps"], weight
        )

        max_patterns = MAX_COLLECTED_SUMS // (len(values) + 1) ** 2
        if len(rows := patterns_df.take(max_patterns + 1)) <= max_patterns:
            patterns = [
                (np.array(list(pattern)) == "?", sums) for pattern, sums in sorted(rows)
            ]
            mean, covariance = _run_em(
                lambda *params: _expected_sufficient_stats(patterns, *params),
                len(values),
            )
        else:
            mean, covariance = _run_distributed_em(patterns_df, len(values))
        return cls(tuple(numbers), levels, origin + mean, covariance)

    @classmethod
    def fit_bootstrap(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        numbers: Sequence[str],
        categories: Sequence[str] = (),
        seed: int = DEFAULT_SEED,
    ) -> NormalModel:
        """Fit on a bootstrap sample, so that draws also reflect parameter uncertainty."""
        draws_df = df.withColumn("_draw", uniform(keys, seed, "imputation sample"))
        return cls.fit(
            draws_df.withColumn("_times", bootstrap_count("_draw")),
            numbers,
            categories,
            "_times",
        )

    def fill_with_means(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Impute numeric columns with conditional means and add conditional standard deviations as ``<column>_sd``."""
        indices = {column: self.numbers.index(column) for column in columns}
        updates = {
            column: coalesce(column, expr(f"_completed[{i}]"))
            for column, i in indices.items()
        }
        updates |= {
            f"{column}_sd": expr(f"_completed[{len(self.mean) + i}]")
            for column, i in indices.items()
        }
        with_sd_df = df.withColumns({f"{column}_sd": lit(0.0) for column in columns})
        return self._fill(with_sd_df, columns, partial(self._complete, []), [], updates)

    def fill_with_draws(
        self,
        df: DataFrame,
        keys: Sequence[str],
        columns: Sequence[str],
        seed: int = DEFAULT_SEED,
    ) -> DataFrame:
        """Impute numeric columns with one joint conditional draw, then categoricals from their imputed indicators."""
        noise = {
            c: standard_normal(keys, seed, f"impute {c}")
            for c in columns
            if c not in self.levels
        }
        updates = {
            c: coalesce(c, expr(f"_completed[{self.numbers.index(c)}]")) for c in noise
        }
        offset = len(self.numbers)
        for column, levels in self.levels.items():
            if column in columns and levels:
                indicators = F.slice("_completed", offset + 1, len(levels) - 1)
                updates[column] = coalesce(
                    column,
                    _sample_level(levels, indicators, uniform(keys, seed, column)),
                )
            offset += len(levels[1:])
        impute_fn = partial(
            self._complete, [self.numbers.index(column) for column in noise]
        )
        return self._fill(df, columns, impute_fn, list(noise.values()), updates)

    def fill_within_bounds(
        self,
        df: DataFrame,
        keys: Sequence[str],
        bounds: Bounds,
        seed: int = DEFAULT_SEED,
    ) -> DataFrame:
        """Impute the numeric columns in ``bounds`` with one joint draw from their truncated conditional distribution.

        Observed values are left unchanged, even if they are out of bounds.
        """
        indices = [self.numbers.index(column) for column in bounds]
        updates = {
            column: coalesce(column, expr(f"_completed[{i}]"))
            for column, i in zip(bounds, indices)
        }
        impute_fn = partial(
            self._complete_within, np.array(indices), validate_bounds(bounds)
        )
        return self._fill(
            df,
            list(bounds),
            impute_fn,
            [row_hash(keys, seed, "bounded draws")],
            updates,
        )

    def _fill(
        self,
        df: DataFrame,
        columns: Sequence[str],
        impute_fn: Callable[..., np.ndarray],
        extra_inputs: Sequence[Column],
        updates: dict[str, Column],
    ) -> DataFrame:
        """Apply ``updates`` to rows with a null in ``columns``; only those rows go through the Python UDF.

        The updates can reference ``_completed``, the output of ``impute_fn`` on all variables and ``extra_inputs``.
        """
        ship_package(df.sparkSession)
        size = len(self.mean)

        @arrow_udf("array<double>")
        def impute_udf(*arrays: pa.Array) -> pa.Array:
            inputs = [array.to_numpy(zero_copy_only=False) for array in arrays]
            imputed = impute_fn(np.column_stack(inputs[:size]), *inputs[size:])
            return pa.FixedSizeListArray.from_arrays(
                imputed.ravel(), imputed.shape[1]
            ).cast(pa.list_(pa.float64()))

        has_null = expr(
            " OR ".join(f"{quote_identifier(column)} IS NULL" for column in columns)
        )
        imputed_col = impute_udf(
            *_build_variable_columns(self.numbers, self.levels), *extra_inputs
        )
        imputed_df = (
            df.filter(has_null)
            .withColumn("_completed", imputed_col)
            .withColumns(updates)
            .drop("_completed")
        )
        return imputed_df.unionByName(df.filter(~has_null))

    def _complete(
        self, sampled_indices: Sequence[int], values: np.ndarray, *noise: np.ndarray
    ) -> np.ndarray:
        """Return all variables with missing values imputed, followed by their conditional standard deviations."""
        std_devs = np.zeros_like(values)
        all_noise = np.zeros_like(values)
        all_noise[:, sampled_indices] = np.transpose(noise)
        for rows, missing_mask in _group_by_missing_pattern(values):
            # Order the sampled variables first, so the others get their mean conditional on those draws.
            missing = np.array(
                sorted(
                    np.flatnonzero(missing_mask), key=lambda i: i not in sampled_indices
                ),
                int,
            )
            means, residual_cov = self._given(values[rows], missing, ~missing_mask)
            draws = np.einsum(
                "ij,kj->ik",
                all_noise[np.ix_(rows, missing)],
                _semidefinite_cholesky(residual_cov),
            )
            values[np.ix_(rows, missing)] = means + draws
            std_devs[np.ix_(rows, missing)] = np.sqrt(
                np.maximum(np.diag(residual_cov), 0)
            )
        return np.hstack([values, std_devs])

    def _complete_within(
        self,
        indices: np.ndarray,
        bounds: np.ndarray,
        values: np.ndarray,
        keys: np.ndarray,
    ) -> np.ndarray:
        for rows, missing_mask in _group_by_missing_pattern(values):
            missing = indices[missing_mask[indices]]
            means, residual_cov = self._given(values[rows], missing, ~missing_mask)
            varies = (
                np.diag(residual_cov)
                > _VARIANCE_TOLERANCE * np.diag(self.covariance)[missing]
            )
            chol = _semidefinite_cholesky(residual_cov * np.outer(varies, varies))
            rng = KeyedRandom.of(keys[rows])
            values[np.ix_(rows, missing)] = sample_truncated_normal(
                means, chol, *bounds[:, missing_mask[indices]], rng
            )
        return values

    def _given(
        self, values: np.ndarray, missing: np.ndarray, observed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the missing variables' per-row conditional means and their conditional covariance."""
        coefs, residual_cov = _compute_conditional_params(
            self.covariance, missing, observed
        )
        return (
            self.mean[missing]
            + np.einsum("ij,kj->ik", values[:, observed] - self.mean[observed], coefs),
            residual_cov,
        )


def _group_by_missing_pattern(
    values: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and missing-value mask for each missingness pattern."""
    patterns = np.packbits(np.isnan(values), axis=1)
    order = np.lexsort(patterns.T)
    for rows in np.split(
        order, 1 + np.flatnonzero(np.diff(patterns[order], axis=0).any(axis=1))
    ):
        yield rows, np.isnan(values[rows[0]])


def _get_levels_by_frequency(df: DataFrame, column: str) -> tuple:
    counts_df = df.dropna(subset=[column]).groupBy(column).count()
    counts = dict(collect_bounded(counts_df, f"levels of {column}", MAX_LEVELS))
    return tuple(sorted(counts, key=lambda level: (-counts[level], level)))


def _build_variable_columns(
    numbers: Sequence[str], levels: Mapping[str, Sequence]
) -> list[Column]:
    indicators = (
        col(column) == level
        for column, column_levels in levels.items()
        for level in column_levels[1:]
    )
    return [variable.cast("double") for variable in [*map(col, numbers), *indicators]]


def _sample_level(levels: Sequence, indicators: Column, draw: Column) -> Column:
    """Sample a level with probabilities derived from the indicator array, clipped to [0, 1] and normalised."""

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    def subtract_weight(acc: Column, weight: Column) -> Column:
        remaining = acc["left"] - weight
        return struct(
            remaining.alias("left"),
            (acc["passed"] + (remaining > 0).cast("int")).alias("passed"),
        )

    weights = transform(
        concat(F.array(1 - array_sum(indicators)), indicators),
        lambda x: clip(x, 0.0, 1.0),
    )
    initial_state = struct(
        (draw * array_sum(weights)).alias("left"), lit(0).alias("passed")
    )
    level_idx = aggregate(weights, initial_state, subtract_weight)["passed"]
    return get(lit(list(levels)), least(level_idx, lit(len(levels) - 1)))


def _compute_conditional_params(
    covariance: np.ndarray, missing: np.ndarray, observed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Regress the missing variables on the observed ones and return the coefficients and residual covariance."""
    observed_cov = covariance[np.ix_(observed, observed)]
    cross_cov = covariance[np.ix_(missing, observed)]
    scales = np.sqrt(np.where(np.diag(observed_cov) > 0, np.diag(observed_cov), 1))
    inverse_corr = np.linalg.pinv(
        observed_cov / np.outer(scales, scales), RELATIVE_TOLERANCE, hermitian=True
    )
    coefs = cross_cov @ (inverse_corr / np.outer(scales, scales))
    return coefs, covariance[np.ix_(missing, missing)] - coefs @ cross_cov.T


def _semidefinite_cholesky(covariance: np.ndarray) -> np.ndarray:
    """Compute a Cholesky factor, allowing variables with zero residual variance."""
    chol = np.zeros_like(covariance)
    residual_cov = covariance.copy()
    for i in range(len(residual_cov)):
        if residual_cov[i, i] > RELATIVE_TOLERANCE * abs(covariance[i, i]):
            chol[i:, i] = residual_cov[i:, i] / np.sqrt(residual_cov[i, i])
            residual_cov -= np.outer(chol[:, i], chol[:, i])
    return chol


def _expected_sufficient_stats(
    patterns: Iterable[tuple[np.ndarray, Sequence[float]]],
    mean: np.ndarray,
    covariance: np.ndarray,
) -> np.ndarray:
    """Compute the expected complete-data cross-product sums of the intercept and all variables (the E-step)."""
    expected = np.zeros((len(mean) + 1,) * 2)
    for missing_mask, sums in patterns:
        products = np.reshape(sums, expected.shape)
        missing = np.flatnonzero(missing_mask)
        observed = np.flatnonzero(~missing_mask)
        coefs, residual_cov = _compute_conditional_params(covariance, missing, observed)
        imputation_matrix = np.eye(len(expected))
        imputation_matrix[missing + 1, 0] = mean[missing] - coefs @ mean[observed]
        imputation_matrix[np.ix_(missing + 1, observed + 1)] = coefs
        expected += imputation_matrix @ products @ imputation_matrix.T
        expected[np.ix_(missing + 1, missing + 1)] += products[0, 0] * residual_cov
    return expected


def _run_em(
    e_step: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int
) -> tuple[np.ndarray, np.ndarray]:
    mean = np.zeros(size)
    covariance = np.zeros((size, size))
    for _ in range(MAX_ITERATIONS):
        products = e_step(mean, covariance)
        if products[0, 0] == 0:
            break
        new_mean = products[0, 1:] / products[0, 0]
        second_moments = products[1:, 1:] / products[0, 0]
        new_covariance = second_moments - np.outer(new_mean, new_mean)
        varies = np.diag(new_covariance) > RELATIVE_TOLERANCE * np.diag(second_moments)
        new_covariance *= np.outer(varies, varies)
        scales = np.sqrt(np.where(varies, np.diag(new_covariance), 1))
        deltas = np.vstack(
            [
                (new_mean - mean) / scales,
                (new_covariance - covariance) / np.outer(scales, scales),
            ]
        )
        mean, covariance = new_mean, new_covariance
        if np.abs(deltas).max() < 1e-11:
            break
    else:
        warnings.warn(
            f"The normal model did not converge in {MAX_ITERATIONS} iterations.",
            stacklevel=2,
        )
    return mean, covariance


def _run_distributed_em(
    patterns_df: DataFrame, size: int
) -> tuple[np.ndarray, np.ndarray]:
    masks_df = patterns_df.selectExpr(
        "transform(split(_gaps, ''), mark -> mark = '?') AS gaps", "products"
    )
    with BlockTable.pack(
        ensure_min_partitions(materialize(masks_df)),
        {"gaps": "gaps", "sums": "products"},
    ) as table:

        def e_step(*params: np.ndarray) -> np.ndarray:
            def compute_block_stats(block: Block) -> Iterator[tuple[int, np.ndarray]]:
                yield 0, _expected_sufficient_stats(
                    zip(block["gaps"], block["sums"]), *params
                )

            return table.add_up(compute_block_stats, 8 * (size + 1) ** 2)[0]

        return _run_em(e_step, size)
