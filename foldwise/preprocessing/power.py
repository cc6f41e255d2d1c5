"""Power transforms, fitted by maximum likelihood, that make skewed columns approximately normal."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, posexplode

from foldwise.functions.sql_text import double_literal, quote_identifier
from foldwise.operators.moments import ColumnStats, column_stats
from foldwise.runtime import collect_bounded, run_concurrently, materialize


@dataclass(frozen=True)
class _PowerFamily:
    """SQL templates for a transform of ``{x}`` with the parameter ``{power}``.

    The log-Jacobian is ``power * log_slope``, up to a term independent of the parameter. ``grid`` returns
    the candidate parameters for a column, and ``fallback`` is used when there are no candidates.
    """

    formula: str
    log_slope: str
    grid: Callable[[ColumnStats], list[float]]
    fallback: float | None


FAMILIES = {
    "yeo_johnson": _PowerFamily(
        "CASE WHEN {x} >= 0 THEN if({power} = 0, log1p({x}), try_divide(expm1({power} * log1p({x})), {power})) "
        "ELSE -if({power} = 2, log1p(-{x}), try_divide(expm1((2 - {power}) * log1p(-{x})), 2 - {power})) END",
        "sign({x}) * log1p(abs({x}))",
        lambda stats: [step / 100 for step in range(-200, 201)],
        fallback=1.0,
    ),
    "box_cox": _PowerFamily(
        "if({power} = 0, ln({x}), try_divide(expm1({power} * ln({x})), {power}))",
        "ln({x})",
        lambda stats: [step / 10 for step in range(-20, 21)] if stats.low > 0 else [],
        fallback=None,
    ),
    "exponential": _PowerFamily(
        "if({power} = 0, {x}, try_divide(expm1({power} * {x}), {power}))",
        "{x}",
        lambda stats: [step / (20 * stats.sd) for step in range(-80, 81)],
        fallback=0.0,
    ),
}


@dataclass(frozen=True)
class PowerTransform:
    """A fitted power transform with one parameter per column. Columns whose parameter is None are left unchanged."""

    family: str
    powers: dict[str, float | None]

    def transform(self, df: DataFrame) -> DataFrame:
        formula = FAMILIES[self.family].formula
        literals = {
            column: double_literal(power)
            for column, power in self.powers.items()
            if power is not None
        }
        return df.withColumns(
            {
                c: expr(formula.format(x=quote_identifier(c), power=power))
                for c, power in literals.items()
            }
        )


def fit_power_transform(
    df: DataFrame, columns: Sequence[str], family: str
) -> PowerTransform:
    """Find each column's maximum likelihood parameter on the family's grid, breaking ties by the lowest value.

    The log-likelihood is concave in the parameter, so a coarse search followed by a fine search around its best
    point finds the optimum of the whole grid. Both passes run over the distinct values and their counts.
    """
    if family not in FAMILIES:
        raise ValueError(
            f"Unknown power transform {family!r}; choose one of {', '.join(FAMILIES)}."
        )
    spec = FAMILIES[family]
    values = array(*(col(column).cast("double") for column in columns))
    distinct_df = (
        df.select(posexplode(values).alias("column_no", "x"))
        .dropna()
        .groupBy("column_no", "x")
        .count()
    )
    stats, counts_df = run_concurrently(
        df.sparkSession,
        [
            lambda: list(column_stats(df, columns).values()),
            lambda: materialize(distinct_df),
        ],
    )
    grids = {
        i: grid
        for i, col_stats in enumerate(stats)
        if col_stats.varies and (grid := spec.grid(col_stats))
    }
    strides = {i: math.isqrt(len(grid) // 2) for i, grid in grids.items()}
    coarse_powers = _find_max_likelihood_powers(
        counts_df, spec, stats, {i: grid[:: strides[i]] for i, grid in grids.items()}
    )
    positions = {i: grids[i].index(power) for i, power in coarse_powers.items()}
    fine_grids = {
        i: grids[i][max(pos - strides[i], 0) : pos + strides[i] + 1]
        for i, pos in positions.items()
    }
    best_powers = _find_max_likelihood_powers(
        counts_df, spec, stats, grids | fine_grids
    )
    return PowerTransform(
        family,
        {column: best_powers.get(i, spec.fallback) for i, column in enumerate(columns)},
    )


def _find_max_likelihood_powers(
    counts_df: DataFrame,
    spec: _PowerFamily,
    stats: Sequence[ColumnStats],
    powers: Mapping[int, Sequence[float]],
) -> dict[int, float]:
    """Return the best candidate parameter per column index, ignoring candidates with a non-finite likelihood."""
    if not powers:
        return {}
    grids_sql = ", ".join(
        f"{i}, array({', '.join(map(double_literal, grid))})"
        for i, grid in powers.items()
    )
    means_sql = ", ".join(f"{i}, {double_literal(stats[i].mean)}" for i in powers)
    # Subtract the transformed mean before summing to keep the variance numerically stable.
    shifted_sql = " - ".join(
        f"({spec.formula.format(x=x, power='power')})" for x in ("x", "mean")
    )
    sums_df = (
        counts_df.selectExpr(
            "*",
            f"map({means_sql})[column_no] AS mean",
            f"explode(map({grids_sql})[column_no]) AS power",
        )
        .withColumn("t", expr(shifted_sql))
        .groupBy("column_no", "power")
        .agg(
            *(
                expr(f"sum(count * {term})")
                for term in ("t", "t * t", spec.log_slope.format(x="x"))
            )
        )
    )
    best_scores: dict[int, tuple[float, float]] = {}
    for i, power, total, sum_squares, sum_log_slopes in collect_bounded(
        sums_df, "parameters"
    ):
        n = stats[i].n
        variance = sum_squares / n - (total / n) * (total / n)
        if 0 < variance < math.inf:
            score = (power * sum_log_slopes - n / 2 * math.log(variance), -power)
            best_scores[i] = max(best_scores.get(i, score), score)
    return {i: 0.0 - negated_power for i, (_, negated_power) in best_scores.items()}
