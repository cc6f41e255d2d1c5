"""Compare models or tuning candidates across shared resamples.

The input has one row per model and resample, so its size is independent of the scored table.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnotnull,
    row_number,
    stddev_samp,
)

from foldwise.functions.distributions import (
    MIN_P_VALUE,
    apply_as_udf,
    t_two_sided_p_value,
)
from foldwise.functions.values import clip
from foldwise.operators.profiling import correlation
from foldwise.operators.reshaping import pivot_longer
from foldwise.runtime import materialize, ship_package

RESAMPLE_KEYS = ["repeat_no", "fold_no"]
RESAMPLE_METRICS = ["auc", "sensitivity", "specificity"]
# Round means to this many decimals before comparing, so that floating-point summation order cannot break a tie.
TIE_DECIMALS = 9
ZERO_TOLERANCE = 1e-12


def unpivot_metrics(
    summary_df: DataFrame, metrics: Sequence[str] = tuple(RESAMPLE_METRICS)
) -> DataFrame:
    """Unpivot each model's per-resample metrics into ``metric`` and ``value`` rows, dropping undefined values."""
    return pivot_longer(
        summary_df, ["model", *RESAMPLE_KEYS], metrics, "metric", "value", "double"
    ).dropna(subset=["value"])


def paired_differences(metrics_df: DataFrame) -> DataFrame:
    """Compute a Bonferroni-adjusted paired t-test and the correlation for each metric and pair of models."""
    metrics_df = materialize(metrics_df)
    model_a_df = metrics_df.withColumnsRenamed({"model": "model_a", "value": "a"})
    model_b_df = metrics_df.withColumnsRenamed({"model": "model_b", "value": "b"})
    pairs_df = (
        model_a_df.join(model_b_df, ["metric", *RESAMPLE_KEYS])
        .where("model_a < model_b")
        .groupBy("metric", "model_a", "model_b")
        .agg(
            count("*").alias("n_resamples"),
            expr(
                f"if(abs(avg(a - b)) <= {ZERO_TOLERANCE}, 0, avg(a - b)) AS mean_difference"
            ),
            expr("stddev_samp(a - b) AS sd"),
            correlation("a", "b").alias("correlation"),
        )
        .withColumn(
            "t_statistic",
            expr(
                f"if(sd >= {ZERO_TOLERANCE}, mean_difference / sd * sqrt(n_resamples), NULL)"
            ),
        )
        .withColumn("n_pairs", count("*").over(Window.partitionBy("metric")))
        .withColumn(
            "p",
            apply_as_udf(
                t_two_sided_p_value, col("t_statistic"), col("n_resamples") - 1
            ),
        )
    )
    p_adjusted = clip(expr("p * n_pairs"), MIN_P_VALUE, 1.0).alias("p_adjusted")
    return pairs_df.select(
        "metric",
        "model_a",
        "model_b",
        "n_resamples",
        "mean_difference",
        "t_statistic",
        p_adjusted,
        "correlation",
    )


def tuning_profile(summary_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return each candidate's metric means and standard deviations, flagging each model's best by mean AUC."""
    agg_exprs = [count("*").alias("n_resamples")]
    for metric in RESAMPLE_METRICS:
        agg_exprs += [
            avg(metric).alias(f"{metric}_mean"),
            stddev_samp(metric).alias(f"{metric}_sd"),
        ]
    profile_df = (
        summary_df.dropna(subset=["auc"]).groupBy("candidate_id").agg(*agg_exprs)
    )
    rank_window = Window.partitionBy("model").orderBy(
        F.round("auc_mean", TIE_DECIMALS).desc(), "candidate_id"
    )
    return (
        candidates_df.join(profile_df, "candidate_id", "left")
        .fillna(0, ["n_resamples"])
        .withColumn(
            "is_best", (row_number().over(rank_window) == 1) & isnotnull("auc_mean")
        )
    )


@dataclass
class Race:
    """Eliminates candidates that are significantly worse than the current best, by a one-sided paired t-test.

    Higher scores are better. Ties in mean score go to the candidate listed first.
    """

    candidates: Sequence[Hashable]
    min_resamples: int = 5
    significance: float = 0.05
    scores: dict[Hashable, list[float]] = field(default_factory=dict)
    lost_to: dict[Hashable, Hashable] = field(default_factory=dict)

    @property
    def remaining(self) -> list:
        return [
            candidate for candidate in self.candidates if candidate not in self.lost_to
        ]

    def record(self, resample_scores: Mapping[Hashable, float]) -> None:
        """Record the remaining candidates' scores for one resample and eliminate any that are significantly worse."""
        remaining = self.remaining
        for candidate in remaining:
            self.scores.setdefault(candidate, []).append(resample_scores[candidate])
        best = max(
            remaining,
            key=lambda candidate: round(np.mean(self.scores[candidate]), TIE_DECIMALS),
        )
        if len(self.scores[best]) >= self.min_resamples:
            self.lost_to |= {
                candidate: best
                for candidate in remaining
                if self._trails(candidate, best)
            }

    def _trails(self, candidate: Hashable, best: Hashable) -> bool:
        diffs = np.subtract(self.scores[best], self.scores[candidate])
        if diffs.mean() <= ZERO_TOLERANCE:
            return False
        if np.ptp(diffs) <= ZERO_TOLERANCE:
            return True
        t_statistic = diffs.mean() / diffs.std(ddof=1) * np.sqrt(len(diffs))
        return t_two_sided_p_value(t_statistic, len(diffs) - 1) / 2 < self.significance


def replay_races(summary_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Run a ``Race`` for each model, using only the resamples in which all of its candidates have an AUC."""
    ship_package(summary_df.sparkSession)
    scored_df = summary_df.dropna(subset=["auc"]).join(candidates_df, "candidate_id")
    return (
        scored_df.select("model", "candidate_id", *RESAMPLE_KEYS, "auc")
        .groupBy("model")
        .applyInPandas(
            _replay_race,
            "candidate_id bigint, model string, resamples_used int, mean_auc double, lost_to bigint",
        )
    )


def _replay_race(scored: pd.DataFrame) -> pd.DataFrame:
    auc_by_resample = scored.pivot(
        index=RESAMPLE_KEYS, columns="candidate_id", values="auc"
    ).sort_index()
    race = Race(sorted(auc_by_resample.columns))
    for resample_scores in auc_by_resample.dropna().to_dict("records"):
        race.record(resample_scores)
    candidate_scores = [race.scores.get(candidate, []) for candidate in race.candidates]
    return pd.DataFrame(
        {
            "candidate_id": race.candidates,
            "model": scored["model"].iloc[0],
            "resamples_used": [len(scores) for scores in candidate_scores],
            "mean_auc": [
                np.mean(scores) if scores else None for scores in candidate_scores
            ],
            "lost_to": pd.array(
                [race.lost_to.get(candidate) for candidate in race.candidates], "Int64"
            ),
        }
    )
