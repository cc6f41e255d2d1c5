"""Blend and stack models from their stored out-of-fold predictions, without refitting the base models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldwise.ensembles.stacking import member_shares
from foldwise.ensembles.weights import (
    Blend,
    SquaredErrors,
    best_auc_blend,
    likelihood_weights,
)
from foldwise.functions.values import predicted_class
from foldwise.learners.linear.logistic import Logistic
from foldwise.learning.data import TrainingData
from foldwise.operators.comparison import RESAMPLE_KEYS
from foldwise.operators.reshaping import pivot_wider
from foldwise.plans.passengers import KEY, LABEL
from foldwise.runtime import materialize
from foldwise.sources.outputs import create_summary_df
from foldwise.sources.tables import read_table

ENSEMBLE_MEMBERS = (
    "cond_forest",
    "newton_boost",
    "gain_trees",
    "elastic_net",
    "small_tree",
    "neural_net",
)
DEFAULT_WEIGHTS = {"cond_forest": 0.5, "newton_boost": 0.25, "small_tree": 0.25}


def _load_member_predictions(
    spark: SparkSession,
    data_dir: str,
    members: Sequence[str],
    group_cols: Sequence[str] = ("repeat_no",),
) -> DataFrame:
    """Pivot predictions to one probability column per member, dropping rows where any member is missing."""
    scores_df = read_table(spark, data_dir, "member_scores")
    return pivot_wider(
        scores_df, [KEY, *group_cols, LABEL], "model", "probability", members
    ).dropna()


def blend_scores(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Blend stored predictions using the given weights. Rows for members with no weight are not read."""
    blend = Blend(dict(weights))
    scores_df = read_table(spark, data_dir, "member_scores")
    blended_df = pivot_wider(
        scores_df, [KEY, "repeat_no"], "model", "probability", blend.members
    )
    blended_df = blended_df.withColumn("probability", blend.probability())
    return blended_df.withColumn("prediction", predicted_class(col("probability")))


def stack_linear(
    spark: SparkSession, data_dir: str, members: Sequence[str] = ENSEMBLE_MEMBERS
) -> DataFrame:
    """Fit a logistic meta-model on the member probabilities and report each member's contribution."""
    with TrainingData(
        materialize(_load_member_predictions(spark, data_dir, members)),
        KEY,
        LABEL,
        members,
    ) as data:
        meta_model = Logistic().fit(data)
        n_cases = data.stats[members[0]].n
    contributions = member_shares(meta_model)
    rows = (
        (*term.values(), contributions.get(term["term"]), n_cases)
        for term in meta_model.coefficient_report()
    )
    schema = "term string, coefficient double, std_error double, contribution double, n_cases bigint"
    return create_summary_df(spark, rows, schema)


def recombine_auc(
    spark: SparkSession, data_dir: str, members: Sequence[str] = ENSEMBLE_MEMBERS
) -> DataFrame:
    """Find non-negative member weights that sum to 1 and maximize AUC."""
    predictions_df = materialize(_load_member_predictions(spark, data_dir, members))
    errors = SquaredErrors.of(predictions_df, LABEL, members)
    blend, auc, member_aucs = best_auc_blend(predictions_df, KEY, LABEL, errors)
    rows = (
        (member, blend.weights[member], member_aucs[member], auc, errors.n_cases)
        for member in members
    )
    schema = "model string, weight double, member_auc double, blend_auc double, n_cases bigint"
    return create_summary_df(spark, rows, schema)


def recombine_nnls(
    spark: SparkSession, data_dir: str, members: Sequence[str] = ENSEMBLE_MEMBERS
) -> DataFrame:
    """Fit member weights by non-negative least squares and report the risk of each member and the ensemble."""
    errors = SquaredErrors.of(
        _load_member_predictions(spark, data_dir, members), LABEL, members
    )
    weights = errors.best_blend().vector
    rows = [
        *zip(members, errors.raw_weights(), weights, errors.member_risks()),
        ("ensemble", None, None, errors.risk(weights)),
    ]
    schema = (
        "model string, raw_weight double, weight double, risk double, n_cases bigint"
    )
    return create_summary_df(spark, ((*row, errors.n_cases) for row in rows), schema)


def recombine_loglik(
    spark: SparkSession, data_dir: str, members: Sequence[str] = ENSEMBLE_MEMBERS
) -> DataFrame:
    """Fit maximum-likelihood weights on the member log odds, with and without a sum-to-one constraint."""
    raw_fit, convex_fit = likelihood_weights(
        materialize(_load_member_predictions(spark, data_dir, members)),
        KEY,
        LABEL,
        members,
    )
    rows = zip(
        members,
        raw_fit.weights,
        Blend.normalised(members, raw_fit.weights).vector,
        convex_fit.weights,
    )
    return create_summary_df(
        spark,
        ((*row, min(raw_fit.loss, convex_fit.loss), convex_fit.loss) for row in rows),
        "model string, raw_weight double, weight double, convex_weight double, raw_loss double, convex_loss double",
    )


def recombine_nested(
    spark: SparkSession, data_dir: str, members: Sequence[str] = ENSEMBLE_MEMBERS
) -> DataFrame:
    """Cross-validate least-squares blend weights, holding out each fold in turn. All folds share a single scan."""
    errors_by_fold = SquaredErrors.by_group(
        _load_member_predictions(spark, data_dir, members, RESAMPLE_KEYS),
        LABEL,
        members,
        RESAMPLE_KEYS,
    )
    rows = []
    for (repeat_no, fold_no), holdout_errors in errors_by_fold.items():
        train_fold_errors = [
            errors
            for (repeat, fold), errors in errors_by_fold.items()
            if repeat == repeat_no and fold != fold_no
        ]
        if not train_fold_errors:
            continue
        train_errors = sum(train_fold_errors[1:], train_fold_errors[0])
        weights = train_errors.best_blend().vector
        train_risks = [round(risk, 14) for risk in train_errors.member_risks()]
        best_member = members[train_risks.index(min(train_risks))]
        rows += (
            (
                repeat_no,
                fold_no,
                member,
                weight,
                holdout_errors.n_cases,
                risk,
                holdout_errors.risk(weights),
                member == best_member,
            )
            for member, weight, risk in zip(
                members, weights, holdout_errors.member_risks()
            )
        )
    return create_summary_df(
        spark,
        rows,
        "repeat_no int, fold_no int, model string, weight double, n_cases bigint, member_risk double, "
        "blend_risk double, is_best boolean",
    )
