"""Scoring with fitted models: row-level predictions, or just the evaluation metrics needed for tuning."""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, pairwise
from statistics import fmean
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, struct

from foldwise.learning.base import Model, group_by_key
from foldwise.learning.data import WEIGHT_COLUMN, BlockSource, TrainingData
from foldwise.learning.rows import ALL_ROWS, Batch, RowSelection
from foldwise.learning.tallies import Metrics, measure
from foldwise.operators.blocks import (
    IN_FLIGHT_COPIES,
    Block,
    buffer_batches,
    plan_passes,
)
from foldwise.runtime import run_concurrently, ship_package

# Metrics returned by ``evaluate_models``, mapped to 1 if higher is better and -1 if lower is better.
METRICS = {
    "auc": 1,
    "accuracy": 1,
    "kappa": 1,
    "sensitivity": 1,
    "specificity": 1,
    "balanced_accuracy": 1,
    "log_loss": -1,
    "rmse": -1,
}
# With more models than this, the generated code is too long for the JVM to compile, so an Arrow UDF is used instead.
MAX_SQL_MODELS = 8
# A fold's model scores only part of each batch but has a fixed per-batch overhead, so batches are buffered up to
# this many rows, or this many bytes of input or output.
SCORED_ROWS, SCORED_BYTES = 200_000, 64 * 2**20


class ScoringRequest(NamedTuple):
    """A model and the rows to score with it, such as its held-out fold."""

    model: Model
    rows: RowSelection = ALL_ROWS


def score(
    df: DataFrame, outputs: Mapping[str, Model | Sequence[ScoringRequest]]
) -> DataFrame:
    """Add one prediction column per output, in a single scan without a shuffle.

    Each output is either a model or a sequence of requests that each score their own rows. Unscored rows get null.
    """
    input_cols, requests_by_output = df.columns, {}
    for name, output in outputs.items():
        requests = requests_by_output[name] = []
        for model, rows in (
            [ScoringRequest(output)] if isinstance(output, Model) else output
        ):
            df, attached_model = model.attach(
                df, rows, f"_score_{len(requests_by_output)}_{len(requests)}"
            )
            requests.append(ScoringRequest(attached_model, rows))
    within_sql_limit = sum(map(len, requests_by_output.values())) <= MAX_SQL_MODELS
    score_cols, udf_outputs = {}, {}
    for name, requests in requests_by_output.items():
        if within_sql_limit and requests and all(model.sql() for model, _ in requests):
            cases = " ".join(
                f"WHEN {rows.sql()} THEN {model.sql()}" for model, rows in requests
            )
            score_cols[name] = expr(f"CASE {cases} END")
        else:
            score_cols[name] = expr(f"_scores.score_{len(udf_outputs)}")
            udf_outputs[f"score_{len(udf_outputs)}"] = requests
    if udf_outputs:
        df = df.withColumn("_scores", _prediction_column(df, udf_outputs))
    return df.withColumns(score_cols).select(
        *(column for column in input_cols if column not in score_cols), *score_cols
    )


def _prediction_column(
    df: DataFrame, outputs: Mapping[str, Sequence[ScoringRequest]]
) -> Column:
    ship_package(df.sparkSession)
    names = list(outputs)
    requests_by_selection = group_by_key(
        ((name, *request) for name in names for request in outputs[name]),
        lambda item: item[2],
    )
    features = sorted(
        {
            feature
            for requests in outputs.values()
            for model, _ in requests
            for feature in model.features
        }
    )
    input_cols = [
        *features,
        *sorted({tag for rows in requests_by_selection for tag in rows.tags}),
    ]
    # Safe to broadcast: model size depends on hyperparameters, such as tree count and depth, not on table size.
    broadcast_models = df.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(requests_by_selection)
    )

    @arrow_udf(", ".join(f"{name} double" for name in names))
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        models_by_selection = pickle.loads(broadcast_models.value)
        for buffered in buffer_batches(
            batches, min(SCORED_ROWS, SCORED_BYTES // (8 * len(names))), SCORED_BYTES
        ):
            batch = pa.concat_arrays(buffered)
            arrays = {
                name: array.to_numpy(zero_copy_only=False)
                for name, array in zip(input_cols, batch.flatten())
            }
            results = {name: np.full(len(batch), np.nan) for name in names}
            for rows, items in models_by_selection.items():
                indices = rows.positions(arrays, len(batch))
                selected_batch = Batch(
                    len(indices),
                    {feature: arrays[feature].take(indices) for feature in features},
                )
                for name, model, _ in items:
                    results[name][indices] = _predict_batch(model, selected_batch)
            scored = pa.StructArray.from_arrays(
                [pa.array(r, mask=np.isnan(r)) for r in results.values()], names
            )
            yield from (
                scored[start:stop]
                for start, stop in pairwise(accumulate(map(len, buffered), initial=0))
            )

    # The literal field preserves the batch length even when the models read no columns.
    input_struct = struct(
        *(col(column).cast("double") for column in input_cols), lit(True).alias("_row")
    )
    return predict(input_struct)


def _predict_batch(model: Model, batch: Batch) -> np.ndarray:
    """Return predictions for a batch. For binned models, rows with identical bin codes are scored only once."""
    if model.constant_within is None or not batch.size:
        return model.predict(batch)
    distinct_batch, inverse = model.constant_within.distinct(batch)
    return model.predict(distinct_batch).take(inverse)


def evaluate_models(
    data: TrainingData, requests: Sequence[ScoringRequest], with_auc: bool = True
) -> list[Metrics]:
    """Compute exact metrics for each model on its selected rows, without storing predictions.

    Metrics use the row weights. Undefined metrics, such as AUC with a single class, are NaN. Only AUC requires
    a shuffle of the scores; pass ``with_auc=False`` to avoid it.
    """
    df = data.frame
    attached_requests = {}
    cell_requests = {}
    row_requests = {}
    for idx, (model, rows) in enumerate(requests):
        if not model.is_portable:
            df, attached_model = model.attach(df, rows, f"_score_{idx}")
            attached_requests[idx] = ScoringRequest(attached_model, rows)
        elif data.is_binned_by(model.constant_within):
            cell_requests[idx] = ScoringRequest(model, rows)
        else:
            row_requests[idx] = ScoringRequest(model, rows)

    def evaluate_attached() -> dict[int, Metrics]:
        columns = sorted(
            {
                feature
                for model, _ in attached_requests.values()
                for feature in model.features
            }
        )
        with TrainingData(
            df, data.key, data.label, columns, data.tags, WEIGHT_COLUMN
        ) as scored_data:
            return _evaluate_in_passes(scored_data.rows(), attached_requests, with_auc)

    jobs = [
        (attached_requests, evaluate_attached),
        (
            cell_requests,
            lambda: _evaluate_in_passes(
                data.cells(rows for _, rows in cell_requests.values()),
                cell_requests,
                with_auc,
            ),
        ),
        (
            row_requests,
            lambda: _evaluate_in_passes(data.rows(), row_requests, with_auc),
        ),
    ]
    results = run_concurrently(
        data.spark, (job for job_requests, job in jobs if job_requests)
    )
    metrics = {
        idx: model_metrics
        for result in results
        for idx, model_metrics in result.items()
    }
    return [metrics[idx] for idx in range(len(requests))]


def permutation_importance(
    data: TrainingData,
    model: Model,
    rows: RowSelection = ALL_ROWS,
    metric: str = "auc",
    shuffles: int = 5,
) -> dict[str, float]:
    """Return the mean degradation in ``metric`` when each feature is permuted. Negative if the metric improves."""
    source = data.shuffled_rows(rows)
    read, seed = source.read, data.seed
    trials = [
        (None, 0),
        *(
            (feature, shuffle_no)
            for feature in model.features
            for shuffle_no in range(shuffles)
        ),
    ]

    def predict(
        block: Block, trial_indices: Sequence[int]
    ) -> Iterator[tuple[int, Batch, np.ndarray]]:
        batch = read(block, rows)
        for idx in trial_indices:
            feature, shuffle_no = trials[idx]
            values = dict(batch.columns)
            if feature is not None:
                values[feature] = values[feature].take(
                    batch.draws(seed, "shuffle", shuffle_no).order()
                )
            yield idx, batch, model.predict(Batch(batch.size, values))

    trial_metrics = measure(source, predict, len(trials), with_auc=metric == "auc")
    signed_scores = {
        trial: METRICS[metric] * metrics[metric]
        for trial, metrics in zip(trials, trial_metrics)
    }
    return {
        f: signed_scores[None, 0]
        - fmean(signed_scores[f, shuffle_no] for shuffle_no in range(shuffles))
        for f in model.features
    }


def _evaluate_in_passes(
    source: BlockSource, requests: Mapping[int, ScoringRequest], with_auc: bool
) -> dict[int, Metrics]:
    """Evaluate the models, in several passes if they are large.

    Models with the same row selection stay in the same pass because they may share trees.
    """
    groups = [
        dict(group)
        for group in group_by_key(requests.items(), lambda item: item[1].rows).values()
    ]
    metrics = {}
    for group_indices in plan_passes(
        [IN_FLIGHT_COPIES * len(cloudpickle.dumps(group)) for group in groups]
    ):
        metrics |= _evaluate_single_pass(
            source,
            dict(item for idx in group_indices for item in groups[idx].items()),
            with_auc,
        )
    return metrics


def _evaluate_single_pass(
    source: BlockSource, requests: Mapping[int, ScoringRequest], with_auc: bool
) -> dict[int, Metrics]:
    read = source.read
    request_list = list(requests.values())

    def predict(
        block: Block, request_indices: Sequence[int]
    ) -> Iterator[tuple[int, Batch, np.ndarray]]:
        for rows, group in group_by_key(
            request_indices, lambda idx: request_list[idx].rows
        ).items():
            batch = read(block, rows)
            yield from (
                (idx, batch, request_list[idx].model.predict(batch)) for idx in group
            )

    return dict(zip(requests, measure(source, predict, len(request_list), with_auc)))
