"""Compute exact metrics for thousands of prediction columns without materializing them.

Counts and losses are simple sums, but AUC needs a global ordering of the scores. Each task range-partitions its
distinct scores, with their per-class weights, into bounded slices per column. Concordant pairs within a slice are
counted by the task that receives it, and pairs across slices by a window over the slice totals. The number of tasks
scales with the number of scores.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, percentile_approx, split

from foldwise.functions.keyed_draws import KeyedRandom
from foldwise.functions.values import CLASS_THRESHOLD
from foldwise.learning.data import BlockSource
from foldwise.learning.rows import Batch
from foldwise.operators.blocks import Block, plan_passes
from foldwise.operators.ordering import cumulative_window

SCORES_PER_SLICE = 2_000_000
SLICES_PER_TASK = 4

Metrics = dict[str, float]
# Takes a block and column indices, and yields (column index, scored rows, predictions) for each column.
PredictFn = Callable[[Block, Sequence[int]], Iterable[tuple[int, Batch, np.ndarray]]]

# Layout of the stats vector (tally): the weighted confusion matrix, two loss sums, and the total weight of
# concordant (correctly ranked) positive-negative pairs.
_TN, _FP, _FN, _TP, _SQUARED_ERROR, _LOG_LOSS, _ORDERED_PAIRS = _TALLY = range(7)
_CHUNK_SCHEMA = "column int, slice int, piece binary"
_SLICE_TOTALS_SCHEMA = "column bigint, slice bigint, negatives double, positives double, tally array<double>"
_SAMPLES_PER_SLICE = 4_096
_MIN_SCORES_PER_TASK = 200_000


class _WeightedScores(NamedTuple):
    """The scores of one class and their weights."""

    values: np.ndarray
    weights: np.ndarray

    @classmethod
    def merged(cls, parts: Iterable[_WeightedScores]) -> _WeightedScores:
        """Return distinct scores in ascending order with summed weights. Small integer weights avoid the argsort."""
        values, weights = map(np.concatenate, zip(*parts))
        if not len(values):
            return cls(values, weights)
        counts = np.clip(weights, 1, 255).astype(np.uint8)
        weights_are_counts = (
            counts.sum() < 2 * len(counts) and (counts == weights).all()
        )
        if weights_are_counts:
            values = np.sort(values.repeat(counts) if counts.max() > 1 else values)
        else:
            order = values.argsort()
            values = values.take(order)
            weights = weights.take(order)
        run_offsets = np.flatnonzero(
            np.concatenate([[True], values[1:] != values[:-1], [True]])
        )
        if not weights_are_counts:
            return cls(
                values.take(run_offsets[:-1]),
                np.add.reduceat(weights, run_offsets[:-1], dtype=float),
            )
        counts = np.diff(run_offsets)
        return cls(
            values.take(run_offsets[:-1]),
            counts.astype(np.min_scalar_type(counts.max())),
        )

    def cut_at(self, boundaries: Sequence[float]) -> Iterator[_WeightedScores]:
        split_indices = self.values.searchsorted(boundaries, "right")
        return map(
            _WeightedScores,
            np.split(self.values, split_indices),
            np.split(self.weights, split_indices),
        )


def measure(
    source: BlockSource, predict: PredictFn, columns: int, with_auc: bool = True
) -> list[Metrics]:
    """Compute weighted metrics for each prediction column. Undefined metrics are NaN."""
    n_slices = max(math.ceil(source.entries / SCORES_PER_SLICE), 1)
    stats: dict[int, np.ndarray] = {}
    for pass_columns in plan_passes([8 * len(_TALLY) * n_slices] * columns):
        stats |= (
            _aggregate_ranked_stats(source, predict, pass_columns, n_slices)
            if with_auc
            else _aggregate_stats(source, predict, pass_columns)
        )
    column_metrics = (
        _compute_metrics(stats.get(column, np.zeros(len(_TALLY))))
        for column in range(columns)
    )
    return [
        metrics if with_auc else metrics | {"auc": math.nan}
        for metrics in column_metrics
    ]


def _aggregate_stats(
    source: BlockSource, predict: PredictFn, columns: Sequence[int]
) -> dict[int, np.ndarray]:
    def compute_block_stats(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        return (
            (column, _compute_stats(*_select_scored_rows(batch, scores)))
            for column, batch, scores in predict(block, columns)
        )

    return source.table.add_up(compute_block_stats, 8 * len(_TALLY) * len(columns))


def _aggregate_ranked_stats(
    source: BlockSource, predict: PredictFn, columns: Sequence[int], n_slices: int
) -> dict[int, np.ndarray]:
    boundaries = (
        _estimate_slice_boundaries(source, predict, columns, n_slices)
        if n_slices > 1
        else {}
    )

    def build_chunks(blocks: Iterator[Block]) -> Iterator[tuple]:
        buffer, n_buffered = {}, 0
        for block in blocks:
            for column, batch, prediction in predict(block, columns):
                scores, label, weight = _select_scored_rows(batch, prediction)
                class_indices = np.flatnonzero(label != 1), np.flatnonzero(label == 1)
                by_class = (
                    _WeightedScores(scores.take(indices), weight.take(indices))
                    for indices in class_indices
                )
                buffer.setdefault(column, []).append(
                    (_compute_stats(scores, label, weight), *by_class)
                )
                if (n_buffered := n_buffered + len(scores)) >= SCORES_PER_SLICE:
                    yield from _emit_slices(buffer, boundaries)
                    buffer, n_buffered = {}, 0
        yield from _emit_slices(buffer, boundaries)

    chunks_df = source.table.map_partitions(build_chunks, _CHUNK_SCHEMA)
    max_scores = len(columns) * source.entries
    parallelism = min(
        chunks_df.sparkSession.sparkContext.defaultParallelism,
        max_scores // _MIN_SCORES_PER_TASK,
    )
    n_partitions = min(
        max(1, parallelism, math.ceil(max_scores / SCORES_PER_SLICE / SLICES_PER_TASK)),
        len(columns) * n_slices,
    )
    partitioned_df = chunks_df.repartitionById(
        n_partitions, (col("column") - columns[0]) * n_slices + col("slice")
    )
    slice_totals_df = partitioned_df.sortWithinPartitions("column", "slice").mapInArrow(
        _aggregate_slices, _SLICE_TOTALS_SCHEMA
    )
    return {
        column: np.array(stats)
        for column, *stats in _aggregate_columns(slice_totals_df).collect()
    }


def _emit_slices(
    buffer: Mapping[int, Sequence[tuple]], boundaries: Mapping[int, np.ndarray]
) -> Iterator[tuple]:
    """Yield one row per column and non-empty slice. The first slice is always emitted and carries the stats."""
    for column, parts in buffer.items():
        partial_stats, *class_parts = zip(*parts)
        class_slices = (
            _WeightedScores.merged(scores).cut_at(boundaries.get(column, []))
            for scores in class_parts
        )
        for slice_no, (negatives, positives) in enumerate(zip(*class_slices)):
            if not slice_no or len(negatives.values) or len(positives.values):
                yield column, slice_no, pickle.dumps(
                    (0 if slice_no else sum(partial_stats), negatives, positives)
                )


def _aggregate_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per slice, including its concordant pairs. Only one slice is held in memory at a time."""
    chunks = (
        row
        for batch in batches
        for row in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2])
    )
    for (column, slice_no), slice_chunks in groupby(chunks, itemgetter(0, 1)):
        partial_stats, *class_parts = zip(
            *(pickle.loads(payload.as_buffer()) for _, _, payload in slice_chunks)
        )
        negatives, positives = map(_WeightedScores.merged, class_parts)
        cum_negatives = np.cumulative_sum(
            negatives.weights, dtype=float, include_initial=True
        )
        n_below = negatives.values.searchsorted(positives.values)
        n_at_or_below = n_below + (
            np.append(negatives.values, np.nan).take(n_below) == positives.values
        )
        stats = sum(partial_stats, np.zeros(len(_TALLY)))
        stats[_ORDERED_PAIRS] = (
            positives.weights
            @ (cum_negatives.take(n_below) + cum_negatives.take(n_at_or_below))
            / 2
        )
        class_weights = {
            "negatives": [cum_negatives[-1]],
            "positives": [positives.weights.sum(dtype=float)],
        }
        yield pa.record_batch(
            {"column": [column], "slice": [slice_no], **class_weights, "tally": [stats]}
        )


def _aggregate_columns(slice_totals_df: DataFrame) -> DataFrame:
    """Aggregate the slice totals into one row of stats per prediction column."""
    additive_stats = (F.sum(col("tally")[i]) for i in range(_ORDERED_PAIRS))
    return (
        slice_totals_df.withColumn(
            "at_or_below",
            F.sum("negatives").over(cumulative_window(["column"], ["slice"])),
        )
        .groupBy("column")
        .agg(
            *additive_stats,
            expr(
                f"sum(tally[{_ORDERED_PAIRS}] + positives * (at_or_below - negatives))"
            ),
        )
    )


def _estimate_slice_boundaries(
    source: BlockSource, predict: PredictFn, columns: Sequence[int], n_slices: int
) -> Mapping[int, np.ndarray]:
    """Estimate score quantiles from a sample of each block. Boundaries only affect load balancing, not the metrics."""
    stride = SCORES_PER_SLICE // _SAMPLES_PER_SLICE + 1

    def sample_scores(block: Block) -> Iterator[tuple]:
        indices = np.flatnonzero(
            KeyedRandom.of(block["hash"], "probes").states % np.uint64(stride) == 0
        )
        if len(indices):
            for column, _, prediction in predict(
                {name: array[..., indices] for name, array in block.items()}, columns
            ):
                yield column, prediction[~np.isnan(prediction)]

    sample_df = source.table.flat_map(
        sample_scores, "column int, scores array<double>"
    ).select("column", explode("scores"))
    probabilities = split(
        lit(" ".join(str(i / n_slices) for i in range(1, n_slices))), " "
    ).cast("array<double>")
    quantiles = (
        sample_df.groupBy("column")
        .agg(percentile_approx("col", probabilities, 100 * n_slices))
        .collect()
    )
    return {column: np.array(boundaries) for column, boundaries in quantiles}


def _select_scored_rows(
    batch: Batch, prediction: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    is_missing = np.isnan(prediction)
    indices = np.flatnonzero(~is_missing) if is_missing.any() else slice(None)
    return (
        prediction[indices],
        batch.label[indices],
        (batch.weight * batch.count)[indices],
    )


def _compute_stats(
    scores: np.ndarray, label: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    is_positive = label == 1
    stats = np.bincount(
        2 * is_positive + (scores >= CLASS_THRESHOLD), weight, len(_TALLY)
    ).astype(float, copy=False)
    stats[_SQUARED_ERROR] = weight @ np.square(label - scores)
    stats[_LOG_LOSS] = -weight @ np.log(
        np.maximum(np.abs(~is_positive - scores), 1e-15)
    )
    return stats


def _compute_metrics(tally: np.ndarray) -> Metrics:
    tn, fp, fn, tp, squared_error, log_loss, concordant_pairs = tally
    n = tn + fp + fn + tp
    with np.errstate(invalid="ignore"):
        metrics = {
            "n": n,
            "n_positive": tp + fn,
            "auc": concordant_pairs / ((tp + fn) * (tn + fp)),
            "accuracy": (tp + tn) / n,
            "kappa": 2
            * (tp * tn - fp * fn)
            / ((tp + fp) * (fp + tn) + (tp + fn) * (fn + tn)),
            "sensitivity": tp / (tp + fn),
            "specificity": tn / (tn + fp),
            "balanced_accuracy": (tp / (tp + fn) + tn / (tn + fp)) / 2,
            "log_loss": log_loss / n,
            "rmse": np.sqrt(squared_error / n),
        }
    return {name: float(value) for name, value in metrics.items()}
