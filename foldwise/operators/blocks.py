"""Distributed array sums, for model fits that need thousands of aggregates per pass.

A gradient for each of several hundred models, or a histogram for each node of a forest, is too wide
for SQL aggregates. Instead, rows are cached as blocks of NumPy columns, each task computes partial
sums over its own blocks, and Spark shuffles and merges the partial sums by key.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.runtime import materialize, freeze_worker_gc, ship_package

Block = dict[Any, np.ndarray]
BlockSummariser = Callable[[Block], Iterable[tuple[int, np.ndarray]]]

# Memory budget for one task's sums; callers that exceed it split their keys across several passes.
TASK_BYTES = 256 * 2**20
# Approximate number of copies made of a pass's payload while it is sent to the tasks.
IN_FLIGHT_COPIES = 8
# Partial sums are collected directly to the driver only if their total size is within this limit.
COLLECT_BYTES = 16 * 2**20
# Maximum partial sums per key that one task merges before another tree aggregation level is added.
FAN_IN = 512
# Each block has a fixed overhead, so packed blocks are filled until they reach either threshold.
BLOCK_ROWS, BLOCK_BYTES = 40_000, 8 * 2**20

_KEY_VALUE_SCHEMA = "key bigint, value binary"
_KEY_VALUE_ARROW_SCHEMA = pa.schema({"key": pa.int64(), "value": pa.binary()})
_ROWS_PER_BATCH = 128
_BYTES_PER_BATCH = 4 * 2**20


def plan_passes(sizes: Sequence[int]) -> Iterator[range]:
    """Split keys into consecutive ranges that fit in ``TASK_BYTES``, given the byte size of each key's sum."""
    start, used_bytes = 0, 0
    for index, size in enumerate(sizes):
        if used_bytes and used_bytes + size > TASK_BYTES:
            yield range(start, index)
            start, used_bytes = index, 0
        used_bytes += size
    if start < len(sizes):
        yield range(start, len(sizes))


def buffer_batches(
    batches: Iterable[pa.RecordBatch | pa.Array], rows: int, size: int
) -> Iterator[list]:
    """Buffer consecutive batches, flushing whenever the buffer reaches ``rows`` rows or ``size`` bytes."""
    buffer, buffered_rows, buffered_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows = buffered_rows + len(batch)
        buffered_bytes = buffered_bytes + batch.nbytes
        if buffered_rows >= rows or buffered_bytes >= size:
            yield buffer
            buffer, buffered_rows, buffered_bytes = [], 0, 0
    if buffer:
        yield buffer


class BlockTable:
    """A cached DataFrame with one serialised block per row. Lost blocks are recomputed from their lineage."""

    def __init__(self, blocks_df: DataFrame, num_partitions: int):
        self._blocks = blocks_df.persist()
        self.partitions = num_partitions

    @classmethod
    def pack(
        cls,
        df: DataFrame,
        layout: Mapping[Any, str | Sequence[str]],
        num_partitions: int | None = None,
    ) -> BlockTable:
        """Pack numeric columns into blocks. ``layout`` maps each array name to a column or a list of columns.

        A list produces a 2-D array with one row per listed column. Nulls become NaN.
        """
        num_partitions = (
            df.rdd.getNumPartitions() if num_partitions is None else num_partitions
        )
        return cls.of_batches(
            df, lambda batch: build_block(batch, layout), num_partitions, BLOCK_ROWS
        )

    @classmethod
    def of_batches(
        cls,
        df: DataFrame,
        build_fn: Callable[[pa.RecordBatch], Block],
        num_partitions: int,
        rows: int = 1,
    ) -> BlockTable:
        """Build blocks without a shuffle, combining Arrow batches until they reach ``rows`` rows or ``BLOCK_BYTES``."""
        ship_package(df.sparkSession)

        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _serialize_block(build_fn(pa.concat_batches(chunk)))
                for chunk in buffer_batches(batches, rows, BLOCK_BYTES)
            )

        return cls(df.mapInArrow(to_blocks, "block binary"), num_partitions)

    @classmethod
    def of_groups(
        cls,
        df: DataFrame,
        by: str,
        build_fn: Callable[[pa.Table], Block],
        num_partitions: int,
    ) -> BlockTable:
        """Build one block per integer group ID in ``by``. The caller must ensure that every group is small."""
        ship_package(df.sparkSession)

        def to_block(group: pa.Table) -> pa.Table:
            return pa.Table.from_batches([_serialize_block(build_fn(group))])

        partitioned_df = df.withColumn(by, col(by).cast("int")).repartitionById(
            num_partitions, by
        )
        return cls(
            partitioned_df.groupBy(by).applyInArrow(to_block, "block binary"),
            num_partitions,
        )

    def updated(self, update_fn: Callable[[Block], Block]) -> BlockTable:
        """Return a new table with ``update_fn`` applied to each block, checkpointed to truncate the lineage."""

        def update_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (_serialize_block(update_fn(block)) for block in _blocks(batches))

        return BlockTable(
            materialize(self._blocks.mapInArrow(update_blocks, "block binary")),
            self.partitions,
        )

    def flat_map(
        self, func: Callable[[Block], Iterable[tuple]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows as a DataFrame."""
        return self.map_partitions(
            lambda blocks: (row for block in blocks for row in func(block)), schema
        )

    def map_partitions(
        self, func: Callable[[Iterator[Block]], Iterable[tuple]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each partition's blocks and return the resulting rows as a DataFrame."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = func(_blocks(batches))
            return (
                pa.record_batch(list(map(list, zip(*chunk))), arrow_schema)
                for chunk in batched(rows, _ROWS_PER_BATCH)
            )

        return self._blocks.mapInArrow(process_partition, schema)

    def add_up(
        self,
        summarise: BlockSummariser,
        size: int,
        finalize: Callable[[int, np.ndarray], Any] | None = None,
    ) -> dict[int, Any]:
        """Sum the arrays that ``summarise`` yields by key, across all blocks, in a single pass.

        ``size`` is the combined size in bytes of one array per key. ``finalize`` reduces a key's total
        to the final result; for large sums it runs on the executors, in the merge tasks.
        """
        finalize = finalize or (lambda key, total: total)
        pickled_fns = cloudpickle.dumps((summarise, finalize))

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            summarise_fn = pickle.loads(pickled_fns)[0]
            totals = _sum_by_key(
                item for block in _blocks(batches) for item in summarise_fn(block)
            )
            return _to_key_value_batches(
                (key, _encode_sparse(totals.pop(key))) for key in list(totals)
            )

        def merge_and_finalize(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            finalize_fn = pickle.loads(pickled_fns)[1]
            return _to_key_value_batches(
                (key, finalize_fn(key, total))
                for key, total in _merge_sorted_partials(batches)
            )

        partials_df = self._blocks.mapInArrow(compute_partial_sums, _KEY_VALUE_SCHEMA)
        if self.partitions <= FAN_IN and self.partitions * size <= COLLECT_BYTES:
            return {
                key: finalize(key, total)
                for key, total in _merge_partials(partials_df.collect()).items()
            }
        num_tasks = min(
            self.partitions, partials_df.sparkSession.sparkContext.defaultParallelism
        )
        num_tasks = max(
            num_tasks, math.ceil(self.partitions * min(size / TASK_BYTES, 1))
        )
        partials_per_key = self.partitions
        while partials_per_key > FAN_IN:
            partials_per_key = math.ceil(partials_per_key / FAN_IN)
            bucketed_df = partials_df.withColumn(
                "group", spark_partition_id() % partials_per_key
            )
            shuffled_df = bucketed_df.repartition(num_tasks, "key", "group").drop(
                "group"
            )
            partials_df = shuffled_df.sortWithinPartitions("key").mapInArrow(
                _combine_partial_batches, _KEY_VALUE_SCHEMA
            )
        result_df = (
            partials_df.repartition(num_tasks, "key")
            .sortWithinPartitions("key")
            .mapInArrow(merge_and_finalize, _KEY_VALUE_SCHEMA)
        )
        return {key: pickle.loads(value) for key, value in result_df.collect()}

    def release(self) -> None:
        self._blocks.unpersist()

    def __enter__(self) -> BlockTable:
        return self

    def __exit__(self, *exc_info) -> None:
        self.release()


def build_block(
    rows: pa.RecordBatch | pa.Table, layout: Mapping[Any, str | Sequence[str]]
) -> Block:
    return {name: _columns_to_array(rows, columns) for name, columns in layout.items()}


def _columns_to_array(
    batch: pa.RecordBatch | pa.Table, columns: str | Sequence[str]
) -> np.ndarray:
    if not isinstance(columns, str):
        return np.array(
            [_columns_to_array(batch, column) for column in columns]
        ).reshape(len(columns), batch.num_rows)
    values = batch[columns].to_numpy(zero_copy_only=False)
    if values.dtype.kind == "i" and values.min() >= 0:
        return values.astype(np.min_scalar_type(values.max()))
    return values


def _serialize_block(block: Block) -> pa.RecordBatch:
    return pa.record_batch({"block": pa.array([pickle.dumps(block)], pa.binary())})


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    freeze_worker_gc()
    return (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch["block"]
    )


def _to_key_value_batches(
    values: Iterable[tuple[int, Any]],
) -> Iterator[pa.RecordBatch]:
    """Serialise key-value pairs in small batches, so that a task never holds a second copy of all its sums."""
    keys, pickled, batch_bytes = [], [], 0
    for key, value in values:
        keys.append(key)
        pickled.append(pickle.dumps(value))
        if (batch_bytes := batch_bytes + len(pickled[-1])) >= _BYTES_PER_BATCH:
            yield pa.record_batch([keys, pickled], _KEY_VALUE_ARROW_SCHEMA)
            keys, pickled, batch_bytes = [], [], 0
    if keys:
        yield pa.record_batch([keys, pickled], _KEY_VALUE_ARROW_SCHEMA)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Buffer]]:
    for batch in batches:
        yield from zip(
            batch["key"].to_pylist(),
            (payload.as_buffer() for payload in batch["value"]),
        )


def _sum_by_key(items: Iterable[tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    totals: dict[int, np.ndarray] = {}
    for key, array in items:
        if key in totals:
            totals[key] += array
        else:
            totals[key] = np.array(array, float, order="C")
    return totals


def _encode_sparse(total: np.ndarray) -> tuple[tuple[int, ...], bytes, bytes]:
    """Encode an array as its shape, a bitmask and its non-zero values, since histograms are mostly zeros."""
    nonzero_mask = total != 0
    return (
        total.shape,
        np.packbits(nonzero_mask).tobytes(),
        total[nonzero_mask].tobytes(),
    )


def _merge_partials(partials: Iterable[tuple[int, bytes]]) -> dict[int, np.ndarray]:
    totals: dict[int, np.ndarray] = {}
    for key, value in partials:
        shape, bitmask, nonzero_values = pickle.loads(value)
        if key not in totals:
            totals[key] = np.zeros(shape)
        indices = (
            np.unpackbits(np.frombuffer(bitmask, np.uint8)).view(bool).nonzero()[0]
        )
        totals[key].reshape(-1)[indices] += np.frombuffer(nonzero_values)
    return totals


def _merge_sorted_partials(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Merge partial sums that are sorted by key, yielding one key's total at a time."""
    return (
        (key, _merge_partials(group)[key])
        for key, group in groupby(_pairs(batches), itemgetter(0))
    )


def _combine_partial_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _to_key_value_batches(
        (key, _encode_sparse(total)) for key, total in _merge_sorted_partials(batches)
    )
