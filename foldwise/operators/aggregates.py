"""User-defined aggregates in plain Python that scale to groups of any size.

A grouped pandas UDF loads a whole group into one task. An ``Aggregate`` instead defines how to initialise, update,
merge and finalise a state. Each task pre-aggregates its own partition; only the partial states are shuffled, and
they are merged in two stages so that no task receives a state from every other task.
"""

from __future__ import annotations

import math
import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched, groupby
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.functions.sql_text import quote_identifier
from foldwise.runtime import ship_package

GroupKey = tuple
# Splits a batch into (group key, arguments for ``Aggregate.add``) pairs.
BatchMapper = Callable[[pa.RecordBatch], Iterable[tuple[GroupKey, Sequence]]]

# A task flushes its partial states once it holds this many keys.
MAX_OPEN_STATES = 20_000
# Number of tasks whose partial states are combined in the first merge stage.
FAN_IN = 512

_ROWS_PER_BATCH = 32


class Aggregate(ABC):
    """A mergeable aggregate with bounded state. The result must not depend on row order or partitioning.

    A state is any picklable value. ``add`` and ``merge`` may mutate their first argument.
    """

    # DDL schema of the result. If it has multiple columns, ``finish`` returns a tuple.
    returns: ClassVar[str] = "value double"

    @abstractmethod
    def start(self) -> Any:
        """Return the initial, empty state."""

    @abstractmethod
    def add(self, state: Any, *columns: np.ndarray) -> Any:
        """Return the state updated with a batch of rows, given as one array per input column."""

    @abstractmethod
    def merge(self, state: Any, other: Any) -> Any:
        """Merge two partial states and return the combined state."""

    def finish(self, state: Any) -> Any:
        """Return the final result for a state. None maps to null."""
        return state


def aggregate_groups(
    df: DataFrame,
    by: Sequence[str],
    inputs: Sequence[Column | str],
    aggregate: Aggregate,
) -> DataFrame:
    """Apply ``aggregate`` and return one row per group. Null keys form a group; null numeric inputs become NaN."""
    keys = [f"_key_{i}" for i in range(len(by) + 1)]
    input_cols = [f"_input_{i}" for i in range(len(inputs))]
    projected_df = df.select(lit(0), *map(quote_identifier, by), *inputs).toDF(
        *keys, *input_cols
    )

    def split_by_key(batch: pa.RecordBatch) -> Iterator[tuple[GroupKey, Sequence]]:
        arrays = [batch[name].to_numpy(zero_copy_only=False) for name in input_cols]
        indexed = pa.table(batch.select(keys)).append_column(
            "_row", [np.arange(len(batch))]
        )
        groups = indexed.group_by(keys, use_threads=False).aggregate([("_row", "list")])
        for key, row_indices in zip(
            _iter_group_keys(groups.select(keys)), groups["_row_list"]
        ):
            yield key, [array.take(row_indices.values.to_numpy()) for array in arrays]

    result_df = aggregate_by_mapper(
        projected_df, split_by_key, projected_df.select(keys).schema, aggregate
    ).drop(keys[0])
    return result_df.toDF(*by, *result_df.columns[len(by) :])


def aggregate_by_mapper(
    df: DataFrame, pieces: BatchMapper, keys: StructType | str, aggregate: Aggregate
) -> DataFrame:
    """Like ``aggregate_groups``, for groups that overlap or have no key column, such as resamples or tiles."""
    result_schema = StructType.fromDDL(aggregate.returns)
    finalize = (
        aggregate.finish
        if len(result_schema) > 1
        else lambda state: (aggregate.finish(state),)
    )
    return _run_aggregation(df, pieces, keys, aggregate, finalize, result_schema)


def collect_by_mapper(
    df: DataFrame, pieces: BatchMapper, keys: str, aggregate: Aggregate
) -> dict[GroupKey, Any]:
    """Collect each key's result to the driver. The key count must be bounded by configuration, not data size."""
    result_schema = StructType.fromDDL("result binary")
    result_df = _run_aggregation(
        df,
        pieces,
        keys,
        aggregate,
        lambda state: _serialize_state(aggregate.finish(state)),
        result_schema,
    )
    return {tuple(key): pickle.loads(result) for *key, result in result_df.collect()}


def _run_aggregation(
    df: DataFrame,
    pieces: BatchMapper,
    keys: StructType | str,
    aggregate: Aggregate,
    finalize: Callable[[Any], tuple],
    result_schema: StructType,
) -> DataFrame:
    ship_package(df.sparkSession)
    keys = StructType.fromDDL(keys) if isinstance(keys, str) else keys
    bucket_field, state_field = StructType.fromDDL("_team bigint, _state binary")

    def run_stage(
        input_df: DataFrame,
        states_of: Callable,
        result: Callable[[Any], tuple],
        *fields,
    ) -> DataFrame:
        schema = StructType([*keys, *fields]).toNullable()
        return input_df.mapInArrow(
            partial(_batches, states_of, result, to_arrow_schema(schema)), schema
        )

    def repartition_and_sort(states_df: DataFrame, *by: str) -> DataFrame:
        return (
            states_df.select(*by, "_state").repartition(*by).sortWithinPartitions(*by)
        )

    merge_states = partial(_merge_sorted_states, aggregate)
    partial_df = run_stage(
        df,
        partial(_build_partial_states, aggregate, pieces),
        _serialize_state,
        state_field,
    )
    bucketed_df = partial_df.withColumn(
        "_team", expr(f"spark_partition_id() DIV {FAN_IN}")
    )
    merged_df = run_stage(
        repartition_and_sort(bucketed_df, *keys.names, "_team"),
        merge_states,
        _serialize_state,
        bucket_field,
        state_field,
    )
    return run_stage(
        repartition_and_sort(merged_df, *keys.names),
        merge_states,
        finalize,
        *result_schema,
    )


def _build_partial_states(
    aggregate: Aggregate, pieces: BatchMapper, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[GroupKey, Any]]:
    states = {}
    for batch in batches:
        for key, columns in pieces(batch):
            states[key] = aggregate.add(
                states[key] if key in states else aggregate.start(), *columns
            )
        if len(states) >= MAX_OPEN_STATES:
            yield from states.items()
            states = {}
    yield from states.items()


def _merge_sorted_states(
    aggregate: Aggregate, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[GroupKey, Any]]:
    """Merge partial states by key. The input is sorted by key, so only one merged state is in memory at a time."""
    rows = (
        row
        for batch in batches
        for row in zip(_iter_group_keys(batch.drop_columns("_state")), batch["_state"])
    )
    for key, group in groupby(rows, lambda row: row[0]):
        yield key, reduce(
            aggregate.merge, (pickle.loads(state.as_buffer()) for _, state in group)
        )


def _batches(
    states_of: Callable,
    result: Callable[[Any], tuple],
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = ((*key, *result(state)) for key, state in states_of(batches))
    return (
        pa.record_batch(list(map(list, zip(*chunk))), schema)
        for chunk in batched(rows, _ROWS_PER_BATCH)
    )


def _iter_group_keys(table: pa.Table | pa.RecordBatch) -> Iterator[GroupKey]:
    """Iterate over key tuples, normalising NaNs to ``math.nan`` so that they match by identity in tuple comparisons."""
    return zip(
        *(
            [math.nan if value != value else value for value in column.to_pylist()]
            for column in table.columns
        )
    )


def _serialize_state(state: Any) -> tuple[bytes]:
    return (cloudpickle.dumps(state),)
