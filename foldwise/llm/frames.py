"""Spark helpers for the text operators: Arrow UDFs over size-bounded chunks, and joins back to the documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from foldwise.functions.sql_text import quote_identifier
from foldwise.llm.texts import sizes_to_offsets
from foldwise.operators.joins import BROADCAST_BYTES
from foldwise.runtime import materialize, ship_package

# Working memory is tens of times the chunk size. A longer text gets its own chunk and is never split.
CHUNK_BYTES = 2**20

_ROW_KEY_BYTES = 64


def column(name: str) -> Column:
    return col(quote_identifier(name))


def as_utf8_bytes(name: str) -> Column:
    return column(name).cast("binary")


def row_key(id_column: str, text_column: str) -> Column:
    """Build a row key that tolerates null or duplicate ids; only rows with the same id and text share a key.

    Keys sort by id, nulls last.
    """
    identifier = column(id_column)
    text_hash = xxhash64(column(text_column), isnull(column(text_column)))
    return struct(
        isnull(identifier).alias("unnamed"),
        identifier.alias("id"),
        text_hash.alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {existing.lower() for existing in df.columns}
    while name in existing_names:
        name += "_"
    return name


def chunk_slices(values: pa.Array, max_size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of texts or lists totalling at most ``max_size`` bytes or elements, or one oversized value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = sizes_to_offsets(pc.fill_null(lengths, 0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks bounded by the size of their ``text`` column."""
    for batch in batches:
        for rows in chunk_slices(batch["text"], max_size):
            yield batch[rows]


def with_computed(
    df: DataFrame,
    compute: Callable[..., Sequence],
    inputs: Sequence[Column],
    output_schema: str,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns declared in ``output_schema`` using an Arrow UDF, without a shuffle.

    ``compute`` takes one Arrow array per input and returns one array per output. It is called on chunks
    bounded by the size of the first input. Only the input columns are sent to the Python workers.
    """
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(output_schema)
    fields = list(to_arrow_type(schema))

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for rows in chunk_slices(arrays[0], chunk_size):
                results = compute(*(array[rows] for array in arrays))
                typed = [
                    _to_arrow_array(result, field.type)
                    for result, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(typed, fields=fields)

    # Mark the UDF nondeterministic so Catalyst does not evaluate it twice, for a filter and again for the projection.
    udf = arrow_udf(compute_batches, schema).asNondeterministic()
    input_struct = struct(
        *(value.alias(f"input_{position}") for position, value in enumerate(inputs))
    )
    struct_column = unique_column_name(df, "_computed")
    output_columns = {name: col(struct_column)[name] for name in schema.names}
    return (
        df.withColumn(struct_column, udf(input_struct))
        .withColumns(output_columns)
        .drop(struct_column)
    )


def _to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def salted_left_join(
    df: DataFrame, lookup: DataFrame, on: str, salt_by: str
) -> DataFrame:
    """Left-join ``lookup``, which has one row per join key, using salting to avoid skew from hot keys.

    The salt is derived from ``salt_by``, and each lookup row is replicated only to the salts that occur for its key.
    ``df`` is read twice, so it should be materialized.
    """
    num_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_column = unique_column_name(df, "_salt")
    salted = df.withColumn(salt_column, pmod(xxhash64(salt_by), lit(num_salts)))
    replicated = salted.select(on, salt_column).distinct().join(lookup, on)
    return salted.join(replicated, [on, salt_column], "left").drop(salt_column)


def broadcast_if_small(
    materialized: DataFrame, extra_row_bytes: Column | int = 0
) -> DataFrame:
    """Broadcast a table keyed by ``row_key`` if its estimated size allows, so that joining it shuffles no text."""
    id_bytes = coalesce(octet_length(col("row_key.id").cast("string")), lit(0))
    size = (
        materialized.agg(
            F.sum(id_bytes.cast("long") + _ROW_KEY_BYTES + extra_row_bytes)
        ).first()[0]
        or 0
    )
    return broadcast(materialized) if size <= BROADCAST_BYTES else materialized


def join_row_results(
    docs: DataFrame,
    results: DataFrame,
    id_column: str,
    text_column: str,
    result_bytes: Column,
) -> DataFrame:
    """Left-join ``results``, which has at most one row per ``row_key``; unmatched documents get nulls."""
    key = unique_column_name(docs, "_row_key")
    lookup = broadcast_if_small(materialize(results), result_bytes).withColumnRenamed(
        "row_key", key
    )
    return (
        docs.withColumn(key, row_key(id_column, text_column))
        .join(lookup, key, "left")
        .drop(key)
    )


def filter_kept_rows(
    docs: DataFrame, results: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return the documents whose ``row_key`` is flagged ``kept`` in ``results``, deduplicated by that key."""
    by_key = results.groupBy("row_key").agg(
        F.max("kept").alias("kept"), count("*").alias("repeats")
    )
    dropped_or_repeated = materialize(by_key.where("NOT kept OR repeats > 1"))
    key = unique_column_name(docs, "_row_key")
    keyed = docs.withColumn(key, row_key(id_column, text_column))
    lookup = broadcast_if_small(dropped_or_repeated).withColumnRenamed("row_key", key)
    filtered = keyed.join(lookup.select(key), key, "left_anti")
    if not dropped_or_repeated.where("kept").isEmpty():
        filtered = filtered.unionByName(
            keyed.join(
                lookup.where("kept").select(key), key, "left_semi"
            ).dropDuplicates([key])
        )
    return filtered.drop(key)
