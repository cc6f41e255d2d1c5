"""Shared logic for both repeated-passage deduplicators: bucketing windows and joining spans back to documents.

A window is a fixed number of consecutive tokens (bytes or words). Its anchor is the position of its
minimum-hash n-gram (the minimizer), so identical windows have the same anchor offset. Consecutive windows
that share an anchor form an excerpt, and only excerpts are shuffled. This shuffles about three times the text
size, whereas shuffling individual windows would multiply it by the window length.

Excerpts are shuffled as compressed payloads, one per target task. When there are many buckets, each task
receives several, separates them with a local Spark sort that can spill to disk, and searches them sequentially.
This keeps payloads large and the task count low while holding only one bucket in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.llm.frames import (
    column,
    split_batches_by_size,
    row_key,
    unique_column_name,
    as_utf8_bytes,
    with_computed,
    join_row_results,
)
from foldwise.llm.spans import SPAN_BYTES, SPANS_TYPE, Spans
from foldwise.llm.texts import TextBuffer
from foldwise.runtime import materialize, ship_package

BUCKET_BYTES = 24 * 2**20
EXCERPT_BYTES_PER_TEXT_BYTE = 3
# Tasks process multiple buckets once the bucket count exceeds both this value and twice the core count.
ENOUGH_TASKS = 256
MAX_BUCKETS_PER_TASK = 128

_PAYLOAD_BATCH_BYTES = 16 * 2**20
_PAYLOAD_SCHEMA = "address int, parcel binary"


@dataclass(frozen=True)
class AnchorRuns:
    """Runs of windows that share an anchor, stored as a text index and chunk-relative token positions."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


@dataclass(frozen=True)
class Excerpts:
    """A batch of excerpts, where excerpt ``k`` is ``data[first_byte[k]:last_byte[k]]`` and covers tokens ``spans[k]``."""

    spans: Spans
    data: bytes
    first_byte: np.ndarray
    last_byte: np.ndarray
    bucket: np.ndarray
    mark: np.ndarray


@dataclass(frozen=True)
class BucketMatches:
    """Search results for one bucket, as token offsets within its excerpts.

    ``shared`` has one span per distinct window that may also occur in other buckets, and ``names`` holds
    the binary key used to match each of those windows across buckets.
    """

    repeated: Spans
    shared: Spans
    names: list[bytes]


def group_windows_by_anchor(
    gram_hashes: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> AnchorRuns:
    """Group each text's windows by anchor. Only the upper 32 hash bits are compared; ties go to the first n-gram."""
    eligible_rows = np.flatnonzero(np.diff(offsets) >= window)
    if not len(eligible_rows):
        return AnchorRuns(*np.zeros((4, 0), np.int64))
    minimizers = gram_hashes & np.uint64(0xFFFFFFFF << 32)
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    grams_covered = 1
    grams_in_window = window - gram + 1
    while grams_covered < grams_in_window:
        step = min(grams_covered, grams_in_window - grams_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        grams_covered = grams_covered + step
    is_boundary = np.concatenate([[False], minimizers[1:] != minimizers[:-1], [False]])
    is_boundary[offsets[eligible_rows]] = is_boundary[
        offsets[eligible_rows + 1] - window + 1
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    row = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_one_text = boundaries[:-1] + window <= offsets[row + 1]
    start = boundaries[:-1][in_one_text]
    stop = boundaries[1:][in_one_text]
    return AnchorRuns(
        row[in_one_text],
        start,
        stop + window - 1,
        (minimizers[start] & 0xFFFFFFFF).astype(np.int64),
    )


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    ship_package(docs.sparkSession)
    key = row_key(id_column, text_column)
    salt = xxhash64(column(id_column))
    return docs.select(
        key.alias("row_key"),
        salt.alias("salt"),
        as_utf8_bytes(text_column).alias("text"),
    )


def choose_bucket_count(texts: DataFrame, text_bytes: int, bucket_bytes: int) -> int:
    """Return the bucket count needed to meet the target bucket size, with at least one bucket per core."""
    min_buckets = -(-EXCERPT_BYTES_PER_TEXT_BYTE * text_bytes // bucket_bytes)
    return max(min_buckets, texts.sparkSession.sparkContext.defaultParallelism)


def find_repeats(
    texts: DataFrame,
    buckets: int,
    deal: Callable[[TextBuffer, np.ndarray], Excerpts],
    search: Callable[[int, pa.Array, np.ndarray], BucketMatches],
) -> DataFrame:
    """Shuffle excerpts into buckets, search each bucket, and return spans as ``row_key``, ``start`` and ``end``.

    ``deal`` receives the texts and one salt per text. It must derive the bucket only from the excerpt and the
    salt, so that task retries partition identically. ``search`` receives a bucket's id, excerpts and marks.
    """
    span_fields = [texts.schema["row_key"], *StructType.fromDDL("start int, end int")]
    shuffle_schema = to_arrow_schema(
        StructType([*span_fields, *StructType.fromDDL("mark long, bucket int")])
    )
    shuffle_schema = shuffle_schema.append(pa.field("excerpt", pa.large_binary()))
    match_type = StructType([*span_fields, *StructType.fromDDL("name binary")])
    match_schema = to_arrow_schema(match_type)
    target_tasks = max(
        ENOUGH_TASKS, 2 * texts.sparkSession.sparkContext.defaultParallelism
    )
    num_tasks = -(-buckets // min(-(-buckets // target_tasks), MAX_BUCKETS_PER_TASK))

    def partition_excerpts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        combined = (
            _combine_duplicate_excerpts(
                chunk["row_key"],
                deal(TextBuffer.of(chunk["text"]), chunk["salt"].to_numpy()),
                shuffle_schema,
            )
            for chunk in split_batches_by_size(batches)
        )
        return (_pack_payloads(rows, num_tasks) for rows in _coalesce_batches(combined))

    def repack_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_payloads(rows, buckets)
            for rows in _coalesce_batches(
                part for _, part in _unpack_payloads(batches, shuffle_schema)
            )
        )

    def search_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, parts in groupby(
            _unpack_payloads(batches, shuffle_schema), itemgetter(0)
        ):
            rows = pa.concat_batches([part for _, part in parts])
            known_duplicates = rows.filter(rows["excerpt"].is_null())
            rows = rows.filter(rows["excerpt"].is_valid())
            yield pa.record_batch(
                [
                    *known_duplicates.columns[:3],
                    pa.nulls(len(known_duplicates), pa.binary()),
                ],
                match_schema,
            )
            matches = search(bucket, rows["excerpt"], rows["mark"].to_numpy())
            for spans, window_keys in (
                (matches.repeated, [None] * len(matches.repeated)),
                (matches.shared, matches.names),
            ):
                base = rows["start"].to_numpy()[spans.row]
                row_keys = rows["row_key"].take(spans.row)
                yield pa.record_batch(
                    [row_keys, base + spans.start, base + spans.end, window_keys],
                    match_schema,
                )

    payloads_df = texts.mapInArrow(partition_excerpts, _PAYLOAD_SCHEMA).repartitionById(
        num_tasks, "address"
    )
    if num_tasks < buckets:
        payloads_df = payloads_df.mapInArrow(
            repack_by_bucket, _PAYLOAD_SCHEMA
        ).sortWithinPartitions("address")
    matches_df = materialize(payloads_df.mapInArrow(search_buckets, match_type))
    # Each bucket emits a window key at most once, so the rows per key are bounded by the bucket count.
    buckets_per_key = count("*").over(Window.partitionBy("name"))
    cross_bucket_df = (
        matches_df.where("name IS NOT NULL")
        .withColumn("holders", buckets_per_key)
        .where("holders > 1")
        .drop("holders")
    )
    return matches_df.where("name IS NULL").unionByName(cross_bucket_df).drop("name")


def with_spans(
    docs: DataFrame, spans: DataFrame, name: str, id_column: str, text_column: str
) -> DataFrame:
    """Add an array column of each document's merged spans. The array size is bounded by the text length."""
    spans_column = unique_column_name(docs, "_spans")
    span = struct(
        col("start").cast("long").alias("start"), col("end").cast("long").alias("end")
    )
    grouped_df = spans.groupBy("row_key").agg(collect_set(span).alias(spans_column))
    merged_df = with_computed(
        grouped_df,
        lambda span_lists: [Spans.of(span_lists).merged().to_arrow(len(span_lists))],
        [col(spans_column)],
        f"{spans_column} {SPANS_TYPE}",
    )
    joined_df = join_row_results(
        docs,
        merged_df,
        id_column,
        text_column,
        SPAN_BYTES * size(spans_column).cast("long"),
    )
    return joined_df.withColumn(
        name, coalesce(spans_column, array().cast(SPANS_TYPE))
    ).drop(spans_column)


def _combine_duplicate_excerpts(
    keys: pa.Array, excerpts: Excerpts, schema: pa.Schema
) -> pa.RecordBatch:
    """Deduplicate excerpts per bucket before the shuffle, keeping the first occurrence.

    Every occurrence of a duplicate, including the first, is also emitted as a repeated span with a null excerpt.
    """
    spans = excerpts.spans
    bucket = excerpts.bucket
    data = excerpts.data
    first_seen: dict[tuple[int, bytes], int] = {}
    indexed_excerpts = enumerate(
        zip(bucket.tolist(), excerpts.first_byte.tolist(), excerpts.last_byte.tolist())
    )
    first_idx = np.array(
        [
            first_seen.setdefault((bucket_id, data[start:end]), i)
            for i, (bucket_id, start, end) in indexed_excerpts
        ],
        np.int64,
    )
    counts = np.bincount(first_idx, minlength=len(first_idx))
    distinct_idx = np.flatnonzero(counts)
    is_duplicate = counts[first_idx] > 1

    row_bucket_keys, key_idx = np.unique(
        spans.row[is_duplicate] * 2**32 + bucket[is_duplicate], return_inverse=True
    )
    duplicate_spans = Spans(
        key_idx, spans.start[is_duplicate], spans.end[is_duplicate]
    ).merged()
    duplicate_rows, duplicate_buckets = np.divmod(
        row_bucket_keys[duplicate_spans.row], 2**32
    )
    columns = [
        keys.take(np.append(spans.row[distinct_idx], duplicate_rows)),
        np.append(spans.start[distinct_idx], duplicate_spans.start),
        np.append(spans.end[distinct_idx], duplicate_spans.end),
        np.append(
            excerpts.mark[distinct_idx], np.zeros(len(duplicate_spans), np.int64)
        ),
        np.append(bucket[distinct_idx], duplicate_buckets),
        [excerpt for _, excerpt in first_seen] + [None] * len(duplicate_spans),
    ]
    return pa.record_batch(columns, schema)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _PAYLOAD_BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_payloads(rows: pa.RecordBatch, num_partitions: int) -> pa.RecordBatch:
    """Pack rows into one compressed payload per partition.

    Zstandard compresses prose to about half the size that the default shuffle codec does.
    """
    partition_ids = rows["bucket"].to_numpy() % num_partitions
    order = np.argsort(partition_ids, kind="stable")
    distinct_ids, starts = np.unique(partition_ids[order], return_index=True)
    rows, compressor = rows.take(order), zstandard.ZstdCompressor(level=1)
    payloads = [
        compressor.compress(rows[start:stop].serialize())
        for start, stop in pairwise([*starts, len(rows)])
    ]
    return pa.record_batch(
        {"address": distinct_ids, "parcel": pa.array(payloads, pa.binary())}
    )


def _unpack_payloads(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the partition id and decompressed rows of each payload."""
    for batch in batches:
        for partition_id, payload in zip(batch["address"].to_pylist(), batch["parcel"]):
            yield partition_id, pa.ipc.read_record_batch(
                pa.py_buffer(zstandard.decompress(payload.as_py())), schema
            )
