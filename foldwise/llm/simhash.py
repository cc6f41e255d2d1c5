"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from xxhash import xxh64_intdigest

from foldwise.llm.components import connected_components
from foldwise.llm.frames import (
    filter_kept_rows,
    row_key,
    salted_left_join,
    as_utf8_bytes,
    with_computed,
)
from foldwise.llm.hamming_trie import SUBTREE_SIZE, find_similarity_edges
from foldwise.llm.texts import NOT_SPACE, TextBuffer, concat_ranges
from foldwise.runtime import materialize

# Matches the seed of Spark's xxhash64, so shingle hashes are identical in Spark SQL.
HASH_SEED = 42

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def with_fingerprint(
    docs: DataFrame, shingle_words: int = 3, text_column: str = "text"
) -> DataFrame:
    """Add a long ``fingerprint`` column in which a bit is set if it is set in over half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace and A-Z are lowercased. Shingles are weighted by frequency. A text shorter
    than ``shingle_words`` forms a single shingle; a null text or one without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive.")
    return with_computed(
        docs,
        lambda texts: [_compute_fingerprints(texts, shingle_words)],
        [as_utf8_bytes(text_column)],
        "fingerprint long",
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = TextBuffer.of(texts).lowered().words(NOT_SPACE).single_spaced()
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    row_ids = np.repeat(np.arange(len(texts)), shingle_counts)
    first_word = concat_ranges(words.offsets[:-1], shingle_counts)
    last_word = np.minimum(first_word + shingle_words, words.offsets[row_ids + 1]) - 1
    data = words.data
    byte_ranges = zip(words.starts[first_word].tolist(), words.ends[last_word].tolist())
    hashes = np.array(
        [xxh64_intdigest(data[start:end], HASH_SEED) for start, end in byte_ranges],
        "<u8",
    )
    bit_counts = [
        np.bincount(256 * row_ids + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    subtree_size: int = SUBTREE_SIZE,
) -> DataFrame:
    """Return one row per document with its id, ``row_key``, ``fingerprint``, ``component_id`` and ``kept`` flag.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the connected component, and that document is kept. Fingerprints are deduplicated before the
    search. ``subtree_size`` limits the search work per task and does not affect the result.

    Null texts and texts without words have fingerprint 0 and are matched like any other. Null ids sort last.
    Duplicate rows all get the same result. Empty input returns no rows. Columns other than the id and text
    are not read, regardless of their names.
    """
    keyed_df = docs.select(
        row_key(id_column, text_column).alias("row_key"),
        as_utf8_bytes(text_column).alias("text"),
    )
    fingerprints_df = materialize(
        with_fingerprint(keyed_df, shingle_words).drop("text")
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("row_key").alias("first"))
    )
    components_df = connected_components(
        find_similarity_edges(
            distinct_df.select("fingerprint"), max_distance, subtree_size
        )
    )

    clustered_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    clustered_df = materialize(
        clustered_df.withColumn("root", coalesce("root", "fingerprint"))
    )
    canonical_df = clustered_df.groupBy("root").agg(F.min("first").alias("keeper"))
    canonical_lookup_df = salted_left_join(
        clustered_df, canonical_df, "root", "fingerprint"
    ).select("fingerprint", "keeper")
    return salted_left_join(
        fingerprints_df, canonical_lookup_df, "fingerprint", "row_key"
    ).select(
        col("row_key.id").alias(id_column),
        "row_key",
        "fingerprint",
        col("keeper.id").alias("component_id"),
        (col("keeper") == col("row_key")).alias("kept"),
    )


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per component found by ``find_near_duplicates``, with all columns unchanged."""
    dedup_results_df = find_near_duplicates(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return filter_kept_rows(docs, dedup_results_df, id_column, text_column)
