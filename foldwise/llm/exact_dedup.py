"""Exact deduplication: group documents by a 128-bit content hash, then compare the bytes within each group."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    md5,
    pmod,
    replace,
    struct,
    unhex,
    xxhash64,
)

from foldwise.llm.frames import column, filter_kept_rows, row_key, salted_left_join
from foldwise.runtime import materialize

WHITESPACE = " \t\n\x0b\x0c\r"

# Maximum number of slots in the prefilter of repeated hashes. It is broadcast so that most unique texts are
# never shuffled. A saturated filter lets more false positives through but does not change the result.
_HASH_SLOTS = 2**21


def remove_whitespace(text: Column) -> Column:
    for character in WHITESPACE:
        text = replace(text, lit(character))
    return text


def md5_bytes(content: Column) -> Column:
    return unhex(md5(content))


def find_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Callable[[Column], Column] | None = None,
    prefer: Callable[[Column], Column] | None = None,
    describe: Mapping[str, Callable[[Column], Column]] | None = None,
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Return one row per document with its id, ``row_key``, ``keep_id``, ``group_size`` and ``kept`` flag.

    Documents are duplicates if their content (the text after ``normalise``) is byte-identical; ``content_hash``
    collisions never merge groups. Each group keeps the document with the lowest ``prefer`` value for its text, if
    given, and then the smallest id. ``describe`` maps additional output columns to functions of the content.

    Null text is treated as empty, and null ids sort last. Every occurrence of a repeated row counts towards
    ``group_size`` and gets the same result.
    Empty input returns no rows. Other columns are ignored, regardless of their names.
    """
    text = coalesce(column(text_column), lit(""))
    key = row_key(id_column, text_column)
    preference = prefer(text) if prefer else lit(0)
    contents = docs.select(
        struct(preference.alias("preference"), key.alias("row_key")).alias("claim"),
        (normalise(text) if normalise else text).cast("binary").alias("content"),
    ).withColumn("hash", content_hash(col("content")))
    extra_columns = {
        name: function(col("content")) for name, function in (describe or {}).items()
    }
    hashed = materialize(contents.withColumns(extra_columns).drop("content"))

    slot = pmod(xxhash64("hash"), lit(_HASH_SLOTS))
    duplicate_slots = (
        hashed.groupBy("hash")
        .count()
        .filter("count > 1")
        .select(slot.alias("slot"))
        .distinct()
    )
    candidates = contents.join(
        broadcast(duplicate_slots), slot.eqNullSafe(col("slot")), "left_semi"
    )
    variant_count = count("*").over(Window.partitionBy("hash"))
    groups = materialize(
        _group_by_content(candidates)
        .drop("content")
        .withColumn("variants", variant_count)
    )

    results = salted_left_join(
        hashed,
        groups.filter("variants = 1 AND size > 1").drop("variants"),
        "hash",
        "claim",
    )
    colliding_hashes = groups.filter("variants > 1").select("hash").distinct()
    if not colliding_hashes.isEmpty():
        colliding_rows = materialize(
            contents.join(colliding_hashes, "hash", "left_semi")
        )
        resolved = salted_left_join(
            colliding_rows,
            _group_by_content(colliding_rows).drop("hash"),
            "content",
            "claim",
        )
        results = results.join(colliding_hashes, "hash", "left_anti")
        results = results.unionByName(
            resolved.withColumns(extra_columns).drop("content")
        )

    canonical = coalesce("keeper", "claim")
    return results.select(
        col("claim.row_key.id").alias(id_column),
        "claim.row_key",
        canonical["row_key"]["id"].alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (canonical == col("claim")).alias("kept"),
        *extra_columns,
    )


def drop_duplicate_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Callable[[Column], Column] | None = None,
    prefer: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Keep exactly one row per group found by ``find_duplicates``, leaving all columns unchanged."""
    return filter_kept_rows(
        docs,
        find_duplicates(docs, id_column, text_column, normalise, prefer),
        id_column,
        text_column,
    )


def _group_by_content(contents: DataFrame) -> DataFrame:
    """Return one row per distinct hash and content. With partial aggregation, a task shuffles each content once."""
    return contents.groupBy("hash", "content").agg(
        F.min("claim").alias("keeper"), count("*").alias("size")
    )
