"""Detect benchmark contamination in training documents, using one FM-index per document shard.

The search needs no shuffle. Each task indexes the words of one shard at a time, runs a backward search for the
benchmark n-grams, locates their occurrences and merges them into spans.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    flatten,
    length,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from foldwise.llm.fm_index import NO_SYMBOL, FMIndex
from foldwise.llm.frames import (
    CHUNK_BYTES,
    column,
    row_key,
    unique_column_name,
    as_utf8_bytes,
    with_computed,
    join_row_results,
)
from foldwise.llm.spans import SPAN_BYTES, SPANS_TYPE, Spans
from foldwise.llm.texts import LETTERS_AND_DIGITS, TextBuffer, WordIndex, concat_ranges
from foldwise.operators.reshaping import stack
from foldwise.runtime import materialize

BLOCK_BYTES = 8 * 2**20

_END_OF_DOCUMENT, _FIRST_WORD = 1, 2
_HITS_SCHEMA = f"hit_spans {SPANS_TYPE}, item_ids array<string>"
_LIST_ENTRY_BYTES = 16


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    max_words_per_hit: int = 20,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    shard_bytes: int | None = None,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
) -> DataFrame:
    """Flag the words of each document that are covered by an n-gram of ``window`` words from a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Items shorter than
    ``window`` are matched in full. Adds ``n_words``, ``n_hit``, ``hit_spans`` (maximal runs of matched words),
    ``item_ids`` (sorted strings) and ``contaminated`` (at least ``1 / max_words_per_hit`` of the words match).

    Items are broadcast in blocks of about ``block_bytes``. Each additional block costs another pass over the
    documents; only its hits are materialized, and all hits are joined back to the documents once. Each index covers
    about ``shard_bytes`` of text. Every n-gram of a block is searched in every index, so the shard size defaults to
    the block size, clamped to between 1 and 8 MB.

    Returns one row per input row, regardless of its id. Null and empty texts have no words, in both documents
    and items. Items that share an id count as one, and a null item id is treated as the empty string.
    Empty input returns no rows. Columns named like an added column are overwritten; all others pass through.
    """
    if window < 1:
        raise ValueError("window must be positive.")
    item_id = coalesce(column(item_id_column).cast("string"), lit(""))
    items = (
        items.select(item_id.alias("id"), as_utf8_bytes(item_text_column).alias("text"))
        .dropna()
        .distinct()
    )
    item_bytes = items.agg(F.sum(length("text") + octet_length("id"))).first()[0] or 0
    num_blocks = item_bytes // block_bytes + 1
    shard_bytes = shard_bytes or min(
        max(item_bytes // num_blocks, CHUNK_BYTES), BLOCK_BYTES
    )

    def search_block(
        df: DataFrame, column_name: str, block: int, previous_hits: Column
    ) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("id", "text"), lit(num_blocks)) == block
        )
        ngrams = df.sparkSession.sparkContext.broadcast(
            _BenchmarkNgrams.of(block_items.toArrow(), window)
        )
        inputs = [
            as_utf8_bytes(column_name),
            previous_hits["hit_spans"],
            previous_hits["item_ids"],
        ]
        output_schema = f"n_words long, n_hit long, {_HITS_SCHEMA}"
        return with_computed(
            df,
            lambda *shard: _search_shard(ngrams.value, *shard),
            inputs,
            output_schema,
            shard_bytes,
        )

    texts = docs.select(
        row_key(id_column, text_column).alias("row_key"),
        as_utf8_bytes(text_column).alias("text"),
    )
    no_hits = lit(None).cast(f"struct<{_HITS_SCHEMA}>")
    hits_column = unique_column_name(docs, "_hits")
    docs_with_hits = docs.withColumn(hits_column, no_hits)
    if num_blocks > 1:
        hits = (
            search_block(texts, "text", block, no_hits).filter("n_hit > 0").drop("text")
            for block in range(1, num_blocks)
        )
        docs_with_hits = _with_hits(
            docs, stack(map(materialize, hits)), hits_column, id_column, text_column
        )
    flagged = search_block(docs_with_hits, text_column, 0, col(hits_column)).drop(
        hits_column
    )
    return flagged.withColumn(
        "contaminated",
        (col("n_hit") > 0) & (col("n_hit") * max_words_per_hit >= col("n_words")),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    text_column: str = "text",
    id_column: str = "doc_id",
    **kwargs,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, leaving all columns unchanged."""
    wrapped = docs.select(struct("*"), column(id_column), column(text_column)).toDF(
        "document", "doc_id", "text"
    )
    return (
        find_contamination(wrapped, items, **kwargs)
        .filter("NOT contaminated")
        .select("document.*")
    )


def remove_hit_spans(flagged: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``kept_text`` to the output of ``find_contamination``: the text with its ``hit_spans`` removed."""

    def remove_spans(text: pa.Array, spans: pa.Array) -> list[pa.Array]:
        texts = TextBuffer.of(text)
        return [
            Spans.of(spans)
            .in_bytes(texts, texts.words(LETTERS_AND_DIGITS))
            .cut_from(texts)
            .to_arrow()
        ]

    cleaned = with_computed(
        flagged,
        remove_spans,
        [as_utf8_bytes(text_column), col("hit_spans")],
        "kept_text binary",
    )
    return cleaned.withColumn("kept_text", col("kept_text").cast("string"))


def _with_hits(
    docs: DataFrame, hits: DataFrame, hits_column: str, id_column: str, text_column: str
) -> DataFrame:
    """Aggregate hits across blocks and join them to the documents. Each key has one distinct row per block."""
    aggregations = (
        flatten(collect_set(field)).alias(field) for field in ("hit_spans", "item_ids")
    )
    hits_by_key = hits.groupBy("row_key").agg(struct(*aggregations).alias(hits_column))
    spans = col(hits_column)["hit_spans"]
    ids = col(hits_column)["item_ids"]
    id_bytes = _LIST_ENTRY_BYTES * size(ids).cast("long") + octet_length(
        array_join(ids, "")
    )
    return join_row_results(
        docs,
        hits_by_key,
        id_column,
        text_column,
        SPAN_BYTES * size(spans).cast("long") + id_bytes,
    )


def _tokenize_words(text: pa.Array) -> WordIndex:
    return TextBuffer.of(text).lowered().words(LETTERS_AND_DIGITS)


@dataclass(frozen=True)
class _BenchmarkNgrams:
    """The distinct n-grams of a block of benchmark items, stored as rows of indices into ``vocabulary``.

    The n-gram ``windows[k]`` occurs in the items ``item_sets[item_set[k]]``.
    """

    vocabulary: pa.Array
    windows: np.ndarray
    item_set: np.ndarray
    item_sets: list[frozenset[str]]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _BenchmarkNgrams:
        words = _tokenize_words(items["text"].combine_chunks())
        ids = items["id"].to_pylist()
        word_ids, vocabulary = words.numbered()
        ngram_counts = np.maximum(words.counts - window + 1, words.counts > 0)
        item, first_word = np.repeat(np.arange(len(ids)), ngram_counts), concat_ranges(
            words.offsets[:-1], ngram_counts
        )
        ngrams = np.full((len(first_word), window), NO_SYMBOL, np.int32)
        for offset in range(window):
            in_bounds = first_word + offset < words.offsets[item + 1]
            ngrams[in_bounds, offset] = word_ids[first_word[in_bounds] + offset]

        order = np.lexsort(ngrams.T)
        ngrams, item = ngrams[order], item[order].tolist()
        starts = np.flatnonzero(np.diff(ngrams, axis=0, prepend=NO_SYMBOL).any(axis=1))
        id_sets = (
            frozenset(ids[k] for k in item[start:stop])
            for start, stop in zip(starts, [*starts[1:], None])
        )
        set_to_index: dict[frozenset[str], int] = {}
        item_set = np.array(
            [set_to_index.setdefault(id_set, len(set_to_index)) for id_set in id_sets],
            np.int64,
        )
        return cls(vocabulary, ngrams[starts], item_set, list(set_to_index))


def _search_shard(
    ngrams: _BenchmarkNgrams,
    text: pa.Array,
    previous_spans: pa.Array,
    previous_items: pa.Array,
) -> tuple:
    """Index one shard, search it for the n-grams and merge the hits with those from previous blocks."""
    words = _tokenize_words(text)
    word_ids, vocabulary = words.numbered()
    index = FMIndex(
        np.insert(word_ids + _FIRST_WORD, words.offsets[1:], _END_OF_DOCUMENT)
    )
    # Words missing from the shard map to an out-of-vocabulary symbol. The last entry preserves NO_SYMBOL padding.
    shard_word_ids = pc.fill_null(
        pc.index_in(ngrams.vocabulary, vocabulary), len(vocabulary)
    ).to_numpy()
    word_to_symbol = np.append(shard_word_ids + _FIRST_WORD, NO_SYMBOL).astype(np.int32)
    ngram_ids, position = index.occurrences(word_to_symbol[ngrams.windows])

    document_starts = words.offsets + np.arange(len(text) + 1)
    row = np.searchsorted(document_starts, position, "right") - 1
    start = position - document_starts[row]
    hits = Spans(
        row, start, start + (ngrams.windows[ngram_ids] != NO_SYMBOL).sum(axis=1)
    )
    spans = Spans.concatenated(Spans.of(previous_spans), hits).merged()

    matched_items = defaultdict(set)
    for document, item_set in set(
        zip(row.tolist(), ngrams.item_set[ngram_ids].tolist())
    ):
        matched_items[document] |= ngrams.item_sets[item_set]
    item_ids = [
        sorted(matched_items[document].union(ids or ()))
        for document, ids in enumerate(previous_items.to_pylist())
    ]
    return words.counts, spans.covered(len(text)), spans.to_arrow(len(text)), item_ids
