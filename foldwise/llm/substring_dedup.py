"""Remove repeated word sequences using super-k-mer partitioning, as in k-mer counting.

A window's minimiser is its word n-gram with the smallest hash. Consecutive windows that share a minimiser are
shuffled to its bucket as one space-joined excerpt. Identical windows have the same minimiser, so sorting within
a bucket gives exact window counts. Hashes are used only for partitioning and to prefilter unique windows.

A very common n-gram would skew its bucket, so it has the lowest priority as a minimiser. Windows containing only
common n-grams are salted across several buckets, each of which emits its distinct windows to a second aggregation.
That stage shuffles every window individually, so an n-gram gets only as many buckets as its frequency requires.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from foldwise.llm import repeats
from foldwise.llm.frames import split_batches_by_size, as_utf8_bytes, with_computed
from foldwise.llm.repeats import Excerpts, BucketMatches
from foldwise.llm.spans import Spans
from foldwise.llm.texts import (
    GOLDEN_GAMMA,
    NOT_SPACE,
    TextBuffer,
    WordIndex,
    concat_ranges,
    mix64,
)

MAX_COMMON_GRAMS = 1_000_000

_MINIMISER_WORDS = 4
_COMMON_GRAM_SAMPLE_HITS = 25


def remove_repeated_words(
    docs: DataFrame,
    window: int = 35,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = repeats.BUCKET_BYTES,
    common_from: int = 2_000,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, including
    overlapping ones within a document. Adds ``n_words``, ``n_removed``, ``removed_spans`` (maximal runs of words)
    and ``kept_text``, which preserves the whitespace of the remaining words.

    Each task processes one bucket, about ``bucket_bytes`` of excerpts. An n-gram is treated as common at about
    ``common_from`` occurrences or more. Neither setting affects the result.

    Returns one row per input row, so empty input gives empty output. Null text has no words and yields an empty
    string; text with fewer than ``window`` words is unchanged. IDs may be null or non-unique, and duplicate rows
    count as repeats. Existing columns with an output column's name are overwritten; all others pass through.
    """
    if window < 1:
        raise ValueError("window must be positive.")
    texts = repeats.select_keyed_texts(docs, id_column, text_column)
    n_buckets = repeats.choose_bucket_count(
        texts, texts.agg(F.sum(F.length("text"))).first()[0] or 0, bucket_bytes
    )
    matcher = _WindowMatcher(
        window, gram=min(_MINIMISER_WORDS, (window + 1) // 2), buckets=n_buckets
    )
    common_grams_bc = docs.sparkSession.sparkContext.broadcast(
        _find_common_grams(texts, matcher, common_from)
    )
    spans = repeats.find_repeats(
        texts,
        n_buckets,
        lambda chunk, salts: matcher.deal(chunk, salts, common_grams_bc.value),
        lambda _, excerpts, minimisers: matcher.count(
            excerpts, minimisers, common_grams_bc.value
        ),
    )
    spans_df = repeats.with_spans(docs, spans, "removed_spans", id_column, text_column)
    schema = "n_words long, n_removed long, kept_text binary"
    result = with_computed(
        spans_df,
        _remove_word_spans,
        [as_utf8_bytes(text_column), col("removed_spans")],
        schema,
    )
    return result.withColumn("kept_text", col("kept_text").cast("string"))


def _remove_word_spans(text: pa.Array, spans: pa.Array) -> tuple:
    texts = TextBuffer.of(text)
    removed = Spans.of(spans)
    words = texts.words(NOT_SPACE)
    return (
        words.counts,
        removed.covered(len(texts)),
        removed.in_bytes(texts, words).cut_from(texts).to_arrow(),
    )


@dataclass(frozen=True)
class _WindowMatcher:
    size: int
    gram: int
    buckets: int

    def gram_hashes(self, words: WordIndex) -> np.ndarray:
        word_hashes = words.hashes()
        n_grams = max(len(words) - self.gram + 1, 0)
        hashes = np.zeros(n_grams, np.uint64)
        for offset in range(self.gram):
            hashes = hashes * GOLDEN_GAMMA + word_hashes[offset : offset + n_grams]
        return mix64(hashes).view(np.int64)

    def deal(
        self, texts: TextBuffer, salts: np.ndarray, common_grams: pd.Series
    ) -> Excerpts:
        words = texts.words(NOT_SPACE).single_spaced()
        hashes = self.gram_hashes(words)
        common_idx = common_grams.index.get_indexer(hashes)
        anchor_keys = (
            hashes.view(np.uint64) >> 1 | (common_idx >= 0).astype(np.uint64) << 63
        )
        runs = repeats.group_windows_by_anchor(
            anchor_keys, words.offsets, self.size, self.gram
        )
        minimiser = hashes[runs.anchor]
        row_offset = words.offsets[runs.row]
        bucket = minimiser % self.buckets
        salted = np.flatnonzero(common_idx[runs.anchor] >= 0)
        fanout = common_grams.to_numpy()[common_idx[runs.anchor[salted]]]
        bucket[salted] = (
            bucket[salted] + salts[runs.row[salted]] % fanout
        ) % self.buckets
        spans = Spans(runs.row, runs.start - row_offset, runs.end - row_offset)
        return Excerpts(
            spans,
            words.data,
            words.starts[runs.start],
            words.ends[runs.end - 1],
            bucket,
            minimiser,
        )

    def count(
        self, excerpts: pa.Array, minimisers: np.ndarray, common_grams: pd.Series
    ) -> BucketMatches:
        """Find repeated windows in one bucket. Windows whose minimiser appears in no other excerpt are unique."""
        is_salted = common_grams.index.get_indexer(minimisers) >= 0
        rows = np.flatnonzero(pd.Index(minimisers).duplicated(keep=False) | is_salted)
        excerpt_ids = pd.Index(
            excerpts.take(rows).dictionary_encode().indices.to_numpy()
        )
        dupes = rows[excerpt_ids.duplicated(keep=False)]
        rows = rows[~excerpt_ids.duplicated()]
        dupe_spans = Spans(
            dupes,
            np.zeros_like(dupes),
            TextBuffer.of(excerpts.take(dupes)).words(NOT_SPACE).counts,
        )
        rows = rows[self.may_repeat(excerpts.take(rows)) | is_salted[rows]]
        words = TextBuffer.of(excerpts.take(rows)).words(NOT_SPACE)
        window_counts = words.counts - self.size + 1
        row = np.repeat(rows, window_counts)
        first_word = concat_ranges(words.offsets[:-1], window_counts)
        start = concat_ranges(np.zeros_like(rows), window_counts)

        rank = _sequence_ranks(words.numbered()[0], self.size)[first_word]
        repeated = np.bincount(rank)[rank] > 1
        salted = np.flatnonzero(is_salted[row])
        cross_bucket = salted[np.unique(rank[salted], return_index=True)[1]]
        byte_ranges = zip(
            words.starts[first_word[cross_bucket]],
            words.ends[first_word[cross_bucket] + self.size - 1],
        )
        return BucketMatches(
            Spans.concatenated(
                dupe_spans,
                Spans(row[repeated], start[repeated], start[repeated] + self.size),
            ).merged(),
            Spans(
                row[cross_bucket], start[cross_bucket], start[cross_bucket] + self.size
            ),
            [words.data[byte_start:byte_end] for byte_start, byte_end in byte_ranges],
        )

    def may_repeat(self, excerpts: pa.Array) -> np.ndarray:
        """Return a mask of excerpts with a window whose sum of word hashes is not unique. The rest can skip sorting."""
        words = TextBuffer.of(excerpts).words(NOT_SPACE)
        cumsum = np.cumulative_sum(words.hashes(), include_initial=True)
        window_counts = words.counts - self.size + 1
        first_word = concat_ranges(words.offsets[:-1], window_counts)
        row = np.repeat(np.arange(len(excerpts)), window_counts)
        # Weight the first half twice, or adjacent windows would collide whenever the same word leaves and enters.
        hashes = (
            cumsum[first_word + self.size]
            + cumsum[first_word + self.size // 2]
            - 2 * cumsum[first_word]
        )
        return (
            np.bincount(
                row[pd.Index(hashes).duplicated(keep=False)], minlength=len(excerpts)
            )
            > 0
        )


def _sequence_ranks(symbols: np.ndarray, length: int) -> np.ndarray:
    """Rank the sequence of ``length`` symbols at each position using prefix doubling."""
    ranks, prefix_len = symbols.astype(np.int64), 1
    while prefix_len < length:
        step = min(prefix_len, length - prefix_len)
        ranks = np.unique(ranks[:-step] << 32 | ranks[step:], return_inverse=True)[1]
        prefix_len = prefix_len + step
    return ranks


def _find_common_grams(
    texts: DataFrame, matcher: _WindowMatcher, common_from: int
) -> pd.Series:
    """Estimate common n-grams from a sample and return their bucket counts by hash. Affects only partitioning."""

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            grams, counts = np.unique_counts(
                matcher.gram_hashes(TextBuffer.of(batch["text"]).words(NOT_SPACE))
            )
            yield pa.record_batch({"gram": grams, "sightings": counts})

    fraction = min(1.0, _COMMON_GRAM_SAMPLE_HITS / common_from)
    sample = (
        texts.select("text")
        .sample(fraction, seed=0)
        .mapInArrow(count_grams, "gram long, sightings long")
    )
    totals = sample.groupBy("gram").agg(F.sum("sightings").alias("sightings"))
    common_grams = totals.where(col("sightings") >= fraction * common_from).orderBy(
        desc("sightings"), "gram"
    )
    top_grams = common_grams.limit(MAX_COMMON_GRAMS).toArrow()
    fanout = np.ceil(
        top_grams["sightings"].to_numpy() / (fraction * common_from)
    ).astype(np.int64)
    return pd.Series(np.minimum(fanout, matcher.buckets), top_grams["gram"].to_numpy())
