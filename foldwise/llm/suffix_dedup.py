"""Remove repeated byte strings with a distributed suffix array.

The array is sparse: it indexes only the suffix at each window's anchor (see ``repeats``). The anchor is at the
same offset in every occurrence of a window, so no repeat is missed. Sampled splitters range-partition the suffixes
by their leading bytes. Each bucket sorts its suffixes with multikey quicksort, and does the same for the reversed
text preceding them. Two windows are equal if and only if they match in both directions over their full extent.
Windows whose part from the anchor onward is a prefix of a splitter may have duplicates across that boundary, and
are compared by 128-bit BLAKE2 digest. A boundary can therefore fall anywhere, even inside a group of duplicates
that is too large for one task.

Splitters are broadcast, so their number is capped. If this leaves a range larger than a bucket, the range is
subpartitioned by anchor hash, which keeps equal windows together. A range dominated by one anchor is instead
subpartitioned by the bytes where a suffix diverges from the splitters, and windows that end before those bytes
are compared by digest.
"""

from __future__ import annotations

import hashlib
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, length, lit, substring

from foldwise.llm import repeats
from foldwise.llm.frames import split_batches_by_size, as_utf8_bytes, with_computed
from foldwise.llm.repeats import Excerpts, BucketMatches, AnchorRuns
from foldwise.llm.spans import Spans
from foldwise.llm.string_sort import common_prefix_lengths, sort_with_lcp
from foldwise.llm.texts import GOLDEN_GAMMA, TextBuffer, mix64
from foldwise.operators.ordering import running_totals

MAX_RANGES = 2**18

_ANCHOR_BYTES = 24
_SAMPLES_PER_BUCKET = 100
# For a frequent anchor, the number of bytes past the common prefix with a splitter that determine a suffix's bucket.
_DIVERGENCE_BYTES = 8


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = repeats.BUCKET_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones within a document; matches never span documents. Adds
    ``removed_spans`` (maximal runs of UTF-8 bytes) and ``kept_bytes``, which is binary because a run may end
    inside a multibyte character. Each task processes one bucket, about ``bucket_bytes`` of excerpts.

    Returns one row per input row, so empty input gives empty output. Null text is treated as empty, and text
    shorter than ``min_bytes`` is unchanged. IDs may be null or non-unique, and duplicate rows count as repeats.
    Existing columns with an output column's name are overwritten; all others pass through.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    texts = repeats.select_keyed_texts(docs, id_column, text_column).filter(
        length("text") >= min_bytes
    )
    n_texts, text_bytes = texts.agg(
        F.count("*"), coalesce(F.sum(length("text")), lit(0))
    ).first()
    n_buckets = repeats.choose_bucket_count(texts, text_bytes, bucket_bytes)
    per_range = -(-n_buckets // MAX_RANGES)
    matcher = _SuffixMatcher(
        min_bytes,
        anchor_bytes=min(_ANCHOR_BYTES, (min_bytes + 1) // 2),
        buckets_per_range=per_range,
    )
    splitters = (
        _choose_splitters(
            texts, matcher, -(-n_buckets // per_range), n_texts, text_bytes
        )
        if n_texts
        else []
    )
    splitters_bc = docs.sparkSession.sparkContext.broadcast(splitters)
    spans = repeats.find_repeats(
        texts,
        (len(splitters) + 1) * per_range,
        lambda chunk, salts: matcher.deal(chunk, salts, splitters_bc.value),
        lambda bucket, *bucket_data: matcher.search(
            *bucket_data, matcher.boundaries(bucket, splitters_bc.value)
        ),
    )
    spans_df = repeats.with_spans(docs, spans, "removed_spans", id_column, text_column)
    return with_computed(
        spans_df,
        _remove_byte_spans,
        [as_utf8_bytes(text_column), col("removed_spans")],
        "kept_bytes binary",
    )


def _remove_byte_spans(text: pa.Array, spans: pa.Array) -> list[pa.Array]:
    return [Spans.of(spans).cut_from(TextBuffer.of(text)).to_arrow()]


@dataclass(frozen=True)
class _SuffixMatcher:
    window: int
    anchor_bytes: int
    buckets_per_range: int

    @property
    def divides(self) -> bool:
        return self.buckets_per_range > 1

    def runs(self, texts: TextBuffer) -> AnchorRuns:
        n_grams = max(len(texts.data) - self.anchor_bytes + 1, 0)
        hashes = np.ones(n_grams, np.uint64)
        for offset in range(0, self.anchor_bytes, 8):
            hashes += texts.numbers_at(
                slice(offset, offset + n_grams), min(8, self.anchor_bytes - offset)
            )
            hashes *= GOLDEN_GAMMA
        return repeats.group_windows_by_anchor(
            hashes, texts.offsets, self.window, self.anchor_bytes
        )

    def deal(
        self, texts: TextBuffer, salts: np.ndarray, splitters: Sequence[bytes]
    ) -> Excerpts:
        """Range-partition the suffixes. A suffix equal to one or more splitters is salted across adjacent ranges."""
        runs = self.runs(texts)

        def assign_bucket(anchor: int, end: int, salt: int) -> int:
            suffix = texts.data[anchor:end]
            first_range = bisect_left(splitters, suffix)
            range_idx = first_range + salt % (
                bisect_right(splitters, suffix, first_range) - first_range + 1
            )
            base = range_idx * self.buckets_per_range
            return (
                base + self.part(suffix, salt, self.boundaries(base, splitters))
                if self.divides
                else base
            )

        bucket = np.fromiter(
            map(
                assign_bucket,
                runs.anchor.tolist(),
                runs.end.tolist(),
                salts[runs.row].tolist(),
            ),
            int,
        )
        row_offset = texts.offsets[runs.row]
        spans = Spans(runs.row, runs.start - row_offset, runs.end - row_offset)
        return Excerpts(
            spans,
            texts.data,
            runs.start,
            runs.end,
            bucket,
            mark=runs.anchor - runs.start,
        )

    def part(self, suffix: bytes, salt: int, boundaries: Sequence[bytes]) -> int:
        """Return a suffix's bucket within its range. Any bucket is valid if all its windows are compared by digest."""
        lcp = max(
            (len(commonprefix([suffix, splitter])) for splitter in boundaries),
            default=0,
        )
        key_len = (
            lcp + _DIVERGENCE_BYTES if lcp >= self.anchor_bytes else self.anchor_bytes
        )
        return (
            zlib.crc32(suffix[:key_len]) if key_len <= len(suffix) else salt >> 32
        ) % self.buckets_per_range

    def boundaries(self, bucket: int, splitters: Sequence[bytes]) -> Sequence[bytes]:
        range_idx = bucket // self.buckets_per_range
        return splitters[max(range_idx - 1, 0) : range_idx + 1]

    def search(
        self, excerpts: pa.Array, prefix_len: np.ndarray, boundaries: Sequence[bytes]
    ) -> BucketMatches:
        """Sort one bucket to find repeats. ``prefix_len`` is the number of bytes before each excerpt's suffix."""
        texts = TextBuffer.of(excerpts)
        width = -(-self.window // 8) * 8
        anchor = texts.offsets[:-1] + prefix_len
        # A sort key may overrun into the next excerpt. No window extends that far, so the result is unaffected.
        keys_by_end = sliding_window_view(np.pad(texts.codes, width), width)
        forward_keys = keys_by_end[anchor + width]
        order, forward_lcp = sort_with_lcp(forward_keys)
        boundary_lcp = np.zeros(len(texts), np.int64)
        for splitter in boundaries:
            boundary_lcp = np.maximum(
                boundary_lcp,
                common_prefix_lengths(forward_keys, np.frombuffer(splitter, np.uint8)),
            )
        if self.divides:
            boundary_lcp[boundary_lcp >= self.anchor_bytes] += _DIVERGENCE_BYTES - 1

        is_candidate = (
            np.maximum.reduce(
                [forward_lcp, np.roll(forward_lcp, -1), boundary_lcp[order]]
            )
            >= self.anchor_bytes
        )
        rows = order[is_candidate]
        forward_lcp = forward_lcp[is_candidate]
        prefix_len, suffix_len, boundary_lcp = (
            prefix_len[rows],
            (texts.sizes - prefix_len)[rows],
            boundary_lcp[rows],
        )
        backward_order, backward_lcp = sort_with_lcp(keys_by_end[anchor[rows], ::-1])
        backward_rank = np.argsort(backward_order)

        # Every window of an excerpt contains its anchor, so the repeated windows form one contiguous span.
        start = prefix_len.copy()
        end = np.zeros_like(prefix_len)
        cross_bucket = []
        for left in range(self.window - self.anchor_bytes + 1):
            right = self.window - left
            valid = np.flatnonzero((prefix_len >= left) & (suffix_len >= right))
            group_key = (
                np.cumsum(forward_lcp < right)[valid] << 32
                | np.cumsum(backward_lcp < left)[backward_rank[valid]]
            )
            _, first, inverse, counts = np.unique(
                group_key, return_index=True, return_inverse=True, return_counts=True
            )
            repeated = valid[counts[inverse] > 1]
            start[repeated] = prefix_len[repeated] - left
            end[repeated] = np.maximum(end[repeated], prefix_len[repeated] + right)
            crossing = valid[first][boundary_lcp[valid[first]] >= right]
            cross_bucket.append(
                Spans(
                    rows[crossing],
                    prefix_len[crossing] - left,
                    prefix_len[crossing] + right,
                )
            )

        cross_bucket = Spans.concatenated(*cross_bucket)
        positions = (texts.offsets[cross_bucket.row] + cross_bucket.start).tolist()
        digests = [
            hashlib.blake2b(
                texts.data[pos : pos + self.window], digest_size=16
            ).digest()
            for pos in positions
        ]
        return BucketMatches(
            Spans(rows[end > 0], start[end > 0], end[end > 0]), cross_bucket, digests
        )


def _choose_splitters(
    texts: DataFrame, matcher: _SuffixMatcher, n_ranges: int, n_texts: int, n_bytes: int
) -> list[bytes]:
    """Pick evenly spaced suffixes from a sample sorted in Spark. They affect partitioning, not the matches found."""
    sample_size = _SAMPLES_PER_BUCKET * n_ranges
    text_fraction = min(1.0, sample_size / n_texts)
    sample_modulus = max(
        1, int(text_fraction * 2 * n_bytes / matcher.window / sample_size)
    )

    def sample_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            chunk = TextBuffer.of(batch["text"])
            runs = matcher.runs(chunk)
            hashes = mix64(
                batch["salt"].to_numpy()[runs.row]
                + runs.anchor
                - chunk.offsets[runs.row]
            )
            is_sampled = hashes % sample_modulus == 0
            suffixes = [
                chunk.data[anchor:end]
                for anchor, end in zip(runs.anchor[is_sampled], runs.end[is_sampled])
            ]
            yield pa.record_batch(
                {
                    "suffix": pa.array(suffixes, pa.binary()),
                    "lot": hashes[is_sampled].view(np.int64),
                }
            )

    sample = (
        texts.sample(text_fraction, seed=0)
        .mapInArrow(sample_suffixes, "suffix binary, lot long")
        .withColumn("n", lit(1))
    )
    ranked = running_totals(sample, [], ["suffix", "lot"], ["n"])
    is_boundary = f"running_n * {n_ranges} DIV total_n > (running_n - 1) * {n_ranges} DIV total_n AND running_n < total_n"
    splitters = sorted(
        bytes(row.suffix)
        for row in ranked.filter(is_boundary).select("suffix").collect()
    )
    # A splitter shorter than an anchor never separates equal windows, so truncate unless one anchor fills a bucket.
    prefixes = [suffix[: matcher.anchor_bytes - 1] for suffix in splitters]
    hot_prefixes = {prefix for prefix, count in Counter(prefixes).items() if count > 1}
    if matcher.divides:
        by_prefix = ranked.groupBy(
            substring("suffix", 1, matcher.anchor_bytes - 1).alias("lead")
        )
        fills_bucket = F.count("*") > max(
            _SAMPLES_PER_BUCKET // matcher.buckets_per_range, 1
        )
        skew_flags = by_prefix.agg(
            (bool_or(expr(is_boundary)) & fills_bucket).alias("is_crowded")
        )
        hot_prefixes |= {
            bytes(row.lead) for row in skew_flags.filter("is_crowded").collect()
        }
    return [
        suffix if prefix in hot_prefixes else prefix
        for suffix, prefix in zip(splitters, prefixes)
    ]
