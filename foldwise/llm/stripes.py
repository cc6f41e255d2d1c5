"""Count phrases with the stripes pattern (Lin and Dyer 2010), which maps each prefix to its next-word counts.

Each task pre-aggregates a chunk of texts into stripes, so a prefix is shuffled once per chunk rather than once per
next word. Stripes with the same prefix are then merged element-wise. Hashes are used only for partitioning and
pruning; counting compares the actual words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from foldwise.llm.frames import chunk_slices
from foldwise.llm.texts import (
    NOT_SPACE,
    TextBuffer,
    byte_class,
    to_list_array,
    offsets_to_row_ids,
    mix64,
)

# Byte classes for clause delimiters, which phrases never cross, and for word characters.
PHRASE_DELIMITERS = byte_class(rb"[.,;:!?\x0A-\x0D]")
WORD_BYTES = byte_class(rb"[^.,;:!?\x09-\x0D\x20]")

# ``total`` counts every occurrence of the prefix, including those not followed by a counted word. The stripe of a
# skewed prefix is split into segments by next word; an unsplit stripe has segment UNSPLIT_SEGMENT.
PACKED_STRIPE_SCHEMA = "hash bigint, segment int, lang binary, prefix binary, total bigint, words binary, counts array<bigint>"
FREQUENT_STRIPE_SCHEMA = "lang binary, prefix binary, total bigint, words array<binary>, counts array<bigint>, hashes array<bigint>"
UNSPLIT_SEGMENT = -1

_STRIPE_KEY_COLUMNS = ["hash", "segment", "lang", "prefix"]
_MERGE_CHUNK_SIZE = 4 * 2**20


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """A blocked Bloom filter of phrases. Each sets two bits in one of the ``cells``, whose count is a power of two."""

    cells: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        cell = self.cells.take(
            (hashes >> np.uint64(12)).view(np.int64) & (len(self.cells) - 1)
        )
        return (
            (cell >> (hashes & np.uint64(63)))
            & (cell >> ((hashes >> np.uint64(6)) & np.uint64(63)))
            & 1
        ) > 0


@dataclass(frozen=True, eq=False)
class PrefixSkew:
    """Sorted ``hashes`` of the most frequent prefixes and the number of ``segments`` each stripe is split into."""

    hashes: np.ndarray
    segments: np.ndarray

    def segments_of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.ones(len(hashes), np.int64)
        idx = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[idx] == hashes, self.segments[idx], 1)


NO_SKEW = PrefixSkew(np.zeros(0, np.int64), np.zeros(0, np.int64))


@dataclass(frozen=True, eq=False)
class Stripes:
    """Columnar stripes: ``heads`` and ``totals`` are per stripe; ``stripe``, ``word`` and ``counts`` are per entry."""

    heads: pa.RecordBatch
    totals: np.ndarray
    stripe: np.ndarray
    word: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of_texts(
        cls,
        docs: pa.RecordBatch,
        prefix_length: int,
        bloom_filter: BloomFilter | None,
        skew: PrefixSkew,
    ) -> Stripes:
        """Build stripes for prefixes of ``prefix_length`` words.

        If a Bloom filter is given, a phrase is counted only if both its prefix and its suffix pass the filter.
        """
        texts = TextBuffer.of(docs["text"]).lowered()
        words = texts.words(WORD_BYTES)
        langs = docs["lang"].dictionary_encode()
        word_ids, vocabulary = words.numbered()
        word_hashes = _hash_values(vocabulary)
        lang_ids = np.repeat(langs.indices.to_numpy(), words.counts)
        is_clause_start = np.zeros(len(words) + prefix_length, bool)
        is_clause_start[words.offsets] = True
        is_clause_start[
            words.starts.searchsorted(
                np.frombuffer(texts.data.translate(PHRASE_DELIMITERS), bool).nonzero()[
                    0
                ]
            )
        ] = True
        clause_ids = is_clause_start.cumsum()

        positions = np.flatnonzero(
            clause_ids[: len(words)] == clause_ids[prefix_length - 1 : -1]
        )
        hashes = _hash_values(langs.dictionary).take(lang_ids[positions])
        for offset in range(prefix_length):
            hashes = mix64(hashes + word_hashes.take(word_ids[positions + offset]))
        if bloom_filter:
            may_be_frequent = bloom_filter.may_hold(hashes)
            positions, hashes = positions[may_be_frequent], hashes[may_be_frequent]
        extendable_idx = np.flatnonzero(
            (np.diff(positions) == 1) & ~is_clause_start[positions[1:]]
        )
        next_word_ids = word_ids[positions[extendable_idx] + prefix_length]

        prefix_ids, representative_idx = _factorize_rows(
            lang_ids[positions],
            *(word_ids[positions + offset] for offset in range(prefix_length)),
        )
        num_segments = skew.segments_of(hashes[representative_idx].view(np.int64)).take(
            prefix_ids
        )
        segment_ids = np.where(num_segments > 1, 0, UNSPLIT_SEGMENT).astype(np.int32)
        segment_ids[extendable_idx] += (word_hashes >> np.uint64(1)).view(
            np.int64
        ).take(next_word_ids) % num_segments[extendable_idx]
        stripe_ids, representative_idx = _factorize_rows(
            prefix_ids, segment_ids - UNSPLIT_SEGMENT
        )
        entries, counts = np.unique(
            stripe_ids[extendable_idx] * len(vocabulary) + next_word_ids,
            return_counts=True,
        )

        vocabulary = vocabulary.cast(pa.binary())
        prefix_starts = positions[representative_idx]
        prefix_texts = pc.binary_join_element_wise(
            *(
                vocabulary.take(word_ids[prefix_starts + offset])
                for offset in range(prefix_length)
            ),
            b" ",
        )
        key_columns = [
            hashes[representative_idx].view(np.int64),
            segment_ids[representative_idx],
            langs.dictionary.take(lang_ids[prefix_starts]),
            prefix_texts,
        ]
        entries = np.divmod(entries, max(len(vocabulary), 1))
        return cls(
            pa.record_batch(key_columns, _STRIPE_KEY_COLUMNS),
            np.bincount(stripe_ids),
            *entries,
            counts,
            vocabulary,
        )

    @classmethod
    def merged(cls, packed: pa.RecordBatch, least: int) -> Stripes:
        """Merge packed stripes into one per prefix and segment, dropping words with a count below ``least``."""
        stripe_ids, representative_idx = _factorize_rows(
            *(
                packed[name].dictionary_encode().indices.to_numpy()
                for name in _STRIPE_KEY_COLUMNS[1:]
            )
        )
        words = TextBuffer.of(packed["words"]).words(NOT_SPACE)
        word_ids, vocabulary = words.numbered()
        word_stripe_ids = stripe_ids.take(offsets_to_row_ids(words.offsets))
        entry_ids, entry_positions = _factorize_rows(word_stripe_ids, word_ids)
        counts = np.bincount(entry_ids, packed["counts"].flatten().to_numpy()).astype(
            np.int64
        )
        frequent_idx = np.flatnonzero(counts >= least)
        frequent_idx = frequent_idx[
            word_stripe_ids[entry_positions[frequent_idx]].argsort()
        ]
        totals = np.bincount(stripe_ids, packed["total"].to_numpy()).astype(np.int64)
        entries = (
            word_stripe_ids[entry_positions[frequent_idx]],
            word_ids[entry_positions[frequent_idx]],
            counts[frequent_idx],
        )
        return cls(
            packed.select(_STRIPE_KEY_COLUMNS).take(representative_idx),
            totals,
            *entries,
            vocabulary.cast(pa.binary()),
        )

    def packed(self) -> pa.RecordBatch:
        words = pc.binary_join(self._lists(self.vocabulary.take(self.word)), b" ")
        columns = [*self.heads.columns, self.totals, words, self._lists(self.counts)]
        return pa.record_batch(
            columns, [*_STRIPE_KEY_COLUMNS, "total", "words", "counts"]
        )

    def frequent(self, least: int) -> Iterator[pa.RecordBatch]:
        """Yield stripes whose total may reach ``least``, plus one null-prefix row per language that sums the rest."""
        words = self.vocabulary.take(self.word)
        hashes = mix64(
            self.heads["hash"].to_numpy().view(np.uint64)[self.stripe]
            + _hash_values(words)
        ).view(np.int64)
        entries = {"words": words, "counts": self.counts, "hashes": hashes}
        columns = {
            "lang": self.heads["lang"],
            "prefix": self.heads["prefix"],
            "total": self.totals,
        }
        table = pa.table(
            columns | {name: self._lists(values) for name, values in entries.items()}
        )
        is_rare = (self.totals < least) & (
            self.heads["segment"].to_numpy() == UNSPLIT_SEGMENT
        )
        rare_totals = (
            table.select(["lang", "total"])
            .filter(is_rare)
            .group_by("lang", use_threads=False)
        )
        rare_totals = rare_totals.aggregate([("total", "sum")]).rename_columns(
            {"total_sum": "total"}
        )
        yield from pa.concat_tables(
            [table.filter(~is_rare), rare_totals], promote_options="default"
        ).to_batches()

    def _lists(self, values: np.ndarray | pa.Array) -> pa.ListArray:
        return to_list_array(
            np.searchsorted(self.stripe, np.arange(len(self.totals) + 1)), values
        )


def merge_sorted_stripes(
    least: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge packed stripes sorted by hash and segment, buffering only the last key's stripes between chunks."""
    pending = []
    for batch in batches:
        for row_slice in chunk_slices(batch["words"], _MERGE_CHUNK_SIZE):
            packed = pa.concat_batches([*pending, batch[row_slice]])
            hashes = packed["hash"].to_numpy()
            segments = packed["segment"].to_numpy()
            last_key_start = int(
                ((hashes == hashes[-1]) & (segments == segments[-1])).argmax()
            )
            if last_key_start:
                yield from Stripes.merged(packed[:last_key_start], least).frequent(
                    least
                )
            pending = [
                Stripes.merged(packed[last_key_start:], 1).packed().cast(batch.schema)
            ]
    for packed in pending:
        yield from Stripes.merged(packed, least).frequent(least)


def _hash_values(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def _factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense group id for each row and a representative row index for each group.

    Requires two or more columns of small non-negative integers.
    """
    group_ids = columns[0].astype(np.int64)
    for values in columns[1:]:
        group_ids = (
            pa.array((group_ids << 32) | values)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    representative_idx = np.zeros(group_ids.max(initial=-1) + 1, np.int64)
    representative_idx[group_ids] = np.arange(len(group_ids))
    return group_ids, representative_idx
