"""Encode texts as randomly sampled SentencePiece segmentations (Kudo, 2018), and decode them losslessly.

Each segmentation of a text is a path through a lattice of pieces. Forward filtering sums the path weights up to
each position; backward sampling then draws one path from the end, piece by piece, with probability exactly
proportional to its weight. Each random draw is a hash of the seed, the row key and the position, so results are
deterministic across partitionings and task retries.

Pieces do not span a word and the space after it, so each chunk needs only one lattice per distinct word.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from foldwise.llm.frames import (
    CHUNK_BYTES,
    chunk_slices,
    column,
    as_utf8_bytes,
    with_computed,
)
from foldwise.llm.piece_vocabulary import Vocabulary
from foldwise.llm.spans import Spans
from foldwise.llm.texts import (
    TextBuffer,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    mix64,
)

_SPACE_BYTE = ord(" ")
_RANDOM_BITS = 30
# Chunk size for building lattices (in bytes) and sampling them (in words), chosen to fit in the CPU cache.
_CHUNK_SIZE = 2**15
# Lattice segments are processed in lockstep, one byte per vectorized step. Segments longer than this, such as
# horizontal rules, would become stragglers and are handled separately.
_LONG_STRETCH = 2**11


def encode(
    df: DataFrame,
    vocabulary: Vocabulary,
    alpha: float = 0.2,
    seed: int = 0,
    key_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``piece_ids`` and a ``lossless`` flag indicating whether the ids decode back to the original text.

    A segmentation is sampled in proportion to its probability raised to ``alpha``: 0 samples uniformly, and a large
    value gives the most likely one. Use a different ``seed`` for each epoch. As in SentencePiece, a space is
    prepended to each text. No normalisation is applied, and special token strings are treated as ordinary text.

    Returns one row per input row, so empty input gives empty output. Null text yields null ids and empty text an
    empty array. Keys may be null or duplicated; rows with the same key and text get the same ids.
    Existing columns with the output names are overwritten; all other columns pass through.
    """
    vocab_broadcast = df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(text: pa.Array, row_seeds: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = sample_pieces(vocab_broadcast.value, text, row_seeds.to_numpy(), alpha)
        return ids, pc.fill_null(
            pc.equal(
                decode_pieces(vocab_broadcast.value, ids), text.cast(pa.large_binary())
            ),
            True,
        )

    inputs = [as_utf8_bytes(text_column), xxhash64(lit(seed), column(key_column))]
    return with_computed(
        df,
        encode_batch,
        inputs,
        "piece_ids array<int>, lossless boolean",
        3 * CHUNK_BYTES,
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "piece_ids",
    output: str = "text",
) -> DataFrame:
    """Add a text column decoded from piece ids. Null ids yield null text; special tokens decode to empty strings."""
    vocab_broadcast = df.sparkSession.sparkContext.broadcast(vocabulary)
    decoded_df = with_computed(
        df,
        lambda ids: [decode_pieces(vocab_broadcast.value, ids)],
        [column(ids_column)],
        f"{output} binary",
    )
    return decoded_df.withColumn(output, col(output).cast("string"))


def sample_pieces(
    vocabulary: Vocabulary, text: pa.Array, row_seeds: np.ndarray, alpha: float
) -> pa.ListArray:
    texts = _with_leading_space(TextBuffer.of(text))
    word_offsets = _word_boundaries(texts, vocabulary)
    words = TextBuffer(texts.data, word_offsets).to_arrow().dictionary_encode()
    distinct_words = TextBuffer.of(words.dictionary)
    word_ids = words.indices.to_numpy()
    chunks = (
        TextBuffer.of(words.dictionary[chunk_slice])
        for chunk_slice in chunk_slices(words.dictionary, _CHUNK_SIZE)
    )
    lattice = _Lattice.joined(
        [_Lattice.of(chunk, vocabulary, alpha) for chunk in chunks]
    )
    first_segment = np.searchsorted(lattice.cuts, distinct_words.offsets)
    word_seeds = np.repeat(
        row_seeds - texts.offsets[:-1],
        np.diff(np.searchsorted(word_offsets, texts.offsets)),
    )

    piece_at = np.full(len(texts.data), -1, np.int32)
    for chunk_start in range(0, len(word_ids), _CHUNK_SIZE):
        ids, offsets, seeds = (
            values[chunk_start : chunk_start + _CHUNK_SIZE]
            for values in (word_ids, word_offsets[:-1], word_seeds)
        )
        # Sample one path per segment of each word's lattice; ``shift`` maps lattice positions to text buffer offsets.
        n_segments = first_segment[ids + 1] - first_segment[ids]
        shift = offsets - distinct_words.offsets[ids]
        segments = concat_ranges(first_segment[ids], n_segments)
        lattice.walk_back(
            segments,
            np.repeat(seeds + shift, n_segments),
            np.repeat(shift, n_segments),
            piece_at,
        )
    starts = np.flatnonzero(piece_at >= 0)
    return _propagate_nulls(
        text, to_list_array(np.searchsorted(starts, texts.offsets), piece_at[starts])
    )


def decode_pieces(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    pieces = TextBuffer.of(vocabulary.spellings.take(ids.flatten()))
    texts = TextBuffer(
        pieces.data,
        pieces.offsets[
            sizes_to_offsets(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())
        ],
    )
    non_empty = np.flatnonzero(texts.sizes)
    space_prefixed = non_empty[texts.codes[texts.offsets[non_empty]] == _SPACE_BYTE]
    return _propagate_nulls(
        ids,
        Spans(
            space_prefixed, np.zeros_like(space_prefixed), np.ones_like(space_prefixed)
        )
        .cut_from(texts)
        .to_arrow(),
    )


def _propagate_nulls(source: pa.Array, values: pa.Array) -> pa.Array:
    if not source.null_count:
        return values
    return values.take(pc.if_else(source.is_valid(), np.arange(len(source)), None))


def _with_leading_space(texts: TextBuffer) -> TextBuffer:
    non_empty = texts.sizes > 0
    return TextBuffer(
        np.insert(texts.codes, texts.offsets[:-1][non_empty], _SPACE_BYTE).tobytes(),
        sizes_to_offsets(texts.sizes + non_empty),
    )


def _word_boundaries(texts: TextBuffer, vocabulary: Vocabulary) -> np.ndarray:
    is_space = texts.codes == _SPACE_BYTE
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    if not vocabulary.has_pieces_across_words:
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class _Lattice:
    """A segmentation lattice with edges sorted by end position: ``first[p]`` to ``first[p + 1]`` end at ``p``.

    ``threshold`` is the cumulative probability over the edges into the same position, scaled to ``2**_RANDOM_BITS``.
    Every path passes through the positions in ``cuts``, so the segments between them are independent.
    """

    first: np.ndarray
    start: np.ndarray
    piece: np.ndarray
    threshold: np.ndarray
    cuts: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer, vocabulary: Vocabulary, alpha: float) -> _Lattice:
        size = len(texts.data)
        matches = list(vocabulary.matches(texts))
        in_degree = np.zeros(size + 1, np.int64)
        for length, starts, _ in matches:
            in_degree[starts + length] += 1
        edge_offsets = sizes_to_offsets(in_degree)
        # Fill slots back to front so that the longest, most likely piece comes first.
        cursors = edge_offsets[1:].copy()
        edge_starts = np.empty(edge_offsets[-1], np.int64)
        edge_pieces = np.empty(edge_offsets[-1], np.int32)
        for length, starts, pieces in matches:
            cursors[starts + length] = slots = cursors[starts + length] - 1
            edge_starts[slots], edge_pieces[slots] = starts, pieces

        suffix_min_start = np.minimum.accumulate(np.append(edge_starts, size)[::-1])[
            ::-1
        ]
        cuts = np.flatnonzero(suffix_min_start[edge_offsets[1:]] == np.arange(size + 1))
        probs = _edge_probabilities(
            edge_offsets,
            edge_starts,
            alpha * vocabulary.log_probabilities[edge_pieces],
            cuts,
        )
        cumulative = sizes_to_offsets(np.ceil(probs * 2**_RANDOM_BITS).astype(np.int64))
        threshold = cumulative[1:] - np.repeat(cumulative[edge_offsets[:-1]], in_degree)
        return cls(
            *(
                values.astype(np.int32)
                for values in (edge_offsets, edge_starts, edge_pieces, threshold, cuts)
            )
        )

    @classmethod
    def joined(cls, lattices: Sequence[_Lattice]) -> _Lattice:
        """Concatenate lattices in order into a single lattice."""
        arrays = [[np.zeros(size, np.int32) for size in (2, 0, 0, 0, 1)]]
        position_offset = 0
        edge_offset = 0
        for lattice in lattices:
            edge_starts = lattice.start + position_offset
            cuts = lattice.cuts[1:] + position_offset
            arrays.append(
                [
                    lattice.first[2:] + edge_offset,
                    edge_starts,
                    lattice.piece,
                    lattice.threshold,
                    cuts,
                ]
            )
            position_offset = position_offset + lattice.cuts[-1]
            edge_offset = edge_offset + lattice.first[-1]
        return cls(*map(np.concatenate, zip(*arrays)))

    def walk_back(
        self,
        segments: np.ndarray,
        seed: np.ndarray,
        shift: np.ndarray,
        piece_at: np.ndarray,
    ) -> None:
        """Run backward sampling on each segment, writing piece ids to ``piece_at`` at their shifted start positions."""
        segment_start = self.cuts[segments]
        position = self.cuts[segments + 1]
        is_long = position - segment_start > _LONG_STRETCH
        for i in np.flatnonzero(is_long):
            edges = self._long_path(segment_start[i], position[i], seed[i])
            piece_at[self.start[edges] + shift[i]] = self.piece[edges]
        active = np.flatnonzero(~is_long)
        while len(active):
            position = position[active]
            segment_start = segment_start[active]
            shift = shift[active]
            seed = seed[active]
            edges = self._draw_edges(position, mix64(seed + position))
            position = self.start[edges]
            piece_at[position + shift] = self.piece[edges]
            active = np.flatnonzero(position > segment_start)

    def _long_path(self, start: int, end: int, seed: int) -> np.ndarray:
        """Sample an incoming edge for every position of a segment at once, then backtrack from the segment's end."""
        edge_ends = start + 1 + np.flatnonzero(np.diff(self.first[start + 1 : end + 2]))
        sampled_edges = np.zeros(end - start + 1, np.intp)
        sampled_edges[edge_ends - start] = self._draw_edges(
            edge_ends, mix64(seed + edge_ends)
        )
        backpointers = memoryview(self.start[sampled_edges] - start)
        on_path = np.zeros(len(sampled_edges), bool)
        position = end - start
        while position:
            on_path[position], position = True, backpointers[position]
        return sampled_edges[on_path]

    def _draw_edges(self, positions: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        draws = (hashes >> (64 - _RANDOM_BITS)).view(np.int64)
        edges = self.first.take(positions).astype(np.intp)
        pending = np.flatnonzero(draws >= self.threshold[edges])
        while len(pending):
            edges[pending] += 1
            pending = pending.compress(draws[pending] >= self.threshold[edges[pending]])
        return edges


def _edge_probabilities(
    edge_offsets: np.ndarray,
    edge_starts: np.ndarray,
    log_weights: np.ndarray,
    cuts: np.ndarray,
) -> np.ndarray:
    """Run forward filtering and return each edge's share of the total path weight at its end position."""
    forward = np.zeros(len(edge_offsets) - 1)
    probs = np.empty(len(edge_starts))
    lengths = np.diff(cuts)
    short_segments = np.flatnonzero(lengths <= _LONG_STRETCH)
    long_segments = np.flatnonzero(lengths > _LONG_STRETCH)
    for segment in long_segments:
        _forward_filter_sequential(
            range(cuts[segment] + 1, cuts[segment + 1]),
            edge_offsets,
            edge_starts,
            log_weights,
            forward,
        )
    # The long segments' forward sums are now known, so all their positions can be handled in one vectorized step.
    long_positions = concat_ranges(cuts[long_segments] + 1, lengths[long_segments])
    position = np.append(cuts[short_segments] + 1, long_positions)
    end = np.append(cuts[short_segments + 1], long_positions)
    while len(position):
        in_degree = edge_offsets[position + 1] - edge_offsets[position]
        edges = concat_ranges(edge_offsets[position], in_degree)
        target_idx = np.repeat(np.arange(len(position)), in_degree)
        scores = forward.take(edge_starts.take(edges)) + log_weights.take(edges)
        max_scores = np.full(len(position), -np.inf)
        np.maximum.at(max_scores, target_idx, scores)
        weights = np.exp(scores - max_scores[target_idx])
        totals = np.maximum(
            np.bincount(target_idx, weights, len(position)), 1
        )  # No edge ends inside a character.
        probs[edges] = weights / totals[target_idx]
        active = np.flatnonzero(position < end)
        position, end = position[active], end[active]
        forward[position] = max_scores[active] + np.log(totals[active])
        position += 1
    return probs


def _forward_filter_sequential(
    positions: range,
    edge_offsets: np.ndarray,
    edge_starts: np.ndarray,
    log_weights: np.ndarray,
    forward: np.ndarray,
) -> None:
    """Fill ``forward`` in place with the log of the total weight of all paths up to each position."""
    edge_offsets, edge_starts, log_weights, forward = map(
        memoryview, (edge_offsets, edge_starts, log_weights, forward)
    )
    for position in positions:
        edges = range(edge_offsets[position], edge_offsets[position + 1])
        if scores := [forward[edge_starts[edge]] + log_weights[edge] for edge in edges]:
            max_score = max(scores)
            forward[position] = max_score + math.log(
                sum([math.exp(score - max_score) for score in scores])
            )
