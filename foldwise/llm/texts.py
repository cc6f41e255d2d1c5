"""Store a batch of texts in one byte buffer for vectorized tokenization, hashing and slicing."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
LETTERS_AND_DIGITS = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to an unsigned 64-bit value with SplitMix64."""
    values = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the row that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class TextBuffer:
    """Texts packed into a contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> TextBuffer:
        """Build a buffer from an Arrow string or binary array. Nulls become empty texts."""
        array = pc.fill_null(array.cast(pa.large_binary()), b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            data[offsets[0] : offsets[-1]].to_pybytes() if data else b"",
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lowered(self) -> TextBuffer:
        """Return a copy with ASCII letters lowercased and all other bytes unchanged."""
        return TextBuffer(self.data.lower(), self.offsets)

    def numbers_at(
        self, positions: np.ndarray | slice, size: np.ndarray | int
    ) -> np.ndarray:
        """Read ``size`` bytes (at most eight) at each position as a little-endian unsigned integer."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=1
        )
        return uint64_view[positions] & _LOW_BYTE_MASKS[size]

    def words(self, word_bytes: bytes) -> WordIndex:
        """Tokenize each text into maximal runs of the bytes in a ``byte_class`` table."""
        in_word = np.frombuffer(self.data.translate(word_bytes), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return WordIndex(self.data, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class WordIndex:
    """Word ``j`` is ``data[starts[j]:ends[j]]``; text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        byte_offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_gaps = TextBuffer(self.data, byte_offsets).to_arrow()
        return words_and_gaps.take(np.arange(0, 2 * len(self), 2))

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the vocabulary."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def single_spaced(self) -> WordIndex:
        """Return the same words in a new buffer, separated by single spaces."""
        all_words = pa.LargeListArray.from_arrays([0, len(self)], self.to_arrow())
        joined = pc.binary_join(all_words, pa.scalar(b" ", pa.large_binary()))
        byte_offsets = sizes_to_offsets(self.ends - self.starts + 1)
        return WordIndex(
            joined[0].as_py(), byte_offsets[:-1], byte_offsets[1:] - 1, self.offsets
        )

    def hashes(self) -> np.ndarray:
        """Hash each word by its length and its first and last eight bytes."""
        buffer = TextBuffer(self.data, self.offsets)
        sizes = self.ends - self.starts
        n_bytes = np.minimum(sizes, 8)
        head = buffer.numbers_at(self.starts, n_bytes)
        tail = buffer.numbers_at(self.ends - n_bytes, n_bytes)
        return mix64(mix64(head) + tail * GOLDEN_GAMMA + sizes.astype(np.uint64))
