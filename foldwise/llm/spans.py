"""Merge and remove text spans, expressed as byte or word offsets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.llm.texts import (
    TextBuffer,
    WordIndex,
    to_list_array,
    sizes_to_offsets,
    offsets_to_row_ids,
)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
# Size of one span in a Spark row.
SPAN_BYTES = 32


@dataclass(frozen=True)
class Spans:
    """Zero-based, half-open intervals, where span ``k`` covers ``[start[k], end[k])`` in text ``row[k]``."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, array: pa.ListArray) -> Spans:
        """Build spans from a ``SPANS_TYPE`` column, treating null as an empty list."""
        counts = pc.fill_null(pc.list_value_length(array), 0).to_numpy()
        start, end = (field.to_numpy() for field in array.flatten().flatten())
        return cls(offsets_to_row_ids(sizes_to_offsets(counts)), start, end)

    @classmethod
    def concatenated(cls, *parts: Spans) -> Spans:
        columns = [
            np.zeros((3, 0), np.int64),
            *((part.row, part.start, part.end) for part in parts),
        ]
        return cls(*np.concatenate(columns, axis=1))

    def __len__(self) -> int:
        return len(self.row)

    def merged(self) -> Spans:
        """Sort the spans and merge those that overlap or are adjacent within a text."""
        if not len(self):
            return self
        base = self.row.astype(np.int64) << 32
        starts = np.sort(base + self.start)
        ends = np.sort(base + self.end)
        has_gap = starts[1:] > ends[:-1]
        starts = starts[np.append(True, has_gap)]
        ends = ends[np.append(has_gap, True)]
        return Spans(starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF)

    def covered(self, num_rows: int) -> np.ndarray:
        """Return the total span length per text. The spans must already be merged."""
        return np.bincount(self.row, self.end - self.start, num_rows).astype(np.int64)

    def to_arrow(self, num_rows: int) -> pa.ListArray:
        """Convert to an Arrow array with one list per text. The spans must already be merged."""
        pairs = pa.StructArray.from_arrays(
            [self.start.astype(np.int64), self.end.astype(np.int64)], ["start", "end"]
        )
        return to_list_array(np.searchsorted(self.row, np.arange(num_rows + 1)), pairs)

    def in_bytes(self, texts: TextBuffer, words: WordIndex) -> Spans:
        """Convert word spans to byte spans, from the start of the first word to the end of the last."""
        first_word = words.offsets[self.row]
        first_byte = texts.offsets[self.row]
        start = words.starts[first_word + self.start]
        end = words.ends[first_word + self.end - 1]
        return Spans(self.row, start - first_byte, end - first_byte)

    def cut_from(self, texts: TextBuffer) -> TextBuffer:
        """Return the texts with these byte spans removed. The spans must already be merged."""
        base = texts.offsets[self.row]
        starts = np.append(0, base + self.end)
        ends = np.append(base + self.start, len(texts.data))
        remaining_data = b"".join(
            texts.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        )
        return TextBuffer(
            remaining_data, sizes_to_offsets(texts.sizes - self.covered(len(texts)))
        )
