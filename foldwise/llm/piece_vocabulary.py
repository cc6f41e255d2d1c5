"""A SentencePiece vocabulary with per-piece log probabilities and a byte-level trie for matching pieces."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece

from foldwise.llm.texts import TextBuffer, sizes_to_offsets, concat_ranges

SPACE_SYMBOL = "▁"

# SentencePiece scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True, eq=False)
class _DoubleArrayTrie:
    """A double-array trie rooted at 0. A transition to ``base[node] + byte`` is valid if its parent is ``node``."""

    base: np.ndarray
    parent: np.ndarray
    piece: np.ndarray

    @classmethod
    def of(cls, piece_ids: Mapping[bytes, int]) -> _DoubleArrayTrie:
        prefixes = sorted(
            {b"", *(key[: end + 1] for key in piece_ids for end in range(len(key)))}
        )
        prefix_to_idx = {prefix: i for i, prefix in enumerate(prefixes)}
        parent_idx, last_byte = np.array(
            [(prefix_to_idx[prefix[:-1]], prefix[-1]) for prefix in prefixes[1:]]
        ).T
        min_byte = np.full(len(prefixes), 256)
        max_byte = np.zeros(len(prefixes), int)
        np.minimum.at(min_byte, parent_idx, last_byte)
        np.maximum.at(max_byte, parent_idx, last_byte)
        child_offsets = 256 + sizes_to_offsets(np.maximum(max_byte - min_byte + 1, 0))
        node = np.append(
            0, child_offsets[parent_idx] - min_byte[parent_idx] + last_byte
        )
        base, parent, piece = np.full((3, child_offsets[-1] + 256), -1, np.int32)
        base[node], parent[node[1:]] = child_offsets[:-1] - min_byte, node[parent_idx]
        piece[node] = [piece_ids.get(prefix, -1) for prefix in prefixes]
        return cls(base, parent, piece)


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Byte strings and log probabilities indexed by piece id, plus the fallback piece id for each byte."""

    spellings: pa.Array
    log_probabilities: np.ndarray
    byte_pieces: np.ndarray
    trie: _DoubleArrayTrie
    has_pieces_across_words: bool

    @classmethod
    def of(
        cls,
        spellings: Sequence[bytes],
        scores: Mapping[int, float],
        byte_pieces: Sequence[int],
    ) -> Vocabulary:
        """Build a vocabulary from normal pieces' log probabilities (``scores``) and per-byte ids (``byte_pieces``)."""
        fallback_score = min(scores.values(), default=0) - _UNKNOWN_PENALTY
        return cls(
            pa.array(spellings, pa.large_binary()),
            np.array(
                [scores.get(piece, fallback_score) for piece in range(len(spellings))]
            ),
            np.array(byte_pieces, np.int32),
            _DoubleArrayTrie.of({spellings[piece]: piece for piece in scores}),
            any(b" " in spellings[piece].lstrip(b" ") for piece in scores),
        )

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a SentencePiece ``.model`` file, which must have byte fallback enabled.

        Unigram scores are log probabilities. BPE scores are only merge ranks, so BPE pieces are assigned
        Zipf-distributed probabilities in id order.
        """
        model = sentencepiece.SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_pieces)):
            raise ValueError(
                f"{path} has no byte fallback, so it cannot encode every text without loss."
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece
            for piece in range(len(model))
            if not any(check(piece) for check in special_checks)
        ]
        scores = np.array(model.get_score(normal_ids))
        if np.array_equal(scores, scores.round()):
            zipf = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(zipf / zipf.sum())
        id_to_bytes = {
            piece: model.id_to_piece(piece).replace(SPACE_SYMBOL, " ").encode()
            for piece in normal_ids
        }
        id_to_bytes |= {piece: bytes([byte]) for byte, piece in enumerate(byte_pieces)}
        spellings = [id_to_bytes.get(piece, b"") for piece in range(len(model))]
        return cls.of(spellings, dict(zip(normal_ids, scores)), byte_pieces)

    def matches(
        self, texts: TextBuffer
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield all piece matches as ``(length, start positions, piece ids)`` tuples.

        Characters with no piece of their own also match via byte fallback, so every text has a segmentation.
        """
        codes = texts.codes
        is_text_boundary = np.zeros(len(codes) + 1, bool)
        is_text_boundary[texts.offsets] = True
        is_char_start = np.append(codes & 0xC0 != 0x80, True) | is_text_boundary
        char_starts = np.flatnonzero(is_char_start)
        # Each character's byte length, stored at its start offset; reset to 0 once it matches a piece on its own.
        unmatched_lengths = np.zeros(len(codes), np.int32)
        unmatched_lengths[char_starts[:-1]] = np.diff(char_starts)

        start, node, length = char_starts[:-1], 0, 0
        while len(start):
            child = self.trie.base[node].astype(np.intp) + codes[start + length]
            in_trie = np.flatnonzero(self.trie.parent[child] == node)
            start = start[in_trie]
            node = child[in_trie]
            length = length + 1
            piece = self.trie.piece[node]
            matched = np.flatnonzero((piece >= 0) & is_char_start[start + length])
            match_starts = start[matched]
            yield length, match_starts, piece[matched]
            unmatched_lengths[
                match_starts.compress(unmatched_lengths[match_starts] == length)
            ] = 0
            active = np.flatnonzero(~is_text_boundary[start + length])
            start, node = start[active], node[active]

        fallback_positions = concat_ranges(
            np.flatnonzero(unmatched_lengths), unmatched_lengths[unmatched_lengths > 0]
        )
        yield 1, fallback_positions, self.byte_pieces[codes[fallback_positions]]
