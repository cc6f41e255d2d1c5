"""An FM-index (Ferragina and Manzini, 2000) over an integer sequence, with batched pattern search."""

from __future__ import annotations

import numpy as np

from foldwise.llm.texts import concat_ranges

NO_SYMBOL = -1


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._blocks).astype(np.int64)
        self._ones_before_block = np.cumsum(popcounts) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        block = positions >> 6
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before_block[block] + np.bitwise_count(
            self._blocks[block] & low_mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level, branching on the least significant bit first.

    Each level stores all left children before all right children, so the leaves end up in symbol order. A traversal
    therefore yields the number of smaller symbols plus the symbol's rank, which is the FM-index's LF mapping.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count smaller symbols plus equal ones before each position. ``symbols`` defaults to those at ``positions``."""
        for level, bits in enumerate(self._levels):
            goes_right = bits[positions] if symbols is None else symbols >> level & 1
            ones = bits.ones_before(positions)
            positions = np.where(goes_right, bits.zeros + ones, positions - ones)
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    size, prefix_length = len(symbols), 1
    order = np.arange(size)
    tied = np.arange(size)
    rank = symbols.astype(np.int64)
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        keys = keys[key_order]
        is_first = np.append(True, keys[1:] != keys[:-1])
        order[tied], rank[suffixes] = suffixes, np.maximum.accumulate(tied * is_first)
        tied = tied[~(is_first & np.append(is_first[1:], True))]
        prefix_length = 2 * prefix_length
    return order


class FMIndex:
    """The Burrows-Wheeler transform of positive symbols, with a suffix array sampled every ``sample_step`` positions."""

    def __init__(self, symbols: np.ndarray, sample_step: int = 8) -> None:
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(symbols).astype(np.int32)
        is_sampled = suffixes % sample_step == 0
        self._size = len(symbols)
        self._largest = symbols.max()
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def occurrences(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and start position of every match. Patterns are rows padded with ``NO_SYMBOL``."""
        matched, (start, stop) = self._backward_search(patterns)
        return np.repeat(matched, stop - start), self._locate(
            concat_ranges(start, stop - start)
        )

    def _backward_search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        candidates = np.flatnonzero((patterns <= self._largest).all(axis=1))
        interval = np.tile([[0], [self._size]], len(candidates))
        for offset in reversed(range(patterns.shape[1])):
            symbols = patterns[candidates, offset]
            interval = np.where(
                symbols == NO_SYMBOL,
                interval,
                self._preceding.sorted_rank(interval, symbols),
            )
            has_match = interval[0] < interval[1]
            candidates = candidates[has_match]
            interval = interval[:, has_match]
        return candidates, interval

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by following the LF mapping to a sampled suffix."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.ones_before(rows[is_sampled])] + steps
            )
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
