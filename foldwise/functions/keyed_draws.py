"""Random numbers inside tasks that depend on nothing but a seed and the key of the thing they are drawn for.

An ordinary generator has a state, so a row's draw depends on how many rows came before it in its task, and hence
on the cores and the batch size. This one is counter-based (Salmon et al. 2011): the n-th draw of a key is a hash of
the seed, the key and n. Any task can make it, in any order and as often as it likes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood 2014).
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_SHORTS_PER_WORD = 4


@dataclass(frozen=True, eq=False)
class KeyedRandom:
    """One endless random stream per key. Every method gives one line per key, and the same whenever it is called."""

    states: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, *seeds: int | str) -> KeyedRandom:
        """Streams for 64-bit ``keys``. Other ``seeds`` give independent ones."""
        digest = blake2b(":".join(map(str, seeds)).encode(), digest_size=8).digest()
        return cls(
            _mix_bits(
                np.asarray(keys).astype(np.uint64) ^ np.uint64(int.from_bytes(digest))
            )
        )

    def __len__(self) -> int:
        return len(self.states)

    def __getitem__(self, chosen: np.ndarray | slice) -> KeyedRandom:
        return KeyedRandom(self.states[chosen])

    def words(self, count: int, first: int = 0) -> np.ndarray:
        """``count`` draws of 64 bits, from position ``first`` of each stream."""
        steps = np.arange(first + 1, first + count + 1, dtype=np.uint64) * _INCREMENT
        return _mix_bits(self.states[:, None] + steps)

    def shorts(self, count: int, first: int = 0) -> np.ndarray:
        """Likewise draws of 16 bits, which cost a quarter as much."""
        word, skipped = divmod(first, _SHORTS_PER_WORD)
        words = self.words(math.ceil((skipped + count) / _SHORTS_PER_WORD), word)
        return words.astype("<u8", copy=False).view("<u2")[:, skipped : skipped + count]

    def random(self, size: tuple[int, ...], first: int = 0) -> np.ndarray:
        """Uniform draws strictly between 0 and 1. The first axis of ``size`` runs over the keys."""
        return (
            (self.words(math.prod(size[1:]), first) >> np.uint64(12)) + 0.5
        ).reshape(size) / 2.0**52

    def exponential(self, size: tuple[int, ...]) -> np.ndarray:
        return -np.log(self.random(size))

    def order(self) -> np.ndarray:
        """The positions of the keys in a random order."""
        return self.words(1)[:, 0].argsort()


def _mix_bits(words: np.ndarray) -> np.ndarray:
    """Scramble in place, so that every bit depends on all others."""
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        words ^= words >> np.uint64(shift)
        words *= multiplier
    words ^= words >> np.uint64(31)
    return words
