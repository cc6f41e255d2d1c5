"""Multikey quicksort (Bentley and Sedgewick, 1997) for fixed-length byte strings."""

from __future__ import annotations

import numpy as np

from foldwise.llm.texts import sizes_to_offsets, concat_ranges


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix whose width is a multiple of eight.

    Each range of rows is three-way partitioned around a pivot on one 8-byte digit, and only the partition equal
    to the pivot advances to the next digit. Each step is vectorized across all unsorted ranges.
    """
    digits = np.ascontiguousarray(strings).view(">u8")
    order = np.arange(len(digits))
    rng = np.random.default_rng(0)
    start, size, depth = np.array([[0], [len(digits)], [0]])
    while (is_unsorted := (size > 1) & (depth < digits.shape[1])).any():
        start = start[is_unsorted]
        size = size[is_unsorted]
        depth = depth[is_unsorted]
        positions = concat_ranges(start, size)
        range_ids = np.repeat(np.arange(len(size)), size)
        row_ids = order[positions]
        digit = digits[row_ids, depth[range_ids]].astype(np.uint64)
        pivot = digit[sizes_to_offsets(size)[:-1] + rng.integers(size)][range_ids]
        partition_ids = 3 * range_ids + (digit >= pivot) + (digit > pivot)
        order[positions] = np.sort(partition_ids << 32 | row_ids) & 0xFFFFFFFF
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(size)).reshape(
            -1, 3
        )
        start = (
            start[:, None] + np.cumsum(partition_sizes, axis=1) - partition_sizes
        ).ravel()
        size = partition_sizes.ravel()
        depth = (depth[:, None] + [0, 1, 0]).ravel()
    return order


def common_prefix_lengths(strings: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return each row's common prefix length in bytes with ``others``, either a matching matrix or a single string."""
    is_mismatch = np.ones((len(strings), others.shape[-1] + 1), bool)
    np.not_equal(strings[:, : others.shape[-1]], others, out=is_mismatch[:, :-1])
    return is_mismatch.argmax(axis=1)


def sort_with_lcp(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and each sorted string's longest common prefix (LCP) length with its predecessor."""
    order = multikey_quicksort(strings)
    sorted_strings = strings[order]
    lcp = np.zeros(len(order), np.int64)
    lcp[1:] = common_prefix_lengths(sorted_strings[1:], sorted_strings[:-1])
    return order, lcp
