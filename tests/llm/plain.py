"""Naive reference implementations of the text operators, used to compute expected test results."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from collections.abc import Sequence
from itertools import combinations, groupby

import xxhash


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeféßø", k=rng.randint(2, 7))) for _ in range(n_words)
    )


def count_rows(df, columns=None) -> Counter:
    """Count the occurrences of each distinct row, for order-independent comparison."""
    return Counter(
        repr([row[name] for name in columns or df.columns]) for row in df.collect()
    )


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def find_marked_spans(mask: Sequence[bool]) -> list[tuple[int, int]]:
    """Return the half-open span of each maximal run of marked positions."""
    runs = (
        list(run)
        for marked, run in groupby(range(len(mask)), mask.__getitem__)
        if marked
    )
    return [(run[0], run[-1] + 1) for run in runs]


def mark_repeated_tokens(
    sequences: Sequence[Sequence], window: int
) -> list[list[bool]]:
    """Return a mask per sequence marking the tokens covered by a window that occurs more than once."""
    counts = Counter(
        tokens[i : i + window]
        for tokens in sequences
        for i in range(len(tokens) - window + 1)
    )
    masks = [[False] * len(tokens) for tokens in sequences]
    for tokens, mask in zip(sequences, masks):
        for i in range(len(tokens) - window + 1):
            if counts[tokens[i : i + window]] > 1:
                mask[i : i + window] = [True] * window
    return masks


def drop_marked_tokens(tokens: Sequence, mask: Sequence[bool]) -> list:
    return [token for token, marked in zip(tokens, mask) if not marked]


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    words = utf8(text).lower().split()
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    hashes = Counter(
        xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), 42)
        for i in starts
    )
    bit_counts = [
        sum(count for value, count in hashes.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(starts))


def reference_connected_components(nodes: Sequence[int], edges) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {node: find(node) for node in nodes}


def reference_near_duplicate_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    pairs = combinations(fingerprints.items(), 2)
    edges = (
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    )
    return reference_connected_components(list(fingerprints), edges)


def reference_contamination(
    texts: Sequence[str | None], items, window: int
) -> list[tuple[list[bool], list[str]]]:
    """For each text, return a mask of matched words and the IDs of the matching benchmark items."""

    def tokenize(text: str | None) -> tuple[bytes, ...]:
        return tuple(
            re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", utf8(text).lower())
        )

    item_ids_by_ngram: dict[tuple, set[str]] = {}
    for item_id, text in items:
        words = tokenize(text)
        for i in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[i : i + window], set()).add(
                "" if item_id is None else str(item_id)
            )
    results = []
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for words in map(tokenize, texts):
        mask, matched_ids = [False] * len(words), set()
        for size in ngram_sizes:
            for i in range(len(words) - size + 1):
                if words[i : i + size] in item_ids_by_ngram:
                    mask[i : i + size] = [True] * size
                    matched_ids |= item_ids_by_ngram[words[i : i + size]]
        results.append((mask, sorted(matched_ids)))
    return results
