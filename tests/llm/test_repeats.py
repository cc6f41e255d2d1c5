"""Test byte-level and word-level substring deduplication against brute-force window counting."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm import repeats, substring_dedup
from foldwise.llm.string_sort import sort_with_lcp
from foldwise.llm.substring_dedup import remove_repeated_words
from foldwise.llm.suffix_dedup import remove_repeated_bytes
from foldwise.llm.texts import TextBuffer
from tests.llm import plain


def assert_bytes_removed(docs, size: int, **options) -> None:
    rows = remove_repeated_bytes(docs, size, **options).collect()
    assert Counter(
        repr(list(row[: len(docs.columns)])) for row in rows
    ) == plain.count_rows(docs)
    contents = [plain.utf8(row.text) for row in rows]
    for row, content, mask in zip(
        rows, contents, plain.mark_repeated_tokens(contents, size)
    ):
        assert row.removed_spans == plain.find_marked_spans(mask)
        assert row.kept_bytes == bytes(plain.drop_marked_tokens(content, mask))


def assert_words_removed(docs, size: int, **options) -> None:
    rows = remove_repeated_words(docs, size, **options).collect()
    assert Counter(
        repr(list(row[: len(docs.columns)])) for row in rows
    ) == plain.count_rows(docs)
    sequences = [tuple(plain.utf8(row.text).split()) for row in rows]
    for row, words, mask in zip(
        rows, sequences, plain.mark_repeated_tokens(sequences, size)
    ):
        assert (row.n_words, row.n_removed, row.removed_spans) == (
            len(words),
            sum(mask),
            plain.find_marked_spans(mask),
        )
        assert row.kept_text.encode().split() == plain.drop_marked_tokens(words, mask)


parametrize_removers = pytest.mark.parametrize(
    "assert_removed", [assert_bytes_removed, assert_words_removed]
)


@parametrize_removers
def test_handles_edge_case_rows_and_empty_input(odd_docs, assert_removed):
    assert_removed(odd_docs, 60)
    assert_removed(odd_docs.limit(0), 60)


@pytest.mark.parametrize("size", [1, 14])
def test_finds_random_byte_repeats_across_bucket_boundaries(docs_of, size):
    rng = random.Random(size)
    texts = ["".join(rng.choices("a\0", k=rng.randint(0, 150))) for _ in range(60)]
    assert_bytes_removed(docs_of([*texts, "z"]), size, bucket_bytes=1_000)


@pytest.mark.parametrize(("size", "common_from"), [(1, 2_000), (11, 2_000), (11, 5)])
def test_finds_random_word_repeats_with_common_and_rare_minimizers(
    docs_of, size, common_from
):
    rng = random.Random(size)
    # The two long words cause a hash collision because they differ only in the middle.
    words = ["aaaaaaaa1aaaaaaaa ", "aaaaaaaa2aaaaaaaa\n\n", "b\t"]
    texts = [
        "".join(rng.choices(words, [5, 5, 1], k=rng.randint(0, 80))) for _ in range(40)
    ]
    assert_words_removed(docs_of([*texts, "z"]), size, common_from=common_from)


@pytest.mark.parametrize(
    ("assert_removed", "size", "options"),
    [(assert_bytes_removed, 100, {}), (assert_words_removed, 16, {"common_from": 50})],
)
def test_frequent_passage_does_not_cause_bucket_skew(
    docs_of, monkeypatch, as_if_large, assert_removed, size, options
):
    passage = plain.random_text(0, 15)
    texts = [f"{i % 300} {passage} {i % 300}" for i in range(330)] + [
        f"{passage} and so on and on"
    ] * 300
    find_repeats = repeats.find_repeats
    bucket_sizes = []

    def find_repeats_spy(df, buckets, partition_fn, search_fn):
        salts = np.random.default_rng(0).integers(2**62, size=len(texts))
        bucket_sizes.extend(
            np.bincount(partition_fn(TextBuffer.of(pa.array(texts)), salts).bucket)
        )
        return find_repeats(df, buckets, partition_fn, search_fn)

    monkeypatch.setattr(repeats, "find_repeats", find_repeats_spy)
    monkeypatch.setattr("foldwise.llm.frames.BROADCAST_BYTES", 0)
    assert_removed(docs_of(texts), size, **options)
    assert max(bucket_sizes) < 0.3 * sum(bucket_sizes)


@pytest.mark.parametrize(
    ("assert_removed", "size", "options"),
    [(assert_bytes_removed, 24, {}), (assert_words_removed, 12, {"common_from": 150})],
)
def test_finds_same_repeats_when_buckets_share_tasks_and_ranges(
    docs_of, monkeypatch, assert_removed, size, options
):
    rng = random.Random(size)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(60)]
    texts += [f"{i} {plain.random_text(0, 20)} {i}" for i in range(30)] + [None]
    materialize = repeats.materialize
    partition_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        partition_counts.append(materialized_df.rdd.getNumPartitions())
        return materialized_df

    monkeypatch.setattr(repeats, "materialize", materialize_spy)
    monkeypatch.setattr(repeats, "ENOUGH_TASKS", 1)
    monkeypatch.setattr("foldwise.llm.suffix_dedup.MAX_RANGES", 40)
    docs = docs_of(texts)
    assert_removed(docs, size, bucket_bytes=100, **options)
    assert partition_counts[0] <= 2 * docs.sparkSession.sparkContext.defaultParallelism


@pytest.mark.parametrize("longest_ending", [0, 25])
def test_splits_ranges_dominated_by_one_anchor(docs_of, monkeypatch, longest_ending):
    rng = random.Random(longest_ending)
    # The passage is one window long, so nearly all suffixes start at its anchor.
    passage = plain.random_text(1, 200).encode().hex()[:100]
    endings = (
        "".join(rng.choices("abc", k=rng.randint(0, longest_ending)))
        for _ in range(600)
    )
    texts = [passage[rng.randint(0, len(ending)) :] + ending for ending in endings]
    find_repeats = repeats.find_repeats
    bucket_sizes = []

    def find_repeats_spy(df, buckets, partition_fn, search_fn):
        salts = np.random.default_rng(0).integers(-(2**63), 2**63, size=len(texts))
        bucket_sizes.extend(
            np.bincount(partition_fn(TextBuffer.of(pa.array(texts)), salts).bucket)
        )
        return find_repeats(df, buckets, partition_fn, search_fn)

    monkeypatch.setattr(repeats, "find_repeats", find_repeats_spy)
    monkeypatch.setattr(repeats, "ENOUGH_TASKS", 1)
    monkeypatch.setattr("foldwise.llm.suffix_dedup.MAX_RANGES", 4)
    assert_bytes_removed(docs_of(texts), 100, bucket_bytes=2_000)
    assert max(bucket_sizes) < 0.08 * sum(bucket_sizes)


def test_moderately_frequent_passage_is_salted_across_few_buckets(docs_of):
    texts = [f"{i} {plain.random_text(0, 60)}" for i in range(100)]
    matcher = substring_dedup._WindowMatcher(size=16, gram=4, buckets=1_000)
    common_ngrams = substring_dedup._find_common_grams(
        repeats.select_keyed_texts(docs_of(texts), "doc_id", "text"), matcher, 25
    )
    bucketed = matcher.deal(
        TextBuffer.of(pa.array(texts)), np.arange(100), common_ngrams
    )
    assert (
        max(
            len(set(bucketed.bucket[bucketed.mark == key]))
            for key in set(bucketed.mark)
        )
        == 4
    )


def test_keeps_windows_with_same_words_in_different_order(docs_of):
    assert_words_removed(
        docs_of(
            [
                "a b c d e f g h i j k l",
                "b a c d e f g h i j k l",
                "a b c d e f g h i j l k",
            ]
        ),
        12,
    )


def test_keeps_repeat_one_byte_below_minimum_length(docs_of):
    long_enough, too_short = (
        plain.random_text(seed, 200).encode().hex()[:size]
        for seed, size in ((1, 400), (2, 399))
    )
    rows = remove_repeated_bytes(
        docs_of(
            [f"x{long_enough}x", f"yy{long_enough}", f"x{too_short}x", f"y{too_short}y"]
        )
    ).collect()
    assert {row.doc_id: row.removed_spans for row in rows} == {
        0: [(1, 401)],
        1: [(2, 402)],
        2: [],
        3: [],
    }


def test_preserves_whitespace_around_remaining_words(docs_of):
    rows = (
        remove_repeated_words(docs_of(["one\n\ntwo a b\tc end", "a  b c"]), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text for row in rows] == ["one\n\ntwo  end", ""]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([bytes(8), b"\xff" * 8, bytes(7) + b"a"]),
            min_size=3,
            max_size=3,
        )
    )
)
def test_multikey_quicksort_returns_sort_order_and_lcp_lengths(chunk_lists):
    strings = [b"".join(chunks) for chunks in chunk_lists]
    order, lcp_lengths = sort_with_lcp(
        np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 24)
    )
    ordered = [strings[i] for i in order]
    assert ordered == sorted(strings) and sorted(order) == list(range(len(strings)))
    for previous, current, lcp in zip(ordered, ordered[1:], lcp_lengths[1:]):
        assert previous[:lcp] == current[:lcp] and (
            lcp == 24 or previous[lcp] != current[lcp]
        )
