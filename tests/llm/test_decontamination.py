"""Test the FM-index against brute-force search, and the flagging of contaminated documents."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm.decontamination import (
    remove_hit_spans,
    drop_contaminated,
    find_contamination,
)
from foldwise.llm.fm_index import NO_SYMBOL, FMIndex
from foldwise.llm.frames import with_computed
from foldwise.runtime import materialize
from foldwise.sources.outputs import create_summary_df
from tests.llm import plain


def make_items_df(spark, rows):
    return create_summary_df(spark, rows, "item_id long, text string")


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.lists(st.integers(1, 5), min_size=1, max_size=4)),
)
def test_fm_index_finds_all_occurrences(symbols, phrases):
    padded = np.array(
        [phrase + [NO_SYMBOL] * (4 - len(phrase)) for phrase in phrases], np.int32
    ).reshape(-1, 4)
    expected = [
        (i, pos)
        for i, phrase in enumerate(phrases)
        for pos in range(200)
        if symbols[pos : pos + len(phrase)] == phrase
    ]
    assert (
        sorted(zip(*FMIndex(np.array(symbols, int), sample_step=5).occurrences(padded)))
        == expected
    )


@pytest.mark.parametrize("block_bytes", [2**20, 150])
def test_contamination_matches_reference_on_edge_cases(spark, odd_docs, block_bytes):
    passage = plain.random_text(0, 120).split()
    items = [
        (10, ", ".join(passage[5:25])),
        (9, " ".join(passage[10:30])),
        (9, "TICK tick"),
        (None, "𠮷"),
        (3, None),
    ]
    items += [(4, "?!"), (5, " ".join([*passage[50:62], "unseen"])), (9, "TICK tick")]
    annotated = find_contamination(
        odd_docs, make_items_df(spark, items), block_bytes=block_bytes
    )
    rows = annotated.collect()
    assert (
        len(rows) == odd_docs.count()
        and annotated.columns[: len(odd_docs.columns)] == odd_docs.columns
    )
    for row, (mask, ids) in zip(
        rows, plain.reference_contamination([row.text for row in rows], items, 13)
    ):
        assert (row.n_words, row.n_hit, row.item_ids) == (len(mask), sum(mask), ids)
        assert row.hit_spans == plain.find_marked_spans(mask)
    assert {row.doc_id for row in rows if row.contaminated} == {4, 5, -9, 10}


def test_multi_block_search_materializes_hits_without_text(
    spark, odd_docs, monkeypatch, as_if_large
):
    passage = plain.random_text(0, 120).split()
    items = make_items_df(
        spark, [(i, " ".join(passage[10 * i : 10 * i + 15])) for i in range(8)]
    )
    expected = plain.count_rows(find_contamination(odd_docs, items))
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("foldwise.llm.decontamination.materialize", spy_materialize)
    monkeypatch.setattr("foldwise.llm.frames.BROADCAST_BYTES", 0)
    assert (
        plain.count_rows(find_contamination(odd_docs, items, block_bytes=250))
        == expected
    )
    assert len(materialized_dfs) > 1 and all(
        "text" not in df.columns and df.count() <= 2 for df in materialized_dfs
    )


def test_shard_size_scales_with_benchmark_size_without_changing_results(
    spark, docs_of, monkeypatch
):
    docs = docs_of([plain.random_text(i, 40) for i in range(20)])
    items = [(i, plain.random_text(i, 40)) for i in range(10, 90)]
    expected = plain.count_rows(
        find_contamination(docs, make_items_df(spark, items), shard_bytes=1)
    )
    shard_sizes = []

    def spy_with_computed(*args):
        shard_sizes.append(args[-1])
        return with_computed(*args)

    monkeypatch.setattr("foldwise.llm.decontamination.with_computed", spy_with_computed)
    monkeypatch.setattr("foldwise.llm.decontamination.CHUNK_BYTES", 1_000)
    monkeypatch.setattr("foldwise.llm.decontamination.BLOCK_BYTES", 8_000)
    results = [
        find_contamination(docs, make_items_df(spark, items[:count]))
        for count in (1, 10, 80)
    ]
    assert 1_000 == shard_sizes[0] < shard_sizes[1] < shard_sizes[2] == 8_000
    assert plain.count_rows(results[1]) == plain.count_rows(results[2]) == expected


def test_threshold_is_five_percent_and_matches_do_not_span_documents(spark, docs_of):
    docs = docs_of(
        ["a b " + "x " * 38, "a b " + "x " * 39, "x a", "b x", None]
    ).coalesce(1)
    result = drop_contaminated(
        docs.selectExpr("*", "true AS contaminated"), make_items_df(spark, [(1, "A-b")])
    ).collect()
    assert [(row.doc_id, row.contaminated) for row in result] == [
        (1, True),
        (2, True),
        (3, True),
        (4, True),
    ]


def test_removes_hit_spans_from_text(spark, docs_of):
    annotated = find_contamination(
        docs_of(["Keep: Red, FOX! rest", None]), make_items_df(spark, [(1, "red fox")])
    )
    assert [row.kept_text for row in remove_hit_spans(annotated).collect()] == [
        "Keep: ! rest",
        "",
    ]


def test_empty_tables(spark, docs_of):
    assert (
        drop_contaminated(docs_of(["a b", ""]), make_items_df(spark, [])).count() == 2
    )
    assert (
        drop_contaminated(docs_of([]), make_items_df(spark, [(1, "a")])).collect() == []
    )
