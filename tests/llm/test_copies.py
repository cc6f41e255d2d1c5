"""Test exact and near-duplicate detection, the Hamming trie join and connected components."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length, spark_partition_id

from foldwise.llm.components import connected_components
from foldwise.llm.corpus import longest_first
from foldwise.llm.exact_dedup import (
    drop_duplicate_documents,
    find_duplicates,
    remove_whitespace,
)
from foldwise.llm.frames import salted_left_join
from foldwise.llm.hamming_trie import find_similarity_edges, find_close_pairs
from foldwise.llm.simhash import (
    drop_near_copies,
    find_near_duplicates,
    with_fingerprint,
)
from foldwise.sources.outputs import create_summary_df
from tests.llm import plain


def collect_dedup_results(df) -> list[tuple]:
    return [(row.keep_id, row.group_size, row.kept) for row in sorted(df.collect())]


def test_dedup_keeps_longest_text_and_breaks_ties_by_smallest_id(docs_of):
    docs = docs_of(["ab", "a\x0bb", "a\rb", "a\xa0b", None, "", "AB"])
    result = find_duplicates(docs, normalise=remove_whitespace, prefer=longest_first)
    expected = [
        (1, 3, False),
        (1, 3, True),
        (1, 3, False),
        (3, 1, True),
        (4, 2, True),
        (4, 2, False),
        (6, 1, True),
    ]
    assert collect_dedup_results(result) == expected


def test_hash_collisions_do_not_merge_distinct_documents(docs_of):
    result = find_duplicates(
        docs_of(["ab", "cd", "ab", "ef", "xyz", "xyz", "q"]), content_hash=length
    )
    expected = [
        (0, 2, True),
        (1, 1, True),
        (0, 2, False),
        (3, 1, True),
        (4, 2, True),
        (4, 2, False),
        (6, 1, True),
    ]
    assert collect_dedup_results(result) == expected


@pytest.mark.parametrize(
    ("drop", "dropped"),
    [(drop_duplicate_documents, {1, 6, 10}), (drop_near_copies, {1, 2, 6, 10})],
)
def test_dedup_keeps_one_unmodified_row_per_group_on_edge_cases(
    odd_docs, drop, dropped
):
    expected = [
        repr(list(row))
        for position, row in enumerate(odd_docs.collect())
        if position not in dropped
    ]
    result = drop(odd_docs)
    assert result.dtypes == odd_docs.dtypes and plain.count_rows(
        result
    ) == dict.fromkeys(expected, 1)
    assert drop(odd_docs.limit(0)).collect() == []


def test_drops_duplicates_without_broadcast_join(docs_of, monkeypatch, as_if_large):
    monkeypatch.setattr("foldwise.llm.frames.BROADCAST_BYTES", 0)
    docs = docs_of(["same" if i % 3 else f"text {i}" for i in range(30)])
    assert sorted(
        row.doc_id for row in drop_duplicate_documents(docs.union(docs)).collect()
    ) == [0, 1, *range(3, 30, 3)]


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(3_000).selectExpr("id", "if(id % 2 = 0, -1, id) AS key")
    joined = salted_left_join(
        df, df.selectExpr("key", "2 * key AS twice").distinct(), "key", "id"
    )
    partition_sizes = [
        row["count"]
        for row in joined.filter("twice = 2 * key")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 3_000 and max(partition_sizes) < 750


def test_fingerprints_match_reference_on_edge_cases(odd_docs, docs_of):
    docs = odd_docs.select("doc_id", "text").union(
        docs_of(["One", "ÉA b", "a b c d", "A\tB\nC  D "])
    )
    for row in with_fingerprint(docs).collect():
        assert row.fingerprint % 2**64 == plain.fingerprint(row.text)


def test_transitive_near_duplicates_form_one_component(docs_of):
    words = plain.random_text(0, 1_500).split()
    texts = []
    for step in range(60):
        words[23 * step] = f"edit{step}"
        texts += [" ".join(words), plain.random_text(step + 1, 30)]
    expected = plain.reference_near_duplicate_components(
        dict(enumerate(map(plain.fingerprint, texts))), 2
    )
    result = find_near_duplicates(docs_of(texts)).collect()
    assert {row.doc_id: row.component_id for row in result} == expected
    assert {row.doc_id for row in result if row.kept} == set(expected.values())
    fingerprints = {row.doc_id: row.fingerprint % 2**64 for row in result}
    assert any(
        (fingerprints[member] ^ fingerprints[root]).bit_count() > 2
        for member, root in expected.items()
    )


def make_clustered_fingerprints(seed: int, count: int, bits: range) -> list[int]:
    """Generate signed 64-bit fingerprints clustered around a few centres."""
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
        for _ in range(count)
    )
    return sorted(
        {((rng.choice(centres) ^ mask) + 2**63) % 2**64 - 2**63 for mask in flip_masks}
    )


@settings(deadline=None, database=None, max_examples=40)
@given(st.integers(0, 10**6), st.integers(1, 150), st.integers(0, 4))
def test_trie_traversal_finds_each_close_pair_exactly_once(seed, count, max_distance):
    values = np.array(make_clustered_fingerprints(seed, count, range(64)))
    halves = [half for half in (values[values < 0], values[values >= 0]) if len(half)]
    expected = [
        (a, b)
        for a, b in combinations(values.tolist(), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    for subtrees in (
        [(values, values)],
        [*zip(halves, halves), *combinations(halves, 2)],
    ):
        result = [
            pair
            for a, b in subtrees
            for pairs in find_close_pairs(a, b, max_distance)
            for pair in pairs.T.tolist()
        ]
        assert sorted(tuple(sorted(pair)) for pair in result) == expected


def test_splitting_oversized_subtrees_preserves_connectivity(spark):
    values = make_clustered_fingerprints(1, 250, range(36, 64))
    edges = find_similarity_edges(
        create_summary_df(spark, zip(values), "fingerprint long"), 2, subtree_size=35
    ).collect()
    assert plain.reference_connected_components(
        values, edges
    ) == plain.reference_near_duplicate_components(dict(zip(values, values)), 2)


def test_connected_components_of_path_and_star_graphs_split_across_tasks(spark):
    path_nodes = random.Random(0).sample(range(-20, 20), 14)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, leaf) for leaf in range(100, 130)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    result = connected_components(
        create_summary_df(spark, edges, "a long, b long"), links_per_task=6
    ).collect()
    expected = plain.reference_connected_components(
        list({node for edge in edges for node in edge}), edges
    )
    assert sorted(result) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
