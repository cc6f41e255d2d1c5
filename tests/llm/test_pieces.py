"""Test that sampled segmentations follow the expected distribution, are reproducible and decode losslessly."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm.piece_vocabulary import Vocabulary
from foldwise.llm.pieces import decode, encode, sample_pieces, decode_pieces
from foldwise.llm.texts import mix64
from tests.llm import plain

PIECE_PROBABILITIES = {
    " ": 0.1,
    "a": 0.2,
    "b": 0.15,
    " a": 0.2,
    "ab": 0.1,
    "ba": 0.05,
    " aba": 0.02,
    "é": 0.08,
    "bé": 0.1,
}


def segmentations(text: str, pieces) -> list[tuple[str, ...]]:
    if not text:
        return [()]
    return [
        (p, *rest)
        for p in pieces
        if text.startswith(p)
        for rest in segmentations(text[len(p) :], pieces)
    ]


@pytest.mark.parametrize(("alpha", "further"), [(0, {}), (0.5, {}), (1, {"a b": 0.01})])
def test_segmentations_are_sampled_in_proportion_to_weight(alpha, further):
    probabilities = PIECE_PROBABILITIES | further
    num_samples = 40_000
    pieces = list(probabilities)
    piece_bytes = [*map(str.encode, pieces), *(bytes([byte]) for byte in range(256))]
    scores = dict(enumerate(map(math.log, probabilities.values())))
    small_vocab = Vocabulary.of(
        piece_bytes, scores, range(len(pieces), len(piece_bytes))
    )
    sampled = sample_pieces(
        small_vocab,
        pa.array(["aba bé a a"] * num_samples),
        mix64(np.arange(num_samples)).view(np.int64),
        alpha,
    )
    counts = Counter(
        tuple(pieces[piece_id] for piece_id in ids) for ids in sampled.to_pylist()
    )
    weights = {
        path: math.prod(map(probabilities.get, path)) ** alpha
        for path in segmentations(" aba bé a a", pieces)
    }
    assert set(counts) <= set(weights)
    for path, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(counts[path] - expected) < 4.5 * math.sqrt(expected) + 1


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text() | st.text(" ▁\n<s>aé𠮷")))
def test_arbitrary_text_round_trips(vocabulary, texts):
    ids = sample_pieces(
        vocabulary, pa.array(texts, pa.string()), np.arange(len(texts)), 0.1
    )
    assert decode_pieces(vocabulary, ids).cast(pa.large_string()).to_pylist() == texts


@pytest.mark.parametrize("long_from", [0, 5, 2**11])
def test_sampling_is_independent_of_long_span_threshold(
    vocabulary, monkeypatch, long_from
):
    runs = [f"x {'=' * 3_000} end", " " * 2_500, "на" * 1_000, "a" * 2_049]
    texts = pa.array([*runs, "𠮷é", plain.random_text(0, 80), "", None])

    def sample_with_threshold(threshold: int) -> pa.Array:
        monkeypatch.setattr("foldwise.llm.pieces._LONG_STRETCH", threshold)
        return sample_pieces(
            vocabulary, texts, mix64(np.arange(len(texts))).view(np.int64), 0.2
        )

    assert sample_with_threshold(long_from) == sample_with_threshold(2**20)
    assert (
        decode_pieces(vocabulary, sample_with_threshold(long_from)).cast(pa.string())
        == texts
    )


def test_large_alpha_yields_whole_words(vocabulary):
    (ids,) = sample_pieces(
        vocabulary, pa.array(["the wonderful world"]), np.arange(1), 50
    ).to_pylist()
    assert vocabulary.spellings.take(ids).to_pylist() == [
        b" the",
        b" wonderful",
        b" world",
    ]


def test_sampling_depends_on_key_and_seed_but_not_partitioning(vocabulary, docs_of):
    docs = docs_of([plain.random_text(i % 3, 60) for i in range(12)])

    def collect_piece_ids(df, seed: int) -> dict:
        return {
            row.doc_id: tuple(row.piece_ids)
            for row in encode(df, vocabulary, seed=seed).collect()
        }

    baseline = collect_piece_ids(docs, 0)
    assert collect_piece_ids(docs.orderBy("text").coalesce(1), 0) == baseline
    assert len({*baseline.values(), *collect_piece_ids(docs, 1).values()}) == 24


def test_encodes_and_decodes_edge_case_rows(vocabulary, odd_docs):
    encoded_df = encode(odd_docs, vocabulary).filter("lossless")
    assert plain.count_rows(
        decode(encoded_df.drop("text"), vocabulary), odd_docs.columns
    ) == plain.count_rows(odd_docs)
    assert [
        row.piece_ids
        for row in encode(odd_docs.filter("doc_id IN (1, 2)"), vocabulary).collect()
    ] == [None, []]
    assert encode(odd_docs.limit(0), vocabulary).collect() == []
