"""Test the toxicity model on synthetic texts that use placeholder words for insults and target groups."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from foldwise.llm import toxicity
from foldwise.llm.factorization import FactorizationMachine, SparseRows
from foldwise.llm.texts import sizes_to_offsets
from foldwise.llm.toxicity import BUCKET_BITS, STEM_BYTES, fit_toxicity
from foldwise.sources.outputs import create_summary_df
from tests.llm import plain
from tests.support import assert_close, sigmoid


def make_labels_df(spark, rows):
    return create_summary_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark, docs_of):
    texts = [
        plain.random_text(i, 20) + (" grumblewort" if i % 5 == 0 else "")
        for i in range(200)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
        (200, 0),
    ]
    return fit_toxicity(docs_of([*texts, None]), make_labels_df(spark, labels))


def test_learns_interactions_that_are_not_linearly_separable(spark, docs_of):
    rng = random.Random(0)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(1_000)]
    insults = ["snark", "blarg"]
    groups = ["elves", "imps"]
    docs = docs_of(
        f"{insults[a]} {plain.random_text(i, 8)} {groups[b]}"
        for i, (a, b) in enumerate(pairs)
    )
    labels = [(i, int(a == b)) for i, (a, b) in enumerate(pairs)]

    def held_out_accuracy(rank: int) -> float:
        scored_df = fit_toxicity(
            docs, make_labels_df(spark, labels[:800]), rank=rank
        ).score(docs.filter("doc_id >= 800"))
        return np.mean(
            [(row.score > 0.5) == labels[row.doc_id][1] for row in scored_df.collect()]
        )

    assert held_out_accuracy(rank=4) > 0.97 and held_out_accuracy(rank=0) < 0.8


def make_common_word_text(seed: int) -> str:
    """Return a text of 210 words sampled from a fixed 300-word vocabulary."""
    return " ".join(f"w{i}" for i in random.Random(seed).sample(range(300), 210))


def test_learns_interaction_of_neutral_words_among_more_frequent_terms(spark, docs_of):
    pairs = {"snark elves": 1, "snark imps": 0, "blarg elves": 0, "blarg imps": 1}
    rows = list(pairs.items()) * 600
    docs = docs_of(
        f"{pair} {make_common_word_text(i)}" for i, (pair, _) in enumerate(rows)
    )
    labels = make_labels_df(
        spark, [(i, toxic) for i, (_, toxic) in enumerate(rows[:2_000])]
    )
    scored = fit_toxicity(docs, labels).score(docs.filter("doc_id >= 2000")).collect()
    assert np.mean([(row.score > 0.5) == rows[row.doc_id][1] for row in scored]) > 0.95


def test_rare_toxic_terms_increase_score(spark, docs_of):
    insults = {i: "grumblewort" for i in range(0, 300, 10)} | {
        0: "zorp",
        10: "zorp",
        20: "quux",
    }
    docs = docs_of(
        f"{make_common_word_text(i)} {insults.get(i, '')}" for i in range(300)
    )
    model = fit_toxicity(
        docs, make_labels_df(spark, [(i, int(i in insults)) for i in range(300)])
    )
    unseen_docs = docs_of(
        f"{make_common_word_text(999)} {word}" for word in ("zorp", "quux", "calm")
    )
    seen_twice, seen_once, never_seen = (
        row.score for row in model.score(unseen_docs).orderBy("doc_id").collect()
    )
    assert seen_twice > seen_once > never_seen and seen_twice > 5 * never_seen


def test_detects_term_regardless_of_case_inflection_and_position(model, docs_of):
    texts = [
        "“GRUMBLEWORT”",
        f"{'calm ' * 300_000}grumblewort.",
        "grumbleworts",
        "calm",
        "",
        None,
    ]
    scores = [
        row.score
        for row in model.score(docs_of(texts))
        .orderBy("doc_id")
        .select("score")
        .collect()
    ]
    assert (
        scores[0] == scores[1] > 0.9
        and scores[2] > 0.3 > 0.05 > scores[3] == scores[4] == scores[5]
    )


def reference_hash_buckets(text: str) -> set[int]:
    """Return the text's feature buckets, hashed with SplitMix64.

    Each word is hashed by its length and its first and last eight bytes. Words longer than STEM_BYTES
    also contribute a hash of their stem.
    """

    def splitmix64(value: int) -> int:
        value = (value + 0x9E3779B97F4A7C15) % 2**64
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        return value ^ value >> 31

    def to_int(content: bytes) -> int:
        return int.from_bytes(content, "little")

    words = [word.encode() for word in re.findall(r"[^\W_]+", text.lower())]
    hashes = [
        splitmix64(
            splitmix64(to_int(word[:8]))
            + to_int(word[-8:]) * 0x9E3779B97F4A7C15
            + len(word)
        )
        for word in words
    ]
    hashes += [
        splitmix64(to_int(word[:STEM_BYTES]))
        for word in words
        if len(word) > STEM_BYTES
    ]
    return {value >> (64 - BUCKET_BITS) for value in hashes}


def test_scores_match_reference_sum_of_linear_and_pairwise_terms(model, docs_of):
    texts = [
        plain.random_text(5, 20),
        f"«{plain.random_text(6, 20).replace('é', 'É')}»—grumble_x, grumble!",
        "",
    ]
    texts.append(plain.random_text(10, 30))
    fm, expected = model.machine, []
    for buckets in map(reference_hash_buckets, texts):
        interactions = sum(
            fm.factors[a].astype(float) @ fm.factors[b]
            for a, b in combinations(buckets, 2)
        )
        expected.append(
            sigmoid(
                fm.bias[0]
                + sum(float(fm.weights[bucket]) for bucket in buckets)
                + interactions
            )
        )
    assert_close(
        [row.score for row in model.score(docs_of(texts)).orderBy("doc_id").collect()],
        expected,
        1e-5,
    )


def test_downsampling_preserves_minority_class_and_base_rate(spark, docs_of):
    """All training texts are identical, and each ID also has a second document with null text."""
    docs = docs_of(["same words"] * 200).union(docs_of([None] * 200))
    model = fit_toxicity(
        docs, make_labels_df(spark, [(i, int(i < 10)) for i in range(200)]), max_rows=20
    )
    assert model.score(docs_of(["same words"])).first().score == pytest.approx(
        0.05, abs=0.002
    )


def test_byte_limit_reduces_sample_size_without_truncating_rows(docs_of):
    texts = [plain.random_text(i, 500) for i in range(30)]
    rows, _ = toxicity._collect_training_rows(
        docs_of(texts).selectExpr("doc_id AS id", "text", "0 AS label"),
        max_bytes=20_000,
    )
    feature_sets = [
        set(features.tolist())
        for features in np.split(rows.features, rows.offsets[1:-1])
    ]
    assert 16_000 < rows.features.nbytes <= 20_000 and all(
        features in map(reference_hash_buckets, texts) for features in feature_sets
    )


def test_drop_toxic_preserves_non_toxic_edge_case_rows(model, odd_docs):
    docs = odd_docs.selectExpr("*", "1.0D AS score")
    assert plain.count_rows(model.drop_toxic(docs, 0.3)) == plain.count_rows(docs)
    assert model.drop_toxic(docs.limit(0), 0.3).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_predicts_non_toxic_without_toxic_training_examples(spark, docs_of, labels):
    docs = docs_of(["one", "two"])
    (score,) = {
        row.score
        for row in fit_toxicity(docs, make_labels_df(spark, labels))
        .score(docs)
        .collect()
    }
    assert score < 0.3


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradients():
    rng = np.random.default_rng(0)
    features = rng.random((30, 11)) < 0.4
    labels = rng.integers(2, size=30)
    rows = SparseRows(sizes_to_offsets(features.sum(axis=1)), features.nonzero()[1])
    params = [rng.normal(0, 0.4, shape) for shape in (1, 11, (11, 3))]
    interactions = np.einsum(
        "ri,ij,rj->r", features, np.triu(params[2] @ params[2].T, 1), features
    )
    assert_close(
        FactorizationMachine(*params).probabilities(rows),
        sigmoid(params[0] + features @ params[1] + interactions),
    )

    def log_loss(model_params: list[np.ndarray]) -> float:
        return -np.log(
            np.abs(1 - labels - FactorizationMachine(*model_params).probabilities(rows))
        ).mean()

    perturbations = [rng.normal(0, 1e-7, param.shape) for param in params]
    predicted_delta = sum(
        map(
            np.vdot,
            FactorizationMachine(*params).gradients(rows, labels),
            perturbations,
        )
    )
    assert log_loss(list(map(np.add, params, perturbations))) - log_loss(
        params
    ) == pytest.approx(predicted_delta, rel=1e-4)
