"""Check collocation mining against naive n-gram counting. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm import collocations, jobs
from foldwise.llm.collocations import COLLOCATIONS_SQL, mine_collocations
from foldwise.llm.stripes import NO_SKEW, PrefixSkew, Stripes, merge_sorted_stripes
from foldwise.operators import joins
from foldwise.sources.outputs import create_summary_df
from tests.support import assert_same_rows


def count_phrases(rows, max_words: int) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for lang, text in rows:
        for clause in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", clause)
            for size in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(
                    zip(*(words[i:] for i in range(size)))
                )
    return counts


def is_subphrase(words: tuple, other: tuple) -> bool:
    return any(
        other[i : i + len(words)] == words for i in range(len(other) - len(words) + 1)
    )


def reference_collocations(
    rows, min_count: int, max_words: int = 5, subsumed_percent: int = 100
) -> list[tuple]:
    results = []
    for lang, counts in count_phrases(rows, max_words).items():
        n_words, scored = (
            sum(count for words, count in counts.items() if len(words) == 1),
            [],
        )
        candidates = {
            words: freq
            for words, freq in counts.items()
            if len(words) > 1 and freq >= min_count
        }
        for words, freq in candidates.items():
            superphrase_counts = (
                count
                for other, count in candidates.items()
                if other != words and is_subphrase(words, other)
            )
            if all(
                100 * count < subsumed_percent * freq for count in superphrase_counts
            ):
                splits = (
                    (k, counts[words[:k]], counts[words[k:]])
                    for k in range(1, len(words))
                )
                score, _, left, right = min(
                    (1000 * freq * n_words // (left * right), k, left, right)
                    for k, left, right in splits
                )
                scored.append((-score, -freq, b" ".join(words), left, right))
        for rank, (score, freq, phrase, left, right) in enumerate(
            sorted(scored), start=1
        ):
            results.append(
                (lang, rank, phrase.decode(), -freq, left, right, n_words, -score)
            )
    return sorted(results)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    fragments = [
        "New York",
        "new",
        "york",
        "of the",
        "the",
        "É",
        "é",
        "𠮷",
        "～",
        "\xa0",
        "once upon a TIME there was",
        "x\0",
    ]
    separators = [" "] * 9 + ["\t", "  ", ".", ", ", "\n", "\x0b", "?"]
    texts = (
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(150))
        for _ in range(60)
    )
    generated = [(rng.choice(["en", "de", "und", "", None]), text) for text in texts]
    return [
        *generated,
        generated[0],
        ("en", None),
        ("fr", ""),
        ("fr", " .. "),
        ("it", "la " * 40_000),
        ("it", "la di " * 9),
    ]


def test_job_matches_python_and_sql_references(spark, tables):
    result = jobs.collocations(spark, tables.folder).toArrow()
    docs = tables.read("documents")
    assert_same_rows(result, tables.query(COLLOCATIONS_SQL))
    assert sorted(zip(*result.to_pydict().values())) == reference_collocations(
        zip(docs.lang, docs.text), 100
    )


def test_handles_edge_case_rows_and_conflicting_column_names(spark, rows):
    docs = create_summary_df(spark, rows, "`a.b` string, text string").selectExpr(
        "*", "1 AS lang", "2 AS hash", "3 AS a"
    )
    expected = reference_collocations(rows, 4)
    assert (
        sorted(mine_collocations(docs.coalesce(2), 4, lang_column="a.b").collect())
        == expected
    )
    assert {len(row[2].split(" ")) for row in expected} == {
        2,
        3,
        4,
        5,
    } and "upon a" not in {row[2] for row in expected}
    assert mine_collocations(docs.limit(0), lang_column="a.b").collect() == []


def test_matches_reference_with_saturated_sieve_small_chunks_and_shuffle_joins(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(collocations, "MAX_SIEVE_CELLS", 1)
    monkeypatch.setattr(collocations, "COUNTED_AT_ONCE", 3_000)
    monkeypatch.setattr(collocations, "_PROBED_SHARE", 1.0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    docs = create_summary_df(spark, rows, "lang string, text string").coalesce(2)
    result = mine_collocations(docs, 6, max_words=3, subsumed_percent=40, top=25)
    assert sorted(result.collect()) == [
        row for row in reference_collocations(rows, 6, 3, 40) if row[1] <= 25
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 10**12 + 1
    left = 7 * 10**12 + 3
    right = 3 * 10**12 + 7
    n_words = 10**14 + 9
    candidate = create_summary_df(
        spark,
        [("en", "a b", freq, 2)],
        "lang string, phrase string, a long, n_words int",
    )
    counts = create_summary_df(
        spark,
        [("en", "a", left), ("en", "b", right)],
        "lang string, phrase string, f long",
    )
    corpus_sizes = create_summary_df(spark, [("en", n_words)], "lang string, n long")
    assert collocations._find_weakest_splits(
        candidate, counts, corpus_sizes
    ).first().score == 1000 * freq * n_words // (left * right)


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.text("abA .\n", max_size=40) | st.none(), min_size=1, max_size=6),
    st.integers(1, 3),
    st.booleans(),
)
def test_merged_stripes_preserve_prefix_and_extension_counts(
    texts, prefix_length, is_skewed
):
    def build_stripes(text, skew) -> pa.RecordBatch:
        docs = pa.record_batch(
            {"lang": [b"en"], "text": pa.array([text], pa.string()).cast(pa.binary())}
        )
        return Stripes.of_texts(docs, prefix_length, None, skew).packed()

    hashes = np.unique(build_stripes(texts[0], NO_SKEW)["hash"].to_numpy())
    skew = PrefixSkew(hashes, np.full(len(hashes), 3)) if is_skewed else NO_SKEW
    packed = pa.Table.from_batches([build_stripes(text, skew) for text in texts])
    result = Counter()
    for batch in merge_sorted_stripes(
        1,
        packed.sort_by([("hash", "ascending"), ("segment", "ascending")]).to_batches(2),
    ):
        for row in batch.to_pylist():
            prefix = tuple(row["prefix"].split())
            result.update(
                {prefix: row["total"]}
                | {(*prefix, w): n for w, n in zip(row["words"], row["counts"])}
            )
    expected = count_phrases([("en", text) for text in texts], prefix_length + 1)["en"]
    assert result == {
        words: count for words, count in expected.items() if len(words) >= prefix_length
    }
