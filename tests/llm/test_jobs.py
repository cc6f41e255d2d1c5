"""Test each job on the sample tables against a reference implementation."""

import html
import os
import re
import zlib
from urllib.parse import urlsplit

import pytest
import sentencepiece

from foldwise.llm import corpus, jobs
from tests.llm import plain
from tests.support import auc


@pytest.fixture(scope="module")
def texts(tables):
    return tables.read("documents").set_index("doc_id").text.to_dict()


def collect_by_id(df):
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def test_repeated_bytes(spark, tables, texts):
    contents = [plain.utf8(text) for text in texts.values()]
    expected = {
        doc_id: (
            len(mask),
            sum(mask),
            len(plain.find_marked_spans(mask)),
            plain.sha256(bytes(plain.drop_marked_tokens(content, mask))),
        )
        for doc_id, content, mask in zip(
            texts, contents, plain.mark_repeated_tokens(contents, 400)
        )
    }
    assert collect_by_id(jobs.repeated_bytes(spark, tables.folder)) == expected
    assert any(0 < removed < size for size, removed, *_ in expected.values())


def test_repeated_words(spark, tables, texts):
    sequences = [tuple(plain.utf8(text).split()) for text in texts.values()]
    expected = {
        doc_id: (
            len(words),
            sum(mask),
            plain.sha256(b" ".join(plain.drop_marked_tokens(words, mask))),
        )
        for doc_id, words, mask in zip(
            texts, sequences, plain.mark_repeated_tokens(sequences, 35)
        )
    }
    assert collect_by_id(jobs.repeated_words(spark, tables.folder)) == expected
    assert any(0 < removed < size for size, removed, _ in expected.values())


def test_near_copies(spark, tables, texts):
    fingerprints = {doc_id: plain.fingerprint(text) for doc_id, text in texts.items()}
    components = plain.reference_near_duplicate_components(fingerprints, 2)
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", components[doc_id]) for doc_id in texts
    }
    assert collect_by_id(jobs.near_copies(spark, tables.folder)) == expected


def test_benchmark_contamination(spark, tables, texts):
    items = list(tables.read("benchmark").itertuples(index=False))
    expected = {}
    for doc_id, (mask, ids) in zip(
        texts, plain.reference_contamination(list(texts.values()), items, 13)
    ):
        digest = plain.sha256(",".join(ids).encode())
        expected[doc_id] = (
            len(mask),
            sum(mask),
            len(ids),
            digest,
            any(mask) and 20 * sum(mask) >= len(mask),
        )
    assert collect_by_id(jobs.benchmark_contamination(spark, tables.folder)) == expected
    assert any(row[-1] for row in expected.values())


def test_exact_copies_match_reference_sql(spark, tables):
    expected = {
        row.pop("doc_id"): tuple(row.values())
        for row in tables.query(jobs.EXACT_DUPLICATES_SQL).to_pylist()
    }
    assert collect_by_id(jobs.exact_copies(spark, tables.folder)) == expected


def test_exact_copies_match_reference_grouping(spark, tables, texts):
    groups, expected = {}, {}
    for doc_id, text in texts.items():
        groups.setdefault(b"".join(plain.utf8(text).split()), []).append(doc_id)
    for content, ids in groups.items():
        keep_id = min(ids, key=lambda doc_id: (-len(texts[doc_id] or ""), doc_id))
        expected |= {
            doc_id: (keep_id, len(ids), doc_id == keep_id, plain.sha256(content))
            for doc_id in ids
        }
    assert collect_by_id(jobs.exact_copies(spark, tables.folder)) == expected and len(
        groups
    ) < len(texts)


def test_document_shards_are_balanced_and_contiguously_numbered(spark, tables, texts):
    assignments = (
        jobs.document_shards(spark, tables.folder).toPandas().set_index("doc_id")
    )
    assert assignments["size"].to_dict() == {
        doc_id: len(plain.utf8(text)) + 8 for doc_id, text in texts.items()
    }
    assert assignments.text_crc32.to_dict() == {
        doc_id: zlib.crc32(plain.utf8(text)) for doc_id, text in texts.items()
    }
    shards = assignments.groupby("shard")
    assert list(shards.groups) == list(range(24))
    assert (
        shards["size"].sum() - assignments["size"].sum() / 24
    ).abs().max() <= assignments["size"].max()
    assert all(sorted(shard.slot) == list(range(len(shard))) for _, shard in shards)


def test_page_texts_match_article_content(spark, tables):
    expected = {}
    for page_id, url, page in tables.read("pages").itertuples(index=False):
        article = (
            re.search("<article>(.*)</article>", page, re.DOTALL)[1] if page else ""
        )
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("<p>|</h1>", article)
        )
        text = "\n\n".join(" ".join(words) for words in blocks if words)
        expected[page_id] = (url, text, len(text))
    assert collect_by_id(jobs.page_texts(spark, tables.folder)) == expected


def test_url_verdicts_apply_rules_and_block_unmatched_spam(spark, tables):
    verdicts_df = jobs.url_verdicts(spark, tables.folder)
    assert "Python" not in verdicts_df._jdf.queryExecution().executedPlan().toString()
    actual = verdicts_df.toPandas().set_index("page_id")
    urls = tables.read("pages").set_index("page_id").url.fillna("")
    assert (
        actual.host.to_dict()
        == urls.map(lambda url: urlsplit(url).netloc.lower()).to_dict()
    )
    assert actual.path.to_dict() == urls.map(lambda url: urlsplit(url).path).to_dict()
    matched = actual[actual.rule.notna()]
    unmatched = actual[actual.rule.isna()]
    assert set(zip(matched.rule, matched.verdict)) <= {
        (rule.name, rule.verdict) for rule in jobs.URL_RULES
    }
    assert not unmatched.host.str.endswith(".net").any()
    assert list(unmatched.verdict == "block") == list(
        unmatched.host.str.contains("casino|bets|pills|ads-")
    )


def test_toxicity_scores_rank_held_out_documents(spark, tables, texts):
    scored = jobs.toxicity_scores(spark, tables.folder).toPandas().set_index("doc_id")
    assert scored.held_out.to_dict() == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in texts
    }
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.3)).all()
    )
    held_out = tables.read("labels").dropna().join(scored, "doc_id").query("held_out")
    assert auc(held_out.toxic, held_out.score) > 0.85
    assert held_out.query("toxic == 0").predicted.mean() < 0.05


def test_sampled_pieces_decode_with_sentencepiece(spark, tables, texts):
    model = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], corpus.TOKENIZER_MODEL_FILE)
    )
    encoded = collect_by_id(jobs.sampled_pieces(spark, tables.folder))
    assert {
        doc_id: ids and model.decode(ids) for doc_id, (ids, _, _) in encoded.items()
    } == texts
    assert all(
        lossless and count == (ids and len(ids))
        for ids, count, lossless in encoded.values()
    )
