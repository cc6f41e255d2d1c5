"""Test the pipeline on a synthetic corpus with a case for every stage; "grumblewort" is a placeholder toxic term."""

import pandas as pd
import pytest

import corpus_pipeline
from foldwise.llm.pieces import decode
from foldwise.runtime import materialize
from tests.llm import plain

BENCHMARK_ITEM = plain.random_text(900, 30)
CLEAN_DOCS = {i: plain.random_text(i, 60) for i in range(100)}
TOXIC_DOCS = {
    100 + i: f"{plain.random_text(100 + i, 60)} grumblewort" for i in range(25)
}
DROPPED_DOCS_BY_STAGE = {
    "toxicity": TOXIC_DOCS | {200: f"Grumblewort! {plain.random_text(200, 60)}"},
    "exact_dedup": {201: CLEAN_DOCS[1], 202: CLEAN_DOCS[2].replace(" ", "", 5)},
    "simhash_near_dedup": {203: CLEAN_DOCS[3].replace("a", "A")},
    "benchmark_decontamination": {
        204: f"{plain.random_text(204, 60)} {BENCHMARK_ITEM}"
    },
}
RETAINED_EDGE_CASE_DOCS = {
    205: f"{plain.random_text(205, 900)} {BENCHMARK_ITEM}",
    206: None,
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        item
        for docs in (
            CLEAN_DOCS,
            RETAINED_EDGE_CASE_DOCS,
            *DROPPED_DOCS_BY_STAGE.values(),
        )
        for item in docs.items()
    ]
    pd.DataFrame(rows, columns=["doc_id", "text"]).assign(lang="xx").to_parquet(
        corpus_dir / "documents.parquet"
    )
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS]
    pd.DataFrame(labels, columns=["doc_id", "toxic"]).to_parquet(
        corpus_dir / "labels.parquet"
    )
    pd.DataFrame({"item_id": [1], "text": [BENCHMARK_ITEM]}).to_parquet(
        corpus_dir / "benchmark.parquet"
    )
    return corpus_dir


def test_each_stage_drops_only_expected_documents(spark, folder, vocabulary, tmp_path):
    encoded = corpus_pipeline.run_pipeline(spark, str(folder), str(tmp_path))
    remaining = (
        pd.read_parquet(folder / "documents.parquet").set_index("doc_id").sort_index()
    )
    for stage, dropped_docs in DROPPED_DOCS_BY_STAGE.items():
        remaining = remaining.drop(list(dropped_docs))
        pd.testing.assert_frame_equal(
            pd.read_parquet(tmp_path / stage).set_index("doc_id").sort_index(),
            remaining,
        )
    assert {
        row.doc_id: row.text for row in decode(encoded, vocabulary).collect()
    } == CLEAN_DOCS | RETAINED_EDGE_CASE_DOCS


def test_stages_handle_edge_case_rows_and_empty_input(spark, folder, odd_docs):
    docs, counts = odd_docs, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == odd_docs.dtypes
        assert stage(spark, docs.limit(0), str(folder)).collect() == []
        docs = materialize(stage(spark, docs, str(folder)))
        counts.append(docs.count())
    assert counts == [15, 11, 11, 11, 11]


def test_missing_tokenizer_model_raises_before_any_stage_runs(
    spark, folder, tmp_path, monkeypatch
):
    with pytest.raises(FileNotFoundError, match="no SentencePiece model"):
        corpus_pipeline.run_pipeline(
            spark, str(folder), str(tmp_path), model_path=str(tmp_path / "absent.model")
        )
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        corpus_pipeline.run_pipeline(spark, str(folder), str(tmp_path))
    assert not any(tmp_path.iterdir())
