"""Corpus pipeline: filter toxic documents, remove exact and near duplicates, decontaminate, then tokenize.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory. Every stage
except the last only filters rows and preserves the schema; extra columns of any name pass through.

Null text is filtered like empty text, and empty input produces empty output. IDs may be null or non-unique.
The two deduplication stages keep one of each set of identical rows; the other stages treat them all the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.llm import corpus
from foldwise.llm.decontamination import drop_contaminated
from foldwise.llm.exact_dedup import drop_duplicate_documents, remove_whitespace
from foldwise.llm.simhash import drop_near_copies
from foldwise.sources.outputs import OutputFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents in ``sf_dir`` and drop documents scoring 0.3 or higher."""
    return corpus.train_toxicity_model(spark, sf_dir).drop_toxic(
        docs, corpus.TOXICITY_THRESHOLD
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest document, breaking ties by smallest ID."""
    return drop_duplicate_documents(
        docs, normalise=remove_whitespace, prefer=corpus.longest_first
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each connected component of SimHash near duplicates."""
    return drop_near_copies(docs, corpus.SHINGLE_WORDS, corpus.MAX_HAMMING_DISTANCE)


def drop_benchmark_contamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, corpus.read(spark, sf_dir, "benchmark"))


def tokenize_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``piece_ids``, ``n_pieces`` and ``lossless``. Null text yields null ``piece_ids``."""
    return corpus.encode_documents(docs, model_path)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_contamination),
    ("sentencepiece", tokenize_documents),
]


def run_pipeline(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Run all stages on ``documents``, writing each output to Parquet under the stage name and reading it back.

    If ``out_dir`` is omitted, outputs go to a new directory under the session's shared directory. The SentencePiece
    model path is resolved before any stage runs.
    """
    stage_kwargs = {
        tokenize_documents: {"model_path": corpus.resolve_tokenizer_path(model_path)}
    }
    output = OutputFolder.for_job(spark, "corpus_pipeline", out_dir)
    docs = corpus.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = output.write_table(
            name, stage(spark, docs, sf_dir, **stage_kwargs.get(stage, {}))
        )
    return docs
