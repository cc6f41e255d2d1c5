"""Corpus table readers and the production settings shared by the jobs and the pipeline.

A corpus is a directory with ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text), ``labels`` (doc_id, toxic), ``embeddings`` (vec_id, embedding) and ``conversations``
(conv_id, turn, role, text), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, crc32, length

from foldwise.llm.piece_vocabulary import Vocabulary
from foldwise.llm.pieces import encode
from foldwise.llm.toxicity import ToxicityModel, fit_toxicity
from foldwise.runtime import ensure_min_partitions
from foldwise.sources.tables import table_path

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
TOXICITY_THRESHOLD = 0.3
TOKENIZER_MODEL_FILE = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read(spark, data_dir, "documents"), "doc_id")


def longest_first(text: Column) -> Column:
    return -length(text)


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the quarter of documents whose labels are never used for training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return fit_toxicity(
        read_documents(spark, data_dir),
        read(spark, data_dir, "labels").filter(~is_held_out()),
    )


def resolve_tokenizer_path(model_path: str | None = None) -> str:
    """Return the path of an existing SentencePiece model, defaulting to the one in the TOKENIZER_DIR directory."""
    if not model_path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a SentencePiece model's path, or set TOKENIZER_DIR to the folder of {TOKENIZER_MODEL_FILE}."
        )
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL_FILE)
    if not os.path.isfile(path):
        raise FileNotFoundError(f"There is no SentencePiece model at {path}.")
    return path


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize each document into SentencePiece ids."""
    encoded = encode(
        docs.select("doc_id", "text"),
        Vocabulary.load(resolve_tokenizer_path(model_path)),
    )
    return encoded.select(
        "doc_id",
        "piece_ids",
        array_size("piece_ids").cast("long").alias("n_pieces"),
        "lossless",
    )
