"""Jobs that run the text operators on the corpus tables with production settings.

Every job scans its full input table. Jobs that remove content from texts report hashes of the resulting texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    floor,
    get,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    posexplode,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    try_add,
    try_multiply,
    try_subtract,
    xxhash64,
    zip_with,
)

from foldwise.functions.sql_text import double_literal
from foldwise.llm import corpus
from foldwise.llm.chats import format_chats
from foldwise.llm.collocations import mine_collocations
from foldwise.llm.corpus import read, read_documents
from foldwise.llm.decontamination import find_contamination
from foldwise.llm.exact_dedup import find_duplicates, remove_whitespace
from foldwise.llm.main_text import (
    extract_main_text,
    fit_block_classifier,
    load_seed_pages,
)
from foldwise.llm.sharding import assign_shards
from foldwise.llm.simhash import find_near_duplicates
from foldwise.llm.substring_dedup import remove_repeated_words
from foldwise.llm.suffix_dedup import remove_repeated_bytes
from foldwise.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    fit_url_model,
    classify_urls,
    load_seed_urls,
)
from foldwise.llm.whitening import fit_whitening, is_valid_vector
from foldwise.runtime import ensure_min_partitions

ROW_OVERHEAD_BYTES = 8
# Embeddings are floored to this many steps per unit, so that vectors differing only by noise are deduplicated.
EMBEDDING_QUANTIZATION_STEPS = 256
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

# DuckDB SQL equivalent of ``exact_copies``.
EXACT_DUPLICATES_SQL = r"""
WITH contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM contents
"""


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, clustered by language, source and length."""
    text = coalesce("text", lit(""))
    metadata_df = read_documents(spark, data_dir).select(
        "doc_id",
        "lang",
        "source",
        "n_chars",
        (octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    sharded_df = assign_shards(
        metadata_df,
        ["lang", "source", "n_chars"],
        "size",
        shards=shards,
        together="text_hash",
    )
    law_col = lit("bytes").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a decision tree fitted on the seed pages."""
    pages_df = ensure_min_partitions(read(spark, data_dir, "pages"), "page_id")
    extracted_df = extract_main_text(
        pages_df, fit_block_classifier(load_seed_pages(spark))
    )
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model fitted on the seed URLs."""
    classified_df = classify_urls(
        read(spark, data_dir, "pages"), fit_url_model(load_seed_urls(spark)), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    scored_df = corpus.train_toxicity_model(spark, data_dir).score(
        read_documents(spark, data_dir)
    )
    predicted = (col("score") >= corpus.TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document as a sampled SentencePiece segmentation and check that it round-trips."""
    return corpus.encode_documents(read_documents(spark, data_dir), model_path)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram shared with a benchmark item."""
    contamination_df = find_contamination(
        read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the longest document in each group as kept."""
    duplicates_df = find_duplicates(
        read_documents(spark, data_dir),
        normalise=remove_whitespace,
        prefer=corpus.longest_first,
        describe={"text_sha256": _sha256},
    )
    return duplicates_df.drop("row_key")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates whose SimHash fingerprints of three-word shingles differ in at most two bits."""
    groups_df = find_near_duplicates(
        read_documents(spark, data_dir),
        corpus.SHINGLE_WORDS,
        corpus.MAX_HAMMING_DISTANCE,
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once, and report counts and a hash of the remainder."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeated_bytes(read_documents(spark, data_dir), min_bytes=400).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        _sha256("kept_bytes").alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 35-word sequence that occurs more than once, and report counts and a hash of the remainder."""
    deduped_df = remove_repeated_words(read_documents(spark, data_dir), window=35)
    single_spaced = trim(regexp_replace("kept_text", r"\s(?:\s+|(?<! ))", " "))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _sha256(single_spaced).alias("kept_sha256")
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 4
) -> DataFrame:
    """Whiten the quantized embeddings with a model fitted on the distinct vectors.

    Returns one row per valid vector and component. ``deviation`` is a vector's exact squared distance from the mean
    times n squared, or null on 64-bit overflow.
    """
    quantized = transform(
        "embedding", lambda x: floor(EMBEDDING_QUANTIZATION_STEPS * x.cast("double"))
    )
    valid_df = read(spark, data_dir, "embeddings").filter(
        is_valid_vector(col("embedding"))
    )
    quantized_df = valid_df.select("vec_id", quantized.alias("x"))
    model = fit_whitening(quantized_df.select("x").distinct(), "x", components)
    n = lit(model.n).cast("long")
    zero = lit(0).cast("long")
    sums = expr(f"array({', '.join(map(double_literal, model.sums))})").try_cast(
        "array<long>"
    )
    diffs = zip_with(
        "x",
        sums,
        lambda x, total: try_subtract(try_multiply(n, coalesce(x, zero)), total),
    )
    deviation = aggregate(
        diffs, zero, lambda acc, diff: try_add(acc, try_multiply(diff, diff))
    )
    whitened_df = model.transform(quantized_df, "x").select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    return whitened_df.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        lit(model.identity_error).alias("identity_error"),
    )


def collocations(
    spark: SparkSession, data_dir: str, min_count: int = 100, top: int = 2_000
) -> DataFrame:
    """Rank each language's frequent n-grams of two to five words by association strength."""
    return mine_collocations(
        read_documents(spark, data_dir), min_count, max_words=5, top=top
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one chat-formatted text, with the spans of the assistant turns as its loss mask."""
    return format_chats(read(spark, data_dir, "conversations"))
