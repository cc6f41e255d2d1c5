"""Score documents for toxicity with a factorization machine over hashed terms.

Unlike a linear model, a factorization machine also learns pairwise interactions, such as an insult combined with
the mention of a group, that are toxic even though neither term is on its own.

Terms are lowercased words and their stems. Features are binary, so a long text does not dilute a toxic passage.
Terms are hashed into a fixed number of buckets, each with a weight and latent factors. How well a bucket
separates the classes affects only the prior on their magnitude.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    length,
    lower,
    regexp_replace,
    struct,
    xxhash64,
)

from foldwise.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from foldwise.llm.frames import column, with_computed
from foldwise.llm.texts import (
    LETTERS_AND_DIGITS,
    TextBuffer,
    sizes_to_offsets,
    offsets_to_row_ids,
    mix64,
)
from foldwise.operators.reshaping import stack
from foldwise.runtime import materialize, ship_package

STEM_BYTES = 6
BUCKET_BITS = 20
BUCKETS = 2**BUCKET_BITS

# Prior odds that a term is uninformative on its own.
_NEUTRAL_PRIOR_ODDS = 100
_MIN_PRIOR_SCALE = 0.01
# Pairs far outnumber terms, so a factor's prior scale is a small base plus a small fraction of the weight's scale.
_FACTOR_SPREAD, _FACTOR_SHARE = 0.2, 0.05
# Document frequency at which a term gets half the base variance. Without this shrinkage, rare terms would overfit.
_SHRINKAGE_PSEUDOCOUNT = 20


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Toxicity classifier backed by a factorization machine whose features are term hash buckets."""

    machine: FactorizationMachine

    def score(
        self, docs: DataFrame, text_column: str = "text", output: str = "score"
    ) -> DataFrame:
        """Add the probability that each document is toxic, based only on its full text.

        Returns one row per input row, so empty input gives empty output. An existing ``output`` column is
        overwritten. Null and empty texts get the same score as texts with no known terms.
        """

        def score_batch(text: pa.Array) -> list[np.ndarray]:
            # Round away floating-point noise from the summation order, which depends on the other rows in the batch.
            return [self.machine.probabilities(_term_presence_matrix(text)).round(9)]

        return with_computed(
            docs, score_batch, [_normalize_text(text_column)], f"{output} double"
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with all columns unchanged."""
        nested_df = docs.select(
            struct("*").alias("document"), column(text_column).alias("text")
        )
        return (
            self.score(nested_df).filter(col("score") < threshold).select("document.*")
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_rows: int = 50_000,
    rank: int = 4,
    max_bytes: int = 128 * 2**20,
) -> ToxicityModel:
    """Fit on documents labelled 0 or 1, sampling by ID hash if they exceed ``max_rows`` or ``max_bytes``.

    The sample is collected once, at four bytes per distinct bucket per row. Every term in the sampled documents is
    used, with ``rank`` latent factors; longer texts reduce the row count rather than exceed the byte limit. The row
    limit downsamples the majority class first, and the bias is corrected accordingly (King and Zeng 2001).

    Null labels and labels with no matching document are ignored. An ID with both labels is treated as toxic.
    Documents are deduplicated by ID, with ties broken by their terms rather than row order. If either class has no
    examples, as with empty input, the model gives every text the same score.
    """
    ship_package(docs.sparkSession)
    label = column(label_column).cast("int")
    id_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(column(id_column).alias("id"))
        .agg(F.max(label).alias("label"))
    )
    matched_labels = materialize(
        id_labels.join(docs.select(column(id_column).alias("id")), "id", "left_semi")
    )
    class_counts = np.array(
        matched_labels.agg(
            *(count_if(col("label") == value) for value in (0, 1))
        ).first()
    )
    quotas = np.minimum(
        class_counts, np.maximum(max_rows // 2, max_rows - class_counts[::-1])
    )
    by_class = (
        matched_labels.filter(col("label") == value).orderBy(xxhash64("id"), "id")
        for value in (0, 1)
    )
    sample = materialize(
        stack(
            class_df.limit(quota) for class_df, quota in zip(by_class, quotas.tolist())
        )
    )
    texts = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    features, targets = _collect_training_rows(
        texts.join(broadcast(sample), "id"), max_bytes
    )
    machine = fit_factorization_machine(
        features, targets, *_prior_scales(features, targets), rank
    )
    sampled_counts = np.bincount(targets, minlength=2)
    clean_fraction, toxic_fraction = (
        sampled_counts / class_counts if sampled_counts.all() else (1, 1)
    )
    return ToxicityModel(
        replace(machine, bias=machine.bias + np.log(clean_fraction / toxic_fraction))
    )


def _normalize_text(text_column: str) -> Column:
    """Lowercase the text and replace non-ASCII punctuation, symbols and separators with spaces."""
    return regexp_replace(
        lower(column(text_column)), r"[^\x00-\x7F](?<=[\p{P}\p{S}\p{Z}])", " "
    ).cast("binary")


def _hash_terms(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of each word, and of the stem of each word longer than ``STEM_BYTES``."""
    texts = TextBuffer.of(text)
    words = texts.words(LETTERS_AND_DIGITS)
    row = offsets_to_row_ids(words.offsets)
    has_stem = words.ends - words.starts > STEM_BYTES
    stems = mix64(texts.numbers_at(words.starts[has_stem], STEM_BYTES))
    return np.append(row, row[has_stem]), (
        np.append(words.hashes(), stems) >> (64 - BUCKET_BITS)
    ).view(np.int64)


def _term_presence_matrix(text: pa.Array) -> SparseRows:
    """Build a sparse binary matrix of the distinct term buckets in each text."""
    row, bucket = _hash_terms(text)
    pairs = np.sort(row << BUCKET_BITS | bucket)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    offsets = np.searchsorted(pairs, np.arange(len(text) + 1) << BUCKET_BITS)
    return SparseRows(offsets, pairs & (BUCKETS - 1))


def _collect_training_rows(
    examples: DataFrame, max_bytes: int
) -> tuple[SparseRows, np.ndarray]:
    """Collect the features and labels of as many examples as fit in ``max_bytes``, ordered by ID."""

    def serialize_features(text: pa.Array) -> list[pa.Array]:
        matrix = _term_presence_matrix(text)
        return [
            TextBuffer(
                matrix.features.astype("<i4").tobytes(), 4 * matrix.offsets
            ).to_arrow()
        ]

    hashed = with_computed(
        examples, serialize_features, [_normalize_text("text")], "buckets binary"
    )
    # Deduplicate by ID so the row and byte limits still hold when documents share an ID.
    deduped = materialize(
        hashed.groupBy("id", "label").agg(F.max("buckets").alias("buckets"))
    )
    deduped = deduped.withColumn("turn", xxhash64("id", "label"))
    row_sizes = sorted(
        deduped.select("turn", length("buckets").alias("size"), "id", "label").collect()
    )
    within_budget = row_sizes[
        : np.searchsorted(
            np.cumsum([row.size for row in row_sizes]), max_bytes, "right"
        )
    ]
    selected = sorted(within_budget, key=lambda row: row.id)
    offsets = sizes_to_offsets([row.size // 4 for row in selected])
    features = np.empty(offsets[-1], "<i4")
    offset_by_id = dict(zip((row.id for row in selected), offsets))
    # Stream one partition at a time into the preallocated array so the driver never holds the sample twice.
    for row in (
        deduped.filter(col("turn") <= within_budget[-1].turn).toLocalIterator()
        if selected
        else ()
    ):
        features[offset_by_id[row.id] :][: len(row.buckets) // 4] = np.frombuffer(
            row.buckets, "<i4"
        )
    return SparseRows(offsets, features), np.array([row.label for row in selected], int)


def _likelihood_ratio(
    clean_freq: np.ndarray, toxic_freq: np.ndarray, n_clean: int, n_toxic: int
) -> np.ndarray:
    """Compute the G statistic for each bucket's contingency table of presence by class."""

    def entropy(a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray:
        return sum(
            -count * np.log(np.maximum(count, 1) / np.maximum(a + b, 1))
            for count in (a, b)
        )

    absent_entropy = entropy(n_clean - clean_freq, n_toxic - toxic_freq)
    return 2 * (
        entropy(n_clean, n_toxic) - entropy(clean_freq, toxic_freq) - absent_entropy
    )


def _prior_scales(
    features: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prior scales of each bucket's weight and latent factors. All scales are positive.

    A weight's scale grows with the strength and significance of its bucket's association with a class. The base
    scale of the factors is independent of the labels, so terms that are neutral on their own can still interact.
    """
    by_class = [np.flatnonzero(labels == label) for label in (0, 1)]
    clean_freq, toxic_freq = (
        features.counts(class_rows, BUCKETS) for class_rows in by_class
    )
    n_clean, n_toxic = map(len, by_class)
    abs_log_ratio = np.abs(
        np.log((toxic_freq + 0.5) / (n_toxic + 1) * (n_clean + 1) / (clean_freq + 0.5))
    )
    p_informative = 1 / (
        1
        + _NEUTRAL_PRIOR_ODDS
        * np.exp(-_likelihood_ratio(clean_freq, toxic_freq, n_clean, n_toxic) / 2)
    )
    weight_scales = _MIN_PRIOR_SCALE + p_informative * abs_log_ratio
    shrinkage = np.sqrt(
        (clean_freq + toxic_freq) / (clean_freq + toxic_freq + _SHRINKAGE_PSEUDOCOUNT)
    )
    return weight_scales, _FACTOR_SPREAD * shrinkage + _FACTOR_SHARE * weight_scales
