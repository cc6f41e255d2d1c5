"""Classify URLs with explicit rules, falling back to logistic regression on hashed character n-grams.

Parsing, hashing, scoring and rule matching are all SQL expressions, so classification is one projection in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from importlib import resources
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    from_csv,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    split,
    transform,
    translate,
    when,
)

from foldwise.llm.frames import column, unique_column_name

ALLOW, BLOCK = "allow", "block"
GRAM_SIZES = (3, 4, 5)

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_EXAMPLES_PER_TASK = 100_000


@dataclass(frozen=True)
class Rule:
    """Allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to the next ``/``, ``?`` or ``#``; empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_PATH_PATTERN, 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_PATH_PATTERN, 2)


def hash_ngrams(host: Column, path: Column, buckets: int) -> Column:
    """Return the distinct n-gram hash buckets. Host and path share a feature space, so weights generalize to both."""

    def extract_ngrams(part: Column, size: int) -> Column:
        # A lookahead yields overlapping n-grams in one pass; substring calls would each rescan from the start.
        return regexp_extract_all(
            concat(lit("."), part, lit(".")), lit(f"(?s)(?=(.{{{size}}})).")
        )

    parts = [translate(part, "/-_", "...") for part in (host, lower(path))]
    ngrams = concat(
        *(extract_ngrams(part, size) for part in parts for size in GRAM_SIZES)
    )
    return array_distinct(
        transform(ngrams, lambda gram: pmod(F.hash(gram), lit(buckets)))
    )


@dataclass(frozen=True)
class UrlModel:
    intercept: float
    weights: tuple[float, ...]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``block_probability`` to a DataFrame with ``host`` and ``path`` columns."""
        # Catalyst constant-folds this into one array; a literal per weight would bloat the query plan.
        weights = split(
            lit(",".join(f"{weight:.6g}" for weight in self.weights)), ","
        ).cast("array<double>")
        temp_col = unique_column_name(df, "_weights")
        grams = hash_ngrams(col("host"), col("path"), len(self.weights))
        log_odds = aggregate(
            grams, lit(self.intercept), lambda acc, bucket: acc + col(temp_col)[bucket]
        )
        return (
            df.withColumn(temp_col, weights)
            .withColumn("block_probability", 1 / (1 + exp(-log_odds)))
            .drop(temp_col)
        )


def load_seed_urls(spark: SparkSession) -> DataFrame:
    """Load hand-labelled synthetic URLs as ``url`` and ``blocked`` (gambling, pharma, adult, tracker or scam sites)."""
    csv_text = (
        resources.files(__package__)
        .joinpath("labelled/urls.csv")
        .read_text(encoding="utf-8")
    )
    lines = explode(split(lit(csv_text.partition("\n")[2].strip()), "\n")).alias("line")
    lines_df = spark.range(1, numPartitions=1).select(lines)
    return lines_df.select(
        from_csv("line", "blocked int, url string").alias("row")
    ).select("row.*")


def fit_url_model(
    labelled: DataFrame, buckets: int = 2**15, penalty: float = 0.02
) -> UrlModel:
    """Fit an L2-regularized logistic regression on all rows of ``url`` and ``blocked`` (0 or 1).

    Unlabelled rows are ignored. If either class has no examples, every URL gets the same probability,
    which exceeds 0.5 only if all examples are blocked.
    """
    url = col("url")
    label = col("blocked").cast("int")
    grams = hash_ngrams(extract_host(url), extract_path(url), buckets).cast(
        "array<string>"
    )
    examples = labelled.filter(label.isin(0, 1)).select(
        label.alias("label"), grams.alias("grams")
    )
    n_rows, n_blocked = examples.agg(count("*"), count_if(col("label") == 1)).first()
    if n_blocked in (0, n_rows):
        return UrlModel(1.0 if n_blocked else -1.0, (0.0,))

    examples = examples.coalesce(n_rows // _EXAMPLES_PER_TASK + 1)
    vectorizer = CountVectorizer(
        inputCol="grams", outputCol="features", vocabSize=buckets
    ).fit(examples)
    model = LogisticRegression(regParam=penalty, standardization=False, tol=1e-4).fit(
        vectorizer.transform(examples)
    )
    weights = dict(
        zip(map(int, vectorizer.vocabulary), map(float, model.coefficients.toArray()))
    )
    return UrlModel(
        model.intercept, tuple(weights.get(bucket, 0.0) for bucket in range(buckets))
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``block_probability``, the matched ``rule`` (if any) and the ``verdict``.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches, a URL is blocked
    when its probability exceeds ``threshold``.

    Returns one row per input row, so empty input gives empty output. A null URL, or one without ``://``, has an
    empty host and path. Existing columns with an output column's name are overwritten; all others pass through.
    """
    url = column(url_column)
    host = col("host")
    path = col("path")
    ranked = sorted(rules, key=lambda rule: -len(rule.name))
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    verdict_columns = {
        "rule": coalesce(
            *(when(rule.fits(host, path), rule.name) for rule in ranked),
            lit(None).cast("string"),
        ),
        "verdict": coalesce(
            *(when(rule.fits(host, path), rule.verdict) for rule in ranked),
            model_verdict,
        ),
    }
    parsed = pages.withColumns({"host": extract_host(url), "path": extract_path(url)})
    return model.score(parsed).withColumns(verdict_columns)
