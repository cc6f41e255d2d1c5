"""Mine collocations: frequent phrases whose parts co-occur far more often than expected by chance.

N-grams are counted with the stripes pattern, in one pass over the texts per prefix length. A merged stripe provides
the prefix's frequent extensions, its total count and the count of its most frequent extension. A phrase can only be
frequent if its prefix and suffix are, so each pass prunes candidates with a Bloom filter built from the previous
pass. The filter's size is bounded; false positives cause extra work but never change a count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    struct,
)

from foldwise.llm.frames import column, split_batches_by_size, as_utf8_bytes
from foldwise.llm.stripes import (
    FREQUENT_STRIPE_SCHEMA,
    NO_SKEW,
    PACKED_STRIPE_SCHEMA,
    PrefixSkew,
    BloomFilter,
    Stripes,
    merge_sorted_stripes,
)
from foldwise.operators.joins import lookup_join, estimate_row_bytes
from foldwise.operators.ordering import with_row_number
from foldwise.operators.reshaping import stack
from foldwise.runtime import run_concurrently, materialize, ship_package

UNKNOWN_LANGUAGE = "und"
# Bytes of text to pre-aggregate on the map side before emitting stripes.
COUNTED_AT_ONCE = 4 * 2**20
# The Bloom filter has one 8-byte cell for every two phrases, capped at this many cells.
MAX_SIEVE_CELLS = 2**22

# An unsplit stripe holds at most roughly 1 / _SEGMENTS_PER_TASK of a merge task's words.
_SEGMENTS_PER_TASK = 16
_MAX_HOT_PREFIXES = 100_000
_REDUCERS_PER_MAPPER = 32
# Fraction of texts sampled to detect hot single-word prefixes. This only affects partitioning, not the counts.
_PROBED_SHARE = 0.01

# DuckDB SQL equivalent of ``mine_collocations``, returning the top 2000 phrases per language.
COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), starts AS (
    SELECT lang, unnest([words[place:place + 4] FOR place IN range(1, len(words) + 1)]) AS words
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), counts AS (
    SELECT lang, words[:size] AS words, count(*) AS f
    FROM starts, range(1, 6) AS sizes(size) WHERE size <= len(starts.words) GROUP BY 1, 2
), frequent AS (
    SELECT * FROM counts WHERE f >= 100
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k
    FROM frequent AS own
    WHERE NOT EXISTS (
        SELECT 1 FROM frequent AS longer
        WHERE longer.lang = own.lang AND len(longer.words) > len(own.words) AND longer.f >= own.f
          AND contains(' ' || array_to_string(longer.words, ' ') || ' ', ' ' || array_to_string(own.words, ' ') || ' ')
    )
), scored AS (
    SELECT lang, array_to_string(cuts.words, ' ') AS phrase, a, head.f AS l, tail.f AS r, n,
           (1000 * a::HUGEINT * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts
    JOIN (SELECT lang, count(*) AS n FROM starts GROUP BY lang) USING (lang)
    JOIN frequent AS head USING (lang)
    JOIN frequent AS tail USING (lang)
    WHERE head.words = cuts.words[:k] AND tail.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    subsumed_percent: int = 100,
    top: int | None = None,
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Find and rank, per ``lang``, each ``phrase`` of 2 to ``max_words`` words that occurs ``a >= min_count`` times.

    ASCII letters are lowercased, and phrases never span a line break or any of ``.,;:!?``. Overlapping occurrences
    and duplicate rows are all counted. Splitting a phrase into two parts that occur ``l`` and ``r`` times among the
    language's ``n`` words gives the exact ``score`` floor(1000 a n / (l r)). The lowest-scoring split is used, with
    ties going to the leftmost. A phrase is dropped if a longer frequent phrase containing it accounts for at least
    ``subsumed_percent`` percent of its occurrences. ``rank`` orders by score descending, count descending and UTF-8
    bytes ascending, and is limited to ``top`` if set.

    Null text is treated as empty and a null language as ``und``. No other columns are read. Empty input returns
    no rows.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError(
            "A phrase has to occur at least once and have at least two words."
        )
    lang = coalesce(column(lang_column).cast("string"), lit(UNKNOWN_LANGUAGE)).cast(
        "binary"
    )
    stripes = _count_ngrams(
        docs.select(lang.alias("lang"), as_utf8_bytes(text_column).alias("text")),
        min_count,
        max_words,
    )
    by_prefix = stripes.dropna(subset=["prefix"]).groupBy(
        "lang", col("prefix").alias("phrase")
    )
    prefixes = by_prefix.agg(
        F.sum("total").alias("f"), F.max(array_max("counts")).alias("longer")
    )
    prefixes = materialize(prefixes.filter(col("f") >= min_count))

    # Checking one-word extensions on either side is enough, since no longer containing phrase can be more frequent.
    phrases = _explode_extensions(stripes).drop("hash")
    left_extensions = phrases.selectExpr(
        "lang", "substring_index(phrase, ' ', 1 - n_words) AS phrase", "a AS longer"
    )
    candidates = (
        stack([phrases, prefixes.drop("f"), left_extensions])
        .groupBy("lang", "phrase")
        .agg(*(F.max(name).alias(name) for name in ("a", "n_words", "longer")))
        .filter(
            f"a IS NOT NULL AND (longer IS NULL OR 100 * longer < {subsumed_percent} * a)"
        )
    )
    lang_totals = (
        stripes.filter("n_words = 2").groupBy("lang").agg(F.sum("total").alias("n"))
    )
    scored = materialize(
        _find_weakest_splits(candidates, prefixes.drop("longer"), lang_totals)
    )
    ranked = with_row_number(
        scored, ["lang"], [desc("score"), desc("a"), "phrase"], "rank"
    )
    result = ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    return result if top is None else result.filter(col("rank") <= top)


def _count_ngrams(texts: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """Return the merged stripes of all frequent prefixes, with their frequent extensions to length ``n_words``."""
    spark = texts.sparkSession
    ship_package(spark)
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        2 * texts.rdd.getNumPartitions(),
    )
    sample_stripes = _build_stripes(texts.sample(_PROBED_SHARE, 0), 1, None, NO_SKEW)
    sample_counts = materialize(
        sample_stripes.groupBy("hash").agg(F.sum("total").alias("a"))
    )
    skew = _find_hot_prefixes(
        sample_counts, sample_counts.agg(F.sum("a")).first()[0] or 0, n_partitions
    )
    bloom_filter = None
    levels = []
    for prefix_length in range(1, max_words):
        partitioned = _build_stripes(
            texts, prefix_length, bloom_filter, skew
        ).repartition(n_partitions, "hash", "segment")
        merged = partitioned.sortWithinPartitions("hash", "segment").mapInArrow(
            partial(merge_sorted_stripes, min_count), FREQUENT_STRIPE_SCHEMA
        )
        output_columns = {
            name: col(name).cast("string") for name in ("lang", "prefix")
        } | {"n_words": lit(prefix_length + 1)}
        # Frequent phrases are a small fraction of the merged data, so coalesce to fewer partitions for reading.
        n_read_partitions = max(
            spark.sparkContext.defaultParallelism, n_partitions // _REDUCERS_PER_MAPPER
        )
        levels.append(
            materialize(merged.withColumns(output_columns)).coalesce(n_read_partitions)
        )
        if prefix_length + 1 == max_words:
            break
        frequent_phrases = _explode_extensions(levels[-1])
        n_phrases, occurrences = frequent_phrases.agg(count("*"), F.sum("a")).first()
        if not n_phrases:
            break
        jobs = [
            partial(_build_phrase_filter, frequent_phrases, n_phrases),
            partial(_find_hot_prefixes, frequent_phrases, occurrences, n_partitions),
        ]
        bloom_filter, skew = run_concurrently(spark, jobs)
    return stack(levels)


def _build_stripes(
    texts: DataFrame,
    prefix_length: int,
    bloom_filter: BloomFilter | None,
    skew: PrefixSkew,
) -> DataFrame:
    batch_bytes = COUNTED_AT_ONCE

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            Stripes.of_texts(docs, prefix_length, bloom_filter, skew).packed()
            for docs in split_batches_by_size(batches, batch_bytes)
        )

    return texts.mapInArrow(count_partition, PACKED_STRIPE_SCHEMA)


def _explode_extensions(stripes: DataFrame) -> DataFrame:
    exploded = stripes.selectExpr(
        "lang", "prefix", "n_words", "inline(arrays_zip(words, counts, hashes))"
    )
    phrase_expr = "concat(prefix, ' ', string(words)) AS phrase"
    return exploded.selectExpr(
        "lang", phrase_expr, "n_words", "counts AS a", "hashes AS hash"
    )


def _build_phrase_filter(phrases: DataFrame, n_phrases: int) -> BloomFilter:
    cells = np.zeros(min(2 ** (n_phrases // 2).bit_length(), MAX_SIEVE_CELLS), np.int64)
    bitmask = expr(
        "shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(shiftright(hash, 6) & 63))"
    )
    nonzero_cells = (
        phrases.groupBy(expr(f"int(shiftright(hash, 12) & {len(cells) - 1})"))
        .agg(bit_or(bitmask))
        .toArrow()
    )
    cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
    return BloomFilter(cells.view(np.uint64))


def _find_hot_prefixes(phrases: DataFrame, occurrences: int, tasks: int) -> PrefixSkew:
    """Find the skewed prefixes in ``phrases`` (columns ``hash`` and count ``a``) and their number of segments.

    The collected result is bounded, since only a limited number of prefixes can exceed a fixed share of the total.
    """
    threshold = math.ceil(
        occurrences / min(_SEGMENTS_PER_TASK * tasks, _MAX_HOT_PREFIXES)
    )
    n_segments = ceil(col("a") / max(occurrences, 1) * (_SEGMENTS_PER_TASK * tasks))
    hot_prefixes = (
        phrases.filter(col("a") > threshold)
        .select("hash", n_segments)
        .toArrow()
        .sort_by("hash")
    )
    return PrefixSkew(hot_prefixes[0].to_numpy(), hot_prefixes[1].to_numpy())


def _find_weakest_splits(
    candidates: DataFrame, counts: DataFrame, lang_totals: DataFrame
) -> DataFrame:
    """Return the lowest-scoring two-way split of each candidate phrase.

    Every part of a frequent phrase is itself a frequent prefix, so its count is available as a stripe total.
    """
    splits = candidates.selectExpr(
        "*", "explode(sequence(1, n_words - 1)) AS k"
    ).selectExpr(
        "lang",
        "phrase",
        "a",
        "k",
        "substring_index(phrase, ' ', k) AS head",
        "substring_index(phrase, ' ', k - n_words) AS tail",
    )
    lookup_bytes = counts.agg(F.sum(estimate_row_bytes(counts))).first()[0] or 0
    for part_column, count_column in (("head", "l"), ("tail", "r")):
        splits = lookup_join(
            splits,
            counts.toDF("lang", part_column, count_column),
            ["lang", part_column],
            ["phrase"],
            lookup_bytes,
        )
    score_expr = (
        "(CAST(a AS decimal(18)) * 1000 * n) DIV (CAST(l AS decimal(18)) * r) AS score"
    )
    weakest_split = F.min(struct(expr(score_expr), "k", "l", "r")).alias("cut")
    splits_with_totals = lookup_join(splits, lang_totals, ["lang"], ["phrase"])
    return (
        splits_with_totals.groupBy("lang", "phrase", "a", "n")
        .agg(weakest_split)
        .select("lang", "phrase", "a", "n", "cut.*")
    )
