"""Deterministic random splits, folds and bootstrap samples based on a seed and each row's unique key.

Exact split sizes require a random order within each stratum, but not a full sort. The order is defined
by a hash of the key, and only the hash values at the split boundaries are looked up. Assigning a row
to a split is then a column expression, so the table itself is never shuffled or joined.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, posexplode, shiftright, when

from foldwise.functions.randomness import (
    DEFAULT_SEED,
    bootstrap_count,
    row_hash,
    uniform,
)
from foldwise.functions.sql_text import quote_identifier
from foldwise.functions.sql_text import bucket_index_sql

MAX_BUCKETS = 1_000_000
LAST_SCAN_ROWS = 100_000

_BITS_PER_SCAN = 10


def with_splits(
    frame: DataFrame,
    key: str,
    strata: str | None,
    shares: Mapping[str, float],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a boolean column per entry in ``shares``, true for exactly ceil(share * n) of each stratum's n rows."""
    if not all(0 < share <= 1 for share in shares.values()):
        raise ValueError("A share has to be above 0 and at most 1.")
    cut_points = {
        name: [Fraction(share).limit_denominator(10_000)]
        for name, share in shares.items()
    }
    return _assign_stratified_splits(frame, key, strata, cut_points, seed).withColumns(
        {name: col(name) == 1 for name in shares}
    )


def fold_columns(repeats: int) -> list[str]:
    return [f"fold_{repeat_no}" for repeat_no in range(1, repeats + 1)]


def with_folds(
    frame: DataFrame,
    key: str,
    strata: str | None,
    folds: Mapping[str, int],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add independent fold columns, numbered from 1. Fold sizes within a stratum differ by at most 1."""
    if not all(count >= 1 for count in folds.values()):
        raise ValueError("A fold count has to be at least 1.")
    cut_points = {
        name: [Fraction(fold_no, count) for fold_no in range(1, count)]
        for name, count in folds.items()
    }
    return _assign_stratified_splits(frame, key, strata, cut_points, seed)


def with_nested_folds(
    frame: DataFrame,
    key: str,
    strata: str | None,
    folds: Mapping[str, int],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add nested fold columns, outermost first. Each level evenly subdivides the folds of the previous levels."""
    num_subfolds = math.prod(folds.values())
    assigned_df = with_folds(frame, key, strata, {"_part": num_subfolds}, seed)
    fold_exprs = {}
    for name, count in folds.items():
        num_subfolds //= count
        fold_exprs[name] = expr(f"int((_part - 1) div {num_subfolds} % {count} + 1)")
    return assigned_df.withColumns(fold_exprs).drop("_part")


def bootstrap_samples(
    frame: DataFrame, keys: Sequence[str], num_samples: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return one row per ``sample_no`` and sampled input row, with its draw count in ``times``."""
    return (
        frame.select(expr(f"explode(sequence(1, {num_samples})) AS sample_no"), "*")
        .withColumn("_draw", uniform(["sample_no", *keys], seed, "bootstrap"))
        .filter(col("_draw") >= math.exp(-1))
        .withColumn("times", bootstrap_count("_draw"))
        .drop("_draw")
    )


def with_bootstrap_counts(
    frame: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add one draw-count column per bootstrap sample. The samples match those of ``bootstrap_samples``."""
    draws = {
        column: uniform([lit(sample_no), *keys], seed, "bootstrap")
        for sample_no, column in enumerate(columns, start=1)
    }
    return frame.withColumns(draws).withColumns(
        {column: bootstrap_count(quote_identifier(column)) for column in columns}
    )


def _assign_stratified_splits(
    frame: DataFrame,
    key: str,
    strata: str | None,
    cut_points: Mapping[str, Sequence[Fraction]],
    seed: int,
) -> DataFrame:
    """Add a split-number column per entry in ``cut_points``, dividing each stratum at those points in hash order."""
    stratum = col(strata) if strata else lit(0)
    hash_exprs = {
        f"_hash_{hash_index}": row_hash([key], seed, name)
        for hash_index, name in enumerate(cut_points)
    }
    hashed_df = frame.withColumns({"_stratum": stratum, **hash_exprs})
    boundaries = _find_hash_boundaries(
        hashed_df.select("_stratum", *hash_exprs), list(cut_points.values())
    )
    split_exprs = {}
    for hash_index, name in enumerate(cut_points):
        split_no = lit(1)
        for stratum_value, upper_bounds in boundaries[hash_index].items():
            stratum_split_no = expr(
                bucket_index_sql(
                    f"_hash_{hash_index}",
                    [f"{bound}L" for bound in sorted(upper_bounds)],
                    passed=1,
                )
            )
            split_no = when(
                col("_stratum").eqNullSafe(stratum_value), stratum_split_no
            ).otherwise(split_no)
        split_exprs[name] = split_no
    return hashed_df.withColumns(split_exprs).drop("_stratum", *hash_exprs)


def _find_hash_boundaries(
    hashed_df: DataFrame, cut_points: Sequence[Sequence[Fraction]]
) -> dict[int, dict[object, list[int]]]:
    """Return the hash at rank ceil(cut_point * n) for every cut point, per hash column and stratum.

    Uses radix selection: counting rows by hash prefix identifies the bucket containing each target rank.
    Each later scan refines only those buckets with a longer prefix, or with the full hash once few rows remain.
    """
    boundaries: dict[int, dict[object, list[int]]] = defaultdict(dict)
    if not any(cut_points):
        return boundaries
    candidates_df = hashed_df.select(
        "_stratum", posexplode(array(*hashed_df.columns[1:])).alias("deal", "hash")
    )
    shift_bits = 64 - _BITS_PER_SCAN
    targets_by_group = {}
    for (hash_index, stratum), (buckets, counts) in _count_buckets(
        candidates_df, shift_bits
    ).items():
        ranks = (
            math.ceil(cut_point * int(counts.sum()))
            for cut_point in cut_points[hash_index]
        )
        targets_by_group[hash_index, stratum] = [
            _locate(buckets, counts, rank) for rank in ranks
        ]
    while shift_bits and (
        targets := [
            target
            for group_targets in targets_by_group.values()
            for target in group_targets
        ]
    ):
        target_buckets = {target.bucket for target in targets}
        estimated_rows = len(target_buckets) * sum(
            max((target.rows for target in group_targets), default=0)
            for group_targets in targets_by_group.values()
        )
        scan_bits = (
            shift_bits
            if estimated_rows <= LAST_SCAN_ROWS
            else min(shift_bits, _BITS_PER_SCAN)
        )
        candidates_df = candidates_df.filter(
            f"shiftright(hash, {shift_bits}) IN ({', '.join(f'{b}L' for b in target_buckets)})"
        )
        shift_bits -= scan_bits
        for group, (buckets, counts) in _count_buckets(
            candidates_df, shift_bits
        ).items():
            masks_and_ranks = (
                (buckets >> scan_bits == target.bucket, target.rank)
                for target in targets_by_group[group]
            )
            targets_by_group[group] = [
                _locate(buckets[mask], counts[mask], rank)
                for mask, rank in masks_and_ranks
            ]
    for (hash_index, stratum), targets in targets_by_group.items():
        boundaries[hash_index][stratum] = [target.bucket for target in targets]
    return boundaries


class _BucketRank(NamedTuple):
    """A hash bucket, a 1-based rank within it, and the bucket's row count."""

    bucket: int
    rank: int
    rows: int


def _locate(buckets: np.ndarray, counts: np.ndarray, rank: int) -> _BucketRank:
    index = np.searchsorted(np.cumsum(counts), rank)
    return _BucketRank(
        int(buckets[index]), rank - int(counts[:index].sum()), int(counts[index])
    )


def _count_buckets(
    rows: DataFrame, shift_bits: int
) -> dict[tuple, tuple[np.ndarray, np.ndarray]]:
    """Return the non-empty buckets in ascending order and their row counts, per hash column and stratum."""
    counts_df = rows.groupBy(
        "deal", "_stratum", shiftright("hash", shift_bits).alias("bucket")
    ).count()
    table = counts_df.limit(MAX_BUCKETS + 1).toArrow()
    if table.num_rows > MAX_BUCKETS:
        raise ValueError(
            "There are too many strata or parts; stratify by a column with few values."
        )
    grouped = table.sort_by("bucket").group_by(["deal", "_stratum"], use_threads=False)
    aggregated = grouped.aggregate([("bucket", "list"), ("count", "list")])
    return {
        (hash_index.as_py(), stratum.as_py()): (
            buckets.values.to_numpy(),
            counts.values.to_numpy(),
        )
        for hash_index, stratum, buckets, counts in zip(*aggregated.columns)
    }
