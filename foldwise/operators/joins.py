"""Skew-resistant joins that keep partitions balanced when one join key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from foldwise.functions.sql_text import quote_identifier
from foldwise.operators.reshaping import stack
from foldwise.runtime import materialize

BROADCAST_BYTES = 32 * 2**20
HEAVY_KEY_ROWS = 50_000

_SAMPLES_PER_SKEWED_KEY = 50
_SAMPLES_PER_SALT = 10
_MIN_LISTED_KEYS = 1_000


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the broadcast size in bytes of a row of numeric and string columns."""
    string_lengths = [
        f"ifnull(octet_length({quote_identifier(name)}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return expr(" + ".join([f"{16 + 8 * len(df.columns)}L", *string_lengths]))


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    row_key: Sequence[str],
    table_bytes: int | None = None,
) -> DataFrame:
    """Left join ``rows`` to ``table``, which must have one row per join key, using null-safe equality.

    The table is broadcast if it is small; its size is estimated unless ``table_bytes`` is given. Otherwise
    both sides are shuffled, and skewed keys are salted by ``row_key`` to spread them across tasks.
    """
    if table_bytes is None:
        table = materialize(table)
        table_bytes = table.agg(F.sum(estimate_row_bytes(table))).first()[0] or 0
    value_cols = [column for column in table.columns if column not in on]
    key_aliases = {column: f"_key_{i}" for i, column in enumerate(on)}
    join_condition = " AND ".join(
        [
            "true",
            *(
                f"{quote_identifier(column)} <=> {alias}"
                for column, alias in key_aliases.items()
            ),
        ]
    )
    if table_bytes <= BROADCAST_BYTES:
        joined_df = rows.join(
            broadcast(table.withColumnsRenamed(key_aliases)),
            expr(join_condition),
            "left",
        )
    else:
        left, right = (df.withColumn("_hash", xxhash64(*on)) for df in (rows, table))
        skewed_keys_df = find_skewed_keys({"_left": left}, ["_hash"]).withColumn(
            "_right_salts", lit(1)
        )
        left = _add_salts(left, "_left", skewed_keys_df, row_key)
        right = _add_salts(right, "_right", skewed_keys_df, on).withColumnsRenamed(
            key_aliases | {"_salt": "_table_salt"}
        )
        joined_df = left.join(
            right, expr(f"{join_condition} AND _salt = _table_salt"), "left"
        )
    return joined_df.select(*rows.columns, *value_cols)


def fill_nulls_from(
    df: DataFrame,
    source_df: DataFrame,
    on: Sequence[str],
    columns: Sequence[str],
    row_key: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls in ``columns`` from the matching row of ``source_df``, leaving non-null values unchanged.

    If many rows may share a join key, pass ``row_key`` for salting, as in ``lookup_join``.
    """
    fill_values_df = source_df.select(
        *on, *(col(column).alias(f"_patch_{column}") for column in columns)
    )
    fill_exprs = {column: coalesce(column, f"_patch_{column}") for column in columns}
    return (
        lookup_join(df, fill_values_df, on, row_key or on)
        .withColumns(fill_exprs)
        .select(df.columns)
    )


def natural_full_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer join on all columns common to both sides, using null-safe equality."""
    join_cols = [column for column in left.columns if column in right.columns]

    def pack_columns(df: DataFrame, side: str) -> DataFrame:
        payload = struct(*(column for column in df.columns if column not in join_cols))
        # Lead with a hash so that the sort rarely has to compare the wide key itself.
        return df.select(
            xxhash64(*join_cols).alias("_hash"),
            struct(*join_cols).alias("_key"),
            payload.alias(side),
        )

    sides = {
        "_left": pack_columns(left, "_left"),
        "_right": pack_columns(right, "_right"),
    }
    skewed_keys_df = find_skewed_keys(sides, ["_hash", "_key"])
    left, right = (
        _add_salts(df, side, skewed_keys_df, [side]) for side, df in sides.items()
    )
    # A row is replicated only if its key exists on the other side, so unmatched replicas must be dropped.
    is_unmatched_replica = expr(
        "(_left_copied AND _right IS NULL) OR (_right_copied AND _left IS NULL)"
    )
    joined_df = left.join(right, ["_hash", "_salt", "_key"], "full")
    return joined_df.filter(~is_unmatched_replica.eqNullSafe(True)).select(
        "_left.*", "_right.*", "_key.*"
    )


def find_skewed_keys(sides: Mapping[str, DataFrame], on: Sequence[str]) -> DataFrame:
    """Return the skewed join keys, each with a ``<side>_salts`` count scaled to its row count on that side.

    Sampling is sufficient because it affects only how rows are partitioned, never the join result. The key list
    is capped so that it can be broadcast; any key cut by the cap has under a quarter of a partition's rows.
    """
    sample_fraction = min(1.0, _SAMPLES_PER_SKEWED_KEY / HEAVY_KEY_ROWS)
    sample_df = stack(
        df.select(*on, lit(True).alias(side)).sample(sample_fraction, 0)
        for side, df in sides.items()
    )
    counts_df = sample_df.groupBy(*on).agg(*(count(side).alias(side) for side in sides))
    # Salts are hash-partitioned, so several per partition are needed to balance the load.
    max_salts = 4 * int(sample_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compute_salt_count(side: str) -> Column:
        num_salts = least(ceil(col(side) / _SAMPLES_PER_SALT), lit(max_salts)).cast(
            "int"
        )
        return (
            when(col(side) >= sample_fraction * HEAVY_KEY_ROWS, num_salts)
            .otherwise(1)
            .alias(f"{side}_salts")
        )

    max_count = array_max(array(*sides))
    skewed_keys_df = counts_df.filter(
        max_count >= sample_fraction * HEAVY_KEY_ROWS
    ).orderBy(max_count.desc())
    return materialize(
        skewed_keys_df.limit(max(max_salts, _MIN_LISTED_KEYS)).select(
            *on, *map(compute_salt_count, sides)
        )
    )


def _add_salts(
    df: DataFrame, side: str, skewed_keys_df: DataFrame, row_key: Sequence[str]
) -> DataFrame:
    """Salt skewed keys on both sides: hash each row to one of its side's salts and replicate it across the other's."""
    other_side = "_right" if side == "_left" else "_left"
    with_salt_counts_df = df.join(
        broadcast(skewed_keys_df),
        skewed_keys_df.drop("_left_salts", "_right_salts").columns,
        "left",
    )
    replicated_df = with_salt_counts_df.withColumn(
        f"{side}_place", pmod(F.hash(*row_key), expr(f"ifnull({side}_salts, 1)"))
    ).withColumn(
        f"{other_side}_place",
        expr(f"explode(sequence(0, ifnull({other_side}_salts, 1) - 1))"),
    )
    salt = expr("shiftleft(bigint(_left_place), 32) + _right_place AS _salt")
    return replicated_df.select(
        *df.columns, expr(f"{other_side}_salts > 1 AS {side}_copied"), salt
    )
