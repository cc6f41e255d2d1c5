"""Table profiling: column statistics, value frequencies, missing values, histograms and correlations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat_ws,
    count_if,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import DataType, IntegralType, NumericType

from foldwise.functions.sql_text import double_literal, quote_identifier
from foldwise.operators.ordering import with_row_number
from foldwise.operators.reshaping import MAX_WIDE_COLUMNS, pivot_longer
from foldwise.operators.wide import pairwise_correlations
from foldwise.runtime import collect_bounded, materialize

BIN_EDGE_TOLERANCE = 1e-9
# An HLL sketch with 2^14 registers has a standard error of 0.8%.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 4_000
MAX_PAIRED_COLUMNS = 12


def _type_category(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "integer"
    return "double" if isinstance(data_type, NumericType) else "text"


def fingerprint(frame: DataFrame) -> tuple[int, int]:
    """Return the row count and an order-independent checksum, used to detect stale stored results."""
    return tuple(
        frame.selectExpr("count(*)", "ifnull(bit_xor(xxhash64(*)), 0)").first()
    )


def profile_columns(frame: DataFrame) -> DataFrame:
    """Return one row per column with its null, empty and exact distinct counts.

    Numeric columns also get their min, max, mean and standard deviation.
    """
    type_categories = [_type_category(field.dataType) for field in frame.schema]
    # Use a separate struct field per type category, because 64-bit IDs would collide if cast to double.
    sql_types = {"integer": "bigint", "double": "double", "text": "string"}

    def build_value_struct(column: str, category: str) -> str:
        fields = (
            f"{sql_type}({quote_identifier(column) if field_category == category else 'NULL'}) AS as_{field_category}"
            for field_category, sql_type in sql_types.items()
        )
        return f"struct({', '.join(fields)})"

    long_df = frame.selectExpr(
        f"posexplode(array({', '.join(map(build_value_struct, frame.columns, type_categories))}))"
    )
    numeric_sql = "coalesce(as_double, double(as_integer))"
    value_counts_df = (
        long_df.select("pos", "col.*")
        .groupBy("pos", "as_integer", "as_double", "as_text")
        .count()
    )
    counts_df = value_counts_df.groupBy("pos").agg(
        F.sum("count").alias("n_rows"),
        expr(f"sum(if({numeric_sql} IS NULL AND as_text IS NULL, count, 0)) AS n_null"),
        expr("sum(if(as_text = '', count, 0)) AS n_empty"),
        expr(
            f"count_if({numeric_sql} IS NOT NULL OR as_text IS NOT NULL) AS n_distinct"
        ),
    )

    def build_stats_struct(column: str, category: str) -> Column:
        x = f"double({'NULL' if category == 'text' else quote_identifier(column)})"
        stat_functions = {
            "min_value": "min",
            "max_value": "max",
            "mean": "avg",
            "sd": "stddev_samp",
        }
        stat_exprs = (
            expr(f"{function}({x}) AS {name}")
            for name, function in stat_functions.items()
        )
        return struct(
            lit(column).alias("column_name"), lit(category).alias("kind"), *stat_exprs
        )

    stats_df = frame.agg(
        array(*map(build_stats_struct, frame.columns, type_categories)).alias("all")
    ).select(posexplode("all"))
    return stats_df.join(counts_df, "pos", "left").selectExpr(
        "col.column_name",
        "col.kind",
        *(
            f"ifnull({count}, 0) AS {count}"
            for count in ("n_rows", "n_null", "n_empty", "n_distinct")
        ),
        *(f"col.{stat}" for stat in ("min_value", "max_value", "mean", "sd")),
    )


def sketch_columns(frame: DataFrame, numeric_columns: Sequence[str]) -> DataFrame:
    """Estimate distinct counts for all columns and quartiles for ``numeric_columns`` in one scan, using sketches."""

    def build_sketch_struct(column: str) -> Column:
        x = quote_identifier(column)
        hll_sql = f"hll_sketch_agg(if({x} IS NULL, NULL, xxhash64({x})), {SKETCH_BITS})"
        quartiles_sql = f"percentile_approx(double({x}), array(0.25D, 0.5D, 0.75D), {QUANTILE_ACCURACY})"
        return struct(
            lit(column).alias("column_name"),
            expr(f"count({x}) AS n"),
            expr(f"hll_sketch_estimate({hll_sql}) AS n_distinct"),
            expr(
                f"{quartiles_sql if column in numeric_columns else 'cast(NULL AS array<double>)'} AS quartiles"
            ),
        )

    estimates_df = frame.agg(
        array(*map(build_sketch_struct, frame.columns)).alias("all")
    ).select(inline("all"))
    return estimates_df.selectExpr(
        "column_name",
        "n",
        "n_distinct",
        "quartiles[0] AS q1",
        "quartiles[1] AS median",
        "quartiles[2] AS q3",
    )


def value_counts(
    frame: DataFrame, columns: Sequence[str], count_conditions: Mapping[str, Column]
) -> DataFrame:
    """Rank the distinct values of each column, including null, by frequency and then by value.

    Each entry in ``count_conditions`` adds a column counting the value's rows that satisfy the condition.
    """
    long_df = pivot_longer(
        frame.withColumns(dict(count_conditions)),
        list(count_conditions),
        columns,
        "column_name",
        "value",
        "string",
    )
    counts_df = long_df.groupBy("column_name", "value").agg(
        F.count("*").alias("_rows"),
        *(count_if(name).alias(name) for name in count_conditions),
    )
    ranked_df = with_row_number(
        counts_df, ["column_name"], [desc("_rows"), asc_nulls_last("value")], "rank_no"
    )
    return ranked_df.select("column_name", "rank_no", "value", *count_conditions)


def crosstab(
    frame: DataFrame,
    index_column: str,
    pivot_column: str,
    count_conditions: Mapping[str, Column],
) -> DataFrame:
    """Cross-tabulate two categorical columns, including zero-count combinations and marginal totals.

    As in a pivot, the cardinality of ``pivot_column`` is capped; that of ``index_column`` is not.
    """
    count_exprs = [
        F.count("*").alias("n"),
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
    ]
    counts_df = materialize(
        frame.dropna(subset=[index_column, pivot_column])
        .groupBy(index_column, pivot_column)
        .agg(*count_exprs)
    )
    totals = collect_bounded(
        counts_df.groupBy(pivot_column).sum("n"),
        f"levels of {pivot_column}",
        MAX_WIDE_COLUMNS,
    )
    level_totals = map_from_arrays(
        lit([row[0] for row in totals]), lit([row[1] for row in totals])
    )
    level_totals = level_totals.cast(
        f"map<{dict(counts_df.dtypes)[pivot_column]}, bigint>"
    )
    grid_df = (
        counts_df.groupBy(index_column)
        .agg(F.sum("n").alias(f"{index_column}_total"))
        .select("*", explode(level_totals).alias(pivot_column, f"{pivot_column}_total"))
    )
    filled_df = grid_df.join(counts_df, [index_column, pivot_column], "left").fillna(
        0, ["n", *count_conditions]
    )
    return filled_df.select(
        index_column,
        pivot_column,
        "n",
        *count_conditions,
        f"{index_column}_total",
        f"{pivot_column}_total",
    )


def histogram(frame: DataFrame, by: Sequence[str], column: str, bins: int) -> DataFrame:
    """Count values in equal-width bins shared by all groups.

    Bins include their lower edge; the last bin also includes the maximum.
    """
    values_df = frame.select(*by, col(column).cast("double").alias("_value")).dropna(
        subset=["_value"]
    )
    low, high = (
        bound or 0.0
        for bound in values_df.agg(F.min("_value"), F.max("_value")).first()
    )
    low_sql = double_literal(low)
    range_sql = double_literal(high - low)
    bin_index_sql = f"floor({bins} * (_value - {low_sql}) / {range_sql} + {double_literal(BIN_EDGE_TOLERANCE)})"
    bin_no = expr(
        f"int(least({bin_index_sql} + 1, {bins}))" if high > low else "1"
    ).alias("bin_no")
    group_counts_df = (
        values_df.select(*by, bin_no)
        .groupBy(*by, "bin_no")
        .count()
        .groupBy(*by)
        .agg(
            expr("map_from_entries(collect_list((bin_no, count))) AS counts"),
            F.sum("count").alias("total"),
        )
    )
    return group_counts_df.withColumn(
        "bin_no", expr(f"explode(sequence(1, {bins}))")
    ).selectExpr(
        *map(quote_identifier, by),
        "bin_no",
        f"{low_sql} + (bin_no - 1) * {range_sql} / {bins} AS bin_low",
        f"{low_sql} + bin_no * {range_sql} / {bins} AS bin_high",
        "ifnull(counts[bin_no], 0) AS n",
        "ifnull(counts[bin_no], 0) / total AS share",
    )


def missingness(
    frame: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count null or empty values per column (kind ``column``) and rows per missingness pattern (kind ``pattern``)."""
    dtypes = dict(frame.dtypes)
    missing_conditions = [
        (
            f"ifnull({quote_identifier(c)} = '', true)"
            if dtypes[c] == "string"
            else f"{quote_identifier(c)} IS NULL"
        )
        for c in columns
    ]
    flag_columns = [f"_gap_{index}" for index in range(len(columns))]
    patterns_df = frame.groupBy(
        *by,
        *(
            expr(condition).alias(flag)
            for condition, flag in zip(missing_conditions, flag_columns)
        ),
    ).count()

    def build_count_struct(kind: str, item: Column, n: Column) -> Column:
        return struct(lit(kind).alias("kind"), item.alias("item"), n.alias("n"))

    pattern = concat_ws(
        ",", *(when(col(flag), column) for flag, column in zip(flag_columns, columns))
    )
    count_structs = [
        build_count_struct("column", lit(c), expr(f"if({flag}, count, 0)"))
        for flag, c in zip(flag_columns, columns)
    ]
    count_structs.append(
        build_count_struct(
            "pattern", when(pattern == "", "none").otherwise(pattern), col("count")
        )
    )
    return (
        patterns_df.withColumn("total", F.sum("count").over(Window.partitionBy(*by)))
        .select(*by, "total", inline(array(*count_structs)))
        .groupBy(*by, "kind", "item")
        .agg(F.sum("n").alias("n"), expr("sum(n) / max(total) AS share"))
    )


def correlation(x: str, y: str) -> Column:
    """Return a Pearson correlation aggregate for two columns with no nulls. It is null if either is constant."""
    x, y = quote_identifier(x), quote_identifier(y)
    pearson_sql = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return expr(
        f"if(min({x}) < max({x}) AND min({y}) < max({y}), greatest(-1, least(1, {pearson_sql})), NULL)"
    )


def _narrow_correlations(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs_sql = ", ".join(
        f"struct({a} AS a, {b} AS b, double({quote_identifier(columns[a])}) AS x, double({quote_identifier(columns[b])}) AS y)"
        for a, b in combinations_with_replacement(range(len(columns)), 2)
    )
    return (
        frame.selectExpr(f"inline(array({pairs_sql}))")
        .selectExpr(
            "a", "b", "if(y IS NULL, NULL, x) AS x", "if(x IS NULL, NULL, y) AS y"
        )
        .groupBy("a", "b")
        .agg(F.count("x").alias("n"), correlation("x", "y").alias("correlation"))
    )


def correlation_matrix(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair, using rows where both are non-null.

    Narrow inputs are exploded to one row per pair and stay in the JVM. Wider inputs use tiled matrix multiplication.
    """
    upper_triangle_df = (
        _narrow_correlations
        if len(columns) <= MAX_PAIRED_COLUMNS
        else pairwise_correlations
    )(frame, columns)
    column_names = lit(list(columns))
    return upper_triangle_df.withColumn(
        "first", expr("explode(array_distinct(array(a, b)))")
    ).select(
        get(column_names, "first").alias("column_a"),
        get(column_names, expr("a + b - first")).alias("column_b"),
        "n",
        "correlation",
    )
