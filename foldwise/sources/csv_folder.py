"""Read a folder of CSV files with headers whose schemas are undeclared and may differ.

Spark's schema inference applies one file's header to all files and silently repairs malformed lines. This module
parses each file with its own header, infers the narrowest type for each column, and merges the schemas by column name.
It uses only column expressions, and large files are split across tasks. Multiline values are not supported.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from foldwise.functions.text import split_csv_fields, parse_plain_number, unquote
from foldwise.operators.joins import lookup_join
from foldwise.operators.reshaping import MAX_WIDE_COLUMNS
from foldwise.runtime import collect_bounded, materialize
from foldwise.sources.manifest import MISSING_MARKS
from foldwise.sources.outputs import create_summary_df

# Ordered from narrowest to widest. An all-null column has type 'empty' and is stored as a string.
TYPES = ("empty", "int", "bigint", "double", "string")


@dataclass(frozen=True)
class CsvFolder:
    """A parsed CSV folder. ``columns`` profiles each column of each valid file, and ``types`` is the merged schema."""

    lines: DataFrame
    columns: DataFrame
    types: dict[str, str]

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> CsvFolder:
        """Parse and validate the files in ``folder`` and infer their merged schema.

        A whole file is rejected if its header is empty, has invalid quoting or contains duplicate names. A line is
        rejected if it has invalid quoting or its field count differs from the header's. Empty lines are skipped,
        and empty fields and ``NA`` are read as null. Names and values are never trimmed or case-folded.
        """
        lines_df = _with_line_status(materialize(_read_and_split_lines(spark, folder)))
        profile_df = materialize(_profile_file_columns(lines_df))
        merged_df = profile_df.groupBy("column_name").agg(
            F.min("column_no"), F.max("type_no")
        )
        schema_rows = sorted(
            collect_bounded(merged_df, "column names", MAX_WIDE_COLUMNS),
            key=lambda row: (row[1], row[0]),
        )
        types = {name: TYPES[type_idx] for name, _, type_idx in schema_rows}
        typed_df = profile_df.withColumn(
            "column_type", get(lit(list(TYPES)), "type_no")
        ).drop("type_no")
        folder_types_df = broadcast(
            create_summary_df(
                spark, types.items(), "column_name string, folder_type string"
            )
        )
        return cls(
            lines_df,
            typed_df.join(folder_types_df, "column_name").select(
                *typed_df.columns, "folder_type"
            ),
            types,
        )

    @property
    def stored_names(self) -> dict[str, str]:
        """Each column's name in ``table``. Empty names and case-insensitive duplicates get a numeric suffix."""
        return _disambiguate_names(self.types)

    def table(self) -> DataFrame:
        """Return the valid rows of all files with their ``source_file``. Columns missing from a file are null."""
        records_df = self.lines.filter("status = 'ok'").select(
            "file", map_from_arrays("names", "values").alias("record")
        )

        def parse_column(name: str) -> Column:
            data_type = self.types[name].replace("empty", "string")
            return _nullify_missing(try_element_at("record", lit(name))).cast(data_type)

        columns = (
            parse_column(name).alias(output_name)
            for name, output_name in self.stored_names.items()
        )
        return records_df.select(*columns, col("file").alias("source_file"))

    def rejected(self) -> DataFrame:
        """Return the raw text and rejection reason of each rejected line, including all lines of rejected files."""
        return self.lines.filter("status NOT IN ('ok', 'header')").select(
            "file", "status", "line"
        )


def _read_and_split_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines and parse their fields. ``place`` increases within a file's first input split and is null after it."""
    raw_df = spark.read.text(folder, lineSep="\n").withColumn(
        "arrival", monotonically_increasing_id()
    )
    lines_df = raw_df.select(
        col("_metadata.file_path").alias("file"),
        when(col("_metadata.file_block_start") == 0, col("arrival")).alias("place"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )
    fields_df = lines_df.withColumn("fields", split_csv_fields(col("line")))
    has_valid_quoting = array_join("fields", ",") == col("line")
    return fields_df.select(
        *lines_df.columns,
        when(has_valid_quoting, transform("fields", unquote)).alias("values"),
    )


def _with_line_status(lines_df: DataFrame) -> DataFrame:
    """Add the file's header ``names`` and a validation ``status`` to each line, dropping empty non-header lines."""
    first_line = min_by(struct("place", "line", "values"), "place").alias("first")
    is_valid_header = (
        "first.line != '' AND size(array_distinct(first.values)) = size(first.values)"
    )
    headers_df = lines_df.dropna(subset=["place"]).groupBy("file").agg(first_line)
    names_expr = f"if({is_valid_header}, first.values, NULL) AS names"
    headers_df = materialize(
        headers_df.selectExpr("file", "first.place AS header_place", names_expr)
    )
    size_expr = "128 + octet_length(file) + ifnull(octet_length(array_join(names, '')) + 16 * size(names), 0)"
    status = (
        when(isnull("names"), "bad_header")
        .when(col("place") == col("header_place"), "header")
        .when(isnull("values"), "bad_quoting")
        .when(size("values") != size("names"), "bad_field_count")
        .otherwise("ok")
    )
    joined_df = lookup_join(
        lines_df,
        headers_df,
        ["file"],
        ["line"],
        headers_df.agg(F.sum(expr(size_expr))).first()[0] or 0,
    )
    return joined_df.filter("line != '' OR place = header_place").withColumn(
        "status", status
    )


def _profile_file_columns(lines_df: DataFrame) -> DataFrame:
    """Profile each file's columns in one aggregation. Header lines are included so files without rows still appear."""
    is_valid = col("status") == "ok"
    value = col("value")
    type_matches = (
        when(isnotnull(parse_plain_number(value, data_type)), i)
        for i, data_type in enumerate(TYPES[1:-1], 1)
    )
    return (
        lines_df.select(
            "file", "status", "values", posexplode("names").alias("pos", "column_name")
        )
        .withColumn("value", when(is_valid, _nullify_missing(get("values", "pos"))))
        .groupBy("file", (col("pos") + 1).alias("column_no"), "column_name")
        .agg(
            count_if(is_valid).alias("n_rows"),
            count_if(col("status").startswith("bad")).alias("n_rejected"),
            count_if(is_valid & isnull(value)).alias("n_missing"),
            F.max(
                when(isnull(value), 0).otherwise(
                    coalesce(*type_matches, lit(len(TYPES) - 1))
                )
            ).alias("type_no"),
        )
    )


def _nullify_missing(value: Column) -> Column:
    return when(~value.isin(MISSING_MARKS), value)


def _disambiguate_names(names: Iterable[str]) -> dict[str, str]:
    used_names, output_names = {"", "source_file"}, {}
    for name in names:
        output_names[name], suffix = name, 1
        while output_names[name].lower() in used_names:
            suffix += 1
            output_names[name] = f"{name}_{suffix}"
        used_names.add(output_names[name].lower())
    return output_names
