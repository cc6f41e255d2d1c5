"""Read and write CSV files with headers so that values round-trip exactly.

Quotes are escaped by doubling, whitespace is preserved, and values containing line breaks are quoted.
Nulls are written as empty fields and empty strings as ``""``, so the two remain distinct.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # This defaults to the NUL character, which would then be dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> None:
    """Write a folder of CSV files with headers, one file per partition."""
    df.write.mode(mode).partitionBy(*partition_by).options(
        **_CSV_OPTIONS, lineSep="\n"
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    line_breaks: bool = False,
) -> DataFrame:
    """Read CSV files with headers. If ``schema`` is omitted it is inferred, which requires an extra scan.

    Set ``line_breaks`` to allow multiline values. This prevents large files from being split across tasks.
    """
    # Spark reads any field that equals nullValue as null, even if it is quoted. Use a random
    # sentinel so that only unquoted empty fields become null.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=line_breaks, nullValue=uuid.uuid4().hex
    )
    if schema is None:
        return reader.csv(path, inferSchema=True)
    return reader.csv(path, schema=schema, enforceSchema=False, mode="FAILFAST")
