"""Read and write the tables, reports and models in a job's output folder."""

from __future__ import annotations

import csv
import io
import pickle
import zlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.functions.sql_text import quote_identifier
from foldwise.runtime import make_unique_path
from foldwise.sources import files
from foldwise.sources.csv_files import read_csv, write_csv


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side results that scale with feature or model count, such as coefficients."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@dataclass(frozen=True)
class OutputFolder:
    """Named outputs under a root folder. Writing to an existing name overwrites only that output."""

    spark: SparkSession
    root: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, root: str | None = None
    ) -> OutputFolder:
        """Use ``root`` if given, otherwise a unique path for this run under the session's shared folder."""
        return cls(
            spark, root.rstrip("/") if root else make_unique_path(spark, job_name)
        )

    def path(self, name: str) -> str:
        if any(part in ("", ".", "..") for part in name.split("/")):
            raise ValueError(f"{name!r} does not name an output inside the folder.")
        return f"{self.root}/{name}"

    def folder(self, name: str) -> OutputFolder:
        return OutputFolder(self.spark, self.path(name))

    def has_table(self, name: str) -> bool:
        """Return whether the named Parquet or CSV table was fully written."""
        return files.exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(
            self._replaceable(name)
        )
        return self.read_table(name, df.schema)

    def read_table(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return (
            self.spark.read.schema(struct_type)
            .parquet(self.path(name))
            .select(*map(quote_identifier, struct_type.names))
        )

    def write_csv(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        write_csv(df, self._replaceable(name), "overwrite", partition_by)

    def read_csv(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a CSV output in multiline mode. This uses one task per file, matching how it was written."""
        return read_csv(self.spark, self.path(name), schema, line_breaks=True)

    def write_report(self, name: str, records: Iterable[Mapping[str, Any]]) -> None:
        """Write model or feature metrics to a single file, ``<name>.csv``."""
        records = list(records)
        buffer = io.StringIO()
        columns = dict.fromkeys(column for record in records for column in record)
        writer = csv.DictWriter(buffer, list(columns), lineterminator="\n")
        writer.writeheader()
        writer.writerows(records)
        files.write_bytes(
            self.spark, f"{self.path(name)}.csv", buffer.getvalue().encode()
        )

    def save(self, name: str, artifact: Any) -> None:
        """Save a fitted model or transform. It is pickled, so load only from trusted folders."""
        files.write_bytes(
            self.spark,
            f"{self.path(name)}.model",
            zlib.compress(cloudpickle.dumps(artifact)),
        )

    def load(self, name: str) -> Any:
        return pickle.loads(
            zlib.decompress(files.read_bytes(self.spark, f"{self.path(name)}.model"))
        )

    def load_if_saved(self, name: str) -> Any | None:
        """Like ``load``, but return None if the file is missing or was truncated by an interrupted write."""
        if not files.exists(self.spark, f"{self.path(name)}.model"):
            return None
        try:
            return self.load(name)
        except zlib.error:
            return None

    def _replaceable(self, name: str) -> str:
        path = self.path(name)
        if not files.contains_only_spark_output(self.spark, path):
            raise FileExistsError(
                f"{path} is not the output of an earlier run, so it is not overwritten."
            )
        return path
