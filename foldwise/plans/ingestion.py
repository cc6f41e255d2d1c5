"""Jobs that ingest passenger CSV data and apply manual corrections."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators.corrections import apply_corrections, find_rejected_corrections
from foldwise.plans.passengers import KEY, COMBINED_KEY, pooled
from foldwise.runtime import run_concurrently, materialize
from foldwise.sources.csv_folder import CsvFolder
from foldwise.sources.manifest import (
    LINE_KEY,
    parse_lines,
    read_delivered_files,
    record_fields,
)
from foldwise.sources.outputs import OutputFolder
from foldwise.sources.tables import read_table

CORRECTABLE_COLUMNS = ("age", "fare", "cabin", "embarked")


def ingest_manifest_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate raw CSV lines, write the valid ones as typed records and quarantine the rest with a reason."""
    out = OutputFolder.for_job(spark, "ingest_manifest_csv", out_dir)
    return ingest_lines(read_table(spark, data_dir, "manifest_lines"), out)


def ingest_csv_folder(
    spark: SparkSession, csv_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and ingest a folder of CSV files with headers, in the same way as ``ingest_manifest_csv``."""
    out = OutputFolder.for_job(spark, "ingest_csv_folder", out_dir)
    return ingest_lines(read_delivered_files(spark, csv_dir), out)


def load_headed_files(
    spark: SparkSession, csv_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load any folder of CSV files with headers into one ``table``, and return each file's columns and types.

    Rejected lines and files go to ``quarantine``, and ``schema.csv`` records each column's stored name and type.
    A rerun overwrites all three outputs.
    """
    out = OutputFolder.for_job(spark, "load_headed_files", out_dir)
    csv_folder = CsvFolder.read(spark, csv_dir)
    tables = {"table": csv_folder.table(), "quarantine": csv_folder.rejected()}
    run_concurrently(
        spark, (partial(out.write_table, name, df) for name, df in tables.items())
    )
    name_pairs = csv_folder.stored_names.items()
    out.write_report(
        "schema",
        (
            {"name": name, "stored_as": stored_name, "type": csv_folder.types[name]}
            for name, stored_name in name_pairs
        ),
    )
    return csv_folder.columns


def ingest_lines(lines_df: DataFrame, out: OutputFolder) -> DataFrame:
    """Write ``passengers``, partitioned by layout, and ``quarantine``, and return each line's status and fields.

    Redelivered lines are deduplicated, and a rerun overwrites both tables.
    """
    fields = list(record_fields())
    parsed_df = materialize(parse_lines(lines_df.drop("sent_at").distinct()))
    valid_df = parsed_df.filter("status = 'ok'").select(*LINE_KEY, *fields, "layout")
    rejected_df = parsed_df.filter("status != 'ok'").select(
        *LINE_KEY, "layout", "status", "line"
    )
    run_concurrently(
        out.spark,
        [
            lambda: out.write_table("passengers", valid_df, ["layout"]),
            lambda: out.write_table("quarantine", rejected_df),
        ],
    )
    return parsed_df.select(*LINE_KEY, "status", *fields)


def override_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of the train and test tables with the latest valid manual correction applied to each cell.

    Invalid and unmatched corrections go to ``set_aside``. The inputs are not modified, so the job
    is idempotent.
    """
    out = OutputFolder.for_job(spark, "override_cells", out_dir)
    passengers_df = pooled(spark, data_dir).drop("female")
    corrections_df = read_table(spark, data_dir, "cell_overrides")
    corrected_df, _ = run_concurrently(
        spark,
        [
            lambda: out.write_table(
                "passengers",
                apply_corrections(
                    passengers_df, corrections_df, KEY, CORRECTABLE_COLUMNS
                ),
            ),
            lambda: out.write_table(
                "set_aside",
                find_rejected_corrections(
                    passengers_df, corrections_df, KEY, CORRECTABLE_COLUMNS
                ),
            ),
        ],
    )
    return corrected_df.select(*COMBINED_KEY, *CORRECTABLE_COLUMNS, "overridden")
