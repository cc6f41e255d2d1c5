"""Test the files that data preparation jobs write to their output folders."""

import pandas as pd
import pyarrow.parquet as pq

from foldwise.plans import cleaning, evaluation, ingestion, runs, transforms
from foldwise.sources.outputs import OutputFolder
from foldwise.sources.tables import read_table
from tests.odd_tables import LINES
from tests.support import assert_close, assert_same_rows, job, read_csv_folder


def test_ingestion_is_idempotent(spark, odd_tables, tmp_path):
    for _ in range(2):
        lines = ingestion.ingest_manifest_csv(
            spark, odd_tables.folder, str(tmp_path)
        ).toPandas()
    accepted = pd.read_parquet(tmp_path / "passengers")
    rejected = pd.read_parquet(tmp_path / "quarantine")
    assert set(lines.status) == {"ok", "bad_shape", "bad_number", "no_id", "bad_label"}
    assert (len(accepted), len(rejected)) == (
        (lines.status == "ok").sum(),
        (lines.status != "ok").sum(),
    )
    assert set(accepted.layout) == {"train", "test", "Train"}
    assert set(rejected.line) <= set(LINES)


def test_ingestion_preserves_line_numbers_across_partitions(
    spark, settings, as_if_large, tmp_path
):
    folder = tmp_path / "csv"
    folder.mkdir()
    labelled_lines = [
        f'{line_no},1,3,"Made, Mr. Up",male,22,1,0,t,7.25,,S'
        for line_no in range(2, 200)
    ]
    (folder / "a.csv").write_bytes(
        "\r\n".join(["PassengerId,Survived,...", *labelled_lines, "cut,off"]).encode()
    )
    (folder / "b.csv").write_text(
        "passenger_id,pclass,...\n\n900,2,Survived,female,NA,0,0,t,9,,Q\n"
    )
    with settings({"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = ingestion.ingest_csv_folder(
            spark, str(folder), str(tmp_path / "out")
        ).toPandas()
    assert lines.query("survived == 1").eval("line_no == passenger_id").sum() == len(
        labelled_lines
    )
    assert lines.query("passenger_id == 900")[["line_no", "name"]].values.tolist() == [
        [3, "Survived"]
    ]
    assert lines.query("status != 'ok'").line_no.tolist() == [200]


def test_invalid_overrides_are_quarantined_once_with_reason(
    spark, odd_tables, tmp_path
):
    first_run = ingestion.override_cells(
        spark, odd_tables.folder, str(tmp_path)
    ).toArrow()
    assert_same_rows(
        ingestion.override_cells(spark, odd_tables.folder, str(tmp_path)).toArrow(),
        first_run,
    )
    rejected = pd.read_parquet(tmp_path / "set_aside")
    assert rejected.override_id.is_unique
    assert set(rejected.query("reason == 'unknown_column'").column_name) == {
        "Age",
        "berth",
    }
    assert set(rejected.query("reason == 'unknown_row'").passenger_id) == {9_999}
    assert (
        {"1e3"}
        <= set(rejected.query("reason == 'bad_number'").new_value)
        <= {"", "1e3", " 4", "4\n", ".5", "C", "٣"}
    )


def test_cleaning_resumes_from_export_without_inputs(spark, odd_tables, tmp_path):
    exported = cleaning.clean_and_export(
        spark, odd_tables.folder, str(tmp_path)
    ).toArrow()
    resumed = cleaning.clean_and_export(
        spark, str(tmp_path / "no_tables_here"), str(tmp_path), resume=True
    )
    assert_same_rows(resumed.toArrow(), exported)


def test_ordinal_encoding_round_trips(spark, odd_tables, tmp_path):
    encoded = cleaning.ordinal_encode(spark, odd_tables.folder, str(tmp_path)).where(
        "is_train"
    )
    columns = ["passenger_id", *cleaning.CODED_COLUMNS]
    decoded = cleaning.ordinal_decode(encoded, str(tmp_path)).select(columns)
    assert_same_rows(
        decoded.toArrow(),
        pq.read_table(f"{odd_tables.folder}/passengers_train.parquet", columns=columns),
    )


@job(transforms.drop_uninformative_columns)
def test_reduced_table_contains_only_selected_features(odd_tables, ran):
    report = ran.frame
    reduced = pd.read_parquet(ran.out / "reduced")
    case_collision_renames = {"deck=a": "deck=a (6)", "embarked=s": "embarked=s (12)"}
    selected_features = report.query("kept").feature.replace(case_collision_renames)
    assert set(reduced.columns) == {"is_train", "passenger_id", *selected_features}
    assert reduced["sex=female"].sum() == odd_tables.pooled.female.sum()


def test_saved_preprocessing_chain_transforms_new_rows_without_refitting(
    spark, odd_tables, tmp_path
):
    expected = (
        transforms.preprocess_chain(spark, odd_tables.folder, str(tmp_path))
        .where("NOT is_train")
        .drop("is_train")
    )
    chain = OutputFolder(spark, str(tmp_path)).load("chain")
    actual = chain.transform(
        read_table(spark, odd_tables.folder, "passengers_test")
    ).select(expected.columns)
    assert_same_rows(actual.toArrow(), expected.toArrow())


@job(runs.fill_template)
def test_fill_template_writes_submission_and_unmatched_ids(odd_tables, ran):
    filled = ran.frame.sort_values("passenger_id")
    written = read_csv_folder(ran.out / "submission").sort_values("passenger_id")
    assert list(written.columns) == ["passenger_id", "survived"]
    assert_close(written, filled[written.columns])
    unfilled_ids = filled.passenger_id[filled.survived.isna()]
    assert set(read_csv_folder(ran.out / "unfilled_ids").passenger_id) == set(
        unfilled_ids
    )
    assert 778 in set(read_csv_folder(ran.out / "outside_template").passenger_id)


@job(runs.inversion_guard)
def test_inversion_guard_reports_agreement_and_partitions_submissions_by_run(
    odd_tables, ran
):
    corrected = ran.frame
    flipped_run = (
        pd.read_parquet(ran.out / "agreement").set_index("run_name").loc["run_3"]
    )
    assert (
        flipped_run.flipped
        and flipped_run.agree_after
        == flipped_run.differ_before
        > flipped_run.differ_after
    )
    written = read_csv_folder(ran.out / "submissions" / "run_name=run_3").sort_values(
        "passenger_id"
    )
    assert_close(
        written,
        corrected.query("run_name == 'run_3'").sort_values("passenger_id")[
            written.columns
        ],
    )
    assert list(written.columns) == ["passenger_id", "survived"]


@job(evaluation.model_leaderboard)
def test_leaderboard_is_written_with_one_column_per_model(odd_tables, ran):
    leaderboard = ran.frame
    expected = leaderboard.pivot(index="metric", columns="model", values="value")
    assert_close(
        pd.read_csv(ran.out / "metric_by_model.csv")
        .set_index("metric")
        .reindex_like(expected),
        expected,
    )
