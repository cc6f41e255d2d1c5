"""Tests for CSV I/O, output folders, upserts, streaming replay and shared storage."""

import re
from dataclasses import replace
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from foldwise import runtime
from foldwise.sources.csv_files import read_csv, write_csv
from foldwise.sources.outputs import OutputFolder, create_summary_df
from foldwise.sources.tables import read_table
from foldwise.streaming import upserts
from foldwise.streaming.replay import run_available_now, read_table_stream
from foldwise.streaming.upserts import UpsertTable

# Nullable strings built from characters that CSV dialects treat specially.
SPECIAL_CHAR_TEXT = st.none() | st.text(
    " ,\"\\\n\r\t#'\0\N{ZERO WIDTH NO-BREAK SPACE}\xa0a𠮷", max_size=5
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(SPECIAL_CHAR_TEXT, SPECIAL_CHAR_TEXT), min_size=40, max_size=80)
)
@example(
    [
        ("", None),
        (None, None),
        ('""', "\r\n"),
        ("#", "\\"),
        (" a ", '\\"'),
        ("a\r", "\r"),
    ]
)
def test_csv_round_trip_preserves_special_characters(
    spark, tmp_path_factory, text_pairs
):
    path = str(tmp_path_factory.mktemp("csv") / "table")
    schema = "a string, id bigint, b string"
    rows = [(a, row_id, b) for row_id, (a, b) in enumerate(text_pairs)]
    write_csv(create_summary_df(spark, rows, schema).coalesce(2), path)
    assert (
        sorted(
            map(tuple, read_csv(spark, path, schema, line_breaks=True).collect()),
            key=lambda row: row[1],
        )
        == rows
    )


def test_read_csv_splits_large_file_into_partitions(spark, tmp_path, request):
    (tmp_path / "long.csv").write_text(
        "id,name\n" + "".join(f'{i},"a, ""b"""\n' for i in range(1_000))
    )
    with request.getfixturevalue("settings")(
        {"spark.sql.files.maxPartitionBytes": "4k"}
    ):
        df = read_csv(spark, str(tmp_path / "long.csv"), "id int, name string")
        assert df.rdd.getNumPartitions() > 1 and sorted(df.collect()) == [
            (i, 'a, "b"') for i in range(1_000)
        ]


def test_read_csv_infers_schema_when_omitted(spark, tmp_path):
    (tmp_path / "people.csv").write_bytes(
        b'id,name,age\r\n1,"Made, Mr. ""Up""",\r\n2,Other,3.5\r\n'
    )
    people_df = read_csv(spark, str(tmp_path / "people.csv"))
    assert [tuple(row) for row in people_df.collect()] == [
        (1, 'Made, Mr. "Up"', None),
        (2, "Other", 3.5),
    ]


def test_output_folder_rejects_unsafe_paths_and_ignores_truncated_models(
    spark, tmp_path
):
    output = OutputFolder(spark, str(tmp_path))
    for name in ("", "..", "a/../b", "/top"):
        with pytest.raises(ValueError, match="inside"):
            output.write_table(name, spark.range(1))
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "mine.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        output.write_csv("notes", spark.range(1))
    output.save("fitted", {"slope": 2.0})
    assert (
        output.load_if_saved("fitted") == {"slope": 2.0}
        and output.load_if_saved("absent") is None
    )
    (tmp_path / "cut.model").write_bytes((tmp_path / "fitted.model").read_bytes()[:-5])
    assert output.load_if_saved("cut") is None


def test_upsert_handles_retried_batches_and_snapshots(spark, tmp_path):
    schema = "key int, value string"
    table = UpsertTable(
        OutputFolder(spark, str(tmp_path)), "table", schema, ["key"], snapshot_every=2
    )
    assert table.read().isEmpty()
    for batch_id, changes in [
        (0, {1: "a", 2: "a"}),
        (1, {2: None}),
        (2, {9: "lost"}),
        (2, {3: "c"}),
        (3, {1: "d"}),
    ]:
        table.upsert(create_summary_df(spark, changes.items(), schema), batch_id)
    assert dict(table.read().collect()) == {1: "d", 2: None, 3: "c"}
    assert dict(
        table.rows_for(create_summary_df(spark, [(1, "")], schema), 3).collect()
    ) == {1: "a"}
    assert len(pd.read_parquet(tmp_path / "table" / "batch_id=2")) == 3
    assert sorted(path.name for path in (tmp_path / "table").iterdir()) == [
        "batch_id=2",
        "batch_id=3",
    ]

    resumed_table = replace(table)
    for batch_id in (4, 5):
        resumed_table.upsert(
            create_summary_df(spark, [(batch_id, "e")], schema), batch_id
        )
    assert (
        resumed_table.read().count() == 5
        and len(list((tmp_path / "table").iterdir())) == 4
    )


def test_small_upserts_with_scattered_keys_do_not_read_or_rewrite_large_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "SMALL_PARTITION_BYTES", 0)
    table = UpsertTable(
        OutputFolder(spark, str(tmp_path)),
        "table",
        "id bigint, value int",
        ["id"],
        snapshot_every=2,
    )
    batches_read = set()
    original_versions = UpsertTable._versions
    monkeypatch.setattr(
        UpsertTable,
        "_versions",
        lambda self, batches: batches_read.update(batches)
        or original_versions(self, batches),
    )
    table.upsert(spark.range(0, 50_000, 1, 1).selectExpr("id", "0 AS value"), 0)
    for batch_id in range(1, 6):
        table.upsert(
            spark.range(batch_id % 3, 50_000, 10_000, 1).selectExpr(
                "id", f"{batch_id} AS value"
            ),
            batch_id,
        )
    assert 0 not in batches_read and sorted(
        path.name[-1] for path in (tmp_path / "table").iterdir()
    ) == ["0", "4", "5"]
    assert dict(table.read().groupBy("value").count().collect()) == {
        0: 49_985,
        3: 5,
        4: 5,
        5: 5,
    }


def test_small_batch_lookup_pushes_down_key_range_filters(spark, tmp_path, capsys):
    table = UpsertTable(
        OutputFolder(spark, str(tmp_path)), "table", "id bigint, value bigint", ["id"]
    )
    table.upsert(spark.range(1_000).selectExpr("id", "-id AS value"), 0)
    matched_df = table.rows_for(spark.range(7, 1_000, 900), 1)
    matched_df.explain("formatted")
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(id,7\).*", capsys.readouterr().out
    )
    assert dict(matched_df.collect()) == {7: -7, 907: -907}


def test_batch_bytes_limits_micro_batch_size(spark, odd_tables, tmp_path):
    read_table(spark, odd_tables.folder, "passengers_train").repartition(
        6
    ).write.parquet(str(tmp_path / "passengers_train.parquet"))
    output = OutputFolder(spark, str(tmp_path / "out"))
    batch_sizes = []
    stream_df = read_table_stream(
        str(tmp_path), "passengers_train", output, batch_bytes=1
    )
    run_available_now(
        stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        ),
        output,
    )
    assert batch_sizes == [60] * 6


def test_file_is_replayed_in_micro_batches_with_isolated_conf(
    spark, odd_tables, tmp_path
):
    output = OutputFolder(spark, str(tmp_path))
    recorded_batches = []
    default_conf = {
        "spark.sql.pivotMaxValues": "7",
        "spark.sql.shuffle.partitions": "1",
    }

    def record_batch(batch_df, batch_id):
        recorded_batches.append(
            (
                batch_df.count(),
                *(batch_df.sparkSession.conf.get(key) for key in default_conf),
            )
        )

    run_available_now(
        read_table_stream(
            odd_tables.folder, "passengers_train", output
        ).writeStream.foreachBatch(record_batch),
        output,
        default_conf,
    )
    assert recorded_batches == [(120, "7", "8")] * 3
    assert spark.conf.get("spark.sql.pivotMaxValues", None) is None


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert runtime.get_shared_dir(configured_session) == "hdfs:///shared"


def test_exit_handler_removes_temp_dir_and_keeps_configured_dir(monkeypatch, tmp_path):
    exit_handlers = []
    monkeypatch.setattr(
        runtime.atexit,
        "register",
        lambda *args, **kwargs: exit_handlers.append(partial(*args, **kwargs)),
    )
    spark_context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda path: None,
    )
    temp_dir, configured_dir = (
        Path(
            runtime.get_shared_dir(
                SimpleNamespace(sparkContext=spark_context, conf=conf)
            )
        )
        for conf in ({}, {"spark.checkpoint.dir": str(tmp_path)})
    )
    (temp_dir / "checkpoint").touch()
    (cleanup,) = exit_handlers
    cleanup()
    assert configured_dir.exists() and not temp_dir.exists()


def test_collect_bounded_raises_when_row_limit_exceeded(spark):
    with pytest.raises(ValueError, match="at most 3 models"):
        runtime.collect_bounded(spark.range(4), "models", 3)
