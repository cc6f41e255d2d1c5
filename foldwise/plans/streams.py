"""Structured Streaming jobs that update tables incrementally from streams with late and duplicate rows.

No job uses a watermark, because late rows must never be dropped. A job rerun with the same ``out_dir`` resumes
from its checkpoint. Each micro-batch reads at most ``batch_bytes`` of files, or a single file if that is larger.

Per-key state is held in Spark's state store, so a micro-batch looks up only its own keys and never reads the
target table. On the first run, size ``state_parts`` (the number of state partitions) for all keys ever expected.
A shuffle partition count set on the session takes precedence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    max_by,
    struct,
    to_date,
    when,
)

from foldwise.learners.linear.logistic import Logistic
from foldwise.learning.data import TrainingData
from foldwise.learning.scoring import score
from foldwise.operators.metrics import confusion_counts, with_rates
from foldwise.plans.passengers import (
    BASIC_FEATURES,
    KEY,
    LABEL,
    CONTINUOUS_COLUMNS,
    load_train,
    with_female,
)
from foldwise.plans.runs import with_prediction
from foldwise.preprocessing.imputation import fit_median_imputer
from foldwise.sources.manifest import LINE_KEY, LINE_VERSION, parse_lines
from foldwise.sources.outputs import OutputFolder
from foldwise.sources.tables import SCHEMAS, table_path
from foldwise.streaming.replay import (
    BATCH_BYTES,
    run_available_now,
    get_large_state_config,
    read_table_stream,
)
from foldwise.streaming.upserts import UpsertTable


def stream_manifest_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    state_parts: int | None = None,
) -> DataFrame:
    """Upsert each passenger's latest valid record from a stream of manifest lines, and quarantine invalid lines."""
    out = OutputFolder.for_job(spark, "stream_manifest_upsert", out_dir)
    line_key_ddl = "file_id bigint, line_no int"
    passenger_table = UpsertTable(
        out,
        "passengers",
        f"{SCHEMAS['passengers_train']}, {line_key_ddl}, sent_at timestamp_ntz",
        [KEY],
    )
    quarantine_table = UpsertTable(
        out,
        "quarantine",
        f"{line_key_ddl}, layout string, status string, line string",
        LINE_KEY,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            passenger_table.upsert(batch_df.filter("status = 'ok'"), batch_id)
            quarantine_table.upsert(
                batch_df.filter("status != 'ok' AND is_new"), batch_id
            )
        finally:
            batch_df.unpersist()

    # Both tables share one stateful aggregation: valid lines are keyed by passenger, rejected lines by line key.
    is_rejected = col("status") != "ok"
    lines_df = parse_lines(
        read_table_stream(data_dir, "manifest_lines", out, batch_bytes)
    )
    # In a streaming query, current_timestamp() is the micro-batch timestamp and is unchanged when the batch is retried.
    lines_df = lines_df.withColumns(
        {"line": when(is_rejected, col("line")), "seen_at": current_timestamp()}
    )
    grouped = lines_df.groupBy(
        KEY, *(when(is_rejected, col(name)).alias(f"own_{name}") for name in LINE_KEY)
    )
    latest_df = grouped.agg(
        max_by(struct(*lines_df.columns), struct(*LINE_VERSION)).alias("newest"),
        (F.min("seen_at") == F.max("seen_at")).alias("is_new"),
    )
    state_config = get_large_state_config(
        spark, table_path(data_dir, "manifest_lines"), state_parts
    )
    run_available_now(
        latest_df.select("newest.*", "is_new")
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch),
        out,
        state_config,
    )
    return passenger_table.read().drop("sent_at")


def stream_score_passengers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Score a stream of passengers with a median imputer and logistic model, both fitted and saved on the first run."""
    out = OutputFolder.for_job(spark, "stream_score_passengers", out_dir)
    if out.load_if_saved("scorer") is None:
        train_df = load_train(spark, data_dir)
        imputer = fit_median_imputer(train_df, CONTINUOUS_COLUMNS)
        with TrainingData(
            imputer.transform(train_df), KEY, LABEL, BASIC_FEATURES
        ) as data:
            out.save("scorer", (imputer, Logistic().fit(data)))
    imputer, model = out.load("scorer")
    features_df = imputer.transform(
        with_female(read_table_stream(data_dir, "passengers_test", out, batch_bytes))
    )
    predictions_df = with_prediction(
        score(features_df, {"probability": model}).select(KEY, "probability")
    )
    run_available_now(
        predictions_df.writeStream.format("parquet").option(
            "path", out.path("predictions")
        ),
        out,
    )
    return out.read_table("predictions", predictions_df.schema)


def stream_confusion_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    state_parts: int | None = None,
) -> DataFrame:
    """Maintain daily confusion matrix counts per model from a stream of held-out predictions."""
    out = OutputFolder.for_job(spark, "stream_confusion_counts", out_dir)
    group_keys = ["model", "score_date"]
    schema = "model string, score_date date, tp bigint, fp bigint, fn bigint, tn bigint, n_unscored bigint"
    table = UpsertTable(out, "daily_counts", schema, group_keys)
    scores_df = read_table_stream(
        data_dir, "member_scores", out, batch_bytes
    ).dropDuplicates([KEY, "model", "repeat_no"])
    counts_df = confusion_counts(
        scores_df.withColumn("score_date", to_date("scored_at")),
        group_keys,
        LABEL,
        "probability",
    )
    state_config = get_large_state_config(
        spark, table_path(data_dir, "member_scores"), state_parts
    )
    run_available_now(
        counts_df.writeStream.outputMode("update").foreachBatch(table.upsert),
        out,
        state_config,
    )
    return with_rates(table.read(), ["accuracy"])


def stream_prediction_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    state_parts: int | None = None,
) -> DataFrame:
    """Track each passenger's two latest predictions, and whether they differ, from a stream of prediction files.

    The state for each passenger holds one small entry per run.
    """
    out = OutputFolder.for_job(spark, "stream_prediction_changes", out_dir)
    entry_type = "struct<written_at timestamp_ntz, run_name string, prediction int>"
    table = UpsertTable(
        out,
        "newest_predictions",
        f"{KEY} bigint, last {entry_type}, previous {entry_type}",
        [KEY],
    )
    submissions_df = read_table_stream(
        data_dir, "past_submissions", out, batch_bytes
    ).dropna(subset=[LABEL])
    entries = expr(
        f"sort_array(collect_set((written_at, run_name, {LABEL} AS prediction)), false) AS entries"
    )
    latest_df = (
        submissions_df.groupBy(KEY)
        .agg(entries)
        .selectExpr(KEY, "entries[0] AS last", "get(entries, 1) AS previous")
    )
    state_config = get_large_state_config(
        spark, table_path(data_dir, "past_submissions"), state_parts
    )
    run_available_now(
        latest_df.writeStream.outputMode("update").foreachBatch(table.upsert),
        out,
        state_config,
    )
    return table.read().selectExpr(
        KEY,
        "last.run_name AS last_run",
        "last.prediction AS last_prediction",
        "previous.run_name AS previous_run",
        "previous.prediction AS previous_prediction",
        "last.prediction != previous.prediction AS changed",
    )
