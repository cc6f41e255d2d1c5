"""Replay a stored table as a stream to backfill a streaming job or catch up with a landing folder."""

from __future__ import annotations

import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from foldwise.sources import files
from foldwise.sources.outputs import OutputFolder
from foldwise.sources.tables import SCHEMAS, read_table, table_path

BATCH_BYTES = 4 * 2**30
MIN_BATCHES = 3

_INPUT_BYTES_PER_STATE_PARTITION = 64 * 2**20

_query_start_lock = threading.Lock()


def read_table_stream(
    data_dir: str, name: str, out: OutputFolder, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a table with its declared schema in several micro-batches, each a single file or at most ``batch_bytes``.

    A folder is read in place, so later runs pick up new files. Spark's file source cannot stream a
    single file, so a single-file table is repartitioned once into the ``arrivals`` staging folder.
    """
    spark = out.spark
    source_path = table_path(data_dir, name)
    if not files.is_folder(spark, source_path):
        if not out.has_table("arrivals"):
            df = read_table(spark, data_dir, name)
            out.write_table(
                "arrivals",
                df.repartition(MIN_BATCHES * max(df.rdd.getNumPartitions(), 1)),
            )
        source_path = out.path("arrivals")
    bytes_per_trigger = min(
        batch_bytes, files.get_total_bytes(spark, source_path) // MIN_BATCHES + 1
    )
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(source_path)
    )


def run_available_now(
    writer: DataStreamWriter,
    out: OutputFolder,
    default_conf: Mapping[str, str] | None = None,
) -> None:
    """Process all data that has arrived since the job's checkpoint, then stop.

    ``default_conf`` holds SQL settings for this query only. Values already set on the session take precedence.
    """
    conf = out.spark.conf
    with _query_start_lock:
        missing_conf = {
            name: value
            for name, value in (default_conf or {}).items()
            if conf.get(name, None) is None
        }
        try:
            for name, value in missing_conf.items():
                conf.set(name, value)
            query = (
                writer.option("checkpointLocation", out.path("checkpoint"))
                .trigger(availableNow=True)
                .start()
            )
        finally:
            for name in missing_conf:
                conf.unset(name)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_large_state_config(
    spark: SparkSession, source_path: str, n_partitions: int | None = None
) -> dict[str, str]:
    """Return settings that keep state on disk in RocksDB, for a query whose state grows with the row count.

    ``n_partitions`` cannot change after the query first starts. By default it is derived from the size of
    ``source_path`` at that time.
    """
    if n_partitions is None:
        n_partitions = max(
            files.get_total_bytes(spark, source_path)
            // _INPUT_BYTES_PER_STATE_PARTITION,
            spark.sparkContext.defaultParallelism,
        )
    prefix = "spark.sql.streaming.stateStore"
    return {
        f"{prefix}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{prefix}.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(n_partitions),
    }
