"""Helpers for folders and small files, such as models, on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def get_total_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _locate(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [entry.getPath().getName() for entry in entries]


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Intended only for folders created by the running job."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.delete(hadoop_path, True)


def contains_only_spark_output(spark: SparkSession, path: str) -> bool:
    """Return whether a path is missing, empty, or the output folder of a complete or partial Spark write."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path) or any(
        exists(spark, f"{path}/{marker}") for marker in ("_SUCCESS", "_temporary")
    ):
        return True
    return not file_system.listStatusIterator(hadoop_path).hasNext()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
