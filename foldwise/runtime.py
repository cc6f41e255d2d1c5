"""Spark session utilities for shared storage, checkpointing and concurrent jobs."""

from __future__ import annotations

import atexit
import gc
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import TypeVar

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8
MAX_COLLECTED_ROWS = 100_000

_setup_lock = threading.RLock()
_shipped_to: set[str] = set()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "50",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the Python call site of every Column costs more than building the Column.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("foldwise").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    If it is unset, only local sessions fall back to a temporary directory, which is deleted when Python exits.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors can reach."
                )
            shared_dir = _create_temp_dir()
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def _create_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="foldwise-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/foldwise/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def ensure_min_partitions(frame: DataFrame, key: str | None = None) -> DataFrame:
    """Repartition a materialized DataFrame to one partition per core if it has fewer.

    Hash partitioning on a unique ``key`` avoids the sort that round-robin partitioning requires.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(cores, *filter(None, [key]))
        if frame.rdd.getNumPartitions() < cores
        else frame
    )


def collect_bounded(
    frame: DataFrame, what: str, at_most: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a small result to the driver, raising instead of truncating if it exceeds ``at_most`` rows."""
    rows = frame.take(at_most + 1)
    if len(rows) > at_most:
        raise ValueError(f"Expected at most {at_most} {what}, found more.")
    return rows


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers, once per application."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc.applicationId in _shipped_to:
            return
        # Spark serves this directory's files to the executors and removes it when the application ends.
        path = Path(
            SparkFiles.getRootDirectory(),
            "outgoing",
            f"foldwise-{uuid.uuid4().hex[:12]}.zip",
        )
        path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(path, "w") as archive:
            _add_modules(archive, resources.files(__package__), __package__)
        sc.addPyFile(path.as_uri())
        _shipped_to.add(sc.applicationId)


def _add_modules(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


@cache
def freeze_worker_gc() -> None:
    """Exclude a Python worker's existing objects from garbage collection, once per process.

    Spark runs GC after every task, and traversing the loaded modules takes longer than a short pass over the data.
    """
    gc.collect()
    gc.freeze()
