"""Fixtures that run the jobs under test.

On small tables a job's runtime is mostly Spark planning and scheduling, so a test module's jobs run
concurrently before its first test. Mark a test with ``job(function)`` and request the ``ran`` fixture.
"""

from __future__ import annotations

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import pytest

from foldwise.plans.features import prepare_features


class JobResult(NamedTuple):
    table: pa.Table
    out: Path

    @property
    def frame(self) -> pd.DataFrame:
        return self.table.to_pandas()

    @property
    def rows(self) -> list[tuple]:
        return [tuple(row.values()) for row in self.table.to_pylist()]


@pytest.fixture(scope="session")
def prepared_folder(spark, tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("prepared")
    prepare_features(spark, tables.folder, str(folder))
    return folder


@pytest.fixture(scope="module")
def finished_jobs(request, spark, tmp_path_factory):
    def run_job(job_fn, input_dir: str, out_dir: Path, settings: dict) -> JobResult:
        output_kwargs = (
            {"out_dir": str(out_dir)} if "out_dir" in job_fn.__annotations__ else {}
        )
        return JobResult(
            job_fn(spark, input_dir, **output_kwargs, **settings).toArrow(), out_dir
        )

    futures = {}
    with ThreadPoolExecutor(6) as pool:
        for test in request.session.items:
            mark = test.get_closest_marker("job")
            if test.module is not request.module or mark is None:
                continue
            tables_fixture = (
                "odd_tables" if "odd_tables" in test.fixturenames else "tables"
            )
            if "any_tables" in test.fixturenames:
                tables_fixture = test.callspec.params["any_tables"]
            out_dir = tmp_path_factory.mktemp("job")
            if mark.kwargs["prepared"]:
                shutil.copytree(
                    request.getfixturevalue("prepared_folder"), out_dir / "features"
                )
            input_dir = request.getfixturevalue(tables_fixture).folder
            futures[test] = pool.submit(
                run_job,
                mark.kwargs["function"],
                input_dir,
                out_dir,
                mark.kwargs["settings"],
            )
    return futures


@pytest.fixture
def ran(request, finished_jobs) -> JobResult:
    return finished_jobs[request.node].result()
