"""Shared fixtures. ``TEST_DATA_DIR`` points to the folder containing the sample tables for each scale factor."""

from __future__ import annotations

import os
from contextlib import contextmanager

import pytest

from foldwise.runtime import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import InputTables


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="the subfolder of TEST_DATA_DIR on which the jobs run",
    )


@pytest.fixture(scope="session")
def spark():
    # Short queries on small tables run faster when the JVM uses only the C1 JIT compiler.
    os.environ.setdefault(
        "JAVA_TOOL_OPTIONS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return InputTables(
        os.path.join(os.environ["TEST_DATA_DIR"], request.config.getoption("--scale"))
    )


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd_tables"))


@pytest.fixture(params=["tables", "odd_tables"])
def any_tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides SQL settings: ``with settings({...})``."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {name: spark.conf.get(name) for name in overrides}
        try:
            for name, value in overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def as_if_large(settings):
    """Simulate large-table query plans by disabling AQE partition coalescing and automatic broadcast joins."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(overrides):
        yield
