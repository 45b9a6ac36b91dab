"""Shared test fixtures.

By default, tests use the small, deliberately dirty tables from ``made_up.py``. ``--tables sf0.01``
runs the same tests on that subfolder of ``$TEST_DATA_DIR`` instead, and ``--max-task-rows 100``
forces all tests through the code paths for oversized groups.
"""

import os
from pathlib import Path

import pytest

from emberkit.runtime import MAX_TASK_ROWS_SETTING, build_session
from tests.made_up import write_tables
from tests.support import Tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="a folder of $TEST_DATA_DIR to use for all checks"
    )
    parser.addoption("--max-task-rows", help="the most rows that a task may hold")


@pytest.fixture(scope="session")
def spark(pytestconfig):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Thousands of tiny jobs do not benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # An unusual UTC offset exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if max_rows := pytestconfig.getoption("max_task_rows", None):
        session.conf.set(MAX_TASK_ROWS_SETTING, max_rows)
    return session


@pytest.fixture(scope="session")
def tables(spark, pytestconfig, tmp_path_factory) -> Tables:
    if dataset := pytestconfig.getoption("tables", None):
        return Tables(spark, Path(os.environ["TEST_DATA_DIR"], dataset))
    return Tables(spark, write_tables(tmp_path_factory.mktemp("tables")))


@pytest.fixture(scope="session")
def sample_tables(spark, pytestconfig) -> Tables:
    """Provide tables with enough signal to evaluate a trained model."""
    dataset = pytestconfig.getoption("tables", None) or "sf0.01"
    return Tables(spark, Path(os.environ["TEST_DATA_DIR"], dataset))


@pytest.fixture(scope="session")
def large_tables(spark) -> Tables:
    """Provide tables for quality thresholds that require a large sample size."""
    return Tables(spark, Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for one test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def limit_tasks(settings):
    """Lowers the number of rows that a task may hold."""
    return lambda max_rows: settings(MAX_TASK_ROWS_SETTING, max_rows)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE partition coalescing."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
