"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from dockwatch.operators.skew import MAX_GROUP_ROWS_SETTING
from dockwatch.session import build_session
from dockwatch.sources.parquet import ParquetTable
from tests.support.awkward import write_edge_case_tables
from tests.support.rows import make_df, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder inside TEST_DATA_DIR to use as sample tables",
    )
    parser.addoption(
        "--thorough",
        action="store_true",
        help="compare every query with its SQL on all three inputs",
    )
    parser.addoption(
        "--awkward-seed", type=int, default=0, help="draws other tables of edge cases"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "dockwatch-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            # The tests run thousands of tiny jobs, too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["whole", "split"])
def group_sizes(request, settings):
    """Run a test with the default skew threshold, and again with one low enough to split most stations and cities."""
    if request.param == "split":
        settings({MAX_GROUP_ROWS_SETTING: 12})


@pytest.fixture
def table(spark, tmp_path_factory):
    """Return a factory that creates a Parquet table from a table spec and optional rows."""

    def create_table(spec, rows=None):
        parquet_table = ParquetTable(
            spark, f"{tmp_path_factory.mktemp(spec.name)}/table", spec
        )
        if rows is not None:
            parquet_table.replace(make_df(spark, spec, rows))
        return parquet_table

    return create_table


@pytest.fixture(scope="session")
def sample(pytestconfig):
    """Return the directory of realistic sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / pytestconfig.getoption("tables"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, pytestconfig):
    """Return a directory of small tables with many edge cases."""
    return write_edge_case_tables(
        tmp_path_factory.mktemp("awkward"), pytestconfig.getoption("awkward_seed")
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))
