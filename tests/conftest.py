"""Shared fixtures for the Spark session and input data directories."""

import os

import pytest

from marketloom.runtime import build_session
from tests.support.awkward import write_edge_case_tables
from tests.support.runs import as_if_large, configure_plan_thresholds


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward,sf0.01",
        help="the inputs that whole jobs are checked on: 'awkward' or 'awkward-<seed>', or folders of TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables",
            metafunc.config.getoption("tables").split(","),
            indirect=True,
            scope="session",
        )


def _sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session that keeps even tiny tables in multiple partitions and uses a time zone with DST."""
    session = build_session(
        "marketloom tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=0)


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory):
    name, _, seed = request.param.partition("-")
    if name == "awkward":
        return write_edge_case_tables(
            tmp_path_factory.mktemp("awkward"), int(seed or 0)
        )
    return _sample_data_dir(request.param)


@pytest.fixture
def large_groups(spark):
    with as_if_large(spark):
        yield


@pytest.fixture
def data_dir(spark, tables):
    with configure_plan_thresholds(spark, tables):
        yield tables
