"""Shared fixtures: a local Spark session and the input data directories for job tests."""

import os

import pytest

from grantlake.session import build_session
from grantlake.sinks.warehouse import Warehouse
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import write_tables

BUILT = "built"
EMPTY = "empty"

# Test queries are too short to benefit from the optimising JIT compiler or a large, parallel GC.
LIGHTWEIGHT_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC -Xmn128m"
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=BUILT,
        help=f"comma-separated folders under TEST_DATA_DIR to check the jobs on; {BUILT!r} and"
        f" {EMPTY!r} stand for the odd and the empty tables that the tests build",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    """A session with partition coalescing and auto broadcast joins off, to mimic large data."""
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": LIGHTWEIGHT_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    if request.param not in (BUILT, EMPTY):
        return os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    tables = generate_edge_case_tables() if request.param == BUILT else {}
    return write_tables(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture(scope="session")
def sample_dir():
    """A directory of realistic tables, large enough to evaluate models and estimates."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def partitions(spark):
    """Yield a function that sets the number of shuffle partitions for the rest of the test."""
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    yield lambda count: spark.conf.set(conf_key, count)
    spark.conf.set(conf_key, original_value)
