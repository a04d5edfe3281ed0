"""Shared fixtures for the Spark session and test data folders."""

import os

import pytest

from civicdesk.session import build_session
from tests import awkward


def pytest_addoption(parser):
    parser.addoption(
        "--data-folder",
        help="compare the queries with SQL and brute force on this folder instead",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests are too short to benefit from the higher JIT compilation tiers.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # A large UTC offset and daylight saving time expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("civicdesk-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_data_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    """Sample rows and awkward rows together, unless ``--data-folder`` names other data."""
    smallest_sample_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    override_dir = request.config.getoption("--data-folder", None)
    return override_dir or awkward.write_data_folder(
        tmp_path_factory.mktemp("mixed"), on_top_of=smallest_sample_dir
    )


@pytest.fixture
def settings(spark):
    """Override Spark options for the duration of one test."""
    original_conf = {}

    def set_conf(options):
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    set_conf(dict(original_conf))


@pytest.fixture
def many_partitions(settings):
    """Disable partition coalescing and automatic broadcast joins so that small inputs are planned like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
