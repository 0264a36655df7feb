"""Shared fixtures for the Spark session and generated test data directories."""

from contextlib import ExitStack

import pytest

from carewalk.session import build_session
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import MULTI_PARTITION_CONF, changed_settings, data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving time to verify that results do not depend on the session time zone.
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/New_York",
    }
    conf["spark.sql.warehouse.dir"] = str(tmp_path_factory.mktemp("warehouse"))
    # Retry failed tasks once to mimic a cluster.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config until the end of the test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))


@pytest.fixture
def many_tasks(settings):
    """Keep small inputs spread across many partitions to mimic large datasets."""
    settings(MULTI_PARTITION_CONF)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_dir):
    """Parametrize a test over the sample and edge-case data directories."""
    return awkward_dir if request.param == "awkward" else data_dir("sf0.01")
