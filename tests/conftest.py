"""Shared fixtures for the Spark session and test data directories."""

import pytest

from demandgrid.session import build_session
from tests import awkward
from tests.support import write_data_dir

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Allow one retry per task to mimic cluster behaviour.
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins for the duration of a test."""
    spark.conf.set(_BROADCAST_THRESHOLD_KEY, "-1")
    yield
    spark.conf.unset(_BROADCAST_THRESHOLD_KEY)


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))
