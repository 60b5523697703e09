"""Shared fixtures: a Spark session and directories of sample, messy and empty raw tables."""

import os

import pytest

from claimforge.session import build_session
from tests.tables import MessyTables, write_raw_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    """Create a local Spark session that uses all cores and retries failed tasks, as a cluster would."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # On tables this small, the JVM's optimizing compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*, 2]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic raw tables containing a few thousand claims."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def messy_tables():
    return MessyTables().all()


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory, messy_tables):
    return write_raw_tables(tmp_path_factory.mktemp("messy"), **messy_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_raw_tables(tmp_path_factory.mktemp("empty"))
