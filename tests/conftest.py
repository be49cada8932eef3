"""Shared fixtures for Spark sessions and sample data directories."""

import os

import pytest

from daybook.session import start_session
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A zone far from UTC with DST exposes any dependency on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def small_sample():
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def large_sample():
    return get_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def scattered(spark):
    """Return a session that splits small inputs into many partitions and batches, like a cluster."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.fixture(scope="session")
def odd_rows():
    return EdgeCaseTableGenerator(seed=7).rows


@pytest.fixture(scope="session")
def odd(odd_rows, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
