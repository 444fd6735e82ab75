"""Shared fixtures for the Spark session and input tables."""

import os

import pytest

from ledgerleaf.operators.skew import MIN_SLICE_ROWS_CONF_KEY
from ledgerleaf.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import settings, write_tables

pytest.register_assert_rewrite("tests.pdf_reader")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "ledgerleaf tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_folder(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_sample():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write small edge-case tables with hot keys, ties and invalid values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def cluster_plans(spark):
    """Force large-scale query plans on small tables: split hot keys and disable auto-broadcast."""
    with settings(
        spark, {MIN_SLICE_ROWS_CONF_KEY: 4, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield
