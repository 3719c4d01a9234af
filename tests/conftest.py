"""Shared Spark session, test data and fixtures that exercise large-data code paths on small inputs."""

import pytest

from reefwright.session import get_or_create_session
from tests import awkward_data
from tests.support import as_if_large, data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC with daylight saving time, to catch time-zone-dependent results."""
    session = get_or_create_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def like_a_cluster(spark):
    """Force the large-data code paths for one test."""
    with as_if_large(spark):
        yield


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Create a data directory of edge cases: nulls, duplicates, ties and boundary values."""
    return awkward_data.write(
        tmp_path_factory.mktemp("awkward"), awkward_data.generate_tables()
    )


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_dir):
    """Parametrize a test over the largest sample data directory and the edge-case one."""
    return data_dir("sf0.1") if request.param == "sample" else awkward_dir
