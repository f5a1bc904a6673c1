"""Shared fixtures for the Spark session and test data directory."""

import pytest

from orderlake.session import build_session
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session in a zone far from UTC and with DST, to expose time zone dependencies."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "orderlake tests",
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir / 'derby.log'}",
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """Return the sample data directory, at a scale that is fast but covers every data quality issue."""
    return get_data_dir("sf0.01")
