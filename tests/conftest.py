"""Shared fixtures for the Spark session and test tables."""

import os
from pathlib import Path

import pytest

from lotledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    """Yield a session in a time zone with daylight saving time, since results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "4",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the directory containing the realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def output(tmp_path) -> str:
    """Return a temporary output path that does not exist yet."""
    return str(tmp_path / "output")
