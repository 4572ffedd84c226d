"""Spark session and input table fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from ranktide.session import build_session
from ranktide.sources.folders import SharedPath
from tests import odd_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session in a time zone with daylight saving time, to expose any dependence on the session time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to realistic sample tables for twenty feeds."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Path to realistic sample tables for two feeds, plus the edge cases from ``odd_rows``."""
    output_dir = tmp_path_factory.mktemp("tables")
    odd_rows.write_tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def folder(spark, tmp_path) -> SharedPath:
    return SharedPath(spark, str(tmp_path))
