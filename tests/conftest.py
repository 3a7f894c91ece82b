from __future__ import annotations

import os
from pathlib import Path

import pytest

from meterproof.folders import Folder, Scratch
from meterproof.session import build_session
from tests import odd_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving to verify that wall-clock times are never shifted.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def fleet_dir(data_root) -> str:
    """Return the data directory for a realistic fleet of about 200 meters."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_space:
        yield scratch_space
