"""Shared fixtures for the Spark session and archive directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from roadtally.session import CHECKPOINT_SETTING, build_session
from tests import made_up

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local session in a time zone with daylight saving time. Results must not depend on the time zone."""
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        CHECKPOINT_SETTING: str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "catalog"),
        "spark.sql.session.timeZone": "Europe/Paris",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The queries are too short for the JVM's optimizing compiler to pay off.
        "spark.driver.extraJavaOptions": (
            f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.stream.error.file={folder / 'derby.log'}"
        ),
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_archive() -> str:
    """Return the path to a sample archive with two weeks of traffic data for a small town."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an archive of synthetic edge-case data and return its path."""
    return made_up.write_archive(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an archive in which every table is empty and return its path."""
    return made_up.write_archive(tmp_path_factory.mktemp("empty"), {})
