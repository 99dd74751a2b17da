"""Test the pipeline from the lake to the serving database: reruns, failures and the quality gate."""

from __future__ import annotations

import gzip
import logging
import shutil

import pytest

from roadtally import schemas
from roadtally.plans import history_import
from roadtally.session import scoped_settings
from roadtally.sources.archive import load
from roadtally.sources.database import CONFIG_PREFIX, Database
from tests import made_up
from tests.comparing import assert_same_rows
from tests.made_up import NOON, at, make_event_json
from tests.storage import backdate

MONDAY, TUESDAY = NOON.date(), at(days=1).date()


def execute(spark, database: Database, sql: str) -> None:
    connection = spark._jvm.java.sql.DriverManager.getConnection(database.url)
    try:
        connection.createStatement().execute(sql)
    finally:
        connection.close()


def test_import_keeps_last_written_row_and_is_idempotent(spark, tmp_path):
    source_dir, target_dir, analytics_dir = (
        tmp_path / name for name in ("old", "new", "analytics")
    )
    for name in schemas.PROCESSED:
        (source_dir / name).mkdir(parents=True)
    partition_dir = source_dir / "traffic_by_zone" / f"run_date={MONDAY}"
    for rows in ([("A", 2.0), (None, 2.0)], [("A", 1.0), ("B", 1.0), (None, 1.0)]):
        made_up.add_parquet_file(
            partition_dir, "zone string, avg_vehicle_count double", rows
        )
    backdate(max(partition_dir.iterdir()), days=1)
    for _ in range(2):
        assert (
            history_import.import_processed(
                spark, str(source_dir), str(target_dir), str(analytics_dir), NOON
            ).stored_zones
            == 3
        )
    traffic = history_import.imported_tables(spark, str(target_dir))[
        "traffic_by_zone"
    ].read()
    expected = [("A", 2.0, 2), ("B", 1.0, 1), (None, 2.0, 2)]
    assert_same_rows(
        traffic.select("zone", "avg_vehicle_count", "version_count"), expected
    )


def test_database_loads_from_settings_and_hides_password_in_repr(spark):
    # Dummy credentials.
    with scoped_settings(
        spark,
        {f"{CONFIG_PREFIX}url": "jdbc:nowhere", f"{CONFIG_PREFIX}password": "sesame"},
    ):
        database = Database.from_settings(spark)
    assert database == Database("jdbc:nowhere", {"password": "sesame"})
    assert "sesame" not in repr(database)
    assert Database.from_settings(spark) is None
