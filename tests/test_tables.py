"""Test Parquet tables and the jobs that upsert into them."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col
from roadtally.plans import cleaning
from roadtally.plans.curation import CuratedArchive
from roadtally.plans.rollup import DailyZoneFigures
from roadtally.sources.archive import load, load_readings
from roadtally.sources.parquet import ParquetTable
from tests import made_up
from tests.comparing import assert_same_rows
from tests.made_up import NOON, at
from tests.storage import list_data_files

NAME_NUMBER_SCHEMA = "name string, number int"


@pytest.fixture
def table(spark, tmp_path) -> ParquetTable:
    return ParquetTable(spark, str(tmp_path / "table"), NAME_NUMBER_SCHEMA, ("name",))


def test_arbitrary_strings_round_trip_as_partition_values(spark, table):
    names = [
        *made_up.EDGE_CASE_ZONES,
        "",
        None,
        ".",
        "..",
        "x._COPYING_",
        "%" * 100,
        "é" * 200,
        "~",
    ]
    rows = [(name, number) for number, name in enumerate(names)]
    table.replace_folders(made_up.make_df(spark, NAME_NUMBER_SCHEMA, rows))
    assert_same_rows(table.read(), rows)


def test_replace_where_clears_matching_partitions_with_no_new_rows(spark, table):
    stale_rows = [(name, 1) for name in ("b", None, "", "Pré/Quai=1 5% [x]")]
    table.replace_folders(
        made_up.make_df(spark, NAME_NUMBER_SCHEMA, [("a", 1), *stale_rows, ("c", 1)])
    )
    table.replace_where(
        ~col("name").eqNullSafe("c"),
        made_up.make_df(spark, NAME_NUMBER_SCHEMA, [("a", 2)]),
    )
    assert_same_rows(table.read(), [("a", 2), ("c", 1)])
    assert_same_rows(
        spark.read.option("mergeSchema", "true").parquet(table.path),
        [(2, "a"), (1, "c")],
    )


def test_upsert_reads_only_affected_partitions(spark, tmp_path):
    table = ParquetTable(
        spark, str(tmp_path / "table"), "day date, number int", ("day",)
    )
    monday, tuesday = NOON.date(), at(days=1).date()
    table.replace_folders(
        made_up.make_df(spark, table.schema, [(monday, 1), (tuesday, 1)])
    )
    # Add a corrupt file so that any scan of this partition fails.
    (tmp_path / "table" / f"day={tuesday}" / "broken.parquet").write_text("not Parquet")
    table.upsert(made_up.make_df(spark, table.schema, [(monday, 2)]), ["day", "number"])
    assert_same_rows(
        table.read().filter(col("day") == monday), [(monday, 1), (monday, 2)]
    )


def test_upsert_interrupted_during_partition_swap_loses_no_rows(spark, tmp_path, table):
    table.replace_folders(
        made_up.make_df(spark, NAME_NUMBER_SCHEMA, [("a", 1), ("a", 2), ("b", 1)])
    )
    # Simulate a crash mid-swap: the merged partition is staged and the original is already deleted.
    staging_dir = tmp_path / "table" / ".spark-staging-killed"
    staging_dir.mkdir()
    (staging_dir / "_SUCCESS").touch()
    (tmp_path / "table" / "name=a").rename(staging_dir / "name=a")
    table.upsert(
        made_up.make_df(spark, NAME_NUMBER_SCHEMA, [("a", 2), ("b", 2)]),
        ["name", "number"],
    )
    assert_same_rows(table.read(), [("a", 1), ("a", 2), ("b", 1), ("b", 2)])


def test_late_readings_rewrite_only_their_date_partition(spark, tmp_path):
    rollup = DailyZoneFigures(spark, str(tmp_path))
    rollup.add(
        made_up.readings(spark, [{}, {"zone": "Docks"}, {"event_time": at(days=1)}]),
        "punctual",
    )
    tuesday_files = list_data_files(tmp_path / "table" / "event_date=2026-02-03")
    rollup.add(
        made_up.readings(spark, [{"occupancy_rate": 60.0, "received_at": at(days=2)}]),
        "late",
    )
    assert_same_rows(
        rollup.restatements(), [(NOON.date(), "Old_Town", 1, 40.0, 2, 50.0)]
    )
    assert rollup.figures().count() == 3
    assert (
        list_data_files(tmp_path / "table" / "event_date=2026-02-03")
        == tuesday_files
        != set()
    )


def test_union_of_valid_and_quarantined_readings_equals_input(
    spark, tmp_path, odd_archive
):
    readings = load_readings(spark, odd_archive)
    valid, quarantined = cleaning.split_by_range(
        readings, load(spark, odd_archive, "road_types"), str(tmp_path / "split")
    )
    assert_same_rows(valid.union(quarantined.select(*valid.columns)), readings)


def test_deduplication_is_idempotent(spark, tmp_path, odd_archive):
    deduplicated = cleaning.write_latest_versions(
        load_readings(spark, odd_archive), str(tmp_path / "once")
    ).drop("version_count")
    assert_same_rows(
        cleaning.write_latest_versions(deduplicated, str(tmp_path / "twice")).drop(
            "version_count"
        ),
        deduplicated,
    )


def test_curation_preserves_all_rows_and_rerun_overwrites_both_tables(
    spark, tmp_path, odd_archive
):
    readings = load_readings(spark, odd_archive)
    road_types = load(spark, odd_archive, "road_types")
    curated = CuratedArchive(spark, str(tmp_path))
    curated.rebuild(readings, road_types)
    assert_same_rows(
        curated.kept.read()
        .drop("event_date")
        .union(curated.quarantine.read().drop("verdict")),
        readings,
    )
    stuck_rows = [{"event_time": at(50 * step)} for step in range(6)]
    rejected_rows = [
        {"event_time": at(1), "occupancy_rate": 101.0},
        {"event_time": at(2), "road_id": None},
        stuck_rows[0],
    ]
    valid_row = {"event_time": at(251), "occupancy_rate": 10.0}
    curated.rebuild(
        made_up.readings(spark, [*stuck_rows, *rejected_rows, valid_row]), road_types
    )
    assert_same_rows(curated.zone_report(), [("Old_Town", 1, 1, 1, 6, 1, 43.1, 10.0)])
