"""Test that curation shuffles only suspect readings and that verdicts don't depend on prefilter precision."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from roadtally import schemas
from roadtally.operators import keyed, sensors, verdicts
from roadtally.plans.curation import CuratedArchive
from roadtally.queries import quality
from roadtally.queries import sensors as sensor_queries
from roadtally.sources.archive import load, load_readings
from tests import made_up
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import at
from tests.metering import metered


def test_clean_readings_are_materialized_only_in_kept_table(
    spark, tmp_path, monkeypatch
):
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    clean_rows = [
        {"event_time": at(step), "vehicle_count": step % 7} for step in range(1_000)
    ]
    stuck_rows = [{"sensor_id": "s2", "event_time": at(50 * step)} for step in range(6)]
    road_types_df = made_up.make_df(
        spark, schemas.ARCHIVE["road_types"], [("Street", 50, 100)]
    )
    curated = CuratedArchive(spark, str(tmp_path))
    curated.rebuild(
        made_up.readings(spark, [*clean_rows, *clean_rows[:3], *stuck_rows]),
        road_types_df,
    )
    assert_same_rows(
        curated.zone_report(), [("Old_Town", 3, 0, 0, 6, 1_000, 40.0, 40.0)]
    )
    assert sum(df.count() for df in checkpointed_dfs) < 50


def test_splits_duplicate_from_unique_keys_treating_null_as_key(spark):
    duplicate_rows = [("a", 1), ("a", 1), ("a", 2), (None, 3), (None, 4)]
    unique_rows = [("b", 1), ("", 5)]
    df = made_up.make_df(
        spark, "name string, number int", [*duplicate_rows, *unique_rows]
    )
    for actual, expected in zip(
        keyed.split_duplicate_candidates(df, ["name"]),
        (duplicate_rows, unique_rows),
        strict=True,
    ):
        assert_same_rows(actual, expected)


def test_saturated_bloom_filter_does_not_change_verdicts(
    spark, odd_archive, monkeypatch
):
    monkeypatch.setattr(keyed, "_BLOOM_WORDS", 1)
    assert_matches_sql(
        quality.curated_archive(spark, odd_archive),
        quality.CURATION_BY_ZONE_SQL,
        odd_archive,
    )


def test_few_copies_option_saves_shuffle_without_changing_stuck_runs(
    spark, odd_archive, capsys
):
    shuffle_counts = []
    for few_copies in (False, True):
        runs_df = sensors.stuck_runs(
            load_readings(spark, odd_archive), few_copies=few_copies
        )
        runs_df.explain()
        shuffle_counts.append(capsys.readouterr().out.count("Exchange"))
        assert_matches_sql(runs_df, sensor_queries.STUCK_RUNS_SQL, odd_archive)
    assert shuffle_counts == [3, 2]


def test_curation_runs_five_scans_one_count_and_one_output_read(spark, odd_archive):
    row_count = load_readings(spark, odd_archive).count()
    with metered(spark) as metrics:
        quality.curated_archive(spark, odd_archive).collect()
    assert metrics.rows_read // row_count == 5 + 1 + 1


def test_selecting_dropped_readings_does_not_rescan_archive(spark, odd_archive):
    classified_df = verdicts.classify_readings(
        load_readings(spark, odd_archive), load(spark, odd_archive, "road_types")
    )
    assert classified_df.filter(col("verdict") != verdicts.KEPT).inputFiles() == []


def test_flags_only_run_members_as_stuck_despite_edge_values_and_interleaved_rows(
    spark,
):
    # Synthetic readings: a stuck sensor alternating between 0.0 and -0.0, with invalid rows inside its run.
    stuck_values = {"vehicle_count": None, "average_speed": None, "occupancy_rate": 0.0}
    run = [
        {
            **stuck_values,
            "event_time": at(50 * step),
            "occupancy_rate": [0.0, -0.0][step % 2],
        }
        for step in range(6)
    ]
    cases = [
        *((row, "stuck") for row in run),
        ({**run[0], "reading_id": 1}, "superseded"),
        ({**stuck_values, "event_time": at(1), "zone": None}, "incomplete"),
        ({**stuck_values, "event_time": at(2), "sensor_id": None}, "incomplete"),
        ({**stuck_values, "event_time": None}, "incomplete"),
        ({"event_time": at(3), "average_speed": made_up.NAN}, "impossible"),
        ({**stuck_values, "event_time": at(4), "sensor_id": ""}, "kept"),
        ({"event_time": at(251)}, "kept"),
        ({**stuck_values, "event_time": at(252)}, "kept"),
    ]
    rows = made_up.make_reading_rows(row for row, _ in cases)
    road_types_df = made_up.make_df(spark, schemas.ARCHIVE["road_types"], [])
    classified_df = verdicts.classify_readings(
        made_up.make_df(spark, schemas.READING, rows), road_types_df
    )
    expected = [(row["reading_id"], verdict) for row, (_, verdict) in zip(rows, cases)]
    assert_same_rows(classified_df.select("reading_id", "verdict"), expected)
