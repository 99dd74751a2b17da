"""Test that expired lake files are aggregated exactly once before being listed as deletable."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from roadtally import cli
from roadtally.plans.retention import LakeRetention
from roadtally.sources import folders
from tests import made_up
from tests.comparing import assert_same_rows
from tests.made_up import at, make_event_json

MONDAY = date(2026, 2, 2)
TUESDAY = date(2026, 2, 3)
WEDNESDAY = date(2026, 2, 4)
# A synthetic JSON line, intentionally truncated.
TRUNCATED_JSON = make_event_json()[:50]


@pytest.fixture
def retention(spark, tmp_path) -> LakeRetention:
    lines_by_partition = {
        (MONDAY, "02"): [
            make_event_json(vehicle_count=1),
            make_event_json(vehicle_count=None),
            TRUNCATED_JSON,
            TRUNCATED_JSON,
        ],
        (MONDAY, "Pré 2"): [make_event_json(vehicle_count=7, event_time=at(119))],
        (TUESDAY, "02"): [
            make_event_json(vehicle_count=4),
            make_event_json(vehicle_count=4),
        ],
    }
    return LakeRetention(
        spark,
        made_up.write_lake(tmp_path / "lake", lines_by_partition),
        str(tmp_path / "retired"),
    )


def figures(retention: LakeRetention) -> list:
    means = retention.hourly_means()
    return means.select(
        "hour_start", "zone", "expired_count", "raw_count", "avg_vehicle_count"
    ).collect()


def get_deletable_paths(retention: LakeRetention) -> set[Path]:
    return {
        Path(row.path.removeprefix("file:"))
        for row in retention.deletable_files().collect()
    }


def list_files_for_day(retention: LakeRetention, day: date | str = "*") -> set[Path]:
    return set(Path(retention.lake_folder).glob(f"date={day}/*/*"))


def test_expire_is_idempotent_and_aggregates_survive_file_deletion(retention):
    contents = {file: file.read_bytes() for file in list_files_for_day(retention)}
    expected = [(at(), "02", 2, 2, 3.0), (at(60), "Pré 2", 1, 0, 7.0)]
    assert [retention.expire(TUESDAY), retention.expire(TUESDAY)] == [2, 0]
    assert {
        file: file.read_bytes() for file in list_files_for_day(retention)
    } == contents
    assert retention.rejected_lines().select("line_text", "line_count").collect() == [
        (TRUNCATED_JSON, 2)
    ]
    assert get_deletable_paths(retention) == list_files_for_day(retention, MONDAY)
    for file in list_files_for_day(retention, MONDAY):
        file.unlink()
        assert_same_rows(figures(retention), expected)
    assert get_deletable_paths(retention) == set()


def test_late_file_stays_raw_until_next_run_and_appended_file_is_not_deletable(
    retention,
):
    assert retention.expire(WEDNESDAY, dates_at_once=1) == 3
    (appended_file,) = list_files_for_day(retention, TUESDAY)
    appended_file.write_text(f"{appended_file.read_text()}\n")
    late_file = appended_file.with_name("late.jsonl")
    late_file.write_text(make_event_json(vehicle_count=11))
    assert (at(), "02", 4, 1, 5.0) in figures(retention)
    assert get_deletable_paths(retention) == list_files_for_day(retention, MONDAY)
    assert retention.expire(WEDNESDAY) == 1
    assert (at(), "02", 5, 0, 5.0) in figures(retention)
    assert get_deletable_paths(retention) == list_files_for_day(retention) - {
        appended_file
    }


def test_interrupted_run_does_not_affect_next_run(retention, monkeypatch):
    def fail_commit(*_) -> None:
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(folders, "set_bookmark", fail_commit)
        retention.expire(WEDNESDAY)
    assert get_deletable_paths(retention) == set()
    assert retention.expire(TUESDAY) == 2
    assert_same_rows(
        figures(retention), [(at(), "02", 2, 2, 3.0), (at(60), "Pré 2", 1, 0, 7.0)]
    )


def test_cli_writes_deletable_file_list_and_hourly_means(spark, tmp_path, retention):
    path_args = [
        "--lake",
        retention.lake_folder,
        "--folder",
        retention.folder,
        "--output",
    ]
    for command in (["expire", "--before", str(TUESDAY)], ["hourly"]):
        output_path = str(tmp_path / command[0])
        options = cli.build_parser().parse_args([*command, *path_args, output_path])
        options.run(spark, options)
        assert spark.read.parquet(output_path).count() == 2
