"""End-to-end CLI tests, from publishing readings to the quality gate."""

from __future__ import annotations

import pytest

from roadtally import queries
from roadtally.cli import main
from roadtally.sources.database import Database
from roadtally.streaming.current import SensorState
from roadtally.streaming.events import BaselineDeviation
from tests import made_up


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``.

    ``@archive`` contains 30 default readings and one with high occupancy.
    """
    (tmp_path / "archive").mkdir()
    readings = made_up.make_reading_rows([{}] * 30 + [{"occupancy_rate": 71.0}])
    made_up.write_archive(tmp_path / "archive", {"sensor_readings": readings})
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_individual_stages_export_same_rows_as_refresh(spark, run):
    staged_db = Database.embedded(spark)
    refreshed_db = Database.embedded(spark)
    run_time_arg = "--run-time 2026-02-02T12:00"
    for command in [
        "publish --archive @archive --topic-folder @topic",
        "ingest --topic-folder @topic --lake @lake --quarantine @messages --progress @progress --start earliest",
        "repair --topic-folder @topic --quarantine @messages --progress @progress",
        "compact --lake @lake --compacted @compacted --quarantine @torn",
        f"process --lake @lake --processed @processed --quarantine @lines {run_time_arg}",
        f"analyse --processed @processed --analytics @analytics {run_time_arg}",
        f"export --analytics @analytics --jdbc-url {staged_db.url} {run_time_arg}",
        f"gate --jdbc-url {staged_db.url}",
        f"refresh --topic-folder @topic --warehouse @warehouse --jdbc-url {refreshed_db.url} --retries 0 {run_time_arg}",
    ]:
        assert run(command) == 0
    expected = [
        ("Old_Town", 10.0, 41.0, "MODERATE", 41.0, "MODERATE", "ALERT", made_up.NOON)
    ]
    assert staged_db.read(spark, "mobility_summary").collect() == expected
    assert refreshed_db.read(spark, "mobility_summary").collect() == expected

    assert (
        run(
            f"export --analytics @analytics --jdbc-url {staged_db.url} --run-date 2026-02-03"
        )
        == 0
    )
    assert run(f"gate --jdbc-url {staged_db.url}") == 1


def test_streaming_jobs_process_available_data_and_exit(spark, tmp_path, run):
    for command in [
        "publish --archive @archive --topic-folder @topic",
        "learn-baseline --archive @archive --folder @deviations",
        "stream-topic baseline-deviation --topic-folder @topic --start earliest --folder @deviations",
        "stream-readings sensor-state --readings @archive/sensor_readings.parquet --folder @state",
    ]:
        assert run(command) == 0
    assert [
        row.occupancy_rate
        for row in BaselineDeviation(spark, f"{tmp_path}/deviations").read().collect()
    ] == [71.0]
    assert [
        row.reading_id
        for row in SensorState(spark, f"{tmp_path}/state").read().collect()
    ] == [31]


def test_query_prints_result_or_writes_parquet(spark, tmp_path, run, capsys):
    assert run("query speed_by_road --archive @archive") == 0
    assert "Mill Road" in capsys.readouterr().out
    assert run("query speed_by_road --archive @archive --output @result") == 0
    assert spark.read.parquet(f"{tmp_path}/result").collect() == [
        ("Mill Road", "Street", 30.0, "VERY_SLOW")
    ]


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(queries.get_queries())


@pytest.mark.parametrize(
    "command",
    ["gate", "process --lake @nowhere --processed @processed --quarantine @lines"],
)
def test_job_fails_on_missing_input(run, command):
    assert run(command) == 1
