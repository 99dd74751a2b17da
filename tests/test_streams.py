"""Test that streaming results are independent of micro-batch boundaries and batch retries."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roadtally import schemas
from roadtally.queries import streams
from roadtally.sources import folders
from roadtally.sources.archive import load, load_readings
from roadtally.sources.replay import Replay, arrival_batch_id
from roadtally.streaming import events
from roadtally.streaming.alerts import ConfirmedCongestion, CongestionAlerts
from roadtally.streaming.current import RunningRoadSpeed, SensorState
from roadtally.streaming.events import BaselineDeviation, DistinctEvents, EventStatus
from roadtally.streaming.job import StreamJob
from roadtally.streaming.windows import SensorSessions, SlidingRoadSpeed, ZoneWindows
from tests import made_up
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import at
from tests.metering import metered
from tests.storage import backdate, list_data_files, delete_last_commits

MESSAGES = ("topic_messages", "broker_time")
READINGS = ("sensor_readings", "received_at")
JOBS = {
    EventStatus: (MESSAGES, streams.EVENT_STATUS_SQL),
    DistinctEvents: (MESSAGES, streams.DISTINCT_EVENTS_SQL),
    BaselineDeviation: (MESSAGES, streams.BASELINE_DEVIATIONS_SQL),
    RunningRoadSpeed: (MESSAGES, streams.RUNNING_ROAD_SPEED_SQL),
    SensorState: (READINGS, streams.SENSOR_STATE_SQL),
    ZoneWindows: (READINGS, streams.ON_TIME_ZONE_WINDOWS_SQL),
    SlidingRoadSpeed: (READINGS, streams.SLIDING_ROAD_SPEED_SQL),
    SensorSessions: (READINGS, streams.SENSOR_SESSIONS_SQL),
    CongestionAlerts: (READINGS, streams.CONGESTION_ALERTS_SQL),
    ConfirmedCongestion: (READINGS, streams.CONFIRMED_CONGESTION_SQL),
}


def feed_batches(job: StreamJob, *batches: list[dict]) -> None:
    """Write each batch of readings to the input directory and process it before writing the next."""
    input_dir = Path(job.folder, "inbox")
    for batch_id, overrides in enumerate(batches):
        made_up.add_parquet_file(
            input_dir,
            schemas.READING,
            made_up.make_reading_rows(overrides, first_id=10 * batch_id),
        )
        job.catch_up(folders.stream_parquet(job.spark, str(input_dir), schemas.READING))


@pytest.mark.parametrize("job_class", JOBS, ids=lambda job_class: job_class.__name__)
def test_job_recovers_from_crash_before_commit(spark, tmp_path, odd_archive, job_class):
    (table, arrival_col), expected_sql = JOBS[job_class]
    source_df = load(spark, odd_archive, table)
    job_dir = str(tmp_path / "job")
    if job_class is BaselineDeviation:
        BaselineDeviation(spark, job_dir).learn(load_readings(spark, odd_archive))
    replay = Replay(
        source_df,
        arrival_batch_id(source_df, arrival_col, at_least=4),
        str(tmp_path / "replay"),
    )
    for batch_id in replay:
        job = job_class(spark, job_dir)
        job.catch_up(replay.stream())
        if batch_id == 1:
            delete_last_commits(job.progress)
    assert_matches_sql(job.read(), expected_sql, odd_archive)


def test_late_reading_merges_sessions_and_closed_sessions_are_written(spark, tmp_path):
    job = SensorSessions(spark, str(tmp_path))
    feed_batches(
        job,
        [{"event_time": at(0)}, {"event_time": at(20), "received_at": at(15)}],
        [{"event_time": at(10), "received_at": at(20)}, {"event_time": at(90)}],
    )
    assert_same_rows(spark.read.parquet(job.table_path), [("s1", at(0), at(20), 3)])
    assert_same_rows(job.read(), [("s1", at(0), at(20), 3), ("s1", at(90), at(90), 1)])


def test_far_future_timestamp_does_not_drop_on_time_readings(spark, tmp_path):
    job = ZoneWindows(spark, str(tmp_path))
    future_reading = {"event_time": at(days=3650), "received_at": at(0)}
    feed_batches(
        job, [{}, future_reading], [{"event_time": at(1)}, {"event_time": None}]
    )
    assert_same_rows(
        job.read().select("window_start", "measurements_count"), [(at(0), 2)]
    )
    assert_same_rows(
        job.read_off_time().select("event_time"), [(at(days=3650),), (None,)]
    )


def test_older_reading_does_not_overwrite_sensor_state(spark, tmp_path):
    job = SensorState(spark, str(tmp_path))
    feed_batches(
        job,
        [{"event_time": at(5), "zone": None}],
        [{"event_time": at(0), "received_at": at(days=2)}],
    )
    assert job.read().select("event_time", "zone").collect() == [(at(5), None)]


def test_stream_ingests_files_regardless_of_age(spark, tmp_path):
    job = SensorState(spark, str(tmp_path))
    input_dir = tmp_path / "inbox"
    feed_batches(job, [{}])
    made_up.add_parquet_file(
        input_dir, schemas.READING, made_up.make_reading_rows([{"sensor_id": "old"}])
    )
    backdate(max(input_dir.iterdir()), days=30)
    feed_batches(job, [{}])
    assert {row.sensor_id for row in job.read().collect()} == {"s1", "old"}


def test_batch_writes_only_updated_keys(spark, tmp_path):
    job = SensorState(spark, str(tmp_path))
    job.store(made_up.readings(spark, [{"sensor_id": str(i)} for i in range(5_000)]), 0)
    existing_files = list_data_files(job.table_path)
    job.store(
        made_up.readings(
            spark, [{"sensor_id": str(i), "event_time": at(1)} for i in range(50)]
        ),
        1,
    )
    new_files = list_data_files(job.table_path) - existing_files
    assert (
        sum(pq.read_metadata(Path(job.table_path, name)).num_rows for name in new_files)
        == 50
    )
    assert_same_rows(
        job.read().groupBy("event_time").count(), [(at(0), 4_950), (at(1), 50)]
    )


def test_compaction_reuses_partitions_without_losing_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("roadtally.streaming.current._TOP_LEVEL", 2)
    monkeypatch.setattr("roadtally.streaming.current._FAN_IN", 2)
    job = SensorState(spark, str(tmp_path))
    for batch_id in [*range(8), *range(7, 13)]:
        overrides = (
            []
            if batch_id == 5
            else [{"sensor_id": str(batch_id)}, {"event_time": at(batch_id)}]
        )
        job.store(made_up.readings(spark, overrides), batch_id)
    expected = [
        ("s1", at(12)),
        *((str(batch_id), at(0)) for batch_id in range(13) if batch_id != 5),
    ]
    assert_same_rows(job.read().select("sensor_id", "event_time"), expected)
    assert len(list(Path(job.table_path).glob("level=*/slot=*"))) == 4


def test_deduplication_compares_batch_only_with_candidate_duplicates(
    spark, tmp_path, monkeypatch
):
    def make_events(vehicle_counts: range):
        return made_up.readings(
            spark, [{"vehicle_count": count} for count in vehicle_counts]
        ).select(*schemas.EVENT_FIELDS)

    job = DistinctEvents(spark, str(tmp_path))
    without_keys = events.without_keys
    candidate_counts = []
    job.store(make_events(range(2_000)), 0)
    monkeypatch.setattr(
        events,
        "without_keys",
        lambda *args: candidate_counts.append(args[1].count()) or without_keys(*args),
    )
    job.store(make_events(range(1_990, 2_010)), 1)
    assert candidate_counts == [10] and job.read().count() == 2_010


def test_late_free_flow_reading_splits_alert(spark, tmp_path):
    job = CongestionAlerts(spark, str(tmp_path))
    feed_batches(
        job,
        [
            {"event_time": at(minute), "occupancy_rate": rate}
            for minute, rate in [(0, 90.0), (1, 60.0), (4, 85.0)]
        ],
        [{"event_time": at(2), "received_at": at(9), "occupancy_rate": 50.0}],
    )
    alerts = job.read().select(
        "opened_at", "closed_at", "reading_count", "peak_occupancy"
    )
    assert_same_rows(alerts, [(at(0), at(2), 2, 90.0), (at(4), None, 1, 85.0)])


def test_late_reading_confirms_previously_received_detection(spark, tmp_path):
    job = ConfirmedCongestion(spark, str(tmp_path))
    feed_batches(
        job,
        [
            {"event_time": at(5, microseconds=offset), "occupancy_rate": 90.0}
            for offset in (0, 1)
        ],
        [
            {
                "sensor_id": "s2",
                "event_time": at(0),
                "received_at": at(10),
                "occupancy_rate": 90.0,
            }
        ],
    )
    assert job.read().select("sensor_id", "event_time", "confirmed_at").collect() == [
        ("s1", at(5), at(0))
    ]


def test_congestion_confirmation_scans_batch_once(spark, tmp_path):
    job = ConfirmedCongestion(spark, str(tmp_path))
    with metered(spark) as metrics:
        feed_batches(
            job, [{"sensor_id": str(i), "occupancy_rate": 90.0} for i in range(100)]
        )
    assert metrics.rows_read == 100 and job.read().count() == 100


def test_detections_persist_across_invalid_batch_and_are_deduplicated(spark, tmp_path):
    job = ConfirmedCongestion(spark, str(tmp_path))
    # Synthetic readings, some with an intentionally null field.
    first = {"reading_id": 1, "occupancy_rate": 90.0}
    second = {
        **first,
        "reading_id": 2,
        "sensor_id": "s2",
        "event_time": at(5),
        "received_at": at(15),
    }
    invalid_rows = [
        {**second, name: None}
        for name in ("sensor_id", "road_id", "zone", "event_time", "occupancy_rate")
    ]
    other_road_row = {**second, "reading_id": 3, "road_id": ""}
    feed_batches(
        job, [first, first, other_road_row], invalid_rows, [second, second], [second]
    )
    assert job.read().select("reading_id", "confirmed_at").collect() == [(2, at(0))]
    assert sorted(folders.list_partition_values(spark, job.table_path, "batch_id")) == [
        "0",
        "2",
        "3",
    ]
