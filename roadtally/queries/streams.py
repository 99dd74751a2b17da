"""Streaming queries that use the archive as their source.

Stateful jobs replay the input in several batches, stopping after each batch and resuming from their checkpoint.
Stateless jobs stream the table directly. The SQL next to each query is the batch equivalent of its final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtally.queries.inputs import archived_topic
from roadtally.queries.sql_parts import (
    EVENT_COLUMNS,
    HAS_OCCUPANCY,
    HAS_SPEED,
    ON_TIME,
    TOPIC_EVENTS,
    WINDOW_START,
    ZONE,
    ZONE_READINGS,
    speed_category_sql,
    finite_mean,
    live_status_sql,
    all_not_null,
    rounded,
    congestion_status_sql,
)
from roadtally.session import new_scratch_path
from roadtally.sources.archive import load, load_readings
from roadtally.sources.replay import Replay, arrival_batch_id
from roadtally.sources.topic import FROM_BEGINNING
from roadtally.streaming.alerts import ConfirmedCongestion, CongestionAlerts
from roadtally.streaming.current import RunningRoadSpeed, SensorState
from roadtally.streaming.events import BaselineDeviation, DistinctEvents, EventStatus
from roadtally.streaming.job import StreamJob
from roadtally.streaming.windows import SensorSessions, SlidingRoadSpeed, ZoneWindows

_MIN_REPLAY_BATCHES = 3


def _run_replay(job: StreamJob, rows: DataFrame, arrival_column: str) -> DataFrame:
    replay = Replay(
        rows,
        arrival_batch_id(rows, arrival_column, _MIN_REPLAY_BATCHES),
        f"{job.folder}/replay",
    )
    for _ in replay:
        job.catch_up(replay.stream())
    return job.read()


def _run_on_topic(job: StreamJob, data_dir: str) -> DataFrame:
    job.catch_up(
        archived_topic(data_dir).subscribe(job.spark, FROM_BEGINNING, job.progress)
    )
    return job.read()


def _run_on_messages(job: StreamJob, data_dir: str) -> DataFrame:
    return _run_replay(job, load(job.spark, data_dir, "topic_messages"), "broker_time")


def _run_on_readings(job: StreamJob, data_dir: str, *columns: str) -> DataFrame:
    """Replay the readings through the job, selecting only ``columns``, ``event_time`` and ``received_at``."""
    readings = load_readings(job.spark, data_dir).select(
        *columns, "event_time", "received_at"
    )
    return _run_replay(job, readings, "received_at")


def stream_event_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each topic event with its live traffic status as it arrives.

    Returns one row per well-formed message: Congestion above an occupancy of 80, Dense above 50, and otherwise Fluide.
    """
    return _run_on_topic(
        EventStatus(spark, new_scratch_path(spark, "event-status")), data_dir
    )


EVENT_STATUS_SQL = f"""
SELECT msg_partition, msg_offset, sensor_id, road_id, zone, event_time, occupancy_rate,
       {live_status_sql("occupancy_rate")} AS live_status
FROM {TOPIC_EVENTS}
"""


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate topic events that producers sent more than once.

    Events are duplicates if all eight decoded fields match, regardless of payload formatting or arrival time.
    """
    return _run_on_messages(
        DistinctEvents(spark, new_scratch_path(spark, "distinct-events")), data_dir
    )


DISTINCT_EVENTS_SQL = f"SELECT DISTINCT {EVENT_COLUMNS} FROM {TOPIC_EVENTS}"


def stream_baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect live events whose occupancy is well above the historical baseline for their zone and hour.

    An event is flagged if it is more than two standard deviations above the mean of at least 30 archived readings.
    """
    job = BaselineDeviation(spark, new_scratch_path(spark, "deviations"))
    job.learn(load_readings(spark, data_dir))
    return _run_on_topic(job, data_dir)


BASELINE_DEVIATIONS_SQL = f"""
WITH baseline AS (
    SELECT zone, hour(event_time) AS hour_of_day, avg(occupancy_rate) AS usual_occupancy,
           stddev_samp(occupancy_rate) AS usual_stddev
    FROM {ZONE_READINGS} GROUP BY 1, 2 HAVING count(*) >= 30)
SELECT msg_partition, msg_offset, sensor_id, zone, event_time, occupancy_rate, usual_occupancy, usual_stddev
FROM (SELECT * REPLACE ({ZONE} AS zone), hour(event_time) AS hour_of_day FROM {TOPIC_EVENTS})
     JOIN baseline USING (zone, hour_of_day)
WHERE occupancy_rate <= 100 AND round(occupancy_rate, 9) > round(usual_occupancy + 2 * usual_stddev, 9)
"""


def stream_running_road_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the speed-by-road table incrementally by upserting the roads affected by new topic messages.

    The table always matches a batch computation over all messages processed so far.
    """
    return _run_on_messages(
        RunningRoadSpeed(spark, new_scratch_path(spark, "road-speed")), data_dir
    )


RUNNING_ROAD_SPEED_SQL = f"""
SELECT road_id, road_type, count(*) AS measurements_count, {rounded("avg(average_speed)", 9, 2)} AS speed_avg_kmh,
       {speed_category_sql("speed_avg_kmh")} AS speed_category
FROM {TOPIC_EVENTS} GROUP BY 1, 2
"""


def stream_sensor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest reading per sensor for live monitoring.

    Readings are ordered by event time. Those timestamped more than ten minutes ahead of their arrival are ignored.
    """
    job = SensorState(spark, new_scratch_path(spark, "sensor-state"))
    return _run_replay(job, load_readings(spark, data_dir), "received_at")


SENSOR_STATE_SQL = f"""
SELECT {EVENT_COLUMNS}, reading_id FROM sensor_readings
WHERE sensor_id IS NOT NULL AND event_time <= received_at + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC, received_at DESC, reading_id DESC) = 1
"""


def stream_zone_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate on-time readings per zone in ten-minute tumbling windows.

    A reading is on time if its event time is within ten minutes of its arrival, in either direction. All other readings
    are written to a side table.
    """
    job = ZoneWindows(spark, new_scratch_path(spark, "zone-windows"))
    return _run_replay(job, load_readings(spark, data_dir), "received_at")


ON_TIME_ZONE_WINDOWS_SQL = f"""
SELECT {ZONE} AS zone, {WINDOW_START} AS window_start, count(*) AS measurements_count,
       avg(vehicle_count) AS avg_vehicle_count, {finite_mean("occupancy_rate")} AS avg_occupancy_rate,
       {congestion_status_sql("round(avg_occupancy_rate, 9)")} AS status
FROM sensor_readings WHERE {ON_TIME} GROUP BY 1, 2
"""


def stream_sliding_road_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speed per road over 30-minute windows that slide every ten minutes.

    Each on-time reading falls into three windows. The result includes windows still open at the end of the stream.
    """
    job = SlidingRoadSpeed(spark, new_scratch_path(spark, "sliding-speed"))
    return _run_on_readings(job, data_dir, "road_id", "average_speed")


SLIDING_ROAD_SPEED_SQL = f"""
SELECT road_id, window_start, count(*) AS reading_count, avg(average_speed) AS avg_speed,
       min(average_speed) AS min_speed, {speed_category_sql(rounded("avg_speed", 9, 2))} AS speed_category
FROM (SELECT *, {WINDOW_START} - to_minutes(unnest([0, 10, 20])) AS window_start FROM sensor_readings
      WHERE road_id IS NOT NULL AND {HAS_SPEED} AND {ON_TIME})
GROUP BY 1, 2
"""


def stream_sensor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's readings into periods of activity.

    A gap of more than ten minutes between on-time readings ends a session. The result includes sessions still open at
    the end of the stream.
    """
    return _run_on_readings(
        SensorSessions(spark, new_scratch_path(spark, "sessions")),
        data_dir,
        "sensor_id",
    )


SENSOR_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, lag(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time)
                  < event_time - INTERVAL 10 MINUTE AS after_silence
    FROM sensor_readings WHERE sensor_id IS NOT NULL AND {ON_TIME})
SELECT sensor_id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS reading_count
FROM (SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY sensor_id ORDER BY event_time) AS number FROM marked)
GROUP BY sensor_id, number
"""


def stream_congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track alerts that open when a sensor detects congestion and close only when traffic flows freely again.

    An occupancy above 80 opens an alert and one of 50 or less closes it. This hysteresis prevents flapping. Open alerts
    have a null ``closed_at``.
    """
    job = CongestionAlerts(spark, new_scratch_path(spark, "alerts"))
    return _run_on_readings(
        job, data_dir, "reading_id", "sensor_id", "road_id", "occupancy_rate"
    )


CONGESTION_ALERTS_SQL = f"""
WITH spells AS (
    SELECT *, count(*) FILTER (occupancy_rate <= 50) OVER (
                  PARTITION BY sensor_id ORDER BY event_time, reading_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS spell
    FROM (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND {HAS_OCCUPANCY} AND {ON_TIME}))
SELECT first(reading_id ORDER BY event_time, reading_id) AS opening_reading_id, sensor_id,
       first(road_id ORDER BY event_time, reading_id) AS road_id, min(event_time) AS opened_at,
       max(event_time) FILTER (occupancy_rate <= 50) AS closed_at,
       count(*) FILTER (occupancy_rate > 50) AS reading_count, max(occupancy_rate) AS peak_occupancy
FROM (FROM spells QUALIFY max(occupancy_rate) OVER (PARTITION BY sensor_id, spell ORDER BY event_time, reading_id) > 80)
GROUP BY sensor_id, spell
"""


def stream_confirmed_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return congested readings confirmed by a second sensor on the same road and in the same zone.

    This prevents false alerts from a single faulty sensor. ``confirmed_at`` is the time of the latest congested reading
    from another sensor within the preceding five minutes.
    """
    job = ConfirmedCongestion(spark, new_scratch_path(spark, "confirmed"))
    return _run_on_readings(
        job, data_dir, "reading_id", "sensor_id", "road_id", "zone", "occupancy_rate"
    )


CONFIRMED_CONGESTION_SQL = f"""
WITH sightings AS (
    SELECT DISTINCT reading_id, sensor_id, road_id, zone, event_time FROM {ZONE_READINGS}
    WHERE {all_not_null("sensor_id", "road_id")} AND occupancy_rate > 80 AND {ON_TIME})
SELECT s.*, max(other.event_time) AS confirmed_at
FROM sightings s JOIN sightings other
     ON other.road_id = s.road_id AND other.zone = s.zone AND other.sensor_id <> s.sensor_id
        AND other.event_time BETWEEN s.event_time - INTERVAL 5 MINUTE AND s.event_time
GROUP BY ALL
"""
