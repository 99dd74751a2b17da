"""Queries for sensor locations, sensor health and per-sensor traffic metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtally.operators import registry, sensors
from roadtally.queries.sql_parts import (
    HAS_OCCUPANCY,
    HAS_SPEED,
    WINDOW_START,
    ZONE,
    all_not_null,
)
from roadtally.sources.archive import load, load_readings


def _deduplicated_readings_sql(condition: str = "true") -> str:
    return f"""(
    FROM sensor_readings WHERE {all_not_null("sensor_id", "event_time")} AND {condition}
    QUALIFY row_number() OVER (PARTITION BY sensor_id, event_time ORDER BY reading_id DESC) = 1)"""


_SENSOR_WINDOW = "WINDOW w AS (PARTITION BY sensor_id ORDER BY event_time)"


def sensor_registry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each sensor's reported road and zone against its registered location as of the event time.

    Returns one row per sensor and outcome: MATCH, MISMATCH, NOT_YET_INSTALLED or UNKNOWN_SENSOR.
    """
    return registry.validate_sensor_locations(
        load_readings(spark, data_dir), load(spark, data_dir, "sensors")
    )


REGISTRY_OUTCOMES_SQL = f"""
WITH installations AS (
    SELECT sensor_id, road_id, zone, coalesce(epoch_us(installed_at), -9223372036854775807) AS since FROM sensors
    QUALIFY row_number() OVER (PARTITION BY sensor_id, installed_at ORDER BY road_id NULLS LAST, zone NULLS LAST) = 1)
SELECT r.sensor_id,
       CASE WHEN r.sensor_id NOT IN (SELECT sensor_id FROM sensors) THEN 'UNKNOWN_SENSOR'
            WHEN i.since IS NULL THEN 'NOT_YET_INSTALLED'
            WHEN r.road_id IS NOT DISTINCT FROM i.road_id AND r.zone IS NOT DISTINCT FROM i.zone THEN 'MATCH'
            ELSE 'MISMATCH' END AS outcome,
       count(*) AS reading_count, min(event_time) AS first_time, max(event_time) AS last_time
FROM sensor_readings r ASOF LEFT JOIN installations i ON r.sensor_id = i.sensor_id AND epoch_us(event_time) >= i.since
WHERE {all_not_null("r.sensor_id", "event_time")} GROUP BY 1, 2
"""


def zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count installed, reporting and silent sensors per official zone and day.

    A sensor belongs to the zone of its latest installation as of that day. It counts as reporting if any of its
    readings were received that day.
    """
    return registry.compute_zone_coverage(
        load(spark, data_dir, "zones"),
        load(spark, data_dir, "sensors"),
        load_readings(spark, data_dir),
    )


ZONE_COVERAGE_SQL = """
WITH heard AS (SELECT DISTINCT sensor_id, CAST(received_at AS DATE) AS report_date, 1 AS reported FROM sensor_readings),
dates AS (SELECT list(DISTINCT report_date) AS dates FROM heard),
homes AS (
    FROM (SELECT *, unnest((FROM dates)) AS report_date FROM sensors)
    WHERE installed_at IS NULL OR CAST(installed_at AS DATE) <= report_date
    QUALIFY row_number() OVER (PARTITION BY sensor_id, report_date
                               ORDER BY installed_at DESC NULLS LAST, zone NULLS LAST) = 1)
SELECT zone, report_date, count(sensor_id) AS installed_sensors, count(reported) AS reporting_sensors,
       count(sensor_id) - count(reported) AS silent_sensors
FROM (SELECT zone, unnest((FROM dates)) AS report_date FROM zones)
     LEFT JOIN (FROM homes LEFT JOIN heard USING (sensor_id, report_date)) USING (zone, report_date)
GROUP BY 1, 2
"""


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a sensor repeatedly reports identical measurements.

    Returns one row per run of at least six consecutive readings with the same vehicle count, speed and occupancy. A gap
    in reporting does not end a run.
    """
    return sensors.stuck_runs(load_readings(spark, data_dir))


STUCK_RUNS_SQL = f"""
SELECT sensor_id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS reading_count
FROM (SELECT *, row_number() OVER w - row_number() OVER (
                    PARTITION BY sensor_id, vehicle_count, average_speed, occupancy_rate ORDER BY event_time) AS island
      FROM {_deduplicated_readings_sql()} {_SENSOR_WINDOW})
GROUP BY sensor_id, vehicle_count, average_speed, occupancy_rate, island HAVING count(*) >= 6
"""


def sensor_peer_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's speed bias relative to its peers.

    Peers share a road, a zone and a ten-minute window. A ``speed_ratio`` far from 1 suggests miscalibration.
    """
    return sensors.compute_peer_bias(load_readings(spark, data_dir))


PEER_BIAS_SQL = f"""
WITH cells AS (
    SELECT road_id, {ZONE} AS zone, {WINDOW_START} AS start, sensor_id, avg(average_speed) AS own FROM sensor_readings
    WHERE {all_not_null("sensor_id", "road_id", "zone", "event_time")} AND isfinite(average_speed) AND average_speed > 0
    GROUP BY 1, 2, 3, 4)
SELECT sensor_id, count(*) AS cell_count, avg(own) AS own_speed, avg(peer) AS peer_speed,
       avg(own) / avg(peer) AS speed_ratio
FROM (SELECT *, avg(own) OVER (PARTITION BY road_id, zone, start
                               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS peer
      FROM cells)
WHERE peer IS NOT NULL GROUP BY 1
"""


def time_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration of fluid, dense and congested traffic per sensor and day.

    Each reading applies until the next one, capped at ten minutes, so frequently reporting sensors aren't overweighted.
    """
    return sensors.time_in_status(load_readings(spark, data_dir))


TIME_IN_STATUS_SQL = f"""
WITH spans AS (
    SELECT *, least(lead(event_time) OVER w, event_time + INTERVAL 600 SECOND) AS until
    FROM {_deduplicated_readings_sql(HAS_OCCUPANCY)} {_SENSOR_WINDOW}),
shares AS (
    SELECT *, (epoch_us(least(until, event_date + 1)) - epoch_us(greatest(event_time, event_date))) / 1e6 AS held
    FROM (SELECT *, CAST(event_time AS DATE) + unnest([0, 1]) AS event_date FROM spans))
SELECT sensor_id, event_date, sum(if(occupancy_rate > 80, held, 0)) AS congested_seconds,
       sum(if(occupancy_rate > 50 AND occupancy_rate <= 80, held, 0)) AS dense_seconds,
       sum(if(occupancy_rate <= 50, held, 0)) AS fluid_seconds,
       sum(occupancy_rate * held) / sum(held) AS weighted_occupancy
FROM shares WHERE held > 0 GROUP BY 1, 2
"""


def sudden_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely incidents, where a sensor's speed at least halves while occupancy rises, and their recovery times.

    The two consecutive readings must be at most ten minutes apart. Traffic has recovered once the speed exceeds half of
    its pre-incident value.
    """
    return sensors.slowdowns(load_readings(spark, data_dir))


SLOWDOWNS_SQL = f"""
WITH kept AS {_deduplicated_readings_sql(f"{HAS_OCCUPANCY} AND {HAS_SPEED}")},
drops AS (
    SELECT sensor_id, event_time, road_id, lag(average_speed) OVER w AS speed_before, average_speed AS speed_after
    FROM kept {_SENSOR_WINDOW}
    QUALIFY speed_before > 0 AND speed_before >= 2 * speed_after AND lag(occupancy_rate) OVER w < occupancy_rate
            AND lag(event_time) OVER w >= event_time - INTERVAL 10 MINUTE)
SELECT *, (SELECT min(k.event_time) FROM kept k WHERE k.sensor_id = d.sensor_id AND k.event_time > d.event_time
                                                      AND k.average_speed > d.speed_before / 2) AS recovered_at
FROM drops d
"""
