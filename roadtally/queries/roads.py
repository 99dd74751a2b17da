"""Queries for road-level aggregates and time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtally.operators import road_series, roads
from roadtally.queries.sql_parts import (
    HAS_OCCUPANCY,
    HAS_SPEED,
    ROAD_READINGS,
    WINDOW_START,
    ZONE,
    all_not_null,
)
from roadtally.sources.archive import load, load_readings


def daily_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak hour for each road and day.

    Hours are ranked by mean occupancy, and ties go to the earliest hour.
    """
    return roads.find_daily_peaks(load_readings(spark, data_dir))


DAILY_PEAKS_SQL = f"""
SELECT road_id, event_date, peak_hour, peak_occupancy, peak_readings,
       sum(total) OVER w / sum(peak_readings) OVER w AS day_occupancy, count(*) OVER w AS hours_seen
FROM (SELECT road_id, CAST(event_time AS DATE) AS event_date, hour(event_time)::INTEGER AS peak_hour,
             avg(occupancy_rate) AS peak_occupancy, count(*) AS peak_readings, sum(occupancy_rate) AS total
      FROM {ROAD_READINGS} GROUP BY 1, 2, 3)
WINDOW w AS (PARTITION BY road_id, event_date)
QUALIFY row_number() OVER (w ORDER BY round(peak_occupancy, 9) DESC, peak_hour) = 1
"""


def road_speed_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each road's speed percentiles and planning time index.

    The percentiles are exact and interpolated. ``planning_time_index`` is the 85th percentile divided by the 5th: the
    ratio of near-worst-case to free-flow travel time.
    """
    return roads.compute_speed_reliability(load_readings(spark, data_dir))


SPEED_RELIABILITY_SQL = f"""
SELECT road_id, count(*) AS reading_count, quantile_cont(average_speed, 0.05) AS speed_p05,
       quantile_cont(average_speed, 0.5) AS speed_p50, quantile_cont(average_speed, 0.85) AS speed_p85,
       speed_p85 / nullif(speed_p05, 0) AS planning_time_index
FROM sensor_readings WHERE road_id IS NOT NULL AND {HAS_SPEED} GROUP BY 1
"""


def speeding_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top three roads in each zone by number of readings above the speed limit.

    The limit comes from the reading's own road type. ``avg_excess_kmh`` averages only the readings above the limit.
    """
    return roads.find_speeding_hotspots(
        load_readings(spark, data_dir), load(spark, data_dir, "road_types")
    )


SPEEDING_HOTSPOTS_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY zone ORDER BY over_count DESC, road_id) AS INTEGER) AS road_rank
FROM (SELECT {ZONE} AS zone, road_id, count(*) AS reading_count,
             count(*) FILTER (average_speed > max_speed) AS over_count, over_count / reading_count AS over_share,
             avg(average_speed - max_speed) FILTER (average_speed > max_speed) AS avg_excess_kmh
      FROM sensor_readings JOIN road_types USING (road_type)
      WHERE {all_not_null("zone", "road_id")} AND {HAS_SPEED} GROUP BY 1, 2)
WHERE over_count > 0 QUALIFY road_rank <= 3
"""


def road_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the zone with the lowest mean speed for each road that spans multiple zones.

    Speeds are weighted by vehicle count. A zone is included only if the road has at least ten readings in it.
    """
    return roads.find_bottlenecks(load_readings(spark, data_dir))


BOTTLENECKS_SQL = f"""
WITH stretches AS (
    SELECT road_id, {ZONE} AS zone, sum(vehicle_count * average_speed) AS flow, sum(vehicle_count) AS vehicles
    FROM sensor_readings WHERE {all_not_null("zone", "road_id")} AND vehicle_count > 0 AND {HAS_SPEED}
    GROUP BY 1, 2 HAVING count(*) >= 10),
slowest AS (
    SELECT road_id, zone AS slowest_zone, flow / vehicles AS slowest_speed FROM stretches
    QUALIFY row_number() OVER (PARTITION BY road_id ORDER BY round(slowest_speed, 9), zone) = 1)
SELECT road_id, slowest_zone, slowest_speed, count(*) + 1 AS zone_count, sum(flow) / sum(vehicles) AS other_speed,
       slowest_speed / nullif(other_speed, 0) AS speed_ratio
FROM slowest JOIN stretches USING (road_id) WHERE zone <> slowest_zone GROUP BY 1, 2, 3
"""


def speed_occupancy_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speed and vehicle count by road type and occupancy bin.

    Returns one row per road type and five-percentage-point bin, for calibrating the speed regimes.
    """
    return roads.compute_speed_occupancy_curve(load_readings(spark, data_dir))


SPEED_OCCUPANCY_CURVE_SQL = f"""
SELECT road_type, CAST(least(floor(occupancy_rate / 5) * 5, 95) AS INTEGER) AS occupancy_from,
       count(*) AS reading_count, avg(average_speed) AS avg_speed, stddev_samp(average_speed) AS speed_stddev,
       avg(vehicle_count) FILTER (vehicle_count >= 0) AS avg_vehicle_count
FROM sensor_readings WHERE road_type IS NOT NULL AND {HAS_OCCUPANCY} AND {HAS_SPEED} GROUP BY 1, 2
"""


def rolling_road_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each road's rolling one-hour mean occupancy at each of its event times.

    The window includes all readings at the current event time and excludes those exactly 60 minutes earlier.
    """
    return road_series.trailing_occupancy(load_readings(spark, data_dir))


TRAILING_OCCUPANCY_SQL = f"""
SELECT DISTINCT ON (road_id, event_time) road_id, event_time, count(*) OVER w AS reading_count,
       avg(occupancy_rate) OVER w AS avg_occupancy_rate, count(*) FILTER (occupancy_rate > 80) OVER w AS congested_count
FROM {ROAD_READINGS}
WINDOW w AS (PARTITION BY road_id ORDER BY epoch_us(event_time) RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)
"""


def gap_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each road's occupancy to ten-minute windows and fill short gaps.

    Up to six consecutive empty windows are linearly interpolated and flagged as ``filled``. Longer gaps stay unfilled.
    """
    return road_series.fill_occupancy_gaps(load_readings(spark, data_dir))


GAP_FILLED_OCCUPANCY_SQL = f"""
WITH seen AS (
    SELECT road_id, {WINDOW_START} AS window_start, avg(occupancy_rate) AS occupancy, count(*) AS reading_count
    FROM {ROAD_READINGS} GROUP BY 1, 2),
gaps AS (
    SELECT *, lead(occupancy) OVER w AS target, date_diff('minute', window_start, lead(window_start) OVER w) AS width
    FROM seen WINDOW w AS (PARTITION BY road_id ORDER BY window_start) QUALIFY width <= 70)
SELECT *, false AS filled FROM seen
UNION ALL
SELECT road_id, window_start + to_minutes(gone), (occupancy * (width - gone) + target * gone) / width, 0, true
FROM (SELECT *, unnest(range(10, width, 10)) AS gone FROM gaps)
"""


def smoothed_road_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponentially weighted moving average of each road's speed, to track trends and dampen outliers.

    Returns one row per road and non-empty ten-minute window. Weights decay with a 30-minute half-life, including across
    gaps.
    """
    return road_series.smoothed_speed(load_readings(spark, data_dir))


SMOOTHED_SPEED_SQL = f"""
WITH RECURSIVE means AS MATERIALIZED (
    SELECT road_id, {WINDOW_START} AS window_start, avg(average_speed) AS avg_speed,
           row_number() OVER (PARTITION BY road_id ORDER BY window_start) AS step
    FROM sensor_readings WHERE {all_not_null("road_id", "event_time")} AND {HAS_SPEED} GROUP BY 1, 2),
smoothed AS (
    SELECT *, avg_speed AS smoothed_speed FROM means WHERE step = 1
    UNION ALL
    SELECT m.*, m.avg_speed + (s.smoothed_speed - m.avg_speed)
                              * pow(0.5, date_diff('minute', s.window_start, m.window_start) / 30)
    FROM smoothed s JOIN means m ON m.road_id = s.road_id AND m.step = s.step + 1)
SELECT * EXCLUDE (step) FROM smoothed
"""


def road_level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect a level shift in each road's occupancy, such as one caused by road works or a diversion.

    Town-wide daily seasonality is subtracted from the road's hourly series. The change point is the split with the best
    piecewise-constant fit, with at least six hourly values on each side.
    """
    return road_series.detect_level_shifts(load_readings(spark, data_dir))


LEVEL_SHIFTS_SQL = f"""
WITH levels AS (
    SELECT road_id, date_trunc('hour', event_time) AS shift_at, 100 + avg(occupancy_rate) - any_value(usual) AS level
    FROM (SELECT *, avg(occupancy_rate) OVER (PARTITION BY hour(event_time)) AS usual FROM {ROAD_READINGS})
    GROUP BY 1, 2),
cuts AS (
    SELECT road_id, shift_at, count(*) OVER early AS hours_before, count(*) OVER late AS hours_after,
           avg(level) OVER early AS level_before, avg(level) OVER late AS level_after,
           hours_before * var_pop(level) OVER early + hours_after * var_pop(level) OVER late AS error
    FROM levels
    WINDOW early AS (PARTITION BY road_id ORDER BY shift_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           late AS (PARTITION BY road_id ORDER BY shift_at ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT * EXCLUDE (error) FROM cuts WHERE least(hours_before, hours_after) >= 6
QUALIFY row_number() OVER (PARTITION BY road_id ORDER BY round(error, 6), shift_at) = 1
"""
