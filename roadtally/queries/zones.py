"""Zone-level queries for traffic patterns, anomalies and congestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtally.operators import congestion, zones
from roadtally.queries.sql_parts import WINDOW_START, ZONE_READINGS
from roadtally.sources.archive import load_readings


def zone_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's mean occupancy and share of congested readings by day of week and hour.

    Monday is day 1. A reading is congested above an occupancy of 80, and otherwise dense above 50.
    """
    return zones.build_weekly_profile(load_readings(spark, data_dir))


WEEKLY_PROFILE_SQL = f"""
SELECT zone, isodow(event_time)::INTEGER AS day_of_week, hour(event_time)::INTEGER AS hour_of_day,
       count(*) AS reading_count, count(DISTINCT CAST(event_time AS DATE)) AS day_count,
       avg(occupancy_rate) AS avg_occupancy_rate, avg(if(occupancy_rate > 80, 1, 0)) AS congested_share,
       avg(if(occupancy_rate > 50 AND occupancy_rate <= 80, 1, 0)) AS dense_share
FROM {ZONE_READINGS} GROUP BY 1, 2, 3
"""


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's daily congestion rate and rank with the same day of the previous week.

    Zones with equal rates share a rank. The previous week's metrics are null if the zone had no readings exactly seven
    days earlier.
    """
    return zones.compare_week_over_week(load_readings(spark, data_dir))


WEEK_OVER_WEEK_SQL = f"""
WITH days AS (
    SELECT zone, CAST(event_time AS DATE) AS event_date, avg(occupancy_rate) AS congestion_rate,
           rank() OVER (PARTITION BY event_date ORDER BY round(congestion_rate, 9) DESC) AS zone_rank
    FROM {ZONE_READINGS} GROUP BY 1, 2)
SELECT d.*, p.congestion_rate AS previous_rate, p.zone_rank AS previous_rank,
       d.congestion_rate / nullif(p.congestion_rate, 0) AS rate_ratio
FROM days d LEFT JOIN days p ON p.zone = d.zone AND p.event_date = d.event_date - 7
"""


def occupancy_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readings whose occupancy is an outlier for their zone and hour.

    Outliers are more than five median absolute deviations (MAD) from the median. Weekdays and weekends have separate
    baselines, each requiring at least 20 readings.
    """
    return zones.detect_occupancy_anomalies(load_readings(spark, data_dir))


OCCUPANCY_ANOMALIES_SQL = f"""
WITH centred AS (
    SELECT *, median(occupancy_rate) OVER w AS usual_occupancy
    FROM (SELECT DISTINCT reading_id, zone, event_time, occupancy_rate FROM {ZONE_READINGS})
    WINDOW w AS (PARTITION BY zone, hour(event_time), isodow(event_time) > 5) QUALIFY count(*) OVER w >= 20)
SELECT *, (occupancy_rate - usual_occupancy) / nullif(usual_deviation, 0) AS score
FROM (SELECT *, median(abs(occupancy_rate - usual_occupancy))
                    OVER (PARTITION BY zone, hour(event_time), isodow(event_time) > 5) AS usual_deviation
      FROM centred)
WHERE round(abs(score), 9) > 5
"""


def zone_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of mean occupancy between pairs of zones at lags of up to one hour.

    Returns one row per leading zone, following zone and lag with at least 30 matching ten-minute windows.
    """
    return zones.compute_lag_correlations(load_readings(spark, data_dir))


LAG_CORRELATIONS_SQL = f"""
WITH means AS (
    SELECT zone, {WINDOW_START} AS start, round(avg(occupancy_rate), 9) AS rate FROM {ZONE_READINGS} GROUP BY 1, 2)
SELECT a.zone AS lead_zone, b.zone AS follow_zone, lag_minutes, count(*) AS pair_count,
       CASE WHEN min(a.rate) < max(a.rate) AND min(b.rate) < max(b.rate) THEN corr(a.rate, b.rate) END AS correlation
FROM (SELECT *, unnest([0, 10, 20, 30, 40, 50, 60]) AS lag_minutes FROM means) a
     JOIN means b ON b.start = a.start + to_minutes(lag_minutes) AND a.zone <> b.zone
GROUP BY 1, 2, 3 HAVING count(*) >= 30
"""


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find congestion episodes per road and zone, with their start, end and severity.

    An episode is a run of consecutive ten-minute windows with a mean occupancy above 80. A window with no readings ends
    the episode.
    """
    return congestion.find_episodes(load_readings(spark, data_dir))


CONGESTION_EPISODES_SQL = f"""
WITH jammed AS (
    SELECT road_id, zone, {WINDOW_START} AS start, avg(occupancy_rate) AS rate, count(*) AS readings
    FROM {ZONE_READINGS} WHERE road_id IS NOT NULL GROUP BY 1, 2, 3 HAVING round(rate, 9) > 80),
marked AS (
    SELECT *, lag(start) OVER (PARTITION BY road_id, zone ORDER BY start)
                  IS DISTINCT FROM start - INTERVAL 10 MINUTE AS begins
    FROM jammed)
SELECT road_id, zone, min(start) AS episode_start, max(start) + INTERVAL 10 MINUTE AS episode_end,
       10 * count(*) AS duration_minutes, sum(readings)::BIGINT AS reading_count, max(rate) AS peak_occupancy
FROM (SELECT *, count_if(begins) OVER (PARTITION BY road_id, zone ORDER BY start) AS episode FROM marked)
GROUP BY road_id, zone, episode
"""


def congestion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each hour's congested stretches into connected components to distinguish local congestion from gridlock.

    A stretch is a road within a zone, and is congested above a mean occupancy of 80. Two stretches are connected if
    they share a road or a zone.
    """
    return congestion.find_clusters(load_readings(spark, data_dir))


CONGESTION_CLUSTERS_SQL = f"""
WITH RECURSIVE jammed AS (
    SELECT date_trunc('hour', event_time) AS hour_start, road_id, zone FROM {ZONE_READINGS}
    WHERE road_id IS NOT NULL GROUP BY 1, 2, 3 HAVING round(avg(occupancy_rate), 9) > 80),
links AS (SELECT DISTINCT hour_start, a.zone AS via, b.zone FROM jammed a JOIN jammed b USING (hour_start, road_id)),
reach (hour_start, origin, via) AS (
    SELECT hour_start, via, via FROM links
    UNION SELECT hour_start, origin, zone FROM reach JOIN links USING (hour_start, via))
SELECT *, count(*) OVER w AS cluster_stretches, count(DISTINCT zone) OVER w AS cluster_zones
FROM jammed JOIN (SELECT hour_start, via AS zone, min(origin) AS cluster_zone FROM reach GROUP BY 1, 2)
     USING (hour_start, zone)
WINDOW w AS (PARTITION BY hour_start, cluster_zone)
"""
