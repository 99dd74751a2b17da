"""KPIs computed directly from the stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtally.operators import kpis
from roadtally.queries.sql_parts import (
    COUNT_AND_MEANS,
    WINDOW_START,
    ZONE,
    alert_status_sql,
    speed_category_sql,
    finite_mean,
    traffic_level_sql,
    congestion_priority_sql,
    rounded,
    congestion_status_sql,
)
from roadtally.session import materialize
from roadtally.sources.archive import load_readings


def _zone_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.means_by(load_readings(spark, data_dir), ["zone"])


def traffic_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's mean vehicle count, mean occupancy and traffic level.

    All stored readings are included. Means ignore null, NaN and infinite values, and are rounded to two decimals before
    classification.
    """
    return kpis.traffic_kpis(kpis.zone_traffic(_zone_means(spark, data_dir)))


TRAFFIC_BY_ZONE_SQL = f"""
SELECT {ZONE} AS zone, {rounded("avg(vehicle_count)", 9, 2)} AS vehicle_count_avg,
       {rounded(finite_mean("occupancy_rate"), 9, 2)} AS occupancy_rate_avg,
       {traffic_level_sql("occupancy_rate_avg")} AS traffic_level
FROM sensor_readings GROUP BY 1
"""


def speed_by_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's mean speed and speed category.

    The mean uses only finite speeds and is not weighted by vehicle count. A road reported with multiple road types has
    one row per type.
    """
    return kpis.speed_kpis(
        kpis.road_speed(kpis.means_by(load_readings(spark, data_dir), kpis.ROAD_KEYS))
    )


SPEED_BY_ROAD_SQL = f"""
SELECT road_id, road_type, {rounded(finite_mean("average_speed"), 9, 2)} AS speed_avg_kmh,
       {speed_category_sql("speed_avg_kmh")} AS speed_category
FROM sensor_readings GROUP BY 1, 2
"""


def congestion_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's congestion rate, measurement count, status and priority.

    The rate is the mean occupancy. Status is assigned before rounding and priority after, so 80.004 has status CRITICAL
    but priority HIGH.
    """
    return kpis.congestion_kpis(kpis.zone_congestion(_zone_means(spark, data_dir)))


CONGESTION_BY_ZONE_SQL = f"""
SELECT zone, {rounded("rate", 2)} AS congestion_rate_pct, measurements_count, {congestion_status_sql("rate")} AS status,
       {congestion_priority_sql("congestion_rate_pct")} AS congestion_priority
FROM (SELECT {ZONE} AS zone, {rounded(finite_mean("occupancy_rate"), 9)} AS rate, count(*) AS measurements_count
      FROM sensor_readings GROUP BY 1)
"""


def mobility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each zone's traffic and congestion KPIs, computed from a single scan of the readings.

    Readings with a null zone produce two rows, one from each side of the join, because null join keys never match.
    """
    means = materialize(_zone_means(spark, data_dir).drop("avg_speed"))
    return kpis.mobility_summary(
        kpis.traffic_kpis(kpis.zone_traffic(means)),
        kpis.congestion_kpis(kpis.zone_congestion(means)),
    )


MOBILITY_SUMMARY_SQL = f"""
SELECT zone, vehicle_count_avg, occupancy_rate_avg, traffic_level, congestion_rate_pct, congestion_priority,
       {alert_status_sql("congestion_rate_pct")} AS alert_status
FROM ({TRAFFIC_BY_ZONE_SQL}) FULL JOIN ({CONGESTION_BY_ZONE_SQL}) USING (zone)
"""


def critical_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank critical zones by descending congestion rate.

    Includes non-null zones with a rounded congestion rate above 50. Ties are broken by zone name.
    """
    return kpis.rank_critical_zones(congestion_by_zone(spark, data_dir))


CRITICAL_ZONES_SQL = f"""
SELECT zone, row_number() OVER (ORDER BY congestion_rate_pct DESC, zone) AS zone_rank, congestion_rate_pct,
       congestion_priority, measurements_count
FROM ({CONGESTION_BY_ZONE_SQL}) WHERE zone IS NOT NULL AND congestion_rate_pct > 50
"""


def time_band_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's traffic KPIs for the peak, midday and off-peak time bands.

    Peak hours are 07:00 to 09:59 and 17:00 to 19:59. Midday is 10:00 to 16:59.
    """
    return kpis.time_band_kpis(load_readings(spark, data_dir))


TIME_BAND_KPIS_SQL = f"""
SELECT {ZONE} AS zone,
       CASE WHEN hour(event_time) BETWEEN 10 AND 16 THEN 'MIDDAY'
            WHEN hour(event_time) BETWEEN 7 AND 19 THEN 'PEAK' ELSE 'OFF_PEAK' END AS time_band,
       {COUNT_AND_MEANS}
FROM sensor_readings WHERE event_time IS NOT NULL GROUP BY 1, 2
"""


def windowed_zone_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's traffic KPIs and congestion status per ten-minute window, including late readings.

    This is the authoritative series. The streaming version drops readings that arrive too late for their window.
    """
    return kpis.windowed_zone_kpis(load_readings(spark, data_dir))


WINDOWED_ZONE_KPIS_SQL = f"""
SELECT {ZONE} AS zone, {WINDOW_START} AS window_start, {COUNT_AND_MEANS},
       {congestion_status_sql("round(avg_occupancy_rate, 9)")} AS status
FROM sensor_readings WHERE event_time IS NOT NULL GROUP BY 1, 2
"""


def kpi_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic KPIs by zone, road type and road.

    ``depth`` is 0 for the grand total, 1 for a zone, 2 for a road type within a zone and 3 for a road. It distinguishes
    subtotal rows from rows with a null grouping key.
    """
    return kpis.drilldown(load_readings(spark, data_dir))


KPI_DRILLDOWN_SQL = f"""
SELECT CAST(3 - grouping(zone) - grouping(road_type) - grouping(road_id) AS INTEGER) AS depth, zone, road_type, road_id,
       count(DISTINCT sensor_id) AS sensor_count, {COUNT_AND_MEANS}
FROM (SELECT * REPLACE ({ZONE} AS zone) FROM sensor_readings)
GROUP BY ROLLUP (zone, road_type, road_id) HAVING count(*) > 0
"""
