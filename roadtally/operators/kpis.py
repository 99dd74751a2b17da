"""Town-wide KPIs: traffic and congestion per zone, speed per road, and the mobility summary.

KPIs are built in two layers. *Processed* tables hold the underlying means. *Analytics* tables hold the same metrics
rounded for reporting and labelled. Every aggregate here is combined map-side, so a skewed zone or road
shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    col,
    count_distinct,
    desc,
    grouping_id,
    isnotnull,
    row_number,
)

from roadtally.functions import labels
from roadtally.functions.clock import window_start
from roadtally.functions.measures import (
    AVG_COLUMN_NAMES,
    round_for_comparison,
    count_and_means,
    round_for_reporting,
    normalize_zone,
)
from roadtally.operators import totals

ROAD_KEYS = ("road_id", "road_type")


def means_by(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the reading count and the mean of each measure per key, rounded to nine decimals for labelling."""
    means = (
        readings.withColumn("zone", normalize_zone())
        .groupBy(*keys)
        .agg(*count_and_means())
    )
    return stabilize_means(means)


def stabilize_means(means: DataFrame) -> DataFrame:
    """Round newly computed means to nine decimals so floating-point summation error can't affect later rounding."""
    mean_cols = [
        name
        for name in (*AVG_COLUMN_NAMES.values(), "global_congestion_rate")
        if name in means.columns
    ]
    return means.withColumns({name: round_for_comparison(name) for name in mean_cols})


def zone_traffic(zone_means: DataFrame) -> DataFrame:
    """Build the processed traffic table."""
    return zone_means.select("zone", "avg_vehicle_count", "avg_occupancy_rate")


def road_speed(road_means: DataFrame) -> DataFrame:
    """Build the processed speed table."""
    return road_means.select(*ROAD_KEYS, "avg_speed")


def zone_congestion(zone_means: DataFrame) -> DataFrame:
    """Build the processed congestion table. A zone's congestion rate is its mean occupancy."""
    return zone_means.select(
        "zone",
        col("avg_occupancy_rate").alias("global_congestion_rate"),
        "measurements_count",
        labels.congestion_status(round_for_comparison("avg_occupancy_rate")).alias(
            "status"
        ),
    )


def _round_and_rename(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    return df.withColumns(
        {name: round_for_reporting(name) for name in renames}
    ).withColumnsRenamed(dict(renames))


def traffic_kpis(traffic: DataFrame) -> DataFrame:
    """Round a processed traffic table and add its ``traffic_level``. Other columns pass through."""
    renames = {
        "avg_vehicle_count": "vehicle_count_avg",
        "avg_occupancy_rate": "occupancy_rate_avg",
    }
    return _round_and_rename(traffic, renames).withColumn(
        "traffic_level", labels.traffic_level(col("occupancy_rate_avg"))
    )


def speed_kpis(speed: DataFrame) -> DataFrame:
    """Round a processed speed table and add its ``speed_category``. Other columns pass through."""
    rounded = _round_and_rename(speed, {"avg_speed": "speed_avg_kmh"})
    return rounded.withColumn(
        "speed_category", labels.speed_category(col("speed_avg_kmh"))
    )


def congestion_kpis(congestion: DataFrame) -> DataFrame:
    """Round a processed congestion table and add its ``congestion_priority``. The stored status is not recomputed."""
    rounded = _round_and_rename(
        congestion, {"global_congestion_rate": "congestion_rate_pct"}
    )
    return rounded.withColumn(
        "congestion_priority", labels.congestion_priority(col("congestion_rate_pct"))
    )


def mobility_summary(
    traffic: DataFrame, congestion: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Full outer join traffic and congestion KPIs on zone and the ``within`` columns.

    Unmatched rows are kept, with nulls for the other side. Null zones never match.
    """
    keys = ["zone", *within]
    joined = traffic.join(
        congestion.select(*keys, "congestion_rate_pct", "congestion_priority"),
        keys,
        "full",
    )
    return joined.withColumn(
        "alert_status", labels.alert_status(col("congestion_rate_pct"))
    )


def analytics_tables(processed: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the four analytics tables from processed tables that contain one run per ``run_date``."""
    traffic = traffic_kpis(processed["traffic_by_zone"].drop("run_ts"))
    congestion = congestion_kpis(processed["congestion_alerts"].drop("run_ts"))
    return {
        "traffic_by_zone": traffic,
        "speed_by_road": speed_kpis(processed["speed_by_road"].drop("run_ts")),
        "congestion_alerts": congestion,
        "mobility_summary": mobility_summary(traffic, congestion, within=["run_date"]),
    }


def rank_critical_zones(congestion: DataFrame) -> DataFrame:
    """Rank non-null zones with HIGH or URGENT priority by congestion rate. Expects one KPI row per zone."""
    # The unpartitioned window runs in one task, which is safe: a town has a few dozen zones regardless of sensor count.
    rank_window = Window.orderBy(desc("congestion_rate_pct"), "zone")
    return congestion.filter(
        isnotnull("zone") & col("congestion_priority").isin("URGENT", "HIGH")
    ).select(
        "zone",
        row_number().over(rank_window).cast("bigint").alias("zone_rank"),
        "congestion_rate_pct",
        "congestion_priority",
        "measurements_count",
    )


def time_band_kpis(readings: DataFrame) -> DataFrame:
    """Compute means per zone and time band (peak, midday and off-peak)."""
    return (
        readings.filter(isnotnull("event_time"))
        .groupBy(
            normalize_zone().alias("zone"),
            labels.time_band("event_time").alias("time_band"),
        )
        .agg(*count_and_means())
    )


def windowed_zone_kpis(readings: DataFrame) -> DataFrame:
    """Compute means and congestion status per zone and ten-minute event-time window, including all late data."""
    return (
        readings.groupBy(
            normalize_zone().alias("zone"), window_start().alias("window_start")
        )
        .agg(*count_and_means())
        .withColumn(
            "status",
            labels.congestion_status(round_for_comparison("avg_occupancy_rate")),
        )
    )


def drilldown(readings: DataFrame) -> DataFrame:
    """Roll up metrics by town (depth 0), zone (1), road type (2) and road (3).

    Readings are pre-aggregated per sensor and location, so only those rows are expanded to the four rollup levels.
    """
    levels = ["zone", "road_type", "road_id"]
    per_sensor = totals.tally(
        readings.withColumn("zone", normalize_zone()), [*levels, "sensor_id"]
    )
    metrics = per_sensor.rollup(*levels).agg(
        (len(levels) - bit_count(grouping_id())).alias("depth"),
        count_distinct("sensor_id").alias("sensor_count"),
        *totals.count_and_means(),
    )
    return metrics.select(
        "depth",
        *levels,
        "measurements_count",
        "sensor_count",
        *AVG_COLUMN_NAMES.values(),
    )
