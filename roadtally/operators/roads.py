"""Summaries of roads and road types: peaks, reliability, speeding and bottlenecks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    floor,
    hour,
    isnotnull,
    least,
    lit,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from roadtally.functions.clock import HOUR, date_of
from roadtally.functions.measures import (
    round_for_comparison,
    has_valid_occupancy,
    has_valid_speed,
    normalize_zone,
)
from roadtally.operators import percentiles, series


def occupancy_bin(width: int) -> Column:
    """Return the lower bound of the reading's occupancy bin. 100% occupancy falls in the last bin."""
    return (
        least(floor(col("occupancy_rate") / width), lit(99 // width)).cast("int")
        * width
    )


def find_daily_peaks(readings: DataFrame) -> DataFrame:
    """Find the peak occupancy hour per road and day, breaking ties by earliest hour."""
    reading_count = col("reading_count")
    sort_key = struct(
        -round_for_comparison("occupancy"),
        hour("window_start").alias("hour"),
        "occupancy",
        reading_count,
    )
    peak = F.min(sort_key)
    return (
        series.occupancy_windows(readings, ["road_id"], HOUR)
        .groupBy("road_id", date_of("window_start").alias("event_date"))
        .agg(
            peak["hour"].alias("peak_hour"),
            peak["occupancy"].alias("peak_occupancy"),
            peak["reading_count"].alias("peak_readings"),
            (F.sum(col("occupancy") * reading_count) / F.sum(reading_count)).alias(
                "day_occupancy"
            ),
            count("*").alias("hours_seen"),
        )
    )


def compute_speed_reliability(readings: DataFrame) -> DataFrame:
    """Compute each road's exact speed percentiles and planning time index (ratio of slow to free-flow travel time)."""
    speeds = readings.filter(isnotnull("road_id") & has_valid_speed()).select(
        "road_id", "average_speed"
    )
    percentile_levels = {"speed_p05": 5, "speed_p50": 50, "speed_p85": 85}
    return (
        percentiles.interpolated_percentiles(
            speeds, ["road_id"], "average_speed", percentile_levels
        )
        .withColumnRenamed("n", "reading_count")
        .withColumn("planning_time_index", try_divide("speed_p85", "speed_p05"))
    )


def find_speeding_hotspots(
    readings: DataFrame, road_types: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` roads in each zone by number of readings above the speed limit."""
    speed = col("average_speed")
    speed_limit = col("max_speed")
    excess = when(speed > speed_limit, speed - speed_limit)
    road_stats = (
        series.filter_not_null(readings, "zone", "road_id")
        .filter(has_valid_speed())
        .join(road_types, "road_type")
        .groupBy(normalize_zone().alias("zone"), "road_id")
        .agg(
            count("*").alias("reading_count"),
            count(excess).alias("over_count"),
            (count(excess) / count("*")).alias("over_share"),
            avg(excess).alias("avg_excess_kmh"),
        )
    )
    # Spark also applies the rank limit before the shuffle, which avoids sending all of a zone's roads to one task.
    rank_window = Window.partitionBy("zone").orderBy(desc("over_count"), "road_id")
    return (
        road_stats.filter(col("over_count") > 0)
        .select(
            "zone",
            row_number().over(rank_window).alias("road_rank"),
            *road_stats.columns[1:],
        )
        .filter(col("road_rank") <= top_n)
    )


def find_bottlenecks(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Find the slowest zone of each multi-zone road and compare its speed with the rest of the road."""
    vehicle_count = col("vehicle_count").cast("double")
    rank_window = Window.partitionBy("road_id").orderBy(
        round_for_comparison("speed"), "zone"
    )
    segments = (
        series.filter_not_null(readings, "road_id", "zone")
        .filter(has_valid_speed() & (col("vehicle_count") > 0))
        .groupBy("road_id", normalize_zone().alias("zone"))
        .agg(
            count("*").alias("readings"),
            F.sum(vehicle_count).alias("vehicles"),
            (F.sum(vehicle_count * col("average_speed")) / F.sum(vehicle_count)).alias(
                "speed"
            ),
        )
        .filter(col("readings") >= min_readings)
        .withColumn("slowest", row_number().over(rank_window) == 1)
    )
    is_slowest = col("slowest")
    other_vehicles = when(~is_slowest, col("vehicles"))
    return (
        segments.groupBy("road_id")
        .agg(
            count("*").alias("zone_count"),
            F.max(when(is_slowest, col("zone"))).alias("slowest_zone"),
            F.max(when(is_slowest, col("speed"))).alias("slowest_speed"),
            (F.sum(other_vehicles * col("speed")) / F.sum(other_vehicles)).alias(
                "other_speed"
            ),
        )
        .filter(col("zone_count") >= 2)
        .withColumn("speed_ratio", try_divide("slowest_speed", "other_speed"))
    )


def compute_speed_occupancy_curve(readings: DataFrame, bin_width: int = 5) -> DataFrame:
    """Aggregate speed and vehicle count by road type and occupancy bin."""
    vehicle_count = col("vehicle_count")
    return (
        readings.filter(
            isnotnull("road_type") & has_valid_occupancy() & has_valid_speed()
        )
        .groupBy("road_type", occupancy_bin(bin_width).alias("occupancy_from"))
        .agg(
            count("*").alias("reading_count"),
            avg("average_speed").alias("avg_speed"),
            stddev_samp("average_speed").alias("speed_stddev"),
            avg(when(vehicle_count >= 0, vehicle_count)).alias("avg_vehicle_count"),
        )
    )
