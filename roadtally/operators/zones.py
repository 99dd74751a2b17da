"""Zone-level analytics: weekly profiles, historical comparisons, anomalies and cross-zone correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    first,
    hour,
    rank,
    stddev_samp,
    try_divide,
    unix_date,
    weekday,
)

from roadtally.functions.clock import (
    HOUR,
    MINUTE,
    TEN_MINUTES,
    date_of,
    intervals_since_epoch,
    is_weekend,
    window_start,
)
from roadtally.functions.labels import live_status
from roadtally.functions.measures import round_for_comparison
from roadtally.operators import correlation, percentiles, series
from roadtally.session import prepare_lookup


def build_weekly_profile(readings: DataFrame) -> DataFrame:
    """Compute mean occupancy and shares of congested and dense readings per zone, weekday (Monday is 1) and hour."""
    status = live_status(col("occupancy_rate"))
    hourly_totals = (
        series.filter_valid_occupancy(readings, "zone")
        .groupBy("zone", window_start(HOUR).alias("hour"))
        .agg(
            count("*").alias("readings"),
            F.sum("occupancy_rate").alias("occupancy"),
            count_if(status == "Congestion").alias("congested"),
            count_if(status == "Dense").alias("dense"),
        )
    )
    total_readings = F.sum("readings")
    return hourly_totals.groupBy(
        "zone",
        (weekday("hour") + 1).alias("day_of_week"),
        hour("hour").alias("hour_of_day"),
    ).agg(
        total_readings.alias("reading_count"),
        count("*").alias("day_count"),
        (F.sum("occupancy") / total_readings).alias("avg_occupancy_rate"),
        (F.sum("congested") / total_readings).alias("congested_share"),
        (F.sum("dense") / total_readings).alias("dense_share"),
    )


def compare_week_over_week(readings: DataFrame) -> DataFrame:
    """Compare each zone's daily congestion rate and rank with those from exactly seven days earlier."""
    rank_window = Window.partitionBy("event_date").orderBy(
        round_for_comparison("congestion_rate").desc()
    )
    previous_week_window = (
        Window.partitionBy("zone").orderBy(unix_date("event_date")).rangeBetween(-7, -7)
    )
    return (
        series.filter_valid_occupancy(readings, "zone", "event_time")
        .groupBy("zone", date_of().alias("event_date"))
        .agg(avg("occupancy_rate").alias("congestion_rate"))
        .withColumn("zone_rank", rank().over(rank_window).cast("bigint"))
        .withColumns(
            {
                "previous_rate": first("congestion_rate").over(previous_week_window),
                "previous_rank": first("zone_rank").over(previous_week_window),
            }
        )
        .withColumn("rate_ratio", try_divide("congestion_rate", "previous_rate"))
    )


def compute_hourly_baseline(readings: DataFrame, min_readings: int = 30) -> DataFrame:
    """Compute occupancy mean and standard deviation for each zone and hour of day with at least ``min_readings``."""
    return (
        series.filter_valid_occupancy(readings, "zone", "event_time")
        .groupBy("zone", hour("event_time").alias("hour_of_day"))
        .agg(
            avg("occupancy_rate").alias("usual_occupancy"),
            stddev_samp("occupancy_rate").alias("usual_stddev"),
            count("*").alias("readings"),
        )
        .filter(col("readings") >= min_readings)
        .drop("readings")
    )


def detect_occupancy_anomalies(
    readings: DataFrame, min_score: float = 5, min_readings: int = 20
) -> DataFrame:
    """Find occupancy outliers per zone, hour and weekend flag, scored in median absolute deviations from the median."""
    keys = ["zone", "hour_of_day", "weekend"]
    keyed_readings = series.filter_valid_occupancy(
        readings, "zone", "event_time"
    ).select(
        "reading_id",
        "zone",
        "event_time",
        "occupancy_rate",
        hour("event_time").alias("hour_of_day"),
        is_weekend("event_time").alias("weekend"),
    )
    frequencies = keyed_readings.groupBy(*keys, "occupancy_rate").agg(
        count_distinct("reading_id").alias("readings")
    )
    baseline = (
        percentiles.median_and_mad(frequencies, keys, "occupancy_rate", "readings")
        .filter(col("n") >= min_readings)
        .withColumnsRenamed(
            {"median": "usual_occupancy", "deviation": "usual_deviation"}
        )
    )
    return (
        keyed_readings.join(prepare_lookup(baseline), keys)
        .withColumn(
            "score",
            try_divide(
                col("occupancy_rate") - col("usual_occupancy"), "usual_deviation"
            ),
        )
        .filter(
            (F.abs("score") > min_score)
            & (round_for_comparison(F.abs("score")) > min_score)
        )
        .select(
            "reading_id",
            "zone",
            "event_time",
            "occupancy_rate",
            "usual_occupancy",
            "usual_deviation",
            "score",
        )
        .distinct()
    )


def compute_lag_correlations(
    readings: DataFrame, max_lag_windows: int = 6, min_pairs: int = 30
) -> DataFrame:
    """Compute lagged Pearson correlations of ten-minute occupancy for each ordered pair of distinct zones."""
    points = series.occupancy_windows(readings, ["zone"]).select(
        col("zone").alias("series"),
        intervals_since_epoch(col("window_start"), TEN_MINUTES).alias("slot"),
        round_for_comparison("occupancy").alias("percent"),
    )
    return correlation.compute_lagged_correlations(
        points, max_lag_windows, min_pairs
    ).select(
        col("lead").alias("lead_zone"),
        col("follower").alias("follow_zone"),
        (col("lag") * (TEN_MINUTES // MINUTE)).alias("lag_minutes"),
        col("n").alias("pair_count"),
        "correlation",
    )
