"""Validate readings against road type reference data.

The road type tables have only a few rows. No join here uses a broadcast hint: Spark broadcasts a table when its files
are small enough, and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lead,
    lit,
    try_divide,
    when,
)

from roadtally.functions.measures import (
    finite_or_null,
    has_valid_occupancy,
    has_valid_speed,
)
from roadtally.operators.keyed import latest_per_key, split_duplicate_candidates

RANGE_FLAGS = ("bad_occupancy", "bad_speed", "bad_count")


def flag_out_of_range(readings: DataFrame, road_types: DataFrame) -> DataFrame:
    """Add a boolean out-of-range flag for each measure. Null measures are not flagged."""
    vehicle_count = col("vehicle_count")
    violations = (
        ~has_valid_occupancy(),
        ~has_valid_speed(),
        (vehicle_count < 0) | (vehicle_count > col("capacity")),
    )
    return readings.join(
        road_types.select("road_type", "capacity"), "road_type", "left"
    ).select(
        *readings.columns,
        *(
            coalesce(violation, lit(False)).alias(name)
            for name, violation in zip(RANGE_FLAGS, violations)
        ),
    )


def enrich(readings: DataFrame, roads: DataFrame, road_types: DataFrame) -> DataFrame:
    """Add each reading's speed limit and capacity, its ``utilisation`` and whether it is ``over_limit``.

    The ``roads`` table grows with the road network, so only the few readings with a null road type are joined to it.
    """
    typed_readings = readings.filter(isnotnull("road_type"))
    resolved_readings = (
        readings.filter(isnull("road_type"))
        .drop("road_type")
        .join(roads, "road_id", "left")
    )
    return (
        typed_readings.unionByName(resolved_readings)
        .join(road_types, "road_type", "left")
        .withColumn("utilisation", try_divide("vehicle_count", "capacity"))
        .withColumn("over_limit", finite_or_null("average_speed") > col("max_speed"))
    )


def validate_speeds(readings: DataFrame, regimes: DataFrame) -> DataFrame:
    """Add the expected speed range for each reading's road type and occupancy, and a ``verdict`` on its speed."""
    occupancy_bands = regimes.select(
        col("road_type").alias("regime_type"),
        "occupancy_from",
        lead("occupancy_from")
        .over(Window.partitionBy("road_type").orderBy("occupancy_from"))
        .alias("occupancy_to"),
        "speed_min",
        "speed_max",
    )
    occupancy = col("occupancy_rate")
    speed = finite_or_null("average_speed")
    join_conditions = [
        col("road_type") == col("regime_type"),
        has_valid_occupancy(),
        occupancy >= col("occupancy_from"),
        isnull("occupancy_to") | (occupancy < col("occupancy_to")),
    ]
    verdict = (
        when(isnull("regime_type"), "NO_REGIME")
        .when(speed.isNull(), "NO_SPEED")
        .when(speed < col("speed_min"), "TOO_SLOW")
        .when(speed > col("speed_max"), "TOO_FAST")
        .otherwise("WITHIN")
    )
    return readings.join(occupancy_bands, join_conditions, "left").select(
        *readings.columns, "speed_min", "speed_max", verdict.alias("verdict")
    )


def get_latest_versions(readings: DataFrame) -> DataFrame:
    """Return the most recently received version of each event, with its ``version_count``.

    Events are keyed by sensor and event time. Readings missing either are only merged if they share a ``reading_id``.
    """
    return latest_per_key(
        readings.withColumn("unkeyed_id", _fallback_key()),
        keys=["event_time", "sensor_id", "unkeyed_id"],
        order=["received_at", "reading_id"],
        count_as="version_count",
    ).drop("unkeyed_id")


def split_multi_version_candidates(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split readings into those whose event may have multiple versions and those guaranteed to be unique."""
    return split_duplicate_candidates(
        readings, ["event_time", "sensor_id", _fallback_key()]
    )


def _fallback_key() -> Column:
    return when(isnull("sensor_id") | isnull("event_time"), col("reading_id"))
