"""Approximate queries based on sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtally.operators import estimates
from roadtally.session import new_scratch_path
from roadtally.sources.archive import load_readings
from roadtally.sources.parquet import ParquetTable


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sensor sketch per zone and day, then estimate daily and weekly distinct sensors from the sketches.

    The weekly window ends on the row's date. Standard error is below 1%, and counts up to a few thousand are exact.
    """
    folder = new_scratch_path(spark, "sketches")
    sketches = ParquetTable(
        spark, folder, estimates.SENSOR_SKETCH_SCHEMA, ("event_date",), sparse=True
    )
    sketches.replace_folders(
        estimates.build_daily_sensor_sketches(load_readings(spark, data_dir))
    )
    return estimates.estimate_active_sensors(sketches.read())


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 15th, 50th and 85th speed percentiles per zone and road type.

    Each estimate is an observed speed within 0.1% of the true rank.
    """
    return estimates.estimate_speed_quantiles(load_readings(spark, data_dir))


def approx_congested_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 20 roads by congested reading count using a bounded-size summary.

    Counts are underestimated by at most 0.001% of all congested readings.
    """
    return estimates.estimate_top_congested_roads(load_readings(spark, data_dir))


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of readings, stratified by zone.

    Up to 200 readings are sampled deterministically from each zone. ``weight`` is the number of readings that each
    sampled row represents.
    """
    return estimates.sample_zones(load_readings(spark, data_dir))
