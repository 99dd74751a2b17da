"""Readers for the archive, a folder with one Parquet file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtally import schemas
from roadtally.sources import folders

_PROCESSED_HISTORY = {
    "traffic_by_zone": "processed_traffic",
    "speed_by_road": "processed_speed",
    "congestion_alerts": "processed_congestion",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an archive table."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an archive table with its declared schema."""
    return spark.read.schema(schemas.ARCHIVE[name]).parquet(table_path(data_dir, name))


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archived sensor readings."""
    return load(spark, data_dir, "sensor_readings")


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic's retained messages, repartitioning small inputs for parallel parsing."""
    return folders.repartition_small_input(
        load(spark, data_dir, "topic_messages"),
        table_path(data_dir, "topic_messages"),
        "msg_offset",
    )


def load_lake_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived lake lines with partition and file metadata, repartitioning small inputs for parallel parsing."""
    lines = load(spark, data_dir, "lake_lines")
    return folders.repartition_small_input(
        lines, table_path(data_dir, "lake_lines"), "file_name", "line_no"
    )


def load_processed(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the rows that previous runs appended to the three processed tables, keyed by table name."""
    return {
        name: load(spark, data_dir, archive_name)
        for name, archive_name in _PROCESSED_HISTORY.items()
    }
