"""Import legacy append-only processed tables whose runs are identified only by ``run_date``."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from roadtally import schemas
from roadtally.operators.keyed import latest_per_key
from roadtally.plans import analytics
from roadtally.session import run_concurrently
from roadtally.sources.parquet import ParquetTable


def imported_tables(spark: SparkSession, folder: str) -> dict[str, ParquetTable]:
    """Return the imported tables. They have no ``run_ts``; ``version_count`` counts source rows per key and date."""
    return {
        name: ParquetTable(
            spark, f"{folder}/{name}", f"{schema}, version_count bigint", ("run_date",)
        )
        for name, schema in schemas.PROCESSED.items()
    }


def import_processed(
    spark: SparkSession,
    source_folder: str,
    target_folder: str,
    analytics_folder: str,
    run_time: datetime,
) -> analytics.AnalyticsReport:
    """Keep the most recently written row per date and key, and build the analytics tables for every date.

    Source files are not modified. Rerunning the import overwrites the same date partitions.
    """
    if source_folder.rstrip("/") == target_folder.rstrip("/"):
        raise ValueError("the imported tables need a folder of their own")
    tables = imported_tables(spark, target_folder)
    latest_versions = {
        name: _read_latest_versions(spark, source_folder, name) for name in tables
    }
    run_concurrently(
        spark,
        {
            name: partial(table.replace_folders, latest_versions[name])
            for name, table in tables.items()
        },
    )
    return analytics.build_analytics(
        {name: table.read() for name, table in tables.items()},
        analytics_folder,
        run_time,
    )


def _read_latest_versions(spark: SparkSession, folder: str, name: str) -> DataFrame:
    write_order = struct(
        "_metadata.file_modification_time", "_metadata.file_name", "_metadata.row_index"
    )
    versions = (
        spark.read.schema(schemas.PROCESSED[name])
        .parquet(f"{folder}/{name}")
        .withColumn("written", write_order)
    )
    return latest_per_key(
        versions,
        [*schemas.PROCESSED_KEYS[name], "run_date"],
        ["written"],
        count_as="version_count",
    )
