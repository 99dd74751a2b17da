"""Congestion status history per zone, stored as validity periods (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtally.operators.runs import extend_status_periods
from roadtally.sources.parquet import ParquetTable, hash_bucket

_PERIOD_SCHEMA = (
    "zone string, valid_from timestamp_ntz, valid_to timestamp_ntz, status string, previous_status string, "
    "run_count bigint, last_run timestamp_ntz, bucket int"
)
_NUM_BUCKETS = 4


class StatusHistory:
    """Status periods, hash-partitioned by zone so that closing one period and opening the next is atomic."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = ParquetTable(spark, path, _PERIOD_SCHEMA, ("bucket",))

    def merge(self, congestion: DataFrame) -> None:
        """Merge newer runs of the processed congestion table into the history, skipping runs already merged."""
        bucket = hash_bucket(["zone"], _NUM_BUCKETS)
        self.table.merge(
            congestion.select("zone", "status", "run_ts", bucket.alias("bucket")),
            lambda periods, runs: extend_status_periods(periods, runs).withColumn(
                "bucket", bucket
            ),
        )

    def read(self) -> DataFrame:
        """Return all periods. ``valid_to`` is null for each zone's current period."""
        return self.table.read_or_empty().drop("last_run", "bucket")
