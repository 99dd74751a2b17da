"""Compact the raw lake's small text files into fewer typed Parquet files with the same partition layout."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    isnotnull,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from roadtally import schemas
from roadtally.plans.checks import require_equal_counts
from roadtally.session import (
    broadcast_if_small,
    materialize,
    get_shuffle_partition_count,
)
from roadtally.sources import folders, lake
from roadtally.sources.parquet import ParquetTable

# About 130 MB of Parquet.
EVENTS_PER_FILE = 5_000_000
# Limit on raw text decoded and persisted to executor disk per batch. A single date is never split, even if larger.
MAX_BYTES_PER_BATCH = 256 * 1024**3


def compacted_lake_table(
    spark: SparkSession, folder: str, events_per_file: int = EVENTS_PER_FILE
) -> ParquetTable:
    """Return the compacted table. As in the raw lake, ``zone`` is the partition value and ``zone_name`` the original."""
    schema = f"date date, zone_name string, {schemas.EVENT}"
    return ParquetTable(
        spark, folder, schema, lake.PARTITION_BY, rows_per_file=events_per_file
    )


def quarantined_lines_table(spark: SparkSession, folder: str) -> ParquetTable:
    """Return the quarantine table for lines rejected during compaction."""
    schema = "folder_date date, folder_zone string, line_text string, reason string"
    return ParquetTable(spark, folder, schema, ("folder_date",))


def compact(
    spark: SparkSession,
    lake_folder: str,
    target_folder: str,
    quarantine_folder: str,
    dates: Sequence[date] | None = None,
    events_per_file: int = EVENTS_PER_FILE,
    bytes_at_once: int = MAX_BYTES_PER_BATCH,
) -> int:
    """Compact the lake, or only the given ``dates``, and return the event count. The raw lake is not modified.

    A partition with up to ``events_per_file`` events is written as one file; larger ones are split across tasks.
    Raises if the raw and compacted event counts differ for the processed dates.
    """
    target = compacted_lake_table(spark, target_folder, events_per_file)
    quarantine = quarantined_lines_table(spark, quarantine_folder)
    selected_days = [
        day
        for day in lake.folder_dates(spark, lake_folder)
        if dates is None or day in map(str, dates)
    ]
    batches = _batch_dates_by_size(
        {
            day: folders.size(spark, f"{lake_folder}/date={day}")
            for day in selected_days
        },
        bytes_at_once,
    )
    return sum(
        _compact_lines(lake.read_lines(spark, lake_folder, days), target, quarantine)
        for days in batches
    )


def _batch_dates_by_size(
    bytes_by_date: dict[str, int], max_bytes: int
) -> Iterator[list[str]]:
    batch, batch_bytes = [], 0
    for day, size in bytes_by_date.items():
        if batch and batch_bytes + size > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(day)
        batch_bytes += size
    yield batch


def _compact_lines(
    raw_lines: DataFrame, target: ParquetTable, quarantine: ParquetTable
) -> int:
    is_rejected = isnotnull("reason")
    lines = lake.decode_lines(raw_lines).withColumns(
        {
            "line_text": when(is_rejected, col("line_text")),
            "line_id": monotonically_increasing_id(),
        }
    )
    lines.persist(StorageLevel.DISK_ONLY)
    try:
        event_count, event_dates = _write_events(lines.filter(~is_rejected), target)
        quarantine.replace_folders(lines.filter(is_rejected))
    finally:
        lines.unpersist()
    require_equal_counts(
        target.path,
        event_count,
        target.read().filter(folders.partition_filter("date", event_dates)).count(),
    )
    return event_count


def _write_events(lines: DataFrame, target: ParquetTable) -> tuple[int, list[date]]:
    """Write events, salting each partition in proportion to its size. Return the event count and the dates written."""
    events = lines.withColumnsRenamed(
        {"zone": "zone_name", "folder_zone": "zone", "folder_date": "date"}
    )
    partition_sizes = materialize(
        events.groupBy(*lake.PARTITION_BY).agg(count("*").alias("events"))
    )
    partition_count, event_count, dates = partition_sizes.agg(
        count("*"), zeroifnull(F.sum("events")), collect_set("date")
    ).first()
    salt = pmod(xxhash64("line_id"), ceil(col("events") / target.rows_per_file))
    task_count = max(
        get_shuffle_partition_count(target.spark), event_count // target.rows_per_file
    )
    events_with_sizes = events.join(
        broadcast_if_small(partition_sizes, partition_count), list(lake.PARTITION_BY)
    )
    target.replace_folders(
        events_with_sizes.repartition(task_count, *lake.PARTITION_BY, salt),
        shuffle=False,
    )
    return event_count, dates


def describe_folders(table: ParquetTable) -> DataFrame:
    """Return event statistics and the file count for each partition of a compacted lake."""
    events = table.read(with_file=True).withColumnsRenamed(
        {"date": "folder_date", "zone": "folder_zone"}
    )
    return events.groupBy("folder_date", "folder_zone").agg(
        count("*").alias("event_count"),
        count_distinct("sensor_id").alias("sensor_count"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.sum("occupancy_rate").alias("occupancy_sum"),
        count_distinct("file_path").alias("file_count"),
    )
