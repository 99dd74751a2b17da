"""Roll up old raw lake files into an hourly summary so they can be deleted without changing all-time metrics.

A run writes a numbered step to three tables: the event summary, a quarantine of invalid lines, and a ledger of the
source files. The step is read back and committed with a single rename only if the line counts reconcile. An
interrupted run is therefore safe to retry, and late-arriving files are picked up by the next run.

The caller owns the lake, and this module never modifies it. :meth:`LakeRetention.deletable_files` lists the files the
owner can delete; metrics are the same before, during and after deletion. Files must be added atomically and under
new names, because a file name already in the ledger is not read again.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hour,
    isnotnull,
    lit,
    substring_index,
    when,
    zeroifnull,
)

from roadtally.functions.clock import HOUR, date_of
from roadtally.functions.measures import AVG_COLUMN_NAMES
from roadtally.operators import totals
from roadtally.plans.checks import require_equal_counts
from roadtally.session import prepare_lookup, materialize, run_concurrently
from roadtally.sources import folders, lake
from roadtally.sources.parquet import ParquetTable

_KEYS = ("hour_start", "zone", "road_id", "road_type")
_FILE_KEYS = ("folder_date", "file", "file_bytes")
_SUMMARY_SCHEMA = f"hour_start timestamp_ntz, zone string, road_id string, road_type string, {totals.SCHEMA}"
_QUARANTINE_SCHEMA = "folder_date date, folder_zone string, file string, line_text string, reason string, line_count bigint"
_LEDGER_SCHEMA = "folder_date date, file string, file_bytes bigint, line_count bigint"
_ISO_DATE = re.compile(r"\d{4}-\d\d-\d\d")


class LakeRetention:
    """Manage retention for the lake at ``lake_folder``, storing the summary, quarantine and ledger under ``folder``."""

    def __init__(self, spark: SparkSession, lake_folder: str, folder: str) -> None:
        self.spark = spark
        self.lake_folder = lake_folder
        self.folder = folder
        self._summary, self._quarantine, self._ledger = (
            ParquetTable(spark, f"{folder}/{name}", f"{schema}, step int", ("step",))
            for name, schema in (
                ("summary", _SUMMARY_SCHEMA),
                ("quarantine", _QUARANTINE_SCHEMA),
                ("ledger", _LEDGER_SCHEMA),
            )
        )

    def expire(self, cutoff_date: date, dates_at_once: int = 16) -> int:
        """Expire unprocessed files dated before ``cutoff_date`` and return the file count.

        Progress is committed after every ``dates_at_once`` dates. Files from the cutoff onward are not listed.
        """
        days = [
            day
            for day in self._dates()
            if _ISO_DATE.fullmatch(day) and day < cutoff_date.isoformat()
        ]
        return sum(
            self._retire(days[start : start + dates_at_once])
            for start in range(0, len(days), dates_at_once)
        )

    def hourly_means(self) -> DataFrame:
        """Return all-time means per hour, partition zone and road, with expired and raw event counts."""
        events = lake.events_in(self._live_lines(self._dates()))
        raw_totals = totals.tally(
            events.withColumn("hour_start", _hour_start()), _KEYS
        ).withColumn("expired", lit(False))
        all_totals = raw_totals.unionByName(
            self._committed(self._summary).withColumn("expired", lit(True))
        )
        expired_count = F.sum(
            col("measurements_count") * col("expired").cast("int")
        ).alias("expired_count")
        means = all_totals.groupBy(*_KEYS).agg(expired_count, *totals.count_and_means())
        raw_count = (col("measurements_count") - col("expired_count")).alias(
            "raw_count"
        )
        return means.select(
            *_KEYS, "expired_count", raw_count, *AVG_COLUMN_NAMES.values()
        )

    def rejected_lines(self) -> DataFrame:
        """Return the invalid lines from expired files. ``line_count`` is the number of occurrences within a file."""
        return self._committed(self._quarantine)

    def deletable_files(self) -> DataFrame:
        """Return expired files still in the lake, by ``path``, excluding any whose size changed after expiry."""
        days = self._dates()
        files = lake.list_files(self.spark, self.lake_folder, days).join(
            self._retired(days), ["file", "file_bytes"]
        )
        return files.select("path", "folder_date", "file_bytes", "line_count")

    def _dates(self) -> list[str]:
        return lake.folder_dates(self.spark, self.lake_folder)

    def _last_step(self) -> int:
        return int(folders.get_bookmark(self.spark, self.folder, "step") or 0)

    def _committed(self, table: ParquetTable) -> DataFrame:
        return (
            table.read_or_empty().filter(col("step") <= self._last_step()).drop("step")
        )

    def _retired(self, days: Sequence[str]) -> DataFrame:
        return self._committed(self._ledger).filter(
            substring_index("file", "/", 1).isin([f"date={d}" for d in days])
        )

    def _live_lines(self, days: Sequence[str]) -> DataFrame:
        lines = lake.read_lines(self.spark, self.lake_folder, days, with_file=True)
        return lines.join(
            prepare_lookup(self._retired(days).select("file")), "file", "anti"
        )

    def _retire(self, days: Sequence[str]) -> int:
        step = self._last_step() + 1
        is_rejected = isnotnull("reason")
        lines = lake.decode_lines(self._live_lines(days)).withColumns(
            {"hour_start": _hour_start(), "zone": col("folder_zone")}
        )
        keys = [*_FILE_KEYS, *_KEYS, "reason", "line_text"]
        aggregated = materialize(
            totals.tally(
                lines.withColumn("line_text", when(is_rejected, lines.line_text)), keys
            )
        )
        if aggregated.isEmpty():
            return 0
        sums = [
            F.sum(name).alias(name) for name in aggregated.columns if name not in keys
        ]
        line_counts = aggregated.withColumnsRenamed(
            {"measurements_count": "line_count", "zone": "folder_zone"}
        )
        rows_by_table = {
            self._summary: aggregated.filter(~is_rejected).groupBy(*_KEYS).agg(*sums),
            self._quarantine: line_counts.filter(is_rejected),
            self._ledger: line_counts.groupBy(*_FILE_KEYS).agg(
                F.sum("line_count").alias("line_count")
            ),
        }
        writes = {
            table.path: partial(_overwrite_step, table, step, rows)
            for table, rows in rows_by_table.items()
        }
        (_, event_count), (_, rejected_count), (file_count, total_lines) = (
            run_concurrently(self.spark, writes).values()
        )
        require_equal_counts(self.folder, total_lines, event_count + rejected_count)
        folders.set_bookmark(self.spark, self.folder, "step", str(step))
        return file_count


def _hour_start() -> Column:
    """Truncate ``event_time`` to the hour. Unlike a time window, this preserves rows with a null timestamp."""
    return date_of().cast("timestamp_ntz") + hour("event_time") * lit(HOUR)


def _overwrite_step(table: ParquetTable, step: int, rows: DataFrame) -> tuple[int, int]:
    """Overwrite the step, including any partial output. Read it back and return its row and source line counts."""
    step_filter = col("step") == step
    table.replace_where(step_filter, rows.withColumn("step", lit(step)))
    stored = (
        table.read_or_empty()
        .filter(step_filter)
        .withColumnRenamed("measurements_count", "line_count")
    )
    return tuple(stored.agg(count("*"), zeroifnull(F.sum("line_count"))).first())
