"""Incremental aggregates that keep means up to date without rescanning historical readings."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, try_divide, when

from roadtally.functions.clock import date_of
from roadtally.functions.measures import finite_or_null, normalize_zone
from roadtally.operators import totals
from roadtally.sources import folders
from roadtally.sources.parquet import ParquetTable

log = logging.getLogger(__name__)


class IncrementalSumTable:
    """Running sums per key, partitioned by ``event_date``, with each load applied exactly once.

    Marker folders track started and completed loads, so a duplicate load is skipped without being read. A partially
    applied load must be retried before any other; ``last_load`` identifies the partitions it has already updated.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        sparse: bool = False,
    ) -> None:
        self.spark = spark
        self.keys = keys
        self.table = ParquetTable(
            spark,
            f"{folder}/table",
            f"{schema}, last_load string",
            ("event_date",),
            sparse,
        )
        self._begun = f"{folder}/begun"
        self._finished = f"{folder}/finished"

    def add(self, sums: DataFrame, load_id: str) -> None:
        """Merge a load's sums, rewriting only the affected partitions. A redelivered load must reuse its ``load_id``."""
        marker = f"load={quote(load_id, safe='')}"
        if folders.exists(self.spark, f"{self._finished}/{marker}"):
            log.info("load %s is already in %s", load_id, self.table.path)
            return
        for pending_load_id in map(
            unquote, folders.list_partition_values(self.spark, self._begun, "load")
        ):
            if pending_load_id != load_id:
                raise RuntimeError(
                    f"load {pending_load_id} didn't finish and must be added again before {load_id}"
                )
        folders.create(self.spark, f"{self._begun}/{marker}")
        self.table.merge(
            sums,
            lambda stored, incoming: totals.add_once(
                stored, incoming, self.keys, load_id
            ),
        )
        folders.create(self.spark, self._finished)
        folders.move(
            self.spark, f"{self._begun}/{marker}", f"{self._finished}/{marker}"
        )

    def read(self) -> DataFrame:
        """Return the cumulative sums across all loads."""
        return self.table.read_or_empty().drop("last_load")


class Rollup:
    """Sums and counts of the readings per event date, zone and road."""

    _KEYS = ("event_date", "zone", "road_id", "road_type")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"event_date date, zone string, road_id string, road_type string, {totals.SCHEMA}"
        self.sums = IncrementalSumTable(spark, folder, schema, self._KEYS)

    def add(self, readings: DataFrame, load_id: str) -> None:
        """Aggregate a load of readings into the rollup. Idempotent for a given ``load_id``."""
        keyed_readings = readings.withColumns(
            {"event_date": date_of(), "zone": normalize_zone()}
        )
        self.sums.add(totals.tally(keyed_readings, self._KEYS), load_id)

    def tallies(self) -> DataFrame:
        """Return the cumulative sums across all loads."""
        return self.sums.read()


class DailyZoneFigures:
    """Daily reading count and congestion rate per zone, as first published and as restated for late-arriving data.

    A reading is late if its arrival date is after its event date.
    """

    _KEYS = ("event_date", "zone")
    _VERSIONS = ("first", "final")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        sums_schema = ", ".join(
            f"{version}_count bigint, {version}_sum double, {version}_n bigint"
            for version in self._VERSIONS
        )
        self.sums = IncrementalSumTable(
            spark,
            folder,
            f"event_date date, zone string, {sums_schema}",
            self._KEYS,
            sparse=True,
        )

    @staticmethod
    def is_late() -> Column:
        """Return whether a reading arrived after its event date, or null if a timestamp is missing."""
        return date_of("received_at") > date_of("event_time")

    def add(self, readings: DataFrame, load_id: str) -> None:
        """Add a load. Late readings update only the ``final`` metrics for their date and zone."""
        aggregates = []
        for version, is_included in zip(self._VERSIONS, (~self.is_late(), lit(True))):
            occupancy = when(is_included, finite_or_null("occupancy_rate"))
            aggregates += [
                count_if(is_included).alias(f"{version}_count"),
                F.sum(occupancy).alias(f"{version}_sum"),
                count(occupancy).alias(f"{version}_n"),
            ]
        timestamped = readings.filter(isnotnull("event_time"))
        self.sums.add(
            timestamped.groupBy(
                date_of().alias("event_date"), normalize_zone().alias("zone")
            ).agg(*aggregates),
            load_id,
        )

    def figures(self) -> DataFrame:
        """Return the ``first`` and ``final`` metrics for each date and zone."""
        columns = []
        for version in self._VERSIONS:
            columns += [
                f"{version}_count",
                try_divide(f"{version}_sum", f"{version}_n").alias(f"{version}_rate"),
            ]
        return self.sums.read().select(*self._KEYS, *columns)

    def restatements(self) -> DataFrame:
        """Return the metrics for dates and zones that received late readings."""
        return self.figures().filter(col("final_count") > col("first_count"))
