"""Streaming jobs that process each key's readings in event-time order despite out-of-order arrival.

A keyed state function would pass all of a key's readings in a batch to one Python call. These jobs instead carry
pending rows forward between batches in their own table, and run the block-wise batch operators over the pending and
new rows. This distributes the work for a hot key (sensor or road) and keeps it in the JVM.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, isnull, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from roadtally.functions.clock import timestamp_ntz_lit
from roadtally.functions.measures import has_valid_occupancy
from roadtally.operators import alerts
from roadtally.session import materialize
from roadtally.sources import folders
from roadtally.sources.parquet import ParquetTable
from roadtally.streaming.job import TOLERANCE, StreamJob, is_on_time


class CarryForwardJob(StreamJob):
    """Base class for jobs that consume on-time readings in ``received_at`` order and write one partition per batch.

    Each partition holds the batch's finalized rows and its pending rows, flagged as ``carried``. It depends only on the
    batch and the previous partition and is replaced in full, so reprocessing a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._file_schema = f"{self.schema}, carried boolean"
        self.table = ParquetTable(
            spark,
            self.table_path,
            f"{self._file_schema}, batch_id bigint",
            ("batch_id",),
        )

    @abstractmethod
    def relevant(self, readings: DataFrame) -> DataFrame:
        """Select the readings that this job processes."""

    @abstractmethod
    def advance(
        self, pending: DataFrame, readings: DataFrame, watermark: Column
    ) -> DataFrame:
        """Compute the rows to write for a batch. Later batches contain no readings older than ``watermark``."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "batches": self.relevant(
                stream.filter(is_on_time())
            ).writeStream.foreachBatch(self.store)
        }

    def receive(self, readings: DataFrame) -> tuple[DataFrame, datetime | None]:
        """Return the batch's readings for :meth:`advance` and their latest arrival time."""
        return readings, readings.agg(F.max("received_at")).first()[0]

    def store(self, readings: DataFrame, batch_id: int) -> None:
        """Write the batch's partition. Empty batches leave the state unchanged and are skipped."""
        readings, last_arrival = self.receive(readings)
        if last_arrival is not None:
            previous_batch_ids = (
                n
                for n in reversed(range(batch_id))
                if folders.exists(self.spark, self._batch_folder(n))
            )
            rows = self.advance(
                self._carried(next(previous_batch_ids, None)),
                readings,
                timestamp_ntz_lit(last_arrival - TOLERANCE),
            )
            self.table.replace_folders(rows.withColumn("batch_id", lit(batch_id)))

    def stored(self) -> tuple[DataFrame, DataFrame]:
        """Return the finalized and pending rows, both as of the same batch."""
        last_batch_id = max(
            map(
                int,
                folders.list_partition_values(self.spark, self.table_path, "batch_id"),
            ),
            default=None,
        )
        finalized = self.table.read_or_empty().filter(
            (col("batch_id") <= last_batch_id) & ~col("carried")
        )
        return finalized.drop("carried", "batch_id"), self._carried(last_batch_id)

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self.table_path}/batch_id={batch_id}"

    def _carried(self, batch_id: int | None) -> DataFrame:
        if batch_id is None:
            return folders.empty_dataframe(self.spark, self.schema)
        rows = self.spark.read.schema(self._file_schema).parquet(
            self._batch_folder(batch_id)
        )
        return rows.filter("carried").drop("carried")


class CongestionAlerts(CarryForwardJob):
    """Open an alert when a sensor detects congestion, and close it when the sensor reports free-flowing traffic.

    Closed alerts are finalized. Open alerts are carried forward, along with readings that late data could still precede.
    """

    schema = alerts.SEGMENT_SCHEMA

    def relevant(self, readings: DataFrame) -> DataFrame:
        return readings.filter(isnotnull("sensor_id") & has_valid_occupancy())

    def advance(
        self, pending: DataFrame, readings: DataFrame, watermark: Column
    ) -> DataFrame:
        segments = pending.unionByName(alerts.readings_to_segments(readings)).distinct()
        is_before_watermark = col("event_time") < watermark
        merged = alerts.merge_alert_segments(
            segments.filter(is_before_watermark)
        ).withColumn("carried", isnull("closed_at"))
        return merged.unionByName(
            segments.filter(~is_before_watermark).withColumn("carried", lit(True))
        )

    def read(self) -> DataFrame:
        finalized, pending = self.stored()
        return alerts.segments_to_alerts(
            finalized.unionByName(alerts.merge_alert_segments(pending))
        )


class ConfirmedCongestion(CarryForwardJob):
    """Report congestion detections confirmed by a recent detection from another sensor on the same road section.

    A detection is carried forward for as long as it could confirm one that has not arrived yet.
    """

    schema = f"{alerts.DETECTION_SCHEMA}, confirmed_at timestamp_ntz"

    def relevant(self, readings: DataFrame) -> DataFrame:
        return alerts.detect_congestion(readings)

    def receive(self, readings: DataFrame) -> tuple[DataFrame, datetime | None]:
        """Materialize detections for the confirmation self-join, observing the latest arrival in the same pass."""
        arrival_metrics = Observation()
        observed = readings.observe(arrival_metrics, F.max("received_at").alias("last"))
        return (
            materialize(observed.select(*alerts.DETECTION_COLUMNS)),
            arrival_metrics.get["last"],
        )

    def advance(
        self, pending: DataFrame, readings: DataFrame, watermark: Column
    ) -> DataFrame:
        detections = pending.withColumnRenamed(
            "confirmed_at", "confirmed_before"
        ).unionByName(
            readings.select(*alerts.DETECTION_COLUMNS), allowMissingColumns=True
        )
        return (
            alerts.with_confirmation(detections)
            .withColumn("confirmed_at", greatest("confirmed_at", "confirmed_before"))
            .withColumn(
                "carried", col("event_time") >= watermark - alerts.CONFIRMATION_WINDOW
            )
            .filter(col("carried") | isnotnull("confirmed_at"))
            # Grouping by a struct forces a separate shuffle, which lets Spark split skewed join partitions.
            .groupBy(struct(*alerts.DETECTION_COLUMNS, "carried").alias("sighting"))
            .agg(F.max("confirmed_at").alias("confirmed_at"))
            .select("sighting.*", "confirmed_at")
        )

    def read(self) -> DataFrame:
        finalized, pending = self.stored()
        return finalized.unionByName(pending).filter(isnotnull("confirmed_at"))
