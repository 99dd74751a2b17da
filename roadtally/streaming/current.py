"""Streaming jobs that maintain one current row per road or sensor.

The tables are merge-on-read: a batch writes only its changed rows, and readers select the latest row per key.
"""

from __future__ import annotations

from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter

from roadtally import schemas
from roadtally.operators import kpis
from roadtally.operators.decoding import parse_valid_events
from roadtally.operators.keyed import latest_per_key
from roadtally.sources.parquet import ParquetTable
from roadtally.streaming.job import TOLERANCE, StreamJob

_FAN_IN = 4
_TOP_LEVEL = 4


class UpsertJob(StreamJob):
    """Base class for jobs that maintain the latest row per key, as ranked by the ``order`` columns.

    The table uses tiered compaction over a fixed set of partitions. Every 4th batch compacts the previous three,
    every 16th the previous fifteen, and so on, up to a full rewrite every 256th batch. There are never more than
    14 partitions, and each is overwritten only after its rows have been compacted into another. This also makes
    reprocessing a batch idempotent.
    """

    keys: ClassVar[tuple[str, ...]]
    order: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = ParquetTable(
            spark,
            self.table_path,
            f"{self.schema}, level int, slot int",
            ("level", "slot"),
        )

    def store(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch's rows. Must be called for every batch, in order, including empty ones."""
        level, count = 0, batch_id + 1
        while level < _TOP_LEVEL and count % _FAN_IN == 0:
            level, count = level + 1, count // _FAN_IN
        slot = count % (2 if level == _TOP_LEVEL else _FAN_IN)
        rows = changes.select(*self.columns)
        if level:
            should_compact = (col("level") < level) | (
                lit(level == _TOP_LEVEL) & (col("slot") != slot)
            )
            rows = rows.unionByName(
                self.table.read_or_empty().filter(should_compact).select(*self.columns)
            )
        latest = latest_per_key(rows, self.keys, self.order)
        self.table.replace_folders(
            latest.withColumns({"level": lit(level), "slot": lit(slot)}), shuffle=False
        )

    def read(self) -> DataFrame:
        return latest_per_key(
            self.table.read_or_empty().select(*self.columns), self.keys, self.order
        )


class RunningRoadSpeed(UpsertJob):
    """Maintain each road's running mean speed over all events in the topic.

    Spark's state store holds the sums and emits cumulative aggregates for the roads that a batch updated. Upserting
    them is idempotent, so a retried batch is not double-counted.
    """

    keys = kpis.ROAD_KEYS
    order = ("measurements_count",)
    schema = "road_id string, road_type string, measurements_count bigint, speed_avg_kmh double, speed_category string"

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        means = kpis.means_by(parse_valid_events(stream), self.keys).select(
            *self.keys, "measurements_count", "avg_speed"
        )
        return {
            "speeds": kpis.speed_kpis(means)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        }


class SensorState(UpsertJob):
    """Maintain each sensor's latest reading, ignoring those timestamped more than the tolerance after their arrival.

    The table is the only state. Selecting the latest reading is order-independent and idempotent, so neither
    late data nor retried batches can revert a sensor to an older reading.
    """

    keys = ("sensor_id",)
    order = ("event_time", "received_at", "reading_id")
    schema = schemas.READING

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        is_valid = isnotnull("sensor_id") & (
            col("event_time") <= col("received_at") + TOLERANCE
        )
        return {"sensors": stream.filter(is_valid).writeStream.foreachBatch(self.store)}

    def read(self) -> DataFrame:
        return super().read().select(*schemas.EVENT_FIELDS, "reading_id")
