"""Time window and session window aggregations over a stream of readings ordered by ``received_at``.

Only on-time readings advance the watermark. They are out of order by at most twice the tolerance, so a slightly
longer watermark delay never drops one, and a device whose clock is years ahead can't close windows early.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, session_window, window
from pyspark.sql.streaming import DataStreamWriter

from roadtally import schemas
from roadtally.functions import labels
from roadtally.functions.clock import (
    MINUTE,
    TEN_MINUTES,
    date_of,
    from_instant,
    format_interval,
    to_instant,
)
from roadtally.functions.measures import (
    round_for_comparison,
    count_and_means,
    has_valid_speed,
    round_for_reporting,
    normalize_zone,
)
from roadtally.sources import folders
from roadtally.sources.parquet import ParquetTable
from roadtally.streaming.job import TOLERANCE, StreamJob, is_on_time

WATERMARK_DELAY = 2 * TOLERANCE + MINUTE


def _apply_watermark(stream: DataFrame) -> DataFrame:
    return (
        stream.filter(is_on_time())
        .withColumn("instant", to_instant(col("event_time")))
        .withWatermark("instant", format_interval(WATERMARK_DELAY))
    )


def _union_open_state(
    finalized: DataFrame, checkpoint_dir: str, *state_columns: Column | str
) -> DataFrame:
    """Union a query's finalized output with the groups still open in its state store.

    The two are read sequentially, so they are only guaranteed to be consistent while the query is stopped.
    """
    spark = finalized.sparkSession
    if not any(
        name.isdigit()
        for name in folders.list_directory(spark, f"{checkpoint_dir}/commits")
    ):
        return finalized
    return finalized.union(
        spark.read.format("statestore").load(checkpoint_dir).select(*state_columns)
    )


class ZoneWindows(StreamJob):
    """Upsert each zone's ten-minute aggregates as they change, and write readings that aren't on time to a side output."""

    schema = (
        "zone string, window_start timestamp_ntz, measurements_count bigint, avg_vehicle_count double, "
        "avg_occupancy_rate double, status string, window_date date"
    )
    # Windows are emitted when they change, so a no-data micro-batch would have nothing to write.
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = ParquetTable(spark, self.table_path, self.schema, ("window_date",))
        self.off_time_path = f"{folder}/off_time"

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        windows = (
            _apply_watermark(stream)
            .groupBy(
                normalize_zone().alias("zone"),
                window("instant", format_interval(TEN_MINUTES)),
            )
            .agg(*count_and_means())
            .withColumn("window_start", from_instant(col("window.start")))
            .withColumn("window_date", date_of("window_start"))
            .withColumn(
                "status",
                labels.congestion_status(round_for_comparison("avg_occupancy_rate")),
            )
            .drop("window", "avg_speed")
        )
        rejected_readings = stream.filter(isnull("event_time") | ~is_on_time())
        return {
            "windows": windows.writeStream.outputMode("update").foreachBatch(
                self.store
            ),
            "off_time": rejected_readings.writeStream.format("parquet").option(
                "path", self.off_time_path
            ),
        }

    def store(self, changed_windows: DataFrame, batch_id: int) -> None:
        """Upsert the windows that a batch changed."""
        self.table.upsert(changed_windows, ["zone", "window_start"])

    def read(self) -> DataFrame:
        return self.table.read_or_empty().drop("window_date")

    def read_off_time(self) -> DataFrame:
        """Return the readings that arrived too late, too early or without an event time."""
        return self.spark.read.schema(schemas.READING).parquet(self.off_time_path)


class SlidingRoadSpeed(StreamJob):
    """Aggregate each road's speed over 30-minute windows that slide every ten minutes.

    A window is appended once the watermark passes its end. :meth:`read` also includes open windows.
    """

    schema = "road_id string, window_start timestamp_ntz, reading_count bigint, speed_sum double, min_speed double"
    length = timedelta(minutes=30)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        windows = (
            _apply_watermark(stream.filter(isnotnull("road_id") & has_valid_speed()))
            .groupBy(
                "road_id",
                window(
                    "instant",
                    format_interval(self.length),
                    format_interval(TEN_MINUTES),
                ),
            )
            .agg(
                count("*").alias("reading_count"),
                F.sum("average_speed").alias("speed_sum"),
                F.min("average_speed").alias("min_speed"),
            )
            .withColumn("window_start", from_instant(col("window.start")))
        )
        return {"windows": self.append_to_table(windows)}

    def read(self) -> DataFrame:
        state_columns = [
            "key.road_id",
            from_instant(col("key.window.start")),
            "value.count",
            "value.sum",
            "value.min",
        ]
        avg_speed = col("speed_sum") / col("reading_count")
        return _union_open_state(
            super().read(), f"{self.progress}/windows", *state_columns
        ).select(
            "road_id",
            "window_start",
            "reading_count",
            avg_speed.alias("avg_speed"),
            "min_speed",
            labels.speed_category(
                round_for_reporting(round_for_comparison(avg_speed))
            ).alias("speed_category"),
        )


class SensorSessions(StreamJob):
    """Sessionize each sensor's readings. An inactivity gap of more than ten minutes ends a session.

    A session is appended once the watermark passes its end. :meth:`read` also includes open sessions.
    """

    schema = "sensor_id string, first_time timestamp_ntz, last_time timestamp_ntz, reading_count bigint"
    # Merge readings into sessions before the shuffle, so that a high-volume sensor doesn't overload one task.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    gap = TEN_MINUTES

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        sessions = (
            _apply_watermark(stream.filter(isnotnull("sensor_id")))
            .groupBy("sensor_id", session_window("instant", format_interval(self.gap)))
            .agg(
                F.min("event_time").alias("first_time"),
                F.max("event_time").alias("last_time"),
                count("*").alias("reading_count"),
            )
        )
        return {"sessions": self.append_to_table(sessions)}

    def read(self) -> DataFrame:
        state_columns = ["key.sensor_id", "value.min", "value.max", "value.count"]
        return _union_open_state(
            super().read(), f"{self.progress}/sessions", *state_columns
        )
