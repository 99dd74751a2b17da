"""Per-sensor congestion alerts and cross-sensor confirmation of congestion.

An alert opens at a congested reading and closes at the next fluid one. Instead of scanning each sensor's readings
sequentially, alerts are computed by partial aggregation. A *segment* summarizes consecutive readings of which only the
last may be fluid, and adjacent segments merge without losing any alert state. Time blocks and streaming micro-batches
can therefore be aggregated independently and merged afterwards.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lag, last, struct, when

from roadtally.functions.clock import window_start
from roadtally.functions.labels import CONGESTION_THRESHOLD, DENSE_THRESHOLD
from roadtally.functions.measures import has_valid_occupancy
from roadtally.operators import series

# ``event_time`` and ``reading_id`` come from the segment's first reading, and ``opening`` is its first congested one.
# ``busy_count`` counts all non-fluid readings, and ``alert_count`` counts those from ``opening`` onwards.
SEGMENT_SCHEMA = (
    "sensor_id string, event_time timestamp_ntz, reading_id bigint, "
    "opening struct<event_time: timestamp_ntz, reading_id: bigint, road_id: string>, "
    "busy_count bigint, alert_count bigint, peak_occupancy double, closed_at timestamp_ntz"
)
DETECTION_SCHEMA = "reading_id bigint, sensor_id string, road_id string, zone string, event_time timestamp_ntz"
DETECTION_COLUMNS = ("reading_id", "sensor_id", "road_id", "zone", "event_time")

# Maximum time between two congestion detections for the earlier one to confirm the later one.
CONFIRMATION_WINDOW = timedelta(minutes=5)


def readings_to_segments(readings: DataFrame) -> DataFrame:
    """Convert each valid reading to a single-reading segment. Rows are not deduplicated."""
    occupancy = col("occupancy_rate")
    is_congested = occupancy > CONGESTION_THRESHOLD
    is_fluid = occupancy <= DENSE_THRESHOLD
    return (
        series.filter_not_null(readings, "sensor_id", "event_time")
        .filter(has_valid_occupancy())
        .select(
            "sensor_id",
            "event_time",
            "reading_id",
            when(is_congested, struct("event_time", "reading_id", "road_id")).alias(
                "opening"
            ),
            (~is_fluid).cast("bigint").alias("busy_count"),
            is_congested.cast("bigint").alias("alert_count"),
            when(is_congested, occupancy).alias("peak_occupancy"),
            when(is_fluid, col("event_time")).alias("closed_at"),
        )
    )


def merge_alert_segments(
    segments: DataFrame, block_size: timedelta = series.BLOCK
) -> DataFrame:
    """Fully merge each sensor's already deduplicated segments and return those that contain an alert.

    After merging within blocks, only a block's first segment and an unclosed last one can merge across blocks.
    """
    block_segments = _merge_segments(segments, window_start(block_size))
    is_complete = (col("number") > 0) & isnotnull("closed_at")
    merged_segments = _merge_segments(
        block_segments.filter(~is_complete | isnotnull("opening")),
        when(is_complete, col("scope")),
    )
    return merged_segments.filter(isnotnull("opening")).drop("scope", "number")


def _merge_segments(segments: DataFrame, partition_key: Column) -> DataFrame:
    order_cols = ["event_time", "reading_id"]
    preceding_window = (
        Window.partitionBy("sensor_id", "scope")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ends_in_alert = when(isnotnull("closed_at"), False).when(isnotnull("opening"), True)
    in_alert = last(ends_in_alert, ignorenulls=True).over(preceding_window)
    first_reading = F.min(struct(*order_cols))
    return (
        segments.withColumn("scope", partition_key)
        .withColumns(
            {"number": count("closed_at").over(preceding_window), "in_alert": in_alert}
        )
        .groupBy("sensor_id", "scope", "number")
        .agg(
            *(first_reading[name].alias(name) for name in order_cols),
            F.min("opening").alias("opening"),
            F.sum("busy_count").alias("busy_count"),
            F.sum(
                when(col("in_alert"), col("busy_count")).otherwise(col("alert_count"))
            ).alias("alert_count"),
            F.max("peak_occupancy").alias("peak_occupancy"),
            F.max("closed_at").alias("closed_at"),
        )
    )


def segments_to_alerts(segments: DataFrame) -> DataFrame:
    """Convert merged segments to alerts. ``closed_at`` is null for open alerts."""
    return segments.select(
        col("opening.reading_id").alias("opening_reading_id"),
        "sensor_id",
        "opening.road_id",
        col("opening.event_time").alias("opened_at"),
        "closed_at",
        col("alert_count").alias("reading_count"),
        "peak_occupancy",
    )


def detect_congestion(readings: DataFrame) -> DataFrame:
    """Return congested readings with a non-null sensor, road, zone and event time."""
    valid_readings = series.filter_valid_occupancy(
        readings, "sensor_id", "road_id", "zone", "event_time"
    )
    return valid_readings.filter(col("occupancy_rate") > CONGESTION_THRESHOLD)


def with_confirmation(
    detections: DataFrame, block_size: timedelta = series.BLOCK
) -> DataFrame:
    """Add ``confirmed_at``: the time of another sensor's latest detection on the same stretch.

    Only detections within the preceding ``CONFIRMATION_WINDOW`` count. To avoid a pairwise self-join, detections are
    aggregated to one row per stretch and timestamp. Sensors that share a timestamp confirm each other, and a single
    sensor is confirmed by the detection just before the most recent change of sensor.
    """
    join_keys = ["road_id", "zone", "event_time"]
    event_time = col("event_time")
    sole_sensor = col("sole_sensor")
    detection_times = detections.groupBy(*join_keys).agg(
        when(F.min("sensor_id") == F.max("sensor_id"), F.min("sensor_id")).alias(
            "sole_sensor"
        )
    )
    block_window = Window.partitionBy("road_id", "zone", "block").orderBy(event_time)
    sensor_changed = ~lag(sole_sensor).over(block_window).eqNullSafe(sole_sensor)
    confirmations = (
        series.assign_blocks_with_lookback(
            detection_times, CONFIRMATION_WINDOW, block_size
        )
        .withColumn(
            "handover",
            when(sole_sensor.isNull(), event_time).when(
                sensor_changed, lag(event_time).over(block_window)
            ),
        )
        .withColumn("confirmed_at", F.max("handover").over(block_window))
        .filter(
            ~col("borrowed") & (col("confirmed_at") >= event_time - CONFIRMATION_WINDOW)
        )
    )
    return detections.join(
        confirmations.select(*join_keys, "confirmed_at"), join_keys, "left"
    )
