"""Streaming jobs that append the topic's events to a table. They process every well-formed event, however late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from roadtally import schemas
from roadtally.functions.clock import HOUR, intervals_since_epoch
from roadtally.functions.labels import live_status
from roadtally.functions.measures import round_for_comparison, normalize_zone
from roadtally.operators import zones
from roadtally.operators.decoding import parse_valid_events
from roadtally.operators.keyed import KeyFilter, without_keys
from roadtally.session import materialize
from roadtally.sources.parquet import ParquetTable
from roadtally.streaming.job import StreamJob


class EventStatus(StreamJob):
    """Label every event with its live traffic status."""

    schema = (
        "msg_partition bigint, msg_offset bigint, sensor_id string, road_id string, zone string, "
        "event_time timestamp_ntz, occupancy_rate double, live_status string"
    )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        labelled = parse_valid_events(stream).withColumn(
            "live_status", live_status(col("occupancy_rate"))
        )
        return {"statuses": self.append_to_table(labelled)}


class BaselineDeviation(StreamJob):
    """Flag events whose occupancy is more than two standard deviations above the baseline for their zone and hour."""

    schema = (
        "msg_partition bigint, msg_offset bigint, sensor_id string, zone string, event_time timestamp_ntz, "
        "occupancy_rate double, usual_occupancy double, usual_stddev double"
    )

    def learn(self, readings: DataFrame) -> None:
        """Compute and save the baseline. Call once before the first start, so no batch or restart rereads the archive."""
        zones.compute_hourly_baseline(readings).write.parquet(f"{self.folder}/baseline")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        occupancy = col("occupancy_rate")
        baseline = self.spark.read.parquet(f"{self.folder}/baseline").withColumn(
            "ceiling",
            round_for_comparison(col("usual_occupancy") + 2 * col("usual_stddev")),
        )
        flagged = (
            parse_valid_events(stream)
            .withColumns({"zone": normalize_zone(), "hour_of_day": hour("event_time")})
            .join(baseline, ["zone", "hour_of_day"])
            .filter(
                (occupancy <= 100) & (round_for_comparison(occupancy) > col("ceiling"))
            )
        )
        return {"flagged": self.append_to_table(flagged)}


class DistinctEvents(StreamJob):
    """Deduplicate events, keeping the first occurrence of each.

    Duplicates can arrive at any time, so a state store would grow without bound. The job checks the output table
    instead. Duplicates share an event hour and hash, so a batch scans only its own hour partitions and compares all
    fields only for stored events with a matching hash. This also makes reprocessing a batch idempotent.
    """

    schema = f"{schemas.EVENT}, event_hash bigint, event_hour bigint"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = ParquetTable(spark, self.table_path, self.schema, ("event_hour",))

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "events": parse_valid_events(stream)
            .select(*schemas.EVENT_FIELDS)
            .writeStream.foreachBatch(self.store)
        }

    def store(self, events: DataFrame, batch_id: int) -> None:
        """Append the batch's events that are not already in the table."""
        lookup_columns = {
            "event_hash": xxhash64(*schemas.EVENT_FIELDS),
            "event_hour": intervals_since_epoch(col("event_time"), HOUR),
        }
        distinct_events = materialize(events.distinct().withColumns(lookup_columns))
        candidate_matches = KeyFilter(distinct_events, ["event_hash"]).passed(
            self.table.read_folders_of(distinct_events)
        )
        self.table.append(
            without_keys(distinct_events, candidate_matches, schemas.EVENT_FIELDS)
        )

    def read(self) -> DataFrame:
        return self.table.read_or_empty().select(*schemas.EVENT_FIELDS)
