"""A deduplicated event table, built from the lake and updated by upserting topic replays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from roadtally import schemas
from roadtally.functions.clock import date_of
from roadtally.functions.measures import normalize_zone
from roadtally.operators.decoding import parse_valid_events
from roadtally.operators.keyed import latest_per_key
from roadtally.sources.parquet import ParquetTable

_SCHEMA = f"{schemas.EVENT}, merge_action string, event_date date"
_KEYS = ["event_time", "sensor_id"]

# Sort columns for deduplication: the last record per key is kept.
_LINE_ORDER = ["file_name", "line_no", "folder_date", "folder_zone"]
_MESSAGE_ORDER = ["broker_time", "msg_partition", "msg_offset"]


class EventTable:
    """Events keyed by sensor and event time, partitioned by event date.

    ``merge_action`` records each row's origin: KEPT from the lake, INSERTED by a replay, or REPLACED when a replay
    overwrote the lake's version.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = ParquetTable(spark, path, _SCHEMA, ("event_date",))

    def build(self, lake_lines: DataFrame) -> None:
        """Deduplicate and write the lake's events, keeping the version from the last file for each key."""
        events = _get_latest_events(
            parse_valid_events(lake_lines, "line_text"), _LINE_ORDER
        )
        self.table.replace_folders(events.withColumn("merge_action", lit("KEPT")))

    def merge_replay(self, messages: DataFrame) -> None:
        """Upsert the latest message for each event. Only the affected date partitions are read and written.

        The merge is idempotent, even if a previous attempt was interrupted.
        """
        self.table.merge(
            _get_latest_events(parse_valid_events(messages), _MESSAGE_ORDER),
            _upsert_events,
        )

    def read(self) -> DataFrame:
        """Return the stored events."""
        return self.table.read().drop("event_date")


def _get_latest_events(events: DataFrame, order_by: Sequence[str]) -> DataFrame:
    keyed_events = events.filter(isnotnull("sensor_id")).select(
        *schemas.EVENT_FIELDS, *order_by
    )
    latest_events = latest_per_key(keyed_events, _KEYS, order_by).drop(*order_by)
    return latest_events.withColumns(
        {"zone": normalize_zone(), "event_date": date_of()}
    )


def _upsert_events(stored: DataFrame, replayed: DataFrame) -> DataFrame:
    value_columns = [name for name in replayed.columns if name not in _KEYS]
    joined = stored.join(
        replayed.select(*_KEYS, struct(*value_columns).alias("replayed")), _KEYS, "full"
    )
    action = (
        when(isnull("replayed"), col("merge_action"))
        .when(col("merge_action").isin("KEPT", "REPLACED"), "REPLACED")
        .otherwise("INSERTED")
    )
    merged_values = coalesce("replayed", struct(*value_columns))
    return joined.select(
        *_KEYS, merged_values.alias("winner"), action.alias("merge_action")
    ).select(*_KEYS, "winner.*", "merge_action")
