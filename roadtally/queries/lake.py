"""Queries that read, audit and maintain the raw lake. The archive stores the lake as a table with one row per line."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadtally.operators import audits
from roadtally.operators.decoding import parse_valid_events
from roadtally.plans import compaction
from roadtally.plans.event_table import EventTable
from roadtally.plans.retention import LakeRetention
from roadtally.queries.inputs import restore_lake
from roadtally.queries.sql_parts import (
    DECODED_LINES,
    EVENT_COLUMNS,
    LAKE_EVENTS,
    TOPIC_EVENTS,
    ZONE,
)
from roadtally.session import new_scratch_path
from roadtally.sources import lake
from roadtally.sources.archive import load_lake_lines, load_messages

# Cutoff dates for two successive retention runs, fixed to keep results reproducible.
CUTOFF_DATES = (date(2026, 2, 11), date(2026, 2, 13))


def lake_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake into a typed DataFrame, taking date and zone from the partition paths.

    Returns one row per line that parses as a valid event. ``zone_name`` is the zone in the payload, which differs from
    the partition's zone if the event was written to the wrong partition.
    """
    return lake.events_in(lake.read_lines(spark, restore_lake(spark, data_dir)))


LAKE_SCAN_SQL = f"""
SELECT folder_date, zone AS zone_name, sensor_id, road_id, road_type, folder_zone AS zone, vehicle_count, average_speed,
       occupancy_rate, event_time
FROM {LAKE_EVENTS}
"""


def lake_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each lake partition for small files, truncated files and misfiled events.

    ``torn_files`` counts files whose last line is truncated. ``misfiled_events`` counts events whose date or zone does
    not match their partition.
    """
    return audits.audit_folders(load_lake_lines(spark, data_dir))


LAKE_PARTITION_AUDIT_SQL = f"""
SELECT folder_date, folder_zone, count(DISTINCT file_name) AS file_count, count(*) AS line_count,
       count(reason) AS malformed_lines,
       count(*) FILTER (is_last AND line_text <> '' AND NOT ends_with(line_text, '}}')) AS torn_files,
       count(*) FILTER (reason IS NULL AND (CAST(event_time AS DATE) <> folder_date OR {ZONE} <> folder_zone))
           AS misfiled_events
FROM (SELECT *, line_no = max(line_no) OVER (PARTITION BY folder_date, folder_zone, file_name) AS is_last
      FROM {DECODED_LINES})
GROUP BY 1, 2
"""


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake into Parquet and return statistics for each output partition.

    Small files slow down every scan. Events keep their original partition, and invalid lines are quarantined.
    """
    output_dir = new_scratch_path(spark, "compacted")
    compaction.compact(
        spark,
        restore_lake(spark, data_dir),
        f"{output_dir}/events",
        f"{output_dir}/quarantine",
    )
    return compaction.describe_folders(
        compaction.compacted_lake_table(spark, f"{output_dir}/events")
    )


COMPACTED_FOLDERS_SQL = f"""
SELECT folder_date, folder_zone, count(*) AS event_count, count(DISTINCT sensor_id) AS sensor_count,
       min(event_time) AS first_time, max(event_time) AS last_time, sum(occupancy_rate) AS occupancy_sum,
       CAST(ceil(count(*) / {compaction.EVENTS_PER_FILE}) AS BIGINT) AS file_count
FROM {LAKE_EVENTS} GROUP BY 1, 2
"""


def lake_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up expired partitions into hourly aggregates in two runs, and return all-time means per hour and road.

    The result combines the rollup with the unexpired files, so the expired files can be deleted.
    """
    retention = LakeRetention(
        spark, restore_lake(spark, data_dir), new_scratch_path(spark, "retention")
    )
    for cutoff_date in CUTOFF_DATES:
        retention.expire(cutoff_date)
    return retention.hourly_means()


ALL_TIME_HOURLY_MEANS_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour_start, folder_zone AS zone, road_id, road_type,
       count(*) FILTER (folder_date < DATE '{CUTOFF_DATES[-1]}') AS expired_count,
       count(*) FILTER (folder_date >= DATE '{CUTOFF_DATES[-1]}') AS raw_count,
       avg(vehicle_count) AS avg_vehicle_count, avg(average_speed) AS avg_speed,
       avg(occupancy_rate) AS avg_occupancy_rate
FROM {LAKE_EVENTS} GROUP BY 1, 2, 3, 4
"""


def topic_lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that the lake's consumer lost or duplicated, by event date and zone.

    Events are matched on all eight decoded fields. Events that the topic no longer retains are counted in
    ``lake_only_count``.
    """
    return audits.reconcile(
        parse_valid_events(load_messages(spark, data_dir)),
        parse_valid_events(load_lake_lines(spark, data_dir), "line_text"),
    )


RECONCILIATION_SQL = f"""
WITH copies AS (
    SELECT {EVENT_COLUMNS}, count(*) FILTER (side = 'topic') AS t, count(*) FILTER (side = 'lake') AS l
    FROM (SELECT {EVENT_COLUMNS}, 'topic' AS side FROM {TOPIC_EVENTS}
          UNION ALL SELECT {EVENT_COLUMNS}, 'lake' FROM {LAKE_EVENTS})
    GROUP BY ALL)
SELECT CAST(event_time AS DATE) AS event_date, {ZONE} AS zone, sum(t)::BIGINT AS topic_count,
       sum(l)::BIGINT AS lake_count, sum(least(t, l))::BIGINT AS matched_count,
       sum(greatest(t - l, 0))::BIGINT AS missing_count,
       sum(if(t > 0, greatest(l - t, 0), 0))::BIGINT AS duplicate_count, sum(if(t = 0, l, 0))::BIGINT AS lake_only_count
FROM copies GROUP BY 1, 2
"""


def replay_merge_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an event table from the lake, upsert a replay of the topic into it, and return the table.

    This backfills missing events and applies corrections without creating duplicates. Returns one row per sensor and
    event time; ``merge_action`` records whether the row was kept, inserted or replaced.
    """
    event_table = EventTable(spark, new_scratch_path(spark, "events"))
    event_table.build(load_lake_lines(spark, data_dir))
    event_table.merge_replay(load_messages(spark, data_dir))
    return event_table.read()


MERGED_EVENTS_SQL = f"""
WITH stored AS (
    SELECT {EVENT_COLUMNS} FROM {LAKE_EVENTS} WHERE sensor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id, event_time
                               ORDER BY file_name DESC, line_no DESC, folder_date DESC, folder_zone DESC) = 1),
replayed AS (
    SELECT {EVENT_COLUMNS} FROM {TOPIC_EVENTS} WHERE sensor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id, event_time
                               ORDER BY broker_time DESC, msg_partition DESC, msg_offset DESC) = 1)
SELECT * REPLACE ({ZONE} AS zone)
FROM (SELECT *, 'KEPT' AS merge_action FROM stored ANTI JOIN replayed USING (sensor_id, event_time)
      UNION ALL SELECT *, 'INSERTED' FROM replayed ANTI JOIN stored USING (sensor_id, event_time)
      UNION ALL SELECT *, 'REPLACED' FROM replayed SEMI JOIN stored USING (sensor_id, event_time))
"""
