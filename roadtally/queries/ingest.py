"""Queries that ingest the archived topic and publish readings back to a topic."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, from_json, inline, length, lit

from roadtally import schemas
from roadtally.operators import audits, decoding, repair
from roadtally.plans import cleaning
from roadtally.queries.inputs import archived_topic
from roadtally.queries.sql_parts import (
    DECODED_MESSAGES,
    MESSAGE_OBJECTS,
    TOPIC_EVENTS,
    ZONE,
)
from roadtally.session import run_concurrently, new_scratch_path
from roadtally.sources import lake
from roadtally.sources.archive import load, load_messages, load_readings
from roadtally.sources.replay import Replay, arrival_batch_id
from roadtally.sources.topic import (
    FROM_BEGINNING,
    START_POLICIES,
    FolderTopic,
    Subscription,
)
from roadtally.streaming.ingest import ConsumerGroup, ingest, read_quarantine, set_aside

JOINED_AT = datetime(2026, 2, 13)


def ingest_topic_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic into a new lake, and return the lake's events.

    Returns one row per well-formed message, including late arrivals and duplicates. ``zone`` is the partition value
    and ``zone_name`` is the original value.
    """
    group = ConsumerGroup.under(new_scratch_path(spark, "ingest"))
    ingest(spark, archived_topic(data_dir), group, FROM_BEGINNING)
    return lake.read_landed(spark, group.lake).drop("msg_partition", "msg_offset")


LANDED_EVENTS_SQL = f"""
SELECT CAST(event_time AS DATE) AS event_date, zone AS zone_name, sensor_id, road_id, road_type, {ZONE} AS zone,
       vehicle_count, average_speed, occupancy_rate, event_time
FROM {TOPIC_EVENTS}
"""


def _ingest_and_read_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    group = ConsumerGroup.under(new_scratch_path(spark, "ingest"))
    set_aside(spark, archived_topic(data_dir), group, FROM_BEGINNING)
    return read_quarantine(spark, group)


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic, and return the quarantined messages with their rejection reasons.

    The quarantine stores raw payload bytes so that messages can be repaired and republished. Only the payload length
    is returned here.
    """
    payload_bytes = length("payload").cast("bigint").alias("payload_bytes")
    return _ingest_and_read_quarantine(spark, data_dir).select(
        "msg_partition", "msg_offset", "broker_time", payload_bytes, "reason"
    )


QUARANTINED_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset, broker_time, octet_length(payload) AS payload_bytes, reason
FROM {DECODED_MESSAGES} WHERE reason IS NOT NULL
"""


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that can be unambiguously recovered from the quarantine.

    Quoted numbers and single-event arrays are unwrapped, and unparseable measures become null. ``fault`` is the
    original rejection reason.
    """
    repaired = repair.repair_messages(_ingest_and_read_quarantine(spark, data_dir))
    return repaired.select(
        "msg_partition", "msg_offset", "fault", *schemas.EVENT_FIELDS
    )


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic with a restart halfway and a final restart with no new data, then summarize the offsets.

    Returns one row per topic partition. If no messages were lost or duplicated, the landed and quarantined counts sum
    to the number of distinct offsets.
    """
    folder = new_scratch_path(spark, "resume")
    messages = load(spark, data_dir, "topic_messages")
    replay = Replay(
        messages,
        arrival_batch_id(messages, "broker_time", at_least=2),
        f"{folder}/topic",
    )
    topic = FolderTopic(replay.inbox)
    group = ConsumerGroup.under(folder)
    for _ in replay:
        ingest(spark, topic, group, FROM_BEGINNING)
    ingest(spark, topic, group, FROM_BEGINNING)
    return audits.summarize_ingested_offsets(
        lake.read_landed(spark, group.lake), read_quarantine(spark, group)
    )


OFFSET_LEDGER_SQL = f"""
SELECT msg_partition, count(*) - count(reason) AS landed_count, count(reason) AS quarantined_count,
       count(DISTINCT msg_offset) AS distinct_offsets, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM {DECODED_MESSAGES} GROUP BY 1
"""


def ingest_start_position(
    spark: SparkSession, data_dir: str, joined_at: datetime = JOINED_AT
) -> DataFrame:
    """Subscribe one new consumer group per start policy at ``joined_at``, and count the events each one ingests.

    ``earliest`` replays the whole topic. ``latest`` starts each partition at its first message at or after
    ``joined_at``.
    """
    folder = new_scratch_path(spark, "start-position")

    def ingest_and_count(policy: str) -> DataFrame:
        group = ConsumerGroup.under(f"{folder}/{policy}")
        ingest(spark, archived_topic(data_dir), group, Subscription(policy, joined_at))
        events = lake.read_landed(spark, group.lake).withColumn(
            "start_policy", lit(policy)
        )
        return events.groupBy("start_policy", "event_date", "zone").agg(
            count("*").alias("event_count")
        )

    counts = run_concurrently(
        spark, {policy: partial(ingest_and_count, policy) for policy in START_POLICIES}
    )
    return reduce(DataFrame.union, counts.values())


EVENTS_BY_START_POLICY_SQL = f"""
WITH events AS {TOPIC_EVENTS},
starts AS (SELECT msg_partition, min(msg_offset) AS start FROM topic_messages
           WHERE broker_time >= TIMESTAMP '{JOINED_AT}' GROUP BY 1)
SELECT start_policy, CAST(event_time AS DATE) AS event_date, {ZONE} AS zone, count(*) AS event_count
FROM (SELECT 'earliest' AS start_policy, event_time, zone FROM events
      UNION ALL
      SELECT 'latest', event_time, zone FROM events JOIN starts USING (msg_partition) WHERE msg_offset >= start)
GROUP BY 1, 2, 3
"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the field names and JSON types that producers send each day.

    Parsing with a fixed schema hides field renames and type changes. This counts the top-level fields of every JSON
    object, whether or not it is a well-formed event.
    """
    return decoding.count_field_usage(load_messages(spark, data_dir))


FIELD_USAGE_SQL = f"""
WITH fields AS (
    SELECT broker_time, msg_partition, msg_offset, unnest(names) AS field_name, unnest(kinds) AS kind,
           generate_subscripts(names, 1) AS place
    FROM {MESSAGE_OBJECTS})
SELECT CAST(broker_time AS DATE) AS broker_date, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS message_count, min(broker_time) AS first_seen, field_name IN {schemas.EVENT_FIELDS} AS in_schema
FROM (FROM fields QUALIFY place = max(place) OVER (PARTITION BY msg_partition, msg_offset, field_name))
GROUP BY 1, 2, 3
"""


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every reading to a new topic, and return each payload with its parsed JSON fields.

    Used to replay history to another consumer. NaN and infinite measures are serialized as null.
    """
    topic = FolderTopic(new_scratch_path(spark, "published"))
    cleaning.publish(load_readings(spark, data_dir), topic)
    payload_schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in {**schemas.EVENT_TYPES, "event_time": "string"}.items()
    )
    payload = col("payload").cast("string")
    return topic.messages(spark).select(
        payload.alias("payload"), inline(array(from_json(payload, payload_schema)))
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges that are missing from the topic and cannot be recovered by a replay.

    Returns one row per gap between consecutive messages in a partition. Transaction markers leave single-offset gaps;
    longer gaps suggest deleted messages.
    """
    return audits.find_offset_gaps(load(spark, data_dir, "topic_messages"))


OFFSET_GAPS_SQL = """
SELECT msg_partition, msg_offset + 1 AS first_missing,
       lead(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - 1 AS last_missing,
       last_missing - msg_offset AS missing_count
FROM topic_messages QUALIFY missing_count > 0
"""
