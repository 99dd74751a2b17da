"""Test repair and replay of quarantined messages."""

from __future__ import annotations

from roadtally import schemas
from roadtally.operators.decoding import find_malformed_rows
from roadtally.operators.repair import repair_messages
from roadtally.queries.ingest import quarantine_repair
from tests import made_up
from tests.comparing import assert_same_rows
from tests.made_up import INF, NAN, make_event, make_event_json

NAME_WITH_EMBEDDED_JSON = 'Road, "average_speed": NaN, and more'

# Intentionally malformed synthetic payloads, each paired with its expected event, or None if the repair is ambiguous.
MALFORMED_PAYLOADS = [
    (
        make_event_json(vehicle_count="7", average_speed="1.5e1"),
        make_event(vehicle_count=7, average_speed=15.0),
    ),
    (make_event_json(vehicle_count="7.0"), make_event(vehicle_count=7)),
    (
        make_event_json(vehicle_count="07", average_speed=" 42.5", occupancy_rate="+3"),
        make_event(vehicle_count=7, average_speed=42.5, occupancy_rate=3.0),
    ),
    (
        make_event_json(vehicle_count="1e30", average_speed="1d"),
        make_event(vehicle_count=None, average_speed=None),
    ),
    (make_event_json(vehicle_count=2.05), make_event(vehicle_count=None)),
    (
        make_event_json(average_speed="n/a", occupancy_rate=-INF),
        make_event(average_speed=None, occupancy_rate=None),
    ),
    (
        make_event_json(road_id=NAME_WITH_EMBEDDED_JSON, average_speed=NAN),
        make_event(road_id=NAME_WITH_EMBEDDED_JSON, average_speed=None),
    ),
    (f" [\n{make_event_json(zone='NaN')}]", make_event(zone="NaN")),
    (f"[{make_event_json()}, {make_event_json()}]", None),
    (make_event_json(vehicle_count="7", event_time="02/03/2026 08:15"), None),
    (make_event_json(sensor_id=12), None),
    (make_event_json(zone=None), None),
    (make_event_json()[:-20], None),
    (make_event_json().encode().replace(b"Mill", b"M\xe9ll"), None),
    (None, None),
]


def test_repairs_only_unambiguous_messages(spark, tmp_path):
    messages = made_up.make_message_rows(
        [*(payload for payload, _ in MALFORMED_PAYLOADS), make_event_json()]
    )
    repaired = quarantine_repair(
        spark, made_up.write_archive(tmp_path, {"topic_messages": messages})
    )
    assert_same_rows(
        repaired.select("msg_offset", *schemas.EVENT_FIELDS),
        [
            (offset, *expected.values())
            for offset, (_, expected) in enumerate(MALFORMED_PAYLOADS)
            if expected
        ],
    )


def test_repair_preserves_nested_fields(spark):
    nested_fields = {
        "units": {"average_speed": "km/h"},
        "lanes": [{"vehicle_count": "2.5"}],
    }
    messages = made_up.make_df(
        spark,
        schemas.MESSAGE,
        made_up.make_message_rows(
            [make_event_json(vehicle_count="7", **nested_fields)]
        ),
    )
    assert repair_messages(
        find_malformed_rows(messages)
    ).first().payload.decode() == make_event_json(vehicle_count=7, **nested_fields)
