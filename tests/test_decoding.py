"""Test strict decoding and encoding of event payloads against Python's JSON parser."""

from __future__ import annotations

import json
import math
import random
import re
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from roadtally import schemas
from roadtally.functions.json_text import event_to_json
from roadtally.operators.decoding import (
    decode,
    is_canonical_event,
    find_malformed_rows,
    parse_valid_events,
)
from roadtally.queries.ingest import publish_readings
from roadtally.sources.archive import load_readings
from tests import made_up
from tests.comparing import assert_same_rows


def messages(spark, payloads):
    return made_up.make_df(spark, schemas.MESSAGE, made_up.make_message_rows(payloads))


def refuse(token: str):
    raise ValueError(token)


def reference_decode(payload: bytes) -> tuple | str:
    """Return the decoded event fields, or the rejection reason if the payload is invalid."""
    if not payload:
        return "EMPTY"
    try:
        fields = json.loads(payload.decode(), parse_constant=refuse)
    except UnicodeDecodeError:
        return "BAD_ENCODING"
    except ValueError:
        return "NOT_AN_OBJECT"
    if not isinstance(fields, dict):
        return "NOT_AN_OBJECT"
    *names, zone, count, speed, occupancy, time = (
        fields.get(name) for name in schemas.EVENT_FIELDS
    )
    try:
        time = datetime.fromisoformat(
            re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?", time, re.ASCII)[
                0
            ]
        )
    except (TypeError, ValueError):
        return "BAD_TIME"
    if not (isinstance(zone, str) and 1 <= len(zone) <= 60):
        return "BAD_ZONE"
    field_checks = [
        *(name is None or isinstance(name, str) for name in names),
        count is None or (type(count) is int and -(2**63) <= count < 2**63),
        *(
            number is None or (type(number) in (int, float) and math.isfinite(number))
            for number in (speed, occupancy)
        ),
    ]
    if not all(field_checks):
        return "BAD_FIELD"
    return (
        *names,
        zone,
        count,
        *(None if number is None else float(number) for number in (speed, occupancy)),
        time,
    )


def assert_decode_matches_reference(spark, payloads):
    for row in decode(messages(spark, payloads)).collect():
        actual = row.reason or tuple(row[name] for name in schemas.EVENT_FIELDS)
        assert actual == reference_decode(row.payload), row.payload


def test_payloads_get_expected_rejection_reasons(spark):
    messages_df = messages(spark, [payload for payload, _ in made_up.PAYLOADS])
    reasons = dict(enumerate(reason for _, reason in made_up.PAYLOADS))
    assert dict(decode(messages_df).select("msg_offset", "reason").collect()) == reasons
    rejected = {offset: reason for offset, reason in reasons.items() if reason}
    assert (
        dict(find_malformed_rows(messages_df).select("msg_offset", "reason").collect())
        == rejected
    )
    assert parse_valid_events(messages_df).count() == len(reasons) - len(rejected)


def test_decode_matches_strict_json_parser_on_fuzzed_payloads(spark):
    # Fuzz synthetic events with random byte edits.
    rng = random.Random(3)
    fragments = [bytes([byte]) for byte in b'"\\{}[],: \t\n0129.-+eEuT\x00\x7f\xc3'] + [
        b"",
        b"null",
        b'\\"',
        "é".encode(),
    ]
    valid_payloads = [
        text.encode() for text, reason in made_up.PAYLOADS if reason is None
    ]

    def make_fuzzed_payload() -> bytes:
        payload = rng.choice([valid_payloads[0], rng.choice(valid_payloads)])
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(payload))
            payload = (
                payload[:pos]
                + rng.choice(fragments)
                + payload[pos + rng.choice([0, 1, 1, 4]) :]
            )
        return payload

    assert_decode_matches_reference(
        spark, [make_fuzzed_payload() for _ in range(20_000)]
    )


def test_accepts_only_valid_dates_and_times(spark):
    dates = [
        f"{year}-{month:02}-{day:02}"
        for year in (1900, 2000, 2026)
        for month in range(14)
        for day in range(33)
    ]
    times = ["00:00:00", "23:59:59.9", "24:00:00", "12:60:00", "12:00:60", "12:00:00."]
    timestamps = [
        f"{day}T12:00:00" for day in (*dates, "0001-01-01", "1582-10-10", "9999-12-31")
    ]
    timestamps += [f"2026-02-02T{time}" for time in times]
    assert_decode_matches_reference(
        spark,
        [made_up.make_event_json(event_time=timestamp) for timestamp in timestamps],
    )


def test_common_json_formats_use_fast_path(spark):
    default_json = made_up.make_event_json()
    payloads = [
        default_json,
        default_json.replace(": ", ":"),
        made_up.make_event_json(zone="Pré", sensor_id=None),
    ]
    assert messages(spark, payloads).filter(
        is_canonical_event(col("payload").cast("string"))
    ).count() == len(payloads)


_names = st.none() | st.text()
_numbers = st.none() | st.floats(allow_nan=False, allow_infinity=False)
_counts = st.none() | st.integers(-(2**63), 2**63 - 1)
_zones = st.text(min_size=1, max_size=60)
_events = st.tuples(
    _names, _names, _names, _zones, _counts, _numbers, _numbers, st.datetimes()
)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(events=st.lists(_events, min_size=30, max_size=30))
def test_encode_decode_round_trip(spark, events):
    encoded_df = made_up.make_df(spark, schemas.EVENT, events).select(
        event_to_json().alias("payload")
    )
    assert [
        tuple(row) for row in parse_valid_events(encoded_df).drop("payload").collect()
    ] == events


def test_published_messages_contain_every_reading(spark, odd_archive):
    def to_json_value(value):
        if isinstance(value, datetime):
            return value.isoformat()
        return None if isinstance(value, float) and not math.isfinite(value) else value

    published_rows = publish_readings(spark, odd_archive).collect()
    for payload, *fields in published_rows:
        assert "\n" not in payload
        assert list(json.loads(payload, parse_constant=refuse).items()) == list(
            zip(schemas.EVENT_FIELDS, fields)
        )
    source_rows = (
        load_readings(spark, odd_archive).select(*schemas.EVENT_FIELDS).collect()
    )
    assert_same_rows(
        [row[1:] for row in published_rows],
        [map(to_json_value, row) for row in source_rows],
    )


def test_oversized_fields_do_not_invalidate_event(spark):
    # Synthetic JSON members far beyond typical parser limits, paired with the expected rejection reason or None.
    members = [
        ('"extra": ' + "[" * 5_000 + "]" * 5_000, None),
        ('"extra": ' + "[" * 5_000 + "]" * 4_999, "NOT_AN_OBJECT"),
        ('"extra": ' + "7" * 1_200, None),
        ('"' + "n\N{VERTICAL TRAFFIC LIGHT}" * 60_000 + '": 1', None),
        ('"' + "n" * 60_000 + '\\x": 1', "NOT_AN_OBJECT"),
        ('"road_id": "' + "r" * 60_000 + '"', None),
        ('"average_speed": 0.' + "3" * 1_200, None),
        ('"average_speed": 1' + "0" * 400, "BAD_FIELD"),
    ]
    payloads = [
        f"{made_up.make_event_json()[:-1]}, {member}}}" for member, _ in members
    ]
    decoded = decode(messages(spark, payloads)).orderBy("msg_offset").collect()
    assert [row.reason for row in decoded] == [reason for _, reason in members]
    assert len(decoded[5].road_id) == 60_000 and decoded[6].average_speed == 1 / 3
