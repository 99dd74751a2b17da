"""Synthetic test data builders. None of the data is real, and malformed payloads are intentional."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from roadtally import schemas

NOON = datetime(2026, 2, 2, 12)
MIN_TIMESTAMP = datetime.min
NAN, INF = math.nan, math.inf

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(minutes: float = 0, **more: float) -> datetime:
    """Return the timestamp at the given offset from ``NOON``, which falls on a Monday."""
    return NOON + timedelta(minutes=minutes, **more)


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Missing dict keys become nulls."""
    fields = [field.split() for field in schema.split(", ")]
    names = [name for name, _ in fields]
    records = [
        row if isinstance(row, Mapping) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from dicts or tuples."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_event(**overrides) -> dict:
    """Build an event from valid defaults, with ``overrides`` applied."""
    defaults = {
        "sensor_id": "s1",
        "road_id": "Mill Road",
        "road_type": "Street",
        "zone": "Old Town",
        "vehicle_count": 10,
        "average_speed": 30.0,
        "occupancy_rate": 40.0,
        "event_time": NOON,
    }
    return {**defaults, **overrides}


def make_reading_rows(overrides: Iterable[Mapping], first_id: int = 1) -> list[dict]:
    """Build one reading per entry in ``overrides``, defaulting to sequential IDs and no arrival delay."""
    rows = [make_event(**override) for override in overrides]
    return [
        {
            "reading_id": first_id + index,
            "received_at": row["event_time"] or NOON,
            **row,
        }
        for index, row in enumerate(rows)
    ]


def readings(spark: SparkSession, overrides: Iterable[Mapping]) -> DataFrame:
    """Build a readings DataFrame using :func:`make_reading_rows`."""
    return make_df(spark, schemas.READING, make_reading_rows(overrides))


def make_event_json(**overrides) -> str:
    """Serialize the default event to JSON, with ``overrides`` applied."""
    return json.dumps(make_event(**overrides), default=datetime.isoformat)


def make_message_rows(
    payloads: Iterable[str | bytes | None], first_offset: int = 0, **overrides
) -> list[dict]:
    """Build messages with consecutive offsets in a single partition."""
    return [
        {
            "msg_partition": 0,
            "msg_offset": first_offset + index,
            "broker_time": NOON,
            "payload": payload.encode() if isinstance(payload, str) else payload,
            **overrides,
        }
        for index, payload in enumerate(payloads)
    ]


def add_parquet_file(
    directory: Path, schema: str, rows: Iterable[Mapping | tuple]
) -> None:
    """Atomically add a Parquet file to a streaming source directory."""
    directory.mkdir(parents=True, exist_ok=True)
    temp_path = directory / ".incoming"
    pq.write_table(make_arrow_table(schema, rows), temp_path)
    temp_path.rename(directory / f"part-{len(list(directory.iterdir()))}.parquet")


def write_lake(root: Path, partitions: Mapping[tuple[date, str], Iterable[str]]) -> str:
    """Write a raw lake with one JSON Lines file per (date, zone) partition."""
    for (day, zone), lines in partitions.items():
        partition_dir = root / f"date={day}" / f"zone={zone}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "events.jsonl").write_text(
            "".join(f"{line}\n" for line in lines)
        )
    return str(root)


def write_archive(root: Path, tables: Mapping[str, Iterable[Mapping | tuple]]) -> str:
    """Write an archive directory. Tables missing from ``tables`` are written empty."""
    for name, schema in schemas.ARCHIVE.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            root / f"{name}.parquet",
            row_group_size=500,
        )
    return str(root)


def _event_json_with_raw_field(name: str, raw_value: str) -> str:
    return f'{make_event_json()[:-1]}, "{name}": {raw_value}}}'


# Synthetic payloads paired with the expected rejection reason, or None for a valid event.
PAYLOADS: list[tuple[str | bytes | None, str | None]] = [
    (make_event_json(), None),
    (f" \t{make_event_json()}\r ", None),
    ('{"zone":"7","event_time":"2026-02-02T12:00:00.5"}', None),
    ('{"\\u007aone":"a\\u0022 b\\\\","event_time":"2026-02-02T12:00:00"}', None),
    (make_event_json(road_id='the "High" Road, {really}: NaN', sensor_id=""), None),
    (make_event_json(zone="\N{VERTICAL TRAFFIC LIGHT}" * 60), None),
    (make_event_json(zone=" ", road_type=" padded "), None),
    (
        make_event_json(average_speed=42, occupancy_rate=-1e-7, vehicle_count=-(2**40)),
        None,
    ),
    (make_event_json(event_time="2024-02-29T23:59:59.999999"), None),
    (make_event_json(event_time="2026-03-29T02:30:00"), None),
    (make_event_json(event_time=MIN_TIMESTAMP), None),
    (make_event_json(end=1, items=[1], error="none", Zone=5), None),
    (_event_json_with_raw_field("extra", '{"zone": 1, "zone": [2, {"end": 1}]}'), None),
    (_event_json_with_raw_field("average_speed", "1.5E1"), None),
    (_event_json_with_raw_field("road_id", "null"), None),
    (
        '{"vehicle_count": "many", "zone": {"a": 1, "a": 2}, ' + make_event_json()[1:],
        None,
    ),
    (None, "EMPTY"),
    ("", "EMPTY"),
    (make_event_json().encode().replace(b"Mill", b"M\xe9ll"), "BAD_ENCODING"),
    (b"\xed\xa0\x80", "BAD_ENCODING"),
    (" ", "NOT_AN_OBJECT"),
    (f"\ufeff{make_event_json()}", "NOT_AN_OBJECT"),
    ("null", "NOT_AN_OBJECT"),
    ("17", "NOT_AN_OBJECT"),
    ('""', "NOT_AN_OBJECT"),
    ("link check", "NOT_AN_OBJECT"),
    ("[]", "NOT_AN_OBJECT"),
    (f"[{make_event_json()}]", "NOT_AN_OBJECT"),
    (make_event_json()[:-1], "NOT_AN_OBJECT"),
    (make_event_json()[:40] + make_event_json(), "NOT_AN_OBJECT"),
    (make_event_json() + make_event_json(), "NOT_AN_OBJECT"),
    (f"{make_event_json()},{make_event_json()}", "NOT_AN_OBJECT"),
    (make_event_json() + " x", "NOT_AN_OBJECT"),
    (make_event_json() + "}", "NOT_AN_OBJECT"),
    (make_event_json() + ',{"end":""}]}', "NOT_AN_OBJECT"),
    (make_event_json() + '],"more":[1', "NOT_AN_OBJECT"),
    (make_event_json()[:-1] + ",}", "NOT_AN_OBJECT"),
    (make_event_json().replace('"', "'"), "NOT_AN_OBJECT"),
    (make_event_json().replace("Mill", "Mi\tll"), "NOT_AN_OBJECT"),
    (make_event_json(average_speed=NAN), "NOT_AN_OBJECT"),
    (make_event_json(extra=[-INF]), "NOT_AN_OBJECT"),
    (_event_json_with_raw_field("vehicle_count", "01"), "NOT_AN_OBJECT"),
    (_event_json_with_raw_field("extra", '"\\x"'), "NOT_AN_OBJECT"),
    ("{}", "BAD_TIME"),
    (make_event_json(event_time=None, zone=None), "BAD_TIME"),
    (make_event_json(event_time=1770033600), "BAD_TIME"),
    (make_event_json(event_time="2026-02-30T12:00:00"), "BAD_TIME"),
    (make_event_json(event_time="2026-02-02T24:00:00"), "BAD_TIME"),
    (make_event_json(event_time="2026-02-02T12:00:60"), "BAD_TIME"),
    (make_event_json(event_time="2026-02-02 12:00:00"), "BAD_TIME"),
    (make_event_json(event_time="2026-02-02T12:00:00Z"), "BAD_TIME"),
    (make_event_json(event_time="2026-02-02T12:00:00\n"), "BAD_TIME"),
    (make_event_json(event_time="2026-02-02T12:00:00.1234567"), "BAD_TIME"),
    (make_event_json(event_time="0000-01-01T00:00:00"), "BAD_TIME"),
    (make_event_json(zone=""), "BAD_ZONE"),
    (make_event_json(zone=7, vehicle_count="7"), "BAD_ZONE"),
    (make_event_json(zone="z" * 61), "BAD_ZONE"),
    (_event_json_with_raw_field("zone", "null"), "BAD_ZONE"),
    (make_event_json(sensor_id=12), "BAD_FIELD"),
    (make_event_json(road_type=["Street"]), "BAD_FIELD"),
    (make_event_json(road_id=True), "BAD_FIELD"),
    (make_event_json(vehicle_count=3.0), "BAD_FIELD"),
    (make_event_json(vehicle_count="3"), "BAD_FIELD"),
    (make_event_json(vehicle_count=2**63), "BAD_FIELD"),
    (make_event_json(average_speed="NaN"), "BAD_FIELD"),
    (make_event_json(occupancy_rate=False), "BAD_FIELD"),
    (_event_json_with_raw_field("vehicle_count", "1e2"), "BAD_FIELD"),
    (_event_json_with_raw_field("average_speed", "1e999"), "BAD_FIELD"),
]

# Zone names that collide easily or are problematic as partition directory names.
EDGE_CASE_ZONES = [
    "Old Town",
    "Old_Town",
    "old town ",
    "02",
    "2",
    "Pré/Quai=1 5%",
    "__HIVE_DEFAULT_PARTITION__",
    "a\0b",
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate small archive tables with many ties, boundary values, nulls, duplicates and edge-case names."""
    rng = random.Random(seed)
    zones = [
        *EDGE_CASE_ZONES[:1] * 6,
        *EDGE_CASE_ZONES[3:5] * 4,
        *EDGE_CASE_ZONES,
        "",
        None,
    ]
    roads = [
        *["Ring"] * 6,
        "Mill Road",
        "mill road",
        "02",
        'L\'"Allée", ' + "x" * 1200,
        "",
        None,
    ]
    road_types = [*["Street", "Lane"] * 4, "Closed", "STREET", "", None]
    sensor_ids = [*["hot"] * 4, "a", "b", "B", "c", "", "unlisted", None]
    occupancies = [
        0.0,
        5.0,
        19.996,
        20.0,
        50.0,
        50.01,
        70.0,
        80.0,
        80.004,
        85.0,
        90.0,
        95.0,
        100.0,
    ]
    speeds = [
        0.0,
        0.1,
        1.0,
        2.0,
        4.0,
        8.0,
        12.5,
        25.0,
        30.0,
        40.0,
        50.0,
        80.0,
        80.004,
        160.0,
    ]
    invalid_values = [None, NAN, INF, -INF, -1.0, 255.0]
    # Cover two midnights a week apart, the spring DST transition in Paris, and the Unix epoch.
    evenings = [datetime(2026, 1, 30, 22), datetime(2026, 2, 6, 22)]
    start_times = [*evenings * 3, datetime(2026, 3, 29), datetime(1969, 12, 31, 22)]

    def random_measure(valid_values: list[float]) -> float | None:
        return rng.choice(invalid_values if rng.random() < 0.08 else valid_values)

    def random_event() -> dict:
        jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1, 250_000]))
        return {
            "sensor_id": rng.choice(sensor_ids),
            "road_id": rng.choice(roads),
            "road_type": rng.choice(road_types),
            "zone": rng.choice(zones),
            "vehicle_count": rng.choice([None, -1, 0, 1, 7, 14, 15, 32, 2**40]),
            "average_speed": random_measure(speeds),
            "occupancy_rate": random_measure(occupancies),
            "event_time": rng.choice(start_times)
            + timedelta(minutes=5 * rng.randrange(48))
            + jitter,
        }

    reading_rows = []
    for index in range(2_500):
        row = random_event()
        delay = timedelta(
            seconds=rng.choice(
                [0, 1, 30, 300, 600, 600, -600, 601, -601, 90_000, rng.random()]
            )
        )
        arrival = max(row["event_time"], datetime(2026, 1, 1)) + delay
        if row["sensor_id"] == "a" and rng.random() < 0.9:
            row.update(vehicle_count=None, average_speed=NAN, occupancy_rate=85.0)
        if rng.random() < 0.03:
            row["event_time"] = None
        reading_rows += [
            {**row, "reading_id": index * 7919 % 2503, "received_at": arrival}
        ] * rng.choice([1, 1, 1, 2])
    reading_rows += make_reading_rows(
        [{"event_time": MIN_TIMESTAMP, "received_at": at(days=90)}], first_id=9_000
    )

    json_events = [
        json.dumps(
            random_event(), default=datetime.isoformat, ensure_ascii=rng.random() < 0.5
        )
        for _ in range(250)
    ]
    payloads = rng.choices(json_events, k=300) + [payload for payload, _ in PAYLOADS]
    topic_start = datetime(2026, 2, 12, 23)
    messages = [
        {
            **row,
            "msg_partition": rng.randrange(3),
            "broker_time": topic_start + timedelta(minutes=minutes),
        }
        for row in make_message_rows(payloads)
        for minutes in [row["msg_offset"] // 3 + rng.randrange(-5, 5)]
    ]
    line_texts = rng.choices(json_events, k=300) + [
        text for text, _ in PAYLOADS if isinstance(text, str)
    ]
    lines = [
        (
            rng.choice(start_times).date(),
            rng.choice([*EDGE_CASE_ZONES[:6], ""]),
            rng.choice("abc"),
            line_number,
            text,
        )
        for line_number, text in enumerate(
            rng.sample(line_texts, len(line_texts)), start=1
        )
    ]
    lines += [
        (MIN_TIMESTAMP.date(), zone, "a", 1, bom + make_event_json())
        for zone, bom in [("1", ""), ("2", "\ufeff")]
    ]

    run_times = [
        datetime(2026, 1, day, hour) for day in (1, 2, 4) for hour in (6, 12, 18)
    ]
    metrics = [*occupancies, *invalid_values, 1.005, 0.285, -2.675, 80.005, 29.995]

    def make_history(keys: list[tuple], make_values) -> list[tuple]:
        sampled_runs = [run for run in run_times if rng.random() < 0.8]
        return [
            (*key, *make_values(), run.date(), run)
            for run in sampled_runs
            for key in keys
            if rng.random() < 0.8
        ]

    zone_keys = [(zone,) for zone in (*EDGE_CASE_ZONES, "", "z" * 300, None)]
    road_keys = [
        (road, road_type)
        for road in dict.fromkeys(roads)
        for road_type in ("Street", "", "7", "%" * 100, None)
    ]
    install_times = [
        None,
        *(
            start + timedelta(minutes=minutes)
            for start in start_times
            for minutes in (0, 60, 125)
        ),
    ]
    return {
        "sensor_readings": reading_rows,
        "topic_messages": messages,
        "lake_lines": lines,
        "processed_traffic": make_history(zone_keys, lambda: rng.choices(metrics, k=2)),
        "processed_speed": make_history(road_keys, lambda: [rng.choice(metrics)]),
        "processed_congestion": make_history(
            zone_keys, lambda: [rng.choice(metrics), 2**33, rng.choice(["LOW", "HIGH"])]
        ),
        "sensors": [
            (sensor, rng.choice(roads), rng.choice(zones), rng.choice(install_times))
            for sensor in rng.choices(["hot", "a", "b", "c", "", "silent"], k=24)
        ],
        "roads": [
            ("Ring", "Lane"),
            ("Mill Road", "Street"),
            ("02", "Track"),
            ("Unused", "Street"),
        ],
        "zones": [("Old Town",), ("02",), ("2",), ("Nowhere",)],
        "road_types": [("Street", 40, 32), ("Lane", 25, 14), ("Closed", 0, 0)],
        "speed_regimes": [
            ("Street", 0.0, 25.0, 40.0),
            ("Street", 70.0, 12.5, 30.0),
            ("Street", 90.0, 2.0, 12.5),
            ("Lane", 70.0, 8.0, 25.0),
        ],
    }
