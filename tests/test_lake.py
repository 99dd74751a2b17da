"""Test reading, compacting and repairing the raw lake."""

from __future__ import annotations

from datetime import date

import pytest

from roadtally import schemas
from roadtally.plans import compaction
from roadtally.plans.event_table import EventTable
from tests import made_up
from tests.comparing import assert_same_rows
from tests.made_up import at, make_event_json
from tests.storage import list_data_files

MONDAY = date(2026, 2, 2)
TUESDAY = date(2026, 2, 3)


@pytest.fixture
def raw(tmp_path) -> str:
    # Synthetic data; the last line of the first partition is intentionally truncated.
    return made_up.write_lake(
        tmp_path / "lake",
        {
            (MONDAY, "02"): [
                *(make_event_json(vehicle_count=count) for count in range(40)),
                make_event_json()[:50],
            ],
            (MONDAY, "2"): [make_event_json()],
            (TUESDAY, "02"): [make_event_json()],
        },
    )


def test_compaction_splits_large_partitions_and_is_idempotent(spark, tmp_path, raw):
    target = str(tmp_path / "compacted")
    quarantine = str(tmp_path / "quarantine")
    for batch_bytes in (compaction.MAX_BYTES_PER_BATCH, 1):
        assert (
            compaction.compact(
                spark,
                raw,
                target,
                quarantine,
                events_per_file=10,
                bytes_at_once=batch_bytes,
            )
            == 42
        )
    assert compaction.compact(spark, raw, target, quarantine, dates=[TUESDAY]) == 1
    partition_stats = compaction.describe_folders(
        compaction.compacted_lake_table(spark, target)
    ).collect()
    assert {(row.event_count, row.file_count > 1) for row in partition_stats} == {
        (40, True),
        (1, False),
    }
    assert compaction.quarantined_lines_table(spark, quarantine).read().collect() == [
        (MONDAY, "02", make_event_json()[:50], "NOT_AN_OBJECT")
    ]


def test_replay_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    payloads = [
        make_event_json(),
        make_event_json(sensor_id="kept"),
        make_event_json(event_time=at(days=1)),
    ]
    lines = [
        (MONDAY, "Old_Town", "a", line_number, payload)
        for line_number, payload in enumerate(payloads, start=1)
    ]
    replay_rows = made_up.make_message_rows(
        [make_event_json(vehicle_count=None), make_event_json(sensor_id="lost")]
    )
    event_table = EventTable(spark, str(tmp_path / "events"))
    event_table.build(made_up.make_df(spark, schemas.ARCHIVE["lake_lines"], lines))
    tuesday_files = list_data_files(tmp_path / "events" / f"event_date={TUESDAY}")
    for _ in range(2):
        event_table.merge_replay(made_up.make_df(spark, schemas.MESSAGE, replay_rows))
    assert_same_rows(
        event_table.read().select("sensor_id", "vehicle_count", "merge_action"),
        [
            ("s1", None, "REPLACED"),
            ("kept", 10, "KEPT"),
            ("s1", 10, "KEPT"),
            ("lost", 10, "INSERTED"),
        ],
    )
    assert (
        list_data_files(tmp_path / "events" / f"event_date={TUESDAY}")
        == tuesday_files
        != set()
    )
