"""Classify each stored reading as kept for the clean archive or dropped with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from roadtally.functions.clock import intervals_since_epoch
from roadtally.functions.measures import AVG_COLUMN_NAMES
from roadtally.operators import series, validation
from roadtally.operators.keyed import KeyFilter
from roadtally.operators.sensors import stuck_runs
from roadtally.session import materialize

VERDICTS = SUPERSEDED, INCOMPLETE, IMPOSSIBLE, STUCK, KEPT = (
    "superseded",
    "incomplete",
    "impossible",
    "stuck",
    "kept",
)

_REQUIRED_COLUMNS = ("sensor_id", "road_id", "zone", "event_time")


def classify_readings(readings: DataFrame, road_types: DataFrame) -> DataFrame:
    """Return all rows unchanged, adding the first ``verdict`` that applies.

    A row is superseded if a duplicate or later version of its event replaces it, incomplete if its sensor, road, zone
    or time is null, impossible if a measure is out of range, and stuck if it belongs to a run of six or more readings
    with identical measures among its sensor's remaining readings.

    Only rows that may be dropped are materialized, so selecting the dropped rows doesn't rescan ``readings``. Each use
    of the kept rows does, so ``readings`` must be deterministic.
    """
    verdict = (
        when(~col("is_last"), SUPERSEDED)
        .when(greatest(*map(isnull, _REQUIRED_COLUMNS)), INCOMPLETE)
        .when(greatest(*validation.RANGE_FLAGS), IMPOSSIBLE)
    )
    flagged = validation.flag_out_of_range(_flag_latest_versions(readings), road_types)
    return _classify_stuck_readings(
        flagged.select(*readings.columns, verdict.alias("verdict"))
    )


def _flag_latest_versions(readings: DataFrame) -> DataFrame:
    """Add ``is_last``, which is true for exactly one row of each event."""
    candidates, unique_readings = validation.split_multi_version_candidates(readings)
    # Row IDs distinguish exact duplicates. Materialize them so that a task retry can't change them.
    with_row_ids = materialize(
        candidates.withColumn("row", monotonically_increasing_id())
    )
    versions = with_row_ids.select(
        "sensor_id", "event_time", "received_at", "reading_id", "row"
    )
    latest = validation.get_latest_versions(versions).select(
        "row", lit(True).alias("is_last")
    )
    flagged = with_row_ids.join(latest, "row", "left").select(
        *readings.columns, isnotnull("is_last").alias("is_last")
    )
    return materialize(flagged).unionByName(
        unique_readings.withColumn("is_last", lit(True))
    )


def _classify_stuck_readings(readings: DataFrame) -> DataFrame:
    """Classify rows that have no verdict yet as stuck or kept.

    Only readings that match a stuck run's sensor and measures can belong to one. These candidates are unioned with the
    runs, and the latest run's end time is forward-filled per sensor. The scan that finds the candidates also selects
    the dropped rows.
    """
    is_dropped = isnotnull("verdict")
    run_keys = ["sensor_id", *AVG_COLUMN_NAMES]
    remaining = readings.filter(~is_dropped)
    runs = stuck_runs(remaining, few_copies=True, with_measures=True)
    runs = materialize(
        runs.select(*run_keys, col("first_time").alias("event_time"), "last_time")
    )
    run_filter = KeyFilter(runs, run_keys)
    drop_candidates = materialize(run_filter.passed(readings, also=is_dropped))
    timeline = drop_candidates.filter(~is_dropped).unionByName(
        runs, allowMissingColumns=True
    )
    timeline = timeline.withColumn("is_reading", isnull("last_time"))
    block = intervals_since_epoch(col("event_time"), series.BLOCK)
    classified = (
        series.forward_fill(
            timeline, ["sensor_id"], block, ["event_time", "is_reading"], "last_time"
        )
        .filter("is_reading")
        .withColumn(
            "verdict",
            when(col("event_time") <= col("last_time"), STUCK).otherwise(KEPT),
        )
    )
    clean_readings = run_filter.refused(remaining).withColumn("verdict", lit(KEPT))
    return (
        drop_candidates.filter(is_dropped)
        .unionByName(materialize(classified.select(*readings.columns)))
        .unionByName(clean_readings)
    )
