"""Queries that validate, clean and enrich the stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtally.operators import audits, registry, validation
from roadtally.operators.verdicts import VERDICTS
from roadtally.plans import cleaning
from roadtally.plans.curation import CuratedArchive
from roadtally.plans.rollup import DailyZoneFigures
from roadtally.queries.sql_parts import HAS_OCCUPANCY, HAS_SPEED, ZONE, finite_mean
from roadtally.session import new_scratch_path
from roadtally.sources.archive import load, load_readings


def range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the readings into valid and out-of-range rows, and return the quarantined rows with their flags.

    A reading is out of range if its occupancy is outside 0 to 100, its speed is negative or non-finite, or its vehicle
    count is negative or exceeds the road type's capacity.
    """
    _, quarantined_df = cleaning.split_by_range(
        load_readings(spark, data_dir),
        load(spark, data_dir, "road_types"),
        new_scratch_path(spark, "range-check"),
    )
    return quarantined_df.select(
        "reading_id", "sensor_id", "road_type", *validation.RANGE_FLAGS
    )


OUT_OF_RANGE_SQL = f"""
SELECT reading_id, sensor_id, road_type,
       coalesce(isnan(occupancy_rate) OR NOT ({HAS_OCCUPANCY}), false) AS bad_occupancy,
       coalesce(NOT ({HAS_SPEED}), false) AS bad_speed,
       coalesce(vehicle_count < 0 OR vehicle_count > capacity, false) AS bad_count
FROM sensor_readings LEFT JOIN road_types USING (road_type) WHERE bad_occupancy OR bad_speed OR bad_count
"""


def road_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its road type's speed limit and capacity, its utilisation and an over-limit flag.

    A missing road type falls back to the one in the ``roads`` table. No readings are dropped.
    """
    enriched = validation.enrich(
        load_readings(spark, data_dir),
        load(spark, data_dir, "roads"),
        load(spark, data_dir, "road_types"),
    )
    return enriched.select(
        "reading_id",
        "road_id",
        "road_type",
        "max_speed",
        "capacity",
        "utilisation",
        "over_limit",
    )


ENRICHED_READINGS_SQL = """
SELECT reading_id, r.road_id, coalesce(r.road_type, l.road_type) AS road_type, max_speed, capacity,
       vehicle_count / nullif(capacity, 0) AS utilisation,
       CASE WHEN isfinite(average_speed) THEN average_speed > max_speed END AS over_limit
FROM sensor_readings r LEFT JOIN roads l ON l.road_id = r.road_id
     LEFT JOIN road_types t ON t.road_type = coalesce(r.road_type, l.road_type)
"""


def speed_regime_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each reading's speed against the expected range for its road type and occupancy.

    ``verdict`` is TOO_SLOW, TOO_FAST or WITHIN. It is NO_REGIME if no regime matches, and NO_SPEED if the speed is null
    or non-finite.
    """
    validated_df = validation.validate_speeds(
        load_readings(spark, data_dir), load(spark, data_dir, "speed_regimes")
    )
    return validated_df.select(
        "reading_id", "sensor_id", "speed_min", "speed_max", "verdict"
    )


SPEED_VERDICTS_SQL = f"""
SELECT reading_id, sensor_id, speed_min, speed_max,
       CASE WHEN speed_min IS NULL THEN 'NO_REGIME'
            WHEN NOT coalesce(isfinite(average_speed), false) THEN 'NO_SPEED'
            WHEN average_speed < speed_min THEN 'TOO_SLOW'
            WHEN average_speed > speed_max THEN 'TOO_FAST' ELSE 'WITHIN' END AS verdict
FROM (SELECT *, CASE WHEN {HAS_OCCUPANCY} THEN occupancy_rate END AS occupancy FROM sensor_readings) r
     ASOF LEFT JOIN speed_regimes g ON r.road_type = g.road_type AND r.occupancy >= g.occupancy_from
"""


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings that were resent, corrected or stored twice, then write and return the result.

    The deduplication key is sensor and event time. The most recently received row is kept, without merging in fields
    from earlier versions.
    """
    return cleaning.write_latest_versions(
        load_readings(spark, data_dir), new_scratch_path(spark, "last-versions")
    )


LAST_VERSIONS_SQL = """
SELECT *, count(*) OVER event AS version_count FROM sensor_readings
WINDOW event AS (PARTITION BY sensor_id, event_time, if(sensor_id IS NULL OR event_time IS NULL, reading_id, NULL))
QUALIFY row_number() OVER (event ORDER BY received_at DESC, reading_id DESC) = 1
"""


def late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily zone metrics from on-time readings, apply late-arriving readings, and return the restatements.

    Returns one row per day and zone with a reading received after its event date, showing the original and restated
    reading count and congestion rate.
    """
    readings = load_readings(spark, data_dir)
    daily_rollup = DailyZoneFigures(spark, new_scratch_path(spark, "daily-figures"))
    daily_rollup.add(readings.filter(~daily_rollup.is_late()), "punctual")
    daily_rollup.add(readings.filter(daily_rollup.is_late()), "late")
    return daily_rollup.restatements()


RESTATEMENTS_SQL = f"""
SELECT CAST(event_time AS DATE) AS event_date, {ZONE} AS zone, count(*) FILTER (NOT late) AS first_count,
       avg(occupancy_rate) FILTER (NOT late AND isfinite(occupancy_rate)) AS first_rate,
       count(*) AS final_count, {finite_mean("occupancy_rate")} AS final_rate
FROM (SELECT *, CAST(received_at AS DATE) > CAST(event_time AS DATE) AS late FROM sensor_readings)
GROUP BY 1, 2 HAVING bool_or(late)
"""


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival lag of readings per day and zone.

    The exact percentiles, in seconds, help size streaming watermarks. A reading is late if its lag exceeds ten minutes,
    and early if its lag is negative, which means the sensor's clock is ahead.
    """
    return audits.compute_arrival_lags(load_readings(spark, data_dir))


ARRIVAL_LAGS_SQL = f"""
SELECT CAST(received_at AS DATE) AS received_date, {ZONE} AS zone, count(*) AS reading_count,
       count(*) FILTER (wait > 600) AS late_count, count(*) FILTER (wait < 0) AS early_count,
       list_sort(list(wait))[(count(*) + 1) // 2] AS median_lag,
       list_sort(list(wait))[(count(*) * 95 + 99) // 100] AS p95_lag, max(wait) AS max_lag
FROM (SELECT *, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS wait FROM sensor_readings)
WHERE event_time IS NOT NULL GROUP BY 1, 2
"""


def zone_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reported zone names against the ``zones`` table to find spellings that split a zone across several keys.

    Returns one row per spelling, with the number of readings and sensors that use it.
    """
    return registry.match_zone_spellings(
        load_readings(spark, data_dir), load(spark, data_dir, "zones")
    )


ZONE_SPELLINGS_SQL = r"""
WITH sent AS (
    SELECT zone, count(*) AS reading_count, count(DISTINCT sensor_id) AS sensor_count
    FROM sensor_readings WHERE zone IS NOT NULL GROUP BY zone),
matched AS (
    SELECT *, (SELECT list(z.zone) FROM zones z
               WHERE regexp_extract_all(lower(z.zone), '[\pL\pN]') = regexp_extract_all(lower(sent.zone), '[\pL\pN]')
              ) AS alike,
           (SELECT min(z.zone) FROM zones z WHERE replace(z.zone, ' ', '_') = replace(sent.zone, ' ', '_')) AS merged
    FROM sent)
SELECT zone, if(zone IN alike, zone, coalesce(merged, if(len(alike) = 1, alike[1], NULL))) AS official_zone,
       CASE WHEN zone IN alike THEN 'OFFICIAL' WHEN merged IS NOT NULL THEN 'MERGED' WHEN len(alike) = 1 THEN 'VARIANT'
            WHEN len(alike) > 1 THEN 'AMBIGUOUS' ELSE 'UNKNOWN' END AS verdict,
       merged IS NULL AND alike IS NOT NULL AS splits_zone, reading_count, sensor_count
FROM matched
"""


def curated_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the archive in one job, and report each zone's rejected row counts and raw versus clean congestion rate.

    Superseded, incomplete, out-of-range and stuck readings are quarantined. The metrics are computed from the two
    output tables.
    """
    curated = CuratedArchive(spark, new_scratch_path(spark, "curated"))
    return curated.rebuild(
        load_readings(spark, data_dir), load(spark, data_dir, "road_types")
    )


CURATION_BY_ZONE_SQL = f"""
WITH sifted AS MATERIALIZED (
    SELECT *, CASE
        WHEN row_number() OVER (
            PARTITION BY sensor_id, event_time, if(sensor_id IS NULL OR event_time IS NULL, reading_id, NULL)
            ORDER BY received_at DESC, reading_id DESC) > 1 THEN 'superseded'
        WHEN sensor_id IS NULL OR road_id IS NULL OR zone IS NULL OR event_time IS NULL THEN 'incomplete'
        WHEN vehicle_count < 0 OR vehicle_count > capacity OR average_speed < 0 OR NOT isfinite(average_speed)
             OR occupancy_rate NOT BETWEEN 0 AND 100 THEN 'impossible' END AS fault,
        row(vehicle_count, average_speed, occupancy_rate) AS measures,
        if(isfinite(occupancy_rate), occupancy_rate, NULL) AS rate
    FROM sensor_readings LEFT JOIN road_types USING (road_type)),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY fault, sensor_id ORDER BY event_time)
              - row_number() OVER (PARTITION BY fault, sensor_id, measures ORDER BY event_time) AS island
    FROM sifted),
judged AS (
    SELECT zone, rate, coalesce(
        fault, if(count(*) OVER (PARTITION BY fault, sensor_id, measures, island) >= 6, 'stuck', 'kept')) AS verdict
    FROM islands)
SELECT {ZONE} AS zone, {", ".join(f"count(*) FILTER (verdict = '{name}') AS {name}_count" for name in VERDICTS)},
       avg(rate) AS raw_rate, avg(rate) FILTER (verdict = 'kept') AS clean_rate
FROM judged GROUP BY 1
"""
