"""Test sketch estimates and samples against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from roadtally.functions.clock import timestamp_ntz_lit
from roadtally.operators import estimates
from roadtally.queries import estimates as queries
from roadtally.queries.sql_parts import HAS_OCCUPANCY, HAS_SPEED, ZONE, all_not_null
from roadtally.sources.archive import load_readings
from tests.comparing import assert_same_rows, connect_duckdb
from tests.made_up import NOON


@pytest.fixture(params=["sample_archive", "odd_archive", "empty_archive"])
def archive(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_sensor_counts_are_exact_at_low_cardinality(spark, archive):
    exact_sql = f"""
    WITH seen AS (SELECT {ZONE} AS zone, CAST(event_time AS DATE) AS day, sensor_id
                  FROM sensor_readings WHERE {all_not_null("sensor_id", "event_time")})
    SELECT *, (SELECT count(DISTINCT sensor_id) FROM seen
               WHERE seen.zone IS NOT DISTINCT FROM days.zone AND days.day - seen.day BETWEEN 0 AND 6)
    FROM (SELECT zone, day, count(*), count(DISTINCT sensor_id) FROM seen GROUP BY ALL) days"""
    assert_same_rows(
        queries.approx_active_sensors(spark, archive),
        connect_duckdb(archive).sql(exact_sql).fetchall(),
    )


def test_sensor_sketch_stays_compact_and_accurate_at_high_cardinality(spark):
    readings_df = spark.range(400_000).select(
        F.hex("id").alias("sensor_id"),
        lit("Docks").alias("zone"),
        timestamp_ntz_lit(NOON).alias("event_time"),
    )
    sketches_df = estimates.build_daily_sensor_sketches(readings_df)
    assert len(sketches_df.first().sensors) < 300_000
    assert estimates.estimate_active_sensors(
        sketches_df
    ).first().sensors_week == pytest.approx(400_000, rel=0.03)


def test_speed_quantile_rank_error_is_within_one_percent(spark, archive):
    speeds_sql = f"""
    SELECT {ZONE}, road_type, list_sort(list(average_speed)) FROM sensor_readings WHERE {HAS_SPEED} GROUP BY ALL"""
    exact = {
        (zone, road_type): speeds
        for zone, road_type, speeds in connect_duckdb(archive)
        .sql(speeds_sql)
        .fetchall()
    }
    actual = queries.approx_speed_quantiles(spark, archive).collect()
    assert len(actual) == len(exact)
    for zone, road_type, count, *quantiles in actual:
        speeds = exact[zone, road_type]
        assert count == len(speeds) and quantiles == sorted(quantiles)
        for probability, speed in zip((0.15, 0.5, 0.85), quantiles):
            assert speed in speeds
            assert bisect_left(speeds, speed) <= (probability + 0.01) * count + 1
            assert bisect_right(speeds, speed) >= (probability - 0.01) * count - 1


def test_congested_road_counts_are_exact_at_low_cardinality(spark, archive):
    exact_sql = """
    SELECT row_number() OVER (ORDER BY count(*) DESC, road_id) AS place, road_id, count(*), sum(count(*)) OVER ()
    FROM sensor_readings WHERE road_id IS NOT NULL AND occupancy_rate > 80 AND occupancy_rate <= 100
    GROUP BY road_id QUALIFY place <= 20"""
    assert_same_rows(
        queries.approx_congested_roads(spark, archive),
        connect_duckdb(archive).sql(exact_sql).fetchall(),
    )


def test_finds_heavy_hitters_when_roads_outnumber_counters(spark):
    road = when(col("id") % 3 == 0, "Ring").otherwise(F.hex("id")).alias("road_id")
    readings_df = spark.range(30_000).select(
        road, lit("Docks").alias("zone"), lit(90.0).alias("occupancy_rate")
    )
    top_roads = estimates.estimate_top_congested_roads(
        readings_df, counters=500
    ).collect()
    assert (
        len({row.road_id for row in top_roads}) == 20 and top_roads[0].road_id == "Ring"
    )
    for row in top_roads:
        assert (
            abs(row.estimated_count - (10_000 if row.road_id == "Ring" else 1))
            < 3.5 * 30_000 / 500
        )


def test_finds_top_roads_just_above_long_tail_with_exact_counts(spark):
    road = when(col("id") < 200, concat(lit("top"), col("id") % 20)).otherwise(
        F.hex(col("id") % 100_000)
    )
    columns = {"road_id": road, "zone": lit("Docks"), "occupancy_rate": lit(90.0)}
    top_roads_df = estimates.estimate_top_congested_roads(
        spark.range(300_200).withColumns(columns)
    ).drop("road_rank")
    assert_same_rows(
        top_roads_df, [(f"top{index}", 10, 300_200) for index in range(20)]
    )


def test_stratified_sample_is_representative_and_independent_of_row_order(
    spark, archive
):
    zone_stats_sql = f"""
    SELECT zone, list_sort(list(reading_id)), avg(occupancy_rate), stddev_pop(occupancy_rate)
    FROM (SELECT DISTINCT {ZONE} AS zone, reading_id, occupancy_rate FROM sensor_readings WHERE {HAS_OCCUPANCY})
    GROUP BY zone"""
    sample = queries.stratified_sample(spark, archive).collect()
    for zone, ids, mean, stddev in (
        connect_duckdb(archive).sql(zone_stats_sql).fetchall()
    ):
        zone_sample, size = [row for row in sample if row.zone == zone], min(
            len(ids), 200
        )
        assert sorted(row.draw_no for row in zone_sample) == list(range(1, size + 1))
        assert len({row.reading_id for row in zone_sample} & set(ids)) == size
        assert {(row.zone_size, row.weight) for row in zone_sample} == {
            (len(ids), len(ids) / size)
        }
        assert sum(row.occupancy_rate for row in zone_sample) / size == pytest.approx(
            mean, abs=0.35 * stddev + 1e-9
        )
        assert (
            size < 200
            or 60
            <= sum(row.reading_id < ids[len(ids) // 2] for row in zone_sample)
            <= 140
        )
    assert_same_rows(
        estimates.sample_zones(load_readings(spark, archive).repartition(5)), sample
    )
