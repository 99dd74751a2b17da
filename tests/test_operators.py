"""Test that operators that split skewed groups match the reference result for any block size."""

from __future__ import annotations

import itertools
import math
import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from roadtally import session
from roadtally.operators import (
    audits,
    components,
    correlation,
    percentiles,
    registry,
    road_series,
    sensors,
)
from roadtally.operators.keyed import with_group_aggregates
from roadtally.queries import ingest as ingest_queries
from roadtally.queries import roads as road_queries
from roadtally.queries import sensors as sensor_queries
from roadtally.sources.archive import load, load_readings
from tests import made_up
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import at
from tests.metering import metered

BLOCKWISE_QUERIES = {
    sensors.stuck_runs: sensor_queries.STUCK_RUNS_SQL,
    sensors.time_in_status: sensor_queries.TIME_IN_STATUS_SQL,
    sensors.slowdowns: sensor_queries.SLOWDOWNS_SQL,
    road_series.trailing_occupancy: road_queries.TRAILING_OCCUPANCY_SQL,
}


@pytest.mark.parametrize("minutes", [2, 30])
@pytest.mark.parametrize(
    "operator", BLOCKWISE_QUERIES, ids=lambda operator: operator.__name__
)
def test_results_are_independent_of_time_block_size(
    spark, odd_archive, operator, minutes
):
    result = operator(
        load_readings(spark, odd_archive), block=timedelta(minutes=minutes)
    )
    assert_matches_sql(result, BLOCKWISE_QUERIES[operator], odd_archive)


@pytest.mark.parametrize("block", [1, 16])
def test_offset_gaps_are_found_across_blocks(spark, odd_archive, block):
    gaps = audits.find_offset_gaps(load(spark, odd_archive, "topic_messages"), block)
    assert_matches_sql(gaps, ingest_queries.OFFSET_GAPS_SQL, odd_archive)


def test_lookup_above_broadcast_threshold_returns_same_rows(
    spark, odd_archive, monkeypatch
):
    monkeypatch.setattr(session, "BROADCAST_ROWS", 0)
    result = sensor_queries.sensor_registry_check(spark, odd_archive)
    assert_matches_sql(result, sensor_queries.REGISTRY_OUTCOMES_SQL, odd_archive)


def test_readings_outside_window_do_not_affect_trailing_mean(spark):
    burst_rows = [
        {"event_time": at(seconds=second), "occupancy_rate": 99.9 - second / 7}
        for second in range(300)
    ]
    readings = made_up.readings(
        spark, [*burst_rows, {"event_time": at(66), "occupancy_rate": 0.0}]
    )
    assert road_series.trailing_occupancy(readings).orderBy(desc("event_time")).first()[
        2:
    ] == (1, 0.0, 0)


@pytest.mark.parametrize("minutes", [2, 30, 60])
def test_skew_handling_produces_identical_trailing_means(spark, odd_archive, minutes):
    readings = load_readings(spark, odd_archive)
    result = road_series.trailing_occupancy(
        readings, block=timedelta(minutes=minutes), crowd=0
    )
    assert_matches_sql(result, road_queries.TRAILING_OCCUPANCY_SQL, odd_archive)
    assert sorted(result.collect()) == sorted(
        road_series.trailing_occupancy(readings).collect()
    )


@pytest.mark.parametrize("crowd", [0, 10, 1_000])
def test_trailing_window_spans_days_counts_duplicates_and_skips_invalid_rows(
    spark, crowd
):
    # Synthetic readings: every half hour for two days, each duplicated, plus a few intentionally invalid rows.
    valid_rows = [
        {"reading_id": step, "event_time": at(30 * step), "occupancy_rate": 90.0}
        for step in range(97)
    ]
    invalid_rows = [
        {"road_id": None},
        {"event_time": None},
        *({"occupancy_rate": r} for r in (None, made_up.NAN, 101.0)),
    ]
    readings = made_up.readings(
        spark, [*valid_rows, *valid_rows, *invalid_rows, {"road_id": ""}]
    )
    full_windows = [
        ("Mill Road", row["event_time"], 4, 90.0, 4) for row in valid_rows[1:]
    ]
    expected = [
        ("", at(0), 1, 40.0, 0),
        ("Mill Road", at(0), 2, 90.0, 2),
        *full_windows,
    ]
    assert_same_rows(road_series.trailing_occupancy(readings, crowd=crowd), expected)


def test_trailing_mean_shuffles_each_reading_about_once(spark, sample_archive):
    with metered(spark) as metrics:
        road_queries.rolling_road_occupancy(spark, sample_archive).collect()
    assert (
        0 < metrics.rows_shuffled < 1.1 * load_readings(spark, sample_archive).count()
    )


def test_readings_with_same_timestamp_are_aggregated_before_shuffle(spark):
    readings = spark.range(200_000).crossJoin(broadcast(made_up.readings(spark, [{}])))
    with metered(spark) as metrics:
        assert_same_rows(
            road_series.trailing_occupancy(readings),
            [("Mill Road", at(0), 200_000, 40.0, 0)],
        )
    assert metrics.rows_shuffled < 1_000


def test_synchronized_sensor_readings_are_aggregated_before_shuffle(spark):
    # Synthetic readings: 50 sensors on one road, all reporting every half hour.
    timestamps = [at(30 * step) for step in range(97)]
    readings = made_up.readings(
        spark,
        [
            {"sensor_id": str(n), "event_time": ts}
            for ts in timestamps
            for n in range(50)
        ],
    )
    expected = [
        ("Mill Road", ts, 50 if ts == at(0) else 100, 40.0, 0) for ts in timestamps
    ]
    with metered(spark) as metrics:
        assert_same_rows(road_series.trailing_occupancy(readings), expected)
    assert metrics.rows_shuffled < 5 * len(timestamps)


def test_duplicating_readings_scales_trailing_counts_and_preserves_means(
    spark, odd_archive
):
    readings = load_readings(spark, odd_archive)
    scaled_counts = {
        name: 4 * col(name) for name in ("reading_count", "congested_count")
    }
    expected = road_series.trailing_occupancy(readings).withColumns(scaled_counts)
    result = road_series.trailing_occupancy(readings.crossJoin(spark.range(4)))
    assert sorted(result.collect()) == sorted(expected.collect())


def test_speed_ewma_matches_recurrence_over_many_weeks(spark):
    rng = random.Random(5)
    minutes = list(
        itertools.accumulate(rng.choice([10, 10, 20, 90, 600]) for _ in range(500))
    )
    speeds = [*(rng.uniform(0, 130) for _ in minutes[1:]), 1e300]
    expected = speeds[:1]
    for (prev_minute, minute), speed in zip(itertools.pairwise(minutes), speeds[1:]):
        weight = 0.5 ** ((minute - prev_minute) / 30)
        expected.append(weight * expected[-1] + (1 - weight) * speed)
    readings = made_up.readings(
        spark,
        [{"event_time": at(m), "average_speed": s} for m, s in zip(minutes, speeds)],
    )
    smoothed = road_series.smoothed_speed(readings).select(
        "window_start", "smoothed_speed"
    )
    assert_same_rows(smoothed, zip(map(at, minutes), expected))


def test_peer_speed_keeps_precision_with_extreme_outlier(spark):
    speeds = {"faulty": 3.4e38, "a": 30.1, "b": 50.3}
    readings = made_up.readings(
        spark,
        [{"sensor_id": name, "average_speed": speed} for name, speed in speeds.items()],
    )
    peer_speeds = sensors.compute_peer_bias(readings).select("sensor_id", "peer_speed")
    assert_same_rows(peer_speeds, [("faulty", 40.2), ("a", 1.7e38), ("b", 1.7e38)])


def test_skewed_group_aggregates_match_window_aggregates(spark):
    df = made_up.make_df(
        spark,
        "key string, id int",
        zip([None] * 9 + ["a"] * 7 + ["b", "b", "c"], itertools.count()),
    )
    result = with_group_aggregates(
        df, ["key"], {"total": F.sum("id")}, spread_by="id", crowd=2
    )
    assert_same_rows(
        result, df.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    )


@pytest.fixture(scope="module")
def groups() -> dict[str | None, list[float]]:
    rng = random.Random(7)
    return {
        "wide": [rng.gauss(0, 1e6) for _ in range(400)],
        "narrow": [1e9 + rng.random() ** 8 for _ in range(401)],
        "ties": [rng.choice([-0.0, 0.0, 1e-300, 2.5]) for _ in range(50)],
        None: [4.0],
    }


@pytest.mark.parametrize("values_per_task", [8, percentiles.VALUES_PER_TASK])
def test_percentiles_are_exact(spark, groups, values_per_task):
    df = made_up.make_df(
        spark,
        "key string, x double",
        [(key, x) for key, values in groups.items() for x in values],
    )
    percents = (1, 50, 95, 100)
    ranks = {f"p{percent}": percentiles.nearest_rank(percent) for percent in percents}
    result = percentiles.values_at_ranks(
        df, ["key"], "x", ranks, resolution=2, values_per_task=values_per_task
    )
    assert {key: stats for key, *stats in result.collect()} == {
        key: [
            len(values),
            *(
                sorted(values)[math.ceil(len(values) * percent / 100) - 1]
                for percent in percents
            ),
        ]
        for key, values in groups.items()
    }


@pytest.mark.parametrize("values_per_task", [8, percentiles.VALUES_PER_TASK])
def test_median_and_mad_are_exact(spark, groups, values_per_task):
    value_counts = [
        (key, x, values.count(x)) for key, values in groups.items() for x in set(values)
    ]
    frequencies = made_up.make_df(
        spark, "key string, x double, times bigint", value_counts
    )
    result = percentiles.median_and_mad(
        frequencies, ["key"], "x", "times", values_per_task
    )
    medians = {key: statistics.median(values) for key, values in groups.items()}
    assert_same_rows(
        result.select("key", "median", "deviation"),
        [
            (key, median, statistics.median(abs(x - median) for x in groups[key]))
            for key, median in medians.items()
        ],
    )


def test_connected_components_handle_long_chains_and_isolate_graphs(spark):
    chain = random.Random(2).sample(range(60), 60)
    edges = [(1, max(pair), min(pair)) for pair in itertools.pairwise(chain)] + [
        (2, 9, 7),
        (2, 9, 8),
        (2, 5, 4),
    ]
    roots = components.find_connected_components(
        made_up.make_df(spark, "graph int, node int, root int", edges), ["graph"]
    )
    assert_same_rows(
        roots,
        [(1, node, 0) for node in range(1, 60)] + [(2, 9, 7), (2, 8, 7), (2, 5, 4)],
    )


def test_lagged_correlations_aggregate_across_tiles_and_blocks(spark):
    rng = random.Random(4)
    samplers = {
        **dict.fromkeys("abc", lambda: rng.randrange(10**11)),
        "constant": lambda: 33_333_333_333,
        "nearly constant": lambda: 10**11 - rng.randrange(2),
    }
    series = {
        name: {slot: sampler() for slot in rng.sample(range(-20, 20), 28)}
        for name, sampler in samplers.items()
    }
    expected = []
    for (lead, follower), lag in itertools.product(
        itertools.permutations(series, 2), range(4)
    ):
        follower_series = series[follower]
        pairs = [
            (value, follower_series[slot + lag])
            for slot, value in series[lead].items()
            if slot + lag in follower_series
        ]
        shifted_samples = [
            [value - min(sample) for value in sample] for sample in zip(*pairs)
        ]
        if len(pairs) >= 18:
            coefficient = (
                None
                if "constant" in (lead, follower)
                else statistics.correlation(*shifted_samples)
            )
            expected.append((lead, follower, lag, len(pairs), coefficient))
    rows = [
        (name, slot, units / 1e9)
        for name, values in series.items()
        for slot, units in values.items()
    ]
    points = made_up.make_df(spark, "series string, slot bigint, percent double", rows)
    assert_same_rows(
        correlation.compute_lagged_correlations(
            points, 3, 18, series_per_tile=2, slots_per_block=16
        ),
        expected,
    )


def test_only_spellings_with_distinct_grouping_keys_split_a_zone(spark):
    readings = made_up.readings(
        spark, [{"zone": name} for name in ("Old Town", "Old_Town", "old town", "Mars")]
    )
    audit = registry.match_zone_spellings(
        readings, made_up.make_df(spark, "zone string", [("Old Town",)])
    )
    assert_same_rows(
        audit.select("zone", "official_zone", "verdict", "splits_zone"),
        [
            ("Old Town", "Old Town", "OFFICIAL", False),
            ("Old_Town", "Old Town", "MERGED", False),
            ("old town", "Old Town", "VARIANT", True),
            ("Mars", None, "UNKNOWN", False),
        ],
    )
