"""Test query execution: column pruning, predicate pushdown and partial aggregation before shuffles."""

from __future__ import annotations

import re
import threading

import pytest

from roadtally import session
from roadtally.queries import estimates, kpis, quality, roads, sensors
from roadtally.sources.database import Database


@pytest.fixture
def plan(spark, sample_archive, capsys):
    def explain_query(query) -> str:
        with session.scoped_settings(
            spark, {"spark.sql.maxMetadataStringLength": "1000"}
        ):
            query(spark, sample_archive).explain()
        return capsys.readouterr().out

    return explain_query


def test_zone_means_prune_columns_and_partially_aggregate_before_single_shuffle(plan):
    plan_text = plan(kpis.traffic_by_zone)
    assert re.findall("ReadSchema: (.*)", plan_text) == [
        "struct<zone:string,vehicle_count:bigint,occupancy_rate:double>"
    ]
    assert plan_text.count("Exchange") == 1 and "partial_avg" in plan_text


def test_filters_are_pushed_down_to_file_scan(plan):
    (pushed_filters,) = re.findall(
        r"PushedFilters: \[(.*?)\]", plan(roads.daily_peak_hour)
    )
    assert (
        "IsNotNull(road_id)" in pushed_filters
        and "LessThanOrEqual(occupancy_rate,100.0)" in pushed_filters
    )


@pytest.mark.parametrize(
    "query", [roads.speeding_hotspots, estimates.stratified_sample]
)
def test_top_n_per_zone_applies_group_limit_before_shuffle(plan, query):
    assert re.search("WindowGroupLimit .* Partial", plan(query))


@pytest.mark.parametrize(
    "query",
    [quality.road_enrichment, quality.speed_regime_check, sensors.zone_coverage],
)
def test_lookups_use_equi_joins_without_forced_broadcast(spark, plan, query):
    with session.scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search("Broadcast|Cartesian", plan(query))


@pytest.fixture
def all_plans(spark, sample_archive, monkeypatch):
    """Return a function that captures the physical plans of a query and its checkpoints, with broadcasts disabled."""
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    def explain_query(query) -> str:
        with session.scoped_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ):
            record_checkpoint(query(spark, sample_archive))
        return "\n".join(plans)

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    monkeypatch.setattr(session, "BROADCAST_ROWS", 0)
    return explain_query


def test_registry_check_partially_aggregates_readings_before_shuffle(all_plans):
    *above_scans, _ = re.split(
        r"FileScan parquet \[[^]]*event_time", all_plans(sensors.sensor_registry_check)
    )
    assert above_scans and all(
        "partial_count" in text.rpartition("Exchange hash")[2] for text in above_scans
    )


def test_slowdowns_are_never_partitioned_by_sensor_id_alone(all_plans):
    assert not re.search(
        r"hashpartitioning\(sensor_id#\d+, \d+\)", all_plans(sensors.sudden_slowdowns)
    )


def test_lookup_with_few_but_large_rows_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(session, "BROADCAST_ROWS", 100)
    lookups = (
        session.prepare_lookup(
            spark.range(20).selectExpr(f"repeat('x', {size}) AS name")
        )
        for size in (10, 2_000)
    )
    assert [
        "broadcast" in df._jdf.queryExecution().analyzed().toString() for df in lookups
    ] == [True, False]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = session.new_scratch_path(spark, "job")
    second = session.new_scratch_path(spark, "job")
    assert first != second and first.startswith(
        spark.conf.get(session.CHECKPOINT_SETTING)
    )


def test_embedded_database_is_rejected_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="executors"):
        Database.embedded(spark)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = threading.Event()

    def slow_action() -> None:
        finished.wait(0.2)
        finished.set()

    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, {"failing": lambda: 1 / 0, "slow": slow_action})
    assert finished.is_set()
