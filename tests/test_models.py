"""Test models against exact solutions and on held-out readings."""

from __future__ import annotations

import os
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, isnotnull

from roadtally.functions.clock import timestamp_ntz_lit
from roadtally.models import forecasts, road_effects, road_profiles, road_types
from roadtally.models.speed import SpeedModel
from roadtally.queries import models
from roadtally.queries.sql_parts import (
    HAS_OCCUPANCY,
    HAS_SPEED,
    ROAD_READINGS,
    WINDOW_START,
    ZONE_READINGS,
)
from roadtally.sources.archive import load_readings
from tests import made_up
from tests.comparing import assert_same_rows, connect_duckdb

CUT_OFF = f"TIMESTAMP '{models.CUTOFF_TIME}'"


@pytest.fixture(scope="module")
def large_archive() -> str:
    """Return the path to an archive with enough roads and readings to measure accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def run_reference_query(archive: str, sql: str) -> pd.DataFrame:
    return connect_duckdb(archive).sql(sql).to_arrow_table().to_pandas()


def test_road_effects_raise_on_non_convergence(spark, odd_archive):
    with pytest.raises(ArithmeticError, match="after 1 steps"):
        road_effects.compute_adjusted_occupancy(
            load_readings(spark, odd_archive), max_steps=1
        )


@pytest.mark.parametrize("archive_name", ["sample_archive", "odd_archive"])
def test_road_effects_match_closed_form_ridge_solution(spark, request, archive_name):
    archive = request.getfixturevalue(archive_name)
    hourly_sql = f"SELECT road_id, date_trunc('hour', event_time) AS hour, avg(occupancy_rate) AS y FROM {ROAD_READINGS}"
    hourly = run_reference_query(archive, f"{hourly_sql} GROUP BY ALL")
    road_dummies = pd.get_dummies(hourly.road_id, dtype=float)
    design = np.hstack([road_dummies, pd.get_dummies(hourly.hour, dtype=float)])
    effects = np.linalg.solve(
        design.T @ design + np.eye(design.shape[1]),
        design.T @ (hourly.y - hourly.y.mean()),
    )
    result = road_effects.compute_adjusted_occupancy(
        load_readings(spark, archive)
    ).toPandas()
    result = result.set_index("road_id").sort_index()
    assert list(result.index) == list(road_dummies.columns)
    np.testing.assert_allclose(
        result.occupancy_index, 100 + effects[: len(result)], rtol=0, atol=1e-6
    )
    np.testing.assert_allclose(
        result[["hours_seen", "raw_occupancy"]],
        hourly.groupby("road_id").y.agg(["size", "mean"]),
    )


def test_speed_imputation_halves_mae_of_road_type_mean_baseline(spark, sample_archive):
    labelled_sql = f"(FROM sensor_readings WHERE {HAS_OCCUPANCY} AND {HAS_SPEED})"
    baseline_mae_sql = f"""
    SELECT avg(abs(average_speed - mean)) AS error FROM {labelled_sql}
    JOIN (SELECT road_type, avg(average_speed) AS mean FROM {labelled_sql} WHERE event_time < {CUT_OFF} GROUP BY 1)
    USING (road_type) WHERE event_time >= {CUT_OFF}"""
    result = models.speed_imputation(spark, sample_archive).toPandas()
    assert (
        result.actual_speed - result.predicted_speed
    ).abs().mean() <= run_reference_query(sample_archive, baseline_mae_sql).error[0] / 2


def test_speed_imputation_covers_every_holdout_reading(spark, odd_archive):
    holdout_filter = (
        f"WHERE road_type IS NOT NULL AND {HAS_OCCUPANCY} AND event_time >= {CUT_OFF}"
    )
    result = models.speed_imputation(spark, odd_archive).toPandas()
    expected = run_reference_query(
        odd_archive, f"SELECT DISTINCT reading_id FROM sensor_readings {holdout_filter}"
    )
    assert sorted(result.reading_id) == sorted(expected.reading_id)
    assert result.predicted_speed.between(0, 1_000).all()


def test_saved_speed_model_scores_unseen_roads_and_types(spark, tmp_path):
    SpeedModel(spark, str(tmp_path)).train(made_up.readings(spark, [{}]))
    unseen_readings = made_up.readings(
        spark, [{"road_id": None}, {"road_type": "Towpath", "occupancy_rate": 100.0}]
    )
    assert [
        row.predicted_speed
        for row in SpeedModel(spark, str(tmp_path)).score(unseen_readings).collect()
    ] == [30.0, 30.0]


def test_speed_model_is_robust_to_single_outlier(spark, tmp_path):
    model = SpeedModel(spark, str(tmp_path))
    model.train(made_up.readings(spark, [{}, {}, {"average_speed": 1e300}]))
    assert model.score(made_up.readings(spark, [{}])).first().predicted_speed == 30.0


def test_occupancy_forecast_fits_on_short_history(spark):
    rising_rows = [
        {"event_time": made_up.at(hours=hour), "occupancy_rate": 5.0 * hour + hour % 2}
        for hour in range(12)
    ]
    (forecast,) = forecasts.next_hour_occupancy(
        made_up.readings(spark, rising_rows), made_up.at(hours=11)
    ).collect()
    assert forecast.forecast_rate != forecast.current_rate


def test_occupancy_forecast_beats_persistence_baseline(spark, large_archive):
    result = models.occupancy_forecast(spark, large_archive).toPandas()
    rmse = (
        result[["forecast_rate", "current_rate"]]
        .sub(result.actual_next_rate, axis=0)
        .pow(2)
        .mean()
        .pow(0.5)
    )
    assert rmse.forecast_rate < 0.95 * rmse.current_rate


def test_onset_risk_meets_auc_and_calibration_thresholds(spark, large_archive):
    result = (
        models.congestion_onset_risk(spark, large_archive)
        .where(isnotnull("became_congested"))
        .toPandas()
    )
    n_pos = result.became_congested.sum()
    n_neg = (~result.became_congested).sum()
    roc_auc = (
        result.risk.rank()[result.became_congested].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert roc_auc >= 0.75
    assert result.risk.mean() == pytest.approx(result.became_congested.mean(), abs=0.05)


def test_occupancy_forecast_covers_every_holdout_hour(spark, odd_archive):
    expected_sql = f"""
    WITH hours AS (SELECT zone, date_trunc('hour', event_time) AS start, avg(occupancy_rate) AS rate
                   FROM {ZONE_READINGS} GROUP BY ALL)
    SELECT a.*, b.rate FROM hours a LEFT JOIN hours b ON a.zone = b.zone AND b.start = a.start + INTERVAL 1 HOUR
    WHERE a.start >= {CUT_OFF}"""
    result = models.occupancy_forecast(spark, odd_archive).collect()
    assert_same_rows(
        [row[:-1] for row in result],
        connect_duckdb(odd_archive).sql(expected_sql).fetchall(),
    )
    assert all(0 <= row.forecast_rate <= 100 for row in result)


def test_onset_risk_covers_every_uncongested_holdout_window(spark, odd_archive):
    expected_sql = f"""
    WITH windows AS (SELECT road_id, zone, {WINDOW_START} AS start, round(avg(occupancy_rate), 9) > 80 AS congested
                     FROM {ZONE_READINGS} WHERE road_id IS NOT NULL GROUP BY ALL)
    SELECT a.road_id, a.zone, a.start, b.congested FROM windows a
    LEFT JOIN windows b ON a.road_id = b.road_id AND a.zone = b.zone AND b.start = a.start + INTERVAL 30 MINUTE
    WHERE a.start >= {CUT_OFF} AND NOT a.congested"""
    result = models.congestion_onset_risk(spark, odd_archive).collect()
    assert_same_rows(
        [row[:-1] for row in result],
        connect_duckdb(odd_archive).sql(expected_sql).fetchall(),
    )
    assert all(0 <= row.risk <= 1 for row in result)


@pytest.mark.parametrize(
    ("forecast", "start"),
    [
        (forecasts.next_hour_occupancy, "hour_start"),
        (forecasts.congestion_onset_risk, "window_start"),
    ],
)
def test_forecasts_do_not_leak_future_data(spark, sample_archive, forecast, start):
    readings = load_readings(spark, sample_archive)
    as_of = timestamp_ntz_lit(datetime(2026, 2, 6, 18))
    with_future, without_future = (
        forecast(input_df, models.CUTOFF_TIME)
        .where(col(start) < as_of)
        .drop("actual_next_rate", "became_congested")
        for input_df in (readings, readings.where(col("event_time") < as_of))
    )
    assert_same_rows(with_future, without_future)


@pytest.mark.parametrize("archive_name", ["large_archive", "odd_archive"])
def test_roads_are_assigned_to_nearest_centroid(spark, request, archive_name):
    archive = request.getfixturevalue(archive_name)
    slot_means_sql = f"SELECT road_id, hour(event_time) // 3 AS slot, avg(occupancy_rate) AS y FROM {ROAD_READINGS} GROUP BY ALL"
    means = run_reference_query(archive, slot_means_sql).pivot(
        index="road_id", columns="slot", values="y"
    )
    profiles = means.sub(means.mean(axis=1), axis=0).fillna(0)
    result = (
        models.road_profile_clusters(spark, archive)
        .toPandas()
        .set_index("road_id")
        .sort_index()
    )
    centroids = profiles.groupby(result.cluster_id).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert list(result.slots_seen) == list(means.count(axis=1))
    np.testing.assert_allclose(
        result.squared_distance,
        distances[range(len(result)), result.cluster_id],
        atol=1e-6,
    )
    assert (distances.argmin(axis=1) == result.cluster_id).mean() >= 0.97
    assert (
        result.squared_distance.sum()
        <= 0.8 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    flat_rows = [{"road_id": road_id} for road_id in "abcdef"]
    evening_peak = {
        "road_id": "a",
        "event_time": made_up.at(hours=6),
        "occupancy_rate": 90.0,
    }
    readings = made_up.readings(spark, [*flat_rows, evening_peak])
    cluster_sizes = dict(
        road_profiles.cluster_roads(readings).groupBy("cluster_id").count().collect()
    )
    assert (sorted(cluster_sizes), sorted(cluster_sizes.values())) == ([0, 1], [1, 5])


def test_road_type_inference_meets_accuracy_threshold(spark, large_archive):
    result = models.road_type_inference(spark, large_archive).toPandas()
    labelled = result.dropna(subset="listed_type")
    assert result.predicted_type.isin(labelled.listed_type).all()
    assert (labelled.predicted_type == labelled.listed_type).mean() >= 0.85


def test_road_type_inference_excludes_own_label(spark):
    missing_metrics_row = {
        "road_id": "d",
        "vehicle_count": None,
        "average_speed": made_up.NAN,
    }
    readings = made_up.readings(
        spark, [*({"road_id": road_id} for road_id in "abc"), missing_metrics_row]
    )
    roads = made_up.make_df(
        spark,
        "road_id string, road_type string",
        [("a", "Alley"), ("b", "Lane"), ("c", "Lane")],
    )
    predictions = dict(
        road_types.infer_road_types(readings, roads)
        .select("road_id", "predicted_type")
        .collect()
    )
    assert (predictions["a"], predictions["d"]) == ("Lane", "Lane")


@pytest.mark.parametrize(
    "query",
    [
        models.adjusted_road_occupancy,
        models.speed_imputation,
        models.occupancy_forecast,
        models.congestion_onset_risk,
        models.road_profile_clusters,
        models.road_type_inference,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_archive, query):
    assert query(spark, empty_archive).collect() == []
