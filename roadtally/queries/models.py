"""Queries that fit models to the stored readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from roadtally.functions.clock import timestamp_ntz_lit
from roadtally.functions.measures import has_valid_speed
from roadtally.models import (
    forecasts,
    road_effects,
    road_profiles,
    road_types,
    speed,
    status_chain,
)
from roadtally.operators import series
from roadtally.queries.sql_parts import (
    HAS_OCCUPANCY,
    HAS_SPEED,
    ROAD_READINGS,
    WINDOW_START,
    live_status_sql,
)
from roadtally.session import new_scratch_path
from roadtally.sources.archive import load, load_readings

# Default train/test split: predictive models train on readings before this time and score the rest.
CUTOFF_TIME = datetime(2026, 2, 6)


def adjusted_road_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an occupancy index per road, adjusted for the times at which its sensors were reporting.

    An average road scores 100. A road observed only at rush hour scores lower than its raw mean suggests.
    """
    return road_effects.compute_adjusted_occupancy(load_readings(spark, data_dir))


def status_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each road's probabilities of fluid, dense and congested traffic one hour ahead.

    Returns one row per road and current status, based on that road's historical transitions between adjacent
    ten-minute windows.
    """
    return status_chain.forecast_status_probabilities(load_readings(spark, data_dir))


STATUS_OUTLOOK_SQL = f"""
WITH RECURSIVE statuses AS (
    SELECT road_id, {WINDOW_START} AS start, {live_status_sql("round(avg(occupancy_rate), 9)")} AS status
    FROM {ROAD_READINGS} GROUP BY 1, 2),
moves AS (
    SELECT a.road_id, a.status, b.status AS target, count(*) AS times
    FROM statuses a JOIN statuses b ON a.road_id = b.road_id AND b.start = a.start + INTERVAL 10 MINUTE GROUP BY ALL),
chances AS (SELECT *, times / sum(times) OVER (PARTITION BY road_id, status) AS chance FROM moves),
walk (road_id, from_status, transition_count, status, step, p) AS (
    SELECT road_id, status, sum(times)::BIGINT, status, 0, 1::DOUBLE FROM moves GROUP BY 1, 2
    UNION ALL
    SELECT road_id, from_status, transition_count, coalesce(target, status), step + 1, sum(p * coalesce(chance, 1))
    FROM walk LEFT JOIN chances USING (road_id, status) WHERE step < 6 GROUP BY ALL)
SELECT road_id, from_status, transition_count, sum(if(status = 'Fluide', p, 0)) AS p_fluid,
       sum(if(status = 'Dense', p, 0)) AS p_dense, sum(if(status = 'Congestion', p, 0)) AS p_congested
FROM walk WHERE step = 6 GROUP BY ALL
"""


def speed_occupancy_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each road's free-flow and full-occupancy speeds by linear regression of speed on occupancy.

    The fit requires at least ten readings and two distinct occupancy values. Other roads get null estimates.
    """
    return speed.fit_speed_regressions(load_readings(spark, data_dir))


SPEED_LINES_SQL = f"""
WITH used AS (FROM sensor_readings WHERE road_id IS NOT NULL AND {HAS_OCCUPANCY} AND {HAS_SPEED}),
lines AS (
    SELECT road_id, regr_intercept(average_speed, occupancy_rate) AS base,
           regr_slope(average_speed, occupancy_rate) AS slope
    FROM used GROUP BY 1 HAVING count(*) >= 10 AND count(DISTINCT occupancy_rate) > 1)
SELECT road_id, count(*) AS reading_count, base AS free_flow_speed, base + 100 * slope AS full_speed,
       sqrt(avg(pow(average_speed - base - slope * occupancy_rate, 2))) AS rmse
FROM used LEFT JOIN lines USING (road_id) GROUP BY road_id, base, slope
"""


def speed_imputation(
    spark: SparkSession, data_dir: str, cut_off: datetime = CUTOFF_TIME
) -> DataFrame:
    """Train and save a speed model, then predict speeds for the readings at or after ``cut_off``.

    The model imputes missing speeds. Where a sensor reported a valid speed, ``actual_speed`` can be used to evaluate
    the prediction.
    """
    readings = series.filter_valid_occupancy(
        load_readings(spark, data_dir), "road_type", "event_time"
    )
    is_train = col("event_time") < timestamp_ntz_lit(cut_off)
    model = speed.SpeedModel(spark, new_scratch_path(spark, "speed-model"))
    model.train(readings.filter(is_train))
    label = when(has_valid_speed(), col("average_speed")).alias("actual_speed")
    test_df = (
        readings.filter(~is_train)
        .select("reading_id", "road_id", "road_type", "occupancy_rate", label)
        .distinct()
    )
    predictions_df = model.score(test_df).filter(isnotnull("predicted_speed"))
    return predictions_df.select("reading_id", "actual_speed", "predicted_speed")


def occupancy_forecast(
    spark: SparkSession, data_dir: str, cut_off: datetime = CUTOFF_TIME
) -> DataFrame:
    """Forecast each zone's mean occupancy for the next hour.

    Returns one row per zone and hour at or after ``cut_off``, with the forecast and the actual value. The model is
    trained on data before the cutoff.
    """
    return forecasts.next_hour_occupancy(load_readings(spark, data_dir), cut_off)


def congestion_onset_risk(
    spark: SparkSession, data_dir: str, cut_off: datetime = CUTOFF_TIME
) -> DataFrame:
    """Predict the probability that an uncongested road segment will be congested in 30 minutes.

    Returns one row per uncongested ten-minute window at or after ``cut_off``, with the prediction and the actual
    outcome. The model is trained on data before the cutoff.
    """
    return forecasts.congestion_onset_risk(load_readings(spark, data_dir), cut_off)


def road_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster roads by daily occupancy profile, such as morning peak, evening peak or bimodal.

    A profile is the road's mean occupancy in eight three-hour buckets, centred on its own mean. There are four
    clusters.
    """
    return road_profiles.cluster_roads(load_readings(spark, data_dir))


def road_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each road's type from its measurements, and return it alongside the type in the ``roads`` table.

    A road's own label is not used in its prediction, so a mismatch is a reason to check the table.
    """
    return road_types.infer_road_types(
        load_readings(spark, data_dir), load(spark, data_dir, "roads")
    )
