"""Short-term forecasts. Each model is trained on readings before a cut-off and scores all later ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    minute,
    rint,
    stddev_pop,
    when,
)

from roadtally.functions.clock import (
    HOUR,
    TEN_MINUTES,
    intervals_since_epoch,
    timestamp_ntz_lit,
    window_start,
)
from roadtally.functions.labels import CONGESTION_THRESHOLD
from roadtally.functions.measures import round_for_comparison
from roadtally.models.daily_cycle import DailyCycle
from roadtally.models.vectors import linear_score
from roadtally.operators import series
from roadtally.operators.congestion import STRETCH_KEYS
from roadtally.session import materialize

# Forecast horizon for congestion onset, in ten-minute windows.
_ONSET_WINDOWS = 3


def next_hour_occupancy(readings: DataFrame, cut_off: datetime) -> DataFrame:
    """Return the forecast and actual next-hour mean occupancy for each zone and hour from ``cut_off`` onwards.

    A ridge regression predicts the change from end-of-hour momentum, citywide daily seasonality and the zone's
    deviation from its historical level.
    """
    start = col("window_start")
    occupancy = col("occupancy")
    recency_weight = exp(minute("event_time") / 10)
    next_hour_window = (
        Window.partitionBy("zone")
        .orderBy(intervals_since_epoch(start, HOUR))
        .rangeBetween(1, 1)
    )
    hourly_df = materialize(
        series.filter_valid_occupancy(readings, "zone")
        .groupBy("zone", window_start(HOUR).alias("window_start"))
        .agg(
            avg("occupancy_rate").alias("occupancy"),
            (
                F.sum(recency_weight * col("occupancy_rate")) / F.sum(recency_weight)
            ).alias("closing"),
        )
        .withColumn("actual_next_rate", first(occupancy).over(next_hour_window))
    )
    is_past = start + HOUR <= timestamp_ntz_lit(cut_off)
    cycle = DailyCycle.learn(hourly_df.filter(is_past), ["zone"])
    level = occupancy - cycle.in_hour(start)
    features = {
        "momentum": col("closing") - occupancy,
        "usual_change": cycle.in_hour(start + HOUR) - cycle.in_hour(start),
        "off_level": coalesce(
            level - avg(when(is_past, level)).over(Window.partitionBy("zone")), lit(0.0)
        ),
    }
    features_df = hourly_df.withColumns(features)
    train_df = materialize(
        features_df.filter(
            (start + 2 * HOUR <= timestamp_ntz_lit(cut_off))
            & isnotnull("actual_next_rate")
        ).select(
            array_to_vector(array(*features)).alias("features"),
            (col("actual_next_rate") - occupancy).alias("label"),
        )
    )
    label_mean, label_stddev = train_df.agg(avg("label"), stddev_pop("label")).first()
    # Fall back to the mean change when there are fewer than two distinct labels to fit on.
    predicted_change = lit(label_mean or 0.0)
    if label_stddev:
        model = LinearRegression(solver="normal", regParam=0.01).fit(train_df)
        predicted_change = linear_score(
            model.intercept, model.coefficients, list(features)
        )
    return features_df.filter(start >= timestamp_ntz_lit(cut_off)).select(
        "zone",
        start.alias("hour_start"),
        occupancy.alias("current_rate"),
        "actual_next_rate",
        greatest(lit(0.0), least(lit(100.0), occupancy + predicted_change)).alias(
            "forecast_rate"
        ),
    )


def congestion_onset_risk(readings: DataFrame, cut_off: datetime) -> DataFrame:
    """Predict the probability that a stretch will be congested in 30 minutes.

    Scores each uncongested ten-minute window from ``cut_off`` onwards with a logistic regression on current occupancy,
    past-hour occupancy and citywide daily seasonality. Features are discretized so that the training set aggregates
    to a table of bounded size before the solver iterates over it.
    """
    start = col("window_start")
    occupancy = col("occupancy")
    stretch_window = Window.partitionBy(*STRETCH_KEYS).orderBy("slot")
    windows = materialize(
        series.occupancy_windows(readings, STRETCH_KEYS)
        .withColumns(
            {
                "congested": round_for_comparison(occupancy) > CONGESTION_THRESHOLD,
                "slot": intervals_since_epoch(start, TEN_MINUTES),
            }
        )
        .withColumns(
            {
                "became_congested": first("congested").over(
                    stretch_window.rangeBetween(_ONSET_WINDOWS, _ONSET_WINDOWS)
                ),
                "past_hour": avg(occupancy).over(
                    stretch_window.rangeBetween(-(HOUR // TEN_MINUTES), 0)
                ),
            }
        )
    )
    cycle = DailyCycle.learn(
        windows.filter(start + TEN_MINUTES <= timestamp_ntz_lit(cut_off)), STRETCH_KEYS
    )
    midpoint = start + TEN_MINUTES / 2
    features = {
        "level": _round_to_step(occupancy, 2),
        "excess": _round_to_step(greatest(occupancy - 60, lit(0.0)), 2),
        "trend": _round_to_step(occupancy - col("past_hour"), 2),
        "usual_change": _round_to_step(
            cycle.at(midpoint + _ONSET_WINDOWS * TEN_MINUTES) - cycle.at(midpoint), 1
        ),
    }
    features_df = windows.filter(~col("congested")).withColumns(features)
    outcome_is_past = start + (_ONSET_WINDOWS + 1) * TEN_MINUTES <= timestamp_ntz_lit(
        cut_off
    )
    train_df = materialize(
        features_df.filter(outcome_is_past & isnotnull("became_congested"))
        .groupBy(*features, col("became_congested").cast("double").alias("label"))
        .agg(count("*").alias("weight"))
        .select(array_to_vector(array(*features)).alias("features"), "label", "weight")
    )
    label_counts = dict(train_df.groupBy("label").sum("weight").collect())
    positive_count = label_counts.get(1.0, 0)
    negative_count = label_counts.get(0.0, 0)
    # Fitting needs both classes, so fall back to the smoothed base rate if either is missing.
    risk = lit((positive_count + 0.5) / (positive_count + negative_count + 1))
    if positive_count and negative_count:
        model = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-5).fit(
            train_df
        )
        risk = 1 / (
            1 + exp(-linear_score(model.intercept, model.coefficients, list(features)))
        )
    return features_df.filter(start >= timestamp_ntz_lit(cut_off)).select(
        *STRETCH_KEYS, start, "became_congested", risk.alias("risk")
    )


def _round_to_step(value: Column, step: int) -> Column:
    return rint(value / step) * step
