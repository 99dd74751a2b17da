"""Speed as a function of occupancy: per-road linear regressions and a model for imputing missing speeds."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    greatest,
    isnotnull,
    lit,
    percentile,
    percentile_approx,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from roadtally.functions.measures import (
    finite_or_null,
    has_valid_occupancy,
    has_valid_speed,
)
from roadtally.operators.roads import occupancy_bin
from roadtally.session import materialize, run_concurrently

_BIN_WIDTH = 2
# Prior weight, in readings, for shrinking a road's factor towards 1.
_FACTOR_PRIOR = 10


def fit_speed_regressions(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Regress speed on occupancy per road by least squares. Return the speeds at 0% and 100% occupancy and the RMSE."""
    speed = col("average_speed")
    occupancy = col("occupancy_rate")
    count = F.count("*")
    can_fit = (count >= min_readings) & (F.min(occupancy) < F.max(occupancy))
    covariance = covar_pop(speed, occupancy)
    slope = try_divide(covariance, var_pop(occupancy))
    metrics = {
        "free_flow_speed": avg(speed) - slope * avg(occupancy),
        "full_speed": avg(speed) + slope * (100 - avg(occupancy)),
        "rmse": sqrt(greatest(var_pop(speed) - slope * covariance, lit(0.0))),
    }
    return (
        readings.filter(
            isnotnull("road_id") & has_valid_occupancy() & has_valid_speed()
        )
        .groupBy("road_id")
        .agg(
            count.alias("reading_count"),
            *(when(can_fit, metric).alias(name) for name, metric in metrics.items()),
        )
    )


@dataclass(frozen=True)
class SpeedModel:
    """Predicts speed as the median speed for the road type and occupancy bin, multiplied by a per-road factor.

    The model is stored as lookup tables under ``folder``. Road types or bins not seen in training fall back to the
    next coarser table.
    """

    spark: SparkSession
    folder: str

    # Median-speed lookup tables and their join keys, most specific first.
    LEVELS = {
        "by_type_and_bin": ["road_type", "bin"],
        "by_type": ["road_type"],
        "by_bin": ["bin"],
        "overall": [],
    }

    def train(self, readings: DataFrame) -> None:
        """Train on readings with a valid speed and write the model to ``folder``, which must be new."""
        road_bins = materialize(
            readings.filter(
                isnotnull("road_type") & has_valid_occupancy() & has_valid_speed()
            )
            .select(
                "reading_id",
                "road_id",
                "road_type",
                occupancy_bin(_BIN_WIDTH).alias("bin"),
                "average_speed",
            )
            .distinct()
            .groupBy("road_id", "road_type", "bin")
            .agg(
                F.count("*").alias("readings"),
                percentile_approx("average_speed", 0.5, 100).alias("speed"),
            )
        )
        # Take the median across roads so that one busy or badly calibrated road cannot dominate the curve.
        tables = {
            name: road_bins.groupBy(*keys).agg(
                percentile_approx("speed", 0.5, 1_000).alias(name)
            )
            for name, keys in self.LEVELS.items()
        }
        ratio = (col("speed") + 1) / (col("by_type_and_bin") + 1)
        data_weight = F.sum("readings") / (F.sum("readings") + _FACTOR_PRIOR)
        factor = F.pow(percentile(ratio, 0.5, col("readings")), data_weight)
        tables["road_factors"] = (
            road_bins.join(tables["by_type_and_bin"], ["road_type", "bin"])
            .groupBy("road_id")
            .agg(factor.alias("factor"))
        )
        writes = {
            name: partial(df.write.parquet, f"{self.folder}/{name}")
            for name, df in tables.items()
        }
        run_concurrently(self.spark, writes)

    def score(self, readings: DataFrame) -> DataFrame:
        """Add ``predicted_speed`` to readings with a valid occupancy. It is null if the model had no training data."""
        scored_df = readings.withColumn("bin", occupancy_bin(_BIN_WIDTH))
        median_speeds = []
        for name, keys in self.LEVELS.items():
            lookup_df = self.spark.read.parquet(f"{self.folder}/{name}")
            scored_df = scored_df.join(lookup_df, keys, "left") if keys else scored_df
            median_speeds.append(
                col(name) if keys else lookup_df.agg(F.max(name)).scalar()
            )
        scored_df = scored_df.join(
            self.spark.read.parquet(f"{self.folder}/road_factors"), "road_id", "left"
        )
        prediction = coalesce(
            finite_or_null(coalesce(*median_speeds) * col("factor")), *median_speeds
        )
        return scored_df.select(*readings.columns, prediction.alias("predicted_speed"))
