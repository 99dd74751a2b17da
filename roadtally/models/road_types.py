"""Infer a road's type from its vehicle capacity and free-flow speed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    ln,
    row_number,
    struct,
    when,
)

from roadtally.functions.measures import has_valid_speed
from roadtally.operators import series
from roadtally.session import prepare_lookup, materialize

# Bin widths (log capacity, log speed) of the grids used to group similar roads.
# None ignores a feature, so the last grid has a single cell and gives every road some neighbours.
_GRIDS = ((0.1, 0.3), (0.1, None), (0.35, 0.5), (None, 0.2), (None, None))


def infer_road_types(readings: DataFrame, roads: DataFrame) -> DataFrame:
    """Predict each road's type from the most similar labelled roads.

    Labelled roads vote within the cells of several grids, and each road gets the type with the highest smoothed vote
    share in any of its cells. Its own vote is excluded (leave-one-out), so the prediction is an independent check of
    its listed type.
    """
    labels = roads.withColumnRenamed("road_type", "listed_type")
    features_df = materialize(
        _extract_road_features(readings).join(labels, "road_id", "left")
    )
    cells = array(
        *(
            struct(
                lit(grid_id).alias("grid"),
                _bin_feature("capacity", capacity_width).alias("x"),
                _bin_feature("speed", speed_width).alias("y"),
            )
            for grid_id, (capacity_width, speed_width) in enumerate(_GRIDS)
        )
    )
    road_cells = features_df.withColumn("cell", explode(cells))
    # Keep the top two candidates per cell: excluding one vote can only promote the second-ranked one.
    top_candidates = (
        road_cells.filter(isnotnull("listed_type"))
        .groupBy("cell", col("listed_type").alias("candidate"))
        .agg(count("*").alias("votes"))
        .withColumn("turnout", F.sum("votes").over(Window.partitionBy("cell")))
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("cell").orderBy(desc("votes"), "candidate")
            ),
        )
        .filter(col("place") <= 2)
    )
    votes = col("votes") - col("candidate").eqNullSafe(col("listed_type")).cast("int")
    total_votes = col("turnout") - isnotnull("listed_type").cast("int")
    sort_key = when(
        votes > 0, struct(-votes / (total_votes + 1), "cell.grid", "candidate")
    )
    return (
        road_cells.join(prepare_lookup(top_candidates), "cell", "left")
        .groupBy("road_id", "reading_count", "listed_type")
        .agg(F.min(sort_key)["candidate"].alias("predicted_type"))
    )


def _extract_road_features(readings: DataFrame) -> DataFrame:
    """Estimate each road's log capacity and log free-flow speed. A feature is null if it has no usable readings."""
    occupancy_fraction = col("occupancy_rate") / 100
    has_usable_count = (col("vehicle_count") >= 0) & (occupancy_fraction >= 0.01)
    has_positive_speed = has_valid_speed() & (col("average_speed") > 0)

    def weighted_mean(condition: Column, value: Column, weight: Column) -> Column:
        return F.sum(when(condition, value * weight)) / F.sum(when(condition, weight))

    return (
        series.filter_valid_occupancy(readings, "road_id")
        .groupBy("road_id")
        .agg(
            count("*").alias("reading_count"),
            weighted_mean(
                has_usable_count,
                ln((col("vehicle_count") + 0.5) / occupancy_fraction),
                occupancy_fraction,
            ).alias("capacity"),
            weighted_mean(
                has_positive_speed,
                ln("average_speed"),
                F.pow(1.01 - occupancy_fraction, 2),
            ).alias("speed"),
        )
    )


def _bin_feature(feature: str, bin_width: float | None) -> Column:
    return floor(col(feature) / bin_width) if bin_width else lit(None).cast("bigint")
