"""Cluster roads by their daily occupancy profile."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    avg,
    coalesce,
    col,
    floor,
    hour,
    lit,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from roadtally.functions.measures import round_for_comparison
from roadtally.models.vectors import array_literal
from roadtally.operators import series
from roadtally.session import materialize

SLOT_HOURS = 3
_SLOTS = range(24 // SLOT_HOURS)
# Clustering has converged when at most this fraction of roads is closer to another cluster's mean than to its own.
_MISASSIGNED_FRACTION = 0.01


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Return each road's mean occupancy per time-of-day slot, centred on the mean of its slots. Empty slots are 0."""
    slot = floor(hour("event_time") / SLOT_HOURS)
    slot_means = array(
        *(avg(when(col("slot") == index, col("occupancy_rate"))) for index in _SLOTS)
    )
    non_null_means = array_compact("means")
    profile = transform(
        "means",
        lambda mean: coalesce(round_for_comparison(mean - col("level")), lit(0.0)),
    )
    return (
        series.filter_valid_occupancy(readings, "road_id", "event_time")
        .withColumn("slot", slot)
        .groupBy("road_id")
        .agg(slot_means.alias("means"))
        .withColumn(
            "level",
            aggregate(non_null_means, lit(0.0), lambda acc, x: acc + x)
            / size(non_null_means),
        )
        .select(
            "road_id",
            size(non_null_means).cast("bigint").alias("slots_seen"),
            profile.alias("profile"),
        )
    )


def cluster_roads(
    readings: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Assign roads to ``num_clusters`` non-empty k-means clusters, or one per distinct profile if there are fewer.

    Spark's k-means may leave a cluster empty or stop early, so its centroids are validated and refined if needed.
    """
    profiles = materialize(build_daily_profiles(readings))
    road_count = profiles.count()
    centroids = np.zeros((1, len(_SLOTS)))
    if road_count > num_clusters:
        features_df = profiles.select(array_to_vector(col("profile")).alias("features"))
        # The default solver fails when there are fewer distinct profiles than clusters.
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=0.01, solver="row"
        ).fit(features_df)
        centroids = np.array(model.clusterCenters())

    while True:
        assignments = profiles.withColumn(
            "nearest", _nearest_centroid(centroids)
        ).select(*profiles.columns, "nearest.*")
        cluster_stats = _describe_clusters(assignments).collect()
        new_centroids = (
            np.array([cluster["mean"] for cluster in sorted(cluster_stats)])
            if cluster_stats
            else centroids
        )
        farthest_points = [
            cluster["farthest"] for cluster in cluster_stats if cluster["mixed"]
        ]
        if len(cluster_stats) < num_clusters and farthest_points:
            new_centroids = np.vstack([new_centroids, max(farthest_points)["profile"]])
        elif len(new_centroids) == len(centroids):
            distance = _squared_distance(
                array_literal(new_centroids)[col("cluster_id")]
            )
            misassigned_df = assignments.filter(
                round_for_comparison(_nearest_centroid(new_centroids)["distance"])
                < round_for_comparison(distance)
            )
            if misassigned_df.count() <= _MISASSIGNED_FRACTION * road_count:
                return assignments.select(
                    "road_id",
                    "slots_seen",
                    "cluster_id",
                    distance.alias("squared_distance"),
                )
        centroids = new_centroids


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def _nearest_centroid(centroids: np.ndarray) -> Column:
    def build_candidate(centroid: Column, cluster_id: Column) -> Column:
        return struct(
            _squared_distance(centroid).alias("distance"),
            cluster_id.alias("cluster_id"),
        )

    return array_min(transform(array_literal(centroids), build_candidate))


def _describe_clusters(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("cluster_id").agg(
        array(*(avg(col("profile")[slot]) for slot in _SLOTS)).alias("mean"),
        (F.min("profile") != F.max("profile")).alias("mixed"),
        F.max(struct("distance", "profile")).alias("farthest"),
    )
