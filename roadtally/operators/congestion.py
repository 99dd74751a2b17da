"""Congestion episodes and spatial clusters. A *stretch* is the part of a road that lies in one zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, row_number

from roadtally.functions.clock import (
    HOUR,
    MINUTE,
    TEN_MINUTES,
    intervals_since_epoch,
    intervals_between,
)
from roadtally.functions.labels import CONGESTION_THRESHOLD
from roadtally.functions.measures import round_for_comparison
from roadtally.operators import components, series
from roadtally.session import materialize

STRETCH_KEYS = ("road_id", "zone")


def _congested_windows(readings: DataFrame, window_size: timedelta) -> DataFrame:
    return series.occupancy_windows(readings, STRETCH_KEYS, window_size).filter(
        round_for_comparison("occupancy") > CONGESTION_THRESHOLD
    )


def find_episodes(readings: DataFrame) -> DataFrame:
    """Return one row per run of consecutive congested ten-minute windows on a stretch."""
    stretch_window = Window.partitionBy(*STRETCH_KEYS).orderBy("window_start")
    # Gaps and islands: the window index minus the row number is constant within a run, so it identifies the episode.
    episode_id = intervals_since_epoch(
        col("window_start"), TEN_MINUTES
    ) - row_number().over(stretch_window)
    start = F.min("window_start")
    end = F.max("window_start") + TEN_MINUTES
    return (
        _congested_windows(readings, TEN_MINUTES)
        .withColumn("episode", episode_id)
        .groupBy(*STRETCH_KEYS, "episode")
        .agg(
            start.alias("episode_start"),
            end.alias("episode_end"),
            intervals_between(start, end, MINUTE).alias("duration_minutes"),
            F.sum("reading_count").alias("reading_count"),
            F.max("occupancy").alias("peak_occupancy"),
        )
        .drop("episode")
    )


def find_clusters(readings: DataFrame) -> DataFrame:
    """Group each hour's congested stretches into clusters connected by shared roads and zones.

    All stretches in a zone belong to the same cluster, so connected components are computed on the much smaller zone
    graph, where each road adds an edge from each of its congested zones to the one that sorts first.
    """
    stretches = materialize(
        _congested_windows(readings, HOUR).select(
            col("window_start").alias("hour_start"), *STRETCH_KEYS
        )
    )
    first_zone = F.min("zone").over(Window.partitionBy("hour_start", "road_id"))
    edges = stretches.select(
        "hour_start", col("zone").alias("node"), first_zone.alias("root")
    ).filter("root < node")
    roots = components.find_connected_components(
        edges, ["hour_start"]
    ).withColumnRenamed("node", "zone")
    cluster_window = Window.partitionBy("hour_start", "cluster_zone")
    zones = (
        stretches.groupBy("hour_start", "zone")
        .agg(count("*").alias("stretches"))
        .join(roots, ["hour_start", "zone"], "left")
        .withColumn("cluster_zone", coalesce("root", "zone"))
        .withColumns(
            {
                "cluster_stretches": F.sum("stretches").over(cluster_window),
                "cluster_zones": count("*").over(cluster_window),
            }
        )
    )
    return stretches.join(zones, ["hour_start", "zone"]).select(
        "hour_start",
        *STRETCH_KEYS,
        "cluster_zone",
        "cluster_stretches",
        "cluster_zones",
    )
