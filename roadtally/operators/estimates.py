"""Approximate aggregations using bounded-size sketches and weighted sampling."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    percentile_approx,
    row_number,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from roadtally.functions.clock import date_of
from roadtally.functions.labels import CONGESTION_THRESHOLD
from roadtally.functions.measures import has_valid_speed, normalize_zone
from roadtally.operators import series
from roadtally.operators.keyed import null_safe_join
from roadtally.session import materialize

# A theta sketch is exact up to 2**_SKETCH_BITS distinct sensors, and has a standard error of 0.8% beyond that.
_SKETCH_BITS = 14
SENSOR_SKETCH_SCHEMA = (
    "zone string, event_date date, reading_count bigint, sensors binary"
)


def build_daily_sensor_sketches(readings: DataFrame) -> DataFrame:
    """Compute the reading count and a theta sketch of sensor IDs per zone and day."""
    # Hash the IDs because the sketch ignores empty strings.
    sketch = theta_sketch_agg(xxhash64("sensor_id"), _SKETCH_BITS)
    return (
        series.filter_not_null(readings, "sensor_id", "event_time")
        .groupBy(normalize_zone().alias("zone"), date_of().alias("event_date"))
        .agg(count("*").alias("reading_count"), sketch.alias("sensors"))
    )


def estimate_active_sensors(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct sensor counts per zone from daily sketches."""
    is_same_day = col("days_later") == 0
    day_sketch = theta_union_agg(when(is_same_day, col("sensors")), _SKETCH_BITS)
    return (
        sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy("zone", date_add("event_date", "days_later").alias("event_date"))
        .agg(
            F.sum(when(is_same_day, col("reading_count"))).alias("reading_count"),
            theta_sketch_estimate(day_sketch).alias("sensors_day"),
            theta_sketch_estimate(theta_union_agg("sensors", _SKETCH_BITS)).alias(
                "sensors_week"
            ),
        )
        .where(isnotnull("reading_count"))
    )


def estimate_speed_quantiles(
    readings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p15, p50 and p85 speeds per zone and road type, each within ``rank_error`` of its true rank."""
    probabilities = {"speed_p15": 0.15, "speed_p50": 0.5, "speed_p85": 0.85}
    quantiles = percentile_approx(
        "average_speed", list(probabilities.values()), round(1 / rank_error)
    )
    return (
        readings.where(has_valid_speed())
        .groupBy(normalize_zone().alias("zone"), "road_type")
        .agg(
            count("*").alias("reading_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
        )
    )


def _summarize_heavy_hitters(road_counts: DataFrame, counters: int) -> DataFrame:
    """Reduce each partition to a Misra-Gries summary of at most ``counters`` roads. Apply again to merge summaries.

    ``weight`` is the counter that determines eviction, and ``seen`` counts a road's readings while it was tracked. A
    row with a null ``road_id`` holds the counts of evicted roads, so ``seen`` always sums to the total reading count.
    """

    def summarize_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer, total = [], 0

        def compact_buffer() -> pd.DataFrame:
            roads = pd.concat(buffer).groupby("road_id", as_index=False).sum()
            roads = roads.sort_values(
                ["weight", "seen"], ascending=False, kind="stable"
            )
            decrement = roads["weight"].iloc[counters] if len(roads) > counters else 0
            return roads.assign(weight=roads["weight"] - decrement).head(counters)

        for batch in batches:
            buffer.append(batch)
            total += int(batch["seen"].sum())
            if sum(map(len, buffer)) > 10 * counters:
                buffer = [compact_buffer()]
        if buffer:
            heavy_hitters = compact_buffer()
            yield heavy_hitters
            yield pd.DataFrame(
                {
                    "road_id": [None],
                    "weight": 0,
                    "seen": total - int(heavy_hitters["seen"].sum()),
                }
            )

    return road_counts.mapInPandas(
        summarize_partition, "road_id string, weight bigint, seen bigint"
    )


def estimate_top_congested_roads(
    readings: DataFrame, top_n: int = 20, counters: int = 100_000
) -> DataFrame:
    """Estimate the ``top_n`` roads by congested reading count, using summaries of at most ``counters`` roads per task.

    Estimates never overcount, and undercount by at most the total number of congested readings divided by ``counters``.
    """
    congested = series.filter_valid_occupancy(readings, "road_id").where(
        col("occupancy_rate") > CONGESTION_THRESHOLD
    )
    one = lit(1).cast("bigint")
    partials = _summarize_heavy_hitters(
        congested.select("road_id", one.alias("weight"), one.alias("seen")), counters
    )
    summary = materialize(
        _summarize_heavy_hitters(partials.repartition("road_id"), counters)
    )
    total = summary.agg(F.sum("seen")).first()[0]
    roads = summary.where(isnotnull("road_id")).withColumnRenamed(
        "seen", "estimated_count"
    )
    rank_order = [desc("estimated_count"), col("road_id")]
    return (
        roads.orderBy(*rank_order)
        .limit(top_n)
        .select(
            row_number().over(Window.orderBy(*rank_order)).alias("road_rank"),
            "road_id",
            "estimated_count",
            lit(total).cast("bigint").alias("total_congested"),
        )
    )


def sample_zones(
    readings: DataFrame, sample_size: int = 200, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of up to ``sample_size`` distinct readings per zone, with sampling weights.

    Readings are selected by a hash of their ID, so the sample doesn't depend on row order or task retries. Each task
    forwards only its local top ``sample_size`` rows per zone.
    """
    population = (
        series.filter_valid_occupancy(readings)
        .select("zone", "reading_id", "occupancy_rate")
        .distinct()
    )
    zone_sizes = population.groupBy("zone").agg(count("*").alias("zone_size"))
    sampling_window = Window.partitionBy("zone").orderBy(
        xxhash64("reading_id", lit(seed)), "reading_id"
    )
    sampled = population.select(
        "zone",
        row_number().over(sampling_window).alias("draw_no"),
        "reading_id",
        "occupancy_rate",
    ).where(col("draw_no") <= sample_size)
    return null_safe_join(sampled, zone_sizes, ["zone"]).withColumn(
        "weight", col("zone_size") / least("zone_size", lit(sample_size))
    )
