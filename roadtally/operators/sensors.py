"""Sensor-level time series analysis: stuck values, calibration bias, time in status and incidents."""

from __future__ import annotations

import math
import operator
from collections.abc import Callable
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    log,
    pmod,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from roadtally.functions.clock import (
    DAY,
    MICROSECOND,
    TEN_MINUTES,
    date_of,
    intervals_since_epoch,
    window_start,
)
from roadtally.functions.labels import live_status
from roadtally.functions.measures import (
    AVG_COLUMN_NAMES,
    has_valid_occupancy,
    has_valid_speed,
    normalize_zone,
)
from roadtally.operators import series
from roadtally.operators.keyed import KeyFilter, with_group_aggregates
from roadtally.session import materialize

# Ratio of a speed band's upper bound to its lower bound. Must be below 2; see ``_with_recovery``.
_BAND_RATIO = 1.9
# Speed in excess of this many km/h is summed separately, so a faulty value can't cause precision loss in the others.
_EXTREME_SPEED_THRESHOLD = 10_000.0


def stuck_runs(
    readings: DataFrame,
    min_readings: int = 6,
    block: timedelta = series.BLOCK,
    few_copies: bool = False,
    with_measures: bool = False,
) -> DataFrame:
    """Find runs of at least ``min_readings`` consecutive readings in which a sensor repeats the same three measures.

    Runs are detected within each time block. Only partial runs at a block boundary can continue in another block, so
    only those are merged per sensor. ``few_copies`` saves a shuffle on readings that are already deduplicated and does
    not affect the result. ``with_measures`` includes each run's repeated measures in the output.
    """
    partial_runs = _find_partial_runs(readings, block, few_copies)
    measures = struct(*AVG_COLUMN_NAMES)
    starts_block = col("piece") == 1
    at_boundary = starts_block | col("ends_block")
    merge_window = Window.partitionBy("sensor_id", "inner_block").orderBy("first_time")
    return (
        partial_runs.filter(at_boundary | (col("reading_count") >= min_readings))
        .withColumn("inner_block", when(~at_boundary, col("block")))
        .withColumn(
            "starts_run",
            ~(starts_block & lag(measures).over(merge_window).eqNullSafe(measures)),
        )
        .withColumn("may_go_on", lead(measures).over(merge_window).eqNullSafe(measures))
        .filter(
            ~col("starts_run")
            | col("may_go_on")
            | (col("reading_count") >= min_readings)
        )
        .withColumn("run", count_if("starts_run").over(merge_window))
        .groupBy(
            "sensor_id",
            "inner_block",
            "run",
            *(AVG_COLUMN_NAMES if with_measures else ()),
        )
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("reading_count").alias("reading_count"),
        )
        .filter(col("reading_count") >= min_readings)
        .drop("inner_block", "run")
    )


def _find_partial_runs(
    readings: DataFrame, block: timedelta, few_copies: bool
) -> DataFrame:
    """Find runs of equal measures per block, numbered from 1. Single-reading runs are kept only at block boundaries."""
    block_window = Window.partitionBy("sensor_id", "block").orderBy("event_time")

    def matches_adjacent(offset_fn: Callable[[str], Column]) -> Column:
        matches = (
            offset_fn(name).over(block_window).eqNullSafe(col(name))
            for name in AVG_COLUMN_NAMES
        )
        return when(
            offset_fn("event_time").over(block_window).isNotNull(),
            reduce(operator.and_, matches),
        )

    return (
        series.deduplicate_into_blocks(
            readings, list(AVG_COLUMN_NAMES), block, few_copies
        )
        .withColumns(
            {"as_before": matches_adjacent(lag), "as_next": matches_adjacent(lead)}
        )
        .filter("as_before IS NOT FALSE OR as_next IS NOT FALSE")
        .withColumn("piece", count_if(expr("as_before IS NOT TRUE")).over(block_window))
        .groupBy("sensor_id", "block", "piece")
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count("*").alias("reading_count"),
            bool_or(isnull("as_next")).alias("ends_block"),
            *(first(name).alias(name) for name in AVG_COLUMN_NAMES),
        )
    )


def compute_peer_bias(readings: DataFrame) -> DataFrame:
    """Compare each sensor's mean speed with that of the other sensors for the same road, zone and time window.

    The peer mean is derived from the group total minus the sensor's own contribution, which avoids a self-join.
    """
    sensor_speed = col("own")
    sensor_averages = (
        series.filter_not_null(readings, "sensor_id", "road_id", "zone")
        .filter(has_valid_speed() & (col("average_speed") > 0))
        .groupBy(
            "road_id",
            normalize_zone().alias("zone"),
            window_start().alias("window_start"),
            "sensor_id",
        )
        .agg(avg("average_speed").alias("own"))
    )
    capped_speed = least(sensor_speed, lit(_EXTREME_SPEED_THRESHOLD))
    excess = sensor_speed - capped_speed
    group_aggregates = {
        "usual": F.sum(capped_speed),
        "excess": F.sum(excess),
        "sensors": count("*"),
    }
    peer_sum = (col("usual") - capped_speed) + (col("excess") - excess)
    return (
        with_group_aggregates(
            sensor_averages,
            ["window_start", "road_id", "zone"],
            group_aggregates,
            spread_by="sensor_id",
        )
        .filter(col("sensors") > 1)
        .withColumn("peer", peer_sum / (col("sensors") - 1))
        .groupBy("sensor_id")
        .agg(
            count("*").alias("cell_count"),
            avg(sensor_speed).alias("own_speed"),
            avg("peer").alias("peer_speed"),
        )
        .withColumn("speed_ratio", try_divide("own_speed", "peer_speed"))
    )


def time_in_status(
    readings: DataFrame,
    max_hold: timedelta = TEN_MINUTES,
    block: timedelta = series.BLOCK,
) -> DataFrame:
    """Compute the seconds spent in each live status per sensor and day.

    A reading's status applies until the sensor's next reading, capped at ``max_hold``, which must not exceed one day.
    """
    if max_hold > DAY:
        raise ValueError("a reading can hold for a day at most")
    micros_per_day = DAY // MICROSECOND
    block_window = Window.partitionBy("sensor_id", "block").orderBy("event_time")
    start, duration = col("start"), col("held")
    until_midnight = micros_per_day - pmod(start, lit(micros_per_day))
    daily_durations = array(
        struct(
            date_of().alias("event_date"), least(duration, until_midnight).alias("held")
        ),
        struct(
            date_add(date_of(), 1).alias("event_date"),
            (duration - until_midnight).alias("held"),
        ),
    )
    deduplicated = series.deduplicate_readings(
        readings.filter(has_valid_occupancy()), ["occupancy_rate"]
    )
    intervals = (
        series.assign_blocks_with_lookahead(deduplicated, max_hold, block)
        .withColumn("start", intervals_since_epoch(col("event_time")))
        .withColumn(
            "held",
            least(lead(start).over(block_window) - start, lit(max_hold // MICROSECOND)),
        )
        .filter(~col("borrowed"))
        .select("sensor_id", "occupancy_rate", inline(daily_durations))
        .filter(duration > 0)
    )
    occupancy = col("occupancy_rate")

    def seconds_in_status(status: str) -> Column:
        return (
            F.sum(when(live_status(occupancy) == status, duration).otherwise(0)) / 1e6
        )

    return intervals.groupBy("sensor_id", "event_date").agg(
        seconds_in_status("Congestion").alias("congested_seconds"),
        seconds_in_status("Dense").alias("dense_seconds"),
        seconds_in_status("Fluide").alias("fluid_seconds"),
        (F.sum(occupancy * duration) / F.sum(duration)).alias("weighted_occupancy"),
    )


def slowdowns(
    readings: DataFrame,
    within: timedelta = TEN_MINUTES,
    block: timedelta = series.BLOCK,
) -> DataFrame:
    """Find readings where speed at least halved and occupancy rose since the sensor's previous reading.

    The two readings must be at most ``within`` apart. ``recovered_at`` is the first later time at which the speed
    exceeds half its pre-slowdown value, with no time limit.
    """
    valid_readings = readings.filter(has_valid_occupancy() & has_valid_speed())
    speed = col("average_speed")
    previous_speed = col("speed_before")
    block_window = Window.partitionBy("sensor_id", "block").orderBy("event_time")
    is_slowdown = (
        (previous_speed > 0)
        & (previous_speed >= 2 * speed)
        & (lag("occupancy_rate").over(block_window) < col("occupancy_rate"))
        & (col("event_time") - lag("event_time").over(block_window) <= lit(within))
    )
    deduplicated = series.deduplicate_readings(
        valid_readings, ["road_id", "average_speed", "occupancy_rate"]
    )
    flagged = (
        series.assign_blocks_with_lookback(deduplicated, within, block)
        .withColumn("speed_before", lag(speed).over(block_window))
        .withColumn(
            "slowdown",
            when(
                is_slowdown,
                struct(
                    "event_time", "road_id", previous_speed, speed.alias("speed_after")
                ),
            ),
        )
        .filter(~col("borrowed"))
    )
    return _with_recovery(flagged, block)


def _with_recovery(flagged: DataFrame, block: timedelta) -> DataFrame:
    """Find each slowdown's recovery time without joining it to all later readings.

    A slowdown that starts during another has at most half its recovery threshold. Slowdowns whose thresholds fall in
    the same narrow speed band therefore never overlap, and a reading can only end the most recent one in each band.
    Only the bands that the speed has just risen through need to be checked.
    """

    def speed_band(speed: Column) -> Column:
        return floor(log(_BAND_RATIO, greatest(speed, lit(math.ulp(0)))))

    speed = col("average_speed")
    previous_speed = zeroifnull("speed_before")
    is_slowdown = isnotnull("slowdown")
    speed_changes = materialize(
        flagged.filter(is_slowdown | (speed > previous_speed)).select(
            "sensor_id",
            "event_time",
            speed,
            "slowdown",
            speed_band(
                when(is_slowdown, previous_speed / 2).otherwise(previous_speed)
            ).alias("from_band"),
            speed_band(when(is_slowdown, previous_speed / 2).otherwise(speed)).alias(
                "to_band"
            ),
        )
    )
    recovery_bands = speed_changes.filter(is_slowdown).select(
        "sensor_id", col("from_band").alias("band")
    )
    # Safe to collect: the full range of doubles spans fewer than 2,300 bands, and realistic speeds about ten.
    distinct_bands = lit(recovery_bands.agg(collect_set("band")).first()[0]).cast(
        "array<bigint>"
    )
    crossed_bands = F.filter(
        distinct_bands, lambda band: band.between(col("from_band"), col("to_band"))
    )
    crossings = speed_changes.select(
        "sensor_id",
        "event_time",
        speed,
        "slowdown",
        explode(crossed_bands).alias("band"),
    )
    candidates = materialize(
        KeyFilter(recovery_bands, ["sensor_id", "band"]).passed(crossings)
    )
    forward_filled = series.forward_fill(
        candidates,
        ["sensor_id", "band"],
        window_start(block),
        ["event_time"],
        "slowdown",
    )
    is_recovered = speed > col("slowdown.speed_before") / 2
    return (
        forward_filled.filter(isnotnull("slowdown"))
        .groupBy("sensor_id", "slowdown")
        .agg(F.min(when(is_recovered, col("event_time"))).alias("recovered_at"))
        .select("sensor_id", "slowdown.*", "recovered_at")
    )
