"""Road-level time series: trailing means, gap filling, smoothing and level shift detection.

Except for the trailing mean, readings are first aggregated to one row per road and time window, so the length of a
road's series is bounded by the time range regardless of its reading volume.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    first,
    floor,
    hour,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)

from roadtally.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    TEN_MINUTES,
    intervals_since_epoch,
    intervals_between,
    window_start,
)
from roadtally.functions.labels import CONGESTION_THRESHOLD
from roadtally.functions.measures import has_valid_speed
from roadtally.operators import series
from roadtally.operators.keyed import HOT_KEY_THRESHOLD, KeyFilter
from roadtally.session import materialize

# Half-lives per EWMA epoch. Small enough that 2 to this power fits comfortably in a double, and large enough that the
# weight of anything older is far below double precision.
_HALF_LIVES_PER_EPOCH = 256

# Trailing sums store occupancy in fixed point, as coarse units plus a remainder in fine units. Integers can be added
# and later subtracted without accumulating rounding error.
_COARSE_PER_POINT = 2**20
_FINE_PER_COARSE = 2**26
_TRAILING_SUMS = ("reading_count", "congested_count", "coarse", "fine")
# Relative error allowed in the daily distinct timestamp count. The estimate only selects a plan, so it can be rough.
_DISTINCT_TIMESTAMPS_ERROR = 0.3


def trailing_occupancy(
    readings: DataFrame,
    span: timedelta = HOUR,
    block: timedelta = TEN_MINUTES,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Compute each road's occupancy over the trailing ``span`` at each of its event times.

    Roads are partitioned by day, which needs a single shuffle. A hot road (more than ``crowd`` readings on any day) is
    instead pre-aggregated by timestamp and split into short blocks. That shuffles more, but spreads the work over many
    tasks. When sensors report at shared timestamps, the other roads are pre-aggregated by timestamp too.
    """
    if span % block:
        raise ValueError("the span must be a whole number of blocks")
    valid_readings = series.filter_valid_occupancy(readings, "road_id", "event_time")
    hot_roads, pre_aggregate = _profile_road_skew(valid_readings, crowd)
    occupancy_sum = (col("coarse") + col("fine") / _FINE_PER_COARSE) / _COARSE_PER_POINT
    return (
        _trailing_sums_by_day(hot_roads.refused(valid_readings), span, pre_aggregate)
        .unionByName(
            _trailing_sums_by_block(hot_roads.passed(valid_readings), span, block)
        )
        .withColumn("avg_occupancy_rate", occupancy_sum / col("reading_count"))
        .select(
            "road_id",
            "event_time",
            "reading_count",
            "avg_occupancy_rate",
            "congested_count",
        )
    )


def _profile_road_skew(
    readings: DataFrame, hot_key_threshold: int
) -> tuple[KeyFilter, bool]:
    """Return a filter for hot roads, and whether the other roads are worth pre-aggregating by timestamp.

    Pre-aggregated rows are shuffled twice, so it only helps if they replace more than two readings on average.
    """
    count = col("reading_count")
    observation = Observation()
    daily_counts = readings.groupBy("road_id", window_start(DAY)).agg(
        F.count("*").alias("reading_count"),
        approx_count_distinct("event_time", _DISTINCT_TIMESTAMPS_ERROR).alias(
            "instants"
        ),
    )
    rows_saved = zeroifnull(
        F.sum(when(count <= hot_key_threshold, count - 2 * col("instants")))
    )
    hot_roads = materialize(
        daily_counts.observe(observation, rows_saved.alias("rows_saved"))
        .filter(count > hot_key_threshold)
        .select("road_id")
    )
    return KeyFilter(hot_roads, ["road_id"]), observation.get["rows_saved"] > 0


def _trailing_sums_by_day(
    readings: DataFrame, span: timedelta, pre_aggregate: bool
) -> DataFrame:
    """Compute trailing sums as the difference of two cumulative sums, in daily blocks with a ``span`` lookback."""
    if pre_aggregate:
        df, aggregates = _aggregate_by_road_and_time(readings, col("event_time")), {
            name: F.sum(name) for name in _TRAILING_SUMS
        }
    else:
        df, aggregates = readings, _occupancy_aggregates()
    block_window = Window.partitionBy("road_id", "block").orderBy("micros")
    cumulative_window = block_window.rangeBetween(Window.unboundedPreceding, 0)
    expired_window = block_window.rangeBetween(
        Window.unboundedPreceding, -(span // MICROSECOND)
    )
    trailing_sums = {
        name: agg.over(cumulative_window) - zeroifnull(agg.over(expired_window))
        for name, agg in aggregates.items()
    }
    return (
        series.assign_blocks_with_lookback(df, span, DAY)
        # Repartition first to keep the derived columns out of the shuffle.
        .repartition("road_id", "block")
        .withColumn("micros", intervals_since_epoch(col("event_time")))
        .withColumns(
            {**trailing_sums, "next_time": lead("event_time").over(block_window)}
        )
        .filter("NOT borrowed AND next_time IS DISTINCT FROM event_time")
        .select("road_id", "event_time", *_TRAILING_SUMS)
    )


def _trailing_sums_by_block(
    readings: DataFrame, span: timedelta, block: timedelta
) -> DataFrame:
    """Compute trailing sums per time block, seeding each block with the totals of the preceding ``span``.

    A running sum then adds the block's readings and subtracts those that expire. The work is linear, and no task
    sorts more than two blocks of one road.
    """
    block_micros = lit(block // MICROSECOND)
    blocks_per_span = span // block
    micros = intervals_since_epoch(col("event_time"))
    offset = pmod(micros, block_micros)
    block_index = call_function("div", micros - offset, block_micros)

    timestamp_totals = _aggregate_by_road_and_time(
        readings, col("event_time")
    ).withColumn("block", block_index)
    lookback_window = (
        Window.partitionBy("road_id")
        .orderBy("block")
        .rangeBetween(-blocks_per_span, -1)
    )
    initial_totals = timestamp_totals.groupBy("road_id", "block").agg(
        *(
            F.sum(F.sum(name)).over(lookback_window).alias(name)
            for name in _TRAILING_SUMS
        )
    )
    sign = col("sign")
    deltas = (
        timestamp_totals.withColumn("sign", explode(lit([1, -1])))
        .withColumn(
            "block", col("block") + when(sign < 0, blocks_per_span).otherwise(0)
        )
        .withColumns({name: sign * col(name) for name in _TRAILING_SUMS})
    )
    cumulative_window = (
        Window.partitionBy("block", "road_id")
        .orderBy("offset", sign)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        deltas.unionByName(initial_totals, allowMissingColumns=True)
        .repartition("block", "road_id")
        .withColumn("offset", offset)
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in _TRAILING_SUMS}
        )
        .filter(sign > 0)
        .select("road_id", "event_time", *_TRAILING_SUMS)
    )


def _aggregate_by_road_and_time(readings: DataFrame, time_col: Column) -> DataFrame:
    return readings.groupBy("road_id", time_col).agg(
        *(agg.alias(name) for name, agg in _occupancy_aggregates().items())
    )


def _occupancy_aggregates() -> dict[str, Column]:
    coarse_units = col("occupancy_rate") * _COARSE_PER_POINT
    return {
        "reading_count": F.count("*"),
        "congested_count": F.count(
            when(col("occupancy_rate") > CONGESTION_THRESHOLD, True)
        ),
        "coarse": F.sum(floor(coarse_units)),
        "fine": F.sum(
            floor((coarse_units - floor(coarse_units)) * _FINE_PER_COARSE + 0.5)
        ),
    }


def fill_occupancy_gaps(readings: DataFrame, max_gap_windows: int = 6) -> DataFrame:
    """Return each road's ten-minute occupancy, linearly interpolating gaps of up to ``max_gap_windows``."""
    road_window = Window.partitionBy("road_id").orderBy("window_start")
    start = col("window_start")
    occupancy = col("occupancy")
    distance = col("distance")
    step = col("step")
    last_step = when(distance <= max_gap_windows + 1, distance - 1).otherwise(0)
    is_filled = step > 0
    return (
        series.occupancy_windows(readings, ["road_id"])
        .withColumns(
            {
                "distance": intervals_between(
                    start, lead(start).over(road_window), TEN_MINUTES
                ),
                "rise": lead(occupancy).over(road_window) - occupancy,
            }
        )
        .withColumn("step", explode(sequence(lit(0), last_step)))
        .select(
            "road_id",
            (start + lit(TEN_MINUTES) * step).alias("window_start"),
            when(is_filled, occupancy + col("rise") * step / distance)
            .otherwise(occupancy)
            .alias("occupancy"),
            when(is_filled, 0).otherwise(col("reading_count")).alias("reading_count"),
            is_filled.alias("filled"),
        )
    )


def smoothed_speed(
    readings: DataFrame, half_life: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute each road's ten-minute mean speed and its exponentially weighted moving average (EWMA).

    Windows may be unevenly spaced. The recurrence is unrolled into a running sum: each window's contribution is decayed
    to the end of its epoch (``era``), and the sum is rescaled to the window's own time. Each epoch carries over the
    last value of the previous one.
    """
    epoch_length = half_life * _HALF_LIVES_PER_EPOCH
    road_window = Window.partitionBy("road_id").orderBy("era", "window_start")
    epoch_window = Window.partitionBy("road_id", "era").orderBy("window_start")
    start = col("window_start")

    def decay(since: Column) -> Column:
        return F.pow(
            lit(0.5), intervals_between(since, start) / (half_life // MICROSECOND)
        )

    previous_start = col("previous_start")
    contribution = (1 - coalesce(decay(previous_start), lit(0.0))) * col("avg_speed")
    carryover = first("previous_value").over(epoch_window) * decay(
        first(previous_start).over(epoch_window)
    )
    return (
        readings.filter(isnotnull("road_id") & has_valid_speed())
        .groupBy("road_id", window_start().alias("window_start"))
        .agg(avg("average_speed").alias("avg_speed"))
        .withColumn("era", window_start(epoch_length, "window_start"))
        .withColumns(
            {
                "previous_start": lag(start).over(road_window),
                "scale": decay(col("era") + epoch_length),
            }
        )
        .withColumn(
            "within_era",
            F.sum(contribution / col("scale")).over(epoch_window) * col("scale"),
        )
        .withColumn("previous_value", lag("within_era").over(road_window))
        .select(
            "road_id",
            "window_start",
            "avg_speed",
            (col("within_era") + coalesce(carryover, lit(0.0))).alias("smoothed_speed"),
        )
    )


def detect_level_shifts(readings: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find the best-fitting change point in each road's hourly occupancy, with at least ``min_hours`` on each side.

    Levels are relative to the citywide mean for the same hour of day, which is set to 100.
    """
    hourly_occupancy = materialize(
        series.occupancy_windows(readings, ["road_id"], HOUR).withColumn(
            "hour_of_day", hour("window_start")
        )
    )
    citywide_mean = F.sum(col("occupancy") * col("reading_count")) / F.sum(
        "reading_count"
    )
    # Safe to broadcast: at most 24 rows.
    hourly_baseline = broadcast(
        hourly_occupancy.groupBy("hour_of_day").agg(citywide_mean.alias("usual"))
    )
    levels = hourly_occupancy.join(hourly_baseline, "hour_of_day").select(
        "road_id",
        col("window_start").alias("shift_at"),
        (col("occupancy") - col("usual")).alias("level"),
    )
    road_window = Window.partitionBy("road_id").orderBy("shift_at")
    preceding_window = road_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = road_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    level = col("level")
    candidate_splits = levels.select(
        "road_id",
        "shift_at",
        F.count("*").over(preceding_window).alias("hours_before"),
        (F.count("*").over(full_window) - F.count("*").over(preceding_window)).alias(
            "hours_after"
        ),
        F.sum(level).over(preceding_window).alias("sum_before"),
        (F.sum(level).over(full_window) - F.sum(level).over(preceding_window)).alias(
            "sum_after"
        ),
        F.sum(level * level).over(full_window).alias("squares"),
    ).filter(least("hours_before", "hours_after") >= min_hours)
    mean_before = col("sum_before") / col("hours_before")
    mean_after = col("sum_after") / col("hours_after")
    squared_error = (
        col("squares") - col("sum_before") * mean_before - col("sum_after") * mean_after
    )
    scored_split = struct(
        F.round(squared_error, 6).alias("error"),
        "shift_at",
        "hours_before",
        "hours_after",
        (100 + mean_before).alias("level_before"),
        (100 + mean_after).alias("level_after"),
    )
    return (
        candidate_splits.groupBy("road_id")
        .agg(F.min(scored_split).alias("best"))
        .select("road_id", "best.*")
        .drop("error")
    )
