"""Skew-resistant helpers for ordered operations on each key's readings.

A window partitioned by sensor alone would sort a hot sensor's entire history in one task. These helpers split each
key's series into time blocks and give each block only the context it needs from neighbouring blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    last,
    max_by,
    struct,
    when,
    window,
)

from roadtally.functions.clock import HOUR, TEN_MINUTES, format_interval, window_start
from roadtally.functions.measures import has_valid_occupancy, normalize_zone

# Default block duration. Shorter blocks spread a hot key over more tasks without affecting results.
BLOCK = HOUR


def filter_valid_occupancy(readings: DataFrame, *required_cols: str) -> DataFrame:
    """Keep readings with a valid occupancy and no nulls in ``required_cols``, and normalize their zone names."""
    return (
        filter_not_null(readings, *required_cols)
        .filter(has_valid_occupancy())
        .withColumn("zone", normalize_zone())
    )


def filter_not_null(df: DataFrame, *required_cols: str) -> DataFrame:
    """Keep rows with no nulls in ``required_cols``. Unlike ``dropna``, this filter is pushed down to the file scan."""
    for name in required_cols:
        df = df.filter(isnotnull(name))
    return df


def occupancy_windows(
    readings: DataFrame, keys: Sequence[str], window_duration: timedelta = TEN_MINUTES
) -> DataFrame:
    """Compute mean ``occupancy`` and ``reading_count`` per key and ``window_start``.

    Each key has at most one row per time window, so its series is bounded by the time range, not by reading volume.
    """
    return (
        filter_valid_occupancy(readings, *keys)
        .groupBy(*keys, window_start(window_duration).alias("window_start"))
        .agg(
            avg("occupancy_rate").alias("occupancy"), count("*").alias("reading_count")
        )
    )


def deduplicate_readings(
    readings: DataFrame, columns: Sequence[str], derived: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by sensor and event time, keeping ``columns`` from the reading with the highest ``reading_id``.

    ``derived`` columns must be determined by sensor and time. Input already partitioned by them isn't shuffled again.
    """
    return (
        filter_not_null(readings, "sensor_id", "event_time")
        .groupBy("event_time", "sensor_id", *derived)
        .agg(*(max_by(name, "reading_id").alias(name) for name in columns))
    )


def deduplicate_into_blocks(
    readings: DataFrame, columns: Sequence[str], block: timedelta, few_copies: bool
) -> DataFrame:
    """Apply :func:`deduplicate_readings` and add each reading's ``block``.

    Deduplication uses a separate shuffle so that heavily duplicated input can't overload one task. Set ``few_copies``
    when duplicates are rare, so that one shuffle serves both this step and later windows over sensor and block.
    """
    if not few_copies:
        return deduplicate_readings(readings, columns).withColumn(
            "block", window_start(block)
        )
    repartitioned = readings.withColumn("block", window_start(block)).repartition(
        "sensor_id", "block"
    )
    return deduplicate_readings(repartitioned, columns, derived=["block"])


def assign_blocks_with_lookback(
    df: DataFrame, lookback: timedelta, block: timedelta = BLOCK
) -> DataFrame:
    """Assign rows to a ``block``, copying in rows up to ``lookback`` before it, flagged as ``borrowed``."""
    return _assign_overlapping_blocks(df, lookback, block).withColumn(
        "borrowed", col("event_time") < col("block") + lookback
    )


def assign_blocks_with_lookahead(
    df: DataFrame, lookahead: timedelta, block: timedelta = BLOCK
) -> DataFrame:
    """Assign rows to a ``block``, copying in rows less than ``lookahead`` after it, flagged as ``borrowed``."""
    return _assign_overlapping_blocks(df, lookahead, block).withColumn(
        "borrowed", col("event_time") >= col("block") + block
    )


def _assign_overlapping_blocks(
    df: DataFrame, overlap: timedelta, block: timedelta
) -> DataFrame:
    windows = window(
        "event_time", format_interval(block + overlap), format_interval(block)
    )
    return df.withColumn("block", windows["start"])


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_cols: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Fill nulls in ``value_col`` with the key's last non-null value, with unbounded lookback.

    ``block`` must be non-decreasing when sorted by ``order_cols``. Only each block's last value enters the per-key
    window.
    """
    df = df.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        df.groupBy(*block_keys)
        .agg(
            max_by(value_col, when(isnotnull(value_col), struct(*order_cols))).alias(
                "_last"
            )
        )
        .select(
            *block_keys,
            last("_last", ignorenulls=True).over(preceding_window).alias("_inherited"),
        )
        .filter(isnotnull("_inherited"))
    )
    cumulative_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_value = coalesce(
        last(value_col, ignorenulls=True).over(cumulative_window), "_inherited"
    )
    return (
        df.join(carryover, block_keys, "left")
        .withColumn(value_col, filled_value)
        .drop("_block", "_inherited")
    )
