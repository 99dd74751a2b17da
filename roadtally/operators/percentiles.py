"""Exact percentiles for groups of any size.

Spark's exact ``percentile`` collects a group's distinct values in one task. This module first builds a histogram to
locate the bin containing each target rank. If that bin has a single distinct value, as it does for low-precision
measures, the rank is resolved. Otherwise another pass refines only that bin: small bins are sorted, and large bins
are split into a finer histogram.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    floor,
    lit,
    log1p,
    percentile,
    signum,
    when,
)

from roadtally.operators.keyed import null_safe_join
from roadtally.session import (
    broadcast_if_small,
    prepare_lookup,
    materialize,
    weighted_row_count,
)

Position = Callable[[Column], Column]

# Log-scale bins per factor of e. Enough to put distinct two-decimal percentages in separate bins.
FINE_BINS = 16_384
# Maximum number of a group's distinct values to process in one task.
VALUES_PER_TASK = 200_000


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_fns: Mapping[str, Position],
    weight_col: str | None = None,
    sums: Sequence[str] = (),
    resolution: int = FINE_BINS,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Return, per key, the row count ``n``, the totals of ``sums``, and the value of ``value_col`` at each named rank.

    Each rank function maps ``n`` to a 1-based ascending rank. Values must be finite. ``weight_col`` optionally gives
    each row's frequency. A lower ``resolution`` gives a smaller histogram but wider bins to sort.
    """
    value = col(value_col)
    low = col("low")
    high = col("high")
    end_rank = col("through")
    rank_offset = end_rank - col("copies")
    target_ranks = {name: rank_fn(col("n")) for name, rank_fn in rank_fns.items()}

    def contains_target_rank(first: Column, last: Column) -> Column:
        return reduce(
            operator.or_, (rank.between(first, last) for rank in target_ranks.values())
        )

    binned = df.withColumns(
        {
            "bin": floor(signum(value) * log1p(F.abs(value)) * resolution),
            "copies": col(weight_col) if weight_col else lit(1),
        }
    )
    bins = _histogram(binned, keys, value_col, sums).filter(
        contains_target_rank(rank_offset + 1, end_rank)
    )
    is_unresolved = (low < high) & contains_target_rank(rank_offset + 2, end_rank - 1)
    max_bin_size = math.inf
    while max_bin_size > values_per_task:
        bins = materialize(bins)
        unresolved = bins.filter(is_unresolved)
        count, max_bin_size = unresolved.agg(
            weighted_row_count(unresolved), F.max("copies")
        ).first()
        if not count:
            break
        sub_bins = _refine_bins(
            binned,
            broadcast_if_small(unresolved, count),
            keys,
            value_col,
            values_per_task,
        )
        bins = bins.filter(~is_unresolved).unionByName(
            sub_bins.filter(contains_target_rank(rank_offset + 1, end_rank))
        )
    return bins.groupBy(*keys, "n", *sums).agg(
        *(
            F.max(
                when(rank == end_rank, high).when(
                    rank.between(rank_offset + 1, end_rank), low
                )
            ).alias(name)
            for name, rank in target_ranks.items()
        )
    )


def _histogram(
    binned: DataFrame, keys: Sequence[str], value_col: str, sums: Sequence[str]
) -> DataFrame:
    """Compute each bin's bounds (``low``, ``high``), count (``copies``) and cumulative count (``through``)."""
    cumulative_window = Window.partitionBy(*keys).orderBy("bin")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bins = binned.groupBy(*keys, "bin").agg(
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
        *(F.sum(name).alias(name) for name in ("copies", *sums)),
    )
    return bins.withColumns(
        {
            "through": F.sum("copies").over(cumulative_window),
            "n": F.sum("copies").over(group_window),
            **{name: F.sum(name).over(group_window) for name in sums},
        }
    )


def _refine_bins(
    binned: DataFrame,
    bins: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_parts: int,
) -> DataFrame:
    """Split each bin by distinct value, or into ``max_parts`` equal-width sub-bins if its count exceeds that limit."""
    value = col(value_col)
    low = col("low")
    high = col("high")
    sub_bin = when(
        col("copies") > max_parts, floor((value - low) / (high - low) * max_parts)
    ).otherwise(value)
    values = binned.select(*keys, "bin", value_col, col("copies").alias("weight"))
    bin_window = Window.partitionBy(*keys, "low").orderBy("part")
    return (
        null_safe_join(values, bins, [*keys, "bin"])
        .filter(value.between(low, high))
        .groupBy(*bins.columns, sub_bin.alias("part"))
        .agg(
            F.min(value_col).alias("part_low"),
            F.max(value_col).alias("part_high"),
            F.sum("weight").alias("weight"),
        )
        .withColumn(
            "through", col("through") - col("copies") + F.sum("weight").over(bin_window)
        )
        .withColumns(
            {"low": col("part_low"), "high": col("part_high"), "copies": col("weight")}
        )
        .select(*bins.columns)
    )


def nearest_rank(percent: int) -> Position:
    """Return the nearest-rank function for a percentile: ``ceil(n * percent / 100)``."""
    return lambda n: _div_by_100(n * percent + 99)


def interpolated_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    weight_col: str | None = None,
) -> DataFrame:
    """Compute ``n`` and each named percentile per key, interpolating linearly between adjacent values."""
    rank_fns: dict[str, Position] = {}
    percentile_cols = []
    for name, percent in percentiles.items():
        rank_fns[f"{name}_low"] = lambda n, p=percent: _div_by_100((n - 1) * p) + 1
        rank_fns[f"{name}_high"] = (
            lambda n, p=percent: _div_by_100((n - 1) * p + 99) + 1
        )
        low = col(f"{name}_low")
        high = col(f"{name}_high")
        percentile_cols.append(
            (low + (high - low) * ((col("n") - 1) * percent % 100 / 100)).alias(name)
        )
    return values_at_ranks(df, keys, value_col, rank_fns, weight_col).select(
        *keys, "n", *percentile_cols
    )


def median_and_mad(
    frequencies: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute ``n``, the ``median`` and the median absolute ``deviation`` per key.

    ``frequencies`` has one row per key and distinct value. If no key has more than ``values_per_task`` distinct
    values, both medians are computed in a single shuffle. Otherwise each is computed from a histogram.
    """
    frequencies = materialize(frequencies)
    abs_deviation = F.abs(col(value_col) - col("median"))
    if (
        frequencies.groupBy(*keys)
        .count()
        .filter(col("count") > values_per_task)
        .isEmpty()
    ):
        return (
            frequencies.withColumn(
                "median",
                percentile(value_col, 0.5, col(weight_col)).over(
                    Window.partitionBy(*keys)
                ),
            )
            .groupBy(*keys, "median")
            .agg(
                F.sum(weight_col).alias("n"),
                percentile(abs_deviation, 0.5, col(weight_col)).alias("deviation"),
            )
        )
    medians = prepare_lookup(
        interpolated_percentiles(
            frequencies, keys, value_col, {"median": 50}, weight_col
        )
    )
    deviations = null_safe_join(frequencies, medians, keys).select(
        *keys, "median", weight_col, abs_deviation.alias("distance")
    )
    return interpolated_percentiles(
        deviations, [*keys, "median"], "distance", {"deviation": 50}, weight_col
    )


def _div_by_100(number: Column) -> Column:
    return call_function("div", number, lit(100))
