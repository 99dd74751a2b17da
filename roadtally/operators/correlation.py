"""Lagged correlations between many time series, computed with matrix products instead of a pairwise self-join.

Series are hash-partitioned into *tiles* and time is split into blocks. Each task processes two tiles for one block,
which bounds its input size, and emits partial sums for every pair of series. The sums are exact integers, so they can
be merged across blocks in any order, and a constant series has a variance of exactly zero.
"""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    rint,
    sequence,
    when,
    xxhash64,
)

from roadtally.session import materialize

SERIES_PER_TILE = 64
# Values are split into two 19-bit limbs. For up to this many slots, sums of limb products are exact in a double.
SLOTS_PER_BLOCK = 2**13
_LIMB_BASE = 2**19
_UNITS_PER_PERCENT = 10**9

_SUMS = ("x", "y", "xx", "yy", "xy")
_TILE_SUMS_SCHEMA = f"lead string, follower string, lag int, n bigint, {', '.join(f'{name} decimal(38, 0)' for name in _SUMS)}"


def compute_lagged_correlations(
    points: DataFrame,
    max_lag: int,
    min_pairs: int,
    series_per_tile: int = SERIES_PER_TILE,
    slots_per_block: int = SLOTS_PER_BLOCK,
) -> DataFrame:
    """Compute the Pearson ``correlation`` of each distinct ``lead`` and ``follower`` series at lags 0 to ``max_lag``.

    ``points`` has a string ``series``, an integer ``slot`` and a ``percent`` from 0 to 100 with at most nine decimals.
    Results with fewer than ``min_pairs`` paired slots (``n``) are dropped. A constant series gives a null correlation.
    """
    if slots_per_block > SLOTS_PER_BLOCK:
        raise ValueError(
            f"sums are exact only for blocks of up to {SLOTS_PER_BLOCK} slots"
        )
    eligible_points = materialize(
        points.withColumn("length", count("*").over(Window.partitionBy("series")))
        .where(col("length") >= min_pairs)
        .select(
            "series", "slot", rint(col("percent") * _UNITS_PER_PERCENT).alias("units")
        )
    )
    num_tiles = max(
        math.ceil(
            eligible_points.select("series").distinct().count() / series_per_tile
        ),
        1,
    )
    sums = (
        _replicate_to_tiles(eligible_points, num_tiles, slots_per_block, max_lag)
        .groupBy("lead_tile", "follower_tile", "block")
        .applyInPandas(_make_tile_aggregator(max_lag), _TILE_SUMS_SCHEMA)
        .groupBy("lead", "follower", "lag")
        .agg(*(F.sum(name).alias(name) for name in ("n", *_SUMS)))
        .where(col("n") >= min_pairs)
    )
    correlation = expr(
        "try_divide(double(n * xy - x * y), sqrt(double(n * xx - x * x) * double(n * yy - y * y)))"
    )
    return sums.select("lead", "follower", "lag", "n", correlation.alias("correlation"))


def _replicate_to_tiles(
    points: DataFrame, num_tiles: int, slots_per_block: int, max_lag: int
) -> DataFrame:
    """Replicate each point to every tile pair and block that needs it, both as a lead and as a follower."""
    own_tile = pmod(xxhash64("series"), lit(num_tiles))
    other_tile = col("other")
    is_lead = col("leads")
    min_lead_slot = col("slot") - when(is_lead, 0).otherwise(max_lag)
    blocks = sequence(
        floor(min_lead_slot / slots_per_block), floor(col("slot") / slots_per_block)
    )
    return (
        points.withColumn("leads", explode(lit([True, False])))
        .withColumn("other", explode(sequence(lit(0), lit(num_tiles - 1))))
        .select(
            *points.columns,
            is_lead,
            when(is_lead, own_tile).otherwise(other_tile).alias("lead_tile"),
            when(is_lead, other_tile).otherwise(own_tile).alias("follower_tile"),
            explode(blocks).alias("block"),
        )
    )


def _make_tile_aggregator(max_lag: int):
    """Build the ``applyInPandas`` function as a closure, so executors need numpy and pandas but not this package.

    A matrix of large integers is represented as a list of (coefficient, matrix of small integers) terms.
    """

    def decompose_powers(pivoted: pd.DataFrame) -> tuple[list, list, list]:
        """Return the terms for element-wise powers 0, 1 and 2 of a slot-by-series table, with 0 for missing values."""
        high, low = np.divmod(pivoted.fillna(0).to_numpy(), _LIMB_BASE)
        squares = [
            (_LIMB_BASE**2, high * high),
            (2 * _LIMB_BASE, high * low),
            (1, low * low),
        ]
        return (
            [(1, pivoted.notna().to_numpy(float))],
            [(_LIMB_BASE, high), (1, low)],
            squares,
        )

    def multiply(left: list, right: list) -> np.ndarray:
        return sum(
            f * g * (a.T @ b).astype(np.int64).astype(object)
            for f, a in left
            for g, b in right
        )

    def aggregate_tile_pair(points: pd.DataFrame) -> pd.DataFrame:
        leads, followers = (
            points[points["leads"] == is_lead]
            .pivot(index="slot", columns="series", values="units")
            .astype(float)
            for is_lead in (True, False)
        )
        x0, x1, x2 = decompose_powers(leads)
        is_distinct_pair = (
            leads.columns.to_numpy()[:, None] != followers.columns.to_numpy()
        )
        sums_by_lag = []
        for lag in range(max_lag + 1):
            y0, y1, y2 = decompose_powers(followers.reindex(leads.index + lag))
            counts = multiply(x0, y0).astype(np.int64)
            rows, columns = np.nonzero(is_distinct_pair & (counts > 0))
            sums = {
                "lead": leads.columns[rows],
                "follower": followers.columns[columns],
                "n": counts[rows, columns],
            }
            for name, factors in zip(
                _SUMS, [(x1, y0), (x0, y1), (x2, y0), (x0, y2), (x1, y1)]
            ):
                sums[name] = np.array(
                    [Decimal(total) for total in multiply(*factors)[rows, columns]],
                    dtype=object,
                )
            sums_by_lag.append(pd.DataFrame(sums).assign(lag=lag))
        return pd.concat(sums_by_lag)

    return aggregate_tile_pair
