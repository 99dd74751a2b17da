"""Adjust each road's occupancy for the hours in which its sensors reported.

A two-way fixed-effects model with a ridge penalty fits each road's hourly means as a road effect plus an hour effect.
Given one set of effects, each effect in the other set depends only on its own road-hour observations.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
)

from roadtally.functions.clock import HOUR, intervals_since_epoch
from roadtally.models.vectors import array_literal
from roadtally.operators import series
from roadtally.session import materialize

# The system's smallest eigenvalue is at least 1, so this bounds the error of the effects, in percentage points.
_TOLERANCE = 1e-7
MAX_STEPS = 1_000


def compute_adjusted_occupancy(
    readings: DataFrame, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Return each road's raw mean occupancy and its ``occupancy_index`` (100 plus the road effect).

    Road data stays distributed. The hour effects are a single vector on the driver, with at most 8,784 values per year.
    Raises ``ArithmeticError`` if the solver does not converge within ``max_steps`` iterations.
    """
    road_hours = materialize(
        series.occupancy_windows(readings, ["road_id"], HOUR).select(
            "road_id",
            intervals_since_epoch(col("window_start"), HOUR).alias("hour"),
            "occupancy",
        )
    )
    hourly_totals = (
        road_hours.groupBy("hour").agg(count("*"), F.sum("occupancy")).collect()
    )
    roads = _solve_hour_effects(road_hours, hourly_totals, max_steps)
    return roads.select(
        "road_id",
        "hours_seen",
        "raw_occupancy",
        (100 + col("effect")).alias("occupancy_index"),
    )


def _aggregate_by_road(road_hours: DataFrame, *extra_aggs: Column) -> DataFrame:
    return road_hours.groupBy("road_id").agg(
        count("*").alias("hours_seen"),
        avg("occupancy").alias("raw_occupancy"),
        *extra_aggs,
    )


def _solve_hour_effects(
    road_hours: DataFrame, hourly_totals: list[Row], max_steps: int
) -> DataFrame:
    """Solve for the hour effects by conjugate gradients and return each road with its ``effect``.

    Each iteration is a single pass over the roads and needs no join.
    """
    hours, road_counts, occupancy_sums = (
        np.array(hourly_totals, dtype=float).reshape(-1, 3).T
    )
    global_mean = float(occupancy_sums.sum() / max(road_counts.sum(), 1))

    indexed_hours = posexplode(array_literal(hours.astype(np.int64))).alias(
        "position", "hour"
    )
    hour_positions = broadcast(
        road_hours.sparkSession.range(0, 1, 1, 1).select(indexed_hours)
    )
    roads = materialize(
        _aggregate_by_road(
            road_hours.join(hour_positions, "hour"),
            collect_list("position").alias("positions"),
        )
    )
    hour_count = col("hours_seen")
    unadjusted_effect = (
        (col("raw_occupancy") - global_mean) * hour_count / (hour_count + 1)
    )

    def compute_hour_adjustment(hour_effects: np.ndarray) -> Column:
        effects = array_literal(hour_effects)
        return aggregate(
            "positions", lit(0.0), lambda acc, position: acc + effects[position]
        ) / (hour_count + 1)

    def sum_by_hour(road_value: Column) -> np.ndarray:
        exploded_df = roads.withColumn("value", road_value).select(
            explode("positions").alias("position"), "value"
        )
        return np.array(
            [
                total
                for _, total in sorted(
                    exploded_df.groupBy("position").sum("value").collect()
                )
            ]
        )

    hour_effects = _conjugate_gradients(
        multiply=lambda effects: (road_counts + 1) * effects
        - sum_by_hour(compute_hour_adjustment(effects)),
        target=occupancy_sums
        - global_mean * road_counts
        - sum_by_hour(unadjusted_effect),
        diagonal=road_counts + 1,
        max_steps=max_steps,
    )
    return roads.withColumn(
        "effect", unadjusted_effect - compute_hour_adjustment(hour_effects)
    )


def _conjugate_gradients(
    multiply: Callable[[np.ndarray], np.ndarray],
    target: np.ndarray,
    diagonal: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Solve the positive definite system ``multiply(x) = target``, preconditioned by its approximate ``diagonal``."""
    solution, residual = np.zeros_like(target), target
    direction = residual / diagonal
    rho = residual @ direction
    steps = 0
    while not np.linalg.norm(residual) <= _TOLERANCE:
        if (steps := steps + 1) > max_steps:
            raise ArithmeticError(
                f"the residual is still {np.linalg.norm(residual):.3g} after {max_steps} steps"
            )
        matrix_product = multiply(direction)
        step_size = rho / (direction @ matrix_product)
        solution = solution + step_size * direction
        residual = residual - step_size * matrix_product
        rho, prev_rho = residual @ (residual / diagonal), rho
        direction = residual / diagonal + rho / prev_rho * direction
    return solution
