"""A Markov chain per road over the three live statuses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    lead,
    lit,
    struct,
    when,
)

from roadtally.functions.clock import TEN_MINUTES
from roadtally.functions.labels import live_status
from roadtally.functions.measures import round_for_comparison
from roadtally.operators import series

# Maps each live status to its output probability column.
_PROBABILITY_COLUMNS = {
    "Fluide": "p_fluid",
    "Dense": "p_dense",
    "Congestion": "p_congested",
}


def forecast_status_probabilities(readings: DataFrame, steps: int = 6) -> DataFrame:
    """Return the probability of each status ``steps`` ten-minute windows ahead, per road and initial status.

    Transition probabilities are estimated from the road's own transitions between adjacent windows. A status with no
    observed outgoing transitions is treated as absorbing.
    """
    road_window = Window.partitionBy("road_id").orderBy("window_start")
    is_adjacent = (
        lead("window_start").over(road_window) == col("window_start") + TEN_MINUTES
    )
    transitions = (
        series.occupancy_windows(readings, ["road_id"])
        .withColumn("status", live_status(round_for_comparison("occupancy")))
        .withColumn("next_status", when(is_adjacent, lead("status").over(road_window)))
        .filter(isnotnull("next_status"))
    )

    def build_distribution(probs: dict[str, Column]) -> Column:
        return struct(
            *(
                prob.alias(_PROBABILITY_COLUMNS[status])
                for status, prob in probs.items()
            )
        )

    def estimate_transition_row(source: str) -> Column:
        is_source = col("status") == source
        probs = {
            target: avg(when(is_source, (col("next_status") == target).cast("double")))
            for target in _PROBABILITY_COLUMNS
        }
        return build_distribution(
            {
                target: coalesce(prob, lit(float(source == target)))
                for target, prob in probs.items()
            }
        )

    def apply_transition(distribution: Column, _: Column) -> Column:
        return build_distribution(
            {
                target: sum(
                    distribution[_PROBABILITY_COLUMNS[source]]
                    * col(source)[_PROBABILITY_COLUMNS[target]]
                    for source in _PROBABILITY_COLUMNS
                )
                for target in _PROBABILITY_COLUMNS
            }
        )

    transition_matrices = transitions.groupBy("road_id").agg(
        *(
            estimate_transition_row(source).alias(source)
            for source in _PROBABILITY_COLUMNS
        ),
        *(
            count_if(col("status") == source).alias(f"{source}_count")
            for source in _PROBABILITY_COLUMNS
        ),
    )
    initial_states = [
        struct(
            lit(source).alias("from_status"),
            col(f"{source}_count").alias("transition_count"),
        )
        for source in _PROBABILITY_COLUMNS
    ]
    initial_distribution = build_distribution(
        {
            status: (col("from_status") == status).cast("double")
            for status in _PROBABILITY_COLUMNS
        }
    )
    return (
        transition_matrices.select("*", inline(array(*initial_states)))
        .filter(col("transition_count") > 0)
        .withColumn(
            "outlook",
            aggregate(
                array_repeat(lit(0), steps), initial_distribution, apply_transition
            ),
        )
        .select("road_id", "from_status", "transition_count", "outlook.*")
    )
