"""Column expressions for validating, aggregating and rounding measures."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, replace, when

# Maps each event measure to the column name of its average.
AVG_COLUMN_NAMES = {
    "vehicle_count": "avg_vehicle_count",
    "average_speed": "avg_speed",
    "occupancy_rate": "avg_occupancy_rate",
}


def normalize_zone(zone: Column | str = "zone") -> Column:
    """Replace spaces in a zone name with underscores, as used in directory names and reports."""
    return replace(zone, lit(" "), lit("_"))


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. NaN also fails the check, since Spark orders it above every number."""
    return F.abs(value) < math.inf


def finite_or_null(column: Column | str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinite values with null."""
    value = (col(column) if isinstance(column, str) else column).cast("double")
    return when(is_finite(value), value)


def has_valid_occupancy() -> Column:
    """Check whether the reading's occupancy is between 0 and 100, inclusive."""
    return col("occupancy_rate").between(0, 100)


def has_valid_speed() -> Column:
    """Check whether the reading's speed is finite and non-negative."""
    speed = col("average_speed")
    return (speed >= 0) & (speed < math.inf)


def count_and_means() -> list[Column]:
    """Return aggregate expressions for the row count and the average of each measure's finite values."""
    avg_exprs = [
        avg(finite_or_null(measure)).alias(alias)
        for measure, alias in AVG_COLUMN_NAMES.items()
    ]
    return [count("*").alias("measurements_count"), *avg_exprs]


def round_for_comparison(value: Column | str) -> Column:
    """Round to nine decimal places so floating-point summation order doesn't affect threshold comparisons."""
    return F.round(value, 9)


def round_for_reporting(value: Column | str) -> Column:
    """Round to two decimal places for dashboards, with ties rounded away from zero."""
    return F.round(value, 2)
