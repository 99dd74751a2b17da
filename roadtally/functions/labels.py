"""The town's traffic classification thresholds and labels.

Null values match no threshold and get the scale's default label. NaN compares greater than every number.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when


@dataclass(frozen=True)
class ThresholdScale:
    """Classifies a value by the first matching threshold."""

    passes: Callable[[Column, float], Column]
    thresholds: dict[str, float]
    otherwise: str

    def __call__(self, value: Column) -> Column:
        matches = [
            when(self.passes(value, threshold), label)
            for label, threshold in self.thresholds.items()
        ]
        return coalesce(*matches, lit(self.otherwise))


# Occupancy percentages above which traffic is classified as congested or dense.
CONGESTION_THRESHOLD = 80
DENSE_THRESHOLD = 50

# Published scales. Speed thresholds are in km/h; all others are occupancy percentages.
traffic_level = ThresholdScale(
    operator.lt, {"LOW": 20, "MODERATE": 50, "HIGH": 80}, "CRITICAL"
)
speed_category = ThresholdScale(
    operator.gt, {"FAST": 80, "NORMAL": 50, "SLOW": 30}, "VERY_SLOW"
)
congestion_status = ThresholdScale(
    operator.gt, {"CRITICAL": 80, "HIGH": 50, "MODERATE": 30}, "LOW"
)
congestion_priority = ThresholdScale(
    operator.gt, {"URGENT": 80, "HIGH": 50, "MODERATE": 30}, "LOW"
)
live_status = ThresholdScale(
    operator.gt,
    {"Congestion": CONGESTION_THRESHOLD, "Dense": DENSE_THRESHOLD},
    "Fluide",
)

# Hours of the day in the peak periods and in the midday period between them.
PEAK_HOURS = (7, 8, 9, 17, 18, 19)
MIDDAY_HOURS = (10, 11, 12, 13, 14, 15, 16)


def alert_status(congestion_rate: Column) -> Column:
    """Return ALERT for any non-null congestion rate, however low, and NORMAL otherwise."""
    return when(congestion_rate.isNull(), "NORMAL").otherwise("ALERT")


def time_band(timestamp: Column | str) -> Column:
    """Classify a timestamp as PEAK, MIDDAY or OFF_PEAK by hour of day."""
    hour = F.hour(timestamp)
    return (
        when(hour.isin(*PEAK_HOURS), "PEAK")
        .when(hour.isin(*MIDDAY_HOURS), "MIDDAY")
        .otherwise("OFF_PEAK")
    )
