"""Citywide daily seasonality of occupancy, used as a forecasting feature."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, minute

from roadtally.functions.clock import HOUR, is_weekend
from roadtally.models.vectors import array_literal

# Prior weight, in windows, for shrinking each weekday or weekend hourly mean towards that hour's mean over all days.
_PRIOR_WINDOWS = 20


@dataclass(frozen=True)
class DailyCycle:
    """Hourly offsets from a location's mean occupancy, in percentage points: weekdays in row 0, weekends in row 1."""

    excess: np.ndarray

    @classmethod
    def learn(cls, windows: DataFrame, location_keys: Sequence[str]) -> DailyCycle:
        """Fit the seasonal offsets from mean ``occupancy`` per ``location_keys`` and ``window_start``."""
        excess = col("occupancy") - avg("occupancy").over(
            Window.partitionBy(*location_keys)
        )
        hourly_totals = (
            windows.withColumn("excess", excess)
            .groupBy(is_weekend("window_start").cast("int"), F.hour("window_start"))
            .agg(F.sum("excess"), F.count("*"))
        )
        sums = np.zeros((2, 24))
        counts = np.zeros((2, 24))
        for weekend, hour, total, count in hourly_totals.collect():
            sums[weekend, hour], counts[weekend, hour] = total, count
        prior_means = sums.sum(axis=0) / (counts.sum(axis=0) + 1)
        return cls((sums + _PRIOR_WINDOWS * prior_means) / (counts + _PRIOR_WINDOWS))

    def in_hour(self, time: Column) -> Column:
        """Return the seasonal offset for the hour containing ``time``."""
        return array_literal(self.excess)[is_weekend(time).cast("int")][F.hour(time)]

    def at(self, time: Column) -> Column:
        """Return the seasonal offset at ``time``, linearly interpolated between the two nearest hour midpoints."""
        shifted_time = time - HOUR / 2
        fraction = minute(shifted_time) / 60
        return (
            self.in_hour(shifted_time) * (1 - fraction)
            + self.in_hour(shifted_time + HOUR) * fraction
        )
