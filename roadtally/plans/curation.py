"""Clean the full readings archive in one job, quarantining rejected readings and reconciling row counts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, when, zeroifnull

from roadtally import schemas
from roadtally.functions.clock import date_of
from roadtally.functions.measures import finite_or_null, normalize_zone
from roadtally.operators.verdicts import KEPT, VERDICTS, classify_readings
from roadtally.plans.checks import require_equal_counts
from roadtally.session import materialize, run_concurrently
from roadtally.sources.parquet import ParquetTable

_KEPT_SCHEMA = f"{schemas.READING}, event_date date"
_QUARANTINE_SCHEMA = f"{schemas.READING}, verdict string"


class CuratedArchive:
    """Two tables under one folder: ``kept``, partitioned by event date, and ``quarantine``, partitioned by verdict."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.kept = ParquetTable(spark, f"{folder}/kept", _KEPT_SCHEMA, ("event_date",))
        self.quarantine = ParquetTable(
            spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA, ("verdict",)
        )

    def rebuild(self, readings: DataFrame, road_types: DataFrame) -> DataFrame:
        """Overwrite both tables and return :meth:`zone_report`. Raises if its total differs from the input row count."""
        classified = classify_readings(readings, road_types)
        is_kept = col("verdict") == KEPT
        valid_readings = classified.filter(is_kept).withColumn("event_date", date_of())
        writes = {
            "kept": partial(self.kept.replace_where, lit(True), valid_readings),
            "quarantine": partial(
                self.quarantine.replace_where, lit(True), classified.filter(~is_kept)
            ),
        }
        run_concurrently(readings.sparkSession, writes)
        zone_total = sum(col(f"{name}_count") for name in VERDICTS)
        observation = Observation()
        report = materialize(
            self.zone_report().observe(
                observation, zeroifnull(F.sum(zone_total)).alias("rows")
            )
        )
        require_equal_counts(self.folder, readings.count(), observation.get["rows"])
        return report

    def zone_report(self) -> DataFrame:
        """Return each zone's reading count per verdict and its mean occupancy before and after cleaning."""
        verdict = col("verdict")
        occupancy = finite_or_null("occupancy_rate")
        counts = [count_if(verdict == name).alias(f"{name}_count") for name in VERDICTS]
        rates = [
            avg(occupancy).alias("raw_rate"),
            avg(when(verdict == KEPT, occupancy)).alias("clean_rate"),
        ]
        return (
            self._stored().groupBy(normalize_zone().alias("zone")).agg(*counts, *rates)
        )

    def _stored(self) -> DataFrame:
        valid_readings = (
            self.kept.read().drop("event_date").withColumn("verdict", lit(KEPT))
        )
        return valid_readings.unionByName(self.quarantine.read())
