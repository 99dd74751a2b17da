"""Reconcile sensor readings against the installation history and the zone reference table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    lower,
    regexp_replace,
    struct,
    when,
)

from roadtally.functions.clock import date_of, intervals_since_epoch
from roadtally.functions.measures import normalize_zone
from roadtally.operators import series
from roadtally.operators.keyed import KeyFilter
from roadtally.session import materialize


def _min_struct_nulls_last(*columns: str) -> Column:
    """Build an aggregate that returns the minimum struct of the given columns, ordering nulls last."""
    sort_fields = [
        field
        for name in columns
        for field in (isnull(name).alias(f"no_{name}"), col(name))
    ]
    return F.min(struct(*sort_fields))


def _aggregate_sensor_locations(
    readings: DataFrame, installations: DataFrame
) -> DataFrame:
    """Aggregate readings per sensor and location over intervals that don't cross an installation time.

    The default grain is daily. Only the few days that an installation may split are rescanned at timestamp grain.
    """
    dated = series.filter_not_null(readings, "sensor_id", "event_time").withColumn(
        "day", date_of()
    )
    keys = ["sensor_id", "day"]

    def aggregate_readings(df: DataFrame, *extra_keys: str) -> DataFrame:
        aggs = {
            "reading_count": count("*"),
            "first_time": F.min("event_time"),
            "last_time": F.max("event_time"),
        }
        grouped = df.groupBy(*keys, "road_id", "zone", *extra_keys)
        return grouped.agg(*(agg.alias(name) for name, agg in aggs.items())).drop(
            *extra_keys
        )

    daily = materialize(aggregate_readings(dated))
    install_bounds = installations.groupBy(
        "sensor_id", date_of("first_time").alias("day")
    ).agg(
        F.min("first_time").alias("first_move"), F.max("first_time").alias("last_move")
    )
    split_days = KeyFilter(
        daily.join(install_bounds, keys).filter(
            "first_time < last_move AND first_move <= last_time"
        ),
        keys,
    )
    return (
        split_days.refused(daily)
        .unionByName(aggregate_readings(split_days.passed(dated), "event_time"))
        .drop("day")
    )


def validate_sensor_locations(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Count each sensor's readings by whether the reported location matches the installed location at event time.

    Readings are pre-aggregated before any shuffle. They are then as-of joined to the latest installation by unioning
    both onto one timeline and forward-filling the location.
    """
    installations = sensors.groupBy(
        "sensor_id", col("installed_at").alias("first_time")
    ).agg(_min_struct_nulls_last("road_id", "zone").alias("place"))
    combined = _aggregate_sensor_locations(readings, installations).unionByName(
        installations, allowMissingColumns=True
    )
    timeline = materialize(
        combined.withColumn("is_reading", isnotnull("reading_count"))
    )
    block = intervals_since_epoch(col("first_time"), series.BLOCK)
    filled = series.forward_fill(
        timeline, ["sensor_id"], block, ["first_time", "is_reading"], "place"
    )
    is_match = col("road_id").eqNullSafe(col("place.road_id")) & col("zone").eqNullSafe(
        col("place.zone")
    )
    outcome = (
        when(isnull("listed"), "UNKNOWN_SENSOR")
        .when(isnull("matches"), "NOT_YET_INSTALLED")
        .when(col("matches"), "MATCH")
        .otherwise("MISMATCH")
    )
    return (
        filled.filter("is_reading")
        .groupBy("sensor_id", when(isnotnull("place"), is_match).alias("matches"))
        .agg(
            F.sum("reading_count").alias("reading_count"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
        .join(
            sensors.select("sensor_id", lit(True).alias("listed")).distinct(),
            "sensor_id",
            "left",
        )
        .select(
            "sensor_id",
            outcome.alias("outcome"),
            "reading_count",
            "first_time",
            "last_time",
        )
    )


def compute_zone_coverage(
    zones: DataFrame, sensors: DataFrame, readings: DataFrame
) -> DataFrame:
    """Count installed, reporting and silent sensors per official zone for each day on which readings were received.

    The installed count is a running total of sensors added to and removed from the zone, which avoids generating
    daily rows for silent sensors.
    """
    zone_assignments = (
        sensors.groupBy("sensor_id", "installed_at")
        .agg(_min_struct_nulls_last("zone").alias("place"))
        .groupBy("sensor_id", date_of("installed_at").alias("since"))
        .agg(F.max(struct("installed_at", "place"))["place"]["zone"].alias("zone"))
        .withColumn(
            "until",
            lead("since").over(Window.partitionBy("sensor_id").orderBy("since")),
        )
    )
    report_dates = readings.select(
        "sensor_id", date_of("received_at").alias("report_date")
    )
    active_sensors = (
        report_dates.distinct()
        .join(zone_assignments, "sensor_id")
        .filter(
            "(since IS NULL OR since <= report_date) AND (until IS NULL OR report_date < until)"
        )
    )
    date_spine = zones.select(
        "zone", report_dates.agg(collect_set("report_date")).scalar().alias("dates")
    )

    def to_events(
        df: DataFrame,
        day: Column,
        delta: int = 0,
        reported: int = 0,
        in_spine: bool = False,
    ) -> DataFrame:
        values = {"moved": delta, "reported": reported, "wanted": in_spine}
        return df.select(
            "zone",
            day.alias("report_date"),
            *(lit(v).alias(name) for name, v in values.items()),
        )

    coverage_events = (
        to_events(date_spine, explode("dates"), in_spine=True)
        .union(to_events(zone_assignments, col("since"), delta=1))
        .union(
            to_events(
                zone_assignments.filter(isnotnull("until")), col("until"), delta=-1
            )
        )
        .union(to_events(active_sensors, col("report_date"), reported=1))
    )
    installed = col("installed_sensors")
    reporting = col("reporting_sensors")
    return (
        coverage_events.groupBy("zone", "report_date")
        .agg(
            F.sum("moved").alias("moved"),
            F.sum("reported").alias("reporting_sensors"),
            bool_or("wanted").alias("wanted"),
        )
        .withColumn(
            "installed_sensors",
            F.sum("moved").over(Window.partitionBy("zone").orderBy("report_date")),
        )
        .filter("wanted")
        .select(
            "zone",
            "report_date",
            installed,
            reporting,
            (installed - reporting).alias("silent_sensors"),
        )
    )


def match_zone_spellings(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Map each reported zone name to its ``official_zone`` and classify the match in ``verdict``.

    OFFICIAL is an exact match. MERGED differs only in underscores versus spaces, so KPIs group it with the official
    zone. KPIs treat any other name as a separate zone: VARIANT matches one official name ignoring case, spacing and
    punctuation, AMBIGUOUS matches several, and UNKNOWN matches none. ``splits_zone`` flags VARIANT and AMBIGUOUS
    names, whose devices need correcting.
    """
    match_key = lower(regexp_replace("zone", r"[^\p{L}\p{N}]", "")).alias("letters")
    normalized_zone = normalize_zone().alias("reported_as")
    candidates = zones.groupBy(match_key).agg(
        F.min("zone").alias("nearest"), count("*").alias("candidates")
    )
    official = coalesce(
        "exact", "merged_with", when(col("candidates") == 1, col("nearest"))
    )
    verdict = (
        when(isnotnull("exact"), "OFFICIAL")
        .when(isnotnull("merged_with"), "MERGED")
        .when(col("candidates") == 1, "VARIANT")
        .when(col("candidates") > 1, "AMBIGUOUS")
        .otherwise("UNKNOWN")
    )
    match_cols = {
        "official_zone": official,
        "verdict": verdict,
        "splits_zone": verdict.isin("VARIANT", "AMBIGUOUS"),
    }
    return (
        series.filter_not_null(readings, "zone")
        .groupBy("zone")
        .agg(
            count("*").alias("reading_count"),
            count_distinct("sensor_id").alias("sensor_count"),
        )
        .select("*", match_key, normalized_zone)
        .join(zones.select("zone", col("zone").alias("exact")), "zone", "left")
        .join(
            zones.groupBy(normalized_zone).agg(F.min("zone").alias("merged_with")),
            "reported_as",
            "left",
        )
        .join(candidates, "letters", "left")
        .withColumns(match_cols)
        .select("zone", *match_cols, "reading_count", "sensor_count")
    )
