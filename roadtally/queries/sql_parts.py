"""Shared SQL fragments for the DuckDB queries. They share no logic with the Spark implementation."""

from __future__ import annotations

from roadtally.schemas import EVENT_FIELDS

EVENT_COLUMNS = ", ".join(EVENT_FIELDS)
ZONE = "replace(zone, ' ', '_')"
HAS_OCCUPANCY = "occupancy_rate BETWEEN 0 AND 100"
HAS_SPEED = "isfinite(average_speed) AND average_speed >= 0"
ON_TIME = "event_time BETWEEN received_at - INTERVAL 10 MINUTE AND received_at + INTERVAL 10 MINUTE"
WINDOW_START = "time_bucket(INTERVAL 10 MINUTE, event_time)"


def all_not_null(*columns: str) -> str:
    """Build a predicate that requires all of the columns to be non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def finite_mean(column: str) -> str:
    """Build an aggregate expression for the mean of a column's finite values."""
    return f"avg({column}) FILTER (isfinite({column}))"


COUNT_AND_MEANS = f"""count(*) AS measurements_count, avg(vehicle_count) AS avg_vehicle_count,
    {finite_mean("average_speed")} AS avg_speed, {finite_mean("occupancy_rate")} AS avg_occupancy_rate"""


def rounded(expr: str, *scales: int) -> str:
    """Build an expression that rounds a double's decimal string half away from zero, to each of ``scales`` in turn."""
    decimal_expr = f"TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 22))"
    for scale in scales:
        decimal_expr = f"round({decimal_expr}, {scale})"
    return f"coalesce(CAST(CAST({decimal_expr} AS VARCHAR) AS DOUBLE), {expr})"


def _threshold_case_sql(
    expr: str, highest: str, high: str, medium: str, low: str
) -> str:
    when_clauses = f"WHEN {expr} > 80 THEN '{highest}' WHEN {expr} > 50 THEN '{high}' WHEN {expr} > 30 THEN '{medium}'"
    return f"CASE {when_clauses} ELSE '{low}' END"


def traffic_level_sql(expr: str) -> str:
    """Build a CASE expression that maps an occupancy to its traffic level."""
    when_clauses = f"WHEN {expr} < 20 THEN 'LOW' WHEN {expr} < 50 THEN 'MODERATE' WHEN {expr} < 80 THEN 'HIGH'"
    return f"CASE {when_clauses} ELSE 'CRITICAL' END"


def speed_category_sql(expr: str) -> str:
    """Build a CASE expression that maps a speed to its category."""
    return _threshold_case_sql(expr, "FAST", "NORMAL", "SLOW", "VERY_SLOW")


def congestion_status_sql(expr: str) -> str:
    """Build a CASE expression that maps a congestion rate to its status."""
    return _threshold_case_sql(expr, "CRITICAL", "HIGH", "MODERATE", "LOW")


def congestion_priority_sql(expr: str) -> str:
    """Build a CASE expression that maps a congestion rate to its priority."""
    return _threshold_case_sql(expr, "URGENT", "HIGH", "MODERATE", "LOW")


def live_status_sql(expr: str) -> str:
    """Build a CASE expression that maps an occupancy to its live status."""
    return _threshold_case_sql(expr, "Congestion", "Dense", "Fluide", "Fluide")


def alert_status_sql(expr: str) -> str:
    """Build a CASE expression that maps a congestion rate to its alert status: NORMAL if null, otherwise ALERT."""
    return f"CASE WHEN {expr} IS NULL THEN 'NORMAL' ELSE 'ALERT' END"


def _json_objects_sql(table: str, text_expr: str) -> str:
    """Build a subquery that parses ``text_expr`` as a strict JSON object for each row of ``table``.

    Adds the top-level keys (``names``), JSON types (``kinds``) and string values (``texts``), or nulls if parsing
    fails.
    """
    masked_body = r"""regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    is_strict = rf"NOT regexp_matches({masked_body}, '(?i)nan|inf|,\s*[\]}}]') AND regexp_matches(body, '^\s*\{{')"
    return f"""(
    SELECT *, json_keys(doc) AS names, json_type(doc, '$.*') AS kinds, json_extract_string(doc, '$.*') AS texts
    FROM (SELECT *, CASE WHEN json_valid(body) AND {is_strict} THEN body END AS doc
          FROM (SELECT *, {text_expr} AS body FROM {table})))"""


def _decoded_events_sql(objects_sql: str, size_expr: str) -> str:
    """Build a subquery that adds the eight event fields and a rejection ``reason`` (null if valid) to parsed rows."""

    def get_last(list_col: str, name: str) -> str:
        return f"list_reverse({list_col})[list_position(list_reverse(names), '{name}')]"

    def cast_field(name: str, types: str, dtype: str) -> str:
        return f"CASE WHEN {get_last('kinds', name)} IN ({types}) THEN TRY_CAST({get_last('texts', name)} AS {dtype}) END"

    integer_types = "'BIGINT', 'UBIGINT'"
    numeric_types = "'BIGINT', 'UBIGINT', 'DOUBLE'"
    fields = {
        name: cast_field(name, "'VARCHAR'", "VARCHAR")
        for name in ("sensor_id", "road_id", "road_type", "zone")
    }
    fields["vehicle_count"] = cast_field("vehicle_count", integer_types, "BIGINT")
    fields["average_speed"] = cast_field("average_speed", numeric_types, "DOUBLE")
    fields["occupancy_rate"] = cast_field("occupancy_rate", numeric_types, "DOUBLE")
    timestamp_pattern = r"'\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'"
    time_expr = get_last("texts", "event_time")
    fields[
        "event_time"
    ] = f"""CASE WHEN regexp_full_match({time_expr}, {timestamp_pattern}) AND {time_expr} >= '0001'
        THEN TRY_CAST({time_expr} AS TIMESTAMP) END"""
    has_type_error = " OR ".join(
        f"({name} IS NULL AND {get_last('kinds', name)} <> 'NULL')" for name in fields
    )
    return f"""(
    SELECT *, CASE WHEN coalesce({size_expr}, 0) = 0 THEN 'EMPTY'
                   WHEN body IS NULL THEN 'BAD_ENCODING'
                   WHEN doc IS NULL THEN 'NOT_AN_OBJECT'
                   WHEN event_time IS NULL THEN 'BAD_TIME'
                   WHEN coalesce(length(zone), 0) NOT BETWEEN 1 AND 60 THEN 'BAD_ZONE'
                   WHEN {has_type_error} OR isinf(average_speed) OR isinf(occupancy_rate) THEN 'BAD_FIELD' END AS reason
    FROM (SELECT *, {", ".join(f"{expr} AS {name}" for name, expr in fields.items())} FROM {objects_sql}))"""


MESSAGE_OBJECTS = _json_objects_sql("topic_messages", "try(decode(payload))")
DECODED_MESSAGES = _decoded_events_sql(MESSAGE_OBJECTS, "octet_length(payload)")
DECODED_LINES = _decoded_events_sql(
    _json_objects_sql("lake_lines", "line_text"), "length(line_text)"
)
TOPIC_EVENTS = f"(SELECT * FROM {DECODED_MESSAGES} WHERE reason IS NULL)"
LAKE_EVENTS = f"(SELECT * FROM {DECODED_LINES} WHERE reason IS NULL)"

ZONE_READINGS = f"""(
    SELECT * REPLACE ({ZONE} AS zone) FROM sensor_readings WHERE {all_not_null("zone", "event_time")} AND {HAS_OCCUPANCY})"""
ROAD_READINGS = f"""(FROM sensor_readings WHERE {all_not_null("road_id", "event_time")} AND {HAS_OCCUPANCY})"""
