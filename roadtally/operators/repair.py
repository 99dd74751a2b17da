"""Repair quarantined messages that have an unambiguous fix.

Producer bugs often corrupt one measure of an otherwise valid event. Values are never imputed: an unparseable measure
becomes null, and a message with an invalid timestamp, zone or encoding stays rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    get_json_object,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    try_validate_utf8,
    when,
)

from roadtally.functions.measures import AVG_COLUMN_NAMES, finite_or_null
from roadtally.operators.decoding import parse_valid_events

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_MEASURE_PATTERN = (
    rf'("(?:{"|".join(AVG_COLUMN_NAMES)})"\s*:\s*)({_STRING_PATTERN}|[-+.\w]++)'
)
# A token is a measure key-value pair, a string, a run of characters without quotes or brackets, or a single character.
_TOKEN_PATTERN = rf'(?s){_MEASURE_PATTERN}|{_STRING_PATTERN}|[^"\[\]{{}}]++|.'
_DECIMAL_PATTERN = r"\A\s*[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?\s*\z"
_SINGLETON_ARRAY_PATTERN = r"(?s)\A\s*\[(.*)\]\s*\z"


def repair_messages(quarantined: DataFrame) -> DataFrame:
    """Return the repairable quarantined messages, with the repaired ``payload`` and its parsed event fields.

    Only the three top-level measures are modified, never nested fields of the same name. ``fault`` holds the original
    rejection reason.
    """
    text = regexp_replace(
        try_validate_utf8(col("payload").cast("string")), _SINGLETON_ARRAY_PATTERN, "$1"
    )
    initial_state = struct(lit(0).alias("depth"), lit("").alias("text"))
    repaired = aggregate(
        regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), initial_state, _append_token
    )["text"]
    return parse_valid_events(
        quarantined.withColumnRenamed("reason", "fault").withColumn(
            "payload", repaired.cast("binary")
        )
    )


def _append_token(so_far: Column, lexeme: Column) -> Column:
    depth = so_far["depth"] + when(lexeme.isin("{", "["), 1).when(
        lexeme.isin("}", "]"), -1
    ).otherwise(0)
    name, value = (
        regexp_extract(lexeme, rf"\A{_MEASURE_PATTERN}", group) for group in (1, 2)
    )
    output_token = when(
        (depth == 1) & (name != ""), concat(name, _repair_measure(name, value))
    ).otherwise(lexeme)
    return struct(
        depth.alias("depth"), concat(so_far["text"], output_token).alias("text")
    )


def _repair_measure(name: Column, value: Column) -> Column:
    """Convert quoted values, non-finite values and decimal counts to a JSON number or null. Leave others unchanged."""
    is_count = name.contains("vehicle_count")
    is_quoted = value.startswith('"')
    unquoted = when(
        is_quoted, get_json_object(concat(lit("["), value, lit("]")), "$[0]")
    ).otherwise(value)
    numeric_text = when(unquoted.rlike(_DECIMAL_PATTERN), unquoted)
    decimal_value = numeric_text.try_cast("decimal(38, 18)")
    count = when(decimal_value % 1 == 0, decimal_value.try_cast("bigint")).cast(
        "string"
    )
    number = when(is_count, count).otherwise(
        finite_or_null(numeric_text.try_cast("double")).cast("string")
    )
    needs_repair = (
        is_quoted
        | value.isin("NaN", "Infinity", "-Infinity")
        | (is_count & numeric_text.isNotNull())
    )
    return when(needs_repair, coalesce(number, lit("null"))).otherwise(value)
