"""Parse raw payloads into typed events and assign a rejection reason to malformed ones.

A valid event is exactly one strict JSON object in valid UTF-8. It requires a ``zone`` of 1 to 60 code points and an
ISO-8601 ``event_time``. The other six fields may be null or missing but not mistyped. Extra fields are ignored.

Nearly all producers write exactly the eight fields in schema order. These *canonical* payloads are validated with a
regex and parsed directly into typed columns. Only the remaining payloads are validated field by field.
"""

from __future__ import annotations

import operator
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    from_json,
    inline,
    is_valid_utf8,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from roadtally.functions import json_text
from roadtally.functions.clock import date_of
from roadtally.schemas import EVENT, EVENT_FIELDS, EVENT_TYPES

# Zones are used as directory names in the data lake, and this many code points always fit in a file name.
MAX_ZONE_LENGTH = 60

_FIELD_PARSERS = {
    "string": json_text.as_string,
    "bigint": json_text.as_integer,
    "double": json_text.as_number,
    "timestamp_ntz": json_text.as_time,
}
_CANONICAL_EVENT_PATTERN = json_text.object_pattern(
    {
        **{
            name: f"{json_text.VALUE_PATTERNS[dtype]}|null"
            for name, dtype in EVENT_TYPES.items()
        },
        "zone": json_text.short_string_pattern(MAX_ZONE_LENGTH),
        "event_time": json_text.VALUE_PATTERNS["timestamp_ntz"],
    }
)


def is_canonical_event(text: Column) -> Column:
    """Return whether the text is a valid event in canonical form. The result is never null."""
    return text.isNotNull() & is_valid_utf8(text) & text.rlike(_CANONICAL_EVENT_PATTERN)


def decode(df: DataFrame, column: str = "payload") -> DataFrame:
    """Parse a string or binary ``column``, adding the eight event fields, ``is_plain`` (canonical form) and ``reason``.

    ``reason`` is null for a valid event. Otherwise it is the first failed check among EMPTY, BAD_ENCODING,
    NOT_AN_OBJECT, BAD_TIME, BAD_ZONE and BAD_FIELD. Malformed input never raises. Supports batch and streaming.
    """
    *steps, result = _decoding_steps(column)
    # The generator blocks predicate pushdown. Without it, each downstream filter would parse the payload again.
    return reduce(DataFrame.withColumns, steps, df).select(
        *df.columns, inline(array(result))
    )


@cache
def _decoding_steps(
    column: str,
) -> tuple[dict[str, Column], dict[str, Column], dict[str, Column], Column]:
    """Build three column mappings to apply in order, followed by the result struct.

    Cached because building the expressions takes longer than processing a small batch.
    """
    text = col(column).cast("string")
    is_canonical = col("is_plain")
    event = col("_event")
    document = col("_document")
    parsed = {
        "_event": from_json(when(is_canonical, text), EVENT),
        "_document": json_text.parse_fields(when(~is_canonical, text), EVENT_FIELDS),
    }
    tokens = {name: json_text.field_token(document, name) for name in EVENT_FIELDS}
    typed = {
        name: coalesce(event[name], _FIELD_PARSERS[dtype](tokens[name]))
        for name, dtype in EVENT_TYPES.items()
    }
    has_type_mismatch = reduce(
        operator.or_,
        (token.isNotNull() & isnull(name) for name, token in tokens.items()),
    )
    reason = (
        when(is_canonical, None)
        .when(text.isNull() | (text == ""), "EMPTY")
        .when(
            ~json_text.is_object(document),
            when(is_valid_utf8(text), "NOT_AN_OBJECT").otherwise("BAD_ENCODING"),
        )
        .when(isnull("event_time"), "BAD_TIME")
        .when(isnull("zone") | ~length("zone").between(1, MAX_ZONE_LENGTH), "BAD_ZONE")
        .when(has_type_mismatch, "BAD_FIELD")
    )
    return (
        {"is_plain": is_canonical_event(text)},
        parsed,
        typed,
        struct(*EVENT_FIELDS, is_canonical, reason.alias("reason")),
    )


def parse_valid_events(df: DataFrame, column: str = "payload") -> DataFrame:
    """Return the rows that contain a valid event, with the parsed fields added."""
    return decode(df, column).filter(isnull("reason")).drop("is_plain", "reason")


def find_malformed_rows(df: DataFrame, column: str = "payload") -> DataFrame:
    """Return the malformed rows unchanged, with a rejection ``reason``. Canonical payloads skip parsing."""
    non_canonical = df.filter(~is_canonical_event(col(column).cast("string")))
    return (
        decode(non_canonical, column)
        .filter(isnotnull("reason"))
        .select(*df.columns, "reason")
    )


def count_field_usage(messages: DataFrame) -> DataFrame:
    """Count messages per day, top-level field and JSON type."""
    text = col("payload").cast("string")
    document = col("document")
    # Canonical payloads without nulls all have the same fields and types, so they can skip parsing.
    json_types = [
        "number" if dtype in ("bigint", "double") else "string"
        for dtype in EVENT_TYPES.values()
    ]
    schema_fields = arrays_zip(
        lit(list(EVENT_FIELDS)).alias("field_name"), lit(json_types).alias("json_type")
    )
    observed_fields = when(col("is_usual"), schema_fields).when(
        json_text.is_object(document), json_text.field_types(document)
    )
    fields = (
        messages.withColumn(
            "is_usual", is_canonical_event(text) & ~text.contains("null")
        )
        .withColumn(
            "document", json_text.parse_all_fields(when(~col("is_usual"), text))
        )
        .withColumn("broker_date", date_of("broker_time"))
        .select("broker_date", "broker_time", inline(observed_fields))
    )
    return (
        fields.groupBy("broker_date", "field_name", "json_type")
        .agg(
            count("*").alias("message_count"), F.min("broker_time").alias("first_seen")
        )
        .withColumn("in_schema", col("field_name").isin(*EVENT_FIELDS))
    )
