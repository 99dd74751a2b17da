"""Strict JSON parsing and serialization using Spark's built-in functions.

``from_json`` is too permissive for validation: it ignores content after the first value, and parses ``7`` and ``"7"``
identically into a string field. Prefixing the contents of every JSON string with a space solves both problems. The
first character of a value parsed as text, called a *token* here, then identifies its JSON type. And since every field
name in the message has the prefix, a trailing sentinel object with an unprefixed name proves that the parser consumed
the entire message.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    element_at,
    from_json,
    get,
    is_valid_utf8,
    lit,
    map_entries,
    map_keys,
    octet_length,
    regexp_replace,
    replace,
    rpad,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from roadtally.functions.measures import finite_or_null
from roadtally.schemas import EVENT_FIELDS

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
_ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"

_CHARACTER = r'[^"\\\x00-\x1f]'
_ESCAPE = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
# The parser's field name length limit is not configurable, so longer names are truncated.
_MAX_FIELD_NAME_LENGTH = 24_000
_LONG_NAME_OR_STRING = rf'("(?:{_CHARACTER}|{_ESCAPE}){{{_MAX_FIELD_NAME_LENGTH}}}+)(?:{_CHARACTER}|{_ESCAPE})*+(")(?=\s*:)|({_JSON_STRING})'
_INTEGER = r"-?(?:0|[1-9]\d{0,17}+)"
_NON_LEAP_MONTH_DAY = (
    r"(?!02-(?:29|30)|(?:0[2469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
)

# Regexes that match only valid JSON values of each column type. Rare formats, such as exponents, are excluded.
VALUE_PATTERNS = {
    "string": f'"{_CHARACTER}*+(?:{_ESCAPE}{_CHARACTER}*+)*+"',
    "bigint": _INTEGER,
    "double": rf"{_INTEGER}(?:\.\d{{1,20}}+)?+",
    "timestamp_ntz": rf'"(?!0000)\d{{4}}-{_NON_LEAP_MONTH_DAY}T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{{1,6}}+)?+"',
}


def short_string_pattern(max_length: int) -> str:
    """Build a regex for JSON strings guaranteed to contain 1 to ``max_length`` code points."""
    return f'"(?:{_CHARACTER}|{_ESCAPE}){{1,{max_length}}}+"'


def object_pattern(field_patterns: Mapping[str, str]) -> str:
    """Build a regex for a JSON object with exactly the given fields, in order, each matching its value pattern."""
    return (
        r"\A\{"
        + ", ?+".join(
            f'"{name}": ?+(?:{pattern})' for name, pattern in field_patterns.items()
        )
        + r"\}\z"
    )


def _read(text: Column, item_type: str) -> Column:
    truncated = regexp_replace(text, _LONG_NAME_OR_STRING, "$1$2$3")
    # A space after a closing quote is harmless, so only input with escaped quotes needs the slower regex.
    prefixed = (
        when(
            octet_length(text) > _MAX_FIELD_NAME_LENGTH,
            regexp_replace(truncated, _JSON_STRING, '" $1'),
        )
        .when(text.contains('\\"'), regexp_replace(text, _JSON_STRING, '" $1'))
        .otherwise(replace(text, lit('"'), lit('" ')))
    )
    wrapped = concat(lit('{"items":['), prefixed, lit(',{"end":""}]}'))
    return from_json(
        when(is_valid_utf8(text), wrapped),
        f"items array<{item_type}>, error string",
        _STRICT_JSON_OPTIONS,
    )


def parse_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the given top-level JSON fields for use with :func:`is_object` and :func:`field_token`."""
    fields_ddl = ", ".join(f"` {name}`: string" for name in field_names)
    return _read(text, f"struct<{fields_ddl}, `end`: string>")


def parse_all_fields(text: Column) -> Column:
    """Parse all top-level JSON fields for use with :func:`is_object` and :func:`field_types`."""
    return _read(text, "map<string, string>")


def is_object(parsed: Column) -> Column:
    """Check whether the input was exactly one strict JSON object in valid UTF-8. Never returns null."""
    items = parsed["items"]
    is_complete = (
        (size(items) == 2)
        & get(items, 0).isNotNull()
        & get(items, 1)["end"].isNotNull()
    )
    return parsed["error"].isNull() & is_complete


def field_token(parsed: Column, name: str) -> Column:
    """Return the token for a field's last occurrence, or null if it is a JSON null or the field is missing."""
    return get(parsed["items"], 0)[f" {name}"]


def field_types(parsed: Column) -> Column:
    """Return an array with each distinct ``field_name`` and the ``json_type`` of its last occurrence."""
    fields = get(parsed["items"], 0)
    entries = map_entries(fields)
    names = array_distinct(map_keys(fields))
    deduplicated_entries = when(size(names) == size(fields), entries).otherwise(
        transform(
            names,
            lambda name: element_at(
                F.filter(entries, lambda entry: entry["key"] == name), -1
            ),
        )
    )
    return transform(
        deduplicated_entries,
        lambda entry: struct(
            as_string(entry["key"]).alias("field_name"),
            json_type(entry["value"]).alias("json_type"),
        ),
    )


def json_type(token: Column) -> Column:
    """Return the JSON type of a token: string, number, boolean, null, array or object."""
    return (
        when(token.isNull(), "null")
        .when(token.startswith(" "), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def as_string(token: Column) -> Column:
    """Return the token's text if it is a JSON string, otherwise null."""
    return when(token.startswith(" "), substr(token, lit(2)))


def as_integer(token: Column) -> Column:
    """Return the token's value if it is a 64-bit integer with no fraction or exponent, otherwise null."""
    return when(~token.startswith(" "), token.try_cast("bigint"))


def as_number(token: Column) -> Column:
    """Return the token's value if it is a finite number, otherwise null."""
    return when(~token.startswith(" "), finite_or_null(token.try_cast("double")))


def as_time(token: Column) -> Column:
    """Return the token's value if it is a valid ISO-8601 timestamp without a time zone, otherwise null."""
    text = as_string(token)
    return when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as ISO-8601, with six fractional digits unless the fraction is zero."""
    text = replace(timestamp.cast("string"), lit(" "), lit("T"))
    return when(
        text.contains("."), rpad(text, len("yyyy-MM-ddTHH:mm:ss.SSSSSS"), "0")
    ).otherwise(text)


def event_to_json() -> Column:
    """Serialize a row's event columns as one line of strict JSON, replacing non-finite numbers with null."""
    overrides = {
        "average_speed": finite_or_null("average_speed"),
        "occupancy_rate": finite_or_null("occupancy_rate"),
        "event_time": format_iso_timestamp(col("event_time")),
    }
    fields = [overrides.get(name, col(name)).alias(name) for name in EVENT_FIELDS]
    return to_json(struct(*fields), {"ignoreNullFields": "false"})
