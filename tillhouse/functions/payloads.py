"""Column expressions for nested payloads ingested as JSON strings."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get_json_object, lit, when

from tillhouse.functions.text import matches_pattern

END_SENTINEL = "tillhouse:end-of-payload"


def is_json(text: Column) -> Column:
    """Check whether a string is exactly one JSON value.

    Spark's parsers stop after the first value and would accept '[1] and more'. The input is wrapped in an
    array ending in a sentinel, which is the second element only if there is no truncation or trailing content.
    """
    wrapped = concat(lit("["), text, lit(f',"{END_SENTINEL}"]'))
    return get_json_object(wrapped, "$[1]").eqNullSafe(END_SENTINEL)


def is_missing(text: Column) -> Column:
    """Check whether a payload is SQL null, blank or JSON null."""
    return text.isNull() | matches_pattern(text, "null|")


def parse_payload(text: Column, schema: str) -> Column:
    """Parse a JSON payload with the given schema, returning null if any part is malformed."""
    return when(
        is_json(text), from_json(text, schema, {"allowUnquotedControlChars": "true"})
    )


def payload_shape(text: Column) -> Column:
    """Classify a raw payload as 'missing', 'empty', 'array', 'object' or 'unparsable'."""
    return (
        when(is_missing(text), "missing")
        .when(~is_json(text), "unparsable")
        .when(matches_pattern(text, r"\[\s*\]"), "empty")
        .when(text.rlike(r"^\s*\["), "array")
        .when(text.rlike(r"^\s*\{"), "object")
        .otherwise("unparsable")
    )
