"""Column expressions for strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    trim,
    when,
)

ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"


def strip(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return btrim(text, lit(ASCII_WHITE_SPACE))


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regex, ignoring leading and trailing ASCII whitespace."""
    return text.rlike(rf"^\s*+(?:{pattern})\s*+\z")


def has_content(text: Column) -> Column:
    """Check whether the string contains any character other than a space; false for null."""
    return coalesce(trim(text) != "", lit(False))


def is_in_ignore_case(text: Column, *values: str) -> Column:
    """Check whether the lowercased string is in `values`, which must be lowercase; false for null."""
    return coalesce(lower(text).isin(*values), lit(False))


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in the given order; null if there are none."""
    names = [when(condition, name) for name, condition in conditions.items()]
    return nullif(concat_ws(",", *names), lit(""))
