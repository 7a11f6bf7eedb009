"""Column expressions for timestamps and dates. Calendar logic uses UTC regardless of the session time zone."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    date_from_unix_date,
    floor,
    lit,
    overlay,
    struct,
    timestamp_micros,
    trunc,
    unix_seconds,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tillhouse.functions.text import matches_pattern, strip

GRAINS = ("day", "week", "month", "quarter", "year")

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
TICKS_PER_SECOND = {"seconds": 1, "milliseconds": 1_000}

# Epoch seconds at the start of year 1 and the end of year 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS_EXCLUSIVE = 253_402_300_800

# Accepted timestamp formats. Spark's built-in cast is more lenient: it parses '86400' as
# a year and '12:30' as a time on the current date.
ISO_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
ISO_TIME = r"[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?"
ISO_OFFSET = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"
EPOCH_DIGITS = {"seconds": r"\d{7,11}", "milliseconds": r"\d{10,14}"}


def as_utc(value: date | datetime) -> datetime:
    """Convert to a UTC datetime. Dates map to midnight, and naive datetimes are treated as UTC."""
    if not isinstance(value, datetime):
        return datetime(value.year, value.month, value.day, tzinfo=UTC)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def timestamp_literal(value: date | datetime) -> Column:
    """Convert a date or datetime to a UTC timestamp literal."""
    return lit(as_utc(value))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def validate_grain(grain: str) -> None:
    """Raise `ValueError` if the grain is not one of `GRAINS`."""
    if grain not in GRAINS:
        raise ValueError(
            f"Unknown grain {grain!r}: the finest is a day; choose from {', '.join(GRAINS)}."
        )


def period_start(date_col: Column, grain: str) -> Column:
    """Truncate a date to the start of its calendar period. Weeks start on Monday."""
    validate_grain(grain)
    return date_col if grain == "day" else trunc(date_col, grain)


def enclosing_periods(date_col: Column, grains: Sequence[str]) -> Column:
    """Return an array of (`grain`, `period_start`) structs for the periods containing a date."""
    starts = {
        grain: period_start(date_col, grain).alias("period_start") for grain in grains
    }
    return array(
        *[struct(lit(grain).alias("grain"), start) for grain, start in starts.items()]
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return period_start(utc_date(timestamp), "month")


def from_epoch(epoch: Column, unit: str = "seconds") -> Column:
    """Convert epoch seconds or milliseconds to a timestamp; null outside the years 1 to 9999."""
    ticks_per_second = TICKS_PER_SECOND[unit]
    in_range = epoch.between(
        MIN_EPOCH_SECONDS * ticks_per_second,
        MAX_EPOCH_SECONDS_EXCLUSIVE * ticks_per_second - 1,
    )
    return when(
        in_range,
        timestamp_micros(
            epoch.cast("bigint") * (MICROS_PER_SECOND // ticks_per_second)
        ),
    )


def parse_iso(text: Column) -> Column:
    """Parse an ISO date or datetime as a timestamp, assuming UTC unless it has an offset; null if invalid."""
    trimmed = strip(text)
    normalized = (
        when(matches_pattern(text, ISO_DATE + ISO_TIME), concat(trimmed, lit("Z")))
        .when(matches_pattern(text, ISO_DATE + ISO_TIME + ISO_OFFSET), text)
        .when(matches_pattern(text, ISO_DATE), concat(trimmed, lit("T00:00:00Z")))
        .when(
            matches_pattern(text, ISO_DATE + ISO_OFFSET),
            overlay(trimmed, lit("T00:00:00"), 11, 0),
        )
    )
    return normalized.try_cast(TimestampType())


def normalize_timestamp(
    value: Column, source_type: DataType, epoch_unit: str = "seconds"
) -> Column:
    """Convert a column of any supported source type to a timestamp; null for unparsable values.

    String columns may mix ISO and epoch formats across rows.
    """
    if isinstance(source_type, TimestampType):
        return value
    if isinstance(source_type, (TimestampNTZType, DateType)):
        return parse_iso(value.cast("string"))
    if isinstance(source_type, IntegralType):
        return from_epoch(value, epoch_unit)
    if isinstance(source_type, StringType):
        micros = value.cast("bigint") * (
            MICROS_PER_SECOND // TICKS_PER_SECOND[epoch_unit]
        )
        is_epoch = matches_pattern(value, EPOCH_DIGITS[epoch_unit])
        return when(is_epoch, timestamp_micros(micros)).otherwise(parse_iso(value))
    raise TypeError(
        f"Can't read a time from a column of type {source_type.simpleString()}."
    )
