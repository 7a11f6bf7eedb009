"""Source freshness checks based on the time since each source's latest load."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_micros, when

from tillhouse.functions.time import MICROS_PER_SECOND, timestamp_literal
from tillhouse.tables import Field, TableSpec

WARN_AFTER = timedelta(hours=12)
ERROR_AFTER = timedelta(hours=24)

SOURCE_FRESHNESS = TableSpec(
    "source_freshness",
    "How long ago each source was last loaded, as of the latest build.",
    (
        Field("source_table", "string", "The raw table."),
        Field(
            "max_loaded_at",
            "timestamp",
            "Its latest load, of any row; null if it is empty.",
        ),
        Field("age_seconds", "double", "The time from that load to the check."),
        Field("status", "string", "'pass', 'warn' or 'error'."),
    ),
    primary_key=("source_table",),
)


def freshness(
    loads: DataFrame,
    checked_at: datetime,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Compute the age and status for each row of `Sources.loads`. A source that was never loaded is an error."""
    age = (
        unix_micros(timestamp_literal(checked_at)) - unix_micros("max_loaded_at")
    ) / MICROS_PER_SECOND
    status = (
        when(age.isNull() | (age > error_after.total_seconds()), "error")
        .when(age > warn_after.total_seconds(), "warn")
        .otherwise("pass")
    )
    return loads.select(
        "source_table",
        "max_loaded_at",
        age.alias("age_seconds"),
        status.alias("status"),
    )
