"""Default dates for the predefined queries, fixed so that results never depend on the system clock."""

from datetime import UTC, date, datetime

TODAY = date(2025, 7, 1)
REPORTING_DAY = date(2025, 10, 15)
FRESHNESS_CHECKED_AT = datetime(2025, 7, 1, 6, tzinfo=UTC)
TRAINING_CUTOFF = date(2025, 4, 1)
FORECAST_START = date(2025, 6, 3)

MONTHLY_RUNS = tuple(datetime(2025, month, 1, tzinfo=UTC) for month in (7, 8, 9, 10))
FIRST_RUN = MONTHLY_RUNS[0]
LAST_RUN = MONTHLY_RUNS[-1]
