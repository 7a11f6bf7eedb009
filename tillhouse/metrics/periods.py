"""Exact metrics over many periods at once: all calendar grains, or a trailing window for every day.

Distinct counts are not additive across days, and exploding each sales line into every period that contains it
would multiply the shuffle size. Instead, each order number and customer is reduced to the days on which it
occurs, each paired with the date of its previous occurrence. An occurrence counts towards a period if and only
if there is no earlier one in that period, which makes the counts additive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lag,
    lit,
    posexplode,
    sequence,
    when,
)

from tillhouse.functions.time import GRAINS, enclosing_periods, utc_date
from tillhouse.metrics.definitions import ORDER_DATE
from tillhouse.metrics.questions import MetricQuestion

MAX_DAYS_PER_YEAR = 366


def aggregate_by_grain(
    query: MetricQuestion,
    sales: DataFrame,
    customers: DataFrame | None = None,
    grains: Sequence[str] = GRAINS,
) -> DataFrame:
    """Compute the query's metrics per `grain` and `period_start`. Lines with a null date form one period per grain."""
    keys = ["grain", "period_start", *query.groups()]
    return (
        _count_daily_occurrences(
            query, query.lines(sales, customers), MAX_DAYS_PER_YEAR
        )
        .select("*", inline(enclosing_periods(col("day"), grains)))
        .groupBy(keys)
        .agg(*_period_measures(query, col("period_start")))
        .select(*keys, *query.values())
    )


def aggregate_trailing_window(
    query: MetricQuestion,
    sales: DataFrame,
    customers: DataFrame | None = None,
    days: int = 28,
) -> DataFrame:
    """Compute the query's metrics over the `days` calendar days ending on each `order_date` that has sales."""
    if days < 1:
        raise ValueError("A trailing period has at least one day.")
    keys = ["order_date", *query.groups()]
    has_lines = bool_or(col("day") == col("order_date")).alias("has_lines")
    return (
        _count_daily_occurrences(query, query.lines(sales, customers), days)
        .where(col("day").isNotNull())
        .select("*", explode(sequence(lit(0), lit(days - 1))).alias("days_later"))
        .withColumn("order_date", date_add("day", col("days_later")))
        .groupBy(keys)
        .agg(has_lines, *_period_measures(query, date_sub("order_date", days - 1)))
        .where("has_lines")
        .select(*keys, *query.values())
    )


def _count_daily_occurrences(
    query: MetricQuestion, lines: DataFrame, max_period_days: int
) -> DataFrame:
    """Count distinct values (`seen`) per group, distinct measure index (`counted`), `day` and `previous_day`.

    `previous_day` is null if it is too far back to share a period with `day`, which keeps the result small.
    Additive measures are carried on the rows of the first distinct measure, so the lines are scanned only once.
    """
    if ORDER_DATE.name in query.by:
        raise ValueError("The periods take the place of the dimension 'order_date'.")
    groups = query.groups()
    sum_measures = [measure for measure in query.measures if not measure.distinct]
    distinct_cols = [
        col(measure.column).cast("string")
        for measure in query.measures
        if measure.distinct
    ]
    unpivoted = lines.select(
        *[expr.alias(name) for name, expr in groups.items()],
        *[col(measure.column).alias(measure.name) for measure in sum_measures],
        utc_date(ORDER_DATE.column).alias("day"),
        posexplode(array(*distinct_cols or [lit("")])).alias("counted", "value"),
    )
    daily = unpivoted.groupBy(*groups, "counted", "value", "day").agg(
        bool_or(col("value").isNotNull()).alias("is_value"),
        *[F.sum(m.name).alias(m.name) for m in sum_measures],
    )
    # Each value has at most one row per calendar day here, regardless of its number of sales lines.
    window = Window.partitionBy(*groups, "counted", "value").orderBy("day")
    previous_day = when(
        datediff("day", "last_seen") < max_period_days, col("last_seen")
    )
    return (
        daily.withColumn("last_seen", lag("day").over(window))
        .groupBy(*groups, "counted", "day", previous_day.alias("previous_day"))
        .agg(
            count_if("is_value").alias("seen"),
            *[F.sum(m.name).alias(m.name) for m in sum_measures],
        )
    )


def _period_measures(query: MetricQuestion, period_start: Column) -> list[Column]:
    """Build the aggregate expressions that roll daily occurrences up into a period's measures."""
    is_first = col("previous_day").isNull() | (col("previous_day") < period_start)
    distinct_measures = [measure for measure in query.measures if measure.distinct]
    sum_measures = [measure for measure in query.measures if not measure.distinct]
    return [
        *[
            F.sum(when(col("counted") == 0, col(m.name))).alias(m.name)
            for m in sum_measures
        ],
        *[
            F.sum(
                when((col("counted") == index) & is_first, col("seen")).otherwise(0)
            ).alias(m.name)
            for index, m in enumerate(distinct_measures)
        ],
    ]
