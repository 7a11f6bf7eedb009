"""Finance marts. These include all sales, whether or not the customer is known."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from tillhouse.functions.numbers import MONEY_TYPE, MONEY_TOTAL_TYPE, safe_divide
from tillhouse.functions.time import utc_date
from tillhouse.plans.business import ORDER_STATUS, is_lost
from tillhouse.tables import Field, TableSpec

ORDER_DATE = Field(
    "order_date", "date", "The UTC date of the orders; null for undated ones."
)

FCT_DAILY_REVENUE = TableSpec(
    "fct_daily_revenue",
    "Shop revenue, units and orders per day.",
    (
        ORDER_DATE,
        Field("order_count", "bigint", "How many different order numbers the day has."),
        Field("total_units", "bigint", "The units ordered that day."),
        Field("total_revenue", "double", "The revenue of the day's lines."),
        Field(
            "avg_order_value", "double", "Revenue per order number; null without any."
        ),
    ),
    primary_key=("order_date",),
)

MART_B2B_ORDERS = TableSpec(
    "mart_b2b_orders",
    "Business orders by day and status, before and after cancellations and returns.",
    (
        ORDER_DATE,
        ORDER_STATUS,
        Field("order_count", "bigint", "How many orders there are."),
        Field("gross_amount", MONEY_TOTAL_TYPE, "What all of them are worth."),
        Field(
            "net_booked_amount",
            MONEY_TOTAL_TYPE,
            "The same with cancelled and returned orders as 0.",
        ),
        Field("cancelled_orders", "bigint", "How many were cancelled."),
        Field("returned_orders", "bigint", "How many were returned."),
    ),
    primary_key=("order_date", "order_status"),
)

MART_B2B_MARGINS = TableSpec(
    "mart_b2b_margins",
    "Business orders by day and status, with what is left of them after the cost of their goods.",
    (
        *MART_B2B_ORDERS.fields,
        Field(
            "costed_amount",
            MONEY_TOTAL_TYPE,
            "What the orders with a known cost are worth.",
        ),
        Field("cost_amount", MONEY_TOTAL_TYPE, "What their goods cost."),
        Field(
            "gross_margin_pct",
            "double",
            "The percentage of their worth that is left; null if that is null or 0.",
        ),
        Field(
            "daily_margin_pct",
            "double",
            "The same over the date's orders that weren't cancelled or returned.",
        ),
        Field(
            "margin_status",
            "string",
            "'warn' if either margin is outside 0 to 100, else 'pass'.",
        ),
    ),
    primary_key=MART_B2B_ORDERS.primary_key,
)


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate revenue, units and orders by UTC date. Lines with a null date are grouped into one row."""
    totals = sales.groupBy(utc_date("order_datetime").alias("order_date")).agg(
        count_distinct("order_number").alias("order_count"),
        F.sum("quantity").alias("total_units"),
        F.sum("line_revenue").alias("total_revenue"),
    )
    return with_order_value(totals)


def with_order_value(totals: DataFrame) -> DataFrame:
    """Add the average order value: total revenue divided by order count."""
    return totals.withColumn(
        "avg_order_value", safe_divide("total_revenue", "order_count")
    )


def b2b_orders(orders: DataFrame, *more_figures: Column) -> DataFrame:
    """Aggregate gross and net booked amounts by UTC date and status."""
    return orders.groupBy(
        utc_date("created_at").alias("order_date"), "order_status"
    ).agg(
        count("*").alias("order_count"),
        F.sum("order_amount").alias("gross_amount"),
        F.sum(when(is_lost(), 0).otherwise(col("order_amount"))).alias(
            "net_booked_amount"
        ),
        count_if("is_cancelled").alias("cancelled_orders"),
        count_if("is_returned").alias("returned_orders"),
        *more_figures,
    )


def compute_b2b_margins(
    orders: DataFrame, costs: DataFrame, cost_rate: float | None = None
) -> DataFrame:
    """Build the business order mart with margins. `costs` must have at most one `cost_amount` per `order_id`.

    A missing cost is estimated as `cost_rate` times the order amount. Orders with no amount, or with neither a
    cost nor a rate, are excluded from both numerator and denominator so that missing costs don't inflate margins.
    """
    amount = col("order_amount")
    estimated_cost = (amount * lit(cost_rate).cast("decimal(12,8)")).cast(MONEY_TYPE)
    cost = when(amount.isNotNull(), coalesce("cost_amount", estimated_cost))
    mart = b2b_orders(
        orders.join(costs.select("order_id", "cost_amount"), "order_id", "left"),
        F.sum(when(cost.isNotNull(), amount)).alias("costed_amount"),
        F.sum(cost).alias("cost_amount"),
    )
    costed_amount = col("costed_amount")
    profit = col("costed_amount") - col("cost_amount")
    is_booked = col("cancelled_orders") + col("returned_orders") == 0
    # Window partitions are small: each date has one row per status.
    daily_totals = [
        F.sum(when(is_booked, metric)).over(Window.partitionBy("order_date"))
        for metric in (profit, costed_amount)
    ]
    return mart.withColumns(
        {
            "gross_margin_pct": _percentage(profit, costed_amount),
            "daily_margin_pct": _percentage(*daily_totals),
        }
    )


def _percentage(numerator: Column, denominator: Column) -> Column:
    # Adding 0.0 normalizes -0.0 to 0.0.
    return safe_divide(numerator.cast("double"), denominator.cast("double")) * 100 + 0.0
