"""Business account reports: bookings, support tickets and ticket-to-order attribution."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    grouping_id,
    lit,
    lower,
    percentile,
    trim,
    unix_micros,
    when,
)

from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, floor_divide, zero_if_null
from tillhouse.functions.time import MICROS_PER_SECOND, period_start, utc_date
from tillhouse.operators.nearest import as_of_join
from tillhouse.operators.skew import lookup_join
from tillhouse.plans.business import is_lost

ACCOUNT_KEY = "ret_customer_id"

# Aggregation levels of the month/status cube, indexed by grouping ID.
BREAKDOWNS = ["month_status", "month", "status", "total"]


def build_account_summary(
    accounts: DataFrame, orders: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Summarize orders and tickets per non-deleted account, aggregating both before the join to avoid fan-out."""
    amount = col("order_amount")
    order_totals = orders.groupBy(ACCOUNT_KEY).agg(
        count("*").alias("order_count"),
        count_if("is_cancelled").alias("cancelled_orders"),
        count_if("is_returned").alias("returned_orders"),
        F.sum(amount).alias("gross_amount"),
        F.sum(when(~is_lost(), amount)).alias("net_booked_amount"),
        F.max("created_at").alias("last_order_at"),
    )
    ticket_totals = tickets.groupBy(ACCOUNT_KEY).agg(
        count("*").alias("ticket_count"), count_if("is_open").alias("open_tickets")
    )
    metric_cols = [
        c
        for c in order_totals.columns + ticket_totals.columns
        if c not in (ACCOUNT_KEY, "last_order_at")
    ]
    return (
        accounts.select(ACCOUNT_KEY, "company_name", "region")
        .join(order_totals, ACCOUNT_KEY, "left")
        .join(ticket_totals, ACCOUNT_KEY, "left")
        .withColumns({name: zero_if_null(name) for name in metric_cols})
    )


def build_bookings_dashboard(mart: DataFrame) -> DataFrame:
    """Cube the business order mart by month and status, including subtotals and a grand total.

    The mart's measures are additive, so orders don't need to be rescanned. Statuses are grouped case-insensitively.
    """
    metrics = {
        "order_count": F.sum("order_count"),
        "gross_amount": F.sum("gross_amount").cast(MONEY_TOTAL_TYPE),
        "net_booked_amount": F.sum("net_booked_amount").cast(MONEY_TOTAL_TYPE),
        "lost_order_share": F.sum(col("cancelled_orders") + col("returned_orders"))
        / F.sum("order_count"),
    }
    return (
        mart.withColumns(
            {
                "order_month": period_start(col("order_date"), "month"),
                "status": lower("order_status"),
            }
        )
        .cube("order_month", "status")
        .agg(
            lit(BREAKDOWNS)[grouping_id()].alias("breakdown"),
            *[m.alias(name) for name, m in metrics.items()]
        )
        .select("breakdown", "order_month", "status", *metrics)
    )


def ticket_backlog(
    tickets: DataFrame, accounts: DataFrame, as_of_date: date
) -> DataFrame:
    """Summarize open ticket counts and ages by account region and issue type.

    The exact median is computed from ticket counts per age in days, so memory use doesn't grow with ticket volume.
    """
    open_days = when(col("is_open"), datediff(lit(as_of_date), utc_date("created_at")))
    return (
        lookup_join(
            tickets, accounts.select(ACCOUNT_KEY, "region"), ACCOUNT_KEY, "left"
        )
        .groupBy("region", "issue_type", open_days.alias("open_days"))
        .agg(count("*").alias("tickets"), count_if("is_open").alias("open_tickets"))
        .groupBy("region", "issue_type")
        .agg(
            F.sum("tickets").alias("ticket_count"),
            F.sum("open_tickets").alias("open_tickets"),
            F.max("open_days").alias("oldest_open_days"),
            percentile("open_days", 0.5, col("tickets")).alias("median_open_days"),
        )
    )


def ticket_preceding_order(tickets: DataFrame, orders: DataFrame) -> DataFrame:
    """Join each ticket to its account's latest order as of ticket creation, with no lookback limit."""
    joined = as_of_join(
        tickets.select("ticket_id", ACCOUNT_KEY, "issue_type", "created_at"),
        orders.select("order_id", ACCOUNT_KEY, "order_status", "created_at"),
        key=ACCOUNT_KEY,
        time="created_at",
        ties=["order_id", "ticket_id"],
        name="order",
    )
    elapsed_micros = unix_micros("created_at") - unix_micros("order.created_at")
    return joined.select(
        "ticket_id",
        ACCOUNT_KEY,
        "issue_type",
        "order.order_id",
        "order.order_status",
        floor_divide(elapsed_micros, MICROS_PER_SECOND).alias("seconds_since_order"),
    )


def cancel_return_reasons(orders: DataFrame) -> DataFrame:
    """Summarize cancelled and returned orders and their lost bookings by outcome and reason."""
    outcome = when(col("is_cancelled"), "cancelled").otherwise("returned")
    lost_orders = orders.where(is_lost()).withColumn("outcome", outcome)
    reason = when(col("has_cancel_return_reason"), lower(trim("cancel_return_reason")))
    reason_totals = lost_orders.groupBy("outcome", reason.alias("reason")).agg(
        count("*").alias("order_count"),
        count_distinct(ACCOUNT_KEY).alias("account_count"),
        zero_if_null(F.sum("order_amount")).cast(MONEY_TOTAL_TYPE).alias("lost_amount"),
    )
    # Broadcast the totals for the two outcomes. Reasons are free text and may have high cardinality.
    outcome_totals = broadcast(
        lost_orders.groupBy("outcome").agg(count("*").alias("all_orders"))
    )
    share = col("order_count") / col("all_orders")
    return reason_totals.join(outcome_totals, "outcome").select(
        *reason_totals.columns, share.alias("order_share")
    )
