"""Order and support ticket fact tables for business accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.numbers import MONEY_TYPE
from tillhouse.functions.text import has_content, is_in_ignore_case
from tillhouse.plans.staging import stg_ret_customers, stg_ret_orders, stg_ret_tickets
from tillhouse.sources import Sources
from tillhouse.tables import Field, TableSpec

ACCOUNT = Field("ret_customer_id", "bigint", "The business account.")
ORDER_STATUS = Field("order_status", "string", "The order's status, as written.")

FCT_ORDERS = TableSpec(
    "fct_orders",
    "Orders of business accounts, flagged if they were cancelled or returned.",
    (
        Field("order_id", "bigint", "The order's key.", required=True),
        ACCOUNT,
        Field("order_amount", MONEY_TYPE, "What the order is worth."),
        ORDER_STATUS,
        Field(
            "cancel_return_reason",
            "string",
            "Why it was cancelled or returned, in free text.",
        ),
        Field("created_at", "timestamp", "When the order was placed."),
        Field(
            "is_cancelled", "boolean", "Whether the status is 'cancelled', in any case."
        ),
        Field(
            "is_returned", "boolean", "Whether the status is 'returned', in any case."
        ),
        Field(
            "has_cancel_return_reason",
            "boolean",
            "Whether the reason holds more than spaces.",
        ),
    ),
    primary_key=("order_id",),
    public=True,
)

FCT_SUPPORT_TICKETS = TableSpec(
    "fct_support_tickets",
    "Support tickets of business accounts. Internal to the platform domain.",
    (
        Field("ticket_id", "bigint", "The ticket's key."),
        ACCOUNT,
        Field("issue_type", "string", "What the ticket is about."),
        Field("ticket_status", "string", "The ticket's status, as written."),
        Field("created_at", "timestamp", "When the ticket was filed."),
        Field(
            "is_open",
            "boolean",
            "True unless the status is 'closed' or 'resolved', in any case.",
        ),
    ),
    primary_key=("ticket_id",),
)


def fct_orders(orders: DataFrame) -> DataFrame:
    """Add non-null cancellation, return and reason flags to staged business orders."""
    flags = {
        "is_cancelled": is_in_ignore_case(col("order_status"), "cancelled"),
        "is_returned": is_in_ignore_case(col("order_status"), "returned"),
        "has_cancel_return_reason": has_content(col("cancel_return_reason")),
    }
    return orders.withColumns(flags).select(FCT_ORDERS.columns)


def fct_support_tickets(tickets: DataFrame) -> DataFrame:
    """Add `is_open` to staged tickets. Tickets with an unknown status still need attention, so they count as open."""
    is_closed = is_in_ignore_case(col("ticket_status"), "closed", "resolved")
    return tickets.withColumn("is_open", ~is_closed).select(FCT_SUPPORT_TICKETS.columns)


def is_lost() -> Column:
    """Return a predicate matching cancelled or returned orders in the order fact table."""
    return col("is_cancelled") | col("is_returned")


def build_business_accounts(sources: Sources) -> DataFrame:
    """Read and stage non-deleted business accounts from the sources."""
    return stg_ret_customers(sources.read("ret_customers"))


def build_business_orders(sources: Sources) -> DataFrame:
    """Build the order fact table directly from the sources."""
    return fct_orders(stg_ret_orders(sources.read("ret_orders")))


def build_support_tickets(sources: Sources) -> DataFrame:
    """Build the support ticket fact table directly from the sources."""
    return fct_support_tickets(stg_ret_tickets(sources.read("ret_tickets")))
