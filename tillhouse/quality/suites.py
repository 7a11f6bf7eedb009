"""Data test suites for each layer."""

from collections.abc import Sequence

from tillhouse.quality.rules import (
    AcceptedRange,
    AcceptedValues,
    BusinessRule,
    DataTest,
    NotNull,
    Relationship,
    Unique,
)

# Accepted statuses for business orders and support tickets.
ORDER_STATUSES = ("completed", "pending", "shipped", "cancelled", "returned")
TICKET_STATUSES = ("open", "pending", "escalated", "closed", "resolved")


def primary_key(model: str, column: str) -> list[DataTest]:
    """Return the unique and not-null tests for a primary key column."""
    return [Unique(model, column), NotNull(model, column)]


def account_relationship_test(model: str) -> Relationship:
    """Return a test that each row references a non-deleted business account."""
    return Relationship(
        model, "ret_customer_id", "stg_ret_customers", "ret_customer_id"
    )


def accepted_status_tests(
    order_statuses: Sequence[str], ticket_statuses: Sequence[str]
) -> list[AcceptedValues]:
    """Return accepted-values tests for order and ticket statuses. Values must match exactly."""
    return [
        AcceptedValues("stg_ret_orders", "order_status", tuple(order_statuses)),
        AcceptedValues("stg_ret_tickets", "ticket_status", tuple(ticket_statuses)),
    ]


STATUS_NOT_NULL_TESTS = (
    NotNull("stg_ret_orders", "order_status"),
    NotNull("stg_ret_tickets", "ticket_status"),
)
ACCOUNT_NOT_NULL_TESTS = (
    NotNull("fct_orders", "ret_customer_id"),
    NotNull("fct_support_tickets", "ret_customer_id"),
)

FACT_RELATIONSHIP_TESTS = (
    Relationship("fct_sales", "customer_id", "dim_customers", "customer_business_key"),
    account_relationship_test("fct_orders"),
    account_relationship_test("fct_support_tickets"),
)

NON_NEGATIVE_SALES_TEST = BusinessRule(
    "fct_sales",
    "*",
    "amounts_not_negative",
    "least(unit_price, quantity, line_revenue) < 0",
)

MARGIN_RANGE_TEST = AcceptedRange(
    "mart_b2b_margins", "gross_margin_pct", 0, 100, severity="warn"
)
DAILY_MARGIN_RANGE_TEST = AcceptedRange(
    "mart_b2b_margins", "daily_margin_pct", 0, 100, severity="warn"
)


def staging_tests(
    order_statuses: Sequence[str] = ORDER_STATUSES,
    ticket_statuses: Sequence[str] = TICKET_STATUSES,
) -> tuple[DataTest, ...]:
    """Return the data tests for the six staging models."""
    return (
        *primary_key("stg_customers", "customer_id"),
        *primary_key("stg_loyalty_segments", "loyalty_segment_id"),
        *primary_key("stg_ret_customers", "ret_customer_id"),
        *primary_key("stg_ret_orders", "order_id"),
        *primary_key("stg_ret_tickets", "ticket_id"),
        *primary_key("stg_sales_orders", "sales_order_id"),
        account_relationship_test("stg_ret_orders"),
        account_relationship_test("stg_ret_tickets"),
        AcceptedRange("stg_ret_orders", "order_amount", low=0),
        *STATUS_NOT_NULL_TESTS,
        *accepted_status_tests(order_statuses, ticket_statuses),
    )


MART_TESTS = (
    *primary_key("dim_customers", "customer_id"),
    *primary_key("dim_customers", "customer_business_key"),
    *primary_key("dim_loyalty_segments", "loyalty_segment_id"),
    *primary_key("fct_sales", "sales_order_line_id"),
    *primary_key("fct_orders", "order_id"),
    *primary_key("fct_support_tickets", "ticket_id"),
    *FACT_RELATIONSHIP_TESTS,
    *ACCOUNT_NOT_NULL_TESTS,
    AcceptedRange("fct_orders", "order_amount", low=0),
    NON_NEGATIVE_SALES_TEST,
)

MARKETING_TESTS = (
    NotNull("mart_customer_loyalty", "loyalty_segment"),
    *primary_key("mart_segment_region_rollup", "region"),
)

FINANCE_TESTS = tuple(primary_key("fct_daily_revenue", "order_date"))
