"""Marketing marts. These include only sales to known customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from tillhouse.functions.numbers import safe_divide
from tillhouse.operators.latest import require_unique
from tillhouse.operators.skew import lookup_join
from tillhouse.plans.customers import (
    REGION,
    SEGMENT,
    SEGMENT_DESCRIPTION,
    join_customer_attributes,
)
from tillhouse.tables import Field, TableSpec

LOYALTY_GROUP_COLUMNS = ("loyalty_segment", "loyalty_segment_description", "region")

MART_CUSTOMER_LOYALTY = TableSpec(
    "mart_customer_loyalty",
    "Sales of known customers by loyalty segment and region.",
    (
        SEGMENT,
        SEGMENT_DESCRIPTION,
        REGION,
        Field("customer_count", "bigint", "How many different customers bought."),
        Field("order_count", "bigint", "How many different order numbers they used."),
        Field("total_units", "bigint", "The units that they ordered."),
        Field("total_revenue", "double", "The revenue of their lines."),
        Field(
            "avg_basket_value", "double", "Revenue per order number; null without any."
        ),
    ),
    primary_key=("loyalty_segment", "region"),
)

MART_SEGMENT_REGION_ROLLUP = TableSpec(
    "mart_segment_region_rollup",
    "Buying customers, their segments and their revenue by region.",
    (
        REGION,
        Field("active_customers", "bigint", "How many different customers bought."),
        Field(
            "distinct_segments",
            "bigint",
            "How many different loyalty segments they are in.",
        ),
        Field("total_revenue", "double", "The revenue of their lines."),
        Field(
            "customers_meeting_threshold",
            "bigint",
            "Those with at least the units that their segment asks.",
        ),
    ),
    primary_key=("region",),
)


def customer_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate sales by `customer_id`, including unknown customers. Spark prunes columns the caller doesn't use."""
    return sales.groupBy("customer_id").agg(
        count("*").alias("line_count"),
        count_distinct("order_number").alias("order_count"),
        F.sum("quantity").alias("total_units"),
        F.sum("line_revenue").alias("total_revenue"),
        F.min("order_datetime").alias("first_order_at"),
        F.max("order_datetime").alias("last_order_at"),
    )


def aggregate_customer_orders(
    sales: DataFrame, customers: DataFrame, *attributes: str
) -> DataFrame:
    """Aggregate units and revenue by customer and order number, then inner join the customer `attributes`."""
    orders = sales.groupBy("customer_id", "order_number").agg(
        F.sum("quantity").alias("units"), F.sum("line_revenue").alias("revenue")
    )
    return join_customer_attributes(orders, customers, *attributes)


def loyalty_aggregates() -> list[Column]:
    """Return aggregate expressions for the output of `aggregate_customer_orders`.

    An order number shared by several customers is counted once per group.
    """
    return [
        count_distinct("customer_id").alias("customer_count"),
        count_distinct("order_number").alias("order_count"),
        F.sum("units").alias("total_units"),
        F.sum("revenue").alias("total_revenue"),
    ]


def customer_loyalty(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate revenue, units and basket value by loyalty segment and region."""
    orders = aggregate_customer_orders(sales, customers, *LOYALTY_GROUP_COLUMNS)
    return with_basket_value(
        orders.groupBy(*LOYALTY_GROUP_COLUMNS).agg(*loyalty_aggregates())
    )


def with_basket_value(totals: DataFrame) -> DataFrame:
    """Add the average basket value: total revenue divided by order count."""
    return totals.withColumn(
        "avg_basket_value", safe_divide("total_revenue", "order_count")
    )


def segment_region_rollup(
    revenue: DataFrame, customers: DataFrame, segments: DataFrame
) -> DataFrame:
    """Aggregate active customers, distinct segments, revenue and threshold attainment by region.

    Takes the output of `customer_revenue`, so the joins process one row per customer rather than per line.
    Duplicate segment IDs raise an error because they would double-count customers.
    """
    require_unique(segments, "loyalty_segment_id")
    thresholds = segments.select(
        col("loyalty_segment_id").alias("loyalty_segment"), "unit_threshold"
    )
    customer_attributes = customers.select(
        col("customer_business_key").alias("customer_id"),
        "region",
        "loyalty_segment",
        "units_purchased",
    )
    return (
        lookup_join(
            revenue.join(customer_attributes, "customer_id"),
            thresholds,
            "loyalty_segment",
            "left",
        )
        .groupBy("region")
        .agg(
            count("*").alias("active_customers"),
            count_distinct("loyalty_segment").alias("distinct_segments"),
            F.sum("total_revenue").alias("total_revenue"),
            count_if(col("units_purchased") >= col("unit_threshold")).alias(
                "customers_meeting_threshold"
            ),
        )
    )
