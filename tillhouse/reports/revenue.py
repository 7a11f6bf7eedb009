"""Shop revenue seen through the customer dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    grouping_id,
    lit,
    when,
)

from tillhouse.functions.numbers import zero_if_null
from tillhouse.functions.time import utc_month
from tillhouse.operators.nearest import as_of_join
from tillhouse.plans.customers import BUSINESS_KEY
from tillhouse.plans.marketing import (
    aggregate_customer_orders,
    loyalty_aggregates,
    with_basket_value,
)
from tillhouse.scratch import materialize
from tillhouse.sources import is_live

# Labels for the grouping sets of a cube over segment and region, indexed by grouping ID.
BREAKDOWNS = ["segment_region", "segment", "region", "total"]


def loyalty_dashboard(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate known customers' sales by segment and region, with subtotals and a grand total.

    Subtotals are recomputed rather than summed because an order number can appear in several groups.
    """
    totals = (
        aggregate_customer_orders(sales, customers, "loyalty_segment", "region")
        .cube("loyalty_segment", "region")
        .agg(lit(BREAKDOWNS)[grouping_id()].alias("breakdown"), *loyalty_aggregates())
    )
    return with_basket_value(
        totals.select(
            "breakdown", *[name for name in totals.columns if name != "breakdown"]
        )
    )


def revenue_reconciliation(sales: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Split monthly finance revenue into marketing revenue and anonymous, deleted and unknown customer revenue."""
    monthly_sales = sales.groupBy(
        "customer_id", utc_month("order_datetime").alias("order_month")
    ).agg(F.sum("line_revenue").alias("revenue"), count("*").alias("lines"))
    customer_status = raw_customers.groupBy("customer_id").agg(
        bool_or(is_live()).alias("is_current")
    )
    is_current = col("is_current")
    is_anonymous = col("customer_id").isNull()
    revenue_filters = {
        "finance_revenue": lit(True),
        "marketing_revenue": is_current,
        "anonymous_revenue": is_anonymous,
        "deleted_customer_revenue": ~is_current,
        "unknown_customer_revenue": is_current.isNull() & ~is_anonymous,
    }
    return (
        monthly_sales.join(customer_status, "customer_id", "left")
        .groupBy("order_month")
        .agg(
            *[
                zero_if_null(F.sum(when(cond, col("revenue")))).alias(name)
                for name, cond in revenue_filters.items()
            ],
            F.sum(when(is_current, 0).otherwise(col("lines"))).alias("unmatched_lines"),
        )
    )


def compute_point_in_time_revenue(
    sales: DataFrame, staged_customers: DataFrame
) -> DataFrame:
    """Aggregate revenue by segment and region at order time, using an as-of join to staged customer versions."""
    sales_by_time = sales.groupBy("customer_id", "order_datetime").agg(
        count("*").alias("lines"), F.sum("line_revenue").alias("revenue")
    )
    customer_versions = staged_customers.select(
        col(BUSINESS_KEY).alias("customer_id"),
        col("valid_from").alias("order_datetime"),
        col("customer_id").alias("version_id"),
        "loyalty_segment",
        "region",
    )
    sales_by_time = materialize(sales_by_time, "order-moments")
    return (
        as_of_join(
            sales_by_time,
            customer_versions,
            "customer_id",
            "order_datetime",
            ["version_id"],
            "version",
        )
        .groupBy(
            col("version").isNotNull().alias("has_version"),
            col("version.loyalty_segment").alias("loyalty_segment"),
            col("version.region").alias("region"),
        )
        .agg(
            F.sum("lines").alias("line_count"),
            count_distinct("customer_id").alias("customer_count"),
            F.sum("revenue").alias("total_revenue"),
        )
    )
