"""Approximate metrics for queries whose exact results would require rescanning all order lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_union_agg, inline, percentile_approx

from tillhouse.functions.numbers import is_finite
from tillhouse.functions.sketches import distinct_estimate, distinct_sketch
from tillhouse.functions.time import enclosing_periods, utc_date, utc_month
from tillhouse.plans.customers import REGION, join_customer_attributes
from tillhouse.tables import Field, TableSpec

BASKET_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

DAILY_SALES_SKETCHES = TableSpec(
    "daily_sales_sketches",
    "Per day and region, revenue and HyperLogLog sketches that can be merged into longer periods.",
    (
        Field("order_date", "date", "The UTC date of the orders."),
        REGION,
        Field("total_revenue", "double", "The revenue of the lines."),
        Field("orders", "binary", "A sketch of the order numbers."),
        Field("customers", "binary", "A sketch of the buyers' business keys."),
    ),
    primary_key=("order_date", "region"),
)


def build_daily_sketches(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Build one bounded-size summary per day and region. Order lines with no matching customer get a null region."""
    orders = sales.groupBy(
        "customer_id", "order_number", utc_date("order_datetime").alias("order_date")
    )
    return (
        join_customer_attributes(
            orders.agg(F.sum("line_revenue").alias("revenue")),
            customers,
            "region",
            how="left",
        )
        .groupBy("order_date", "region")
        .agg(
            F.sum("revenue").alias("total_revenue"),
            distinct_sketch("order_number").alias("orders"),
            distinct_sketch("customer_id").alias("customers"),
        )
        .where(col("order_date").isNotNull())
    )


def estimate_by_grain(
    sketches: DataFrame, grains: Sequence[str] = ("week", "month", "year")
) -> DataFrame:
    """Roll up daily sketches into exact revenue and approximate order and customer counts per period and region."""
    return (
        sketches.select("*", inline(enclosing_periods(col("order_date"), grains)))
        .groupBy("grain", "period_start", "region")
        .agg(
            F.sum("total_revenue").alias("total_revenue"),
            distinct_estimate(hll_union_agg("orders")).alias("approx_orders"),
            distinct_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def estimate_basket_quantiles(sales: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute monthly basket counts and basket value percentiles, with a rank error of at most 1 / `accuracy`.

    A basket consists of the lines that share an order number within a month.
    """
    baskets = (
        sales.where(col("order_number").isNotNull() & is_finite(col("line_revenue")))
        .groupBy(utc_month("order_datetime").alias("order_month"), "order_number")
        .agg(F.sum("line_revenue").alias("value"))
    )
    monthly_stats = baskets.groupBy("order_month").agg(
        count("*").alias("basket_count"),
        percentile_approx("value", list(BASKET_QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantiles = [
        col("quantiles")[index].alias(name)
        for index, name in enumerate(BASKET_QUANTILES)
    ]
    return monthly_stats.where(col("order_month").isNotNull()).select(
        "order_month", "basket_count", *quantiles
    )
