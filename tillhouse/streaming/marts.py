"""Streaming aggregations for daily revenue, the loyalty mart and the sync monitor."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, count, least, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.time import normalize_timestamp, utc_date
from tillhouse.plans.customers import join_customer_attributes
from tillhouse.plans.finance import FCT_DAILY_REVENUE, with_order_value
from tillhouse.plans.marketing import (
    LOYALTY_GROUP_COLUMNS,
    MART_CUSTOMER_LOYALTY,
    with_basket_value,
)
from tillhouse.plans.sales import build_sales_amounts
from tillhouse.sources import is_live
from tillhouse.sources.schemas import SYNCED_AT
from tillhouse.streaming.totals import start_aggregation_stream
from tillhouse.tables import Field, TableSpec, Warehouse

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)

SYNC_MONITOR = TableSpec(
    "order_sync_monitor",
    "The loads of shop order changes, day by day.",
    (
        Field("sync_date", "date", "The UTC date of the load."),
        Field("deliveries", "bigint", "The rows that arrived, repeats included."),
        Field("distinct_changes", "bigint", "How many different changes they were."),
        Field("last_synced_at", "timestamp", "The day's latest load."),
        Field("soft_deletes", "bigint", "Changes that delete their order."),
        Field(
            "undated_orders", "bigint", "Other changes whose order time is unreadable."
        ),
        Field(
            "late_orders",
            "bigint",
            "Other changes that were loaded long after the order was placed.",
        ),
        Field(
            "negative_orders",
            "bigint",
            "Other changes with a negative price or quantity.",
        ),
    ),
    primary_key=("sync_date",),
)


def start_daily_revenue_stream(
    orders_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that aggregates raw orders into daily revenue."""
    return start_aggregation_stream(
        warehouse.table(FCT_DAILY_REVENUE),
        build_sales_amounts(orders_df).withColumn(
            "order_date", utc_date("order_datetime")
        ),
        keys=["order_date"],
        amounts=_get_units_and_revenue_aggregates(),
        distinct={"order_count": col("order_number")},
        finish=with_order_value,
        every=every,
    )


def start_customer_loyalty_stream(
    orders_df: DataFrame,
    customers_df: DataFrame,
    warehouse: Warehouse,
    historical_orders_df: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that updates the loyalty mart from raw orders and a static customer dimension.

    `historical_orders_df` is used to detect skewed customer keys if the dimension is too large to broadcast.
    """
    return start_aggregation_stream(
        warehouse.table(MART_CUSTOMER_LOYALTY),
        join_customer_attributes(
            build_sales_amounts(orders_df),
            customers_df,
            *LOYALTY_GROUP_COLUMNS,
            typical_sales=historical_orders_df
        ),
        keys=LOYALTY_GROUP_COLUMNS,
        amounts=_get_units_and_revenue_aggregates(),
        distinct={
            "customer_count": col("customer_id"),
            "order_count": col("order_number"),
        },
        finish=with_basket_value,
        every=every,
    )


def start_sync_monitor_stream(
    changes_df: DataFrame,
    warehouse: Warehouse,
    late_threshold: timedelta = LATE_ARRIVAL_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that tracks daily volume, duplicates and data quality of raw order changes."""
    ordered_at = normalize_timestamp(
        col("order_datetime"), changes_df.schema["order_datetime"].dataType
    )
    delay_micros = unix_micros(SYNCED_AT) - unix_micros("ordered_at")
    min_price_or_qty = least(
        array_min("ordered_products.price"), array_min("ordered_products.qty")
    )
    metric_conditions = {
        "distinct_changes": lit(True),
        "soft_deletes": ~is_live(),
        "undated_orders": is_live() & col("ordered_at").isNull(),
        "late_orders": is_live()
        & (delay_micros > late_threshold // timedelta(microseconds=1)),
        "negative_orders": is_live() & (min_price_or_qty < 0),
    }
    return start_aggregation_stream(
        warehouse.table(SYNC_MONITOR),
        changes_df.withColumns(
            {"sync_date": utc_date(SYNCED_AT), "ordered_at": ordered_at}
        ),
        keys=["sync_date"],
        amounts={
            "deliveries": (count, lit(1)),
            "last_synced_at": (F.max, col(SYNCED_AT)),
        },
        distinct={
            name: when(condition, col("change_id"))
            for name, condition in metric_conditions.items()
        },
        every=every,
    )


def _get_units_and_revenue_aggregates() -> dict:
    return {
        "total_units": (F.sum, col("quantity")),
        "total_revenue": (F.sum, col("line_revenue")),
    }
