"""Entry points that build each model from a directory of raw tables.

Staging models are also registered as temporary views. Tables are written under `target`, or to a
new shared directory, and read back from there.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.frames import union_all
from tillhouse.jobs.sales_loads import reload_sales
from tillhouse.plans import business, customers, finance, marketing, sales, staging
from tillhouse.scratch import materialize, short_lived
from tillhouse.sources import Sources
from tillhouse.tables import TableSpec, Warehouse

log = logging.getLogger(__name__)


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage non-deleted consumer records, renaming and casting their columns."""
    return _build_staging_view(
        staging.stg_customers, Sources(spark, data_dir).read("customers")
    )


def stg_loyalty_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage non-deleted loyalty segments with their validity columns."""
    return _build_staging_view(
        staging.stg_loyalty_segments, Sources(spark, data_dir).read("loyalty_segments")
    )


def stg_ret_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage non-deleted business accounts, renaming and casting their columns."""
    return _build_staging_view(
        staging.stg_ret_customers, Sources(spark, data_dir).read("ret_customers")
    )


def stg_ret_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage non-deleted business orders, renaming and casting their columns."""
    return _build_staging_view(
        staging.stg_ret_orders, Sources(spark, data_dir).read("ret_orders")
    )


def stg_ret_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage non-deleted support tickets, renaming and casting their columns."""
    return _build_staging_view(
        staging.stg_ret_tickets, Sources(spark, data_dir).read("ret_tickets")
    )


def stg_sales_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage non-deleted shop orders with a parsed timestamp and their nested payloads."""
    return _build_staging_view(
        staging.stg_sales_orders, Sources(spark, data_dir).read("sales_orders")
    )


def stg_ret_orders_text(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Write business orders ingested as text to a typed table, quarantining rows that fail to cast."""
    typed_df = staging.cast_text_orders(
        Sources(spark, data_dir).read("ret_orders_text"), strict
    )
    is_valid = col("failed_columns").isNull()
    valid_df = typed_df.where(is_valid).drop("failed_columns", "raw")
    rejected_df = typed_df.where(~is_valid)

    warehouse = Warehouse(spark, target)
    orders_spec = TableSpec.fitting(
        "typed_text_orders", "Business orders converted from text.", valid_df
    )
    quarantine_spec = TableSpec.fitting(
        "rejected_text_orders",
        "Orders with unreadable values, and their text.",
        rejected_df,
    )
    releases = warehouse.replace_all(
        {orders_spec: valid_df, quarantine_spec: rejected_df}
    )
    return union_all(release.read() for release in releases).drop("raw")


def order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ordered product, with its revenue."""
    return sales.order_items(
        staging.stg_sales_orders(Sources(spark, data_dir).read("sales_orders"))
    )


def order_items_json(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the items of orders ingested as JSON text. Count and quarantine orders with malformed payloads."""
    orders = staging.stg_sales_orders(
        Sources(spark, data_dir).read("sales_orders_json"), "milliseconds"
    )
    malformed_df = sales.unparsable_orders(orders)
    quarantine_spec = TableSpec.fitting(
        "unparsable_orders",
        "Shop orders whose products are not valid JSON.",
        malformed_df,
    )
    release = Warehouse(spark, target).table(quarantine_spec).replace(malformed_df)
    log.info(
        "Set aside %d orders with unparsable products in %s",
        release.read().count(),
        release.path,
    )
    return sales.order_items(orders)


def customers_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each consumer with its loyalty segment attributes."""
    sources = Sources(spark, data_dir)
    segments = staging.stg_loyalty_segments(sources.read("loyalty_segments"))
    return customers.customers_enriched(
        staging.stg_customers(sources.read("customers")), segments
    )


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines, orders, units and revenue by customer key, including unknown customers."""
    return marketing.customer_revenue(
        sales.load_sales_amounts(Sources(spark, data_dir))
    )


def dim_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the customer dimension, and set aside the records without a business key."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, target)
    unkeyed_df = customers.unkeyed_customers(
        staging.stg_customers(sources.read("customers"))
    )
    dimension, _ = warehouse.replace_all(
        {
            customers.DIM_CUSTOMERS: customers.build_customer_dimension(sources),
            customers.UNKEYED_CUSTOMERS: unkeyed_df,
        }
    )
    return dimension.read()


def dim_loyalty_segments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the loyalty segment dimension."""
    return _overwrite_and_read(
        customers.DIM_LOYALTY_SEGMENTS,
        customers.build_segment_dimension(Sources(spark, data_dir)),
        target,
    )


def fct_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the sales fact table with a full load and report duplicate line keys."""
    return reload_sales(
        Warehouse(spark, target), sales.load_sales_lines(Sources(spark, data_dir))
    ).read()


def fct_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the business order fact table."""
    return _overwrite_and_read(
        business.FCT_ORDERS,
        business.build_business_orders(Sources(spark, data_dir)),
        target,
    )


def fct_support_tickets(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the support ticket fact table."""
    return _overwrite_and_read(
        business.FCT_SUPPORT_TICKETS,
        business.build_support_tickets(Sources(spark, data_dir)),
        target,
    )


def mart_customer_loyalty(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write revenue, units and basket value by loyalty segment and region."""
    sources = Sources(spark, data_dir)
    dimension = customers.build_customer_dimension(sources).select(
        customers.BUSINESS_KEY, *marketing.LOYALTY_GROUP_COLUMNS
    )
    # Materialize the dimension so Spark knows whether it is small enough to broadcast.
    with short_lived():
        mart = marketing.customer_loyalty(
            sales.load_sales_amounts(sources), materialize(dimension, "customers")
        )
        return _overwrite_and_read(marketing.MART_CUSTOMER_LOYALTY, mart, target)


def mart_segment_region_rollup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write active customers, distinct segments, revenue and threshold attainment by region."""
    sources = Sources(spark, data_dir)
    mart = marketing.segment_region_rollup(
        marketing.customer_revenue(sales.load_sales_amounts(sources)),
        customers.get_current_customers(sources),
        customers.build_segment_dimension(sources),
    )
    return _overwrite_and_read(marketing.MART_SEGMENT_REGION_ROLLUP, mart, target)


def fct_daily_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write shop revenue, units and orders per day."""
    daily_df = finance.daily_revenue(sales.load_sales_amounts(Sources(spark, data_dir)))
    return _overwrite_and_read(finance.FCT_DAILY_REVENUE, daily_df, target)


def mart_b2b_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write gross and net booked amounts of business orders by day and status."""
    mart = finance.b2b_orders(business.build_business_orders(Sources(spark, data_dir)))
    return _overwrite_and_read(finance.MART_B2B_ORDERS, mart, target)


def _build_staging_view(
    model: Callable[[DataFrame], DataFrame], raw_df: DataFrame
) -> DataFrame:
    staged_df = model(raw_df)
    staged_df.createOrReplaceTempView(model.__name__)
    return staged_df


def _overwrite_and_read(
    spec: TableSpec, df: DataFrame, target: str | None
) -> DataFrame:
    return Warehouse(df.sparkSession, target).table(spec).replace(df).read()
