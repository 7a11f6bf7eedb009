"""Entry points that run each stream until it has processed all available files in a raw data directory.

When rerun with the same `target`, a stream resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.customers import DIM_CUSTOMERS, build_customer_dimension
from tillhouse.plans.finance import FCT_DAILY_REVENUE
from tillhouse.plans.marketing import MART_CUSTOMER_LOYALTY
from tillhouse.plans.sales import FCT_SALES, load_sales_lines
from tillhouse.sources import Sources
from tillhouse.sources.schemas import SYNCED_AT
from tillhouse.streaming import customers, marts, sales
from tillhouse.tables import Warehouse

FILES_PER_BATCH = 1_000


def stream_order_items(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the line items of every order change into an append-only log and return it."""
    warehouse = Warehouse(spark, target)
    changes_df = Sources(spark, data_dir).stream("sales_order_changes", files_per_batch)
    sales.start_order_item_log_stream(changes_df, warehouse).awaitTermination()
    return warehouse.read(sales.ORDER_ITEM_LOG.name).drop(SYNCED_AT)


def stream_fct_sales(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Return the sales fact table after the initial load and all order changes, including updates and deletes."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, target)
    fact_table = warehouse.table(FCT_SALES)
    if fact_table.latest() is None:
        fact_table.replace(load_sales_lines(sources))
    sales.start_sales_fact_stream(
        sources.stream("sales_order_changes", files_per_batch), warehouse
    ).awaitTermination()
    return fact_table.latest().read()


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update and return daily revenue with exact order counts, including late-arriving orders."""
    warehouse = Warehouse(spark, target)
    orders_df = Sources(spark, data_dir).stream("sales_orders", files_per_batch)
    marts.start_daily_revenue_stream(orders_df, warehouse).awaitTermination()
    return warehouse.read(FCT_DAILY_REVENUE.name)


def stream_customer_loyalty(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """The loyalty mart, from streaming orders and the customer dimension as it was first stored."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, target)
    dimension_table = warehouse.table(DIM_CUSTOMERS)
    dimension_release = dimension_table.latest() or dimension_table.replace(
        build_customer_dimension(sources)
    )
    orders_df = sources.stream("sales_orders", files_per_batch)
    marts.start_customer_loyalty_stream(
        orders_df, dimension_release.read(), warehouse, sources.read("sales_orders")
    ).awaitTermination()
    return warehouse.read(MART_CUSTOMER_LOYALTY.name)


def stream_sync_monitor(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update and return daily order sync metrics: volume, duplicates, soft deletes, late and invalid orders."""
    warehouse = Warehouse(spark, target)
    changes_df = Sources(spark, data_dir).stream("sales_order_changes", files_per_batch)
    marts.start_sync_monitor_stream(changes_df, warehouse).awaitTermination()
    return warehouse.read(marts.SYNC_MONITOR.name)


def stream_customer_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update and return the SCD Type 2 history of customer segments and addresses, versioned in source order."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, target)
    customers.initialize_customer_history(sources.read("customers"), warehouse)
    changes_df = sources.stream("customer_changes", files_per_batch)
    customers.start_customer_history_stream(changes_df, warehouse).awaitTermination()
    return warehouse.read(customers.CUSTOMER_HISTORY.name).drop("closed_at")
