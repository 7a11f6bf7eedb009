"""Report entry points. Each report is computed from a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillhouse import defaults
from tillhouse.jobs.build import TEST_RESULTS
from tillhouse.jobs.queries import customers_snapshot
from tillhouse.operators.latest import require_unique
from tillhouse.plans import finance, staging
from tillhouse.plans.business import (
    build_business_accounts,
    build_business_orders,
    build_support_tickets,
)
from tillhouse.plans.customers import (
    get_current_customers,
    build_customer_dimension,
    get_customer_keys,
    build_segment_dimension,
)
from tillhouse.plans.sales import load_sales_amounts, load_sales_lines
from tillhouse.quality.rules import run_tests
from tillhouse.quality.suites import DAILY_MARGIN_RANGE_TEST, MARGIN_RANGE_TEST
from tillhouse.reports import accounts, customers, products, revenue, segments
from tillhouse.sources import Sources
from tillhouse.tables import TableSpec, Warehouse


def mart_customer_rfm(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    today: date = defaults.TODAY,
) -> DataFrame:
    """Publish exact recency, frequency and monetary (RFM) scores for every current customer."""
    sources = Sources(spark, data_dir)
    scores = customers.compute_rfm_scores(
        customers.rfm_values(
            load_sales_amounts(sources), get_customer_keys(sources), today
        )
    )
    return _validate_and_publish(customers.MART_CUSTOMER_RFM, scores, target)


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, today: date = defaults.TODAY
) -> DataFrame:
    """Compute RFM scores from approximate quintiles for customers with at least one dated order."""
    sources = Sources(spark, data_dir)
    rfm_metrics = customers.rfm_values(
        load_sales_amounts(sources), get_customer_keys(sources), today
    )
    return customers.compute_rfm_scores(
        rfm_metrics.where(col("recency_days").isNotNull()), exact=False
    )


def mart_loyalty_cohorts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish each first-purchase cohort's revenue over its first seven months."""
    sources = Sources(spark, data_dir)
    cohorts = customers.build_loyalty_cohorts(
        load_sales_amounts(sources), get_customer_keys(sources)
    )
    return _validate_and_publish(customers.MART_LOYALTY_COHORTS, cohorts, target)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group business keys that are transitively linked by a shared tax ID or address."""
    return customers.resolve_customer_identities(
        staging.stg_customers(Sources(spark, data_dir).read("customers"))
    )


def segment_entitlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's earned loyalty segment with their assigned segment."""
    sources = Sources(spark, data_dir)
    return segments.segment_entitlement(
        build_customer_dimension(sources), build_segment_dimension(sources)
    )


def segment_migration(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count the records that entered, left or changed loyalty segments in each monthly snapshot run."""
    return segments.segment_migration(
        customers_snapshot(spark, data_dir, target), after=defaults.FIRST_RUN
    )


def loyalty_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, basket value and units by segment and region, without double counting in subtotals."""
    sources = Sources(spark, data_dir)
    return revenue.loyalty_dashboard(
        load_sales_amounts(sources), get_current_customers(sources)
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile finance revenue with marketing revenue by month."""
    sources = Sources(spark, data_dir)
    return revenue.revenue_reconciliation(
        load_sales_amounts(sources), sources.read("customers")
    )


def revenue_by_segment_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by customer segment and region as of the order time."""
    sources = Sources(spark, data_dir)
    return revenue.compute_point_in_time_revenue(
        load_sales_amounts(sources), staging.stg_customers(sources.read("customers"))
    )


def b2b_gross_margin(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cost_rate: float | None = None,
) -> DataFrame:
    """Publish the B2B gross margin mart and the results of tests that warn on margins outside 0-100%.

    Costs come from the `ret_order_costs` table if the loader provides it, and otherwise from `cost_rate`.
    """
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, target)
    costs = staging.stg_ret_order_costs(sources.read_if_landed("ret_order_costs"))
    is_out_of_range = (
        MARGIN_RANGE_TEST.is_broken() | DAILY_MARGIN_RANGE_TEST.is_broken()
    )
    status = when(is_out_of_range, MARGIN_RANGE_TEST.severity).otherwise("pass")
    margins = finance.compute_b2b_margins(
        build_business_orders(sources), costs, cost_rate
    ).withColumn("margin_status", status)
    margins_table = warehouse.table(finance.MART_B2B_MARGINS).replace(margins)
    warehouse.table(TEST_RESULTS).replace(
        run_tests([MARGIN_RANGE_TEST, DAILY_MARGIN_RANGE_TEST], warehouse.read)
    )
    return margins_table.read()


def b2b_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gross and net B2B bookings by month and status, with subtotals."""
    return accounts.build_bookings_dashboard(
        finance.b2b_orders(build_business_orders(Sources(spark, data_dir)))
    )


def b2b_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders, net bookings and support tickets for each B2B account."""
    sources = Sources(spark, data_dir)
    return accounts.build_account_summary(
        build_business_accounts(sources),
        build_business_orders(sources),
        build_support_tickets(sources),
    )


def ticket_backlog(
    spark: SparkSession, data_dir: str, today: date = defaults.TODAY
) -> DataFrame:
    """Summarize open support tickets and their age by account region and issue type."""
    sources = Sources(spark, data_dir)
    return accounts.ticket_backlog(
        build_support_tickets(sources), build_business_accounts(sources), today
    )


def ticket_preceding_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each support ticket to its account's latest order as of the ticket's creation time."""
    sources = Sources(spark, data_dir)
    return accounts.ticket_preceding_order(
        build_support_tickets(sources), build_business_orders(sources)
    )


def cancel_return_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cancelled and returned B2B orders and the amount lost by reason."""
    return accounts.cancel_return_reasons(
        build_business_orders(Sources(spark, data_dir))
    )


def dim_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a product dimension derived from the sales lines, with one name per product."""
    dimension = products.build_product_dimension(
        load_sales_lines(Sources(spark, data_dir))
    )
    return (
        Warehouse(spark, target).table(products.DIM_PRODUCTS).replace(dimension).read()
    )


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products for each region and loyalty segment."""
    sources = Sources(spark, data_dir)
    return products.get_top_products(
        load_sales_amounts(sources, "product_id"), get_current_customers(sources)
    )


def product_clicks_and_promos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders in which each product was clicked, promoted and purchased."""
    return products.count_clicks_and_promos(
        staging.stg_sales_orders(Sources(spark, data_dir).read("sales_orders"))
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of products that are frequently bought together (frequent itemsets)."""
    return products.find_frequent_product_sets(
        load_sales_amounts(Sources(spark, data_dir), "product_id")
    )


def _validate_and_publish(
    spec: TableSpec, df: DataFrame, target: str | None
) -> DataFrame:
    """Publish a mart only if its primary key is unique and non-null."""
    table = Warehouse(df.sparkSession, target).table(spec)
    return table.replace(
        df, audit=lambda written_df: require_unique(written_df, *spec.primary_key)
    ).read()
