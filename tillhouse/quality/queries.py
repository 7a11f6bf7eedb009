"""Run data tests and audits on a directory of raw tables. A check passes if it returns no failing rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillhouse import defaults
from tillhouse.frames import union_all
from tillhouse.functions.payloads import payload_shape
from tillhouse.jobs.domains import PLATFORM
from tillhouse.operators.diff import diff_rows
from tillhouse.plans.customers import BUSINESS_KEY, build_customer_dimension
from tillhouse.plans.sales import LINE_KEY
from tillhouse.plans.staging import stg_sales_orders
from tillhouse.quality import audits, duplicates, lateness, suites
from tillhouse.quality.freshness import freshness
from tillhouse.quality.profile import profile_columns
from tillhouse.quality.rules import (
    AcceptedRange,
    DataTest,
    Relations,
    Unique,
    run_tests,
)
from tillhouse.sources import Sources
from tillhouse.sources.schemas import CORE_SOURCES


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    checked_at: datetime = defaults.FRESHNESS_CHECKED_AT,
) -> DataFrame:
    """Report the age of each source's latest load: a warning after 12 hours, an error after 24."""
    return freshness(Sources(spark, data_dir).loads(CORE_SOURCES), checked_at)


def staging_data_tests(
    spark: SparkSession,
    data_dir: str,
    order_statuses: Sequence[str] = suites.ORDER_STATUSES,
    ticket_statuses: Sequence[str] = suites.TICKET_STATUSES,
) -> DataFrame:
    """Run the staging model tests and return the failure count for each."""
    return run_tests(
        suites.staging_tests(order_statuses, ticket_statuses),
        _load_models(spark, data_dir),
    ).drop("severity")


def mart_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the platform's mart tests and return the failure count for each."""
    return run_tests(suites.MART_TESTS, _load_models(spark, data_dir)).drop("severity")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate sales line keys and the duplicate order numbers that cause them."""
    models = _load_models(spark, data_dir)
    return union_all(
        test.offenders(models).select(
            *_test_target_columns(test),
            col(test.column).alias("key_value"),
            "row_count"
        )
        for test in (
            Unique("fct_sales", LINE_KEY),
            Unique("stg_sales_orders", "order_number"),
        )
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return B2B orders and tickets with a null status or account id."""
    models = _load_models(spark, data_dir)
    return union_all(
        test.offenders(models).select(
            *_test_target_columns(test),
            col(models(test.model).columns[0]).alias("row_id")
        )
        for test in (*suites.STATUS_NOT_NULL_TESTS, *suites.ACCOUNT_NOT_NULL_TESTS)
    )


def check_accepted_values(
    spark: SparkSession,
    data_dir: str,
    order_statuses: Sequence[str] = suites.ORDER_STATUSES,
    ticket_statuses: Sequence[str] = suites.TICKET_STATUSES,
) -> DataFrame:
    """Return order and ticket statuses outside the accepted values, with a row count for each."""
    models = _load_models(spark, data_dir)
    failing_rows = union_all(
        test.offenders(models).select(
            *_test_target_columns(test), col(test.column).alias("status")
        )
        for test in suites.accepted_status_tests(order_statuses, ticket_statuses)
    )
    return failing_rows.groupBy("model", "status").agg(count("*").alias("row_count"))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and account foreign keys in the fact tables whose parent row is missing or deleted."""
    models = _load_models(spark, data_dir)
    return union_all(
        test.offenders(models).select(
            lit(test.model).alias("model"),
            col(test.column).cast("string").alias("missing_key"),
            "row_count",
        )
        for test in suites.FACT_RELATIONSHIP_TESTS
    )


def check_amount_range(
    spark: SparkSession,
    data_dir: str,
    low: float | None = 0,
    high: float | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Return B2B orders whose amount is outside the accepted range."""
    test = AcceptedRange("stg_ret_orders", "order_amount", low, high, inclusive)
    failing_rows = test.offenders(_load_models(spark, data_dir))
    return failing_rows.select(
        "order_id", "ret_customer_id", "order_amount", "order_status"
    )


def check_sales_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales lines with a negative price, quantity or revenue."""
    failing_rows = suites.NON_NEGATIVE_SALES_TEST.offenders(
        _load_models(spark, data_dir)
    )
    return failing_rows.select(LINE_KEY, "unit_price", "quantity", "line_revenue")


def check_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shop orders with no line items or an incorrect declared line count."""
    return audits.find_line_count_issues(
        _load_models(spark, data_dir)("stg_sales_orders")
    )


def check_customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer versions whose validity periods have a null start, tie, overlap or gap."""
    return audits.find_version_issues(_load_models(spark, data_dir)("stg_customers"))


def order_landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the timestamp and JSON payload formats found in the raw orders."""
    sources = Sources(spark, data_dir)
    time_formats = {
        "order_datetime": audits.classify_time_format(col("order_datetime"))
    }
    payload_formats = {"ordered_products": payload_shape(col("ordered_products"))}
    table_formats = {
        "sales_orders": time_formats,
        "sales_orders_json": time_formats | payload_formats,
    }
    return union_all(
        audits.count_formats(sources.read(name), name, formats)
        for name, formats in table_formats.items()
    )


def dim_customers_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the change log does to the customer dimension, key by key."""
    sources = Sources(spark, data_dir)
    return diff_rows(
        build_customer_dimension(sources),
        build_customer_dimension(sources.synced()),
        BUSINESS_KEY,
    )


def check_resent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shop orders duplicated under a new id, with the revenue they double-count."""
    return duplicates.find_resent_orders(
        _load_models(spark, data_dir)("stg_sales_orders")
    )


def check_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return support tickets and B2B accounts duplicated under a new id."""
    models = _load_models(spark, data_dir)
    return union_all(
        find_duplicates(models(model)).select(
            lit(model).alias("model"), col(id_column).alias("row_id"), "original_id"
        )
        for model, id_column, find_duplicates in (
            ("stg_ret_tickets", "ticket_id", duplicates.refiled_tickets),
            ("stg_ret_customers", "ret_customer_id", duplicates.reentered_accounts),
        )
    )


def sales_lookback_coverage(
    spark: SparkSession,
    data_dir: str,
    lookback_hours: Sequence[int] = lateness.LOOKBACK_HOURS,
) -> DataFrame:
    """Count the order changes a daily incremental load would skip per lookback window, to help choose one."""
    sources = Sources(spark, data_dir)
    changes = stg_sales_orders(sources.read("sales_order_changes"), carry=["change_id"])
    return lateness.lookback_coverage(
        stg_sales_orders(sources.read("sales_orders")), changes, lookback_hours
    )


def published_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, approximate distinct count and range for each column of the public tables."""
    models = _load_models(spark, data_dir)
    return union_all(
        profile_columns(models(table.name), table.name)
        for table in PLATFORM.tables
        if table.spec.public
    )


def _load_models(spark: SparkSession, data_dir: str) -> Relations:
    return PLATFORM.relations(Sources(spark, data_dir))


def _test_target_columns(test: DataTest) -> list[Column]:
    return [lit(test.model).alias("model"), lit(test.column).alias("column_name")]
