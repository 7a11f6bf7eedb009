"""Common metric queries that run against a directory of raw tables."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse import defaults
from tillhouse.frames import union_all
from tillhouse.jobs.sales_loads import load_sales
from tillhouse.metrics import periods, sketches
from tillhouse.metrics.definitions import PRODUCT_METRICS
from tillhouse.metrics.questions import MetricQuestion, catalog
from tillhouse.metrics.serving import query_published_metrics
from tillhouse.plans.customers import (
    DIM_CUSTOMERS,
    get_current_customers,
    build_customer_dimension,
)
from tillhouse.plans.sales import load_sales_amounts, load_sales_lines
from tillhouse.sources import Sources
from tillhouse.tables import Warehouse

REGION_MONTH = MetricQuestion(by=["customer__region", "order_date"], grain="month")
REGION_SEGMENT_WEEK = MetricQuestion(
    by=["customer__region", "customer__loyalty_segment", "order_date"], grain="week"
)


def metrics_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six sales metrics over all sales lines."""
    return MetricQuestion().answer(load_sales_amounts(Sources(spark, data_dir)))


def metrics_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six sales metrics by day, week, month, quarter and year."""
    return periods.aggregate_by_grain(
        MetricQuestion(), load_sales_amounts(Sources(spark, data_dir))
    )


def metrics_trailing_28_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six sales metrics over a trailing 28-day window for each date with sales."""
    return periods.aggregate_trailing_window(
        MetricQuestion(), load_sales_amounts(Sources(spark, data_dir)), days=28
    )


def metrics_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six sales metrics by customer region and month."""
    return REGION_MONTH.answer(*_load_sales_and_customers(spark, data_dir))


def metrics_region_segment_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six sales metrics by customer region, loyalty segment and week."""
    return REGION_SEGMENT_WEEK.answer(*_load_sales_and_customers(spark, data_dir))


def metrics_last_month(
    spark: SparkSession,
    data_dir: str,
    today: date = defaults.TODAY,
    where: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """Compute the six sales metrics by customer region for the previous calendar month, relative to `today`."""
    return _last_month_query(today, where or {}).answer(
        *_load_sales_and_customers(spark, data_dir)
    )


def published_metrics(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    today: date = defaults.REPORTING_DAY,
) -> DataFrame:
    """Publish the sales fact and customer dimension after all incremental loads, then run three queries on them."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, target)
    for snapshot in (sources, sources.synced()):
        load_sales(warehouse, load_sales_lines(snapshot))
    warehouse.table(DIM_CUSTOMERS).replace(build_customer_dimension(sources.synced()))

    last_month = _last_month_query(today, {})
    queries = {
        "metrics_region_month": (REGION_MONTH, col("order_month")),
        "metrics_region_segment_week": (REGION_SEGMENT_WEEK, col("order_week")),
        "metrics_last_month": (last_month, lit(last_month.since)),
    }
    results = union_all(
        query_published_metrics(warehouse, query).withColumns(
            {"question": lit(name), "period_start": start}
        )
        for name, (query, start) in queries.items()
    )
    metric_names = [metric.name for metric in last_month.asked]
    return results.select(
        "question", "period_start", "region", "loyalty_segment", *metric_names
    )


def metric_view_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, units and average basket value by product name."""
    query = MetricQuestion(by=["product"], definitions=PRODUCT_METRICS)
    return query.answer(load_sales_amounts(Sources(spark, data_dir), "product_name"))


def metrics_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sales metric with its dimensions and the number of available values per dimension."""
    return catalog(*_load_sales_and_customers(spark, data_dir)).drop("description")


def approx_distinct_metrics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store daily sketches and use them to estimate distinct orders and customers by week, month and year."""
    daily_sketches = sketches.build_daily_sketches(
        *_load_sales_and_customers(spark, data_dir)
    )
    sketch_table = (
        Warehouse(spark, target)
        .table(sketches.DAILY_SALES_SKETCHES)
        .replace(daily_sketches)
    )
    return sketches.estimate_by_grain(sketch_table.read())


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of basket value per month."""
    return sketches.estimate_basket_quantiles(
        load_sales_amounts(Sources(spark, data_dir))
    )


def _last_month_query(today: date, where: Mapping[str, Sequence]) -> MetricQuestion:
    until = today.replace(day=1)
    since = (until - timedelta(days=1)).replace(day=1)
    return MetricQuestion(
        by=["customer__region"], since=since, until=until, where=where
    )


def _load_sales_and_customers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    sources = Sources(spark, data_dir)
    return load_sales_amounts(sources), get_current_customers(sources)
