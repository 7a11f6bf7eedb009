"""End-to-end build and load jobs that run on a directory of raw tables, starting from the initial load.

Each job writes under `target`, or to a new shared directory, and returns a result read back from the stored output.
"""

import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tillhouse import defaults
from tillhouse.frames import union_all
from tillhouse.functions.numbers import zero_if_null
from tillhouse.jobs.build import TEST_RESULTS, Domain, BuildContext, build
from tillhouse.jobs.domains import DOMAINS, FINANCE, MARKETING, PLATFORM, STAGING
from tillhouse.jobs.in_catalog import (
    build_in_catalog,
    describe_schema,
    register_sources,
)
from tillhouse.jobs.production import build_consumer, build_platform, totals
from tillhouse.jobs.published import describe_tables
from tillhouse.jobs.refresh import refresh_by_day
from tillhouse.jobs.sales_loads import load_sales, upsert_sales
from tillhouse.jobs.snapshots import CUSTOMERS_SNAPSHOT, live_customers, take_snapshot
from tillhouse.operators.latest import get_latest_by_key
from tillhouse.plans.finance import FCT_DAILY_REVENUE, daily_revenue
from tillhouse.plans.sales import (
    FCT_SALES,
    SALES_CHANNEL,
    build_sales_lines,
    load_sales_lines,
)
from tillhouse.quality.audits import detect_sales_drift
from tillhouse.sources import Sources
from tillhouse.tables import ContractViolation, Release, Warehouse

# The platform's marts and snapshot, each mapped to the column summed for its control total.
CONTROL_TOTAL_COLUMNS = {
    "dim_customers": "units_purchased",
    "dim_loyalty_segments": "unit_threshold",
    "fct_sales": "line_revenue",
    "fct_orders": "order_amount",
    "fct_support_tickets": None,
    "customers_snapshot": None,
}


def platform_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_at: datetime = defaults.FIRST_RUN,
) -> DataFrame:
    """Build and test the platform domain; return each table's row count, distinct key count and control total."""
    releases = build_platform(
        Sources(spark, data_dir), Warehouse(spark, target), run_at
    ).releases
    return union_all(
        _summarize_release(
            releases[name],
            distinct_keys=count_distinct(releases[name].spec.primary_key[0]),
            control_total=(F.sum(control_column) if control_column else lit(None)).cast(
                "double"
            ),
        )
        for name, control_column in CONTROL_TOTAL_COLUMNS.items()
    )


def marketing_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish marketing's upstream tables, then build and test its marts; return each mart's totals."""
    area = _build_on_platform(
        MARKETING, Sources(spark, data_dir), Warehouse(spark, target)
    )
    return union_all(
        _summarize_release(
            area.release(table.name),
            total_revenue=F.sum("total_revenue"),
            test_failures=_count_test_failures(area, table.name),
        )
        for table in MARKETING.tables
    )


def finance_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish finance's upstream tables, then build and test its marts; return each mart's date range and totals."""
    area = _build_on_platform(
        FINANCE, Sources(spark, data_dir), Warehouse(spark, target)
    )
    return union_all(
        _summarize_release(
            area.release(name),
            first_date=F.min("order_date"),
            last_date=F.max("order_date"),
            total_amount=F.sum(column).cast("double"),
            test_failures=_count_test_failures(area, name),
        )
        for name, column in {
            "fct_daily_revenue": "total_revenue",
            "mart_b2b_orders": "net_booked_amount",
        }.items()
    )


def state_aware_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the platform twice on the same sources, then with change logs applied; report which tables were reused."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, target)
    runs = [
        (sources, defaults.FIRST_RUN),
        (sources, defaults.FIRST_RUN),
        (sources.synced(), defaults.LAST_RUN),
    ]
    results = [
        build_platform(run_sources, warehouse, run_at) for run_sources, run_at in runs
    ]
    return union_all(
        totals(result.releases[name]).select(
            lit(run_no).alias("run_no"),
            "table_name",
            lit("built" if name in result.built else "reused").alias("action"),
            "row_count",
        )
        for run_no, result in enumerate(results, start=1)
        for name in CONTROL_TOTAL_COLUMNS
    )


def catalog_build(
    spark: SparkSession, data_dir: str, target: str | None = None, prefix: str = ""
) -> DataFrame:
    """Register the sources in the catalog, build all domains into it, and list the resulting views and tables.

    Schemas are named `<prefix>_raw`, `<prefix>_platform` and so on. A unique prefix is generated if none is given.
    """
    prefix = prefix or f"tillhouse_{uuid.uuid4().hex[:12]}"
    schemas = {name: f"{prefix}_{name}" for name in DOMAINS}
    register_sources(Sources(spark, data_dir), f"{prefix}_raw")
    build_in_catalog(
        Warehouse(spark, target), f"{prefix}_raw", schemas, defaults.FIRST_RUN
    )

    marts = [table.name for table in MARKETING.tables + FINANCE.tables]
    return union_all(
        describe_schema(spark, schema).select(
            lit("producer" if name == PLATFORM.name else name).alias("domain"), "*"
        )
        for name, schema in schemas.items()
    ).where(
        col("relation_name").isin(
            *[view.name for view in STAGING], *CONTROL_TOTAL_COLUMNS, *marts
        )
    )


def published_table_docs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the public tables and list the columns, keys and descriptions from their stored contracts."""
    warehouse = Warehouse(spark, target)
    _publish(
        [table.name for table in PLATFORM.tables if table.spec.public],
        Sources(spark, data_dir),
        warehouse,
    )
    return describe_tables(warehouse).drop("table_description")


def customers_snapshot(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    runs: Sequence[datetime] = defaults.MONTHLY_RUNS,
) -> DataFrame:
    """Return the SCD Type 2 customer history after a series of runs, each applying the changes loaded before it."""
    sources = Sources(spark, data_dir)
    table = Warehouse(spark, target).table(CUSTOMERS_SNAPSHOT)
    for run_at in runs:
        take_snapshot(
            table,
            live_customers(sources.synced(as_of=run_at).read("customers")),
            run_at,
        )
    return table.latest().read()


def fct_sales_incremental(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the sales fact after an initial load and an incremental load with the change log applied."""
    return fct_sales_lookback(spark, data_dir, target, lookback=timedelta(0))


def fct_sales_lookback(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    lookback: timedelta = timedelta(hours=168),
) -> DataFrame:
    """Return the sales fact after an initial load and an incremental load with a lookback for late-arriving orders."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, target)
    load_sales(warehouse, load_sales_lines(sources))
    return load_sales(warehouse, load_sales_lines(sources.synced()), lookback).read()


def fct_sales_new_column(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the sales fact after an incremental load that evolves the contract to add the sales channel column."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, target)
    load_sales(warehouse, load_sales_lines(sources))
    lines = build_sales_lines(
        sources.synced().read("sales_orders"), carry=[SALES_CHANNEL.name]
    )
    try:
        return load_sales(warehouse, lines).read()
    except ContractViolation as error:
        if (error.violation, error.column) != ("extra_column", SALES_CHANNEL.name):
            raise
    return load_sales(warehouse, lines, spec=FCT_SALES.adding(SALES_CHANNEL)).read()


def fct_sales_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the sales fact, deduplicated by line key, after upserting the latest change to each order."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, target)
    upsert_sales(
        warehouse,
        build_sales_lines(sources.read("sales_orders"), carry=["line_no"]),
        "first load",
    )
    changed_orders = get_latest_by_key(
        sources.read("sales_order_changes"), "id", "change_id"
    )
    return upsert_sales(
        warehouse, build_sales_lines(changed_orders, carry=["line_no"]), "changes"
    ).read()


def daily_revenue_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return materialized daily revenue, refreshed after the initial sales load and after an incremental load."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, target)
    view = warehouse.table(FCT_DAILY_REVENUE)
    for run_sources in (sources, sources.synced()):
        refresh_by_day(
            view, load_sales(warehouse, load_sales_lines(run_sources)), daily_revenue
        )
    return view.latest().read()


def fct_sales_drift(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the line keys on which the incrementally loaded sales fact differs from a full reload."""
    incremental_df = fct_sales_incremental(spark, data_dir, target)
    return detect_sales_drift(
        incremental_df, load_sales_lines(Sources(spark, data_dir).synced())
    )


def _publish(names: Sequence[str], sources: Sources, warehouse: Warehouse) -> None:
    build(
        PLATFORM.only(*names, tested=False),
        BuildContext(sources, warehouse, defaults.FIRST_RUN),
    )


def _build_on_platform(
    domain: Domain, sources: Sources, warehouse: Warehouse
) -> Warehouse:
    producer = warehouse.area(PLATFORM.name)
    area = warehouse.area(domain.name)
    _publish(
        [name for table in domain.tables for name in domain.lineage(table.name)],
        sources,
        producer,
    )
    build_consumer(domain, producer, area, defaults.FIRST_RUN)
    return area


def _summarize_release(release: Release, **metrics: Column) -> DataFrame:
    aggs = [metric.alias(name) for name, metric in metrics.items()]
    return release.read().agg(
        lit(release.spec.name).alias("table_name"), count("*").alias("row_count"), *aggs
    )


def _count_test_failures(area: Warehouse, model: str) -> Column:
    return (
        area.read(TEST_RESULTS.name)
        .where(col("model") == model)
        .agg(zero_if_null(F.sum("failures")))
        .scalar()
    )
