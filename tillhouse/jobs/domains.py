"""Domain definitions. The platform publishes tables built from raw sources; marketing and finance consume them."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.jobs.build import Domain, BuildContext, Table, View
from tillhouse.jobs.refresh import refresh_by_day
from tillhouse.jobs.sales_loads import load_sales, reload_sales
from tillhouse.jobs.snapshots import CUSTOMERS_SNAPSHOT, live_customers, take_snapshot
from tillhouse.plans import business, customers, finance, marketing, sales, staging
from tillhouse.quality import suites
from tillhouse.tables import Release


def _merge_new_lines(
    run: BuildContext,
    model: Table,
    lines: DataFrame,
    notes: Mapping,
    lookback: timedelta = timedelta(0),
) -> Release:
    if run.full_refresh:
        return reload_sales(run.warehouse, lines, model.spec, notes)
    return load_sales(run.warehouse, lines, lookback, model.spec, notes)


def _update_snapshot(
    run: BuildContext, model: Table, records: DataFrame, notes: Mapping
) -> Release:
    return take_snapshot(
        run.warehouse.table(model.spec), records, run.run_at, notes=notes
    )


def _refresh_changed_days(
    run: BuildContext, model: Table, rows: DataFrame, notes: Mapping
) -> Release:
    table = run.warehouse.table(model.spec)
    previous = table.latest()
    full_refresh = (
        run.full_refresh
        or previous is None
        or previous.notes.get("definition") != notes["definition"]
    )
    return refresh_by_day(
        table, run.inputs.release(*model.inputs), model.derive, full_refresh, notes
    )


STAGING = (
    View("stg_customers", staging.stg_customers, ("customers",)),
    View("stg_loyalty_segments", staging.stg_loyalty_segments, ("loyalty_segments",)),
    View("stg_ret_customers", staging.stg_ret_customers, ("ret_customers",)),
    View("stg_ret_orders", staging.stg_ret_orders, ("ret_orders",)),
    View("stg_ret_tickets", staging.stg_ret_tickets, ("ret_tickets",)),
    View("stg_sales_orders", staging.stg_sales_orders, ("sales_orders",)),
)

PLATFORM = Domain(
    "platform",
    views=(
        *STAGING,
        View("order_items", sales.order_items, ("stg_sales_orders",)),
        View(
            "customers_enriched",
            customers.customers_enriched,
            ("stg_customers", "stg_loyalty_segments"),
        ),
    ),
    tables=(
        Table(
            sales.FCT_SALES,
            sales.fct_sales,
            ("order_items",),
            store=_merge_new_lines,
            new_loads_only=True,
        ),
        Table(
            CUSTOMERS_SNAPSHOT, live_customers, ("customers",), store=_update_snapshot
        ),
        Table(
            customers.DIM_CUSTOMERS, customers.dim_customers, ("customers_enriched",)
        ),
        Table(
            customers.UNKEYED_CUSTOMERS, customers.unkeyed_customers, ("stg_customers",)
        ),
        Table(
            customers.DIM_LOYALTY_SEGMENTS,
            customers.dim_loyalty_segments,
            ("stg_loyalty_segments",),
        ),
        Table(business.FCT_ORDERS, business.fct_orders, ("stg_ret_orders",)),
        Table(
            business.FCT_SUPPORT_TICKETS,
            business.fct_support_tickets,
            ("stg_ret_tickets",),
        ),
    ),
    tests=suites.staging_tests() + suites.MART_TESTS,
)

MARKETING = Domain(
    "marketing",
    views=(View("customer_revenue", marketing.customer_revenue, ("fct_sales",)),),
    tables=(
        Table(
            marketing.MART_CUSTOMER_LOYALTY,
            marketing.customer_loyalty,
            ("fct_sales", "dim_customers"),
        ),
        Table(
            marketing.MART_SEGMENT_REGION_ROLLUP,
            marketing.segment_region_rollup,
            ("customer_revenue", "dim_customers", "dim_loyalty_segments"),
        ),
    ),
    tests=suites.MARKETING_TESTS,
)

FINANCE = Domain(
    "finance",
    views=(),
    tables=(
        Table(
            finance.FCT_DAILY_REVENUE,
            finance.daily_revenue,
            ("fct_sales",),
            store=_refresh_changed_days,
        ),
        Table(finance.MART_B2B_ORDERS, finance.b2b_orders, ("fct_orders",)),
    ),
    tests=suites.FINANCE_TESTS,
)

CONSUMERS = (MARKETING, FINANCE)

DOMAINS = {domain.name: domain for domain in (PLATFORM, *CONSUMERS)}

# All models in a single DAG, used for cross-domain lineage. It is never built.
ALL_MODELS = Domain(
    "all",
    views=tuple(view for domain in DOMAINS.values() for view in domain.views),
    tables=tuple(table for domain in DOMAINS.values() for table in domain.tables),
)


def configure_platform(
    lookback: timedelta = timedelta(0), sales_grain: str | None = None
) -> Domain:
    """Return the platform domain with the given sales lookback window and, for a new fact table, partition grain."""
    spec = sales.FCT_SALES
    if sales_grain:
        spec = replace(spec, partitioning=replace(spec.partitioning, grain=sales_grain))
    store = partial(_merge_new_lines, lookback=lookback)
    return PLATFORM.changing(
        spec.name, spec=spec, store=store, new_loads_only=not lookback
    )
