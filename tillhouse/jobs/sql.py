"""Reference DuckDB SQL for the expected output of the jobs, written against views of the raw tables."""

from tillhouse.plans import sql as models

MONTHLY_RUNS = [f"2025-{month:02d}-01 00:00:00Z" for month in (7, 8, 9, 10)]
TRACKED = (
    "loyalty_segment, street, number, unit, city, district, region, state, postcode"
)


def watermark(target_sql: str) -> str:
    return f"coalesce((SELECT max(order_datetime) FROM ({target_sql})), TIMESTAMPTZ '1900-01-01 00:00:00Z')"


def merged(target_sql: str, source_sql: str) -> str:
    return f"""
        SELECT * FROM ({target_sql}) ANTI JOIN ({source_sql}) USING (sales_order_line_id)
        UNION ALL BY NAME SELECT * FROM ({source_sql})"""


def incremental_load_sql(lookback_hours: int = 0, more_columns: str = "") -> str:
    return f"""
        WITH first_load AS MATERIALIZED ({models.FCT_SALES}),
        selected AS MATERIALIZED (
            SELECT * FROM ({models.sales_fact(models.synced_orders(), more_columns)})
            WHERE epoch_us(order_datetime) > epoch_us({watermark("FROM first_load")}) - {lookback_hours * 3600 * 10**6})
        {merged("FROM first_load", "FROM selected")}"""


def deduplicated_lines_sql(orders: str) -> str:
    return f"""
        SELECT DISTINCT ON (sales_order_line_id) * EXCLUDE (line_no) FROM ({models.sales_fact(orders, ", line_no")})
        ORDER BY quantity DESC NULLS LAST, sales_order_id DESC, line_no"""


def snapshot_sql(customers_by_run: dict[str, str]) -> str:
    """Build a gaps-and-islands query in which consecutive runs with the same tracked values form one record version."""
    all_runs_sql = " UNION ALL ".join(
        f"SELECT *, {run_no} AS run FROM {customers} WHERE {models.LIVE}"
        for run_no, customers in enumerate(customers_by_run.values(), start=1)
    )
    run_times = (
        "[" + ", ".join(f"TIMESTAMPTZ '{run_at}'" for run_at in customers_by_run) + "]"
    )
    return f"""
        SELECT * EXCLUDE (run, stretch), {run_times}[run] AS snapshot_valid_from,
            {run_times}[max(run) OVER version + 1] AS snapshot_valid_to
        FROM (SELECT *, run - row_number() OVER (PARTITION BY id, {TRACKED} ORDER BY run) AS stretch FROM ({all_runs_sql}))
        WINDOW version AS (PARTITION BY id, {TRACKED}, stretch)
        QUALIFY run = min(run) OVER version"""


FCT_SALES_INCREMENTAL = incremental_load_sql()

FCT_SALES_LOOKBACK = incremental_load_sql(lookback_hours=168)

FCT_SALES_NEW_COLUMN = incremental_load_sql(more_columns=", sales_channel")

FCT_SALES_UPSERT = merged(
    deduplicated_lines_sql("sales_orders"),
    deduplicated_lines_sql(
        f"(FROM {models.synced_orders()} WHERE change_id IS NOT NULL)"
    ),
)

DAILY_REVENUE_REFRESH = models.daily_revenue(FCT_SALES_INCREMENTAL)

LINES_PER_KEY = """
    SELECT sales_order_line_id, list_sort(list(line)) AS lines, sum(line_revenue) AS revenue
    FROM ({}) line GROUP BY sales_order_line_id"""

FCT_SALES_DRIFT = f"""
    SELECT sales_order_line_id,
        CASE WHEN kept.lines IS NULL THEN 'missing' WHEN fresh.lines IS NULL THEN 'stale' ELSE 'changed' END
            AS difference,
        coalesce(len(kept.lines), 0) AS kept_lines, coalesce(len(fresh.lines), 0) AS reloaded_lines,
        kept.revenue AS kept_revenue, fresh.revenue AS reloaded_revenue
    FROM ({LINES_PER_KEY.format(FCT_SALES_INCREMENTAL)}) kept
    FULL JOIN ({LINES_PER_KEY.format(models.sales_fact(models.synced_orders()))}) fresh USING (sales_order_line_id)
    WHERE kept.lines IS DISTINCT FROM fresh.lines"""

CUSTOMERS_SNAPSHOT = snapshot_sql(
    {run_at: models.synced_customers(run_at) for run_at in MONTHLY_RUNS}
)

FIRST_PLATFORM_TABLES = {
    "dim_customers": models.DIM_CUSTOMERS,
    "dim_loyalty_segments": models.DIM_LOYALTY_SEGMENTS,
    "fct_sales": models.FCT_SALES,
    "fct_orders": models.FCT_ORDERS,
    "fct_support_tickets": models.FCT_SUPPORT_TICKETS,
    "customers_snapshot": snapshot_sql({MONTHLY_RUNS[0]: "customers"}),
}

SYNCED_PLATFORM_TABLES = FIRST_PLATFORM_TABLES | {
    "dim_customers": models.customer_dimension(models.synced_customers()),
    "fct_sales": FCT_SALES_INCREMENTAL,
    "customers_snapshot": snapshot_sql(
        {MONTHLY_RUNS[0]: "customers", MONTHLY_RUNS[-1]: models.synced_customers()}
    ),
}

PLATFORM_BUILD = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT {key}) AS distinct_keys,
        sum({control_column})::DOUBLE AS control_total FROM ({FIRST_PLATFORM_TABLES[name]})"""
    for name, key, control_column in [
        ("dim_customers", "customer_business_key", "units_purchased"),
        ("dim_loyalty_segments", "loyalty_segment_id", "unit_threshold"),
        ("fct_sales", "sales_order_line_id", "line_revenue"),
        ("fct_orders", "order_id", "order_amount"),
        ("fct_support_tickets", "ticket_id", "NULL"),
        ("customers_snapshot", "id", "NULL"),
    ]
)

MARKETING_BUILD = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, sum(total_revenue) AS total_revenue,
        count(*) - count({required_column}) AS test_failures FROM ({mart_sql})"""
    for name, mart_sql, required_column in [
        ("mart_customer_loyalty", models.MART_CUSTOMER_LOYALTY, "loyalty_segment"),
        ("mart_segment_region_rollup", models.MART_SEGMENT_REGION_ROLLUP, "region"),
    ]
)

FINANCE_BUILD = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, min(order_date) AS first_date,
        max(order_date) AS last_date, sum({amount_column})::DOUBLE AS total_amount, {failures_sql} AS test_failures
    FROM ({mart_sql})"""
    for name, mart_sql, amount_column, failures_sql in [
        (
            "fct_daily_revenue",
            models.FCT_DAILY_REVENUE,
            "total_revenue",
            "count(*) - count(order_date)",
        ),
        ("mart_b2b_orders", models.MART_B2B_ORDERS, "net_booked_amount", "0"),
    ]
)

CHANGE_LOG_OF = {
    "fct_sales": "sales_order_changes",
    "dim_customers": "customer_changes",
    "customers_snapshot": "customer_changes",
}

STATE_AWARE_BUILD = " UNION ALL ".join(
    f"""SELECT {run_no} AS run_no, '{name}' AS table_name, if({is_built}, 'built', 'reused') AS action,
        count(*) AS row_count FROM ({tables[name]})"""
    for name in FIRST_PLATFORM_TABLES
    for run_no, tables, is_built in [
        (1, FIRST_PLATFORM_TABLES, "true"),
        (2, FIRST_PLATFORM_TABLES, "false"),
        (
            3,
            SYNCED_PLATFORM_TABLES,
            (
                f"EXISTS (FROM {CHANGE_LOG_OF[name]})"
                if name in CHANGE_LOG_OF
                else "false"
            ),
        ),
    ]
)
