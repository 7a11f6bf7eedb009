"""Reference queries for the exact metrics, written in plain DuckDB SQL over views of the raw tables."""

from tillhouse.jobs.sql import SYNCED_PLATFORM_TABLES
from tillhouse.plans.sql import (
    DIM_CUSTOMERS,
    FCT_SALES,
    utc_date,
    utc_period,
    join_customers,
)

LINES_WITH_ANY_CUSTOMER = join_customers(FCT_SALES, DIM_CUSTOMERS, "LEFT")

SIX_METRICS = """
    sum(line_revenue) AS total_revenue, sum(quantity)::BIGINT AS total_units,
    count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_id) AS total_customers,
    total_revenue / nullif(total_orders, 0) AS avg_basket_value,
    total_revenue / nullif(total_customers, 0) AS revenue_per_customer"""

METRICS_TOTAL = f"SELECT {SIX_METRICS} FROM ({FCT_SALES})"

METRICS_BY_GRAIN = " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, {utc_period(grain, "order_datetime")} AS period_start, {SIX_METRICS}
    FROM ({FCT_SALES}) GROUP BY period_start"""
    for grain in ("day", "week", "month", "quarter", "year")
)

METRICS_TRAILING_28_DAYS = f"""
    WITH dated AS MATERIALIZED (SELECT *, {utc_date("order_datetime")} AS sold_on FROM ({FCT_SALES}))
    SELECT order_date, {SIX_METRICS}
    FROM (SELECT DISTINCT sold_on AS order_date FROM dated) JOIN dated ON sold_on BETWEEN order_date - 27 AND order_date
    GROUP BY order_date"""

METRICS_REGION_MONTH = f"""
    SELECT region, {utc_period("month", "order_datetime")} AS order_month, {SIX_METRICS}
    FROM {LINES_WITH_ANY_CUSTOMER} GROUP BY ALL"""

METRICS_REGION_SEGMENT_WEEK = f"""
    SELECT region, loyalty_segment, {utc_period("week", "order_datetime")} AS order_week, {SIX_METRICS}
    FROM {LINES_WITH_ANY_CUSTOMER} GROUP BY ALL"""

METRICS_LAST_MONTH = f"""
    SELECT * EXCLUDE (order_month) FROM ({METRICS_REGION_MONTH}) WHERE order_month = DATE '2025-06-01'"""

PUBLISHED_METRICS = f"""
    WITH lines AS MATERIALIZED (
        SELECT *, {utc_period("month", "order_datetime")} AS month, {utc_period("week", "order_datetime")} AS week
        FROM {join_customers(SYNCED_PLATFORM_TABLES["fct_sales"], SYNCED_PLATFORM_TABLES["dim_customers"], "LEFT")})
    SELECT 'metrics_region_month' AS question, month AS period_start, region, NULL::VARCHAR AS loyalty_segment,
        {SIX_METRICS} FROM lines GROUP BY month, region
    UNION ALL SELECT 'metrics_region_segment_week', week, region, loyalty_segment, {SIX_METRICS} FROM lines GROUP BY ALL
    UNION ALL SELECT 'metrics_last_month', month, region, NULL, {SIX_METRICS}
    FROM lines WHERE month = DATE '2025-09-01' GROUP BY month, region"""

METRIC_VIEW_PRODUCTS = f"""
    SELECT product_name, sum(line_revenue) AS total_revenue, sum(quantity)::BIGINT AS total_units,
        total_revenue / count(DISTINCT sales_order_id) AS avg_basket_value
    FROM ({FCT_SALES}) GROUP BY ALL"""

METRICS_CATALOG = f"""
    WITH offered AS (
        SELECT count(DISTINCT {utc_date("order_datetime")}) AS order_date, count(DISTINCT region) AS customer__region,
            count(DISTINCT loyalty_segment) AS customer__loyalty_segment
        FROM {LINES_WITH_ANY_CUSTOMER}),
    listed AS (
        SELECT *, unnest(['total_revenue', 'total_units', 'total_orders', 'total_customers', 'avg_basket_value',
                'revenue_per_customer']) AS metric_name,
            unnest([NULL, NULL, NULL, NULL, 'total_orders', 'total_customers']) AS denominator
        FROM (UNPIVOT offered ON COLUMNS(*) INTO NAME dimension_name VALUE value_count))
    SELECT metric_name, dimension_name, if(denominator IS NULL, 'simple', 'ratio') AS metric_type,
        if(denominator IS NULL, NULL, 'total_revenue') AS numerator, denominator,
        if(dimension_name = 'order_date', 'time', 'categorical') AS dimension_type, value_count
    FROM listed"""
