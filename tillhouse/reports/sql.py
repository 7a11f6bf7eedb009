"""Reference DuckDB SQL for the reports, written against views of the raw tables."""

from tillhouse.jobs.sql import CUSTOMERS_SNAPSHOT, MONTHLY_RUNS
from tillhouse.plans import sql as models
from tillhouse.plans.sql import (
    DIM_CUSTOMERS,
    FCT_ORDERS,
    FCT_SALES,
    FCT_SUPPORT_TICKETS,
    LIVE,
    utc_date,
    utc_period,
)

KNOWN_CUSTOMERS_LINES = models.join_customers(FCT_SALES, DIM_CUSTOMERS)

MART_CUSTOMER_RFM = f"""
    WITH measured AS (
        SELECT customer_business_key,
            (DATE '2025-07-01' - {utc_date("max(order_datetime)")})::INTEGER AS recency_days,
            count(DISTINCT order_number) AS frequency,
            coalesce(sum(TRY_CAST(line_revenue::VARCHAR AS DECIMAL(28, 2))), 0)::DECIMAL(28, 2) AS monetary
        FROM {models.join_customers(FCT_SALES, DIM_CUSTOMERS, "RIGHT")} GROUP BY customer_business_key)
    SELECT *,
        (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
        (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
        (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
    FROM measured WHERE recency_days IS NOT NULL
    UNION ALL BY NAME SELECT * FROM measured WHERE recency_days IS NULL"""

MART_LOYALTY_COHORTS = f"""
    WITH placed AS (
        SELECT customer_id, line_revenue, {utc_period("month", "order_datetime")} AS sold_in,
            min(sold_in) OVER (PARTITION BY customer_id) AS cohort_month
        FROM {KNOWN_CUSTOMERS_LINES} WHERE order_datetime IS NOT NULL)
    SELECT cohort_month, month_offset, count(DISTINCT customer_id) AS cohort_size,
        count(DISTINCT customer_id) FILTER (age = month_offset) AS active_customers,
        coalesce(sum(line_revenue) FILTER (age = month_offset), 0) AS revenue,
        coalesce(sum(line_revenue) FILTER (age <= month_offset), 0) AS cumulative_revenue
    FROM (
        SELECT *, datediff('month', cohort_month, sold_in) AS age, unnest(range(7))::INTEGER AS month_offset
        FROM placed)
    GROUP BY ALL"""

CUSTOMER_IDENTITY_GROUPS = f"""
    WITH RECURSIVE keyed AS (FROM customers WHERE {LIVE} AND customer_id IS NOT NULL),
    marks AS (
        SELECT customer_id, 'tax' AS kind, tax_id AS mark FROM keyed WHERE trim(tax_id, ' ') <> ''
        UNION SELECT customer_id, 'address', ship_to_address FROM keyed WHERE trim(ship_to_address, ' ') <> ''),
    links AS MATERIALIZED (
        SELECT DISTINCT one.customer_id AS here, other.customer_id AS there
        FROM marks one JOIN marks other USING (kind, mark)),
    reach AS (
        SELECT customer_id AS origin, customer_id AS reached FROM keyed
        UNION SELECT origin, there FROM reach JOIN links ON here = reached)
    SELECT origin AS customer_business_key, min(reached) AS group_key, count(*) AS group_size FROM reach GROUP BY ALL"""

SEGMENT_ENTITLEMENT = f"""
    WITH ladder AS (SELECT loyalty_segment_id, unit_threshold AS step FROM ({models.DIM_LOYALTY_SEGMENTS}))
    SELECT customer_business_key, loyalty_segment, units_purchased,
        (SELECT loyalty_segment_id FROM ladder WHERE step <= units_purchased
            ORDER BY step DESC, loyalty_segment_id LIMIT 1) AS earned_segment,
        (SELECT min(step) FROM ladder WHERE step > units_purchased) - units_purchased AS units_to_next,
        CASE sign((SELECT max(step) FROM ladder WHERE step <= units_purchased) - unit_threshold)
            WHEN 1 THEN 'upgrade' WHEN -1 THEN 'downgrade' WHEN 0 THEN 'keep' ELSE 'unknown' END AS verdict
    FROM ({DIM_CUSTOMERS})"""

SEGMENT_MIGRATION = f"""
    WITH history AS MATERIALIZED ({CUSTOMERS_SNAPSHOT})
    SELECT coalesce(opened.snapshot_valid_from, closed.snapshot_valid_to) AS run_at,
        CASE WHEN closed.id IS NULL THEN 'entered' WHEN opened.id IS NULL THEN 'left' ELSE 'moved' END AS movement,
        closed.loyalty_segment AS from_segment, opened.loyalty_segment AS to_segment, count(*) AS record_count,
        count(DISTINCT if(opened.id IS NULL, closed.customer_id, opened.customer_id)) AS customer_count
    FROM history closed
    FULL JOIN history opened ON opened.id = closed.id AND opened.snapshot_valid_from = closed.snapshot_valid_to
    WHERE run_at > TIMESTAMPTZ '{MONTHLY_RUNS[0]}' AND (movement <> 'moved' OR from_segment IS DISTINCT FROM to_segment)
    GROUP BY ALL"""

LOYALTY_DASHBOARD = " UNION ALL ".join(
    f"""SELECT '{breakdown}' AS breakdown, {segment} AS loyalty_segment, {region} AS region,
        count(DISTINCT customer_id) AS customer_count, {models.ORDER_TOTALS},
        total_revenue / nullif(order_count, 0) AS avg_basket_value
    FROM {KNOWN_CUSTOMERS_LINES} GROUP BY ALL HAVING count(*) > 0"""
    for breakdown, segment, region in [
        ("segment_region", "loyalty_segment", "region"),
        ("segment", "loyalty_segment", "NULL"),
        ("region", "NULL", "region"),
        ("total", "NULL", "NULL"),
    ]
)

REVENUE_RECONCILIATION = f"""
    SELECT {utc_period("month", "order_datetime")} AS order_month, coalesce(sum(line_revenue), 0) AS finance_revenue,
        coalesce(sum(line_revenue) FILTER (buyer = 'known'), 0) AS marketing_revenue,
        coalesce(sum(line_revenue) FILTER (buyer = 'anonymous'), 0) AS anonymous_revenue,
        coalesce(sum(line_revenue) FILTER (buyer = 'deleted'), 0) AS deleted_customer_revenue,
        coalesce(sum(line_revenue) FILTER (buyer = 'unknown'), 0) AS unknown_customer_revenue,
        count(*) FILTER (buyer <> 'known') AS unmatched_lines
    FROM (
        SELECT *, CASE WHEN customer_id IS NULL THEN 'anonymous'
            WHEN customer_id IN (SELECT customer_id FROM customers WHERE {LIVE}) THEN 'known'
            WHEN customer_id IN (SELECT customer_id FROM customers) THEN 'deleted' ELSE 'unknown' END AS buyer
        FROM ({FCT_SALES}))
    GROUP BY ALL"""

REVENUE_BY_SEGMENT_AT_ORDER_TIME = f"""
    SELECT version.id IS NOT NULL AS has_version, loyalty_segment, region, count(*) AS line_count,
        count(DISTINCT line.customer_id) AS customer_count, sum(line_revenue) AS total_revenue
    FROM ({FCT_SALES}) line
    ASOF LEFT JOIN (SELECT DISTINCT ON (customer_id, valid_from) * FROM customers WHERE {LIVE} ORDER BY id DESC) version
        ON version.customer_id = line.customer_id AND line.order_datetime >= version.valid_from
    GROUP BY ALL"""

B2B_GROSS_MARGIN = f"""
    WITH costed AS (
        SELECT {models.utc_date("created_at")} AS day, order_status AS status, order_amount, cost_amount AS cost,
            NOT (is_cancelled OR is_returned) AS is_booked
        FROM ({models.FCT_ORDERS}) JOIN (FROM ret_order_costs WHERE {models.LIVE}) USING (order_id)
        WHERE order_amount IS NOT NULL AND cost_amount IS NOT NULL)
    SELECT *, if(gross_margin_pct NOT BETWEEN 0 AND 100 OR daily_margin_pct NOT BETWEEN 0 AND 100, 'warn', 'pass')
        AS margin_status
    FROM ({models.MART_B2B_ORDERS}),
    LATERAL (
        SELECT sum(order_amount)::DECIMAL(28, 2) AS costed_amount, sum(cost)::DECIMAL(28, 2) AS cost_amount,
            (sum(order_amount) - sum(cost))::DOUBLE / nullif(sum(order_amount), 0)::DOUBLE * 100 AS gross_margin_pct
        FROM costed WHERE day IS NOT DISTINCT FROM order_date AND status IS NOT DISTINCT FROM order_status),
    LATERAL (
        SELECT (sum(order_amount) - sum(cost))::DOUBLE / nullif(sum(order_amount), 0)::DOUBLE * 100 AS daily_margin_pct
        FROM costed WHERE day IS NOT DISTINCT FROM order_date AND is_booked)"""

B2B_ACCOUNT_SUMMARY = f"""
    SELECT account.ret_customer_id, company_name, region, booked.*, filed.*
    FROM ({models.STG_RET_CUSTOMERS}) account,
    LATERAL (
        SELECT count(*) AS order_count, count(*) FILTER (is_cancelled) AS cancelled_orders,
            count(*) FILTER (is_returned) AS returned_orders,
            coalesce(sum(order_amount), 0)::DECIMAL(28, 2) AS gross_amount,
            coalesce(sum(order_amount) FILTER (NOT is_cancelled AND NOT is_returned), 0)::DECIMAL(28, 2)
                AS net_booked_amount,
            max(created_at) AS last_order_at
        FROM ({FCT_ORDERS}) placed WHERE placed.ret_customer_id = account.ret_customer_id) booked,
    LATERAL (
        SELECT count(*) AS ticket_count, count(*) FILTER (is_open) AS open_tickets
        FROM ({FCT_SUPPORT_TICKETS}) ticket WHERE ticket.ret_customer_id = account.ret_customer_id) filed"""

TICKET_BACKLOG = f"""
    SELECT region, issue_type, count(*) AS ticket_count, count(*) FILTER (is_open) AS open_tickets,
        (max(age) FILTER (is_open))::INTEGER AS oldest_open_days,
        median(age::DOUBLE) FILTER (is_open) AS median_open_days
    FROM (SELECT *, DATE '2025-07-01' - {utc_date("created_at")} AS age FROM ({FCT_SUPPORT_TICKETS}))
    LEFT JOIN ({models.STG_RET_CUSTOMERS}) USING (ret_customer_id)
    GROUP BY ALL"""

TICKET_PRECEDING_ORDER = f"""
    SELECT ticket_id, ticket.ret_customer_id, issue_type, order_id, order_status,
        (epoch_us(ticket.created_at) - epoch_us(placed.created_at)) // 1000000 AS seconds_since_order
    FROM ({FCT_SUPPORT_TICKETS}) ticket
    ASOF LEFT JOIN (
        SELECT DISTINCT ON (ret_customer_id, created_at) * FROM ({FCT_ORDERS}) ORDER BY order_id DESC) placed
        ON placed.ret_customer_id = ticket.ret_customer_id AND ticket.created_at >= placed.created_at"""

CANCEL_RETURN_REASONS = f"""
    SELECT if(is_cancelled, 'cancelled', 'returned') AS outcome,
        nullif(lower(trim(cancel_return_reason, ' ')), '') AS reason, count(*) AS order_count,
        count(DISTINCT ret_customer_id) AS account_count, coalesce(sum(order_amount), 0)::DECIMAL(28, 2) AS lost_amount,
        count(*) / sum(count(*)) OVER (PARTITION BY outcome) AS order_share
    FROM ({FCT_ORDERS}) WHERE is_cancelled OR is_returned GROUP BY outcome, reason"""

TOP_PRODUCTS_BY_REGION = f"""
    SELECT region, loyalty_segment,
        row_number() OVER (PARTITION BY region, loyalty_segment ORDER BY sum(quantity) DESC, product_id)::INTEGER
            AS product_rank,
        product_id, sum(quantity)::BIGINT AS total_units, sum(line_revenue) AS total_revenue,
        count(DISTINCT customer_id) AS customer_count
    FROM {KNOWN_CUSTOMERS_LINES} WHERE product_id IS NOT NULL AND quantity IS NOT NULL
    GROUP BY region, loyalty_segment, product_id QUALIFY product_rank <= 10"""

PRODUCT_CLICKS_AND_PROMOS = f"""
    WITH mentions AS (
        SELECT id, unnest(ordered_products).id AS product_id, 'bought' AS role FROM sales_orders WHERE {LIVE}
        UNION SELECT id, unnest(clicked_items).product_id, 'clicked' FROM sales_orders WHERE {LIVE}
        UNION SELECT id, unnest(promo_info).product_id, 'promoted' FROM sales_orders WHERE {LIVE})
    SELECT product_id, count(*) FILTER (bought) AS orders_bought, count(*) FILTER (clicked) AS orders_clicked,
        count(*) FILTER (promoted) AS orders_promoted, count(*) FILTER (clicked AND bought) AS clicked_and_bought,
        count(*) FILTER (promoted AND bought) AS promoted_and_bought,
        clicked_and_bought / nullif(orders_clicked, 0) AS click_conversion
    FROM (
        SELECT id, product_id, bool_or(role = 'bought') AS bought, bool_or(role = 'clicked') AS clicked,
            bool_or(role = 'promoted') AS promoted
        FROM mentions WHERE product_id IS NOT NULL GROUP BY ALL)
    GROUP BY product_id"""

FREQUENT_PRODUCT_SETS = f"""
    WITH RECURSIVE contents AS MATERIALIZED (
        SELECT DISTINCT order_number, product_id FROM ({FCT_SALES})
        WHERE order_number IS NOT NULL AND product_id IS NOT NULL),
    baskets AS MATERIALIZED (
        SELECT count(DISTINCT order_number) AS n, greatest(5, ceil(n / 2000)) AS enough FROM contents),
    holders AS (
        SELECT order_number, [product_id] AS products FROM contents
        QUALIFY count(*) OVER (PARTITION BY product_id) >= (SELECT enough FROM baskets)
        UNION ALL
        SELECT order_number, list_append(holders.products, product_id)
        FROM holders JOIN contents USING (order_number) WHERE product_id > holders.products[-1]
        QUALIFY count(*) OVER (PARTITION BY holders.products, product_id) >= (SELECT enough FROM baskets))
    SELECT array_to_string(products, ',') AS product_ids, len(products)::INTEGER AS set_size, count(*) AS basket_count,
        count(*) / (SELECT n FROM baskets) AS support
    FROM holders WHERE len(products) > 1 GROUP BY products"""

DIM_PRODUCTS = f"""
    SELECT product_id,
        first(product_name ORDER BY uses DESC, product_name) FILTER (product_name IS NOT NULL) AS product_name,
        count(DISTINCT product_name) AS name_count, count(*) AS line_count,
        min(unit_price) FILTER (unit_price > 0) AS min_price, max(unit_price) FILTER (unit_price > 0) AS max_price,
        min(order_datetime) AS first_sold_at, max(order_datetime) AS last_sold_at
    FROM (SELECT *, count(*) OVER (PARTITION BY product_id, product_name) AS uses FROM ({FCT_SALES}))
    WHERE product_id IS NOT NULL GROUP BY product_id"""

B2B_DASHBOARD = " UNION ALL ".join(
    f"""SELECT '{breakdown}' AS breakdown, {month}::DATE AS order_month, {status}::VARCHAR AS status,
        count(*) AS order_count, sum(order_amount)::DECIMAL(28, 2) AS gross_amount,
        sum(if(is_cancelled OR is_returned, 0, order_amount))::DECIMAL(28, 2) AS net_booked_amount,
        avg((is_cancelled OR is_returned)::INTEGER) AS lost_order_share
    FROM ({FCT_ORDERS}) GROUP BY order_month, status"""
    for breakdown, month, status in [
        ("month_status", utc_period("month", "created_at"), "lower(order_status)"),
        ("month", utc_period("month", "created_at"), "NULL"),
        ("status", "NULL", "lower(order_status)"),
        ("total", "NULL", "NULL"),
    ]
)
