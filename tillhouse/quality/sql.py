"""DuckDB reference queries for the data tests and audits, run against views of the raw tables."""

from tillhouse.plans import sql as models
from tillhouse.plans.sql import LIVE

# Accepted statuses for business orders and support tickets.
ORDER_STATUSES = "('completed', 'pending', 'shipped', 'cancelled', 'returned')"
TICKET_STATUSES = "('open', 'pending', 'escalated', 'closed', 'resolved')"

UNKNOWN_ACCOUNT = f"ret_customer_id IS NOT NULL AND ret_customer_id NOT IN (SELECT id FROM ret_customers WHERE {LIVE})"
UNKNOWN_CUSTOMER = f"""customer_id IS NOT NULL
    AND customer_id NOT IN (SELECT customer_id FROM customers WHERE {LIVE} AND customer_id IS NOT NULL)"""
NEGATIVE_LINE = "len(list_filter([unit_price, quantity, line_revenue], lambda amount: amount < 0)) > 0"


def model_subquery(model: str) -> str:
    return f"({getattr(models, model.upper())})"


def repeats(model: str, column: str) -> str:
    return f"""(
        SELECT {column} AS key_value, count(*) AS row_count FROM {model_subquery(model)}
        WHERE {column} IS NOT NULL GROUP BY ALL HAVING count(*) > 1)"""


def outcome(
    model: str, column: str, test_name: str, failure_condition: str | None = None
) -> str:
    violations = (
        f"{model_subquery(model)} WHERE {failure_condition}"
        if failure_condition
        else repeats(model, column)
    )
    return f"""
        SELECT '{model}' AS model, '{column}' AS column_name, '{test_name}' AS test_name, count(*) AS failures,
            count(*) = 0 AS passed FROM {violations}"""


def not_null(model: str, column: str) -> str:
    return outcome(model, column, "not_null", f"{column} IS NULL")


def primary_key(model: str, column: str) -> str:
    return f"{outcome(model, column, 'unique')} UNION ALL {not_null(model, column)}"


SOURCE_FRESHNESS = " UNION ALL ".join(
    f"""SELECT '{source}' AS source_table, max(_synced_at) AS max_loaded_at,
        (epoch_us(TIMESTAMPTZ '2025-07-01 06:00:00Z') - epoch_us(max_loaded_at)) / 1e6 AS age_seconds,
        CASE WHEN age_seconds <= 12 * 3600 THEN 'pass' WHEN age_seconds <= 24 * 3600 THEN 'warn'
            ELSE 'error' END AS status
    FROM {source}"""
    for source in (
        "customers",
        "loyalty_segments",
        "ret_customers",
        "ret_orders",
        "ret_tickets",
        "sales_orders",
    )
)

STAGING_DATA_TESTS = " UNION ALL ".join(
    [
        primary_key("stg_customers", "customer_id"),
        primary_key("stg_loyalty_segments", "loyalty_segment_id"),
        primary_key("stg_ret_customers", "ret_customer_id"),
        primary_key("stg_ret_orders", "order_id"),
        primary_key("stg_ret_tickets", "ticket_id"),
        primary_key("stg_sales_orders", "sales_order_id"),
        outcome("stg_ret_orders", "ret_customer_id", "relationships", UNKNOWN_ACCOUNT),
        outcome("stg_ret_tickets", "ret_customer_id", "relationships", UNKNOWN_ACCOUNT),
        outcome("stg_ret_orders", "order_amount", "accepted_range", "order_amount < 0"),
        not_null("stg_ret_orders", "order_status"),
        not_null("stg_ret_tickets", "ticket_status"),
        outcome(
            "stg_ret_orders",
            "order_status",
            "accepted_values",
            f"order_status NOT IN {ORDER_STATUSES}",
        ),
        outcome(
            "stg_ret_tickets",
            "ticket_status",
            "accepted_values",
            f"ticket_status NOT IN {TICKET_STATUSES}",
        ),
    ]
)

MART_DATA_TESTS = " UNION ALL ".join(
    [
        primary_key("dim_customers", "customer_id"),
        primary_key("dim_customers", "customer_business_key"),
        primary_key("dim_loyalty_segments", "loyalty_segment_id"),
        primary_key("fct_sales", "sales_order_line_id"),
        primary_key("fct_orders", "order_id"),
        primary_key("fct_support_tickets", "ticket_id"),
        outcome("fct_sales", "customer_id", "relationships", UNKNOWN_CUSTOMER),
        outcome("fct_orders", "ret_customer_id", "relationships", UNKNOWN_ACCOUNT),
        outcome(
            "fct_support_tickets", "ret_customer_id", "relationships", UNKNOWN_ACCOUNT
        ),
        not_null("fct_orders", "ret_customer_id"),
        not_null("fct_support_tickets", "ret_customer_id"),
        outcome("fct_orders", "order_amount", "accepted_range", "order_amount < 0"),
        outcome("fct_sales", "*", "amounts_not_negative", NEGATIVE_LINE),
    ]
)

CHECK_UNIQUE = " UNION ALL ".join(
    f"SELECT '{model}' AS model, '{column}' AS column_name, * FROM {repeats(model, column)}"
    for model, column in [
        ("fct_sales", "sales_order_line_id"),
        ("stg_sales_orders", "order_number"),
    ]
)

CHECK_NOT_NULL = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, '{column}' AS column_name, {key} AS row_id
    FROM {model_subquery(model)} WHERE {column} IS NULL"""
    for model, column, key in [
        ("stg_ret_orders", "order_status", "order_id"),
        ("fct_orders", "ret_customer_id", "order_id"),
        ("stg_ret_tickets", "ticket_status", "ticket_id"),
        ("fct_support_tickets", "ret_customer_id", "ticket_id"),
    ]
)

CHECK_ACCEPTED_VALUES = " UNION ALL ".join(
    f"""SELECT 'stg_{source}' AS model, status, count(*) AS row_count FROM {source}
    WHERE {LIVE} AND status NOT IN {accepted_statuses} GROUP BY status"""
    for source, accepted_statuses in [
        ("ret_orders", ORDER_STATUSES),
        ("ret_tickets", TICKET_STATUSES),
    ]
)

CHECK_RELATIONSHIPS = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, {column}::VARCHAR AS missing_key, count(*) AS row_count
    FROM {model_subquery(model)} WHERE {orphan_condition} GROUP BY missing_key"""
    for model, column, orphan_condition in [
        ("fct_sales", "customer_id", UNKNOWN_CUSTOMER),
        ("fct_orders", "ret_customer_id", UNKNOWN_ACCOUNT),
        ("fct_support_tickets", "ret_customer_id", UNKNOWN_ACCOUNT),
    ]
)

CHECK_AMOUNT_RANGE = f"""
    SELECT order_id, ret_customer_id, order_amount, order_status
    FROM ({models.STG_RET_ORDERS}) WHERE order_amount < 0"""

CHECK_SALES_AMOUNTS = f"""
    SELECT sales_order_line_id, unit_price, quantity, line_revenue FROM ({models.FCT_SALES}) WHERE {NEGATIVE_LINE}"""

CHECK_LINE_COUNTS = f"""
    SELECT * FROM (
        SELECT id AS sales_order_id, number_of_line_items AS declared_lines,
            coalesce(len(ordered_products), 0) AS element_count,
            coalesce(list_unique([item.id FOR item IN ordered_products]), 0)::BIGINT AS distinct_products,
            CASE WHEN element_count = 0 THEN 'no_lines'
                WHEN declared_lines IS NULL THEN 'not_declared'
                WHEN declared_lines <> distinct_products THEN 'count_mismatch'
                WHEN element_count > distinct_products THEN 'surplus_elements' END AS issue
        FROM sales_orders WHERE {LIVE})
    WHERE issue IS NOT NULL"""

CHECK_CUSTOMER_VERSIONS = f"""
    SELECT * FROM (
        SELECT id AS version_id, customer_id AS customer_business_key,
            CASE WHEN valid_from IS NULL THEN 'undated'
                WHEN lead(valid_from) OVER versions IS NULL THEN NULL
                WHEN lead(valid_from) OVER versions = valid_from THEN 'tie'
                WHEN valid_to IS NULL OR valid_to > lead(valid_from) OVER versions THEN 'overlap'
                WHEN valid_to < lead(valid_from) OVER versions THEN 'gap' END AS issue,
            CASE WHEN valid_from IS NOT NULL THEN lead(id) OVER versions END AS next_version_id
        FROM customers WHERE {LIVE} AND customer_id IS NOT NULL
        WINDOW versions AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST, id))
    WHERE issue IS NOT NULL"""

TIME_SHAPE = """CASE
    WHEN coalesce(trim(order_datetime::VARCHAR, ' '), '') = '' THEN 'missing'
    WHEN regexp_full_match(order_datetime::VARCHAR, ' *[0-9]{1,11} *') THEN 'epoch_seconds'
    WHEN regexp_full_match(order_datetime::VARCHAR, ' *[0-9]{12,14} *') THEN 'epoch_millis'
    WHEN regexp_matches(order_datetime::VARCHAR, '^ *[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'iso'
    ELSE 'other' END"""

PAYLOAD_SHAPE = f"""CASE
    WHEN coalesce({models.stripped("ordered_products")}, '') IN ('', 'null') THEN 'missing'
    WHEN NOT json_valid(ordered_products) THEN 'unparsable'
    WHEN json_type(ordered_products) = 'OBJECT' THEN 'object'
    WHEN json_type(ordered_products) <> 'ARRAY' THEN 'unparsable'
    WHEN json_array_length(ordered_products) = 0 THEN 'empty'
    ELSE 'array' END"""

ORDER_LANDING_AUDIT = " UNION ALL ".join(
    f"""SELECT '{source}' AS source_table, '{column}' AS column_name, {shape} AS shape, count(*) AS row_count,
        min(id) AS first_id FROM {source} WHERE {LIVE} GROUP BY shape"""
    for source, column, shape in [
        ("sales_orders", "order_datetime", TIME_SHAPE),
        ("sales_orders_json", "order_datetime", TIME_SHAPE),
        ("sales_orders_json", "ordered_products", PAYLOAD_SHAPE),
    ]
)

DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN earlier.{column} IS DISTINCT FROM later.{column} THEN '{column}' END"
    for column in (
        "customer_id",
        "customer_name",
        "loyalty_segment",
        "loyalty_segment_description",
        "region",
        "state",
        "city",
        "units_purchased",
        "unit_threshold",
    )
)

DIM_CUSTOMERS_DIFF = f"""
    SELECT * FROM (
        SELECT customer_business_key,
            CASE WHEN earlier.customer_id IS NULL THEN 'added' WHEN later.customer_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
            CASE WHEN change_type = 'changed' THEN concat_ws(',', {DIFFERING_COLUMNS}) END AS changed_columns
        FROM ({models.DIM_CUSTOMERS}) earlier
        FULL JOIN ({models.customer_dimension(models.synced_customers())}) later USING (customer_business_key))
    WHERE changed_columns IS DISTINCT FROM ''"""

CHECK_RESENT_ORDERS = f"""
    SELECT sales_order_id,
        min(sales_order_id) OVER (PARTITION BY order_number, customer_id, order_datetime, ordered_products)
            AS original_order_id,
        order_number, coalesce(len(ordered_products), 0) AS repeated_lines,
        coalesce(list_sum([item.price * item.qty FOR item IN ordered_products]), 0) AS repeated_revenue
    FROM ({models.STG_SALES_ORDERS}) WHERE order_number IS NOT NULL
    QUALIFY sales_order_id > original_order_id"""

CHECK_DUPLICATE_RECORDS = f"""
    SELECT 'stg_ret_tickets' AS model, id AS row_id,
        min(id) OVER (PARTITION BY ticket_user_id, issue_type, created_at) AS original_id
    FROM ret_tickets WHERE {LIVE} AND created_at IS NOT NULL QUALIFY row_id > original_id
    UNION ALL
    SELECT 'stg_ret_customers' AS model, id AS row_id,
        min(id) OVER (PARTITION BY lower(trim(company_name, ' ')), lower(trim(email, ' '))) AS original_id
    FROM ret_customers WHERE {LIVE} AND trim(company_name, ' ') <> '' QUALIFY row_id > original_id"""

SALES_LOOKBACK_COVERAGE = f"""
    WITH changes AS MATERIALIZED (
        SELECT DISTINCT change_id, {models.utc_date("_synced_at")} AS load_date, epoch_us(order_datetime) AS ordered_at
        FROM {models.timestamped_orders("sales_order_changes")}),
    marked AS (
        SELECT *, greatest(
            (SELECT epoch_us(max(order_datetime)) FROM ({models.STG_SALES_ORDERS})),
            (SELECT max(ordered_at) FROM changes earlier WHERE earlier.load_date < changes.load_date)) AS mark
        FROM changes)
    SELECT lookback_hours,
        count(change_id) FILTER (ordered_at IS NULL OR mark - ordered_at >= lookback_hours * 3600000000)
            AS skipped_changes,
        count(change_id) AS change_count, 1 - skipped_changes / nullif(change_count, 0) AS coverage
    FROM (SELECT unnest([0, 24, 72, 168, 720, 2160]) AS lookback_hours) LEFT JOIN marked ON true
    GROUP BY lookback_hours"""
