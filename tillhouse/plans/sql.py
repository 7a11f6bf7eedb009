"""What the models compute, stated as plain DuckDB SQL over views of the raw tables. Tests compare the two."""

LIVE = "_deleted IS NOT TRUE"


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def utc_period(grain: str, timestamp: str) -> str:
    return f"date_trunc('{grain}', {utc_date(timestamp)})::DATE"


def stripped(text: str) -> str:
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def parse_iso_timestamp(text: str) -> str:
    day = r"\d{4}-\d{2}-\d{2}"
    time = r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return f"""CASE
        WHEN {text} LIKE '0000%' THEN NULL
        WHEN regexp_full_match({text}, '{day}') THEN TRY_CAST({text} || ' 00:00:00Z' AS TIMESTAMPTZ)
        WHEN regexp_full_match({text}, '{day}{time}') THEN TRY_CAST({text} || 'Z' AS TIMESTAMPTZ)
        WHEN regexp_full_match({text}, '{day}{time}(Z|[+-][0-9:]+)') THEN TRY_CAST({text} AS TIMESTAMPTZ)
    END"""


def synced_orders(before: str = "infinity") -> str:
    """Shop orders with the changes loaded before a time."""
    return f"""(
        SELECT * FROM (
            SELECT * FROM sales_orders
            UNION ALL BY NAME SELECT * FROM sales_order_changes WHERE _synced_at < TIMESTAMPTZ '{before}')
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC NULLS LAST) = 1)"""


def synced_customers(before: str = "infinity") -> str:
    """Customer records with the changes loaded before a time."""
    return f"""(
        SELECT * EXCLUDE (change_id, _removed) FROM (
            SELECT * FROM customers
            UNION ALL BY NAME SELECT * FROM customer_changes WHERE _synced_at < TIMESTAMPTZ '{before}')
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC NULLS LAST) = 1
            AND _removed IS NOT TRUE)"""


def timestamped_orders(orders: str) -> str:
    """The live rows of raw shop orders, with a real timestamp."""
    return f"""(
        SELECT * REPLACE (
            CASE WHEN regexp_full_match(order_datetime, '[0-9]{{7,11}}')
                THEN make_timestamptz(order_datetime::BIGINT * 1000000)
                ELSE {parse_iso_timestamp("order_datetime")} END AS order_datetime)
        FROM (SELECT * REPLACE ({stripped("order_datetime")} AS order_datetime) FROM {orders} WHERE {LIVE}))"""


def exploded_order_lines(orders: str) -> str:
    """One row per product of timed orders, with all columns of the order."""
    return f"""(
        SELECT *, id AS sales_order_id, item.id AS product_id, item.name AS product_name,
            item.price AS unit_price, item.qty AS quantity, item.price * item.qty AS line_revenue,
            md5(coalesce(order_number, '_null_') || '-' || coalesce(item.id, '_null_')) AS sales_order_line_id
        FROM (
            SELECT * EXCLUDE (ordered_products), unnest(ordered_products) AS item,
                generate_subscripts(ordered_products, 1)::INTEGER AS line_no
            FROM {orders}))"""


ITEM_COLUMNS = (
    "sales_order_id, order_number, customer_id, order_datetime, "
    "product_id, product_name, unit_price, quantity, line_revenue"
)
FACT_COLUMNS = (
    "sales_order_line_id, sales_order_id, order_number, customer_id, "
    "product_id, product_name, order_datetime, unit_price, quantity, line_revenue"
)


def sales_fact(orders: str, more_columns: str = "") -> str:
    return f"SELECT {FACT_COLUMNS}{more_columns} FROM {exploded_order_lines(timestamped_orders(orders))}"


def enriched_customers(customers: str) -> str:
    return f"""
        SELECT id AS customer_id, customer_id AS customer_business_key, customer_name, loyalty_segment,
            loyalty_segment_description, unit_threshold, region, state, city, district, postcode, units_purchased
        FROM (
            SELECT DISTINCT ON (customer_id) * FROM {customers} WHERE {LIVE}
            ORDER BY valid_from DESC NULLS LAST, id DESC)
        LEFT JOIN (FROM loyalty_segments WHERE {LIVE}) ON loyalty_segment_id = loyalty_segment"""


def customer_dimension(customers: str) -> str:
    return f"""
        SELECT * EXCLUDE (district, postcode, unit_threshold), unit_threshold
        FROM ({enriched_customers(customers)}) WHERE customer_business_key IS NOT NULL"""


def join_customers(sales: str, customers: str, kind: str = "INNER") -> str:
    """Lines with the columns of their customer."""
    return f"""(
        SELECT line.*, buyer.* EXCLUDE (customer_id) FROM ({sales}) line
        {kind} JOIN ({customers}) buyer ON buyer.customer_business_key = line.customer_id)"""


ORDER_TOTALS = (
    "count(DISTINCT order_number) AS order_count, sum(quantity)::BIGINT AS total_units, "
    "sum(line_revenue) AS total_revenue"
)


def customer_loyalty(sales: str, customers: str) -> str:
    return f"""
        SELECT loyalty_segment, loyalty_segment_description, region,
            count(DISTINCT customer_id) AS customer_count, {ORDER_TOTALS},
            total_revenue / nullif(order_count, 0) AS avg_basket_value
        FROM {join_customers(sales, customers)} GROUP BY ALL"""


def region_rollup(sales: str, customers: str) -> str:
    return f"""
        SELECT region, count(DISTINCT customer_id) AS active_customers,
            count(DISTINCT loyalty_segment) AS distinct_segments, sum(line_revenue) AS total_revenue,
            count(DISTINCT customer_id) FILTER (units_purchased >= unit_threshold) AS customers_meeting_threshold
        FROM {join_customers(sales, customers)} GROUP BY ALL"""


def daily_revenue(sales: str) -> str:
    return f"""
        SELECT {utc_date("order_datetime")} AS order_date, {ORDER_TOTALS},
            total_revenue / nullif(order_count, 0) AS avg_order_value
        FROM ({sales}) GROUP BY ALL"""


STG_CUSTOMERS = f"""
    SELECT * EXCLUDE (_deleted) RENAME (
        id AS customer_id, customer_id AS customer_business_key, number AS street_number,
        lat AS latitude, lon AS longitude)
    FROM customers WHERE {LIVE}"""

STG_LOYALTY_SEGMENTS = f"SELECT * EXCLUDE (_deleted) FROM loyalty_segments WHERE {LIVE}"

STG_RET_CUSTOMERS = f"""
    SELECT * EXCLUDE (_deleted) RENAME (id AS ret_customer_id, name AS contact_name)
    FROM ret_customers WHERE {LIVE}"""

STG_RET_ORDERS = f"""
    SELECT * EXCLUDE (_deleted) RENAME (
        id AS order_id, order_user_id AS ret_customer_id, amount AS order_amount, status AS order_status)
    FROM ret_orders WHERE {LIVE}"""

STG_RET_TICKETS = f"""
    SELECT * EXCLUDE (_deleted) RENAME (id AS ticket_id, ticket_user_id AS ret_customer_id, status AS ticket_status)
    FROM ret_tickets WHERE {LIVE}"""

STG_SALES_ORDERS = f"SELECT * EXCLUDE (_deleted) RENAME (id AS sales_order_id) FROM {timestamped_orders('sales_orders')}"

STG_RET_ORDERS_TEXT = f"""
    WITH bare AS (
        SELECT *, {stripped("order_user_id")} AS account, {stripped("amount")} AS money,
            {stripped("created_at")} AS moment
        FROM ret_orders_text WHERE {LIVE}),
    typed AS (
        SELECT *,
            CASE WHEN regexp_full_match(account, '[+-]?[0-9]+') THEN TRY_CAST(account AS BIGINT) END AS new_account,
            CASE WHEN regexp_full_match(money, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN TRY_CAST(TRY_CAST(money AS DECIMAL(38, 2)) AS DECIMAL(18, 2)) END AS new_money,
            {parse_iso_timestamp("moment")} AS new_moment
        FROM bare)
    SELECT id AS order_id, new_account AS ret_customer_id, new_money AS order_amount, status AS order_status,
        cancel_return_reason, new_moment AS created_at,
        nullif(concat_ws(',',
            CASE WHEN account IS NOT NULL AND new_account IS NULL THEN 'order_user_id' END,
            CASE WHEN money IS NOT NULL AND new_money IS NULL THEN 'amount' END,
            CASE WHEN moment IS NOT NULL AND new_moment IS NULL THEN 'created_at' END), '') AS failed_columns
    FROM typed"""

ORDER_ITEMS = f"SELECT {ITEM_COLUMNS} FROM {exploded_order_lines(timestamped_orders('sales_orders'))}"

PARSED_JSON_ORDERS = f"""(
    SELECT * REPLACE (
        CASE WHEN order_datetime BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamptz(order_datetime * 1000) END AS order_datetime,
        from_json(
            CASE json_type(payload) WHEN 'ARRAY' THEN payload WHEN 'OBJECT' THEN '[' || payload || ']' END,
            '[{{"id": "VARCHAR", "name": "VARCHAR", "price": "DOUBLE", "qty": "BIGINT"}}]') AS ordered_products)
    FROM (
        SELECT *, CASE WHEN json_valid(ordered_products) THEN ordered_products END AS payload
        FROM sales_orders_json WHERE {LIVE}))"""

ORDER_ITEMS_JSON = (
    f"SELECT {ITEM_COLUMNS} FROM {exploded_order_lines(PARSED_JSON_ORDERS)}"
)

CUSTOMERS_ENRICHED = enriched_customers("customers")

DIM_CUSTOMERS = customer_dimension("customers")

DIM_LOYALTY_SEGMENTS = (
    f"SELECT * EXCLUDE (valid_from, valid_to, _synced_at) FROM ({STG_LOYALTY_SEGMENTS})"
)

FCT_SALES = sales_fact("sales_orders")

FCT_ORDERS = f"""
    SELECT * EXCLUDE (_synced_at),
        (order_status ILIKE 'cancelled') IS TRUE AS is_cancelled,
        (order_status ILIKE 'returned') IS TRUE AS is_returned,
        regexp_matches(cancel_return_reason, '[^ ]') IS TRUE AS has_cancel_return_reason
    FROM ({STG_RET_ORDERS})"""

FCT_SUPPORT_TICKETS = f"""
    SELECT * EXCLUDE (_synced_at), (lower(ticket_status) IN ('closed', 'resolved')) IS NOT TRUE AS is_open
    FROM ({STG_RET_TICKETS})"""

CUSTOMER_REVENUE = f"""
    SELECT customer_id, count(*) AS line_count, {ORDER_TOTALS},
        min(order_datetime) AS first_order_at, max(order_datetime) AS last_order_at
    FROM ({FCT_SALES}) GROUP BY ALL"""

MART_CUSTOMER_LOYALTY = customer_loyalty(FCT_SALES, DIM_CUSTOMERS)

MART_SEGMENT_REGION_ROLLUP = region_rollup(FCT_SALES, DIM_CUSTOMERS)

FCT_DAILY_REVENUE = daily_revenue(FCT_SALES)

MART_B2B_ORDERS = f"""
    SELECT {utc_date("created_at")} AS order_date, order_status, count(*) AS order_count,
        sum(order_amount)::DECIMAL(28, 2) AS gross_amount,
        if(bool_or(is_cancelled OR is_returned), 0, gross_amount)::DECIMAL(28, 2) AS net_booked_amount,
        count(*) FILTER (is_cancelled) AS cancelled_orders, count(*) FILTER (is_returned) AS returned_orders
    FROM ({FCT_ORDERS}) GROUP BY ALL"""
