"""Reference DuckDB SQL for each stream's output, defined over views of the raw tables."""

from tillhouse.jobs.sql import TRACKED
from tillhouse.plans import sql as models
from tillhouse.plans.sql import LIVE, utc_date

DISTINCT_ORDER_CHANGES = "(SELECT DISTINCT ON (change_id) * FROM sales_order_changes)"

STREAM_ORDER_ITEMS = f"""
    SELECT change_id, line_no, {models.ITEM_COLUMNS}
    FROM {models.exploded_order_lines(models.timestamped_orders(DISTINCT_ORDER_CHANGES))}"""

STREAM_FCT_SALES = models.sales_fact(models.synced_orders())

STREAM_DAILY_REVENUE = models.FCT_DAILY_REVENUE

STREAM_CUSTOMER_LOYALTY = models.MART_CUSTOMER_LOYALTY

STREAM_SYNC_MONITOR = f"""
    WITH findings AS (
        SELECT change_id, order_datetime IS NULL AS is_undated,
            epoch_us(_synced_at) - epoch_us(order_datetime) > 24 * 3600000000 AS is_late,
            len([item FOR item IN ordered_products IF item.price < 0 OR item.qty < 0]) > 0 AS is_negative
        FROM {models.timestamped_orders(DISTINCT_ORDER_CHANGES)})
    SELECT {utc_date("_synced_at")} AS sync_date, count(*) AS deliveries, count(DISTINCT change_id) AS distinct_changes,
        max(_synced_at) AS last_synced_at, count(DISTINCT change_id) FILTER (_deleted) AS soft_deletes,
        count(DISTINCT change_id) FILTER (is_undated) AS undated_orders,
        count(DISTINCT change_id) FILTER (is_late) AS late_orders,
        count(DISTINCT change_id) FILTER (is_negative) AS negative_orders
    FROM sales_order_changes LEFT JOIN findings USING (change_id) GROUP BY ALL"""

STREAM_CUSTOMER_HISTORY = f"""
    WITH entries AS (
        SELECT *, CASE WHEN {LIVE} AND _removed IS NOT TRUE THEN [{TRACKED}] END AS tracked
        FROM (FROM customers UNION ALL BY NAME SELECT DISTINCT ON (change_id) * FROM customer_changes)),
    turns AS (
        FROM entries
        QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY change_id NULLS FIRST))
    SELECT id, (count(tracked) OVER record)::INTEGER AS version_no, customer_id, {TRACKED},
        change_id AS from_change_id, lead(change_id) OVER record AS to_change_id
    FROM turns WINDOW record AS (PARTITION BY id ORDER BY change_id NULLS FIRST)
    QUALIFY tracked IS NOT NULL"""
