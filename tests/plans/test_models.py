import json
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, to_json

from tests.support.rows import at, bag, item, append_raw_file, order, raw, collect_rows
from tillhouse.plans import customers, finance, queries, sales, staging
from tillhouse.reports.queries import b2b_gross_margin
from tillhouse.sources import Sources

ITEM_COLUMNS = (
    "sales_order_id",
    "product_id",
    "unit_price",
    "quantity",
    "line_revenue",
)


def test_order_items_explodes_products_of_non_deleted_orders(spark):
    orders = [
        order(
            1,
            "2025-01-01",
            item("mug", 4.5, 2),
            item("tea", 3.0, 4),
            item("mug", None, 1),
            None,
        ),
        order(2, "2025-01-01"),
        order(3, "2025-01-01", ordered_products=None),
        order(4, "2025-01-01", item("mug"), _deleted=True),
    ]
    items_df = sales.order_items(
        staging.stg_sales_orders(raw(spark, "sales_orders", orders)), carry=["line_no"]
    )
    assert collect_rows(items_df, "line_no", *ITEM_COLUMNS) == [
        (1, 1, "mug", 4.5, 2, 9.0),
        (2, 1, "tea", 3.0, 4, 12.0),
        (3, 1, "mug", None, 1, None),
        (4, 1, None, None, None, None),
    ]


def test_malformed_json_yields_no_items_and_is_quarantined(spark, tmp_path, warehouse):
    valid_json = json.dumps([item("mug", 2, 3), {"extra": [], "id": "tea"}])
    # The payloads of orders 3 and 4 are intentionally malformed.
    payloads = {
        1: valid_json,
        2: json.dumps(item("jar")),
        3: valid_json[:-9],
        4: valid_json + " etc",
        5: "null",
        6: "[]",
        7: None,
    }
    append_raw_file(
        tmp_path,
        "sales_orders_json",
        [{"id": key, "ordered_products": text} for key, text in payloads.items()],
    )
    items_df = queries.order_items_json(spark, str(tmp_path), warehouse.location)
    assert bag(items_df, *ITEM_COLUMNS) == Counter(
        [(1, "mug", 2, 3, 6), (1, "tea", None, None, None), (2, "jar", 1, 1, 1)]
    )
    assert bag(warehouse.read("unparsable_orders"), "sales_order_id") == Counter(
        [(3,), (4,)]
    )


def test_dim_customers_keeps_latest_non_deleted_version_and_quarantines_null_keys(
    spark, tmp_path, warehouse
):
    versions = [
        {
            "id": 1,
            "customer_id": "A",
            "valid_from": at("2023-05-01"),
            "loyalty_segment": "basic",
        },
        {
            "id": 2,
            "customer_id": "A",
            "valid_from": at("2024-05-01"),
            "loyalty_segment": "plus",
        },
        {"id": 3, "customer_id": "A", "valid_from": at("2025-05-01"), "_deleted": True},
        {"id": 4, "customer_id": "A"},
        {"id": 5, "customer_id": "", "loyalty_segment": "PLUS"},
        {"id": 6},
        {"id": 7},
    ]
    append_raw_file(tmp_path, "customers", versions)
    append_raw_file(
        tmp_path,
        "loyalty_segments",
        [{"loyalty_segment_id": "plus", "unit_threshold": 30}],
    )
    dim_df = queries.dim_customers(spark, str(tmp_path), warehouse.location)
    assert bag(
        dim_df, customers.BUSINESS_KEY, "customer_id", "unit_threshold"
    ) == Counter([("A", 2, 30), ("", 5, None)])
    assert bag(warehouse.read("unkeyed_customers"), "customer_id") == Counter(
        [(6,), (7,)]
    )


def test_full_load_keeps_and_reports_duplicate_line_keys(spark, tmp_path, warehouse):
    append_raw_file(
        tmp_path,
        "sales_orders",
        [order(1, "2025-01-01", item("mug"), item("mug"), item("tea"))],
    )
    assert queries.fct_sales(spark, str(tmp_path), warehouse.location).count() == 3
    assert collect_rows(warehouse.read("repeated_line_keys"), "row_count") == [(2,)]


def test_text_orders_are_cast_or_quarantined_with_raw_values(
    spark, tmp_path, warehouse
):
    valid_order = {
        "id": 1,
        "order_user_id": " 7",
        "amount": "2.505",
        "created_at": None,
    }
    invalid_order = {
        "id": 2,
        "order_user_id": "8",
        "amount": "2,50",
        "created_at": "1741521600",
    }
    append_raw_file(tmp_path, "ret_orders_text", [valid_order, invalid_order])
    queries.stg_ret_orders_text(spark, str(tmp_path), warehouse.location)
    assert collect_rows(
        warehouse.read("typed_text_orders"), "ret_customer_id", "order_amount"
    ) == [(7, Decimal("2.51"))]
    assert collect_rows(
        warehouse.read("rejected_text_orders"),
        "ret_customer_id",
        "failed_columns",
        "raw.amount",
    ) == [(8, "amount,created_at", "2,50")]

    with pytest.raises(SparkRuntimeException, match="Order 2 has an unreadable amount"):
        queries.stg_ret_orders_text(
            spark, str(tmp_path), warehouse.area("strict").location, strict=True
        )
    assert warehouse.area("strict").names() == []


@pytest.mark.parametrize(
    ("cost_rate", "shipped", "daily"), [(None, 25, 5), (0.5, 40, 100 * 65 / 220)]
)
def test_gross_margin_uses_costs_and_persists_data_test_warnings(
    spark, tmp_path, warehouse, cost_rate, shipped, daily
):
    orders = [
        (80, "shipped", 60),
        (120, "shipped", None),
        (20, "pending", 35),
        (50, "Cancelled", 10),
        (0, None, 0),
    ]
    for order_id, (amount, status, cost) in enumerate(orders):
        append_raw_file(
            tmp_path,
            "ret_orders",
            [{"id": order_id, "amount": Decimal(amount), "status": status}],
        )
        append_raw_file(
            tmp_path,
            "ret_order_costs",
            [{"order_id": order_id, "cost_amount": cost and Decimal(cost)}],
        )
    margins_df = b2b_gross_margin(spark, str(tmp_path), warehouse.location, cost_rate)

    assert bag(
        margins_df, "order_status", "gross_margin_pct", "margin_status"
    ) == Counter(
        [
            ("shipped", shipped, "pass"),
            ("pending", -75, "warn"),
            ("Cancelled", 80, "pass"),
            (None, None, "pass"),
        ]
    )
    assert collect_rows(margins_df, "daily_margin_pct") == [(pytest.approx(daily),)] * 4
    assert bag(
        warehouse.read("data_test_results"), "column_name", "failures", "severity"
    ) == Counter([("gross_margin_pct", 1, "warn"), ("daily_margin_pct", 0, "warn")])


@pytest.mark.parametrize(("cost_rate", "margin"), [(None, None), (0.75, 25)])
def test_gross_margin_falls_back_to_cost_rate_without_cost_table(
    spark, tmp_path, cost_rate, margin
):
    append_raw_file(
        tmp_path, "ret_orders", [{"id": 1, "amount": Decimal(80), "status": "shipped"}]
    )
    assert collect_rows(
        b2b_gross_margin(spark, str(tmp_path), cost_rate=cost_rate), "gross_margin_pct"
    ) == [(margin,)]


def test_staging_models_are_registered_as_views(spark, small_tables):
    staged_df = queries.stg_ret_tickets(spark, small_tables)
    assert (
        spark.sql("SELECT count(ticket_id) FROM stg_ret_tickets").first()[0]
        == staged_df.count()
        > 0
    )


@pytest.mark.parametrize("in_catalog", [False, True])
def test_sources_normalize_column_names_and_types(spark, tmp_path, in_catalog):
    orders = [
        order(1, "1741521600", item("mug", 2.0, 3)),
        order(2, "1741521600", item("tea"), _deleted=True),
    ]
    column_mapping = {"_synced_at": "loaded_at", "_deleted": "is_gone"}
    landing_df = raw(spark, "sales_orders", orders).withColumnsRenamed(column_mapping)
    landing_df = landing_df.withColumns(
        {
            "order_datetime": col("order_datetime").cast("bigint"),
            "ordered_products": to_json("ordered_products"),
        }
    )
    if in_catalog:
        spark.sql("CREATE SCHEMA landing_test")
        landing_df.write.saveAsTable("landing_test.sales_orders")
    else:
        landing_df.write.parquet(f"{tmp_path}/sales_orders.parquet")
    sources = Sources(
        spark,
        "landing_test" if in_catalog else str(tmp_path),
        in_catalog,
        column_mapping,
    )
    assert collect_rows(finance.daily_revenue(sales.load_sales_lines(sources))) == [
        (date(2025, 3, 9), 1, 3, 6.0, 6.0)
    ]


def test_unknown_source_raises_error(spark, small_tables):
    with pytest.raises(ValueError, match="invoices"):
        Sources(spark, small_tables).read("invoices")
