"""Check queries against hand-calculated results on a small synthetic shop dataset."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tests.support.rows import at, bag, item, append_raw_file, order, raw
from tillhouse.cli import discover_queries
from tillhouse.operators.latest import InvalidKeyError
from tillhouse.plans import marketing, queries

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts for the named columns, parsing those ending in `_at`, `_from` or `_to` as ISO timestamps."""
    named_rows = [zip(columns.split(), row) for row in rows]
    time_suffixes = ("_at", "_from", "_to")
    return [
        {
            name: at(value) if value and name.endswith(time_suffixes) else value
            for name, value in row
        }
        for row in named_rows
    ]


def make_product_views(*product_ids: str | None) -> list[dict]:
    return [{"product_id": product_id} for product_id in product_ids]


SHOP_TABLES = {
    "loyalty_segments": table(
        "loyalty_segment_id loyalty_segment_description unit_threshold",
        ("gold", "Gold", 10),
        ("open", None, None),
    ),
    # A's latest versions share a valid_from, so the higher id breaks the tie. Z is soft-deleted, and D has no orders.
    "customers": table(
        "id customer_id loyalty_segment region units_purchased valid_from valid_to _deleted",
        (1, "A", "open", "South", 1, "2024-01-01", "2024-02-01"),
        (2, "A", "open", "South", 2, "2024-03-01", None),
        (3, "A", "gold", "North", 10, "2024-03-01", None),
        (4, "B", "open", "North", 3, "2024-01-01", None),
        (5, "B", "gold", "North", 9, "2024-02-01", None),
        (6, "C", None, None, 99, None, None),
        (7, "D", "open", "West", 5, "2024-01-01", None),
        (8, "Z", "gold", "North", 50, "2024-01-01", None, True),
    ),
    # Customers A, B and C share order number N1.
    "sales_orders": [
        order(
            1,
            "2025-01-10",
            item("mug", 2.0, 3, "Mug"),
            item("jug", 10.0, 1, "Jug"),
            customer_id="A",
        )
        | {
            "number_of_line_items": 2,
            "clicked_items": make_product_views("mug", "mug", "pan", None),
            "promo_info": make_product_views("jug"),
        },
        order(
            2,
            "2025-01-31T23:30:00-01:00",
            item("jug", 8.0, 3, "jug"),
            customer_id="B",
            order_number="N1",
        )
        | {"number_of_line_items": 2, "clicked_items": make_product_views("mug")},
        order(
            3,
            "2025-03-05",
            item("mug", 0.0, 1, "Mug"),
            item("mug", 4.0, None, "Cup"),
            None,
            customer_id="A",
        )
        | {"number_of_line_items": 1},
        order(4, None, item("pot", 5.0, 1), customer_id="C", order_number="N1"),
        order(
            5,
            "2025-02-02",
            item("pot", 7.0, 1),
            customer_id="Z",
            number_of_line_items=1,
        ),
        order(6, "2025-02-03", customer_id="A", number_of_line_items=1),
        order(7, "2025-02-04", item("mug", 99.0, 9), customer_id="A", _deleted=True),
    ],
    "sales_order_changes": [
        order(5, "2025-02-02", item("pot", 7.0, 2), customer_id="Z", change_id=1),
        order(4, None, customer_id="C", order_number="N1", change_id=2, _deleted=True),
        order(8, "2025-03-05", item("pan", None, 1), change_id=3),
        order(9, "2025-03-06", item("pan", 1.0, 1), change_id=4),
    ],
    "customer_changes": table(
        "change_id _synced_at id customer_id loyalty_segment region _removed",
        (1, "2025-07-05", 1, "A", "gold", "South"),
        (2, "2025-07-05", 2, "A", "gold", "South"),
        (3, "2025-07-06", 5, "B", "gold", "East"),
        (4, "2025-08-01", 6, None, None, None, True),
        (5, "2025-09-09", 9, None, "open", None),
    ),
    "ret_customers": table(
        "id company_name email region",
        (1, "Alder", "buyer@example.com", "North"),
        (2, " ALDER", "Buyer@example.com ", None),
        (3, " ", None, "North"),
        (4, " ", None, "North"),
    ),
    "ret_orders": table(
        "id order_user_id amount status cancel_return_reason created_at",
        (1, 1, Decimal(100), "completed", None, "2025-01-05"),
        (2, 1, Decimal(30), "Cancelled", " Too late", "2025-01-20"),
        (3, 2, None, "cancelled", "too LATE ", "2025-01-21"),
        (4, None, Decimal(5), "returned", "  ", None),
    ),
    "ret_tickets": table(
        "id ticket_user_id issue_type status created_at",
        (1, 1, "billing", "open", "2025-06-21"),
        (2, 1, "billing", "Closed", "2025-06-21"),
        (3, 3, "billing", None, "2025-06-28"),
        (4, 9, None, "open", None),
        (5, 9, None, "open", None),
    ),
}

# Maps each query to the columns to compare (all columns if empty) and the expected rows.
EXPECTED = {
    "mart_customer_loyalty": (
        "",
        [("gold", "Gold", "North", 2, 2, 8, 40, 20), (None, None, None, 1, 1, 1, 5, 5)],
    ),
    "mart_segment_region_rollup": ("", [("North", 2, 1, 40, 1), (None, 1, 0, 5, 0)]),
    "mart_loyalty_cohorts": (
        "",
        [
            (JANUARY, 0, 1, 1, 16, 16),
            (FEBRUARY, 0, 1, 1, 24, 24),
            *[(JANUARY, month, 1, int(month == 2), 0, 16) for month in range(1, 7)],
            *[(FEBRUARY, month, 1, 0, 0, 24) for month in range(1, 7)],
        ],
    ),
    "loyalty_dashboard": (
        "",
        [
            ("segment_region", "gold", "North", 2, 2, 8, 40, 20),
            ("segment", "gold", None, 2, 2, 8, 40, 20),
            ("region", None, "North", 2, 2, 8, 40, 20),
            *[
                (breakdown, None, None, 1, 1, 1, 5, 5)
                for breakdown in ("segment_region", "segment", "region")
            ],
            ("total", None, None, 3, 2, 9, 45, 22.5),
        ],
    ),
    "revenue_reconciliation": (
        "",
        [
            (JANUARY, 16, 16, 0, 0, 0, 0),
            (FEBRUARY, 31, 24, 0, 7, 0, 1),
            (MARCH, 0, 0, 0, 0, 0, 0),
            (None, 5, 5, 0, 0, 0, 0),
        ],
    ),
    "segment_migration": (
        "",
        [
            (at("2025-08-01"), "moved", "open", "gold", 2, 1),
            (at("2025-09-01"), "left", None, None, 1, 1),
            (at("2025-10-01"), "entered", None, "open", 1, 0),
        ],
    ),
    "fct_sales_drift": (
        "difference kept_lines reloaded_lines kept_revenue reloaded_revenue",
        [
            ("changed", 1, 1, 7, 14),
            ("stale", 1, 0, 5, None),
            ("missing", 0, 1, None, None),
        ],
    ),
    "b2b_account_summary": (
        "",
        [
            (1, "Alder", "North", 2, 1, 0, 130, 100, at("2025-01-20"), 2, 1),
            (2, " ALDER", None, 1, 1, 0, 0, 0, at("2025-01-21"), 0, 0),
            (3, " ", "North", 0, 0, 0, 0, 0, None, 1, 1),
            (4, " ", "North", 0, 0, 0, 0, 0, None, 0, 0),
        ],
    ),
    "b2b_dashboard": (
        "",
        [
            ("month_status", JANUARY, "completed", 1, 100, 100, 0),
            ("month_status", JANUARY, "cancelled", 2, 30, 0, 1),
            ("month_status", None, "returned", 1, 5, 0, 1),
            ("month", JANUARY, None, 3, 130, 100, 2 / 3),
            ("month", None, None, 1, 5, 0, 1),
            ("status", None, "completed", 1, 100, 100, 0),
            ("status", None, "cancelled", 2, 30, 0, 1),
            ("status", None, "returned", 1, 5, 0, 1),
            ("total", None, None, 4, 135, 100, 0.75),
        ],
    ),
    "ticket_backlog": (
        "",
        [("North", "billing", 3, 2, 10, 6.5), (None, None, 2, 2, None, None)],
    ),
    "cancel_return_reasons": (
        "",
        [("cancelled", "too late", 2, 2, 30, 1), ("returned", None, 1, 0, 5, 1)],
    ),
    "top_products_by_region": (
        "",
        [
            ("North", "gold", 1, "jug", 4, 34, 2),
            ("North", "gold", 2, "mug", 4, 6, 1),
            (None, None, 1, "pot", 1, 5, 1),
        ],
    ),
    "product_clicks_and_promos": (
        "",
        [
            ("mug", 2, 2, 0, 1, 0, 0.5),
            ("jug", 2, 0, 1, 0, 1, None),
            ("pan", 0, 1, 0, 0, 0, 0),
            ("pot", 2, 0, 0, 0, 0, None),
        ],
    ),
    "dim_products": (
        "",
        [
            ("mug", "Mug", 2, 3, 2, 4, at("2025-01-10"), at("2025-03-05")),
            ("jug", "Jug", 2, 2, 8, 10, at("2025-01-10"), at("2025-02-01T00:30")),
            ("pot", None, 0, 2, 5, 7, at("2025-02-02"), at("2025-02-02")),
        ],
    ),
    "check_line_counts": (
        "",
        [
            (2, 2, 1, 1, "count_mismatch"),
            (3, 1, 3, 1, "surplus_elements"),
            (4, None, 1, 1, "not_declared"),
            (6, 1, 0, 0, "no_lines"),
        ],
    ),
    "check_customer_versions": (
        "",
        [
            (1, "A", "gap", 2),
            (2, "A", "tie", 3),
            (4, "B", "overlap", 5),
            (6, "C", "undated", None),
        ],
    ),
    "check_duplicate_records": (
        "",
        [("stg_ret_tickets", 2, 1), ("stg_ret_customers", 2, 1)],
    ),
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("shop")
    for name, rows in SHOP_TABLES.items():
        append_raw_file(data_dir, name, rows)
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, shop, name):
    columns, expected_rows = EXPECTED[name]
    assert bag(discover_queries()[name](spark, shop), *columns.split()) == Counter(
        expected_rows
    )


def test_duplicate_segments_are_rejected_to_prevent_double_counting(spark, shop):
    segments_df = raw(spark, "loyalty_segments", SHOP_TABLES["loyalty_segments"] * 2)
    revenue_df = queries.customer_revenue(spark, shop)
    customers_df = queries.customers_enriched(spark, shop)
    with pytest.raises(InvalidKeyError, match="loyalty_segment_id"):
        marketing.segment_region_rollup(revenue_df, customers_df, segments_df)
