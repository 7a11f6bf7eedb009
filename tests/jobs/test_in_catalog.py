import shutil

import pytest

from tests.support.comparison import assert_matches_sql, run_reference_sql
from tests.support.rows import at, bag, item, append_raw_file, order
from tillhouse.jobs.in_catalog import (
    MissingSourceError,
    PublishedCatalogReader,
    build_in_catalog,
)
from tillhouse.jobs.published import InternalTableError
from tillhouse.jobs.queries import catalog_build
from tillhouse.jobs.sql import FIRST_PLATFORM_TABLES
from tillhouse.plans import sql
from tillhouse.tables import NotPublished

SCHEMAS = {
    "producer": "first_platform",
    "marketing": "first_marketing",
    "finance": "first_finance",
}


@pytest.fixture(scope="module")
def listing(spark, odd_tables):
    return catalog_build(spark, odd_tables, prefix="first").collect()


def test_catalog_contains_every_model_with_rows_and_comments(
    spark, odd_tables, listing
):
    assert len(listing) == 16
    for entry in listing:
        name = entry.relation_name
        is_staging = entry.relation_name.startswith("stg_")
        reference_sql = FIRST_PLATFORM_TABLES.get(name) or getattr(sql, name.upper())
        assert_matches_sql(
            spark.table(f"{SCHEMAS[entry.domain]}.{name}").drop("period"),
            reference_sql,
            odd_tables,
        )
        assert (entry.row_count, entry.column_count) == run_reference_sql(
            reference_sql, odd_tables
        ).shape
        assert entry.relation_type == ("view" if is_staging else "table")
        assert entry.described_columns == (2 if is_staging else entry.column_count)
        assert entry.description


def test_rebuild_after_dropping_schemas_produces_same_listing(
    spark, odd_tables, listing
):
    for schema in SCHEMAS.values():
        spark.sql(f"DROP SCHEMA {schema} CASCADE")
    assert sorted(catalog_build(spark, odd_tables, prefix="first").collect()) == sorted(
        listing
    )


def test_consumers_cannot_read_internal_or_unpublished_tables(spark, listing):
    with pytest.raises(InternalTableError, match="fct_support_tickets"):
        PublishedCatalogReader(spark, "first_platform").read("fct_support_tickets")
    with pytest.raises(NotPublished, match="fct_sales"):
        PublishedCatalogReader(spark, "first_finance").read("fct_sales")


def test_missing_source_error_includes_table_name(warehouse):
    with pytest.raises(MissingSourceError, match="ret_tickets"):
        build_in_catalog(warehouse, "default", {}, at("2025-07-01"))


def test_views_reflect_source_changes_and_rebuild_merges_into_tables(
    spark, odd_tables, tmp_path, warehouse
):
    landing = shutil.copytree(odd_tables, tmp_path / "landing")
    catalog_build(spark, str(landing), warehouse.location, "later")
    append_raw_file(
        landing, "sales_orders", [order(9_000, "2025-09-29", item("mug", 7.0))]
    )
    spark.catalog.refreshTable("later_raw.sales_orders")
    assert (
        spark.table("later_platform.stg_sales_orders")
        .where("sales_order_id = 9000")
        .count()
        == 1
    )

    rebuilt_listing = catalog_build(spark, str(landing), warehouse.location, "later")
    assert ("fct_sales", 10, 10) in bag(
        rebuilt_listing, "relation_name", "column_count", "described_columns"
    )
    assert (
        spark.table("later_finance.fct_daily_revenue")
        .where("order_date = '2025-09-29'")
        .first()
        .total_revenue
        == 7
    )
