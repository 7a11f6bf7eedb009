"""Tests for physical plan properties that results and timings on small tables would not reveal."""

import re

import pytest

from tests.support.work import capture_scans
from tillhouse.cli import discover_queries
from tillhouse.plans.sales import load_sales_lines
from tillhouse.sources import Sources

QUERIES = discover_queries()
AMOUNT_FIELDS = "price:double,qty:bigint"


@pytest.fixture
def plan_of(large_spark, small_tables, capsys):
    def explain(name):
        QUERIES[name](large_spark, small_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "fields"),
    [
        ("approx_distinct_metrics", AMOUNT_FIELDS),
        ("customer_revenue", AMOUNT_FIELDS),
        ("loyalty_dashboard", AMOUNT_FIELDS),
        ("mart_customer_loyalty", AMOUNT_FIELDS),
        ("metrics_by_grain", AMOUNT_FIELDS),
        ("metrics_catalog", AMOUNT_FIELDS),
        ("metrics_last_month", AMOUNT_FIELDS),
        ("metrics_region_month", AMOUNT_FIELDS),
        ("metrics_region_segment_week", AMOUNT_FIELDS),
        ("top_products_by_region", f"id:string,{AMOUNT_FIELDS}"),
    ],
)
def test_aggregations_scan_orders_once_across_jobs_and_prune_unused_fields(
    large_spark, small_tables, name, fields
):
    scans = capture_scans(
        large_spark, lambda: QUERIES[name](large_spark, small_tables).collect()
    )
    (orders_scan,) = [scan for scan in scans if "/sales_orders.parquet" in scan]
    assert f"ordered_products:array<struct<{fields}>>" in orders_scan
    assert "clicked_items" not in orders_scan


def test_filters_are_pushed_down_to_file_scan(plan_of):
    (pushed_filters,) = re.findall("PushedFilters: (.*)", plan_of("check_amount_range"))
    assert "_deleted" in pushed_filters and "LessThan(amount" in pushed_filters


def test_incremental_filter_is_pushed_down_through_change_log_merge(
    spark, small_tables, capsys
):
    sources = Sources(spark, small_tables).synced()
    load_sales_lines(sources.after(sources.states(["sales_orders"]))).explain(
        "formatted"
    )
    assert re.search(
        r"/sales_orders.parquet\]\nPushedFilters: .*GreaterThan\(_synced_at",
        capsys.readouterr().out,
    )


@pytest.mark.parametrize("name", ["customers_enriched", "top_products_by_region"])
def test_top_n_per_key_applies_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["stg_sales_orders", "order_items", "check_line_counts", "check_sales_amounts"],
)
def test_row_level_models_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "ticket_preceding_order",
        "revenue_by_segment_at_order_time",
        "segment_entitlement",
        "metrics_trailing_28_days",
    ],
)
def test_range_joins_avoid_cross_joins_single_partition_and_python_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|Python", plan_of(name)
    )


def test_explode_does_not_copy_arrays_to_output_rows(spark, small_tables):
    plan = (
        load_sales_lines(Sources(spark, small_tables))
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    while plan.nodeName() != "Generate":
        plan = plan.child()
    assert "array" not in plan.schema().catalogString()
