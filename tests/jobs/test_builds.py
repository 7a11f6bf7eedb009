import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.support.comparison import assert_matches_sql
from tests.support.rows import at, bag, item, append_raw_file, order, collect_rows
from tests.support.stops import fail_before_publish
from tests.support.work import capture_scans
from tillhouse.jobs import sql as jobs_sql
from tillhouse.jobs.domains import ALL_MODELS, DOMAINS, FINANCE, PLATFORM
from tillhouse.jobs.production import build_consumer, build_platform, run_production
from tillhouse.jobs.published import InternalTableError, Published, describe_tables
from tillhouse.jobs.queries import published_table_docs
from tillhouse.jobs.trials import build_trial
from tillhouse.plans import business, finance, marketing, sales
from tillhouse.plans import sql as plans_sql
from tillhouse.quality import sql as quality_sql
from tillhouse.sources import Sources
from tillhouse.tables import ContractViolation, NotPublished, Warehouse

JULY, OCTOBER = at("2025-07-01"), at("2025-10-01")


@pytest.fixture(scope="module")
def first_build(spark, odd_tables, tmp_path_factory):
    location = tmp_path_factory.mktemp("production")
    run_production(Sources(spark, odd_tables), Warehouse(spark, location), JULY)
    return location


@pytest.fixture
def production(first_build, warehouse):
    """Return a copy of a warehouse in which all three domains have been built once."""
    shutil.copytree(first_build, warehouse.location)
    return warehouse


@pytest.fixture
def sources(spark, odd_tables):
    return Sources(spark, odd_tables)


def list_warehouse_files(warehouse):
    return set(Path(warehouse.location).rglob("*"))


def built(results):
    return {name for result in results.values() for name in result.built}


def test_build_writes_data_test_and_freshness_reports(production, odd_tables):
    platform = production.area("platform")
    all_tests_sql = (
        f"{quality_sql.STAGING_DATA_TESTS} UNION ALL {quality_sql.MART_DATA_TESTS}"
    )
    assert_matches_sql(
        platform.read("data_test_results").drop("severity"), all_tests_sql, odd_tables
    )
    assert platform.read("source_freshness").count() == 6


def test_rerun_on_unchanged_sources_is_noop(production, sources):
    files_before = list_warehouse_files(production)
    results = run_production(sources, production, JULY)
    assert not built(results) and not any(result.tested for result in results.values())
    assert list_warehouse_files(production) == files_before


def test_unchanged_sources_are_detected_from_file_metadata_only(
    spark, production, sources
):
    scans = capture_scans(
        spark, lambda: build_platform(sources, production.area("platform"), OCTOBER)
    )
    assert scans and all(
        "binaryFile" in scan and "content" not in scan for scan in scans
    )


def test_new_load_builds_and_tests_only_downstream_models(
    spark, production, odd_tables, tmp_path
):
    landing = shutil.copytree(odd_tables, tmp_path / "landing")
    append_raw_file(
        landing,
        "ret_orders",
        [{"id": 9_000, "status": "unheard of", "_synced_at": at("2020-01-01")}],
    )
    results = run_production(Sources(spark, str(landing)), production, OCTOBER)
    assert built(results) == {"fct_orders", "mart_b2b_orders"}
    assert results["platform"].tested == {"stg_ret_orders", "fct_orders"}
    all_tests_sql = (
        f"{quality_sql.STAGING_DATA_TESTS} UNION ALL {quality_sql.MART_DATA_TESTS}"
    )
    assert_matches_sql(
        production.area("platform").read("data_test_results").drop("severity"),
        all_tests_sql,
        landing,
    )


@pytest.mark.parametrize(
    ("loaded_on", "is_read_whole"), [("2025-09-30", False), ("2020-01-01", True)]
)
def test_sales_load_rereads_old_orders_only_for_backdated_loads(
    spark, production, odd_tables, tmp_path, loaded_on, is_read_whole
):
    landing = shutil.copytree(odd_tables, tmp_path / "landing")
    append_raw_file(
        landing,
        "sales_orders",
        [order(9_000, "2025-09-29", item("mug"), _synced_at=at(loaded_on))],
    )
    platform = production.area("platform")
    input_counts = []
    existing_count = platform.read("fct_sales").count()

    def store_spy(context, model, lines_df, metadata):
        input_counts.append(lines_df.count())
        return PLATFORM.models["fct_sales"].store(context, model, lines_df, metadata)

    domain = PLATFORM.changing("fct_sales", store=store_spy).only(
        "fct_sales", tested=False
    )
    build_platform(Sources(spark, str(landing)), platform, OCTOBER, domain=domain)
    assert input_counts == [existing_count + 1 if is_read_whole else 1]
    assert platform.read("fct_sales").count() == existing_count + 1


def test_revision_bump_rebuilds_model_without_new_data(production, sources):
    def derive_empty_tickets(tickets):
        return business.fct_support_tickets(tickets).limit(0)

    revised = PLATFORM.changing(
        "fct_support_tickets", derive=derive_empty_tickets, revision=2
    )
    assert built(run_production(sources, production, OCTOBER, platform=revised)) == {
        "fct_support_tickets"
    }
    assert production.area("platform").read("fct_support_tickets").isEmpty()


@pytest.mark.parametrize("stopped_at", ["fct_sales", "fct_daily_revenue"])
def test_failed_run_leaves_tables_readable_and_resumes_on_retry(
    production, sources, stopped_at
):
    with fail_before_publish(stopped_at):
        run_production(sources.synced(), production, OCTOBER)
    for area in map(production.area, DOMAINS):
        assert all(not area.read(name).isEmpty() for name in area.names())

    results = run_production(sources.synced(), production, OCTOBER)
    assert stopped_at in built(results) and "dim_customers" not in built(results)
    daily_revenue_df = production.area("finance").read("fct_daily_revenue")
    assert_matches_sql(
        daily_revenue_df, jobs_sql.DAILY_REVENUE_REFRESH, sources.location
    )
    history_df = production.area("platform").read("customers_snapshot")
    assert_matches_sql(
        history_df,
        jobs_sql.SYNCED_PLATFORM_TABLES["customers_snapshot"],
        sources.location,
    )


def test_full_refresh_backfills_late_orders_and_preserves_snapshot_history(
    spark, production, odd_tables, tmp_path
):
    landing = shutil.copytree(odd_tables, tmp_path / "landing")
    append_raw_file(landing, "sales_orders", [order(9_000, "2020-01-01", item("mug"))])
    history = bag(production.area("platform").read("customers_snapshot"))
    run_production(Sources(spark, str(landing)), production, OCTOBER, full_refresh=True)
    assert_matches_sql(
        production.area("finance").read("fct_daily_revenue"),
        plans_sql.FCT_DAILY_REVENUE,
        landing,
    )
    assert bag(production.area("platform").read("customers_snapshot")) == history


def test_contract_violation_fails_build_before_any_write(production, sources):
    def derive_with_string_quantity(items):
        return sales.fct_sales(items).withColumn(
            "quantity", col("quantity").cast("string")
        )

    files_before = list_warehouse_files(production)
    invalid_domain = PLATFORM.changing("fct_sales", derive=derive_with_string_quantity)
    with pytest.raises(ContractViolation, match="fct_sales.quantity"):
        run_production(sources.synced(), production, OCTOBER, platform=invalid_domain)
    assert list_warehouse_files(production) == files_before


def test_consumers_cannot_read_internal_or_unpublished_tables(production):
    with pytest.raises(InternalTableError, match="fct_support_tickets"):
        Published(production.area("platform")).read("fct_support_tickets")
    with pytest.raises(NotPublished, match="run its build first"):
        build_consumer(
            FINANCE, production.area("nowhere"), production.area("finance"), OCTOBER
        )


def test_trial_builds_only_downstream_models_without_modifying_production(
    spark, production, sources, tmp_path
):
    def double_line_revenue(orders):
        return sales.order_items(orders).withColumn(
            "line_revenue", col("line_revenue") * 2
        )

    files_before = list_warehouse_files(production)
    trial_warehouse = Warehouse(spark, tmp_path / "trial")
    totals_df = build_trial(
        {"order_items": double_line_revenue},
        sources,
        production,
        trial_warehouse,
        OCTOBER,
    ).totals()
    ratios = dict(
        collect_rows(
            totals_df,
            "table_name",
            col("candidate_revenue") / col("production_revenue"),
        )
    )
    assert ratios == pytest.approx(
        dict.fromkeys(ALL_MODELS.dependants({"order_items"}), 2)
    )
    assert len(ratios) == 4
    assert list_warehouse_files(production) == files_before
    with pytest.raises(ValueError, match="production"):
        build_trial(
            {"order_items": double_line_revenue},
            sources,
            production,
            production,
            OCTOBER,
        )


def test_trial_reports_changed_keys_even_when_totals_match(
    spark, production, sources, tmp_path
):
    def derive_with_swapped_regions(revenue, customers, segments):
        swapped_df = customers.replace(
            {"North": "Süd", "Süd": "North"}, subset="region"
        )
        return marketing.segment_region_rollup(revenue, swapped_df, segments)

    overrides = {
        "mart_segment_region_rollup": derive_with_swapped_regions,
        "mart_b2b_orders": finance.b2b_orders,
    }
    trial = build_trial(
        overrides, sources, production, Warehouse(spark, tmp_path / "trial"), OCTOBER
    )
    assert trial.totals().where("production_revenue <> candidate_revenue").isEmpty()
    assert sorted(
        collect_rows(trial.differences(), "table_name", "key_1", "key_2", "change_type")
    ) == [
        ("mart_segment_region_rollup", region, None, "changed")
        for region in ("North", "Süd")
    ]


def test_table_docs_come_from_stored_metadata_and_survive_rebuild(
    spark, production, sources
):
    docs = published_table_docs(spark, sources.location)
    assert docs.count() == docs.where("description <> ''").count() == 32
    assert dict(
        collect_rows(docs.where("is_primary_key"), "table_name", "column_name")
    ) == {
        "dim_customers": "customer_business_key",
        "dim_loyalty_segments": "loyalty_segment_id",
        "fct_orders": "order_id",
        "fct_sales": "sales_order_line_id",
    }
    assert collect_rows(
        docs.where("is_required AND NOT is_primary_key"), "column_name", "ordinal"
    ) == [("customer_id", 1)]
    assert collect_rows(docs.dropna(), "table_name", "refers_to") == [
        ("fct_sales", "dim_customers.customer_business_key")
    ]

    run_production(sources.synced(), production, OCTOBER)
    assert bag(describe_tables(production.area("platform")), *docs.columns) == bag(docs)
