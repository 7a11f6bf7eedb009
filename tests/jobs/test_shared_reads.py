"""Inputs shared by multiple build steps are computed only once. All rows are synthetic."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, isnull, lit

from tests.support.comparison import assert_matches_sql
from tests.support.rows import at, bag
from tests.support.work import capture_scans
from tillhouse.jobs import sql as jobs_sql
from tillhouse.jobs.domains import PLATFORM
from tillhouse.jobs.production import build_platform, run_production
from tillhouse.operators import sieve
from tillhouse.operators.merge import merge
from tillhouse.scratch import shared_folder
from tillhouse.sources import Sources
from tillhouse.tables import Field, Partitioning, TableSpec, Warehouse

JULY, OCTOBER = at("2025-07-01"), at("2025-10-01")

VISITS = TableSpec(
    "visits",
    "The shop's visits.",
    (Field("id", "bigint"), Field("seen_at", "timestamp")),
    primary_key=("id",),
    partitioning=Partitioning("seen_at"),
)


@pytest.fixture
def store(huge_spark, tmp_path):
    return Warehouse(huge_spark, str(tmp_path))


def test_merged_table_read_scans_once_and_keeps_false_positive_rows(store, monkeypatch):
    # A Bloom filter this small gives false positives for about half of the retained rows.
    monkeypatch.setattr(sieve, "WORD_NUMBER_BITS", 1)
    seen_at_expr = "if(id % 5 = 0, NULL, make_timestamp(2025, id % 2 + 1, 9, 0, 0, 0, 'UTC')) AS seen_at"
    visits_df = store.spark.range(400, numPartitions=2).selectExpr(
        "nullif(id, 399) AS id", seen_at_expr
    )
    table = store.table(VISITS)
    updates_df = visits_df.where("id < 60")
    base = table.replace(visits_df.union(visits_df))
    merged = merge(table, base, table.stage(base, updates_df), "id")
    shared = merged.for_many_reads()
    actual = Counter()

    scans = capture_scans(store.spark, lambda: actual.update(bag(shared.read())))
    assert sum("visits/data" in scan for scan in scans) == 1
    assert actual == bag(visits_df) + bag(visits_df) - bag(updates_df)
    for partition_filter in (
        isnull("period"),
        col("period") == "2025-02-01",
        lit(False),
    ):
        assert bag(shared.read(partition_filter)) == bag(merged.read(partition_filter))
    assert base.for_many_reads() is base


def test_change_log_is_applied_once_per_build(spark, warehouse, odd_tables):
    domain = PLATFORM.only("dim_customers", "unkeyed_customers", "customers_snapshot")
    sources = Sources(spark, odd_tables).synced()
    scans = capture_scans(
        spark, lambda: build_platform(sources, warehouse, OCTOBER, domain=domain)
    )
    assert (
        sum(
            "customer_changes.parquet" in scan and "change_id" in scan for scan in scans
        )
        == 1
    )
    for name in ("dim_customers", "unkeyed_customers"):
        assert bag(warehouse.read(name)) == bag(PLATFORM.relations(sources)(name))


def test_marts_share_superseded_line_lookup_and_clean_up_scratch_files(
    store, odd_tables
):
    platform = PLATFORM.only(
        *[table.name for table in PLATFORM.tables if table.spec.public], tested=False
    )
    sources = Sources(store.spark, odd_tables)
    scratch_dir = Path(shared_folder(store.spark).removeprefix("file:"))
    build_platform(
        sources, store.area("platform"), JULY, domain=platform.only("fct_sales")
    )
    build_platform(sources.synced(), store.area("platform"), OCTOBER, domain=platform)
    assert store.area("platform").release("fct_sales").retirements
    paths_before = set(scratch_dir.glob("tillhouse/spared-rows-*"))

    def run_and_count_revenue_scans():
        scans = capture_scans(
            store.spark,
            lambda: run_production(sources.synced(), store, OCTOBER, platform=platform),
        )
        return sum(
            "fct_sales/data" in scan and "line_revenue" in scan for scan in scans
        )

    assert run_and_count_revenue_scans() == 4
    assert run_and_count_revenue_scans() == 0
    assert set(scratch_dir.glob("tillhouse/spared-rows-*")) == paths_before
    assert_matches_sql(
        store.area("finance").read("fct_daily_revenue"),
        jobs_sql.DAILY_REVENUE_REFRESH,
        odd_tables,
    )
