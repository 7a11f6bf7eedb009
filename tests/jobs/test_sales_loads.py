from collections import Counter
from datetime import date, timedelta

import pytest

from tests.support.rows import at, bag, item, order, raw, collect_rows
from tests.support.stops import fail_before_publish
from tests.support.work import count_parquet_rows, capture_scans
from tillhouse.jobs.domains import configure_platform
from tillhouse.jobs.refresh import refresh_by_day
from tillhouse.jobs.sales_loads import (
    get_high_water_mark,
    load_sales,
    run_scheduled_load,
    upsert_sales,
)
from tillhouse.operators.merge import fold
from tillhouse.plans.finance import FCT_DAILY_REVENUE, daily_revenue
from tillhouse.plans.sales import FCT_SALES, SALES_CHANNEL, build_sales_lines
from tillhouse.tables import ContractViolation, Warehouse

INITIAL_LOAD = [
    order(1, "2025-01-15", item("mug")),
    order(2, "2025-02-15", item("mug")),
    order(3, "2025-03-15", item("mug")),
    order(4, None, item("mug")),
]
INCREMENTAL_LOAD = [
    order(1, "2025-04-01", item("mug", qty=5)),
    order(2, "2025-02-15", item("mug", qty=5)),
    order(3, "2025-03-15", item("mug"), _deleted=True),
    order(5, "2025-03-14", item("mug")),
    order(6, "2025-03-15", item("mug")),
    order(7, None, item("mug")),
    order(8, "2025-03-16", item("mug"), item("mug"), sales_channel="app"),
]
EXPECTED_AFTER_BOTH_LOADS = Counter([(1, 5), (2, 1), (3, 1), (4, 1), (8, 1), (8, 1)])


@pytest.fixture
def lines(spark):
    return lambda orders, *extra_columns: build_sales_lines(
        raw(spark, "sales_order_changes", orders), extra_columns
    )


def collect_order_quantities(release):
    return bag(release.read(), "sales_order_id", "quantity")


def test_incremental_load_selects_only_newer_lines_and_is_idempotent(warehouse, lines):
    first = load_sales(warehouse, lines(INITIAL_LOAD))
    second = load_sales(warehouse, lines(INCREMENTAL_LOAD))
    assert collect_order_quantities(second) == EXPECTED_AFTER_BOTH_LOADS
    assert second.folders()[:-1] == first.folders()
    assert load_sales(warehouse, lines(INCREMENTAL_LOAD)).version == second.version
    assert collect_rows(warehouse.read("repeated_line_keys"), "row_count") == [(2,)]


def test_lookback_loads_late_and_boundary_lines_exactly_once(warehouse, lines):
    load_sales(warehouse, lines(INITIAL_LOAD))
    for _ in range(2):
        release = load_sales(warehouse, lines(INCREMENTAL_LOAD), timedelta(days=20))
        assert collect_order_quantities(release) == EXPECTED_AFTER_BOTH_LOADS + Counter(
            [(5, 1), (6, 1)]
        )


def test_updates_across_all_partitions_rewrite_no_files_and_scan_fact_once(
    large_spark, warehouse
):
    def make_lines(orders):
        return build_sales_lines(raw(large_spark, "sales_orders", orders))

    warehouse = Warehouse(large_spark, warehouse.location)
    first = load_sales(
        warehouse,
        make_lines(
            [order(n, f"2024-{n % 12 + 1:02d}-10", item("mug")) for n in range(240)]
        ),
    )
    updates_df = make_lines(
        [order(n, "2025-01-05", item("mug", qty=2)) for n in range(12)]
    )
    scans = capture_scans(large_spark, lambda: load_sales(warehouse, updates_df))

    fact = warehouse.release("fct_sales")
    assert collect_order_quantities(fact) == Counter(
        (n, 2 if n < 12 else 1) for n in range(240)
    )
    assert fact.folders()[0] == first.folders()[0]
    assert (
        count_parquet_rows(f"{fact.path}/data"),
        count_parquet_rows(f"{fact.path}/retired"),
    ) == (240 + 12, 12)
    (full_scan,) = [
        scan
        for scan in scans
        if first.folders()[0] in scan and "PartitionFilters: []" in scan
    ]
    assert "line_revenue" not in full_scan


def test_high_water_mark_falls_back_when_latest_partition_is_emptied(warehouse, lines):
    upsert_sales(warehouse, lines(INITIAL_LOAD, "line_no"), "first")
    release = upsert_sales(
        warehouse, lines([order(3, "2024-01-01", item("mug"))], "line_no"), "second"
    )
    assert get_high_water_mark(release) == at("2025-02-15").timestamp() * 1_000_000


def test_fact_keeps_partition_grain_of_initial_load(warehouse, lines):
    view = warehouse.table(FCT_DAILY_REVENUE)
    daily_spec = configure_platform(sales_grain="day").models["fct_sales"].spec
    refresh_by_day(
        view, load_sales(warehouse, lines(INITIAL_LOAD), spec=daily_spec), daily_revenue
    )
    fact = load_sales(warehouse, lines(INCREMENTAL_LOAD))
    assert fact.periods() == [
        "2025-01-15",
        "2025-02-15",
        "2025-03-15",
        "2025-03-16",
        "2025-04-01",
    ]
    assert collect_order_quantities(fact) == EXPECTED_AFTER_BOTH_LOADS
    assert bag(refresh_by_day(view, fact, daily_revenue).read()) == bag(
        daily_revenue(fact.read())
    )


def test_high_water_mark_defaults_to_1900_when_all_dates_are_null(warehouse, lines):
    load_sales(warehouse, lines([order(1, None, item("mug"))]))
    release = load_sales(
        warehouse,
        lines(
            [order(2, "1900-01-01", item("mug")), order(3, "1900-01-02", item("mug"))]
        ),
    )
    assert collect_order_quantities(release) == Counter([(1, 1), (3, 1)])


def test_stores_and_merges_extreme_dates(warehouse, lines):
    times = ["0001-01-01T00:00:00+14:00", "1582-10-10", "99999999999"]
    load_sales(
        warehouse,
        lines(
            [order(order_id, time, item("mug")) for order_id, time in enumerate(times)]
        ),
    )
    for time, quantity in (("9999-12-31T23:00:00-05:00", 2), ("9999-12-31", 3)):
        release = load_sales(
            warehouse, lines([order(0, time, item("mug", qty=quantity))])
        )
        assert collect_order_quantities(release) == Counter([(0, 2), (1, 1), (2, 1)])


def test_new_column_is_rejected_until_declared_in_spec(warehouse, lines):
    first = load_sales(warehouse, lines(INITIAL_LOAD))
    with pytest.raises(ContractViolation, match="sales_channel"):
        load_sales(warehouse, lines(INCREMENTAL_LOAD, "sales_channel"))
    assert warehouse.release("fct_sales") == first
    evolved = load_sales(
        warehouse,
        lines(INCREMENTAL_LOAD, "sales_channel"),
        spec=FCT_SALES.adding(SALES_CHANNEL),
    )
    assert bag(evolved.read(), "sales_channel") == Counter({(None,): 4, ("app",): 2})


def test_upsert_deduplicates_by_key_regardless_of_date(warehouse, lines):
    upsert_sales(warehouse, lines(INITIAL_LOAD, "line_no"), "first")
    corrections = [
        order(
            1, None, item("mug", 1.0, None), item("mug", 2.0, 3), item("mug", 3.0, 3)
        ),
        order(4, "2020-01-01", item("mug", 4.0, 2)),
        order(9, "2020-01-01", item("mug", 5.0, 2), order_number="N4"),
    ]
    expected = Counter(
        [(1, 2.0, None), (2, 1.0, at("2025-02-15")), (3, 1.0, at("2025-03-15"))]
    )
    expected[9, 5.0, at("2020-01-01")] = 1
    with fail_before_publish("fct_sales"):
        upsert_sales(warehouse, lines(corrections, "line_no"), "second")
    for batch, batch_name in (
        (corrections, "second"),
        ([], "empty"),
        (corrections, "second"),
    ):
        merged = upsert_sales(warehouse, lines(batch, "line_no"), batch_name)
        assert (
            bag(merged.read(), "sales_order_id", "unit_price", "order_datetime")
            == expected
        )
    assert bag(warehouse.read("surplus_sales_lines"), "unit_price") == Counter(
        [(1.0,), (3.0,), (4.0,)]
    )


def test_surplus_lines_are_recorded_once_across_batch_name_reuse_and_replay(
    warehouse, lines
):
    first_batch = [order(1, None, item("mug", None, 2), item("mug", None, 1))]
    second_batch = [
        *first_batch,
        order(2, "2025-01-01", item("jug", 7.0, 1), item("jug", 8.0, 1)),
    ]
    for batch in (first_batch, second_batch, second_batch):
        upsert_sales(warehouse, lines(batch, "line_no"), "changes")
    assert bag(
        warehouse.read("surplus_sales_lines"), "sales_order_id", "unit_price"
    ) == Counter([(1, None), (2, 8.0)])


def test_each_load_reports_duplicate_keys_once(warehouse, lines):
    load_sales(
        warehouse,
        lines([order(9, "2025-01-01", item("jug"), item("jug"), item("jug"))]),
    )
    with fail_before_publish("fct_sales"):
        load_sales(warehouse, lines(INCREMENTAL_LOAD))
    load_sales(warehouse, lines(INCREMENTAL_LOAD))
    assert bag(
        warehouse.read("repeated_line_keys"), "fact_release", "row_count"
    ) == Counter([(1, 3), (2, 2)])


@pytest.mark.parametrize("stopped_at", ["fct_sales", "sales_load_log"])
def test_retrying_failed_scheduled_load_is_idempotent(warehouse, lines, stopped_at):
    july, august = at("2025-07-01"), at("2025-08-01")
    run_scheduled_load(warehouse, lines(INITIAL_LOAD), july)
    high_water_mark = get_high_water_mark(warehouse.release("fct_sales"))
    with fail_before_publish(stopped_at):
        run_scheduled_load(warehouse, lines(INCREMENTAL_LOAD), august)
    assert (get_high_water_mark(warehouse.release("fct_sales")) == high_water_mark) == (
        stopped_at == "fct_sales"
    )

    for _ in range(2):
        run_log = run_scheduled_load(warehouse, lines(INCREMENTAL_LOAD), august)
        assert bag(run_log.read()) == Counter(
            [(july, None, 4, 0, 4, 4.0), (august, at("2025-03-15"), 3, 1, 6, 10.0)]
        )
    assert (
        collect_order_quantities(warehouse.release("fct_sales"))
        == EXPECTED_AFTER_BOTH_LOADS
    )


def test_refresh_reads_only_changed_dates_and_drops_empty_dates(warehouse, lines):
    view = warehouse.table(FCT_DAILY_REVENUE)
    order_ids_read = []

    def daily_revenue_spy(sales_df):
        order_ids_read.append({row.sales_order_id for row in sales_df.collect()})
        return daily_revenue(sales_df)

    refresh_by_day(view, load_sales(warehouse, lines(INITIAL_LOAD)), daily_revenue_spy)
    fact = load_sales(warehouse, lines(INCREMENTAL_LOAD))
    refreshed = refresh_by_day(view, fact, daily_revenue_spy)
    assert bag(refreshed.read()) == bag(daily_revenue(fact.read()))
    assert (date(2025, 1, 15),) not in bag(refreshed.read(), "order_date")
    assert refresh_by_day(view, fact, daily_revenue_spy) == refreshed
    assert order_ids_read == [{1, 2, 3, 4}, {1, 8}]


def test_refresh_handles_null_dates_missed_loads_and_compaction(warehouse, lines):
    view = warehouse.table(FCT_DAILY_REVENUE)
    refresh_by_day(
        view,
        upsert_sales(warehouse, lines(INITIAL_LOAD, "line_no"), "first"),
        daily_revenue,
    )
    for updated_order in (
        order(4, "2025-01-15", item("mug")),
        order(2, "2025-02-16", item("mug")),
    ):
        fact = upsert_sales(warehouse, lines([updated_order], "line_no"), "later")
    expected = Counter(
        [(date(2025, 1, 15), 2), (date(2025, 2, 16), 1), (date(2025, 3, 15), 1)]
    )
    for release in (fact, fold(warehouse.table(FCT_SALES))):
        assert (
            bag(
                refresh_by_day(view, release, daily_revenue).read(),
                "order_date",
                "order_count",
            )
            == expected
        )
