"""Small updates to a large sales fact table must not shuffle the whole table. All order lines are synthetic."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.support.rows import at, bag, item, append_raw_file, order, raw, collect_rows
from tests.support.work import measure_shuffle_writes
from tillhouse.jobs.build import TEST_RESULTS, Domain, BuildContext, Table, build
from tillhouse.jobs.published import Published
from tillhouse.jobs.sales_loads import load_sales, run_scheduled_load, upsert_sales
from tillhouse.operators.merge import merge
from tillhouse.plans.sales import FCT_SALES, LINE_KEY, SALES_CHANNEL, fct_sales
from tillhouse.quality.rules import Unique
from tillhouse.session import with_settings
from tillhouse.sources import Sources
from tillhouse.streaming.sales import apply_order_changes
from tillhouse.tables import Warehouse
from tillhouse.tables.store import CONCURRENT_WRITER_CONF

LINE_COUNT = 12_000


def lines(spark, count=LINE_COUNT, year=2024, quantity=1):
    items_df = spark.range(count, numPartitions=2).selectExpr(
        "id AS sales_order_id",
        "concat('N', id) AS order_number",
        *[f"'mug' AS {name}" for name in ("customer_id", "product_id", "product_name")],
        f"make_timestamp({year}, id % 3 + 1, 15, 0, 0, 0, 'UTC') AS order_datetime",
        "1D AS unit_price",
        f"{quantity}L AS quantity",
        f"{quantity}D AS line_revenue",
    )
    return fct_sales(items_df)


@pytest.fixture
def store(huge_spark, tmp_path):
    return Warehouse(huge_spark, str(tmp_path))


@pytest.fixture
def fact(store):
    table = store.table(FCT_SALES)
    table.replace(lines(store.spark))
    return table


@pytest.fixture
def edits(huge_spark):
    return lines(huge_spark, 30, year=2025, quantity=2)


def test_upsert_shuffles_full_rows_only_for_duplicate_keys(store, edits):
    incoming_df = lines(store.spark).union(edits).withColumn("line_no", lit(1))
    assert (
        measure_shuffle_writes(
            store.spark, lambda: upsert_sales(store, incoming_df, "first")
        ).size
        < 30 * LINE_COUNT
    )
    assert bag(store.read("fct_sales"), "quantity") == Counter(
        {(1,): LINE_COUNT - 30, (2,): 30}
    )
    assert bag(store.read("surplus_sales_lines"), "quantity") == Counter({(1,): 30})


def test_scheduled_load_does_not_shuffle_existing_keys(store, fact):
    new_df = lines(store.spark, LINE_COUNT + 30, year=2025).where(
        col("sales_order_id") >= LINE_COUNT
    )
    assert (
        measure_shuffle_writes(
            store.spark, lambda: run_scheduled_load(store, new_df, at("2025-07-01"))
        ).rows
        < LINE_COUNT / 4
    )
    assert collect_rows(
        store.read("sales_load_log"), "selected_lines", "stored_lines"
    ) == [(30, LINE_COUNT + 30)]


def test_read_after_lookback_load_shuffles_only_superseded_lines(store, fact):
    late_df = lines(store.spark, 30, quantity=2)
    actual = Counter()
    merged = load_sales(store, late_df, timedelta(days=7))
    assert (
        measure_shuffle_writes(
            store.spark, lambda: actual.update(bag(merged.read(), "quantity"))
        ).rows
        < LINE_COUNT / 4
    )
    assert actual == Counter({(1,): LINE_COUNT - 10, (2,): 10})


def test_cdc_batch_does_not_shuffle_fact_table(store, fact):
    changes = [
        order(1, None, item("mug", qty=2), change_id=1),
        order(2, None, change_id=2, _deleted=True),
    ]
    batch_df = raw(store.spark, "sales_order_changes", changes)
    assert (
        measure_shuffle_writes(
            store.spark, lambda: apply_order_changes(store, batch_df)
        ).rows
        < LINE_COUNT / 4
    )
    assert bag(fact.latest().read(), "quantity") == Counter(
        {(1,): LINE_COUNT - 2, (2,): 1}
    )


def test_full_load_writes_monthly_partitions_without_shuffle(store):
    table = store.table(FCT_SALES)
    assert (
        measure_shuffle_writes(
            store.spark, lambda: table.replace(lines(store.spark))
        ).rows
        == 0
    )
    assert table.latest().periods() == ["2024-01-01", "2024-02-01", "2024-03-01"]
    assert bag(table.latest().read()) == bag(lines(store.spark))
    key_field = store.spark.read.parquet(*table.latest().folders()).schema[LINE_KEY]
    assert key_field.metadata["comment"] == FCT_SALES.field(LINE_KEY).description


def test_write_conf_extends_session_conf_without_leaking_to_other_jobs(huge_spark):
    (conf_key,) = CONCURRENT_WRITER_CONF
    with with_settings(huge_spark.range(2), CONCURRENT_WRITER_CONF) as df:
        assert collect_rows(df) == [(0,), (1,)]
        assert (
            df.sparkSession.conf.getAll
            == huge_spark.conf.getAll | CONCURRENT_WRITER_CONF
        )
        assert huge_spark.conf.get(conf_key, None) is None
    assert huge_spark.sql("SHOW VIEWS IN global_temp LIKE 'rows_*'").isEmpty()


def test_fact_build_with_uniqueness_check_shuffles_only_key_hashes(store, fact):
    copy_model = Table(FCT_SALES, lambda: fact.latest().read(), ())
    domain = Domain("copies", (), (copy_model,), (Unique("fct_sales", LINE_KEY),))
    area = store.area("copies")
    context = BuildContext(Published(store), area, at("2025-07-01"))
    assert (
        measure_shuffle_writes(store.spark, lambda: build(domain, context)).size
        < 30 * LINE_COUNT
    )
    assert collect_rows(area.read(TEST_RESULTS.name), "failures") == [(0,)]


def test_date_range_read_of_merged_fact_does_not_shuffle_selected_partitions(
    store, fact, edits
):
    base, actual = fact.latest(), Counter()
    merged = merge(fact, base, fact.stage(base, edits), LINE_KEY)
    date_range_df = merged.read_between(
        at("2024-03-01").date(), at("2025-02-01").date()
    )
    assert (
        measure_shuffle_writes(
            store.spark, lambda: actual.update(bag(date_range_df, "quantity"))
        ).rows
        < LINE_COUNT / 12
    )
    assert actual == Counter({(1,): LINE_COUNT // 3 - 10, (2,): 10})


def test_hashed_keys_compress_below_their_hex_length(store):
    with_channel_df = lines(store.spark).withColumns(
        {"sales_channel": lit("web"), "order_number": lit("N")}
    )
    release = store.table(FCT_SALES.adding(SALES_CHANNEL)).replace(with_channel_df)
    assert (
        sum(file.stat().st_size for file in Path(release.path).rglob("*.parquet"))
        < 28 * LINE_COUNT
    )


def test_incremental_load_shuffle_is_proportional_to_new_lines(store, fact, edits):
    assert (
        measure_shuffle_writes(
            store.spark, lambda: load_sales(store, edits.union(edits))
        ).rows
        < LINE_COUNT / 4
    )
    assert bag(fact.latest().read(), "quantity") == Counter(
        {(1,): LINE_COUNT - 30, (2,): 60}
    )
    assert bag(store.read("repeated_line_keys"), "row_count") == Counter({(2,): 30})


def test_large_cdc_batch_does_not_shuffle_full_orders_or_lines(store, tmp_path):
    def make_change(order_id, change_id, quantity):
        items = [item(f"{order_id}-{n}", qty=quantity) for n in range(40)]
        return order(
            order_id, f"2024-0{order_id % 3 + 1}-15", *items, change_id=change_id
        )

    updates = [make_change(0, 900, 2), make_change(0, 900, 2), make_change(1, 1, 9)]
    append_raw_file(
        tmp_path / "landing",
        "sales_order_changes",
        [make_change(n, 10 + n, 1) for n in range(LINE_COUNT // 40)] + updates,
    )
    batch_df = Sources(store.spark, str(tmp_path / "landing")).read(
        "sales_order_changes"
    )
    assert (
        measure_shuffle_writes(
            store.spark, lambda: apply_order_changes(store, batch_df)
        ).size
        < 3 * LINE_COUNT
    )
    assert bag(store.read("fct_sales"), "quantity") == Counter(
        {(1,): LINE_COUNT - 40, (2,): 40}
    )

    stale_duplicate_and_new = [
        make_change(0, 899, 9),
        make_change(1, 11, 9),
        make_change(2, 901, 3),
    ]
    apply_order_changes(
        store, raw(store.spark, "sales_order_changes", stale_duplicate_and_new)
    )
    assert bag(store.read("fct_sales"), "quantity") == Counter(
        {(1,): LINE_COUNT - 80, (2,): 40, (3,): 40}
    )
