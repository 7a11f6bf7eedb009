"""Test each stream across micro-batches with out-of-order and duplicate rows, failures, and late-arriving files."""

import pytest

from tests.support import odd_tables as odd
from tests.support.comparison import assert_matches_sql
from tests.support.rows import item, append_raw_file, order
from tests.support.stops import fail_after_publish, fail_before_publish
from tests.support.work import count_parquet_rows
from tillhouse.plans.queries import fct_daily_revenue
from tillhouse.streaming import queries, sql

# Maps each streaming query to its raw source table and its target table.
STREAMS = {
    "stream_order_items": ("sales_order_changes", "order_item_log"),
    "stream_fct_sales": ("sales_order_changes", "fct_sales"),
    "stream_daily_revenue": ("sales_orders", "fct_daily_revenue"),
    "stream_customer_loyalty": ("sales_orders", "mart_customer_loyalty"),
    "stream_sync_monitor": ("sales_order_changes", "order_sync_monitor"),
    "stream_customer_history": ("customer_changes", "customer_history"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_unaffected_by_batching_failures_and_restarts(
    spark, tmp_path, warehouse, name
):
    source, target = STREAMS[name]
    tables = odd.odd_tables()
    source_rows = tables.pop(source)
    data_dir = odd.write_raw_tables(tmp_path, tables)

    def run_stream():
        return getattr(queries, name)(
            spark, data_dir, warehouse.location, files_per_batch=1
        )

    append_raw_file(tmp_path, source, source_rows[0::3])
    run_stream()
    append_raw_file(tmp_path, source, source_rows[1::3])
    append_raw_file(tmp_path, source, source_rows[2::3])
    with fail_before_publish(target):
        run_stream()
    with fail_after_publish(target):
        run_stream()
    assert_matches_sql(run_stream(), getattr(sql, name.upper()), data_dir)

    final_release = warehouse.release(target)
    run_stream()
    assert warehouse.release(target) == final_release


@pytest.mark.parametrize(
    ("name", "first_load", "make_row", "rows_per_change"),
    [
        (
            "stream_fct_sales",
            "sales_orders",
            lambda n, value: order(n, f"2024-{n % 12 + 1:02d}-10", item(value)),
            1,
        ),
        (
            "stream_customer_history",
            "customers",
            lambda n, value: {"id": n, "city": value},
            2,
        ),
    ],
)
def test_rows_written_scale_with_batch_size_not_table_size(
    large_spark, tmp_path, warehouse, name, first_load, make_row, rows_per_change
):
    source, target = STREAMS[name]
    append_raw_file(tmp_path, first_load, [make_row(n, "old") for n in range(600)])
    for batch in range(6):
        append_raw_file(
            tmp_path,
            source,
            [
                make_row(n, "new") | {"change_id": n}
                for n in range(12 * batch, 12 * batch + 12)
            ],
        )
    result_df = getattr(queries, name)(
        large_spark, str(tmp_path), warehouse.location, files_per_batch=1
    )

    assert_matches_sql(result_df, getattr(sql, name.upper()), tmp_path)
    assert (
        count_parquet_rows(f"{warehouse.location}/{target}/data")
        == 600 + 72 * rows_per_change
    )
    assert count_parquet_rows(f"{warehouse.location}/{target}/retired") == 72


def test_stream_rejects_aggregate_table_from_another_writer(spark, tmp_path, warehouse):
    append_raw_file(tmp_path, "sales_orders", [order(1, "2025-01-01", item("mug"))])
    fct_daily_revenue(spark, str(tmp_path), warehouse.location)
    with pytest.raises(Exception, match="not written by this stream"):
        queries.stream_daily_revenue(spark, str(tmp_path), warehouse.location)
