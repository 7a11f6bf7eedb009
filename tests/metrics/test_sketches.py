import math

import pytest

from tests.support.comparison import run_reference_sql
from tests.support.rows import bag, collect_rows
from tillhouse.metrics import queries, sketches
from tillhouse.metrics.sql import LINES_WITH_ANY_CUSTOMER, SIX_METRICS
from tillhouse.plans.customers import get_current_customers
from tillhouse.plans.sales import load_sales_lines
from tillhouse.plans.sql import FCT_SALES, utc_period
from tillhouse.sources import Sources


@pytest.fixture(params=["large_tables", "odd_tables", "empty_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_order_and_customer_counts_are_within_tolerance(spark, data_dir):
    sql = " UNION ALL ".join(
        f"""SELECT '{grain}' AS grain, {utc_period(grain, "order_datetime")} AS start, region, {SIX_METRICS}
        FROM {LINES_WITH_ANY_CUSTOMER} WHERE order_datetime IS NOT NULL GROUP BY ALL"""
        for grain in ("week", "month", "year")
    )
    exact_metrics = {
        (row["grain"], row["start"], row["region"]): row
        for row in run_reference_sql(sql, data_dir).to_pylist()
    }
    for *key, revenue, order_count, customer_count in collect_rows(
        queries.approx_distinct_metrics(spark, data_dir)
    ):
        expected = exact_metrics.pop(tuple(key))
        assert revenue == pytest.approx(expected["total_revenue"])
        assert order_count == pytest.approx(expected["total_orders"], rel=0.05, abs=2)
        assert customer_count == pytest.approx(
            expected["total_customers"], rel=0.05, abs=2
        )
    assert not exact_metrics


def test_duplicate_sales_lines_do_not_change_distinct_estimates(spark, large_tables):
    sources = Sources(spark, large_tables)
    sales_df = load_sales_lines(sources)
    customers_df = get_current_customers(sources)
    baseline, with_duplicates = (
        bag(
            sketches.estimate_by_grain(
                sketches.build_daily_sketches(df, customers_df)
            ).drop("total_revenue")
        )
        for df in (sales_df, sales_df.unionAll(sales_df).repartition(5))
    )
    assert baseline == with_duplicates


def test_approx_basket_quantiles_are_within_rank_error(spark, data_dir):
    sql = f"""
        SELECT month, list(value ORDER BY value) AS values FROM (
            SELECT {utc_period("month", "order_datetime")} AS month, sum(line_revenue) AS value FROM ({FCT_SALES})
            WHERE month IS NOT NULL AND order_number IS NOT NULL AND isfinite(line_revenue)
            GROUP BY month, order_number)
        GROUP BY month"""
    values_by_month = {
        row["month"]: row["values"]
        for row in run_reference_sql(sql, data_dir).to_pylist()
    }
    for month, count, *estimates in collect_rows(
        queries.approx_basket_quantiles(spark, data_dir)
    ):
        values = values_by_month.pop(month)
        assert count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            lower_bound = values[max(math.floor((quantile - 0.005) * count), 1) - 1]
            upper_bound = values[min(math.ceil((quantile + 0.005) * count), count - 1)]
            assert lower_bound - 0.01 <= estimate <= upper_bound + 0.01
    assert not values_by_month
