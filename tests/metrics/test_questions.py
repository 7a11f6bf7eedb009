from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support.rows import bag, create_df, item, order, raw, collect_rows
from tests.support.work import capture_exchanges, count_parquet_rows
from tillhouse import scratch, sizes
from tillhouse.functions.time import GRAINS
from tillhouse.metrics import MetricQuestion, periods
from tillhouse.plans.sales import build_sales_lines


@pytest.fixture(scope="module")
def sales(spark):
    orders = [
        order(
            1,
            "2024-12-31T23:59:59",
            item("mug", 10.0, 1),
            item("tea", 2.0, 5),
            customer_id="A",
        ),
        order(2, "2025-01-01", item("mug", 10.0, 3), customer_id="A"),
        order(
            3, "2025-01-28", item("mug", 10.0, 5), customer_id="B", order_number="N2"
        ),
        order(
            4,
            "2025-01-29",
            item("tea", 2.0, 1),
            customer_id="stranger",
            order_number=None,
        ),
        order(5, None, item("tea", 2.0, 4), customer_id=None),
    ]
    return build_sales_lines(raw(spark, "sales_orders", orders))


@pytest.fixture(scope="module")
def customers(spark):
    schema = "customer_business_key string, region string, loyalty_segment string"
    return create_df(spark, schema, [("A", "North", "plus"), ("B", "South", None)])


@pytest.mark.parametrize(
    "mistake",
    [
        {"metrics": ["profit"]},
        {"by": ["customer__city"]},
        {"where": {"colour": ["red"]}},
        {"grain": "hour"},
    ],
)
def test_rejects_unknown_names_and_sub_daily_grains(mistake):
    with pytest.raises(ValueError, match="choose from"):
        MetricQuestion(**mistake)


def test_ratio_metrics_are_computed_from_totals(sales):
    assert collect_rows(MetricQuestion().answer(sales)) == [
        (110.0, 19, 3, 3, 110 / 3, 110 / 3)
    ]


def test_grouping_by_customer_dimension_keeps_unmatched_sales_lines(sales, customers):
    revenue_df = MetricQuestion(["total_revenue"], by=["customer__region"]).answer(
        sales, customers
    )
    assert bag(revenue_df) == Counter([("North", 50.0), ("South", 50.0), (None, 10.0)])
    order_counts_df = MetricQuestion(["total_orders"], by=["customer__region"]).answer(
        sales, customers
    )
    assert bag(order_counts_df) == Counter([("North", 2), ("South", 1), (None, 1)])


@pytest.mark.parametrize(
    ("filters", "revenue"),
    [
        ({"since": date(2025, 1, 1), "until": date(2025, 1, 29)}, 80.0),
        ({"where": {"customer__region": ["North", None]}}, 60.0),
        (
            {"where": {"customer__loyalty_segment": [None]}, "since": date(2025, 1, 1)},
            52.0,
        ),
        ({"where": {"order_date": [date(2024, 1, 1)]}, "grain": "year"}, 20.0),
        ({"where": {"customer__region": []}}, None),
    ],
)
def test_filters_on_time_and_dimensions(sales, customers, filters, revenue):
    assert collect_rows(
        MetricQuestion(["total_revenue"], **filters).answer(sales, customers)
    ) == [(revenue,)]


def test_rejects_missing_customer_dimension_or_duplicate_keys(sales, customers):
    query = MetricQuestion(by=["customer__region"])
    with pytest.raises(ValueError, match="needs the customer dimension"):
        query.answer(sales)
    with pytest.raises(SparkRuntimeException, match="repeats the key"):
        query.answer(sales, customers.unionAll(customers)).collect()


def test_aggregate_by_grain_matches_per_grain_queries(sales, customers):
    query = MetricQuestion(by=["customer__loyalty_segment"])
    expected = Counter(
        (grain, *row)
        for grain in GRAINS
        for row in collect_rows(
            replace(query, by=["order_date", *query.by], grain=grain).answer(
                sales, customers
            )
        )
    )
    assert bag(periods.aggregate_by_grain(query, sales, customers)) == expected


def test_trailing_window_counts_distinct_values_until_they_expire(sales):
    result_df = periods.aggregate_trailing_window(
        MetricQuestion(["total_revenue", "total_orders", "total_customers"]),
        sales,
        days=28,
    )
    assert sorted(collect_rows(result_df)) == [
        (date(2024, 12, 31), 20.0, 1, 1),
        (date(2025, 1, 1), 50.0, 2, 1),
        (date(2025, 1, 28), 80.0, 1, 2),
        (date(2025, 1, 29), 52.0, 1, 2),
    ]


def test_scales_shuffle_partitions_with_fact_size_and_materializes_only_the_result(
    huge_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizes, "SOURCE_BYTES_PER_TASK", 1_000)
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    sales_df = huge_spark.range(3_000, numPartitions=2).selectExpr(
        "string(id DIV 2) AS order_number",
        "if(id < 1500, 'A', string(id % 5)) AS customer_id",
        "timestamp_seconds(id - 1000) AS order_datetime",
        "2L AS quantity",
    )
    customers_df = create_df(
        huge_spark, "customer_business_key string, region string", [("A", "North")]
    )
    query = MetricQuestion(
        ["total_units", "total_orders", "total_customers"],
        by=["customer__region", "order_date"],
    )
    results = []
    exchanges = capture_exchanges(
        huge_spark, lambda: results.append(bag(query.answer(sales_df, customers_df)))
    )

    previous_date = date(1969, 12, 31)
    epoch_date = date(1970, 1, 1)
    expected = [
        ("North", previous_date, 2_000, 500, 1),
        ("North", epoch_date, 1_000, 250, 1),
        (None, epoch_date, 3_000, 750, 5),
    ]
    assert results == [Counter(expected)]
    order_exchanges = [exchange for exchange in exchanges if "order_number" in exchange]
    assert order_exchanges and all(", 24)" in exchange for exchange in order_exchanges)
    assert count_parquet_rows(str(tmp_path)) == len(expected)
    assert huge_spark.conf.get("spark.sql.shuffle.partitions") == "8"
