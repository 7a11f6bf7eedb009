from collections import Counter
from datetime import timedelta

import pytest

from tests.support.comparison import run_reference_sql
from tests.support.rows import at, bag, create_df, item, order, raw, collect_rows
from tillhouse.plans import sql as plans_sql
from tillhouse.plans.staging import stg_sales_orders
from tillhouse.quality import queries
from tillhouse.quality.duplicates import find_resent_orders
from tillhouse.quality.freshness import freshness
from tillhouse.quality.lateness import lookback_coverage
from tillhouse.quality.rules import (
    AcceptedRange,
    AcceptedValues,
    BusinessRule,
    NotNull,
    Relationship,
    Unique,
    run_tests,
)


def test_run_tests_counts_failures_for_each_test_type(spark):
    child_rows = [
        (1, "a", 0),
        (1, "a", 5),
        (1, "A", 10),
        (2, None, 11),
        (2, None, -1),
        (None, "", None),
        (None, "a", 5),
    ]
    models = {
        "child": create_df(spark, "key int, kind string, size int", child_rows),
        "parent": create_df(spark, "id bigint", [(2,), (2,), (None,), (7,)]),
    }
    expected = {
        NotNull("child", "key"): 2,
        Unique("child", "key"): 2,
        Unique("child", "kind", together_with=("key",)): 1,
        Relationship("child", "key", "parent", "id"): 3,
        AcceptedValues("child", "kind", ("a",)): 2,
        AcceptedRange("child", "size", 0, 10): 2,
        AcceptedRange("child", "key", low=1, inclusive=False, severity="warn"): 3,
        AcceptedRange("parent", "id", high=7): 0,
        BusinessRule("child", "*", "size_within_key", "size > key"): 3,
    }
    assert bag(run_tests(list(expected), models.get)) == Counter(
        (test.model, test.column, test.name, failures, failures == 0, test.severity)
        for test, failures in expected.items()
    )


def test_accepted_statuses_and_range_bounds_are_configurable(spark, odd_tables):
    invalid_statuses = bag(
        queries.check_accepted_values(spark, odd_tables, order_statuses=["lost"]),
        "status",
    )
    assert ("completed",) in invalid_statuses and ("lost",) not in invalid_statuses
    out_of_range_df = queries.check_amount_range(
        spark, odd_tables, low=0, high=800, inclusive=False
    )
    assert {
        float(amount) for (amount,) in collect_rows(out_of_range_df, "order_amount")
    } == {-3.1, 0, 800, 1e16}


@pytest.mark.parametrize(
    ("age", "status"),
    [
        (timedelta(hours=-1), "pass"),
        (timedelta(hours=12), "pass"),
        (timedelta(hours=12, microseconds=1), "warn"),
        (timedelta(hours=24), "warn"),
        (timedelta(hours=24, microseconds=1), "error"),
    ],
)
def test_freshness_thresholds_are_exclusive(spark, age, status):
    now = at("2025-07-01")
    loads_df = create_df(
        spark, "source_table string, max_loaded_at timestamp", [("orders", now - age)]
    )
    assert collect_rows(freshness(loads_df, now), "age_seconds", "status") == [
        (age.total_seconds(), status)
    ]


def test_resent_orders_must_match_on_more_than_order_number(spark):
    items = [item("mug", 4.0, 2), item("tea", None)]
    orders = [
        order(order_id, "2025-03-09T12:00:00", *items, order_number="N")
        for order_id in (5, 3)
    ]
    orders += [
        order(7, "1741521600", *items, order_number="N"),
        order(8, "1741521600", items[0], order_number="N"),
    ]
    resent_df = find_resent_orders(stg_sales_orders(raw(spark, "sales_orders", orders)))
    assert bag(resent_df) == Counter([(5, 3, "N", 2, 8.0), (7, 3, "N", 2, 8.0)])


def test_longer_lookback_misses_fewer_changes(spark):
    arrivals = [
        ("2025-07-01", "2025-07-01"),
        ("2025-07-01", "2025-07-02"),
        ("2025-06-29", "2025-07-02"),
    ]
    changes = [
        order(change_id, ordered_at, change_id=change_id, _synced_at=at(synced_at))
        for change_id, (ordered_at, synced_at) in enumerate(
            [*arrivals, (None, "2025-07-03")]
        )
    ]
    coverage_df = lookback_coverage(
        stg_sales_orders(raw(spark, "sales_orders", [order(9, "2025-06-30")])),
        stg_sales_orders(
            raw(spark, "sales_order_changes", changes + changes[:1]),
            carry=["change_id"],
        ),
        [0, 48, 49],
    )
    assert collect_rows(coverage_df) == [
        (0, 3, 4, 0.25),
        (48, 2, 4, 0.5),
        (49, 1, 4, 0.75),
    ]


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables", "empty_tables"])
def test_table_profile_matches_reference_statistics(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    profiles = queries.published_table_profile(spark, data_dir).toArrow().to_pylist()
    table_names = {profile["table_name"] for profile in profiles}
    reference_tables = {
        name: run_reference_sql(getattr(plans_sql, name.upper()), data_dir).to_pydict()
        for name in table_names
    }
    assert len(profiles) == sum(map(len, reference_tables.values())) == 32

    for profile in profiles:
        all_values = reference_tables[profile["table_name"]][profile["column_name"]]
        non_nulls = [value for value in all_values if value is not None]
        assert (profile["row_count"], profile["null_count"]) == (
            len(all_values),
            len(all_values) - len(non_nulls),
        )
        assert profile["approx_distinct"] == pytest.approx(
            len(set(non_nulls)), rel=0.04
        )
        if non_nulls and not isinstance(non_nulls[0], bool):
            metric = {"str": "length", "datetime": "time"}.get(
                type(non_nulls[0]).__name__, "number"
            )
            metric_values = (
                non_nulls
                if metric == "time"
                else list(map(len if metric == "length" else float, non_nulls))
            )
            assert (profile[f"min_{metric}"], profile[f"max_{metric}"]) == (
                min(metric_values),
                max(metric_values),
            )
