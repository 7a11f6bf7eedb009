"""Compare each query that has reference SQL against that SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.comparison import assert_same_table, run_reference_sql
from tillhouse.cli import discover_queries
from tillhouse.jobs import sql as jobs_sql
from tillhouse.metrics import sql as metrics_sql
from tillhouse.plans import sql as plans_sql
from tillhouse.quality import sql as quality_sql
from tillhouse.reports import sql as reports_sql
from tillhouse.streaming import sql as streaming_sql

QUERIES = discover_queries()

REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in (
        plans_sql,
        jobs_sql,
        quality_sql,
        metrics_sql,
        reports_sql,
        streaming_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}

# Approximations, ML models and free-text output. These are tested separately, by brute force or on held-out data.
QUERIES_WITHOUT_SQL = {
    "approx_basket_quantiles",
    "approx_distinct_metrics",
    "approx_rfm_scores",
    "b2b_cancel_return_risk",
    "catalog_build",
    "daily_revenue_forecast",
    "product_recommendations",
    "published_table_docs",
    "published_table_profile",
    "repeat_purchase_model",
    "rfm_clusters",
}


@pytest.fixture(scope="module")
def inputs(spark, large_spark, small_tables, odd_tables, empty_tables):
    return {
        "sample": (spark, small_tables),
        "odd": (large_spark, odd_tables),
        "empty": (spark, empty_tables),
    }


@pytest.fixture(scope="module")
def results(request, inputs):
    """Run the selected test cases concurrently, since a single query would leave most cores idle."""
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    cases = [(params["name"], params["tables"]) for params in selected]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(
            lambda name, tables: QUERIES[name](*inputs[tables]).toArrow(), *case
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query_matches_its_sql(name, tables, inputs, results):
    _, data_dir = inputs[tables]
    assert_same_table(
        results[name, tables].result(), run_reference_sql(REFERENCE_SQL[name], data_dir)
    )


def test_every_query_has_reference_sql_or_is_exempt():
    assert QUERIES.keys() - REFERENCE_SQL.keys() == QUERIES_WITHOUT_SQL
