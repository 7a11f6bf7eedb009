"""Test each model on held-out data, against a simple baseline, and on edge-case data with little signal."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support.comparison import assert_matches_sql, run_reference_sql
from tests.support.rows import create_df, collect_rows
from tillhouse.defaults import FORECAST_START, TRAINING_CUTOFF
from tillhouse.functions.time import timestamp_literal
from tillhouse.learning import queries
from tillhouse.learning.forecast import forecast_revenue
from tillhouse.learning.order_risk import predict_cancel_return_risk
from tillhouse.learning.recommendations import recommend_products
from tillhouse.learning.retention import repeat_purchase
from tillhouse.plans.business import build_business_orders
from tillhouse.plans.customers import get_customer_keys
from tillhouse.plans.sales import load_sales_lines
from tillhouse.plans.sql import FCT_DAILY_REVENUE, FCT_ORDERS, utc_date
from tillhouse.reports.sql import KNOWN_CUSTOMERS_LINES, MART_CUSTOMER_RFM
from tillhouse.sources import Sources

DAYS_BEFORE_CUTOFF = f"(DATE '{TRAINING_CUTOFF}' - {utc_date('order_datetime')})"


@pytest.fixture(params=["medium_tables", "large_tables", "odd_tables", "empty_tables"])
def tables(request):
    """Return a directory of raw tables and whether it has enough signal to evaluate model quality."""
    return request.getfixturevalue(request.param), request.param in (
        "medium_tables",
        "large_tables",
    )


def area_under_curve(scores, labels):
    scores, labels = np.array(scores, dtype=float), np.array(labels)
    negative_scores = np.sort(scores[~labels])
    n_below, n_at_or_below = (
        np.searchsorted(negative_scores, scores[labels], side)
        for side in ("left", "right")
    )
    return (n_below + n_at_or_below).mean() / 2 / len(negative_scores)


def test_rfm_clusters_are_compact_and_report_centroid_distances(spark, tables):
    data_dir, has_signal = tables
    clustered_df = queries.rfm_clusters(spark, data_dir)
    expected_sql = f"SELECT * EXCLUDE (r_score, f_score, m_score) FROM ({MART_CUSTOMER_RFM}) WHERE recency_days IS NOT NULL"
    assert_matches_sql(
        clustered_df.drop("cluster_id", "distance"), expected_sql, data_dir
    )

    rows = np.array(
        collect_rows(clustered_df.drop("customer_business_key")), dtype=float
    )
    if not len(rows):
        return
    log_features = np.log1p(np.maximum(rows[:, :3], 0))
    labels = rows[:, 3].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(5))
    distances = np.stack(
        [
            np.linalg.norm(points - points[labels == n].mean(axis=0), axis=1)
            for n in range(5)
        ],
        axis=1,
    )
    assigned_distances = distances[np.arange(len(points)), labels]
    assert rows[:, 4] == pytest.approx(assigned_distances, abs=1e-6)
    if has_signal:
        assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
        assert (assigned_distances**2).sum() <= 0.4 * (points**2).sum()


def test_repeat_purchase_model_matches_or_beats_recency_baseline(spark, tables):
    data_dir, has_signal = tables
    predictions_df = queries.repeat_purchase_model(spark, data_dir)
    expected_sql = f"""
        SELECT customer_business_key, (min(age) FILTER (age > 0))::INTEGER AS recency_days,
            count(DISTINCT order_number) FILTER (age > 0) AS frequency, bool_or(age BETWEEN -89 AND 0) AS bought_again
        FROM (SELECT *, {DAYS_BEFORE_CUTOFF} AS age FROM {KNOWN_CUSTOMERS_LINES})
        GROUP BY ALL HAVING recency_days IS NOT NULL"""
    assert_matches_sql(predictions_df.drop("probability"), expected_sql, data_dir)

    rows = predictions_df.toArrow()
    probabilities, labels, recency = (
        rows[name].to_numpy()
        for name in ("probability", "bought_again", "recency_days")
    )
    assert ((probabilities >= 0) & (probabilities <= 1)).all()
    if has_signal:
        assert area_under_curve(probabilities, labels) >= area_under_curve(
            -recency, labels
        )
        assert ((probabilities - labels) ** 2).mean() < 0.25


def test_cancel_return_risk_matches_or_beats_order_amount_baseline(spark, tables):
    data_dir, has_signal = tables
    predictions_df = queries.b2b_cancel_return_risk(spark, data_dir)
    orders_sql = f"""
        SELECT order_id, ret_customer_id, order_amount, is_cancelled OR is_returned AS is_lost FROM ({FCT_ORDERS})"""
    is_scored = f"{utc_date('created_at')} >= DATE '{TRAINING_CUTOFF}'"
    assert_matches_sql(
        predictions_df.drop("probability"), f"{orders_sql} WHERE {is_scored}", data_dir
    )

    rows = predictions_df.toArrow().to_pydict()
    assert all(0 <= probability <= 1 for probability in rows["probability"])
    if has_signal:
        amounts = [
            -math.inf if amount is None else amount for amount in rows["order_amount"]
        ]
        assert area_under_curve(
            rows["probability"], rows["is_lost"]
        ) >= area_under_curve(amounts, rows["is_lost"])
        training_labels = run_reference_sql(
            f"{orders_sql} WHERE NOT {is_scored}", data_dir
        )["is_lost"].to_numpy()
        assert np.mean(rows["probability"]) == pytest.approx(
            training_labels.mean(), abs=0.05
        )


def test_forecast_beats_trailing_mean_at_high_sales_volume(spark, tables, large_tables):
    data_dir, has_signal = tables
    days = run_reference_sql(FCT_DAILY_REVENUE, data_dir).to_pylist()
    revenue = Counter({day["order_date"]: day["total_revenue"] or 0 for day in days})
    rows = sorted(collect_rows(queries.daily_revenue_forecast(spark, data_dir)))
    dates, actual, baseline, forecast = map(np.array, zip(*rows))

    assert list(dates) == [FORECAST_START + timedelta(days=n) for n in range(28)]
    assert actual == pytest.approx([revenue[day] for day in dates])
    assert baseline == pytest.approx(
        np.mean([revenue[day - timedelta(days=28)] for day in dates])
    )
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    if has_signal:
        max_error_ratio = 1 if data_dir == large_tables else 2
        assert (
            np.abs(forecast - actual).mean()
            <= max_error_ratio * np.abs(baseline - actual).mean()
        )


def test_forecast_learns_weekly_seasonality_and_ignores_outliers_and_future_data(spark):
    def get_expected_revenue(day):
        return {5: 300.0, 6: 0.0}.get(day.weekday(), 100.0)

    history = {
        day: get_expected_revenue(day)
        for day in (FORECAST_START - timedelta(days=n) for n in range(1, 211))
        if get_expected_revenue(day)
    }
    rows = history | {
        date(2025, 2, 19): 5_000.0,
        date(2025, 2, 20): math.nan,
        FORECAST_START: 1e9,
        None: 1e9,
    }
    daily_df = create_df(spark, "order_date date, total_revenue double", rows.items())
    forecast = dict(
        collect_rows(
            forecast_revenue(daily_df, FORECAST_START), "order_date", "forecast_revenue"
        )
    )
    assert forecast == pytest.approx(
        {day: get_expected_revenue(day) for day in forecast}, rel=0.03
    )


@pytest.mark.parametrize("weekend", [100.0, 300.0])
@pytest.mark.parametrize("weeks_without_sales", [2, 3, 9])
def test_forecast_adapts_when_sales_stop(spark, weeks_without_sales, weekend):
    days = [
        FORECAST_START - timedelta(days=7 * weeks_without_sales + n)
        for n in range(1, 300)
    ]
    rows = [(day, weekend if day.weekday() > 4 else 100.0) for day in days]
    result = forecast_revenue(
        create_df(spark, "order_date date, total_revenue double", rows), FORECAST_START
    )
    _, actual, baseline, forecast = map(np.array, zip(*collect_rows(result)))
    assert np.abs(forecast - actual).mean() <= 2 * np.abs(baseline - actual).mean()


def test_recommendations_exclude_past_purchases_and_match_or_beat_bestsellers(
    spark, tables
):
    data_dir, has_signal = tables
    purchases_sql = f"""
        SELECT DISTINCT customer_id, product_id, {DAYS_BEFORE_CUTOFF} > 0 AS is_past FROM {KNOWN_CUSTOMERS_LINES}
        WHERE product_id IS NOT NULL AND order_datetime IS NOT NULL"""
    past_purchases = defaultdict(set)
    future_purchases = defaultdict(set)
    recommendations = defaultdict(list)
    for row in run_reference_sql(purchases_sql, data_dir).to_pylist():
        (past_purchases if row["is_past"] else future_purchases)[
            row["customer_id"]
        ].add(row["product_id"])
    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    for customer, *recommendation in sorted(
        collect_rows(queries.product_recommendations(spark, data_dir))
    ):
        recommendations[customer].append(recommendation)

    hits = bestseller_hits = 0
    for customer, products in past_purchases.items():
        baseline = [
            product
            for product in bestsellers[: len(products) + 5]
            if product not in products
        ][:5]
        ranks, recommended, scores, bought = (
            zip(*recommendations.pop(customer)) if baseline else [()] * 4
        )
        assert ranks == tuple(range(1, len(baseline) + 1))
        assert len(
            {product for product in recommended if product in buyer_counts} - products
        ) == len(baseline)
        assert list(scores) == sorted(filter(math.isfinite, scores), reverse=True)
        assert list(bought) == [
            product in future_purchases[customer] for product in recommended
        ]
        hits = hits + sum(bought)
        bestseller_hits = bestseller_hits + len(
            future_purchases[customer] & set(baseline)
        )
    assert not recommendations
    assert hits >= bestseller_hits or not has_signal


@pytest.mark.parametrize(
    ("model", "outcome"),
    [(repeat_purchase, "bought_again"), (recommend_products, "bought_later")],
)
def test_sales_after_cutoff_do_not_leak_into_predictions(
    spark, small_tables, model, outcome
):
    sources = Sources(spark, small_tables)
    sales = load_sales_lines(sources)
    customers = get_customer_keys(sources)
    full_predictions, pre_cutoff_predictions = (
        sorted(collect_rows(model(lines, customers, TRAINING_CUTOFF).drop(outcome)))
        for lines in (
            sales,
            sales.where(col("order_datetime") < timestamp_literal(TRAINING_CUTOFF)),
        )
    )
    assert full_predictions and full_predictions == [
        pytest.approx(row) for row in pre_cutoff_predictions
    ]


def test_scored_order_labels_do_not_leak_into_predictions(spark, small_tables):
    orders = build_business_orders(Sources(spark, small_tables))
    is_scored = col("created_at") >= timestamp_literal(TRAINING_CUTOFF)
    original_predictions, relabelled_predictions = (
        dict(
            collect_rows(
                predict_cancel_return_risk(df, TRAINING_CUTOFF),
                "order_id",
                "probability",
            )
        )
        for df in (
            orders,
            orders.withColumn("is_returned", col("is_returned") | is_scored),
        )
    )
    assert original_predictions and original_predictions == pytest.approx(
        relabelled_predictions
    )
