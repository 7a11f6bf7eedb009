"""Entry points that train and apply each model on a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse import defaults
from tillhouse.learning import clusters
from tillhouse.learning.forecast import forecast_revenue
from tillhouse.learning.order_risk import predict_cancel_return_risk
from tillhouse.learning.recommendations import recommend_products
from tillhouse.learning.retention import repeat_purchase
from tillhouse.plans.business import build_business_orders
from tillhouse.plans.customers import get_customer_keys
from tillhouse.plans.finance import daily_revenue
from tillhouse.plans.sales import load_sales_amounts
from tillhouse.reports.customers import rfm_values
from tillhouse.sources import Sources


def rfm_clusters(
    spark: SparkSession, data_dir: str, today: date = defaults.TODAY
) -> DataFrame:
    """Cluster customers into five groups by recency, frequency and monetary value."""
    sources = Sources(spark, data_dir)
    return clusters.rfm_clusters(
        rfm_values(load_sales_amounts(sources), get_customer_keys(sources), today)
    )


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """Predict each customer's probability of a repeat purchase within 90 days of the cutoff."""
    sources = Sources(spark, data_dir)
    return repeat_purchase(
        load_sales_amounts(sources), get_customer_keys(sources), cutoff
    )


def b2b_cancel_return_risk(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each business order from the cutoff on is cancelled or returned."""
    return predict_cancel_return_risk(
        build_business_orders(Sources(spark, data_dir)), cutoff
    )


def daily_revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = defaults.FORECAST_START
) -> DataFrame:
    """Forecast four weeks of daily shop revenue and return it alongside the actuals."""
    return forecast_revenue(
        daily_revenue(load_sales_amounts(Sources(spark, data_dir))), start
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """Recommend five products per customer, excluding those they purchased before the cutoff."""
    sources = Sources(spark, data_dir)
    return recommend_products(
        load_sales_amounts(sources, "product_id"), get_customer_keys(sources), cutoff
    )
