"""Metrics that are defined once and can be queried at any grain and by any dimension."""

from tillhouse.metrics.definitions import PRODUCT_METRICS, SALES_METRICS
from tillhouse.metrics.questions import MetricQuestion

__all__ = ["PRODUCT_METRICS", "SALES_METRICS", "MetricQuestion"]
