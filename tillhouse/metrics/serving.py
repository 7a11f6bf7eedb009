"""Serve metric queries from published tables so that all consumers get consistent results."""

from pyspark.sql import DataFrame

from tillhouse.jobs.published import Published
from tillhouse.metrics.questions import MetricQuestion
from tillhouse.plans.customers import DIM_CUSTOMERS
from tillhouse.plans.sales import FCT_SALES
from tillhouse.tables import Warehouse


def query_published_metrics(producer: Warehouse, query: MetricQuestion) -> DataFrame:
    """Run a query using only the published sales fact and customer dimension, reading just the requested periods.

    Raises `NotPublished` if the producer hasn't built these tables.
    """
    published = Published(producer)
    sales = published.release(FCT_SALES.name).read_between(query.since, query.until)
    return query.answer(sales, published.read(DIM_CUSTOMERS.name))
