"""Metric definitions: the single source of truth for all metric queries."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tillhouse.functions.numbers import safe_divide


@dataclass(frozen=True)
class Measure:
    """The sum of a sales fact column, or its distinct count if `distinct` is set."""

    name: str
    column: str
    distinct: bool = False

    def aggregate(self) -> Column:
        return (count_distinct if self.distinct else F.sum)(self.column).alias(
            self.name
        )


@dataclass(frozen=True)
class SimpleMetric:
    """A single measure exposed under a user-facing name."""

    name: str
    description: str
    measure: Measure

    @property
    def measures(self) -> tuple[Measure, ...]:
        return (self.measure,)

    def value(self) -> Column:
        """Return the metric expression over its aggregated measure column."""
        return col(self.measure.name)

    def listing(self) -> dict[str, str]:
        return {
            "metric_name": self.name,
            "metric_type": "simple",
            "description": self.description,
        }


@dataclass(frozen=True)
class RatioMetric:
    """The ratio of two metrics, computed after aggregation; null if the denominator is zero."""

    name: str
    description: str
    numerator: SimpleMetric
    denominator: SimpleMetric

    @property
    def measures(self) -> tuple[Measure, ...]:
        return self.numerator.measures + self.denominator.measures

    def value(self) -> Column:
        """Return the metric expression over its aggregated measure columns."""
        return safe_divide(self.numerator.value(), self.denominator.value())

    def listing(self) -> dict[str, str]:
        operands = {
            "numerator": self.numerator.name,
            "denominator": self.denominator.name,
        }
        return {
            "metric_name": self.name,
            "metric_type": "ratio",
            "description": self.description,
            **operands,
        }


Metric = SimpleMetric | RatioMetric


@dataclass(frozen=True)
class Dimension:
    """A column to group or filter by, from the sales fact or, if `of_customer` is set, the customer dimension."""

    name: str
    column: str
    is_time: bool = False
    of_customer: bool = False

    def listing(self) -> dict[str, str]:
        return {
            "dimension_name": self.name,
            "dimension_type": "time" if self.is_time else "categorical",
        }


@dataclass(frozen=True)
class MetricSet:
    """Metrics over the sales fact, and the dimensions that all of them can be grouped by."""

    metrics: tuple[Metric, ...]
    dimensions: tuple[Dimension, ...]

    def metric(self, name: str) -> Metric:
        return _named(self.metrics, name, "metric")

    def dimension(self, name: str) -> Dimension:
        return _named(self.dimensions, name, "dimension")


def _named(options, name: str, kind: str):
    by_name = {option.name: option for option in options}
    if name not in by_name:
        raise ValueError(f"Unknown {kind} {name!r}; choose from {', '.join(by_name)}.")
    return by_name[name]


ORDER_DATE = Dimension("order_date", "order_datetime", is_time=True)

TOTAL_REVENUE = SimpleMetric(
    "total_revenue", "The revenue of all lines.", Measure("revenue", "line_revenue")
)
TOTAL_UNITS = SimpleMetric(
    "total_units", "The units ordered.", Measure("units", "quantity")
)
TOTAL_ORDERS = SimpleMetric(
    "total_orders",
    "How many different order numbers occur.",
    Measure("distinct_orders", "order_number", True),
)
TOTAL_CUSTOMERS = SimpleMetric(
    "total_customers",
    "How many different customers bought.",
    Measure("distinct_customers", "customer_id", True),
)

SALES_METRICS = MetricSet(
    metrics=(
        TOTAL_REVENUE,
        TOTAL_UNITS,
        TOTAL_ORDERS,
        TOTAL_CUSTOMERS,
        RatioMetric(
            "avg_basket_value", "Revenue per order number.", TOTAL_REVENUE, TOTAL_ORDERS
        ),
        RatioMetric(
            "revenue_per_customer",
            "Revenue per buying customer.",
            TOTAL_REVENUE,
            TOTAL_CUSTOMERS,
        ),
    ),
    dimensions=(
        ORDER_DATE,
        Dimension("customer__region", "region", of_customer=True),
        Dimension("customer__loyalty_segment", "loyalty_segment", of_customer=True),
    ),
)

# The product view counts an order that was sent twice as two baskets; the sales metrics count it once.
ORDER_ROWS = SimpleMetric(
    "order_rows",
    "How many source orders occur.",
    Measure("order_rows", "sales_order_id", True),
)

PRODUCT_METRICS = MetricSet(
    metrics=(
        TOTAL_REVENUE,
        TOTAL_UNITS,
        RatioMetric(
            "avg_basket_value", "Revenue per source order.", TOTAL_REVENUE, ORDER_ROWS
        ),
    ),
    dimensions=(ORDER_DATE, Dimension("product", "product_name")),
)
