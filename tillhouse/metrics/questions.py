"""Metric queries with group-by dimensions, a time grain and filters."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    first,
    format_string,
    raise_error,
    timestamp_seconds,
    unix_date,
    when,
)

from tillhouse.frames import create_literal_df
from tillhouse.functions.time import (
    SECONDS_PER_DAY,
    timestamp_literal,
    period_start,
    validate_grain,
    utc_date,
)
from tillhouse.metrics.definitions import (
    ORDER_DATE,
    SALES_METRICS,
    Dimension,
    Measure,
    Metric,
    MetricSet,
)
from tillhouse.plans.customers import BUSINESS_KEY, join_customer_attributes
from tillhouse.scratch import materialize
from tillhouse.sizes import is_large, scaled_shuffle_settings


@dataclass(frozen=True)
class MetricQuestion:
    """A metric query on the sales fact table. Unknown names and sub-day grains are rejected on construction.

    If `metrics` is empty, all metrics are computed. `grain` applies to the 'order_date' dimension.
    `since` (inclusive) and `until` (exclusive) are UTC dates. `where` maps dimensions to their
    allowed values, with None matching null.
    """

    metrics: Sequence[str] = ()
    by: Sequence[str] = ()
    grain: str = "day"
    since: date | None = None
    until: date | None = None
    where: Mapping[str, Sequence] = field(default_factory=dict)
    definitions: MetricSet = SALES_METRICS

    def __post_init__(self):
        validate_grain(self.grain)
        for name in self.metrics:
            self.definitions.metric(name)
        for name in (*self.by, *self.where):
            self.definitions.dimension(name)

    @property
    def asked(self) -> Sequence[Metric]:
        """The definitions of the requested metrics."""
        return [
            self.definitions.metric(name) for name in self.metrics
        ] or self.definitions.metrics

    @property
    def measures(self) -> list[Measure]:
        """The distinct measures that the requested metrics depend on."""
        return list(
            dict.fromkeys(
                measure for metric in self.asked for measure in metric.measures
            )
        )

    def answer(self, sales: DataFrame, customers: DataFrame | None = None) -> DataFrame:
        """Compute one row of metrics per non-empty group.

        Distinct counts are not additive, so this always reads order lines. Each task holds all distinct values
        that it counts, so a large fact table is aggregated eagerly, with shuffle partitions scaled to its size,
        and the result is read back from shared storage.
        """
        group_cols = self.groups()
        lines = self.lines(sales, customers)
        is_large_fact = _is_large_batch(sales)
        if is_large_fact and self._customer_attributes():
            # Pre-aggregation loses the row order. Sorting again greatly improves compression in the next shuffle.
            distinct_cols = [
                measure.column for measure in self.measures if measure.distinct
            ]
            lines = (
                lines.sortWithinPartitions(*group_cols.values(), *distinct_cols)
                if distinct_cols
                else lines
            )
        grouped = lines.groupBy(
            [value.alias(name) for name, value in group_cols.items()]
        )
        result = grouped.agg(
            *[measure.aggregate() for measure in self.measures]
        ).select(*group_cols, *self.values())
        return (
            materialize(result, "metrics", settings=scaled_shuffle_settings(sales))
            if is_large_fact
            else result
        )

    def lines(self, sales: DataFrame, customers: DataFrame | None = None) -> DataFrame:
        """Return the order lines matching the query, pre-aggregated if customer attributes must be joined."""
        lines = self._within_dates(sales)
        df = self._totalled(lines) if self._customer_attributes() else lines
        # Rescanning a large fact table for hot customer keys avoids materializing one row per order.
        return self._joined_and_filtered(
            df, customers, lines if _is_large_batch(sales) else None
        )

    def groups(self) -> dict[str, Column]:
        """Return the result's grouping columns as expressions on `lines`."""
        time_column = "order_date" if self.grain == "day" else f"order_{self.grain}"
        dimensions = [self.definitions.dimension(name) for name in self.by]
        return {
            time_column if d.is_time else d.column: self._value_of(d)
            for d in dimensions
        }

    def values(self) -> list[Column]:
        """Return the result's metric columns as expressions on the aggregated measures."""
        return [metric.value().alias(metric.name) for metric in self.asked]

    def _dimensions(self) -> list[Dimension]:
        return [
            self.definitions.dimension(name)
            for name in dict.fromkeys((*self.by, *self.where))
        ]

    def _customer_attributes(self) -> list[str]:
        return [
            dimension.column
            for dimension in self._dimensions()
            if dimension.of_customer
        ]

    def _within_dates(self, sales: DataFrame) -> DataFrame:
        if self.since:
            sales = sales.where(col(ORDER_DATE.column) >= timestamp_literal(self.since))
        if self.until:
            sales = sales.where(col(ORDER_DATE.column) < timestamp_literal(self.until))
        return sales

    def _totalled(self, lines: DataFrame) -> DataFrame:
        """Pre-aggregate order lines by the columns the query needs, leaving about one row per order to join."""
        keys = [
            dimension.column
            for dimension in self._dimensions()
            if not dimension.of_customer
        ]
        distinct_cols = [
            measure.column for measure in self.measures if measure.distinct
        ]
        keys = list(
            dict.fromkeys(["customer_id", ORDER_DATE.column, *keys, *distinct_cols])
        )
        sums = [
            F.sum(measure.column).alias(measure.column)
            for measure in self.measures
            if not measure.distinct
        ]
        if _is_large_batch(lines):
            # Truncate to midnight: no grain is finer than a day, and the time of day compresses poorly in a shuffle.
            midnight = timestamp_seconds(
                unix_date(utc_date(ORDER_DATE.column)).cast("bigint") * SECONDS_PER_DAY
            )
            lines = lines.withColumn(ORDER_DATE.column, midnight)
        return lines.groupBy(keys).agg(*sums) if sums else lines.select(keys).distinct()

    def _joined_and_filtered(
        self,
        df: DataFrame,
        customers: DataFrame | None,
        typical_sales: DataFrame | None,
    ) -> DataFrame:
        """Join the required customer attributes and apply the dimension filters.

        The left join keeps unmatched rows, so grouping by a customer attribute never changes a total.
        """
        attributes = self._customer_attributes()
        if attributes:
            if customers is None:
                raise ValueError(
                    f"Asking about {', '.join(attributes)} needs the customer dimension."
                )
            unique_customers = _require_unique_customers(customers, attributes)
            df = join_customer_attributes(
                df,
                unique_customers,
                *attributes,
                how="left",
                typical_sales=typical_sales,
            )
        for name, allowed_values in self.where.items():
            dimension_col = self._value_of(self.definitions.dimension(name))
            is_allowed = dimension_col.isin(
                [value for value in allowed_values if value is not None]
            )
            df = df.where(
                is_allowed | dimension_col.isNull()
                if None in allowed_values
                else is_allowed
            )
        return df

    def _value_of(self, dimension: Dimension) -> Column:
        return (
            period_start(utc_date(dimension.column), self.grain)
            if dimension.is_time
            else col(dimension.column)
        )


def _is_large_batch(sales: DataFrame) -> bool:
    return not sales.isStreaming and is_large(sales)


def _require_unique_customers(
    customers: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return the customer dimension, failing the job on duplicate keys, which would double-count order lines."""
    grouped = customers.where(col(BUSINESS_KEY).isNotNull()).groupBy(BUSINESS_KEY)
    key_counts = grouped.agg(
        count("*").alias("rows"), *[first(name).alias(name) for name in attributes]
    )
    error_message = format_string(
        "The customer dimension repeats the key %s.", BUSINESS_KEY
    )
    return key_counts.where(
        when(col("rows") == 1, True).otherwise(raise_error(error_message))
    )


def list_metrics(
    spark: SparkSession, definitions: MetricSet = SALES_METRICS
) -> DataFrame:
    """Return one row for each metric and each dimension it can be grouped by."""
    return create_literal_df(
        spark,
        [
            metric.listing() | d.listing()
            for metric in definitions.metrics
            for d in definitions.dimensions
        ],
        "metric_name string, dimension_name string, metric_type string, numerator string, "
        "denominator string, dimension_type string, description string",
    )


def catalog(
    sales: DataFrame, customers: DataFrame, definitions: MetricSet = SALES_METRICS
) -> DataFrame:
    """Return `list_metrics` with `value_count`, the number of distinct values of each dimension in the sales data."""
    names = [dimension.name for dimension in definitions.dimensions]
    exprs = dict(
        zip(names, MetricQuestion(by=names, definitions=definitions).groups().values())
    )
    attributes = [
        dimension.name for dimension in definitions.dimensions if dimension.of_customer
    ]
    lines = sales.select(
        "customer_id",
        *[exprs[name].alias(name) for name in names if name not in attributes],
    )
    lookup = customers.select(
        col(BUSINESS_KEY).alias("customer_id"), *[exprs[n].alias(n) for n in attributes]
    )

    # Grouping sets find each column's distinct values in one scan, so attributes are looked up once per customer.
    distinct = lines.groupingSets(
        [[name] for name in lines.columns], *lines.columns
    ).agg(count("*"))
    counts = distinct.join(lookup, "customer_id", "left").agg(
        *[count_distinct(name).alias(name) for name in names]
    )
    dimension_counts = counts.unpivot([], names, "dimension_name", "value_count")
    listing = list_metrics(sales.sparkSession, definitions)
    return listing.join(broadcast(dimension_counts), "dimension_name").select(
        *listing.columns, "value_count"
    )
