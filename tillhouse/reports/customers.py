"""Customer reports: RFM scoring, cohort analysis and identity resolution."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    lit,
    months_between,
    struct,
    when,
)

from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, zero_if_null, to_cents
from tillhouse.functions.text import has_content
from tillhouse.functions.time import utc_date, utc_month
from tillhouse.operators.components import (
    connected_components,
    build_shared_value_edges,
)
from tillhouse.operators.ranking import approximate_boundaries, exact_boundaries, score
from tillhouse.operators.skew import lookup_join
from tillhouse.plans.customers import BUSINESS_KEY
from tillhouse.scratch import materialize
from tillhouse.tables import Field, TableSpec

SCORE_BANDS = 5
IDENTIFYING_COLUMNS = ("tax_id", "ship_to_address")

MART_CUSTOMER_RFM = TableSpec(
    "mart_customer_rfm",
    "Each current customer scored from 1 to 5 on recency, frequency and monetary value; 5 is best.",
    (
        Field(BUSINESS_KEY, "string", "The customer."),
        Field(
            "recency_days",
            "int",
            "Days since the latest order; null without a dated one.",
        ),
        Field(
            "frequency", "bigint", "How many different order numbers the customer has."
        ),
        Field(
            "monetary",
            MONEY_TOTAL_TYPE,
            "The revenue of the customer's lines, each in whole cents.",
        ),
        Field(
            "r_score",
            "int",
            "The fifth that the recency lies in; null without a recency.",
        ),
        Field(
            "f_score",
            "int",
            "The fifth that the frequency lies in; null without a recency.",
        ),
        Field(
            "m_score",
            "int",
            "The fifth that the monetary value lies in; null without a recency.",
        ),
    ),
    primary_key=(BUSINESS_KEY,),
)

MART_LOYALTY_COHORTS = TableSpec(
    "mart_loyalty_cohorts",
    "Known customers by the month of their first purchase, followed over the months after it.",
    (
        Field(
            "cohort_month", "date", "The first day of the month of the first purchase."
        ),
        Field("month_offset", "int", "Calendar months since then."),
        Field("cohort_size", "bigint", "How many customers the cohort has."),
        Field("active_customers", "bigint", "How many of them bought in this month."),
        Field("revenue", "double", "Their revenue in this month."),
        Field(
            "cumulative_revenue",
            "double",
            "Their revenue up to and including this month.",
        ),
    ),
    primary_key=("cohort_month", "month_offset"),
)


def rfm_values(sales: DataFrame, customers: DataFrame, as_of_date: date) -> DataFrame:
    """Compute recency, frequency and monetary value for every customer, including those with no purchases."""
    customer_totals = sales.groupBy(col("customer_id").alias(BUSINESS_KEY)).agg(
        F.max("order_datetime").alias("last_order_at"),
        count_distinct("order_number").alias("frequency"),
        F.sum(to_cents(col("line_revenue"))).alias("monetary"),
    )
    return (
        customers.select(BUSINESS_KEY)
        .join(customer_totals, BUSINESS_KEY, "left")
        .select(
            BUSINESS_KEY,
            datediff(lit(as_of_date), utc_date("last_order_at")).alias("recency_days"),
            zero_if_null("frequency").alias("frequency"),
            zero_if_null("monetary").cast(MONEY_TOTAL_TYPE).alias("monetary"),
        )
    )


def compute_rfm_scores(rfm_df: DataFrame, exact: bool = True) -> DataFrame:
    """Assign quintile scores to customers with non-null recency. Boundaries are approximate if `exact` is false."""
    rfm_df = materialize(rfm_df, "rfm-values")
    has_recency = col("recency_days").isNotNull()
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    metrics = {
        name: metric.cast(MONEY_TOTAL_TYPE if exact else "double")
        for name, metric in metrics.items()
    }
    compute_boundaries = exact_boundaries if exact else approximate_boundaries
    boundaries = compute_boundaries(rfm_df.where(has_recency), metrics, SCORE_BANDS)
    return rfm_df.withColumns(
        {
            name: when(has_recency, score(metrics[name], boundaries[name]))
            for name in metrics
        }
    )


def build_loyalty_cohorts(
    sales: DataFrame, customers: DataFrame, months: int = 6
) -> DataFrame:
    """Compute metrics per first-purchase cohort for month offsets 0 to `months`, including months with no sales."""
    monthly_revenue = (
        sales.groupBy(
            col("customer_id").alias(BUSINESS_KEY),
            utc_month("order_datetime").alias("month"),
        )
        .agg(F.sum("line_revenue").alias("revenue"))
        .where(col("month").isNotNull())
        .join(customers.select(BUSINESS_KEY), BUSINESS_KEY)
    )
    # Window partitions stay small: each customer has at most one row per month, regardless of line count.
    activity = monthly_revenue.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy(BUSINESS_KEY))
    )
    offset = months_between("month", "cohort_month").cast("int")
    revenue = col("revenue")
    metrics = [
        struct(
            lit(n).alias("month_offset"),
            count_if(col("offset") == 0).alias("cohort_size"),
            count_if(col("offset") == n).alias("active_customers"),
            zero_if_null(F.sum(when(col("offset") == n, revenue))).alias("revenue"),
            zero_if_null(F.sum(when(col("offset") <= n, revenue))).alias(
                "cumulative_revenue"
            ),
        )
        for n in range(months + 1)
    ]
    cohorts = (
        activity.withColumn("offset", offset)
        .groupBy("cohort_month")
        .agg(array(*metrics).alias("months"))
    )
    return cohorts.select("cohort_month", inline("months"))


def resolve_customer_identities(customers: DataFrame) -> DataFrame:
    """Map each staged customer business key to an identity group based on shared tax IDs or addresses.

    Historical versions are included, blank values never match, and matching is transitive with no depth limit.
    """
    valid_customers = customers.where(col(BUSINESS_KEY).isNotNull())
    identifiers = valid_customers.unpivot(
        BUSINESS_KEY, list(IDENTIFYING_COLUMNS), "kind", "value"
    )
    edges = build_shared_value_edges(
        identifiers.where(has_content(col("value"))), BUSINESS_KEY, ["kind", "value"]
    )
    members = connected_components(edges).withColumnRenamed("node", BUSINESS_KEY)
    groups = members.groupBy("component").agg(
        F.min(BUSINESS_KEY).alias("least"), count("*").alias("size")
    )
    return (
        valid_customers.select(BUSINESS_KEY)
        .distinct()
        .join(lookup_join(members, groups, "component"), BUSINESS_KEY, "left")
        .select(
            BUSINESS_KEY,
            coalesce("least", BUSINESS_KEY).alias("group_key"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )
