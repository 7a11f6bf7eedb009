"""Customer and loyalty segment dimensions, built from versioned consumer records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.operators.latest import get_latest_by_key
from tillhouse.operators.skew import lookup_join
from tillhouse.plans.staging import stg_customers, stg_loyalty_segments
from tillhouse.scratch import materialize
from tillhouse.sizes import fits_broadcast
from tillhouse.sources import Sources
from tillhouse.tables import Field, TableSpec

BUSINESS_KEY = "customer_business_key"

SEGMENT = Field(
    "loyalty_segment", "string", "The loyalty segment that the source assigns."
)
SEGMENT_DESCRIPTION = Field(
    "loyalty_segment_description", "string", "What the loyalty segment is called."
)
THRESHOLD = Field(
    "unit_threshold", "bigint", "The least lifetime units for the loyalty segment."
)
REGION = Field("region", "string", "The region of the customer's address, as written.")

DIM_CUSTOMERS = TableSpec(
    "dim_customers",
    "Consumers: the current version of each, with the attributes of its loyalty segment.",
    (
        Field(
            "customer_id",
            "bigint",
            "The source row of the current version.",
            required=True,
        ),
        Field(
            BUSINESS_KEY,
            "string",
            "The key under which the shop knows the customer.",
            required=True,
        ),
        Field("customer_name", "string", "The customer's name."),
        SEGMENT,
        SEGMENT_DESCRIPTION,
        REGION,
        Field("state", "string", "The state of the customer's address."),
        Field("city", "string", "The city of the customer's address."),
        Field("units_purchased", "bigint", "Lifetime units by the source's own count."),
        THRESHOLD,
    ),
    primary_key=(BUSINESS_KEY,),
    public=True,
)

UNKEYED_CUSTOMERS = TableSpec(
    "unkeyed_customers",
    "Consumer records that were set aside from dim_customers because they have no business key.",
    (
        Field("customer_id", "bigint", "The source row."),
        Field("customer_name", "string", "The customer's name."),
        Field("ship_to_address", "string", "Where the customer's orders go."),
        Field("valid_from", "timestamp", "When the record became valid."),
        Field("_synced_at", "timestamp", "When the record was loaded."),
    ),
)

DIM_LOYALTY_SEGMENTS = TableSpec(
    "dim_loyalty_segments",
    "Loyalty segments, expired ones included.",
    (
        Field("loyalty_segment_id", "string", "The segment's key.", required=True),
        SEGMENT_DESCRIPTION,
        THRESHOLD,
    ),
    primary_key=("loyalty_segment_id",),
    public=True,
)


def get_latest_versions(customers: DataFrame) -> DataFrame:
    """Return the staged record with the latest `valid_from` per business key, breaking ties by highest ID."""
    return get_latest_by_key(customers, BUSINESS_KEY, "valid_from", "customer_id")


def customers_enriched(customers: DataFrame, segments: DataFrame) -> DataFrame:
    """Left join each customer's latest version to its loyalty segment's description and threshold."""
    segment_attributes = segments.select(
        col("loyalty_segment_id").alias("loyalty_segment"),
        "loyalty_segment_description",
        "unit_threshold",
    )
    return lookup_join(
        get_latest_versions(customers), segment_attributes, "loyalty_segment", "left"
    ).select(
        "customer_id",
        BUSINESS_KEY,
        "customer_name",
        *segment_attributes.columns,
        "region",
        "state",
        "city",
        "district",
        "postcode",
        "units_purchased",
    )


def dim_customers(enriched: DataFrame) -> DataFrame:
    """Return the enriched customers with a non-null business key."""
    return enriched.where(col(BUSINESS_KEY).isNotNull()).select(DIM_CUSTOMERS.columns)


def unkeyed_customers(customers: DataFrame) -> DataFrame:
    """Return staged records with a null business key, which no order can reference."""
    return customers.where(col(BUSINESS_KEY).isNull()).select(UNKEYED_CUSTOMERS.columns)


def dim_loyalty_segments(segments: DataFrame) -> DataFrame:
    """Return the staged segments without their validity columns."""
    return segments.select(DIM_LOYALTY_SEGMENTS.columns)


def build_customer_dimension(sources: Sources) -> DataFrame:
    """The rows of the customer dimension, straight from the sources."""
    segments = stg_loyalty_segments(sources.read("loyalty_segments"))
    return dim_customers(
        customers_enriched(stg_customers(sources.read("customers")), segments)
    )


def build_segment_dimension(sources: Sources) -> DataFrame:
    """Build the loyalty segment dimension directly from the sources."""
    return dim_loyalty_segments(stg_loyalty_segments(sources.read("loyalty_segments")))


def get_current_customers(sources: Sources) -> DataFrame:
    """Return the dimension's customers without segment attributes, avoiding a join."""
    return get_latest_versions(
        stg_customers(sources.read("customers")).where(col(BUSINESS_KEY).isNotNull())
    )


def get_customer_keys(sources: Sources) -> DataFrame:
    """Return the dimension's distinct business keys, avoiding the cost of selecting the latest versions."""
    keys = stg_customers(sources.read("customers")).select(BUSINESS_KEY)
    return keys.where(col(BUSINESS_KEY).isNotNull()).distinct()


def join_customer_attributes(
    sales: DataFrame,
    customers: DataFrame,
    *attributes: str,
    how: str = "inner",
    typical_sales: DataFrame | None = None
) -> DataFrame:
    """Join customer attributes to `sales`, matching its `customer_id` to the customer business key.

    A marketplace checkout or the anonymous buyer may account for a large share of sales. If the dimension is
    too large to broadcast, these hot keys are detected in `typical_sales` if given, or else in `sales`. In the
    latter case `sales` is materialized first so that its inputs are read only once; pre-aggregate it.
    """
    customer_lookup = customers.select(
        col(BUSINESS_KEY).alias("customer_id"), *attributes
    )
    if (
        typical_sales is None
        and not sales.isStreaming
        and not fits_broadcast(customer_lookup)
    ):
        sales = materialize(sales, "customer-sales")
    return lookup_join(sales, customer_lookup, "customer_id", how, typical_sales)
