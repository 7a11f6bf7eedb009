"""Build the sales fact table from shop orders with nested products, one row per ordered product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.payloads import is_missing, parse_payload
from tillhouse.plans.staging import stg_sales_orders
from tillhouse.sources import Sources
from tillhouse.sources.schemas import PRODUCTS_TYPE, SYNCED_AT
from tillhouse.tables import Field, Partitioning, TableSpec

LINE_KEY = "sales_order_line_id"
ORDER_COLUMNS = ("sales_order_id", "order_number", "customer_id", "order_datetime")
PRODUCT_LABELS = ("product_id", "product_name")
ITEM_COLUMNS = (*PRODUCT_LABELS, "unit_price", "quantity", "line_revenue")

FCT_SALES = TableSpec(
    "fct_sales",
    "Shop sales: one row for each product of each order.",
    (
        Field(
            LINE_KEY,
            "string",
            "Hash of order number and product; repeats if they do.",
            required=True,
        ),
        Field("sales_order_id", "bigint", "The source row of the order."),
        Field("order_number", "string", "The number that the buyer sees."),
        Field(
            "customer_id",
            "string",
            "The buyer's business key.",
            refers_to="dim_customers.customer_business_key",
        ),
        Field("product_id", "string", "The product that was ordered."),
        Field("product_name", "string", "The product's name as the order spells it."),
        Field(
            "order_datetime",
            "timestamp",
            "When the order was placed; null if that is unreadable.",
        ),
        Field("unit_price", "double", "What one unit cost."),
        Field("quantity", "bigint", "How many units were ordered."),
        Field(
            "line_revenue", "double", "Unit price times quantity, before any discount."
        ),
    ),
    primary_key=(LINE_KEY,),
    public=True,
    partitioning=Partitioning("order_datetime", scattered=True),
    also_merged_by=("sales_order_id",),
)

SALES_CHANNEL = Field(
    "sales_channel",
    "string",
    "Where the order was placed; null on lines loaded without it.",
)


def order_items(
    orders: DataFrame, carry: Sequence[str] = (), labels: Sequence[str] = PRODUCT_LABELS
) -> DataFrame:
    """Explode each staged order's products, given as an array or a JSON string, into one row per item.

    Orders without products are dropped. `carry` lists extra columns to include: any order column, or
    `line_no`, the item's 1-based position. Only the product attributes listed in `labels` are read,
    along with price and quantity.
    """
    if isinstance(orders.schema["ordered_products"].dataType, StringType):
        orders = orders.withColumn(
            "ordered_products", parse_payload(col("ordered_products"), PRODUCTS_TYPE)
        )

    # Exploding whole structs would prevent nested column pruning, and product names make up most of the bytes.
    fields = [*[label.removeprefix("product_") for label in labels], "price", "qty"]
    zip_expr = (
        f"arrays_zip({', '.join(f'ordered_products.{field}' for field in fields)})"
    )
    # Use posexplode_outer so Spark doesn't evaluate the array again for an inferred non-empty filter.
    exploded = orders.selectExpr(
        "*", f"posexplode_outer({zip_expr}) AS (_index, _item)"
    ).where("_index IS NOT NULL")
    return exploded.selectExpr(
        *ORDER_COLUMNS,
        *[f"string(_item.{field}) AS {label}" for field, label in zip(fields, labels)],
        "double(_item.price) AS unit_price",
        "bigint(_item.qty) AS quantity",
        "double(_item.price) * bigint(_item.qty) AS line_revenue",
        *[
            "_index + 1 AS line_no" if name == "line_no" else f"`{name}`"
            for name in carry
        ],
    )


def unparsable_orders(orders: DataFrame) -> DataFrame:
    """Return staged orders whose products JSON is present but cannot be parsed."""
    payload = col("ordered_products")
    return orders.where(
        ~is_missing(payload) & parse_payload(payload, PRODUCTS_TYPE).isNull()
    )


def fct_sales(items: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Add the surrogate line key to order items. Duplicate keys are retained; a data test reports them."""
    return items.select(
        surrogate_key("order_number", "product_id").alias(LINE_KEY),
        *FCT_SALES.columns[1:],
        *carry,
    )


def build_sales_lines(raw_orders: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Build sales fact rows from a batch or streaming DataFrame of raw orders."""
    orders = stg_sales_orders(
        raw_orders, carry=[name for name in carry if name not in ("line_no", SYNCED_AT)]
    )
    return fct_sales(order_items(orders, carry), carry)


def load_sales_lines(sources: Sources) -> DataFrame:
    """Read the source orders and build the sales fact rows."""
    return build_sales_lines(sources.read("sales_orders"))


def build_sales_amounts(raw_orders: DataFrame, *labels: str) -> DataFrame:
    """Build line items from raw orders, with no surrogate key and only the requested product labels."""
    return order_items(stg_sales_orders(raw_orders), labels=labels)


def load_sales_amounts(sources: Sources, *labels: str) -> DataFrame:
    """Apply `build_sales_amounts` to all source orders. Reads far less data than `load_sales_lines`."""
    return build_sales_amounts(sources.read("sales_orders"), *labels)
