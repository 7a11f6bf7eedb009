"""Product reports: top sellers, click conversion and market basket analysis."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from tillhouse.functions.numbers import safe_divide
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.latest import get_top_n_per_key
from tillhouse.plans.customers import join_customer_attributes
from tillhouse.scratch import temporary
from tillhouse.tables import Field, TableSpec

DIM_PRODUCTS = TableSpec(
    "dim_products",
    "Each product that has been ordered, under the name that most of its lines give it.",
    (
        Field("product_id", "string", "The product."),
        Field(
            "product_name",
            "string",
            "Its most frequent name; of several, the least. Null if no line has one.",
        ),
        Field("name_count", "bigint", "How many different names its lines give it."),
        Field("line_count", "bigint", "How many sales lines it has."),
        Field("min_price", "double", "Its lowest unit price above 0."),
        Field("max_price", "double", "Its highest unit price above 0."),
        Field("first_sold_at", "timestamp", "The time of its first dated order."),
        Field("last_sold_at", "timestamp", "The time of its latest dated order."),
    ),
    primary_key=("product_id",),
)


def build_product_dimension(sales: DataFrame) -> DataFrame:
    """Derive one row per product ID from sales. There is no source product table, and names vary across orders."""
    price = when(col("unit_price") > 0, col("unit_price"))
    name_variants = (
        sales.where(col("product_id").isNotNull())
        .groupBy("product_id", "product_name")
        .agg(
            count("*").alias("lines"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            F.min("order_datetime").alias("first_sold_at"),
            F.max("order_datetime").alias("last_sold_at"),
        )
    )
    name_sort_key = when(
        col("product_name").isNotNull(), struct(-col("lines"), "product_name")
    )
    return name_variants.groupBy("product_id").agg(
        min_by("product_name", name_sort_key).alias("product_name"),
        count("product_name").alias("name_count"),
        F.sum("lines").alias("line_count"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.min("first_sold_at").alias("first_sold_at"),
        F.max("last_sold_at").alias("last_sold_at"),
    )


def get_top_products(sales: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` products by units sold per region and loyalty segment, breaking ties by lowest ID."""
    group_cols = ["region", "loyalty_segment"]
    valid_sales = sales.where(
        col("product_id").isNotNull() & col("quantity").isNotNull()
    )
    purchases = valid_sales.groupBy("customer_id", "product_id").agg(
        F.sum("quantity").alias("units"), F.sum("line_revenue").alias("revenue")
    )
    products = (
        join_customer_attributes(purchases, customers, *group_cols)
        .groupBy(*group_cols, "product_id")
        .agg(
            F.sum("units").alias("total_units"),
            F.sum("revenue").alias("total_revenue"),
            count("*").alias("customer_count"),
        )
    )
    ranked = get_top_n_per_key(
        products,
        group_cols,
        [desc("total_units"), asc("product_id")],
        n,
        "product_rank",
    )
    return ranked.select(
        *group_cols,
        "product_rank",
        "product_id",
        "total_units",
        "total_revenue",
        "customer_count"
    )


def count_clicks_and_promos(orders: DataFrame) -> DataFrame:
    """Count the staged orders in which each product was bought, clicked or promoted, and the overlaps with purchases.

    The three arrays are compared within each order, so only per-product totals are shuffled.
    """
    bought_ids = col("ordered_products.id")
    clicked_ids = col("clicked_items.product_id")
    promoted_ids = col("promo_info.product_id")
    ids_by_metric = {
        "orders_bought": array_distinct(bought_ids),
        "orders_clicked": array_distinct(clicked_ids),
        "orders_promoted": array_distinct(promoted_ids),
        "clicked_and_bought": array_intersect(clicked_ids, bought_ids),
        "promoted_and_bought": array_intersect(promoted_ids, bought_ids),
    }
    return (
        orders.select(
            posexplode(array(*ids_by_metric.values())).alias("role", "products")
        )
        .select("role", explode("products").alias("product_id"))
        .where(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            *[
                count_if(col("role") == index).alias(name)
                for index, name in enumerate(ids_by_metric)
            ]
        )
        .withColumn(
            "click_conversion", safe_divide("clicked_and_bought", "orders_clicked")
        )
    )


def find_frequent_product_sets(
    sales: DataFrame, min_support: Fraction = Fraction(1, 2000), min_baskets: int = 5
) -> DataFrame:
    """Find all itemsets meeting `min_support` and `min_baskets`. A basket is the products sharing an order number."""
    basket_items = sales.select(
        col("order_number").alias("basket"), col("product_id").alias("item")
    )
    with temporary(
        basket_items.dropna().distinct(), "basket-contents"
    ) as materialized_items:
        total_baskets = materialized_items.select("basket").distinct().count()
        itemsets = find_frequent_itemsets(
            materialized_items, max(min_baskets, math.ceil(total_baskets * min_support))
        )
    return itemsets.select(
        array_join("items", ",").alias("product_ids"),
        size("items").alias("set_size"),
        "basket_count",
        safe_divide("basket_count", lit(total_baskets)).alias("support"),
    )
