"""Detect duplicate records ingested under a new id. They pass key uniqueness tests but are double-counted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    count,
    lit,
    lower,
    struct,
    trim,
)

from tillhouse.functions.numbers import zero_if_null
from tillhouse.functions.text import has_content
from tillhouse.operators.latest import find_duplicate_keys
from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import materialize


def find_duplicate_rows(df: DataFrame, id_column: str, match_key: Column) -> DataFrame:
    """Return rows that share `match_key` with a lower-id row, adding the group's minimum id as `original_id`.

    Each duplicate is joined only to its original, so the output grows linearly with the group size.
    """
    keyed = df.withColumn("_content", match_key)
    key_counts = keyed.groupBy("_content").agg(
        F.min(id_column).alias("original_id"), count("*").alias("row_count")
    )
    originals = materialize(
        key_counts.where(col("row_count") > 1).drop("row_count"), "originals"
    )
    return (
        lookup_join(keyed, originals, "_content")
        .where(col(id_column) != col("original_id"))
        .drop("_content")
    )


def find_resent_orders(orders: DataFrame) -> DataFrame:
    """Return duplicate staged shop orders with the line count and revenue they add.

    Orders match on order number, customer, timestamp and products. Only orders with a duplicate
    order number are compared, so the products of all other orders are never shuffled.
    """
    match_cols = ["order_number", "customer_id", "order_datetime", "ordered_products"]
    duplicate_keys = materialize(
        find_duplicate_keys(orders, "order_number").select("order_number"),
        "repeated-numbers",
    )
    candidates = lookup_join(
        orders.select("sales_order_id", *match_cols),
        duplicate_keys,
        "order_number",
        "left_semi",
    )
    revenue = aggregate(
        "ordered_products",
        lit(0.0),
        lambda total, item: total + zero_if_null(item.price * item.qty),
    )
    return find_duplicate_rows(
        materialize(candidates, "suspect-orders"), "sales_order_id", struct(*match_cols)
    ).select(
        "sales_order_id",
        col("original_id").alias("original_order_id"),
        "order_number",
        zero_if_null(array_size("ordered_products"))
        .cast("bigint")
        .alias("repeated_lines"),
        zero_if_null(revenue).alias("repeated_revenue"),
    )


def refiled_tickets(tickets: DataFrame) -> DataFrame:
    """Return duplicate staged tickets by account, issue type and `created_at`. Null timestamps never match."""
    timestamped_tickets = tickets.where(col("created_at").isNotNull())
    return find_duplicate_rows(
        timestamped_tickets,
        "ticket_id",
        struct("ret_customer_id", "issue_type", "created_at"),
    )


def reentered_accounts(accounts: DataFrame) -> DataFrame:
    """Return duplicate staged accounts by company name and email, ignoring case and surrounding spaces."""
    named_accounts = accounts.where(has_content(col("company_name")))
    normalized_cols = [
        lower(trim(name)).alias(name) for name in ("company_name", "email")
    ]
    return find_duplicate_rows(
        named_accounts, "ret_customer_id", struct(*normalized_cols)
    )
