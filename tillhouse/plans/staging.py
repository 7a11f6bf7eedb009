"""Staging models: rename and cast the columns of each raw table and filter out soft-deleted rows.

Values are never cleaned here, so source data quality issues stay visible to the data tests.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, raise_error, struct, to_json, when

from tillhouse.functions.numbers import parse_money, parse_whole_number
from tillhouse.functions.text import concat_matching_names
from tillhouse.functions.time import normalize_timestamp, parse_iso
from tillhouse.sources import is_live, schemas


def stg_customers(raw: DataFrame) -> DataFrame:
    """Stage all versions of each consumer record. The source `id` is renamed to `customer_id`."""
    return _stage_source(
        raw,
        schemas.CUSTOMERS,
        id="customer_id",
        customer_id="customer_business_key",
        number="street_number",
        lat="latitude",
        lon="longitude",
    )


def stg_loyalty_segments(raw: DataFrame) -> DataFrame:
    """Stage loyalty segments, regardless of their validity period."""
    return _stage_source(raw, schemas.LOYALTY_SEGMENTS)


def stg_ret_customers(raw: DataFrame) -> DataFrame:
    """Stage B2B accounts."""
    return _stage_source(
        raw, schemas.RET_CUSTOMERS, id="ret_customer_id", name="contact_name"
    )


def stg_ret_orders(raw: DataFrame) -> DataFrame:
    """Stage B2B orders."""
    return _stage_source(
        raw,
        schemas.RET_ORDERS,
        id="order_id",
        order_user_id="ret_customer_id",
        amount="order_amount",
        status="order_status",
    )


def stg_ret_order_costs(raw: DataFrame) -> DataFrame:
    """Stage the cost of goods for B2B orders."""
    return _stage_source(raw, schemas.RET_ORDER_COSTS)


def stg_ret_tickets(raw: DataFrame) -> DataFrame:
    """Stage support tickets for B2B accounts."""
    return _stage_source(
        raw,
        schemas.RET_TICKETS,
        id="ticket_id",
        ticket_user_id="ret_customer_id",
        status="ticket_status",
    )


def stg_sales_orders(
    raw: DataFrame, epoch_unit: str = "seconds", carry: Sequence[str] = ()
) -> DataFrame:
    """Stage shop orders with a normalized timestamp. Nested payloads and `carry` columns pass through."""
    order_time = normalize_timestamp(
        col("order_datetime"), raw.schema["order_datetime"].dataType, epoch_unit
    )
    return raw.where(is_live()).select(
        col("id").cast("bigint").alias("sales_order_id"),
        col("order_number").cast("string"),
        order_time.alias("order_datetime"),
        col("customer_id").cast("string"),
        col("customer_name").cast("string"),
        col("number_of_line_items").cast("bigint"),
        "ordered_products",
        *[
            payload
            for payload in ("clicked_items", "promo_info")
            if payload in raw.columns
        ],
        schemas.SYNCED_AT,
        *carry,
    )


def cast_text_orders(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Cast B2B orders ingested as strings, preserving the original values in the `raw` struct column.

    A value that can't be parsed becomes null and its column is listed in `failed_columns`. With `strict`,
    the first such value fails the job instead.
    """
    parsed_columns = {
        "order_user_id": parse_whole_number(col("order_user_id")),
        "amount": parse_money(col("amount")),
        "created_at": parse_iso(col("created_at")),
    }
    parse_failed = {
        name: col(name).isNull() & col("raw")[name].isNotNull()
        for name in parsed_columns
    }
    typed_orders = (
        raw.where(is_live())
        .withColumns({"raw": struct(*parsed_columns), **parsed_columns})
        .select(
            col("id").alias("order_id"),
            col("order_user_id").alias("ret_customer_id"),
            col("amount").alias("order_amount"),
            col("status").alias("order_status"),
            "cancel_return_reason",
            "created_at",
            concat_matching_names(parse_failed).alias("failed_columns"),
            "raw",
        )
    )
    if not strict:
        return typed_orders
    error_msg = format_string(
        "Order %s has an unreadable %s: %s",
        "order_id",
        "failed_columns",
        to_json("raw"),
    )
    return typed_orders.where(
        when(col("failed_columns").isNull(), True).otherwise(raise_error(error_msg))
    )


def _stage_source(raw: DataFrame, schema: dict[str, str], **renames: str) -> DataFrame:
    columns = [
        f"CAST(`{name}` AS {data_type}) AS {renames.get(name, name)}"
        for name, data_type in schema.items()
        if name != schemas.DELETED
    ]
    return raw.where(is_live()).selectExpr(*columns)
