"""Schemas of the raw tables. The first column of each schema is the table's key."""

SYNCED_AT = "_synced_at"
DELETED = "_deleted"

PRODUCTS_TYPE = "array<struct<id:string,name:string,price:double,qty:bigint>>"

LOADER_COLUMNS = {SYNCED_AT: "timestamp", DELETED: "boolean"}

SALES_ORDERS = {
    "id": "bigint",
    "order_number": "string",
    "order_datetime": "string",
    "customer_id": "string",
    "customer_name": "string",
    "number_of_line_items": "bigint",
    "ordered_products": PRODUCTS_TYPE,
    "clicked_items": "array<struct<product_id:string,click_count:bigint>>",
    "promo_info": "array<struct<promo_id:string,product_id:string,discount:double>>",
    **LOADER_COLUMNS,
}

SALES_ORDERS_JSON = {
    "id": "bigint",
    "order_number": "string",
    "order_datetime": "bigint",
    "customer_id": "string",
    "customer_name": "string",
    "number_of_line_items": "bigint",
    "ordered_products": "string",
    **LOADER_COLUMNS,
}

CUSTOMERS = {
    "id": "bigint",
    "customer_id": "string",
    "customer_name": "string",
    "loyalty_segment": "string",
    "street": "string",
    "number": "string",
    "unit": "string",
    "city": "string",
    "district": "string",
    "region": "string",
    "state": "string",
    "postcode": "string",
    "lat": "double",
    "lon": "double",
    "ship_to_address": "string",
    "tax_code": "string",
    "tax_id": "string",
    "units_purchased": "bigint",
    "valid_from": "timestamp",
    "valid_to": "timestamp",
    **LOADER_COLUMNS,
}

LOYALTY_SEGMENTS = {
    "loyalty_segment_id": "string",
    "loyalty_segment_description": "string",
    "unit_threshold": "bigint",
    "valid_from": "timestamp",
    "valid_to": "timestamp",
    **LOADER_COLUMNS,
}

RET_CUSTOMERS = {
    "id": "bigint",
    "name": "string",
    "company_name": "string",
    "email": "string",
    "region": "string",
    "customer_start_date": "date",
    **LOADER_COLUMNS,
}

RET_ORDERS = {
    "id": "bigint",
    "order_user_id": "bigint",
    "amount": "decimal(18,2)",
    "status": "string",
    "cancel_return_reason": "string",
    "created_at": "timestamp",
    **LOADER_COLUMNS,
}

RET_ORDER_COSTS = {
    "order_id": "bigint",
    "cost_amount": "decimal(18,2)",
    **LOADER_COLUMNS,
}

RET_TICKETS = {
    "id": "bigint",
    "ticket_user_id": "bigint",
    "issue_type": "string",
    "status": "string",
    "created_at": "timestamp",
    **LOADER_COLUMNS,
}

SCHEMAS = {
    "customers": CUSTOMERS,
    "customer_changes": {"change_id": "bigint", **CUSTOMERS, "_removed": "boolean"},
    "loyalty_segments": LOYALTY_SEGMENTS,
    "ret_customers": RET_CUSTOMERS,
    "ret_order_costs": RET_ORDER_COSTS,
    "ret_orders": RET_ORDERS,
    "ret_orders_text": {
        **RET_ORDERS,
        "order_user_id": "string",
        "amount": "string",
        "created_at": "string",
    },
    "ret_tickets": RET_TICKETS,
    "sales_orders": SALES_ORDERS,
    "sales_order_changes": {
        "change_id": "bigint",
        **SALES_ORDERS,
        "sales_channel": "string",
    },
    "sales_orders_json": SALES_ORDERS_JSON,
}

CORE_SOURCES = (
    "customers",
    "loyalty_segments",
    "ret_customers",
    "ret_orders",
    "ret_tickets",
    "sales_orders",
)

# Maps each source that has a change log (CDC) to the table holding its incremental loads.
CHANGE_LOGS = {"customers": "customer_changes", "sales_orders": "sales_order_changes"}

# Columns whose type varies by loader. They are read with their source type and cast in staging.
LOOSELY_TYPED_COLUMNS = (
    "order_datetime",
    "ordered_products",
    "clicked_items",
    "promo_info",
)
