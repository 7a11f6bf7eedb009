"""Streaming updates to the sales fact table and the order item log from order changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillhouse.frames import union_all
from tillhouse.operators.latest import get_latest_by_key, split_duplicate_candidates
from tillhouse.operators.merge import merge
from tillhouse.plans.sales import (
    FCT_SALES,
    ITEM_COLUMNS,
    ORDER_COLUMNS,
    build_sales_lines,
)
from tillhouse.scratch import COMPACT, temporary
from tillhouse.sources.schemas import SYNCED_AT
from tillhouse.streaming.sink import start_foreach_batch_stream, deduplicate_changes
from tillhouse.tables import Field, Partitioning, TableSpec, Warehouse

CHANGE_ID = Field("change_id", "bigint", "The change's position in the source's log.")
LOADED_AT = Field(SYNCED_AT, "timestamp", "When the change was loaded.")

ORDER_ITEM_LOG = TableSpec(
    "order_item_log",
    "The lines of every version that an order has had, each change once.",
    (
        CHANGE_ID,
        Field("line_no", "int", "The line's position in its order, from 1."),
        *map(FCT_SALES.field, (*ORDER_COLUMNS, *ITEM_COLUMNS)),
        LOADED_AT,
    ),
    primary_key=("change_id", "line_no"),
    partitioning=Partitioning(SYNCED_AT),
)

APPLIED_ORDER_CHANGES = TableSpec(
    "applied_order_changes",
    "The changes that reached the sales fact. It remembers orders that no longer have a line there.",
    (CHANGE_ID, Field("id", "bigint", "The order."), LOADED_AT),
    primary_key=("change_id",),
    partitioning=Partitioning(SYNCED_AT),
)


def start_order_item_log_stream(
    changes_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that appends each change's line items exactly once, however late duplicates arrive."""
    table = warehouse.table(ORDER_ITEM_LOG)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        release = table.latest()
        lines_df = build_sales_lines(
            deduplicate_changes(batch_df, release.read()),
            carry=["change_id", "line_no", SYNCED_AT],
        )
        table.append(release, lines_df.select(ORDER_ITEM_LOG.columns))

    return start_foreach_batch_stream(table, changes_df, process_batch, every)


def start_sales_fact_stream(
    changes_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that merges new, updated, deleted and late orders into the sales fact table."""
    return start_foreach_batch_stream(
        warehouse.table(FCT_SALES),
        changes_df,
        lambda batch_df, _: apply_order_changes(warehouse, batch_df),
        every,
    )


def apply_order_changes(warehouse: Warehouse, changes_df: DataFrame) -> None:
    """Replace the line items of each changed order, unless the same or a later change was already applied.

    Changes are recorded as applied only after the fact table merge commits. If the job fails between
    the two writes, the retry replaces the same line items, which is idempotent.
    """
    fact_table = warehouse.table(FCT_SALES)
    applied_table = warehouse.table(APPLIED_ORDER_CHANGES)
    applied_release = applied_table.latest_or_empty()
    last_applied_df = (
        applied_release.read()
        .where(col("change_id") >= changes_df.agg(F.min("change_id")).scalar())
        .groupBy("id")
        .agg(F.max("change_id").alias("_applied"))
    )
    is_newer = col("_applied").isNull() | (col("_applied") < col("change_id"))
    duplicate_candidates_df, *unique_dfs = split_duplicate_candidates(
        changes_df.drop("clicked_items", "promo_info"), "id", last_applied_df
    )
    latest_df = (
        get_latest_by_key(duplicate_candidates_df, "id", "change_id")
        .join(last_applied_df, "id", "left")
        .where(is_newer)
        .drop("_applied")
    )

    with temporary(
        union_all([latest_df, *unique_dfs]), "order-changes", COMPACT
    ) as pending_df:
        base_release = fact_table.latest_or_empty()
        changed_ids_df = pending_df.select(col("id").alias("sales_order_id"))
        merge(
            fact_table,
            base_release,
            fact_table.stage(base_release, build_sales_lines(pending_df)),
            "sales_order_id",
            retiring=changed_ids_df,
        )
        applied_table.append(
            applied_release, pending_df.select(APPLIED_ORDER_CHANGES.columns)
        )
