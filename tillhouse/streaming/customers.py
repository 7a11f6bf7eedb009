"""SCD Type 2 customer history that applies every change in source order, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.frames import create_empty_df, union_all
from tillhouse.jobs.snapshots import CUSTOMER_FIELDS, TRACKED_COLUMNS
from tillhouse.operators.history import build_versions_from_log
from tillhouse.operators.merge import merge
from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import temporary
from tillhouse.sources import is_live
from tillhouse.sources.schemas import SYNCED_AT
from tillhouse.streaming.sink import start_foreach_batch_stream, deduplicate_changes
from tillhouse.tables import Field, Partitioning, TableSpec, Warehouse

VALUE_COLUMNS = ("customer_id", *TRACKED_COLUMNS)

CUSTOMER_LOG = TableSpec(
    "customer_change_log",
    "Each customer record as first loaded and after each change, kept so that a late change can be slotted in.",
    (
        CUSTOMER_FIELDS["id"],
        Field(
            "change_id",
            "bigint",
            "The change's position in the source's log; null for the first load.",
        ),
        Field("is_present", "boolean", "False if the change deletes the record."),
        *[CUSTOMER_FIELDS[name] for name in VALUE_COLUMNS],
        Field(
            SYNCED_AT,
            "timestamp",
            "When the change was loaded; null for the first load.",
        ),
    ),
    primary_key=("id", "change_id"),
    partitioning=Partitioning(SYNCED_AT),
)

CUSTOMER_HISTORY = TableSpec(
    "customer_history",
    "Each version of each customer record's segment and address, bounded by the changes that made it.",
    (
        CUSTOMER_FIELDS["id"],
        Field("version_no", "int", "The version's number within its record, from 1."),
        *[CUSTOMER_FIELDS[name] for name in VALUE_COLUMNS],
        Field(
            "from_change_id",
            "bigint",
            "The change that opened the version; null for the first load.",
        ),
        Field(
            "to_change_id",
            "bigint",
            "The change that closed it; null while it is open.",
        ),
        Field("closed_at", "timestamp", "When the closing change was loaded."),
    ),
    primary_key=("id", "version_no"),
    partitioning=Partitioning("closed_at"),
)


def initialize_customer_history(
    raw_customers_df: DataFrame, warehouse: Warehouse
) -> None:
    """Seed the change log and history with the non-deleted customers, skipping tables that are already published."""
    customers_df = raw_customers_df.where(is_live()).select("id", *VALUE_COLUMNS)
    initial_values_by_spec = {
        CUSTOMER_LOG: {"is_present": lit(True)},
        CUSTOMER_HISTORY: {"version_no": lit(1)},
    }
    for spec, initial_values in initial_values_by_spec.items():
        table = warehouse.table(spec)
        if table.latest() is None:
            table.replace(
                union_all(
                    [
                        create_empty_df(warehouse.spark, spec.ddl),
                        customers_df.withColumns(initial_values),
                    ]
                )
            )


def start_customer_history_stream(
    changes_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates the history table from raw customer changes."""
    return start_foreach_batch_stream(
        warehouse.table(CUSTOMER_HISTORY),
        changes_df,
        lambda batch_df, _: apply_customer_changes(warehouse, batch_df),
        every,
    )


def apply_customer_changes(warehouse: Warehouse, changes_df: DataFrame) -> None:
    """Append new changes to the change log, then rebuild the changed customers' versions from it.

    Versions closed before the batch's minimum `change_id` can't be affected, so they are not rewritten.
    """
    min_change_id = changes_df.agg(F.min("change_id")).first()[0]
    if min_change_id is None:
        return
    log_table = warehouse.table(CUSTOMER_LOG)
    history_table = warehouse.table(CUSTOMER_HISTORY)
    log_release = log_table.latest_or_empty()
    entries_df = changes_df.withColumn(
        "is_present", is_live() & ~col("_removed").eqNullSafe(True)
    )
    log_release = log_table.append(
        log_release,
        deduplicate_changes(
            entries_df.select(CUSTOMER_LOG.columns), log_release.read()
        ),
    )

    is_affected = col("to_change_id").isNull() | (col("to_change_id") >= min_change_id)
    with temporary(
        changes_df.select("id").distinct(), "changed-customers"
    ) as changed_ids_df:
        versions_df = _build_customer_versions(
            lookup_join(
                log_release.read(),
                changed_ids_df,
                "id",
                "left_semi",
                typical_facts=changes_df,
            )
        )
        base_release = history_table.latest_or_empty()
        staged = history_table.stage(base_release, versions_df.where(is_affected))
        merge(
            history_table,
            base_release,
            staged,
            "id",
            retiring=changed_ids_df,
            only_where=is_affected,
        )


def _build_customer_versions(log_df: DataFrame) -> DataFrame:
    return build_versions_from_log(
        log_df, "id", "change_id", "is_present", TRACKED_COLUMNS
    ).select(
        "id",
        "version_no",
        *VALUE_COLUMNS,
        col("change_id").alias("from_change_id"),
        col("closed_by.change_id").alias("to_change_id"),
        col("closed_by")[SYNCED_AT].alias("closed_at"),
    )
