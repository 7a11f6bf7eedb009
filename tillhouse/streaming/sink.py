"""Helpers for writing a stream to a stored table with `foreachBatch`."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillhouse.tables import StoredTable


def start_foreach_batch_stream(
    table: StoredTable,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a `foreachBatch` query, first creating the table if needed so it is readable immediately.

    The query stops after processing all available data unless given a trigger interval such as
    `every='1 minute'`. The checkpoint is stored under the table's path. Spark replays an unfinished
    micro-batch on restart, so `process_batch` must be idempotent.
    """
    table.latest_or_empty()
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{table.path}/checkpoint"
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def deduplicate_changes(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Deduplicate the batch by `change_id` and drop changes already in `existing_df`.

    The target table serves as the deduplication state, so no watermark is needed. Only row groups from the
    batch's minimum `change_id` onward are scanned, and those are few because changes arrive roughly in order.
    """
    min_change_id = batch_df.agg(F.min("change_id")).scalar()
    existing_ids_df = existing_df.where(col("change_id") >= min_change_id).select(
        "change_id"
    )
    return batch_df.dropDuplicates(["change_id"]).join(
        existing_ids_df, "change_id", "left_anti"
    )
