"""Running totals with exact distinct counts, which Structured Streaming doesn't support natively.

A single stateful aggregation keeps one row for each group's measures and one for each distinct value in
the group. Partial aggregation before the shuffle prevents skew from hot values, and update mode emits only
the rows a batch updated. A value is new if its first and last batch timestamps are equal.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    lit,
    max_by,
    posexplode,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.frames import union_all
from tillhouse.streaming.sink import start_foreach_batch_stream
from tillhouse.tables import StoredTable

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_aggregation_stream(
    table: StoredTable,
    stream_df: DataFrame,
    keys: Sequence[str],
    amounts: Mapping[str, tuple[Callable[[str], Column], Column]],
    distinct: Mapping[str, Column],
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming aggregation that maintains one row per group in `table`.

    `amounts` maps each output column to an aggregate function, which must ignore nulls, and its input.
    `distinct` maps each output column to an expression whose distinct non-null values are counted.
    `finish` adds derived columns.
    """
    values = array(lit(""), *[value.cast("string") for value in distinct.values()])
    is_measure_row = col("slot") == 0
    state_df = (
        stream_df.select(
            *keys,
            values.alias("values"),
            *[value.alias(name) for name, (_, value) in amounts.items()],
        )
        .select(*keys, *amounts, posexplode("values").alias("slot", "value"))
        .where(col("value").isNotNull())
        .select(
            *keys,
            "slot",
            "value",
            current_timestamp().alias("batch_time"),
            *[when(is_measure_row, col(name)).alias(name) for name in amounts],
        )
        .groupBy(*keys, "slot", "value")
        .agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            *[agg_func(name).alias(name) for name, (agg_func, _) in amounts.items()],
        )
    )
    count_increments = {
        name: (col("is_new") & (col("slot") == slot)).cast("bigint")
        for slot, name in enumerate(distinct, 1)
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        release = table.latest()
        if release.notes.get("batch_id") == batch_id:
            # The batch was already written, but Spark only commits its state once the DataFrame is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        if release.notes.get("batch_id", -1) != batch_id - 1 or (
            batch_id == 0 and release.writes
        ):
            raise RuntimeError(
                f"{table.path} was not written by this stream's checkpoint; use a new location."
            )
        updates_df = batch_df.withColumns(
            {**count_increments, "recency": when(is_measure_row, 1)}
        )
        totals_df = (
            union_all([release.read().withColumn("recency", lit(0)), updates_df])
            .groupBy(*keys)
            .agg(
                *[max_by(name, "recency").alias(name) for name in amounts],
                *[F.sum(name).alias(name) for name in distinct],
            )
        )
        table.replace(finish(totals_df), {"batch_id": batch_id})

    with _use_rocksdb_state_store(stream_df.sparkSession):
        return start_foreach_batch_stream(table, state_df, process_batch, every)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB to keep state off-heap for queries started in this context, unless a provider is already set."""
    if spark.conf.get(STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_STATE_STORE_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_PROVIDER_KEY)
