"""Measure the lookback window the incremental sales load needs to capture late-arriving orders and updates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    unix_micros,
)

from tillhouse.frames import union_all
from tillhouse.functions.numbers import safe_divide
from tillhouse.functions.time import MICROS_PER_SECOND, utc_date
from tillhouse.sources.schemas import SYNCED_AT

LOOKBACK_HOURS = (0, 24, 72, 168, 720, 2160)
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def lookback_coverage(
    orders: DataFrame, changes: DataFrame, lookback_hours: Sequence[int]
) -> DataFrame:
    """Count the staged order changes that a load at the end of each UTC day would skip, per lookback window.

    A load's watermark is the latest order timestamp across `orders` and changes synced on earlier days.
    It skips changes whose order timestamp is null or not later than the watermark minus the lookback.
    """
    synced_changes = changes.groupBy("change_id").agg(
        F.min(utc_date(SYNCED_AT)).alias("load_date"),
        F.min(unix_micros("order_datetime")).alias("ordered_at"),
    )
    # The initial load has a null load_date, so it sorts first. With one row per calendar day,
    # the data is small enough for an unpartitioned window and a broadcast join.
    prior_days_window = Window.orderBy("load_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = (
        union_all(
            [
                orders.select(unix_micros("order_datetime").alias("ordered_at")),
                synced_changes,
            ]
        )
        .groupBy("load_date")
        .agg(F.max("ordered_at").alias("latest"))
        .select("load_date", F.max("latest").over(prior_days_window).alias("mark"))
    )

    def count_skipped(hours: int) -> Column:
        is_skipped = col("ordered_at").isNull() | (
            col("ordered_at") <= col("mark") - hours * MICROS_PER_HOUR
        )
        return struct(
            lit(hours).alias("lookback_hours"),
            count_if(is_skipped).alias("skipped_changes"),
        )

    return (
        synced_changes.join(broadcast(watermarks), "load_date")
        .agg(
            array(*map(count_skipped, lookback_hours)).alias("outcomes"),
            count("*").alias("change_count"),
        )
        .select(inline("outcomes"), "change_count")
        .withColumn("coverage", 1 - safe_divide("skipped_changes", "change_count"))
    )
