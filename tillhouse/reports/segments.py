"""Loyalty segment entitlement and migration reports."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, struct, when

from tillhouse.functions.time import timestamp_literal
from tillhouse.operators.history import VALID_FROM, VALID_TO
from tillhouse.operators.nearest import assign_tiers
from tillhouse.plans.customers import BUSINESS_KEY


def segment_entitlement(customers: DataFrame, segments: DataFrame) -> DataFrame:
    """Compare the segment each customer qualifies for by lifetime units with their assigned segment."""
    tiers = (
        segments.where(col("unit_threshold").isNotNull())
        .groupBy(col("unit_threshold").alias("threshold"))
        .agg(F.min("loyalty_segment_id").alias("step"))
    )
    earned_threshold = col("step_threshold")
    assigned_threshold = col("unit_threshold")
    verdict = (
        when(earned_threshold > assigned_threshold, "upgrade")
        .when(earned_threshold < assigned_threshold, "downgrade")
        .when(earned_threshold == assigned_threshold, "keep")
        .otherwise("unknown")
    )
    return assign_tiers(customers, "units_purchased", BUSINESS_KEY, tiers).select(
        BUSINESS_KEY,
        "loyalty_segment",
        "units_purchased",
        col("step").alias("earned_segment"),
        (col("next_threshold") - col("units_purchased")).alias("units_to_next"),
        verdict.alias("verdict"),
    )


def segment_migration(history: DataFrame, after: datetime) -> DataFrame:
    """Count segment movements ('entered', 'left' or 'moved') for each snapshot run later than `after`."""

    def select_versions(boundary_col: str, alias: str) -> DataFrame:
        return history.where(col(boundary_col) > timestamp_literal(after)).select(
            "id",
            col(boundary_col).alias("run_at"),
            struct("customer_id", "loyalty_segment").alias(alias),
        )

    from_segment = col("closing.loyalty_segment")
    to_segment = col("opening.loyalty_segment")
    movement = (
        when(col("closing").isNull(), "entered")
        .when(col("opening").isNull(), "left")
        .when(~from_segment.eqNullSafe(to_segment), "moved")
    )
    return (
        select_versions(VALID_TO, "closing")
        .join(select_versions(VALID_FROM, "opening"), ["id", "run_at"], "full_outer")
        .where(movement.isNotNull())
        .groupBy(
            "run_at",
            movement.alias("movement"),
            from_segment.alias("from_segment"),
            to_segment.alias("to_segment"),
        )
        .agg(
            count("*").alias("record_count"),
            count_distinct(coalesce("opening", "closing")["customer_id"]).alias(
                "customer_count"
            ),
        )
    )
