"""Nearest-match joins: as-of joins and threshold-based tier lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, struct, when

from tillhouse.frames import union_all
from tillhouse.functions.arrays import count_at_or_below, literal_array
from tillhouse.operators.ordered import OrderedGroups

MAX_TIERS_PER_EXPRESSION = 100


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    time: str,
    ties: Sequence[str],
    name: str,
) -> DataFrame:
    """Join each event to its key's latest state at or before the event time, as the struct column `name`.

    Both sides must have the `key` and `time` columns. `ties` lists tiebreaker columns from either side
    for rows with the same time; the state with the highest values is used. Null keys and times never
    match, and every event is returned exactly once. Events and states are unioned and sorted into one
    timeline, so the work is linear regardless of how many of each a key has.
    """
    valid_states = states.where(col(key).isNotNull() & col(time).isNotNull()).select(
        key,
        time,
        *[column for column in ties if column in states.columns],
        struct("*").alias("_state"),
    )
    timeline = union_all(
        [
            events.withColumn("_is_event", lit(True)),
            valid_states.withColumn("_is_event", lit(False)),
        ]
    )
    ordered = OrderedGroups.of(timeline, [key], [time, "_is_event", *ties])
    return (
        ordered.with_previous(name, col("_state"))
        .rows.where("_is_event")
        .select(*events.columns, name)
    )


def assign_tiers(
    df: DataFrame, value_column: str, row_key: str, tiers_df: DataFrame
) -> DataFrame:
    """Add the highest tier at or below `value_column` (`step`, `step_threshold`) and the `next_threshold`.

    `tiers_df` must have one string `step` per non-null integer `threshold`. A small tier table is inlined
    as an expression to avoid a shuffle; a larger one is unioned and sorted with `df`.
    """
    tiers = tiers_df.limit(MAX_TIERS_PER_EXPRESSION + 1).collect()
    value = col(value_column)
    if len(tiers) <= MAX_TIERS_PER_EXPRESSION:
        tiers.sort(key=lambda tier: tier.threshold)
        names = literal_array([tier.step for tier in tiers], "string")
        thresholds = literal_array([tier.threshold for tier in tiers], "bigint")
        tiers_reached = when(
            value.isNotNull(), count_at_or_below(value, thresholds, len(tiers))
        )
        return df.withColumn("_passed", tiers_reached).select(
            *df.columns,
            get(names, col("_passed") - 1).alias("step"),
            get(thresholds, col("_passed") - 1).alias("step_threshold"),
            get(thresholds, col("_passed")).alias("next_threshold"),
        )

    thresholds_df = tiers_df.select(
        col("threshold").alias(value_column), struct("step", "threshold").alias("_rung")
    )
    combined_df = union_all([df, thresholds_df]).withColumns(
        {"_all": lit(0), "_is_row": col("_rung").isNull()}
    )
    ordered = OrderedGroups.of(
        combined_df, ["_all"], [value_column, "_is_row", row_key]
    )
    with_adjacent_tiers = ordered.with_previous("_below", col("_rung")).with_next(
        "_above", col("_rung")
    )
    return with_adjacent_tiers.rows.where("_is_row").select(
        *df.columns,
        col("_below.step"),
        col("_below.threshold").alias("step_threshold"),
        when(value.isNotNull(), col("_above.threshold")).alias("next_threshold"),
    )
