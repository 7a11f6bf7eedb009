"""Diff two versions of a table using null-safe equality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    lit,
    shiftright,
    struct,
    try_sum,
    when,
    xxhash64,
)

from tillhouse.frames import union_all
from tillhouse.functions.keys import row_hash
from tillhouse.functions.numbers import is_finite
from tillhouse.functions.text import concat_matching_names
from tillhouse.operators.grouping import aggregate_high_cardinality
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.operators.sieve import should_prefilter, prefilter_by_keys
from tillhouse.operators.skew import exceeds_skew_threshold, key_bucket, lookup_join
from tillhouse.scratch import COMPACT, materialize, temporary

SIDES = ("old", "new")
HASH_SUM_TYPE = "decimal(28,0)"


def diff_rows(old: DataFrame, new: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that were 'added', 'removed' or 'changed' between tables with one row per key.

    `changed_columns` lists the columns that differ for a changed key, in schema order.
    """
    value_cols = [name for name in old.columns if name not in keys]
    key_struct = struct(*keys).alias("key")
    joined = old.select(key_struct, struct(*value_cols).alias("old")).join(
        new.select(key_struct, struct(*value_cols).alias("new")), "key", "full_outer"
    )
    before, after = col("old"), col("new")
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_columns = concat_matching_names(
        {name: ~before[name].eqNullSafe(after[name]) for name in value_cols}
    )
    return joined.where(~before.eqNullSafe(after)).select(
        "key.*",
        change_type.alias("change_type"),
        when(change_type == "changed", changed_columns).alias("changed_columns"),
    )


def count_row_occurrences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count each distinct row as `old_copies` and `new_copies`, for tables that may contain duplicates."""
    tagged = union_all(
        [old.withColumn("_is_new", lit(False)), new.withColumn("_is_new", lit(True))]
    )
    return tagged.groupBy(*old.columns).agg(
        count_if(~col("_is_new")).alias("old_copies"),
        count_if("_is_new").alias("new_copies"),
    )


def diff_keys(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    amount: Column,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return the keys that were 'added', 'removed' or 'changed' between tables with any number of rows per key.

    A column has changed for a key if its sorted values differ, including duplicates; `changed_columns` lists these
    alphabetically. Finite doubles are equal within an absolute or relative `tolerance`. Each key includes its row
    counts as `old_rows` and `new_rows`, and the sums of `amount` as `old_amount` and `new_amount`.

    Values are never collected per key. They are compared by checksum (a sum of hashes), which allows partial
    aggregation. Checksums over the full tables first identify the changed columns, and only those are shuffled.
    An extra scan is needed only if a key has multiple doubles whose checksums differ but which may be within tolerance.
    """
    compare_cols, may_be_hot = _find_changed_columns(old, new, keys)
    double_cols = [
        name for name, dtype in old.dtypes if dtype == "double" and name in compare_cols
    ]
    projection = [
        struct(*keys).alias("key"),
        struct(*compare_cols).alias("row"),
        amount.alias("amount"),
    ]
    tagged = union_all(
        df.select(*projection, lit(name).alias("side"))
        for name, df in zip(SIDES, (old, new))
    )
    side_aggs = [
        _summary(side, compare_cols, double_cols).alias(side) for side in SIDES
    ]
    summaries = aggregate_high_cardinality(
        tagged, ["key"], *side_aggs, may_be_hot=may_be_hot
    )

    before, after = col("old"), col("new")
    count_differs = before["rows"] != after["rows"]
    differs = dict.fromkeys(sorted(old.columns), count_differs)
    differs |= {
        name: count_differs | (before["hashes"][name] != after["hashes"][name])
        for name in compare_cols
    }
    is_unresolved = lit(False)
    for name in double_cols:
        old_max = before["greatest"][name]
        new_max = after["greatest"][name]
        max_differs = (_tolerance_lower_bound(old_max, tolerance) > new_max) | (
            _tolerance_lower_bound(new_max, tolerance) > old_max
        )
        differs[name] = (
            count_differs | (old_max.isNull() != new_max.isNull()) | max_differs
        )
        is_unresolved |= (
            (after["rows"] > 1)
            & (before["hashes"][name] != after["hashes"][name])
            & ~differs[name]
        )

    stats = {
        f"{side}_{stat}": col(side)[stat]
        for stat in ("rows", "amount")
        for side in SIDES
    }
    comparisons = summaries.where(
        count_differs | (before["hashes"] != after["hashes"])
    ).select(
        "key",
        struct(*[flag.alias(name) for name, flag in differs.items()]).alias("differs"),
        *[stat.alias(name) for name, stat in stats.items()],
        is_unresolved.eqNullSafe(True).alias("is_open"),
    )
    diffs = materialize(comparisons, "unequal-keys", COMPACT)
    if double_cols:
        diffs = _with_double_mismatches(diffs, tagged, double_cols, tolerance)

    changed_columns = concat_matching_names(
        {name: col("differs")[name] for name in differs}
    )
    change_type = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    return diffs.where(changed_columns.isNotNull()).select(
        "key.*",
        change_type.alias("change_type"),
        when(change_type == "changed", changed_columns).alias("changed_columns"),
        *stats,
    )


def _find_changed_columns(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> tuple[list[str], bool]:
    """Return the non-key columns that differ for at least one key, and whether there may be hot keys.

    Both come from the same scan: if no bucket of keys exceeds the skew threshold, no single key does.
    """
    spark = old.sparkSession
    columns = sorted(name for name in old.columns if name not in keys)
    signed = union_all(
        df.withColumn("_sign", lit(sign)) for df, sign in ((old, -1), (new, 1))
    )
    bucket = key_bucket(spark, col("_key_digest"))
    bucket_stats = (
        signed.withColumn("_key_digest", row_hash(*keys))
        .select(
            bucket.alias("_bucket"),
            "_sign",
            *[row_hash("_key_digest", name).alias(name) for name in columns],
        )
        .groupBy("_bucket")
        .agg(
            count("*").alias("_rows"),
            *[
                _checksums_match(col(name), col("_sign")).alias(name)
                for name in columns
            ],
        )
        .collect()
    )
    bucket_sizes = [row["_rows"] for row in bucket_stats]
    changed_columns = [
        name for name in columns if not all(row[name] for row in bucket_stats)
    ]
    return changed_columns, exceeds_skew_threshold(
        spark, max(bucket_sizes, default=0), sum(bucket_sizes)
    )


def _checksums_match(digest: Column, sign: Column) -> Column:
    # Summing the 32-bit halves separately avoids decimals. An overflow only triggers a per-key comparison.
    high, low = (
        try_sum(half * sign) for half in (shiftright(digest, 32), digest % 2**32)
    )
    return high.eqNullSafe(0) & low.eqNullSafe(0)


def _summary(side: str, columns: Sequence[str], double_cols: Sequence[str]) -> Column:
    is_side, row = col("side") == side, col("row")
    checksums = [
        F.sum(when(is_side, xxhash64(row[name]).cast(HASH_SUM_TYPE))).alias(name)
        for name in columns
    ]
    max_values = [F.max(when(is_side, row[name])).alias(name) for name in double_cols]
    return struct(
        count_if(is_side).alias("rows"),
        F.sum(when(is_side, col("amount"))).alias("amount"),
        struct(*checksums).alias("hashes"),
        *([struct(*max_values).alias("greatest")] if double_cols else []),
    )


def _with_double_mismatches(
    diffs: DataFrame, df: DataFrame, double_cols: Sequence[str], tolerance: float
) -> DataFrame:
    """Update `differs` for unresolved keys: multi-row keys where comparing the maximum doubles was inconclusive."""
    is_unresolved = col("is_open")
    if diffs.where(is_unresolved).isEmpty():
        return diffs

    # Materialize the unresolved keys so Spark sees their true size instead of estimating it from all of `diffs`.
    unresolved = materialize(diffs.where(is_unresolved), "open-keys")
    unresolved_keys = unresolved.select("key")
    has_hot_key = exceeds_skew_threshold(
        df.sparkSession, *unresolved.agg(F.max("new_rows"), F.sum("new_rows")).first()
    )
    if should_prefilter(df, unresolved_keys, ["key"]):
        df, _ = prefilter_by_keys(df, unresolved_keys, ["key"])
    unresolved_rows = lookup_join(
        df, unresolved_keys, "key", typical_facts=df if has_hot_key else unresolved_keys
    )
    mismatches = _find_double_mismatches(unresolved_rows, double_cols, tolerance)

    updated_differs = differs = col("differs")
    for name in double_cols:
        updated_differs = updated_differs.withField(
            f"`{name}`", differs[name] | array_contains("drifted", name)
        )
    resolved = (
        unresolved.join(mismatches, "key", "left")
        .withColumn("differs", updated_differs)
        .drop("drifted")
    )
    return diffs.where(~is_unresolved).unionByName(resolved)


def _find_double_mismatches(
    df: DataFrame, double_cols: Sequence[str], tolerance: float
) -> DataFrame:
    """Return, per `key`, the columns whose sorted old and new values can't be matched pairwise within the tolerance.

    Uses an ascending sweep: each value on one side subtracts 1, and each value on the other side adds 1 at its
    tolerance lower bound. The values match if and only if the running sum is never negative, whichever side subtracts.
    """
    values = df.select("key", "side", "row.*").unpivot(
        ["key", "side"], double_cols, "column", "value"
    )
    is_probe_side = col("side") == col("claimant")
    position = (
        when(is_probe_side, col("value"))
        .otherwise(_tolerance_lower_bound(col("value"), tolerance))
        .alias("place")
    )
    deltas = (
        values.withColumn("claimant", explode(lit(list(SIDES))))
        .groupBy("key", "column", "claimant", position)
        .agg(F.sum(when(is_probe_side, -1).otherwise(1)).alias("step"))
    )
    with temporary(deltas, "value-steps") as materialized:
        groups = OrderedGroups.of(
            materialized, ["key", "column", "claimant"], ["place"]
        )
        unmatched = groups.with_sum_before("spare", col("step")).rows.where(
            col("spare") + col("step") < 0
        )
        return materialize(
            unmatched.groupBy("key").agg(collect_set("column").alias("drifted")),
            "drifted-keys",
        )


def _tolerance_lower_bound(value: Column, tolerance: float) -> Column:
    return when(
        is_finite(value), value - tolerance * greatest(F.abs(value), lit(1.0))
    ).otherwise(value)
