"""Deduplication and latest-record selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last

from tillhouse.frames import union_all
from tillhouse.operators.grouping import find_duplicate_candidates
from tillhouse.operators.sieve import should_prefilter, prefilter_by_keys
from tillhouse.operators.skew import lookup_join
from tillhouse.sizes import is_large


class InvalidKeyError(ValueError):
    """Raised when a key that must uniquely identify rows is null or duplicated."""


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`.

    Spark applies this limit both before and after the shuffle, so each task shuffles at most
    `n` rows even for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def get_latest_by_key(df: DataFrame, key: str, *order: str) -> DataFrame:
    """Return the first row per key by the `order` columns, descending with nulls last. Null keys form one group."""
    return get_top_n_per_key(
        df, [key], [desc_nulls_last(name) for name in order], 1, "_rank"
    ).drop("_rank")


def split_duplicate_candidates(
    df: DataFrame, key: str, *other_dfs: DataFrame
) -> tuple[DataFrame, ...]:
    """Split `df` into rows whose key may be duplicated in it or in `other_dfs`, and the rest, which need no shuffle.

    Only keys are shuffled to compute the split. A small table is returned unsplit, as a one-element tuple.
    """
    keys = union_all(source.select(key) for source in (df, *other_dfs))
    if not is_large(df) or keys.dtypes != df.select(key).dtypes:
        return (df,)
    return prefilter_by_keys(
        df,
        keys.groupBy(key).agg(count("*").alias("_rows")).where(col("_rows") > 1),
        [key],
    )


def apply_changes(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change log to a table, upserting the change with the highest `change_id` for each `id`.

    A change with `_removed` set to true deletes the row. Columns that exist only in the log are null on
    unchanged rows. For a large table, only rows that may have changed are shuffled; for a large log,
    only changes whose id may be duplicated.
    """
    candidates, *unique_parts = split_duplicate_candidates(changes, "id")
    latest = union_all(
        [get_latest_by_key(candidates, "id", "change_id"), *unique_parts]
    )
    if "_removed" in latest.columns:
        latest = latest.where(~col("_removed").eqNullSafe(True))
    changed_ids = changes.select("id")
    unaffected_parts = []
    if should_prefilter(df, changed_ids, ["id"]):
        df, *unaffected_parts = prefilter_by_keys(df, changed_ids, ["id"])
    unchanged = df.join(changed_ids.distinct(), "id", "left_anti")
    return union_all(
        [unchanged, *unaffected_parts, latest.drop("change_id", "_removed")]
    )


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the duplicate keys with their `row_count`. Rows with a null in any key column are ignored."""
    non_null_keys = df.where(
        " AND ".join(f"`{name}` IS NOT NULL" for name in keys)
    ).select(*keys)
    grouped = find_duplicate_candidates(non_null_keys, *keys).groupBy(*keys)
    return grouped.agg(count("*").alias("row_count")).where(col("row_count") > 1)


def require_unique(df: DataFrame, *keys: str) -> None:
    """Raise `InvalidKeyError` if any key is duplicated or contains a null."""
    is_invalid = " OR ".join(["count > 1", *[f"`{name}` IS NULL" for name in keys]])
    violation = df.groupBy(*keys).count().where(is_invalid).first()
    if violation:
        raise InvalidKeyError(
            f"{', '.join(keys)} must identify each row, but there is {violation.asDict()}."
        )


def contested_keys(df: DataFrame, key: str, priority: Column) -> DataFrame:
    """Return the duplicate keys, each with its highest `priority` as `best`."""
    candidates = find_duplicate_candidates(df, key)
    key_stats = candidates.groupBy(key).agg(
        F.max(priority).alias("best"), count("*").alias("row_count")
    )
    return key_stats.where(col("row_count") > 1).drop("row_count")


def split_duplicates(
    df: DataFrame, duplicate_keys: DataFrame, key: str, priority: Column
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the highest-`priority` row per key and the remaining duplicates.

    `duplicate_keys` is the result of `contested_keys`, and `priority` must be unique within each key. If the duplicate
    keys can be broadcast, `df` is never shuffled; otherwise only rows whose key may be duplicated are.
    """
    unique_parts = []
    if should_prefilter(df, duplicate_keys, [key]):
        df, *unique_parts = prefilter_by_keys(df, duplicate_keys, [key])
    joined = lookup_join(
        df, duplicate_keys.withColumnRenamed("best", "_best"), key, "left"
    )
    is_best = col("_best").isNull() | (priority == col("_best"))
    deduplicated = joined.where(is_best).select(df.columns)
    duplicates = joined.where(~is_best).select(df.columns)
    return union_all([deduplicated, *unique_parts]), duplicates
