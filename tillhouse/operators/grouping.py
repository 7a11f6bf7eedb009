"""Aggregation and duplicate detection for high-cardinality keys, most of which have only one or two rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, xxhash64

from tillhouse.operators.sieve import prefilter_by_hash
from tillhouse.operators.skew import detect_hot_keys
from tillhouse.sizes import is_large, estimate_partition_count


def aggregate_high_cardinality(
    df: DataFrame, keys: Sequence[str], *aggs: Column, may_be_hot: bool = True
) -> DataFrame:
    """Compute `df.groupBy(*keys).agg(*aggs)` with per-task memory that doesn't grow with the table.

    Map-side aggregation would hold every key a task reads and spill without reducing the shuffle. For a large table,
    only hot keys are therefore pre-aggregated. Other rows are repartitioned first, with a partition count scaled to
    the table size. Detecting hot keys costs a scan; pass `may_be_hot=False` to skip it if no key can be hot.
    """
    if not is_large(df):
        return df.groupBy(*keys).agg(*aggs)
    hot_hashes = list(detect_hot_keys(df, keys)) if may_be_hot else []
    is_hot = xxhash64(*keys).isin(hot_hashes)
    non_hot_df = (
        df.where(~is_hot)
        .repartition(estimate_partition_count(df), *keys)
        .groupBy(*keys)
        .agg(*aggs)
    )
    return (
        non_hot_df.union(df.where(is_hot).groupBy(*keys).agg(*aggs))
        if hot_hashes
        else non_hot_df
    )


def repeated_hashes(
    df: DataFrame, *keys: str | Column, may_be_hot: bool = True
) -> DataFrame:
    """Return each key `hash` that occurs in multiple rows. An empty result means the key is unique."""
    hashes = df.select(xxhash64(*keys).alias("hash"))
    hash_counts = aggregate_high_cardinality(
        hashes, ["hash"], count("*").alias("rows"), may_be_hot=may_be_hot
    )
    return hash_counts.where(col("rows") > 1).select("hash")


def find_duplicate_candidates(
    df: DataFrame, *keys: str | Column, hashes: DataFrame | None = None
) -> DataFrame:
    """Return all rows with a duplicate key, plus possible false positives. Only key hashes are shuffled.

    Pass `hashes` to reuse an existing `repeated_hashes` result for the same key.
    """
    if not is_large(df):
        return df
    candidates, _ = prefilter_by_hash(
        df, xxhash64(*keys), repeated_hashes(df, *keys) if hashes is None else hashes
    )
    return candidates
