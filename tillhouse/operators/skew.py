"""Hot key detection and salted joins that avoid straggler tasks on skewed data."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    lit,
    min_by,
    pmod,
    rand,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tillhouse.frames import create_literal_df
from tillhouse.session import get_shuffle_partitions
from tillhouse.sizes import fits_broadcast

LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# Hot keys are detected from a random sample whose size depends on the cluster, not on the data volume.
SAMPLES_PER_TASK = 16
MAX_SAMPLES = 32_768
HOT_KEY_MIN_SAMPLES = 8

# Use enough buckets to keep a typical bucket well below the hot key threshold.
BUCKETS_PER_TASK = 4
MAX_BUCKETS = 16_384


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], sample_exprs: Mapping[str, Column] | None = None
) -> dict[int, list[dict]]:
    """Map the `xxhash64` of each hot key to the values of `sample_exprs` in its sampled rows.

    A key is hot if it would fill at least half an average shuffle partition. In a single pass, rows are
    randomly assigned to a fixed number of slots and one random row is sampled per slot. A key's sample
    count estimates its share of the rows. Sampling only affects how work is distributed, never query results.
    """
    sample_exprs = sample_exprs or {}
    num_slots = min(
        get_shuffle_partitions(df.sparkSession) * SAMPLES_PER_TASK, MAX_SAMPLES
    )
    slotted_df = df.select(
        xxhash64(*keys).alias("key_hash"),
        *[expr.alias(name) for name, expr in sample_exprs.items()],
        (rand(1) * num_slots).cast("int").alias("slot"),
        rand(2**32).alias("chance"),
    )
    sample_df = slotted_df.groupBy("slot").agg(
        *[min_by(name, "chance").alias(name) for name in ("key_hash", *sample_exprs)]
    )
    samples_by_hash = defaultdict(list)
    for row in sample_df.collect():
        samples_by_hash[row.key_hash].append({name: row[name] for name in sample_exprs})
    return {
        key_hash: samples
        for key_hash, samples in samples_by_hash.items()
        if len(samples) >= HOT_KEY_MIN_SAMPLES
    }


def key_bucket(spark: SparkSession, key_hash: Column) -> Column:
    """Assign a key hash to one of a fixed number of buckets.

    Bucket row counts can be collected during an existing scan. If no bucket is hot, no key is hot.
    """
    return pmod(
        key_hash,
        lit(min(get_shuffle_partitions(spark) * BUCKETS_PER_TASK, MAX_BUCKETS)),
    )


def exceeds_skew_threshold(
    spark: SparkSession, row_count: int, total_rows: int
) -> bool:
    """Return whether `row_count` out of `total_rows` would fill at least half an average shuffle partition.

    Counts below the number of partitions are too small to be worth redistributing.
    """
    num_partitions = get_shuffle_partitions(spark)
    return row_count >= max(num_partitions, total_rows / num_partitions / 2)


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    typical_facts: DataFrame | None = None,
    broadcast: bool = True,
) -> DataFrame:
    """Join facts to a dimension with few rows per key: 'inner', 'left', 'left_semi' or 'left_anti'.

    A dimension within the broadcast threshold uses a plain join, which Spark runs without shuffling the
    facts. Otherwise, each hot key, including null, is salted in proportion to its frequency, and only
    those keys' dimension rows are replicated. If given, `typical_facts` is used for hot key detection;
    pass it when `facts` is streaming or expensive to recompute.

    Spark's size estimates ignore rows added by an explode. For such inputs, pass `broadcast=False`
    so that neither side is collected to the driver.
    """
    if how not in LOOKUP_JOIN_TYPES:
        raise ValueError(
            f"A lookup can't be a {how!r} join; choose from {', '.join(LOOKUP_JOIN_TYPES)}."
        )
    keys = [on] if isinstance(on, str) else list(on)
    if broadcast and fits_broadcast(dimension):
        return facts.join(dimension, keys, how)

    if how in ("left_semi", "left_anti"):
        dimension = dimension.select(keys).distinct()
    facts_to_sample = facts if typical_facts is None else typical_facts
    key_types_match = facts.select(keys).dtypes == dimension.select(keys).dtypes
    hot_keys = (
        detect_hot_keys(facts_to_sample, keys)
        if key_types_match and not facts_to_sample.isStreaming
        else {}
    )
    if hot_keys:
        facts, dimension = _salt_join_inputs(
            facts,
            dimension,
            keys,
            {key_hash: len(samples) for key_hash, samples in hot_keys.items()},
        )
    if not broadcast:
        dimension = dimension.hint("merge")
    return (
        facts.join(dimension, [*keys, "_salt"], how).drop("_salt")
        if hot_keys
        else facts.join(dimension, keys, how)
    )


def _salt_join_inputs(
    facts: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    salt_counts: Mapping[int, int],
) -> tuple[DataFrame, DataFrame]:
    # Safe to broadcast: the sample size limit bounds the number of hot keys.
    salt_count_rows = [
        {"_hash": key_hash, "_salts": count} for key_hash, count in salt_counts.items()
    ]
    salt_counts_df = F.broadcast(
        create_literal_df(
            facts.sparkSession, salt_count_rows, "_hash bigint, _salts int"
        )
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.withColumn("_hash", xxhash64(*keys)).join(
            salt_counts_df, "_hash", "left"
        )
        return joined_df.select(*df.columns, salt.alias("_salt"))

    # Salting by partition ID spreads even identical rows and is stable across task retries.
    salted_facts = add_salt(facts, spark_partition_id() % num_salts)
    replicated_dimension = add_salt(dimension, explode(sequence(lit(0), num_salts - 1)))
    return salted_facts, replicated_dimension
