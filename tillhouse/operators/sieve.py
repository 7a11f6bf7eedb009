"""Bloom filter prefiltering: separate rows that cannot match a set of lookup keys, without shuffling them.

The lookup keys are encoded as a blocked Bloom filter: a table of 64-bit words, where each key sets a few bits
in one word. Its size is bounded, so it can be broadcast regardless of the key count. More keys only raise the
false positive rate, and an exact join or count must follow.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.sizes import fits_broadcast, is_large

WORD_NUMBER_BITS = 20
BITS_PER_KEY = 3


def should_prefilter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], growth_factor: int = 1
) -> bool:
    """Return whether the join would shuffle a large `df` and the key types match, so that hashes are comparable.

    The size of `lookup_df` is multiplied by `growth_factor` when checking whether it can be broadcast.
    """
    key_types_match = df.select(*keys).dtypes == lookup_df.select(*keys).dtypes
    return (
        key_types_match
        and not fits_broadcast(lookup_df, growth_factor)
        and is_large(df)
    )


def prefilter_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `keys` may occur in `lookup_df` (null-safe) and the rest. Each result scans `df`."""
    return prefilter_by_hash(df, xxhash64(*keys), lookup_df.select(xxhash64(*keys)))


def prefilter_by_hash(
    df: DataFrame, key_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose 64-bit `key_hash` may occur in the single-column `hashes` and the rest."""
    word_index = _word(col("_hash"))
    bitmask = _bits(col("_hash"))
    bloom_df = (
        hashes.toDF("_hash")
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bitmask).alias("_bits"))
    )
    probed_df = df.withColumn("_hash", key_hash).join(
        broadcast(bloom_df), word_index == col("_word"), "left"
    )
    may_match = bitmask.bitwiseOR(col("_bits")).eqNullSafe(coalesce("_bits", lit(0)))
    return probed_df.where(may_match).drop("_hash", *bloom_df.columns), probed_df.where(
        ~may_match
    ).drop("_hash", *bloom_df.columns)


def _word(key_hash: Column) -> Column:
    return shiftrightunsigned(key_hash, 64 - WORD_NUMBER_BITS)


def _bits(key_hash: Column) -> Column:
    bit_positions = [
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    ]
    return reduce(
        lambda bitmask, bit: bitmask.bitwiseOR(bit),
        [
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in bit_positions
        ],
    )
