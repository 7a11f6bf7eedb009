"""Uniform random shuffle into exactly sized shards, using a communication matrix (Gustedt 2003).

Each partition permutes its rows. The number it sends to each shard is sampled from the multivariate
hypergeometric distribution, matching a uniform permutation of all rows. The partitions split their rows
by those counts and exchange them, and each shard permutes the rows it receives.

Rows are processed only by built-in DataFrame functions. The matrix has a bounded size and is a literal in the plan.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    xxhash64,
)

from tillhouse.functions.arrays import count_at_or_below, literal_array
from tillhouse.llm.columns import unique_column_name
from tillhouse.scratch import materialize
from tillhouse.session import get_shuffle_partitions

# Input partitions are coalesced to keep the matrix within this size.
MAX_CELLS = 1 << 20
# monotonically_increasing_id() stores the row number in this many low bits, with the partition id above them.
ROW_BITS = 33
RANGES_PER_TASK = 4


def shuffle_into_shards(df: DataFrame, num_shards: int, *, seed: int = 0) -> DataFrame:
    """Assign each row a zero-based `shard` and a consecutive zero-based `slot` within it, uniformly at random.

    Shard sizes differ by at most one row, with the larger shards first. Assignment ignores column values, so
    nulls, long texts and duplicate rows need no special handling and there is no key skew. With fewer rows than
    shards, the last shards are empty, and empty input returns no rows. Existing `shard` or `slot` columns are
    replaced, and all others pass through. The result is deterministic for the same seed and input partitions.
    """
    if not 1 <= num_shards <= MAX_CELLS:
        raise ValueError(f"The number of shards must be from 1 to {MAX_CELLS}.")
    df = df.drop("shard", "slot")
    row_id_col = unique_column_name(df, "ticket")
    # Materialize the row ids so that a task retried after executor loss can't assign rows differently.
    permuted = materialize(
        df.coalesce(MAX_CELLS // num_shards)
        .withColumn(
            row_id_col, xxhash64(lit(seed), lit("send"), monotonically_increasing_id())
        )
        .sortWithinPartitions(row_id_col)
        .withColumn(row_id_col, monotonically_increasing_id()),
        "permuted",
    )
    sharded = permuted.withColumn(
        "shard", _shard_id(permuted, col(row_id_col), num_shards, seed)
    )
    return _assign_slots(
        sharded, xxhash64(lit(seed), lit("receive"), row_id_col), num_shards
    ).drop(row_id_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `shuffle_into_shards` to a new directory, partitioned by shard, each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_communication_matrix(
    partition_sizes: Sequence[int], num_shards: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample the partition-to-shard row counts. Rows sum to `partition_sizes`, columns to near-equal shard sizes."""
    base_size, remainder = divmod(sum(partition_sizes), num_shards)
    capacity = base_size + (np.arange(num_shards) < remainder)
    matrix = np.zeros((len(partition_sizes), num_shards), np.int64)
    for partition_id, size in enumerate(partition_sizes):
        matrix[partition_id] = _multivariate_hypergeometric(capacity, size, rng)
        capacity = capacity - matrix[partition_id]
    return matrix


def _multivariate_hypergeometric(
    population: np.ndarray, num_draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Return per-category counts of `num_draws` draws without replacement. NumPy's sampler caps at a billion items.

    Bernoulli sampling gives a uniform subset. If the subset is too small, accept it and draw the remainder
    from the other items; if it is too large, continue sampling within it.
    """
    counts = np.zeros_like(population)
    while num_draws:
        sample = rng.binomial(population, num_draws / population.sum())
        if sample.sum() > num_draws:
            population = sample
        else:
            counts = counts + sample
            population = population - sample
            num_draws = num_draws - sample.sum()
    return counts


def _shard_id(
    permuted: DataFrame, row_id: Column, num_shards: int, seed: int
) -> Column:
    partition_id = shiftright(row_id, ROW_BITS).cast("int")
    row_counts = dict(permuted.groupBy(partition_id).count().collect())
    partition_sizes = [
        row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)
    ]
    cell_ends = (
        sample_communication_matrix(
            partition_sizes, num_shards, np.random.default_rng(seed)
        )
        .cumsum()
        .tolist()
    )
    partition_offsets = literal_array(
        [0, *cell_ends[num_shards - 1 :: num_shards]], "bigint"
    )
    position = partition_offsets[partition_id] + row_id.bitwiseAND((1 << ROW_BITS) - 1)
    return (
        count_at_or_below(position, literal_array(cell_ends, "bigint"), len(cell_ends))
        % num_shards
    )


def _assign_slots(sharded: DataFrame, order: Column, num_shards: int) -> DataFrame:
    """Number each shard's rows by the random key `order`, splitting shards into ranges that are sorted in parallel."""
    range_bits = (
        RANGES_PER_TASK * get_shuffle_partitions(sharded.sparkSession) // num_shards + 1
    ).bit_length()
    range_col = unique_column_name(sharded, "range")
    offset_col = unique_column_name(sharded, "first_slot")
    ranged = sharded.withColumn(range_col, shiftright(order, 64 - range_bits))
    rows_before = F.sum("count").over(
        Window.partitionBy("shard").orderBy(range_col)
    ) - col("count")
    # Safe to broadcast: a few rows per shard and shuffle task, regardless of data size.
    offsets = (
        ranged.groupBy("shard", range_col)
        .count()
        .select("shard", range_col, rows_before.alias(offset_col))
    )
    numbered = ranged.withColumn(
        "slot",
        row_number().over(Window.partitionBy("shard", range_col).orderBy(order)) - 1,
    )
    with_offsets = numbered.join(broadcast(offsets), ["shard", range_col], "left")
    slot = (col(offset_col) + col("slot")).alias("slot")
    return with_offsets.select(
        *[f"`{name.replace('`', '``')}`" for name in sharded.columns], slot
    )
