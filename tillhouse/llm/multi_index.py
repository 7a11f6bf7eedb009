"""Find all pairs of 64-bit fingerprints within a Hamming distance using multi-index hashing (Norouzi et al. 2012).

If two fingerprints differ in at most d bits, at least one of their m segments differs in at most d // m bits. Each
fingerprint is therefore indexed by its segments, probes the small Hamming ball around each segment, and verifies
the full distance to every candidate.

Large clusters of near-duplicates skew a few buckets. These are split into chunks, with the chunk id computed by
XOR-folding the bits outside the segment. Each differing bit flips at most one bit of the id, so a probe only visits
a Hamming ball of chunks. This preserves every match without putting a skewed bucket in one task or comparing all
of its pairs.
"""

from collections.abc import Iterable
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    inline,
    lit,
    log2,
    when,
)

from tillhouse.functions.arrays import literal_array
from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import materialize

FINGERPRINT_BITS = 64
# A bucket is keyed by its segment's bitmask and the value of the masked bits.
BUCKET_COLUMNS = ["mask", "value"]


def find_near_fingerprints(
    fingerprints: DataFrame, max_distance: int, segments: int, chunk_size: int
) -> DataFrame:
    """Return rows of a `fingerprint` and its `near` matches, covering every pair within `max_distance` at least once.

    More `segments` give smaller Hamming balls but larger buckets. Buckets with over `chunk_size` members are split.
    """
    segment_bounds = pairwise(
        FINGERPRINT_BITS * i // segments for i in range(segments + 1)
    )
    probe_masks = [
        {"mask": _bitmask(range(*bounds)), "flips": flips}
        for bounds in segment_bounds
        for flips in _hamming_ball(range(*bounds), max_distance // segments)
    ]
    segment_value = col("fingerprint").bitwiseAND(col("mask"))
    expanded = fingerprints.select(
        "fingerprint",
        inline(literal_array(probe_masks, "struct<mask bigint, flips bigint>")),
    )
    expanded = expanded.withColumn(
        "value", segment_value.bitwiseXOR(col("flips"))
    ).drop("flips")
    # Hamming distance is symmetric, so it is enough to probe values up to the fingerprint's own segment value.
    entries = expanded.where(col("value") == segment_value)
    probes = expanded.where(col("value") <= segment_value)

    bucket_sizes = entries.groupBy(BUCKET_COLUMNS).agg(
        ceil(log2(count("*") / chunk_size)).cast("int").alias("chunk_bits")
    )
    skewed = materialize(bucket_sizes.where(col("chunk_bits") > 0), "crowded-buckets")
    index = (
        _assign_chunks(entries, skewed)
        .groupBy(*BUCKET_COLUMNS, "chunk")
        .agg(collect_list("fingerprint").alias("members"))
    )

    max_chunk_bits = skewed.agg(F.max("chunk_bits")).first()[0] or 0
    chunk_flips = literal_array(
        [
            _hamming_ball(range(bits), max_distance)
            for bits in range(max_chunk_bits + 1)
        ],
        "array<bigint>",
    )
    remaining_distance = max_distance - bit_count(
        segment_value.bitwiseXOR(col("value"))
    )
    chunk_probes = (
        _assign_chunks(probes, skewed)
        .withColumn("flips", explode(chunk_flips[coalesce("chunk_bits", lit(0))]))
        .where(bit_count("flips") <= remaining_distance)
        .select(
            *BUCKET_COLUMNS,
            col("chunk").bitwiseXOR(col("flips")).alias("chunk"),
            "fingerprint"
        )
    )

    def is_near(candidate: Column) -> Column:
        return bit_count(candidate.bitwiseXOR(col("fingerprint"))).between(
            1, max_distance
        )

    # Don't broadcast: both sides are many times larger than Spark estimates, and grow with the corpus.
    matches = lookup_join(
        chunk_probes, index, [*BUCKET_COLUMNS, "chunk"], broadcast=False
    ).where(exists("members", is_near))
    return matches.select("fingerprint", F.filter("members", is_near).alias("near"))


def _assign_chunks(df: DataFrame, skewed_buckets: DataFrame) -> DataFrame:
    """Add each bucket's `chunk_bits` (null unless it is skewed) and each fingerprint's `chunk` id."""
    xor_fold = expr(
        "aggregate(sequence(0, 63, chunk_bits), 0L, (folded, shift) -> folded ^ ((fingerprint & ~mask) >>> shift))"
        " & ((1L << chunk_bits) - 1)"
    )
    chunk_id = when(col("chunk_bits").isNull(), 0).otherwise(xor_fold)
    return lookup_join(df, skewed_buckets, BUCKET_COLUMNS, "left").withColumn(
        "chunk", chunk_id
    )


def _hamming_ball(positions: range, radius: int) -> list[int]:
    """Return every XOR mask that flips at most `radius` of the bits at `positions`."""
    return [
        _bitmask(flipped)
        for num_flips in range(radius + 1)
        for flipped in combinations(positions, num_flips)
    ]


def _bitmask(positions: Iterable[int]) -> int:
    return sum(
        -(1 << position) if position == FINGERPRINT_BITS - 1 else 1 << position
        for position in positions
    )
