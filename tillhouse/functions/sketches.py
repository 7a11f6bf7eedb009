"""Approximate distinct counts using HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    when,
    xxhash64,
)

# 2^14 registers: at most 16 kB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch."""
    # Hash the values first so that empty strings, which the sketch would otherwise ignore, are counted.
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), SKETCH_BITS)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate the distinct count from a sketch, independent of input order and duplicates."""
    # Sketches default to a running estimate that depends on update order. The self-union discards it.
    return hll_sketch_estimate(hll_union(sketch, sketch))
