"""Quantile scoring without a single-partition sort.

A value's score is 1 + floor(bands * w / n), where w of the n rows have a strictly lower value. This
equals one plus the number of boundaries below it, where the k-th boundary is the value at position
ceil(k * n / bands). Only those boundaries need to be computed, and scoring itself needs no shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    percentile_approx,
    struct,
)

from tillhouse.operators.ordered import OrderedGroups
from tillhouse.scratch import temporary


def exact_boundaries(
    rows: DataFrame, measures: Mapping[str, Column], bands: int
) -> dict[str, list]:
    """Compute the `bands - 1` quantile boundaries of each measure. Measures must be non-null and share a type."""
    row_count = rows.count()
    stacked = array(
        *[
            struct(lit(n).alias("measure"), v.alias("value"))
            for n, v in measures.items()
        ]
    )
    positions = array(*[lit(-(-band * row_count // bands)) for band in range(1, bands)])
    is_boundary = col("position").between(col("lower") + 1, col("lower") + col("count"))

    with temporary(
        rows.select(inline(stacked)).groupBy("measure", "value").count(), "histogram"
    ) as histogram:
        ranked_df = (
            OrderedGroups.of(histogram, ["measure"], ["value"])
            .with_sum_before("lower", col("count"))
            .rows
        )
        boundary_rows = (
            ranked_df.withColumn("position", explode(positions))
            .where(is_boundary)
            .collect()
        )
    return {
        name: sorted(row.value for row in boundary_rows if row.measure == name)
        for name in measures
    }


def approximate_boundaries(
    rows: DataFrame, measures: Mapping[str, Column], bands: int, accuracy: int = 10_000
) -> dict[str, list]:
    """Estimate the boundaries in one pass with a quantile sketch. The rank error is at most n / `accuracy`."""
    quantiles = [band / bands for band in range(1, bands)]
    boundaries_df = rows.agg(
        *[
            percentile_approx(v, quantiles, accuracy).alias(n)
            for n, v in measures.items()
        ]
    )
    return {
        name: boundaries or []
        for name, boundaries in boundaries_df.first().asDict().items()
    }


def score(value: Column, boundaries: Sequence) -> Column:
    """Return one plus the number of boundaries below `value`, so ties get the same score."""
    return sum(((value > lit(boundary)).cast("int") for boundary in boundaries), lit(1))
