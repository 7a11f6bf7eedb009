"""Skew-tolerant ordered window functions.

A standard window sorts each group in a single task. Here, hot groups are range-partitioned into slices
using boundaries sampled from their own rows. The window runs within each slice, and one partial
aggregate per slice propagates results to the other slices. The number of boundaries is capped, so the
partial aggregates can be broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tillhouse.functions.arrays import count_at_or_below, literal_array
from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators.skew import detect_hot_keys

SLICE = "_slice"
IS_HOT = "_is_hot"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted ascending by `order`, which should be unique within each group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_hot_groups: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Detect hot groups in `df` and range-partition them into slices. All other rows get a null slice."""
        dtypes = dict(df.dtypes)
        sort_exprs = {
            f"by_{name}": (
                unix_micros(name) if dtypes[name] == "timestamp" else col(name)
            )
            for name in order
        }
        hot_keys = detect_hot_keys(df, keys, sort_exprs)
        if not hot_keys:
            return cls(df.withColumn(SLICE, lit(None).cast("int")), keys, order, False)

        key_hash = xxhash64(*keys)
        sort_key = struct(
            key_hash.alias("key_hash"),
            *[expr.alias(name) for name, expr in sort_exprs.items()],
        )
        boundaries = [
            {"key_hash": hot_hash, **sample}
            for hot_hash, samples in hot_keys.items()
            for sample in samples
        ]
        ((_, boundary_type),) = df.select(sort_key).dtypes
        sorted_boundaries = sort_array(literal_array(boundaries, boundary_type))
        sliced = df.withColumn(IS_HOT, key_hash.isin(list(hot_keys))).withColumn(
            SLICE,
            when(
                col(IS_HOT),
                count_at_or_below(sort_key, sorted_boundaries, len(boundaries)),
            ),
        )
        return cls(sliced, keys, order, True)

    @property
    def rows(self) -> DataFrame:
        """Return the DataFrame with all added columns, excluding the internal slicing columns."""
        return self.sliced.drop(SLICE, IS_HOT)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows without triggering another shuffle."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the last non-null `value` from the group's preceding rows."""
        return self._with_nearest(name, value, ascending=True)

    def with_next(self, name: str, value: Column) -> OrderedGroups:
        """Add the first non-null `value` from the group's following rows."""
        return self._with_nearest(name, value, ascending=False)

    def with_sum_before(self, name: str, value: Column) -> OrderedGroups:
        """Add the running total of `value` over the group's preceding rows, or 0 for the first row."""
        df = self._with_parts(
            F.sum(value), F.sum(value), F.sum("_summary"), ascending=True
        )
        return self._finished(
            df, name, zero_if_null("_within") + zero_if_null("_carried")
        )

    def _with_nearest(self, name: str, value: Column, ascending: bool) -> OrderedGroups:
        last_by = max_by if ascending else min_by
        summary_agg = last_by(value, when(value.isNotNull(), struct(*self.order)))
        within_slice_agg = last(value, ignorenulls=True)
        cross_slice_agg = last("_summary", ignorenulls=True)
        df = self._with_parts(within_slice_agg, summary_agg, cross_slice_agg, ascending)
        return self._finished(df, name, coalesce("_within", "_carried"))

    def _with_parts(
        self,
        within_slice_agg: Column,
        summary_agg: Column,
        cross_slice_agg: Column,
        ascending: bool,
    ) -> DataFrame:
        """Add partial aggregates over preceding rows in the slice (`_within`) and preceding slices (`_carried`)."""
        df = self.sliced.withColumn(
            "_within",
            within_slice_agg.over(
                _preceding_rows_window([*self.keys, SLICE], self.order, ascending)
            ),
        )
        if not self.has_hot_groups:
            return df.withColumn("_carried", lit(None))
        slice_key = struct(*self.keys, SLICE).alias("_which")
        cross_slice_df = (
            self.sliced.where(IS_HOT)
            .groupBy(*self.keys, SLICE)
            .agg(summary_agg.alias("_summary"))
            .select(
                slice_key,
                cross_slice_agg.over(
                    _preceding_rows_window(self.keys, [SLICE], ascending)
                ).alias("_carried"),
            )
        )
        return df.select("*", slice_key).join(
            broadcast(cross_slice_df), "_which", "left"
        )

    def _finished(self, df: DataFrame, name: str, value: Column) -> OrderedGroups:
        return replace(self, sliced=df.select(*self.sliced.columns, value.alias(name)))


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[str], ascending: bool
) -> WindowSpec:
    direction = asc if ascending else desc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)
