"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration contracts every node into the member of its neighbourhood with the lowest hash. This
removes a constant fraction of the nodes, so a chain of any length needs a logarithmic number of
iterations, each cheaper than the last. Neighbours are only aggregated, never collected into lists.
"""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import materialize, temporary
from tillhouse.sizes import fits_driver


def build_shared_value_edges(
    df: DataFrame, node_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Build edges (`a`, `b`) linking the nodes that share a value to their minimum node, rather than pairwise."""
    node_bounds = df.groupBy(*value_cols).agg(
        F.min(node_col).alias("a"), F.max(node_col).alias("last")
    )
    shared_values = materialize(
        node_bounds.where(F.col("a") != F.col("last")).drop("last"), "shared-values"
    )
    return lookup_join(df, shared_values, value_cols).select(
        "a", F.col(node_col).alias("b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its `component`, identified by one of the component's nodes."""
    with ExitStack() as stack:

        def checkpoint(df: DataFrame) -> DataFrame:
            return stack.enter_context(temporary(df, "contraction"))

        edges, mappings = checkpoint(_deduplicate_edges(edges)), []
        while not mappings or not edges.isEmpty():
            mapping = checkpoint(_choose_representatives(edges, seed=len(mappings)))
            edges = checkpoint(
                _deduplicate_edges(_relabel_nodes(edges, ["a", "b"], mapping))
            )
            mappings.append(mapping)

        # Composing in reverse order joins each iteration's mapping once, instead of joining all nodes every time.
        final_mapping = mappings.pop()
        while mappings:
            composed = _relabel_nodes(mappings.pop(), ["host"], final_mapping)
            final_mapping = checkpoint(composed) if mappings else composed
        return materialize(
            final_mapping.withColumnRenamed("host", "component"), "components"
        )


def _relabel_nodes(
    df: DataFrame, columns: Sequence[str], mapping: DataFrame
) -> DataFrame:
    """Replace the nodes in `columns` with their representatives. Fully contracted components are unchanged."""
    result, is_small = df, fits_driver(mapping)
    for column in columns:
        result = lookup_join(
            result,
            mapping.toDF(column, "_host"),
            column,
            "left",
            typical_facts=df,
            broadcast=is_small,
        )
        result = result.withColumn(column, coalesce("_host", column)).select(df.columns)
    return result


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, excluding self-loops."""
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.where(F.col("a") != F.col("b")).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), col).alias("hash"), F.col(col).alias("host"))
        for col in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("draw")
    )
    return candidates.groupBy("node").agg(F.min("draw")["host"].alias("host"))
