"""Level-wise frequent itemset mining, extending itemsets by one item per iteration.

Infrequent items are pruned first, which bounds the row size: the number of frequent items can't
exceed the mean basket size divided by the minimum support. Each basket then emits rows only for the
frequent itemsets it contains and their candidate extensions, and counts are partially aggregated
before every shuffle. As a result, only itemsets that occur are counted, task memory doesn't grow with
the number of baskets, and a basket with thousands of items is split across tasks.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
)

from tillhouse.frames import union_all
from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import materialize, temporary
from tillhouse.session import get_shuffle_partitions

# Maximum number of items from one basket that a single task extends an itemset with.
BLOCK_ITEMS = 128


def find_frequent_itemsets(basket_items: DataFrame, least_baskets: int) -> DataFrame:
    """Return all itemsets of two or more sorted `items` whose exact `basket_count` is at least `least_baskets`.

    `basket_items` must have one row per `basket` and string `item`, both non-null. It is scanned more than once.
    """
    item_counts = (
        basket_items.groupBy("item").count().where(col("count") >= least_baskets)
    )
    levels = []
    with ExitStack() as stack:
        frequent_items = stack.enter_context(
            temporary(item_counts.select("item"), "frequent-items")
        )
        baskets = lookup_join(
            basket_items, frequent_items, "item", "left_semi"
        ).groupBy("basket")
        projected = baskets.agg(sort_array(collect_list("item")).alias("usable"))
        projected = projected.select(
            array().cast("array<string>").alias("items"), "usable"
        )
        while not levels or not levels[-1].isEmpty():
            extended = _extend_itemsets(
                stack.enter_context(
                    temporary(projected.where(size("usable") > 1), "baskets")
                )
            )
            candidates = extended.select("items", explode("rest").alias("item"))
            counts = candidates.groupBy("items", "item").agg(
                count("*").alias("basket_count")
            )
            levels.append(
                materialize(
                    counts.where(col("basket_count") >= least_baskets), "frequent-sets"
                )
            )
            projected = _prune_candidates(extended, levels[-1])
    return union_all(levels).select(
        array_append("items", col("item")).alias("items"), "basket_count"
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each row's `items` with each of its `usable` items, returning the items after that one as `rest`."""
    needs_split = size("usable") > BLOCK_ITEMS
    block_starts = explode(sequence(lit(1), size("usable"), lit(BLOCK_ITEMS)))
    blocks = (
        itemsets.where(needs_split)
        .withColumn("start", block_starts)
        .select(
            "items", F.slice("usable", col("start"), size("usable")).alias("usable")
        )
        .repartition(get_shuffle_partitions(itemsets.sparkSession))
    )
    return (
        union_all([itemsets.where(~needs_split), blocks])
        .select(
            "items",
            "usable",
            posexplode(F.slice("usable", 1, BLOCK_ITEMS)).alias("index", "item"),
        )
        .select(
            array_append("items", col("item")).alias("items"),
            F.slice("usable", col("index") + 2, size("usable")).alias("rest"),
        )
    )


def _prune_candidates(itemsets: DataFrame, frequent_itemsets: DataFrame) -> DataFrame:
    """Keep as `usable` only the items in `rest` that are frequent extensions of `items`.

    An itemset can only be extended by items that also extend its parent (the Apriori property).
    """
    extensions = frequent_itemsets.groupBy("items").agg(
        collect_list("item").alias("extensions")
    )
    candidate_items = sort_array(array_intersect("rest", "extensions")).alias("usable")
    return lookup_join(itemsets, extensions, "items").select("items", candidate_items)
