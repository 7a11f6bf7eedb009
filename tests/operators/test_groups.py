import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support.rows import create_df, collect_rows
from tillhouse.files import Folder
from tillhouse.operators.components import (
    connected_components,
    build_shared_value_edges,
)
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.scratch import shared_folder


def collect_component_sets(components_df):
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(components_df, "node", "component"):
        nodes_by_component[component].add(node)
    return {frozenset(nodes) for nodes in nodes_by_component.values()}


def test_connected_components_match_set_merging_reference(spark):
    rng = random.Random(5)
    chain_edges = [(n, n + 1) for n in range(400)]
    star_edges = [(1_000, n) for n in range(1_001, 1_300)]
    random_edges = [
        (rng.randrange(2_000, 2_300), rng.randrange(2_000, 2_300)) for _ in range(120)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *chain_edges[:5], (5_000, 5_000)]

    expected = set()
    for edge in edges:
        overlapping = {
            component for component in expected if not component.isdisjoint(edge)
        }
        expected = expected - overlapping | {frozenset(edge).union(*overlapping)}
    actual = collect_component_sets(
        connected_components(create_df(spark, "a int, b int", edges))
    )
    assert actual == {component for component in expected if len(component) > 1}


def test_shared_value_produces_one_edge_per_row(spark):
    df = spark.range(3_000).withColumn("value", lit("shared"))
    assert build_shared_value_edges(df, "id", ["value"]).count() == 3_000


@pytest.mark.parametrize("least_baskets", [4, 30, 1_000])
def test_frequent_itemsets_match_brute_force(spark, least_baskets):
    rng = random.Random(8)
    items = ["a", "B", "b", "é", "", "a,b", "😀", "￥", *"klmnop"]
    baskets = [
        sorted({"a", *rng.sample(items, rng.choice([0, 1, 3, 6]))}) for _ in range(150)
    ] + [sorted(items)]
    support_counts = Counter(
        s
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for s in combinations(basket, size)
    )

    basket_items_df = create_df(
        spark,
        "basket int, item string",
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
    )
    actual = [
        (tuple(itemset), count)
        for itemset, count in collect_rows(
            find_frequent_itemsets(basket_items_df, least_baskets)
        )
    ]
    assert sorted(actual) == sorted(
        (itemset, count)
        for itemset, count in support_counts.items()
        if count >= least_baskets
    )


def test_large_basket_is_not_truncated(spark):
    large_basket_rows = [(0, f"item {n:05d}") for n in range(20_000)]
    small_basket_rows = [
        (basket_id, item)
        for basket_id in (1, 2)
        for item in ("item 00000", "item 19999")
    ]
    itemsets_df = find_frequent_itemsets(
        create_df(
            spark, "basket int, item string", large_basket_rows + small_basket_rows
        ),
        least_baskets=3,
    )
    assert collect_rows(itemsets_df) == [(["item 00000", "item 19999"], 3)]


def test_finds_all_frequent_pairs_in_multi_block_basket(spark):
    large_basket_rows = [(-1, f"item {n:03d}") for n in range(300)]
    pairs = [(f"item {n:03d}", f"item {299 - n:03d}") for n in range(150)]
    small_basket_rows = [
        (basket_id, item) for basket_id, pair in enumerate(pairs) for item in pair
    ]
    itemsets_df = find_frequent_itemsets(
        create_df(
            spark, "basket int, item string", large_basket_rows + small_basket_rows
        ),
        least_baskets=2,
    )
    assert sorted(collect_rows(itemsets_df)) == [(list(pair), 2) for pair in pairs]


def test_many_frequent_items_generate_only_cooccurring_pairs(spark):
    basket_items_df = spark.range(200_000).selectExpr(
        "id DIV 2 AS basket", "string(id % 40000) AS item"
    )
    itemsets_df = find_frequent_itemsets(basket_items_df, least_baskets=5)
    assert collect_rows(
        itemsets_df.groupBy(F.size("items"), "basket_count").count()
    ) == [(2, 5, 20_000)]


def test_intermediate_iteration_outputs_are_cleaned_up(spark):
    scratch_dir = Folder(spark, f"{shared_folder(spark)}/tillhouse")
    initial_entries = set(scratch_dir.names())
    connected_components(spark.range(30).selectExpr("id AS a", "id + 1 AS b"))
    find_frequent_itemsets(
        spark.range(12).selectExpr("id % 4 AS basket", "string(id % 3) AS item"),
        least_baskets=2,
    )
    assert {
        name.rpartition("-")[0] for name in set(scratch_dir.names()) - initial_entries
    } == {"components", "frequent-sets"}
