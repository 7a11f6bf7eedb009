import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import explode, xxhash64

from tests.support.rows import create_df, collect_rows
from tests.support.work import get_query_plan
from tillhouse.llm.multi_index import find_near_fingerprints


@pytest.mark.parametrize(("max_distance", "segments"), [(3, 2), (3, 4), (2, 1)])
def test_near_pairs_in_dense_cluster_match_brute_force(spark, max_distance, segments):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    flippable_bits = [0, 31, 32, 63, *rng.sample(range(1, 31), 10), 40, 50]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(6)))
        for _ in range(1_500)
    }
    unsigned = np.array(sorted(fingerprints), np.uint64)
    signed = unsigned.view(np.int64)
    expected_indices = np.argwhere(
        np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance
    )

    matches = find_near_fingerprints(
        create_df(spark, "fingerprint long", zip(signed)),
        max_distance,
        segments,
        chunk_size=2,
    )
    actual_pairs = collect_rows(matches, "fingerprint", explode("near"))
    assert set(map(frozenset, actual_pairs)) == {
        frozenset(pair)
        for pair in signed[expected_indices].tolist()
        if pair[0] != pair[1]
    }


def test_index_lookup_uses_sort_merge_join_even_for_small_inputs(spark):
    fingerprints = spark.range(1_000).select(xxhash64("id").alias("fingerprint"))
    plan = get_query_plan(
        find_near_fingerprints(fingerprints, max_distance=3, segments=2, chunk_size=256)
    )
    assert re.findall(r"(\w+Join)\s+Left keys.*chunk#", plan) == ["SortMergeJoin"]
