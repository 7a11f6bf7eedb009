import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support.rows import bag, collect_rows
from tests.support.work import get_query_plan
from tillhouse.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)


def assert_exact_shards(sharded_df, num_rows, num_shards):
    assert bag(sharded_df, "shard", "slot") == Counter(
        (n % num_shards, n // num_shards) for n in range(num_rows)
    )


def test_communication_matrix_is_hypergeometric():
    rng = np.random.default_rng(1)
    cell_histogram = Counter(
        sample_communication_matrix([3, 0, 4, 5], 3, rng)[2, 1] for _ in range(4_000)
    )
    expected = [
        math.comb(4, k) * math.comb(8, 4 - k) / math.comb(12, 4) for k in range(5)
    ]
    assert [cell_histogram[k] / 4_000 for k in range(5)] == pytest.approx(
        expected, abs=0.025
    )


def test_communication_matrix_totals_are_exact_for_a_trillion_rows():
    partition_sizes = [10**12, 7, 0, 3 * 10**10]
    matrix = sample_communication_matrix(partition_sizes, 24, np.random.default_rng(2))
    assert matrix.sum(axis=1).tolist() == partition_sizes
    assert np.ptp(matrix.sum(axis=0)) == 1 and matrix.min() >= 0


def test_shuffle_is_uniform_and_deterministic_per_seed(spark):
    df = spark.range(24_011, numPartitions=7)
    sharded_df = shuffle_into_shards(df, 6)
    assert_exact_shards(sharded_df, 24_011, 6)
    ids, shards, slots = np.array(sorted(collect_rows(sharded_df))).T
    assert ids.tolist() == list(range(24_011))
    bin_counts = np.histogramdd([ids, shards, slots], (10, 6, 4))[0]
    assert 170 < ((bin_counts - bin_counts.mean()) ** 2 / bin_counts.mean()).sum() < 280
    assert (shards[1:] == shards[:-1]).mean() == pytest.approx(1 / 6, abs=0.01)
    assert (
        bag(shuffle_into_shards(df, 6))
        == bag(sharded_df)
        != bag(shuffle_into_shards(df, 6, seed=1))
    )


@pytest.mark.parametrize("copies", [0, 3_000])
def test_shuffle_preserves_edge_case_and_duplicate_rows(large_spark, copies):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, None, None)] * copies]
    docs_df = with_conflicting_columns(documents(large_spark, rows)).withColumn(
        "slot", lit("old")
    )
    sharded_df = shuffle_into_shards(docs_df, 24)
    assert_exact_shards(sharded_df, len(rows), 24)
    assert bag(sharded_df, "doc_id", "text") == bag(docs_df, "doc_id", "text")
    assert preserves_conflicting_columns(sharded_df.toArrow())
    assert not re.search(
        "Python|Pandas|Arrow|SinglePartition", get_query_plan(sharded_df)
    )


def test_written_files_are_in_slot_order(spark, tmp_path):
    sharded_df = shuffle_into_shards(spark.range(500), 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert bag(
        spark.read.parquet(str(tmp_path / "shards")), *sharded_df.columns
    ) == bag(sharded_df)
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        assert (np.diff(pq.ParquetFile(file).read()["slot"]) > 0).all()
