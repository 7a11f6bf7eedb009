import pytest
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from tests.support.rows import bag, collect_rows
from tests.support.session import LARGE_CLUSTER_CONF, create_session_with_conf
from tillhouse.operators.skew import detect_hot_keys, lookup_join
from tillhouse.sizes import fits_broadcast

ROWS = 24_000


def create_skewed_facts(spark):
    """Create a fact table where a third of the rows have key 7 and a sixth have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 6 != 1, col("id") % 997)
    return spark.range(ROWS, numPartitions=32).select(
        key.alias("key"), (col("id") % 5).alias("amount")
    )


def dimension(spark):
    return spark.range(0, 997, 7).select(
        col("id").alias("key"), (col("id") * 2).alias("attribute")
    )


def test_detects_hot_keys_including_null(spark):
    facts_df = create_skewed_facts(spark)
    expected = collect_rows(
        facts_df.where("key = 7 OR key IS NULL").select(xxhash64("key")).distinct()
    )
    assert set(detect_hot_keys(facts_df, ["key"])) == {
        key_hash for (key_hash,) in expected
    }


def test_uniform_distribution_has_no_hot_keys(spark):
    assert detect_hot_keys(spark.range(ROWS), ["id"]) == {}


def test_fits_broadcast_compares_size_to_threshold(spark, large_spark):
    assert fits_broadcast(spark.range(10))
    assert not fits_broadcast(spark.range(10**10))
    assert not fits_broadcast(large_spark.range(10))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_native_join(large_spark, how):
    facts_df = create_skewed_facts(large_spark)
    duplicated_dim_df = dimension(large_spark).unionAll(dimension(large_spark))
    assert bag(lookup_join(facts_df, duplicated_dim_df, "key", how)) == bag(
        facts_df.join(duplicated_dim_df, "key", how)
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark):
    no_aqe_spark = create_session_with_conf(
        spark, {**LARGE_CLUSTER_CONF, "spark.sql.adaptive.enabled": "false"}
    )
    joined_df = lookup_join(
        create_skewed_facts(no_aqe_spark), dimension(no_aqe_spark), "key", "left"
    )
    rows_per_partition = bag(joined_df, spark_partition_id(), col("attribute") == 14)
    assert (
        max(count for (_, is_hot), count in rows_per_partition.items() if is_hot)
        < ROWS / 3 / 3
    )


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), "id", "full")
