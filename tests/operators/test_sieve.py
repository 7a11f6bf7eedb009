from pyspark.sql import functions as F
from pyspark.sql.functions import col, nullifzero

from tests.support.rows import bag
from tillhouse.operators import sieve
from tillhouse.operators.grouping import aggregate_high_cardinality


def test_undersized_prefilter_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "WORD_NUMBER_BITS", 4)
    df = spark.range(4_000).select(nullifzero(col("id") % 2_000).alias("key"), "id")
    keys_df = df.where("id % 10 = 0")
    candidates, unmatched = map(bag, sieve.prefilter_by_keys(df, keys_df, ["key"]))
    assert candidates + unmatched == bag(df)
    assert bag(keys_df) < candidates and candidates.total() < 1_000


def test_high_cardinality_aggregation_matches_group_by_for_rare_hot_and_null_keys(
    huge_spark,
):
    df = huge_spark.range(6_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id DIV 6 END AS key", "id"
    )
    assert bag(aggregate_high_cardinality(df, ["key"], F.sum("id"))) == bag(
        df.groupBy("key").agg(F.sum("id"))
    )
