"""Data quality checks on large tables must stay exact while minimizing shuffle. All test data is synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from tests.support.rows import bag
from tests.support.work import capture_scans, measure_shuffle_writes
from tillhouse.plans.sales import LINE_KEY
from tillhouse.quality.audits import detect_sales_drift
from tillhouse.quality.rules import NotNull, Unique, run_tests
from tillhouse.sizes import estimate_partition_count

ROWS = 20_000


def create_long_keys_df(spark):
    """Create a DataFrame with 128-character keys, three of which occur twice."""
    return spark.range(ROWS + 3).selectExpr(
        f"sha2(string(id % {ROWS}), 512) AS {LINE_KEY}", "id", "1D AS line_revenue"
    )


def test_drift_detection_shuffles_full_rows_only_for_mismatches(huge_spark):
    lines_df = create_long_keys_df(huge_spark).selectExpr(
        "*", "'x' AS a", "string(NULL) AS b"
    )
    actual = Counter()
    swapped_df = lines_df.withColumns(
        {"a": expr("if(id = 7, b, a)"), "b": expr("if(id = 7, a, b)")}
    )
    stored_df = lines_df.where("id != 5")
    reloaded_df = swapped_df.where("id != 6").union(lines_df.where("id = 8"))
    shuffle_writes = measure_shuffle_writes(
        huge_spark,
        lambda: actual.update(
            bag(detect_sales_drift(stored_df, reloaded_df).drop(LINE_KEY))
        ),
    )
    unmatched_rows = [("missing", 0, 1, None, 1.0), ("stale", 1, 0, 1.0, None)]
    assert actual == Counter(
        [*unmatched_rows, ("changed", 1, 1, 1.0, 1.0), ("changed", 1, 2, 1.0, 2.0)]
    )
    assert shuffle_writes.size < 40 * 2 * ROWS


def test_unique_check_shuffles_only_candidate_duplicates(huge_spark):
    df = create_long_keys_df(huge_spark)
    tests = [Unique("lines", LINE_KEY)]
    actual = Counter()
    shuffle_writes = measure_shuffle_writes(
        huge_spark,
        lambda: actual.update(bag(run_tests(tests, lambda _: df), "failures")),
    )
    assert actual == Counter([(3,)])
    assert shuffle_writes.size < 30 * ROWS


def test_duplicate_detection_hashes_keys_and_scales_partitions_with_size(huge_spark):
    df = create_long_keys_df(huge_spark)
    test = Unique("lines", LINE_KEY, ("line_revenue",))
    actual = Counter()
    shuffle_writes = measure_shuffle_writes(
        huge_spark, lambda: actual.update(bag(test.offenders(lambda _: df)))
    )
    assert actual == bag(df.where("id < 3"), LINE_KEY, "line_revenue", lit(2))
    assert shuffle_writes.size < 30 * ROWS
    assert [
        estimate_partition_count(huge_spark.range(size))
        for size in (10, 1 << 25, 1 << 27)
    ] == [8, 32, 128]


@pytest.mark.parametrize(
    ("key", "repeated", "nulls", "scans"),
    [
        ("id", 0, 0, 2),
        ("if(id < 5000, NULL, id)", 0, 5_000, 2),
        ("if(id = 5, 6, id)", 1, 0, 3),
        ("bigint(NULL)", 0, ROWS, 1),
    ],
)
def test_large_model_needs_third_scan_only_for_duplicate_keys(
    huge_spark, tmp_path, key, repeated, nulls, scans
):
    huge_spark.range(ROWS).selectExpr(f"{key} AS key", "id").write.parquet(
        path := str(tmp_path / "lines")
    )
    df = huge_spark.read.parquet(path)
    tests = [Unique("lines", "key"), NotNull("lines", "key")]
    actual = Counter()
    captured_scans = capture_scans(
        huge_spark,
        lambda: actual.update(
            bag(run_tests(tests, lambda _: df), "test_name", "failures")
        ),
    )
    assert actual == Counter([("unique", repeated), ("not_null", nulls)])
    assert sum(path in scan for scan in captured_scans) == scans


def test_hot_key_in_large_model_is_aggregated_before_shuffle(huge_spark):
    df = huge_spark.range(ROWS).selectExpr("least(id, 1000) AS key")
    actual = Counter()
    tests = [Unique("lines", "key")]
    shuffle_writes = measure_shuffle_writes(
        huge_spark,
        lambda: actual.update(bag(run_tests(tests, lambda _: df), "failures")),
    )
    assert actual == Counter([(1,)])
    assert shuffle_writes.rows < ROWS / 4


def test_unique_check_allows_partially_null_keys_and_empty_models(huge_spark):
    df = huge_spark.range(2_000).selectExpr(
        "id % 1000 AS a", "if(id % 1000 < 4, double('NaN'), NULL) AS b"
    )
    models = {"twice": df, "empty": df.where("a < 0")}
    results_df = run_tests([Unique(name, "a", ("b",)) for name in models], models.get)
    assert bag(results_df, "model", "failures", "passed") == Counter(
        [("twice", 4, False), ("empty", 0, True)]
    )
