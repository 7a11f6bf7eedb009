import math

import pytest
from pyspark.sql.functions import col, expr, isnull, lit, when

from tests.support.rows import create_df, collect_rows
from tests.support.work import capture_scans, measure_shuffle_writes
from tillhouse.operators.diff import diff_keys

# Maps each key to its old and new (label, price) rows and the expected changed columns.
CASES = {
    None: ([("a", None)], [("A", None)], "label"),
    "same": (
        [(None, math.nan), ("b", math.inf)],
        [("b", math.inf), (None, math.nan)],
        None,
    ),
    "rounded": (
        [("a", 1e12), ("a", 0.0), ("a", None)],
        [("a", 1e12 + 1), ("a", -1e-10), ("a", None)],
        None,
    ),
    "repaired": ([("a", 1.0), ("b", 2.0)], [("a", 2.0), ("b", 1.0)], None),
    "dearer": ([("a", 1.0)], [("a", 1.00001)], "price"),
    "priced": ([("a", None)], [("a", 0.0)], "price"),
    "middle": (
        [("a", 1.0), ("a", 2.0), ("a", 3.0)],
        [("a", 1.0), ("a", 2.5), ("a", 3.0)],
        "price",
    ),
    "repeats": (
        [("a", None), ("a", None), ("b", 3.0)],
        [("a", None), ("b", 3.0), ("b", 3.0)],
        "label,price",
    ),
    "longer": ([("a", 1.0)], [("a", 1.0), ("a", 1.0)], "id,label,price"),
}


@pytest.mark.parametrize("session", ["spark", "large_spark", "huge_spark"])
def test_diff_compares_sorted_column_values_per_key(request, session):
    old_df, new_df = (
        create_df(
            request.getfixturevalue(session),
            "id string, label string, price double",
            [
                (unmatched_key, "a", 4.0),
                *[(key, *row) for key, case in CASES.items() for row in case[side]],
            ],
        )
        for side, unmatched_key in enumerate(["gone", "fresh"])
    )
    diffs = {
        key: fields
        for key, *fields in collect_rows(
            diff_keys(old_df, new_df, ["id"], col("price"))
        )
    }
    assert diffs.pop("gone") == ["removed", None, 1, 0, 4.0, None]
    assert diffs.pop("fresh") == ["added", None, 0, 1, None, 4.0]
    assert diffs["middle"] == ["changed", "price", 3, 3, 6.0, 6.5]
    assert {key: fields[1] for key, fields in diffs.items()} == {
        key: case[2] for key, case in CASES.items() if case[2]
    }


def test_diff_applies_tolerance_to_hot_keys(large_spark):
    old_df = large_spark.range(9_000, numPartitions=8).selectExpr(
        "id % 2 AS parity", "double(id) AS price"
    )
    perturbed_price = col("price") * (1 + 1e-12) + (col("price") == 4_001).cast(
        "double"
    )
    diff_df = diff_keys(
        old_df, old_df.withColumn("price", perturbed_price), ["parity"], col("price")
    )
    assert collect_rows(diff_df, "parity", "changed_columns") == [(1, "price")]


def test_unchanged_columns_are_not_shuffled(huge_spark):
    old_df = huge_spark.range(10_000).selectExpr(
        "id", "1D AS price", *[f"xxhash64(id, {n}) AS c{n}" for n in range(10)]
    )
    new_df = old_df.withColumn("price", lit(2.0))
    diffs = []
    shuffle_writes = measure_shuffle_writes(
        huge_spark,
        lambda: diffs.extend(
            collect_rows(diff_keys(old_df, new_df, ["id"], col("price")))
        ),
    )
    assert sorted(diffs) == [
        (n, "changed", "price", 1, 1, 1.0, 2.0) for n in range(10_000)
    ]
    assert shuffle_writes.size < 50 * 20_000


def test_diff_is_empty_for_equal_tables_and_detects_values_swapped_between_keys(spark):
    old_df = create_df(
        spark, "a int, b int, price double", [(None, 1, 1.0), (1, None, 2.0)]
    )
    assert diff_keys(old_df, old_df, ["a", "b"], col("price")).isEmpty()
    diff_df = diff_keys(
        old_df, old_df.withColumn("price", 3 - col("price")), ["a", "b"], col("price")
    )
    assert collect_rows(diff_df, "changed_columns") == [("price",)] * 2


@pytest.mark.parametrize(
    ("column", "new_value", "changed_keys", "scans"),
    [
        ("price", "price + 1", 2_000, 2),
        ("label", "'b'", 2_000, 2),
        ("price", "if(price = 7, 8, price)", 1, 3),
    ],
)
def test_third_scan_runs_only_when_doubles_change_below_per_key_max(
    huge_spark, tmp_path, column, new_value, changed_keys, scans
):
    df = huge_spark.range(4_000).selectExpr(
        "id % 2000 AS id", "'a' AS label", "double(id) AS price"
    )
    diffs = []
    df.write.parquet(str(tmp_path / "before"))
    df.withColumn(column, expr(new_value)).write.parquet(str(tmp_path / "after"))
    old_df, new_df = (
        huge_spark.read.parquet(str(tmp_path / side)) for side in ("before", "after")
    )
    captured_scans = capture_scans(
        huge_spark,
        lambda: diffs.extend(
            collect_rows(diff_keys(old_df, new_df, ["id"], col("price")))
        ),
    )
    assert [row[1:5] for row in diffs] == [("changed", column, 2, 2)] * changed_keys
    assert sum(str(tmp_path / "before") in scan for scan in captured_scans) == scans


def test_hot_null_key_with_duplicate_rows_is_aggregated_before_shuffle(huge_spark):
    old_df = huge_spark.range(10_000, numPartitions=8).selectExpr(
        "if(id < 1000, id, NULL) AS id", "string(NULL) AS label"
    )
    new_df = old_df.withColumn("label", when(isnull("id"), ""))
    diffs = []
    shuffle_writes = measure_shuffle_writes(
        huge_spark,
        lambda: diffs.extend(collect_rows(diff_keys(old_df, new_df, ["id"], lit(1.0)))),
    )
    assert diffs == [(None, "changed", "label", 9_000, 9_000, 9_000.0, 9_000.0)]
    assert shuffle_writes.rows < 9_000


def test_diff_handles_empty_tables_null_doubles_and_key_only_tables(spark):
    df = create_df(
        spark, "id string, label string, price double", [(None, "a", None)] * 2
    )
    relabelled_df = df.withColumn("label", lit("b"))
    empty_df = df.limit(0)
    keys_df = df.select("id")

    def collect_diff(old_df, new_df):
        return collect_rows(
            diff_keys(old_df, new_df, ["id"], lit(1.0)),
            "id",
            "change_type",
            "changed_columns",
        )

    assert collect_diff(empty_df, empty_df) == []
    assert collect_diff(empty_df, df) == [(None, "added", None)]
    assert collect_diff(df, relabelled_df) == [(None, "changed", "label")]
    assert collect_diff(keys_df, keys_df.limit(1)) == [(None, "changed", "id")]
