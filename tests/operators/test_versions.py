from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support.rows import bag, create_df
from tests.support.work import measure_shuffle_writes
from tillhouse.operators.diff import count_row_occurrences, diff_rows
from tillhouse.operators.history import build_versions_from_log
from tillhouse.operators.latest import (
    InvalidKeyError,
    apply_changes,
    get_latest_by_key,
    find_duplicate_keys,
    require_unique,
)


def test_get_latest_by_key_ranks_nulls_last(spark):
    df = create_df(
        spark,
        "key string, time int, id int",
        [("a", None, 9), ("a", 1, 1), ("a", 1, 2), (None, 1, 3)],
    )
    assert bag(get_latest_by_key(df, "key", "time", "id")) == Counter(
        [("a", 1, 2), (None, 1, 3)]
    )


def test_apply_changes_upserts_or_deletes_by_highest_change_id(spark):
    base_df = create_df(
        spark,
        "id int, value string",
        [(1, "kept"), (2, "old"), (3, "removed"), (4, "old")],
    )
    changes = [
        (12, 2, "new", None),
        (11, 2, "stale", False),
        (13, 3, None, True),
        (14, 4, None, True),
    ]
    changes += [
        (15, 4, "back", False),
        (16, 5, "added", False),
        (16, 5, "added", False),
    ]
    merged_df = apply_changes(
        base_df,
        create_df(
            spark, "change_id int, id int, value string, _removed boolean", changes
        ),
    )
    assert bag(merged_df) == Counter(
        [(1, "kept"), (2, "new"), (4, "back"), (5, "added")]
    )


def test_large_change_log_shuffles_only_conflicting_keys(huge_spark):
    def create_versions(start, end, change_id):
        value_expr = f"sha2(concat(id, '-{change_id}'), 512) AS value"
        return huge_spark.range(start, end, numPartitions=2).selectExpr(
            "id", value_expr, f"{change_id} AS change_id"
        )

    base_df = create_versions(0, 10_000, 0).drop("change_id")
    actual = Counter()
    inserts_df = create_versions(10_000, 20_000, 1)
    stale_df = create_versions(0, 20, 2)
    updates_df = create_versions(0, 10, 3)
    log_df = (
        inserts_df.union(stale_df)
        .union(updates_df)
        .union(updates_df)
        .union(create_versions(10, 30, 4))
    )
    changes_df = log_df.withColumn("_removed", when(col("change_id") == 4, True))
    shuffle_writes = measure_shuffle_writes(
        huge_spark, lambda: actual.update(bag(apply_changes(base_df, changes_df)))
    )
    assert actual == bag(base_df.where("id >= 30")) + bag(
        inserts_df.union(updates_df), "id", "value"
    )
    assert shuffle_writes.size < 30 * 20_000


def test_find_duplicate_keys_ignores_composite_keys_with_nulls(spark):
    df = create_df(
        spark, "a int, b int", [(1, 1), (1, 1), (1, 2), (1, None), (1, None)]
    )
    assert bag(find_duplicate_keys(df, "a", "b")) == Counter([(1, 1, 2)])


@pytest.mark.parametrize("keys", [[1, 1], [1, None]])
def test_require_unique_rejects_duplicate_or_null_keys(spark, keys):
    with pytest.raises(InvalidKeyError, match="id"):
        require_unique(create_df(spark, "id int", [(key,) for key in keys]), "id")


def test_build_versions_ignores_no_op_changes(spark):
    entries = [
        (None, True, "A"),
        (1, True, "A"),
        (2, True, None),
        (3, False, "X"),
        (4, False, "Y"),
        (5, True, None),
    ]
    log_df = create_df(
        spark, "step int, present boolean, city string", entries
    ).withColumn("id", lit(1))
    versions_df = build_versions_from_log(log_df, "id", "step", "present", ["city"])
    assert bag(versions_df, "version_no", "city", "step", "closed_by.step") == Counter(
        [(1, "A", None, 2), (2, None, 2, 3), (3, None, 5, None)]
    )


def test_diff_distinguishes_null_from_empty_and_lists_changed_columns(spark):
    schema = "key int, a string, b string"
    old_df = create_df(
        spark,
        schema,
        [(1, None, None), (2, None, "x"), (3, None, None), (None, "n", "n")],
    )
    new_df = create_df(
        spark,
        schema,
        [(1, None, None), (2, "", "X"), (4, None, None), (None, "n", "n")],
    )
    assert bag(diff_rows(old_df, new_df, "key")) == Counter(
        [(2, "changed", "a,b"), (3, "removed", None), (4, "added", None)]
    )
    assert diff_rows(old_df, old_df, "key").isEmpty()


def test_counts_row_occurrences_on_each_side(spark):
    old_df = create_df(spark, "a int", [(1,), (1,), (None,)])
    new_df = create_df(spark, "a int", [(1,), (2,)])
    assert bag(count_row_occurrences(old_df, new_df)) == Counter(
        [(1, 2, 1), (None, 1, 0), (2, 0, 1)]
    )
