import random
from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    last,
    lit,
    nullifzero,
    pmod,
    timestamp_seconds,
    when,
    zeroifnull,
)

from tests.support.rows import bag, create_df, collect_rows
from tests.support.session import create_session_with_conf
from tillhouse.operators.nearest import (
    MAX_TIERS_PER_EXPRESSION,
    as_of_join,
    assign_tiers,
)
from tillhouse.operators.ordered import SLICE, OrderedGroups
from tillhouse.operators.ranking import exact_boundaries, score

ROWS = 6_000


@pytest.fixture(scope="module")
def events(spark):
    """Skewed events: 50% hot key, 25% null key, tied or null timestamps, and mostly null values."""
    return spark.range(ROWS, numPartitions=4).select(
        "id",
        when(col("id") % 2 == 0, "hot")
        .when(col("id") % 4 == 1, (col("id") % 300).cast("string"))
        .alias("key"),
        timestamp_seconds(nullifzero(pmod(F.hash("id"), lit(50)))).alias("time"),
        when(col("id") % 401 < 2, col("id")).alias("value"),
    )


def test_sliced_windows_match_native_windows(events):
    value = col("value")
    groups = OrderedGroups.of(events, ["key"], ["time", "id"])
    result = (
        groups.with_previous("previous", value)
        .with_next("next", value)
        .with_sum_before("sum", value)
    )

    asc_window = Window.partitionBy("key").orderBy("time", "id")
    desc_window = Window.partitionBy("key").orderBy(desc("time"), desc("id"))
    before, after = (
        window.rowsBetween(Window.unboundedPreceding, -1)
        for window in (asc_window, desc_window)
    )
    expected_df = events.select(
        "*",
        last(value, True).over(before),
        last(value, True).over(after),
        zeroifnull(F.sum(value).over(before)),
    )
    assert groups.has_hot_groups
    assert bag(result.rows) == bag(expected_df)


def test_hot_groups_are_split_across_window_partitions(events):
    slice_sizes = bag(
        OrderedGroups.of(events, ["key"], ["time", "id"]).sliced, "key", SLICE
    )
    assert max(slice_sizes.values()) < ROWS / 12


def test_many_slice_boundaries_compile_to_single_literal_and_lookup(spark, capsys):
    session = create_session_with_conf(spark, {"spark.sql.shuffle.partitions": "2000"})
    groups = OrderedGroups.of(
        session.range(40_000, numPartitions=4).withColumn("key", lit(1)),
        ["key"],
        ["id"],
    )
    groups.sliced.explain()
    plan = capsys.readouterr().out
    assert plan.count("element_at") == 1 and "from_json" not in plan
    assert groups.sliced.select(SLICE).distinct().count() > 10_000
    assert (
        groups.with_sum_before("rank", lit(1)).rows.where("rank = id").count() == 40_000
    )


def test_as_of_join_matches_brute_force_search(spark):
    rng = random.Random(3)
    keys = ["a", "a", "a", "b", "c", None]
    times = [*range(25), None]
    events, states = (
        [(n, rng.choice(keys), rng.choice(times)) for n in range(count)]
        for count in (400, 60)
    )

    def get_latest_version(key, time):
        candidates = [
            (t, n)
            for n, k, t in states
            if None not in (key, time, t) and k == key and t <= time
        ]
        return max(candidates)[1] if candidates else None

    joined_df = as_of_join(
        create_df(spark, "event int, key string, time int", events),
        create_df(spark, "version int, key string, time int", states),
        key="key",
        time="time",
        ties=["version", "event"],
        name="state",
    )
    assert bag(joined_df, "event", "state.version") == Counter(
        (n, get_latest_version(key, time)) for n, key, time in events
    )


@pytest.mark.parametrize("steps", [0, 3, MAX_TIERS_PER_EXPRESSION + 20])
def test_assign_tiers_handles_small_and_large_tier_tables(spark, steps):
    thresholds = [10 * n for n in range(steps)]
    values = [None, -1, 0, 9, 10, 10, 11, 20, 1_005, 10**9]

    def get_tier_bounds(value):
        if value is None:
            return None, None
        index = bisect_right(thresholds, value)
        return thresholds[index - 1] if index else None, (
            thresholds[index] if index < steps else None
        )

    tiers_df = create_df(
        spark, "threshold bigint, step string", [(t, str(t)) for t in thresholds]
    )
    result_df = assign_tiers(
        create_df(spark, "id int, height bigint", enumerate(values)),
        "height",
        "id",
        tiers_df,
    )
    actual = bag(
        result_df, "id", col("step").cast("bigint"), "step_threshold", "next_threshold"
    )
    assert actual == Counter(
        (n, get_tier_bounds(value)[0], *get_tier_bounds(value))
        for n, value in enumerate(values)
    )


@pytest.mark.parametrize("count", [1, 4, 503])
def test_exact_scores_match_percentile_rank(spark, count):
    rng = random.Random(count)
    values = [rng.choice([1, 1, rng.randrange(200)]) for _ in range(count)]
    df = create_df(spark, "value int", [(value,) for value in values])
    boundaries = exact_boundaries(df, {"measure": col("value")}, bands=5)["measure"]
    expected = [
        (1 + 5 * sum(other < value for other in values) // count,) for value in values
    ]
    assert collect_rows(df, score(col("value"), boundaries)) == expected
