import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support.rows import bag, create_df, collect_rows
from tillhouse.llm.cube import LANDING_UNITS, run_flight_phase, run_landing_phase
from tillhouse.llm.mixing import apply_mix, assign_round_robin_weights, plan_mix


def create_weights_df(spark, weights):
    return create_df(spark, "source string, weight double", weights.items())


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = random.Random(6)
    probabilities = [rng.random() for _ in range(40)]
    word_counts = [rng.choice([0, 5, 5, 80, 900]) for _ in probabilities]
    row_counts = [rng.choice([1, 1, 3]) for _ in probabilities]
    trials = np.array(
        [
            run_flight_phase(probabilities, word_counts, row_counts, rng)
            for _ in range(3_000)
        ]
    )
    assert ((trials > 0) & (trials < 1)).sum(axis=1).max() <= LANDING_UNITS
    assert trials @ word_counts == pytest.approx(np.dot(probabilities, word_counts))
    assert trials @ row_counts == pytest.approx(np.dot(probabilities, row_counts))
    assert trials.mean(axis=0) == pytest.approx(probabilities, abs=0.035)


def test_landing_phase_minimizes_rounding_error():
    selection = run_landing_phase(
        np.array([0.5, 0.5, 1.0, 0.5, 0.5]),
        np.array([10, 70, 33, 20, 40]),
        np.ones(5, int),
    )
    assert selection @ [10, 70, 33, 20, 40] == 70 + 33


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    names = ["a", None, "😀", "B", "", "￥", "a"]
    weights = assign_round_robin_weights(
        documents(spark, [(1, "", name) for name in names]), (5, 2, 1)
    )
    assert dict(collect_rows(weights)) == {
        "": 5,
        "B": 2,
        "a": 1,
        "￥": 5,
        "😀": 2,
        None: 1,
    }


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {
        "tiny": 10,
        "small": 150,
        "large": 440,
        None: 380,
        "wordless": 0,
        "unweighted": 20,
    }
    docs = documents(
        spark,
        [(n, "word " * size, source) for n, (source, size) in enumerate(sizes.items())],
    )
    plan = plan_mix(
        docs,
        create_weights_df(
            spark, {"tiny": 5, "small": 2, "large": 2, None: 1, "wordless": 9}
        ),
    )
    remaining_budget = 1_500 - 20 - 300
    assert dict(collect_rows(plan, "source", "target")) == pytest.approx(
        {
            "tiny": 20,
            "small": 300,
            "large": remaining_budget * 2 / 3,
            None: remaining_budget / 3,
            "wordless": 0,
            "unweighted": 0,
        }
    )


def test_skewed_source_is_balanced_across_blocks_regardless_of_partitioning(
    large_spark,
):
    rng = random.Random(7)
    rows = [
        (n, "w " * int(rng.lognormvariate(4, 1)), "hot" if n % 3 else f"s{n % 4}")
        for n in range(6_000)
    ]
    docs = documents(large_spark, rows)
    weights = create_weights_df(
        large_spark, {"hot": 9, "s0": 1, "s1": 1, "s2": 0.3, "s3": 5}
    )
    plan = plan_mix(docs, weights, block_size=100)
    totals = plan.groupBy("source", "target", "source_size").agg(
        F.sum(col("size") * col("copies")), F.sum("copies"), count("*"), F.max("copies")
    )
    for (
        _,
        target,
        source_size,
        n_sampled_words,
        n_sampled_docs,
        n_input_docs,
        max_copies,
    ) in collect_rows(totals):
        assert n_sampled_words == pytest.approx(target, abs=15)
        assert n_sampled_docs == pytest.approx(
            n_input_docs * target / source_size, abs=2
        )
        assert max_copies <= 2
    repartitioned_plan = plan_mix(docs.repartition(5), weights, block_size=100)
    assert bag(repartitioned_plan, "doc.id", "copies") == bag(plan, "doc.id", "copies")


def test_apply_mix_upsamples_edge_case_rows_and_preserves_columns(spark):
    upsampled_rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "c d", None),
        (2, None, None),
        (3, "", None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*upsampled_rows, (1, "long " * 500_000, "unwanted")])
    )
    mixed_df = apply_mix(
        docs, plan_mix(docs, create_weights_df(spark, {None: 1, "unwanted": None}))
    )
    assert bag(mixed_df, "doc_id", "text", "source") == Counter(upsampled_rows * 2)
    assert mixed_df.columns == docs.columns and preserves_conflicting_columns(
        mixed_df.toArrow()
    )
