import math
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import read_sample_table, with_conflicting_columns
from tests.support.rows import create_df, collect_rows
from tillhouse.llm.forest import RandomProjectionForest
from tillhouse.llm.neighbours import (
    VectorIndex,
    SearchConfig,
    build_index,
    find_nearest_neighbours,
)
from tillhouse.llm.queries import embedding_neighbours


def create_vectors_df(spark, rows):
    return create_df(spark, "vec_id long, embedding array<double>", rows)


def collect_ranked_neighbours(result):
    neighbours = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(collect_rows(result)):
        neighbours[query_id].append((vec_id, score))
        assert rank == len(neighbours[query_id])
    return neighbours


def compute_recall(neighbours, points):
    """Return recall@5, after asserting that all scores are exact cosine similarities in descending order."""
    unit_vectors = points / np.linalg.norm(points, axis=1)[:, None]
    hits = 0
    for query_id, matches in neighbours.items():
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -np.inf
        ids, scores = map(list, zip(*matches))
        assert scores == pytest.approx(
            similarities[ids], abs=1e-12
        ) and scores == sorted(scores, reverse=True)
        hits += np.isin(np.argsort(-similarities)[:5], ids).sum()
    return hits / 5 / len(neighbours)


@pytest.mark.parametrize("tables", ["small_tables", "medium_tables", "large_tables"])
def test_recall_on_sample_data(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    points = np.array(
        read_sample_table(data_dir, "embeddings")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    neighbours = collect_ranked_neighbours(embedding_neighbours(spark, data_dir))
    assert sorted(neighbours) == list(range(0, len(points), 50))
    assert compute_recall(neighbours, points) >= 0.9


def test_index_from_small_sample_covers_all_rows_and_block_size_does_not_affect_results(
    large_spark, tmp_path
):
    points = np.random.default_rng(3).standard_normal((12_000, 24))
    vectors = create_vectors_df(large_spark, enumerate(points.tolist()))
    build_index(vectors, sample_size=1_000).save(str(tmp_path / "index"))
    index = VectorIndex.load(large_spark, str(tmp_path / "index"))
    queries = vectors.where("vec_id < 200")
    neighbours = collect_ranked_neighbours(
        find_nearest_neighbours(index, queries, SearchConfig(effort=2))
    )
    assert (index.size, len(neighbours)) == (12_000, 200)
    assert compute_recall(neighbours, points) >= 0.9

    coarse_index = build_index(vectors.where("vec_id < 900"), trees=2, sample_size=40)
    blockwise_result = find_nearest_neighbours(
        coarse_index, queries, SearchConfig(block_size=64)
    )
    assert collect_ranked_neighbours(blockwise_result) == collect_ranked_neighbours(
        find_nearest_neighbours(coarse_index, queries)
    )


def test_priority_search_finds_cluster_within_few_leaves():
    rng = np.random.default_rng(4)
    points = np.repeat(
        rng.standard_normal((1_000, 32)), 8, axis=0
    ) + 0.2 * rng.standard_normal((8_000, 32))
    points /= np.linalg.norm(points, axis=1)[:, None]
    forest = RandomProjectionForest.fit(points, 8, 9, rng)
    leaves = forest.leaves_of(points)
    candidates = [
        np.flatnonzero(np.isin(leaves, forest.nearest_leaves(query, 16)).any(axis=1))
        for query in points[:800:8]
    ]
    assert max(map(len, candidates)) <= 256
    assert (
        np.mean(
            [
                (members // 8 == cluster).sum()
                for cluster, members in enumerate(candidates)
            ]
        )
        > 7.5
    )
    assert set(np.bincount(leaves.ravel())) == {15, 16}


def test_breaks_ties_among_many_duplicates_by_smallest_id(spark):
    points = np.random.default_rng(5).standard_normal((9_000, 16))
    points[::3] = points[0]
    vectors = create_vectors_df(spark, enumerate(points.tolist()))
    neighbours = collect_ranked_neighbours(
        find_nearest_neighbours(
            build_index(vectors), vectors.where("vec_id IN (3, 6000)")
        )
    )
    assert {
        query_id: [vec_id for vec_id, _ in matches]
        for query_id, matches in neighbours.items()
    } == {
        3: [0, 6, 9, 12, 15],
        6_000: [0, 3, 6, 9, 12],
    }


def test_excludes_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1e300, 0.0]),
        (2, [3e-300, 4e-300]),
        (2, [3e-300, 4e-300]),
        (3, [-1.0, 0.0]),
        (3, [0.0, 2.0]),
    ]
    rows = [
        *valid_rows,
        (4, [0.0, 0.0, 5.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors = with_conflicting_columns(create_vectors_df(spark, rows))
    assert collect_ranked_neighbours(
        find_nearest_neighbours(build_index(vectors), vectors)
    ) == {
        1: [(2, pytest.approx(0.6)), (3, 0.0), (4, 0.0)],
        2: [(3, pytest.approx(0.8)), (1, pytest.approx(0.6)), (4, 0.0)],
        3: [(2, pytest.approx(0.8)), (1, 0.0), (4, 0.0)],
        4: [(1, 0.0), (2, 0.0), (3, 0.0)],
    }
