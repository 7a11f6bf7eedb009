import numpy as np
import pyarrow as pa
import pytest

from tillhouse.llm.reranking import TILE_SIZE, rerank


@pytest.mark.parametrize("skip_own_id", [True, False])
@pytest.mark.parametrize("leaves", [2, 400])
def test_rerank_matches_brute_force_with_ties_duplicate_ids_and_large_leaves(
    leaves, skip_own_id
):
    rng = np.random.default_rng(leaves)
    num_vectors = 5 * TILE_SIZE
    # Small integer values produce many ties and keep floating-point sums exact in any order.
    vectors = rng.choice([-2.0, -1.0, 1.0, 3.0], (num_vectors, 4))
    ids = rng.integers(-300, 300, num_vectors)
    leaf_ids = rng.integers(leaves, size=num_vectors)
    probes = [
        np.flatnonzero(rng.random(leaves + 1) < rng.random())
        for _ in range(3 * TILE_SIZE)
    ]
    candidates = pa.table({"id": ids, "vector": vectors.tolist(), "leaf": leaf_ids})
    queries = pa.table(
        {
            "id": range(len(probes)),
            "vector": vectors[: len(probes)].tolist(),
            "leaves": probes,
        }
    )

    expected = []
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    for query_id, probed_leaves in enumerate(probes):
        mask = np.isin(leaf_ids, probed_leaves) & (
            (ids != query_id) | (not skip_own_id)
        )
        cosines, best_scores = (
            vectors[mask] @ vectors[query_id] / (norms[mask] * norms[query_id]),
            {},
        )
        for negated_score, vec_id in sorted(
            zip((-cosines).tolist(), ids[mask].tolist())
        ):
            best_scores.setdefault(vec_id, -negated_score)
        expected += [(query_id, *match) for match in best_scores.items()][:5]
    assert [
        tuple(row.values())
        for row in rerank(candidates, queries, 5, skip_own_id).to_pylist()
    ] == expected


def test_queries_without_candidates_return_no_rows():
    candidates = pa.table({"id": [1], "vector": [[1.0]], "leaf": [3]})
    queries = pa.table({"id": [1, 2], "vector": [[1.0], [2.0]], "leaves": [[3], [4]]})
    for candidate_batch, query_batch in (
        (candidates, queries),
        (candidates[:0], queries),
        (candidates, queries[:0]),
    ):
        assert len(rerank(candidate_batch, query_batch, 5, skip_own_id=True)) == 0
