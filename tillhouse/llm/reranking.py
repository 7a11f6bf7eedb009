"""Exact cosine similarity between a batch of queries and the candidates in the leaves that each query probes.

All queries that probe a leaf are scored against its candidates in one matrix product. Its rounding error depends
on a vector's position in the matrix, so it is only a prefilter: pairs near or above a query's current top-k
threshold are rescored individually, so that identical vectors tie exactly.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# Maximum number of queries, and of candidates, in one matrix product.
TILE_SIZE = 192
# Well above the floating-point difference between two summation orders for a cosine.
ROUNDING_TOLERANCE = 1e-9


def rerank(
    candidates: pa.Table, query_batch: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return the top `k` ids per query. Candidates have `id`, `vector` and `leaf`; queries have `leaves` instead."""
    if not len(candidates) or not len(query_batch):
        return MATCH_SCHEMA.empty_table()
    candidates = candidates.sort_by("leaf")
    ids = candidates["id"].to_numpy()
    vectors = _to_scaled_matrix(candidates["vector"])
    query_ids = query_batch["id"].to_numpy()
    queries = _to_scaled_matrix(query_batch["vector"], vectors.shape[1])
    norms = _l2_norms(vectors)
    query_norms = _l2_norms(queries)
    queries = queries[:, : vectors.shape[1]]

    top_k = _TopKTracker(len(queries), k)
    for query_tile, candidate_tile in _iter_tiles(
        candidates["leaf"].to_numpy(), query_batch["leaves"]
    ):
        cutoffs = (top_k.to_beat[query_tile] - ROUNDING_TOLERANCE) * query_norms[
            query_tile
        ]
        rows, cols = np.nonzero(
            queries[query_tile] @ vectors[candidate_tile].T
            >= cutoffs[:, None] * norms[candidate_tile]
        )
        query_idx = query_tile[rows]
        match_idx = candidate_tile.start + cols
        if skip_own_id:
            not_self = ids[match_idx] != query_ids[query_idx]
            query_idx = query_idx[not_self]
            match_idx = match_idx[not_self]
        if len(match_idx):
            dot_products = np.einsum("ij,ij->i", queries[query_idx], vectors[match_idx])
            top_k.offer(
                query_idx,
                ids[match_idx],
                dot_products / (norms[match_idx] * query_norms[query_idx]),
            )
    query_idx, vec_ids, scores = top_k.settle()
    return pa.table([query_ids[query_idx], vec_ids, scores], schema=MATCH_SCHEMA)


def normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """L2-normalize vectors, then zero-pad or truncate them to `dimensions`."""
    matrix = _to_scaled_matrix(vectors, dimensions)
    return matrix[:, :dimensions] / _l2_norms(matrix)[:, None]


class _TopKTracker:
    """Tracks the top `count` ids per query. `to_beat` holds the minimum score a new candidate needs to qualify."""

    def __init__(self, queries: int, count: int):
        self.to_beat = np.full(queries, -np.inf)
        self._count, self._waiting = count, 0
        self._offers = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        self._offers.append((query_idx, ids, scores))
        self._waiting += len(ids)
        if self._waiting > self._count * len(self.to_beat):
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prune to the top k per query, deduplicating ids by highest score and breaking ties by smaller id."""
        query_idx, ids, scores = map(np.concatenate, zip(*self._offers))
        order = np.lexsort((-scores, ids, query_idx))
        order = order[
            (np.diff(query_idx[order], prepend=-1) != 0)
            | (np.diff(ids[order], prepend=0) != 0)
        ]
        order = order[np.lexsort((-scores[order], query_idx[order]))]
        ranks = (
            1
            + np.arange(len(order))
            - np.searchsorted(query_idx[order], query_idx[order])
        )
        top_k = order[ranks <= self._count]
        kth = order[ranks == self._count]
        self.to_beat[query_idx[kth]] = scores[kth]
        self._offers, self._waiting = [(query_idx[top_k], ids[top_k], scores[top_k])], 0
        return self._offers[0]


def _iter_tiles(
    candidate_leaves: np.ndarray, probes: pa.ChunkedArray
) -> Iterator[tuple[np.ndarray, slice]]:
    """Yield (query indices, candidate slice) tiles that cover every query-candidate pair in each probed leaf."""
    probed_leaves = np.asarray(pc.list_flatten(probes))
    order = np.argsort(probed_leaves, kind="stable")
    query_idx = np.repeat(
        np.arange(len(probes), dtype=np.int32), np.asarray(pc.list_value_length(probes))
    )[order]
    leaves = np.unique(candidate_leaves)
    bounds = [
        np.searchsorted(sorted_leaves, leaves, side).tolist()
        for sorted_leaves in (probed_leaves[order], candidate_leaves)
        for side in ("left", "right")
    ]
    for probe_start, probe_end, candidate_start, candidate_end in zip(*bounds):
        for i, j in product(
            range(probe_start, probe_end, TILE_SIZE),
            range(candidate_start, candidate_end, TILE_SIZE),
        ):
            yield query_idx[i : min(i + TILE_SIZE, probe_end)], slice(
                j, min(j + TILE_SIZE, candidate_end)
            )


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 1
) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two to avoid overflow without changing cosines."""
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.asarray(
        pc.list_flatten(vectors)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])


def _l2_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))
