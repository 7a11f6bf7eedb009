"""Validation of adjacent piece pairs in a byte-pair encoding (BPE).

A piece sequence is the encoding of its text if and only if each adjacent pair is the encoding of its own text
(Berglund and van der Merwe 2023). This reduces merging to selecting edges in a lattice.

To validate a pair, the merges that build both pieces from their characters are replayed in priority order.
The pair is invalid if, at any step, a merge across the boundary between them would take precedence.
"""

from collections.abc import Callable, Mapping
from functools import lru_cache
from itertools import pairwise

import numpy as np

NO_MERGE_RANK = np.iinfo(np.int32).max
CACHE_BITS = 21
CACHED_SINGLE_PAIRS = 1 << 17
# Fibonacci hashing multiplier (2^64 divided by the golden ratio, signed), which spreads keys over a hash table.
HASH_MULTIPLIER = -0x61C8864680B583EB


class PairValidator:
    """Validates adjacent pieces for one vocabulary. Non-piece ids below `size` are valid next to any piece."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray, size: int):
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        rank_by_piece = {piece: ranks[piece_id] for piece, piece_id in ids.items()}
        merges = {
            ids[piece[:split]] * size + ids[piece[split:]]: rank
            for piece, rank in rank_by_piece.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._pairs, self._pair_ranks = np.array(
            [*sorted(merges.items()), (size * size, NO_MERGE_RANK)]
        ).T.copy()
        self._size = size

        histories = {
            ids[piece]: _trace_boundary_merges(piece, ids, rank_by_piece)
            for piece in ids
        }
        self.unreachable = {
            piece_id for piece_id, history in histories.items() if history is None
        }
        boundaries = [
            histories.get(piece_id)
            or ([[piece_id, NO_MERGE_RANK]], [[piece_id, NO_MERGE_RANK]])
            for piece_id in range(size)
        ]
        self._symbols, self._waits = np.array(
            [state for sides in boundaries for side in sides for state in side]
        ).T.copy()
        offsets = np.cumsum([0, *[len(side) for sides in boundaries for side in sides]])
        self._left_ends = offsets[:-1:2]
        self._right_ends = offsets[1::2]
        self._cache = None

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of ids is valid. Recent results are stored in a fixed-size cache."""
        if self._cache is None:
            self._cache = np.full(1 << CACHE_BITS, -1)
        pair_keys = left.astype(np.int64) * self._size + right
        slots = pair_keys * HASH_MULTIPLIER >> (64 - CACHE_BITS)
        entries = self._cache[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            entries[misses] = pair_keys[misses] << 1 | self._replay(
                left[misses], right[misses]
            )
            self._cache[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def one_by_one(self) -> Callable[[int, int], bool]:
        """Return a scalar version of `allows` that avoids array overhead."""
        rank_by_pair = dict(zip(self._pairs.tolist(), self._pair_ranks.tolist()))
        get_symbol = self._symbols.item
        get_max_rank = self._waits.item

        @lru_cache(CACHED_SINGLE_PAIRS)
        def is_valid_pair(left_piece: int, right_piece: int) -> bool:
            left = self._right_ends.item(left_piece)
            right = self._left_ends.item(right_piece)
            while True:
                rank = rank_by_pair.get(
                    get_symbol(left) * self._size + get_symbol(right), NO_MERGE_RANK
                )
                left_rank = get_max_rank(left)
                right_rank = get_max_rank(right)
                if rank < left_rank and rank <= right_rank:
                    return False
                if left_rank == right_rank == NO_MERGE_RANK:
                    return True
                left = left + (left_rank <= right_rank)
                right = right + (left_rank > right_rank)

        return is_valid_pair

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = self._right_ends[left]
        right = self._left_ends[right]
        while len(pending):
            boundary_keys = self._symbols[left] * self._size + self._symbols[right]
            indices = np.searchsorted(self._pairs, boundary_keys)
            rank = np.where(
                self._pairs[indices] == boundary_keys,
                self._pair_ranks[indices],
                NO_MERGE_RANK,
            )
            left_rank = self._waits[left]
            right_rank = self._waits[right]
            # Merges with equal priority are applied left to right.
            is_merged = (rank < left_rank) & (rank <= right_rank)
            is_valid[pending[is_merged]] = False
            is_active = ~is_merged & (np.minimum(left_rank, right_rank) < NO_MERGE_RANK)
            left = (left + (left_rank <= right_rank))[is_active]
            right = (right + (left_rank > right_rank))[is_active]
            pending = pending[is_active]
        return is_valid


def _trace_boundary_merges(
    piece: str, ids: Mapping[str, int], rank_by_piece: Mapping[str, int]
) -> tuple[list, list] | None:
    """Return a piece's successive leftmost and rightmost symbols during merging, or None if it is unreachable.

    Each symbol is paired with the maximum rank (lowest priority) of the merges applied while it is on that boundary.
    """
    symbols = list(piece)
    left = [[ids[piece[0]], -1]]
    right = [[ids[piece[-1]], -1]]
    while len(symbols) > 1:
        ranks = [
            rank_by_piece.get(first + second, NO_MERGE_RANK)
            for first, second in pairwise(symbols)
        ]
        if (rank := min(ranks)) == NO_MERGE_RANK:
            return None
        merge_index = ranks.index(rank)
        symbols[merge_index : merge_index + 2] = [
            symbols[merge_index] + symbols[merge_index + 1]
        ]
        for history, boundary_index in ((left, 0), (right, len(symbols) - 1)):
            history[-1][1] = max(history[-1][1], rank)
            if merge_index == boundary_index:
                history.append([ids[symbols[merge_index]], -1])
    left[-1][1] = right[-1][1] = NO_MERGE_RANK
    return left, right
