"""Path decoding over the lattice of vocabulary pieces that match a text.

The text splits into independent segments at positions that no piece spans. Edges are sorted by depth (their end
offset within the segment), and all edges at one depth are relaxed in one vectorized operation. Very long segments
have few edges per depth, so their edges are instead found window by window and relaxed one at a time.
"""

from array import array
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np

from tillhouse.llm.batches import lengths_to_offsets

# Returns the piece id and start offset of every match in a text. The matches must cover the whole text.
PieceFinder = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

WINDOW_SYMBOLS = 1 << 15


class Lattice:
    """A lattice of piece matches for text with short segments. `lengths` holds the length of each piece."""

    def __init__(self, text: np.ndarray, find_pieces: PieceFinder, lengths: np.ndarray):
        pieces, starts = find_pieces(text)
        ends = starts + lengths[pieces]
        positions = np.arange(len(text) + 1, dtype=np.int32)
        max_ends = np.zeros(len(text) + 1, np.int32)
        np.maximum.at(max_ends[1:], starts, ends)
        self._is_cut = np.maximum.accumulate(max_ends) <= positions
        depths = ends - np.maximum.accumulate(positions * self._is_cut)[starts]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        self._pieces = pieces[order]
        self._starts = starts[order]
        self._lengths = lengths
        self._bounds = lengths_to_offsets(np.bincount(depths)[1:]).tolist()

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """Return the highest-scoring piece sequence (Viterbi), breaking ties by the longest final piece."""
        best_scores = np.full(len(self._is_cut), -np.inf)
        last_piece = np.zeros(len(best_scores), np.int32)
        for pieces, starts, ends in self._by_depth():
            totals = (
                np.where(self._is_cut[starts], 0.0, best_scores[starts])
                + scores[pieces]
            )
            order = np.lexsort((starts, -totals, ends))
            best_edges = order[np.diff(ends[order], prepend=0) != 0]
            best_scores[ends[best_edges]], last_piece[ends[best_edges]] = (
                totals[best_edges],
                pieces[best_edges],
            )
        return self._trace_back(last_piece)

    def allowed_path(
        self,
        is_valid_pair: Callable[[np.ndarray, np.ndarray], np.ndarray],
        sentinel_id: int,
    ) -> np.ndarray:
        """Return the unique path whose adjacent pairs are all valid. Any piece must be valid after `sentinel_id`."""
        last_piece = np.full(len(self._is_cut), sentinel_id, np.int32)
        for pieces, starts, ends in self._by_depth():
            valid_edges = np.flatnonzero(is_valid_pair(last_piece[starts], pieces))
            last_piece[ends[valid_edges]] = pieces[valid_edges]
        return self._trace_back(last_piece)

    def _by_depth(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for first, end in pairwise(self._bounds):
            pieces = self._pieces[first:end]
            starts = self._starts[first:end]
            yield pieces, starts, starts + self._lengths[pieces]

    def _trace_back(self, last_piece: np.ndarray) -> np.ndarray:
        on_path = np.zeros(len(last_piece), bool)
        ends = np.flatnonzero(self._is_cut)[1:]
        while len(ends):
            on_path[ends] = True
            ends = ends - self._lengths[last_piece[ends]]
            ends = ends[~self._is_cut[ends]]
        return last_piece[on_path]


class WindowedLattice:
    """A `Lattice` equivalent for text with long segments. Holds only the edges ending in one window in memory."""

    def __init__(self, text: np.ndarray, find_pieces: PieceFinder, lengths: np.ndarray):
        self._text = text
        self._find = find_pieces
        self._lengths = lengths

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """Return the highest-scoring piece sequence, breaking ties by the longest final piece."""
        best_scores = self._per_position("d", -np.inf)
        last_piece = self._per_position("i", 0)
        scores = scores.tolist()
        best_scores[0] = 0.0
        for piece, start, end in self._by_end():
            if (total := best_scores[start] + scores[piece]) > best_scores[end]:
                best_scores[end], last_piece[end] = total, piece
        return self._trace_back(last_piece)

    def allowed_path(
        self, is_valid_pair: Callable[[int, int], bool], sentinel_id: int
    ) -> np.ndarray:
        """Return the unique path whose adjacent pairs are all valid. Any piece must be valid after `sentinel_id`."""
        last_piece = self._per_position("i", sentinel_id)
        resolved_end = 0
        for piece, start, end in self._by_end():
            if end > resolved_end and is_valid_pair(last_piece[start], piece):
                last_piece[end], resolved_end = piece, end
        return self._trace_back(last_piece)

    def _per_position(self, type_code: str, fill_value: float) -> array:
        return array(type_code, [fill_value]) * (len(self._text) + 1)

    def _by_end(self) -> Iterator[tuple[int, int, int]]:
        for window_start in range(0, len(self._text), WINDOW_SYMBOLS):
            offset = max(window_start - self._lengths.max(), 0)
            pieces, starts = self._find(
                self._text[offset : window_start + WINDOW_SYMBOLS]
            )
            edges = np.stack(
                [pieces, offset + starts, offset + starts + self._lengths[pieces]]
            )
            edges = edges.compress(edges[2] > window_start, axis=1)
            yield from zip(*edges.take(np.lexsort(edges[1:]), axis=1).tolist())

    def _trace_back(self, last_piece: array) -> np.ndarray:
        path = array("i")
        end = len(self._text)
        lengths = self._lengths.tolist()
        while end:
            path.append(last_piece[end])
            end -= lengths[last_piece[end]]
        return np.array(path[::-1], np.int32)
