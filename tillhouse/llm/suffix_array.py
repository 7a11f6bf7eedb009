"""Find all occurrences of many short patterns in one text by binary search over its suffix array."""

import numpy as np

from tillhouse.llm.batches import concatenated_ranges


class Patterns:
    """Search patterns of positive integer symbols, bit-packed into 64-bit blocks to compare several symbols at once."""

    def __init__(self, sequences: list[list[int]]):
        self.lengths = np.array([len(sequence) for sequence in sequences])
        self._bits = max(map(max, sequences)).bit_length()
        self._stride = 63 // self._bits
        num_blocks = -(-self.lengths.max() // self._stride)
        padded = np.zeros((len(sequences), num_blocks * self._stride), np.int64)
        padded[np.arange(padded.shape[1]) < self.lengths[:, None]] = np.concatenate(
            sequences
        )
        shifts = self._bits * np.arange(self._stride)[::-1]
        # A suffix starts with a pattern if each of its blocks is within these lower and upper bounds.
        self._least = (
            (padded.reshape(-1, num_blocks, self._stride) << shifts).sum(axis=2).T
        )
        max_padded = np.where(padded, padded, (1 << self._bits) - 1)
        self._most = (
            (max_padded.reshape(-1, num_blocks, self._stride) << shifts).sum(axis=2).T
        )

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and start offset of every occurrence."""
        blocks = self._blocks(text)
        suffixes = build_suffix_array(
            blocks[: len(text)], self._stride, self.lengths.max()
        )
        prefixes = blocks[suffixes]
        low = np.searchsorted(prefixes, self._least[0])
        high = np.searchsorted(prefixes, self._most[0], side="right")
        for block in range(1, len(self._least)):
            offset = block * self._stride
            active = np.flatnonzero((self.lengths > offset) & (low < high))
            for bound, value in (
                (low, self._least[block, active] - 1),
                (high, self._most[block, active]),
            ):
                bound[active] = _batch_upper_bound(
                    value, blocks[offset:], suffixes, low[active], high[active]
                )
        pattern_idx = np.repeat(np.arange(len(low), dtype=np.int32), high - low)
        return pattern_idx, suffixes[concatenated_ranges(low, high - low)]

    def _blocks(self, text: np.ndarray) -> np.ndarray:
        """Return the packed block starting at each position, zero-padding the text to fit the longest pattern."""
        num_blocks = len(text) + self.lengths.max()
        padded = np.pad(text, (0, num_blocks + self._stride - len(text)))
        blocks = np.zeros(num_blocks, np.int64)
        for offset in range(self._stride):
            blocks <<= self._bits
            blocks |= padded[offset : offset + num_blocks]
        return blocks


def build_suffix_array(
    prefixes: np.ndarray, prefix_length: int, depth: int
) -> np.ndarray:
    """Sort suffix offsets by at least their first `depth` symbols, using prefix doubling (Manber and Myers 1993).

    `prefixes` holds a sort key for the first `prefix_length` symbols of each suffix.
    """
    keys, order = prefixes, np.argsort(prefixes)
    while prefix_length < depth:
        ranks = np.zeros(len(keys) + prefix_length, np.int64)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
        keys = ranks[:-prefix_length] * (len(keys) + 1) + ranks[prefix_length:]
        order = np.argsort(keys)
        prefix_length = 2 * prefix_length
    return order.astype(np.int32)


def _batch_upper_bound(
    values: np.ndarray,
    blocks: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Find the first suffix in each range whose block exceeds the given value, using vectorized binary search."""
    while (active := low < high).any():
        mid = (low + high) // 2
        is_greater = blocks[suffixes.take(mid, mode="clip")] > values
        low = np.where(active & ~is_greater, mid + 1, low)
        high = np.where(is_greater, mid, high)
    return low
