"""Partition, deduplicate and look up n-grams in memory. Key arrays hold word ids with shape (order, num_ngrams)."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from tillhouse.llm.batches import stable_argsort

# Odd multiplier that mixes an n-gram's word ids across all bits of the hash.
HASH_MULTIPLIER = 0x9E3779B1
# The top N words by count in each partition are treated as frequent.
FREQUENT_RANKS = 4
# Keys are sorted in this many groups so that each group fits in the CPU cache.
NUM_KEY_GROUPS = 64

# The unique keys and the inverse indices that map each input key to its unique key.
DistinctKeys = tuple[np.ndarray, np.ndarray]


def get_partition_ids(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    """Return each key's partition id. Keys are partitioned by context, which aggregates and compresses best.

    Only contexts made of frequent words can be hot keys, so their n-grams are spread across all partitions.
    """
    hashes = _fast_mod(keys[0], num_partitions).astype(np.uint32)
    may_be_hot = True
    for previous_ids, ids in pairwise(keys):
        may_be_hot &= previous_ids < (FREQUENT_RANKS + 1) * num_partitions
        hashes += (
            (hashes * HASH_MULTIPLIER + ids.astype(np.uint32)) * HASH_MULTIPLIER >> 4
        ) * may_be_hot
    return _fast_mod(hashes, num_partitions).astype(np.int32)


def distinct(keys: np.ndarray) -> DistinctKeys:
    """Return the unique keys and their inverse indices. Unique keys that share a prefix are adjacent."""
    bit_widths = [_bit_width(ids) for ids in keys]
    if keys.size and sum(bit_widths) + keys.shape[1].bit_length() <= 63:
        return _deduplicate_narrow_keys(keys, bit_widths)
    unique_groups = []
    inverse = np.empty(keys.shape[1], np.int32)
    num_unique = 0
    for indices, group in _group_by_prefix(keys):
        unique_indices, ranks = _rank_keys(group)
        unique_groups.append(group.take(unique_indices, axis=1))
        inverse[indices] = ranks + num_unique
        num_unique += len(unique_indices)
    return np.hstack(unique_groups), inverse


def find_key_indices(query_keys: np.ndarray, table_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in `table_keys`, or -1 if missing. `table_keys` must be unique."""
    matches = np.full(query_keys.shape[-1], -1, np.int32)
    if query_keys.size and table_keys.size:
        for (query_indices, query_group), (table_indices, table_group) in zip(
            _group_by_prefix(query_keys), _group_by_prefix(table_keys)
        ):
            unique_indices, ranks = _rank_keys(np.hstack([table_group, query_group]))
            index_by_rank = np.full(len(unique_indices), -1, np.int32)
            index_by_rank[ranks[: len(table_indices)]] = table_indices
            matches[query_indices] = index_by_rank.take(ranks[len(table_indices) :])
    return matches


def _fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute `values % divisor` by floor division, which is several times faster in NumPy for a constant divisor."""
    return values - values // divisor * divisor


def _bit_width(ids: np.ndarray) -> int:
    """Return the number of bits needed for the largest id, or 64 if any id is negative."""
    return (int(np.bitwise_or.reduce(ids)) % 2**64).bit_length()


def _deduplicate_narrow_keys(
    keys: np.ndarray, bit_widths: Sequence[int]
) -> DistinctKeys:
    """Deduplicate keys that fit in one int64 with their index: bit-pack them, sort once and unpack the unique ones."""
    num_keys = keys.shape[1]
    index_bits = num_keys.bit_length()
    packed = keys[0].astype(np.int64)
    for ids, width in zip(
        [*keys[1:], np.arange(num_keys, dtype=np.int32)], [*bit_widths[1:], index_bits]
    ):
        packed <<= width
        packed |= ids
    packed.sort()
    sort_order = packed & ((1 << index_bits) - 1)
    packed >>= index_bits

    is_first = np.concatenate([[True], packed[1:] != packed[:-1]])
    ranks = is_first.astype(np.int32)
    inverse = np.empty(num_keys, np.int32)
    ranks[0] = 0
    inverse[sort_order] = ranks.cumsum(out=ranks)

    unique_packed = packed.compress(is_first)
    unique_keys = np.empty((len(keys), len(unique_packed)), keys.dtype)
    for ids, width in zip(unique_keys[::-1], bit_widths[::-1]):
        np.bitwise_and(unique_packed, (1 << width) - 1, out=ids, casting="unsafe")
        unique_packed >>= width
    return unique_keys, inverse


def _group_by_prefix(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the original indices and the keys of each group. Keys with the same first id share a group."""
    group_ids = (keys[0] & (NUM_KEY_GROUPS - 1)).astype(np.uint8)
    sort_order = stable_argsort(group_ids)
    grouped_keys = [ids.take(sort_order) for ids in keys]
    for start, end in pairwise(
        np.searchsorted(
            group_ids, np.arange(NUM_KEY_GROUPS + 1, dtype=np.uint8), sorter=sort_order
        ).tolist()
    ):
        yield sort_order[start:end], np.array([ids[start:end] for ids in grouped_keys])


def _rank_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per unique key, in sorted key order, and the dense rank of every key.

    Uses a radix sort with very wide digits. Each digit is packed into one integer with its index, because sorting
    plain integers is several times faster than an argsort.
    """
    num_keys = keys.shape[1]
    index_bits, sort_order = num_keys.bit_length(), np.arange(num_keys)
    indices = sort_order
    digits = _to_radix_digits(keys, 63 - index_bits)
    for digit in digits:
        packed = (digit if sort_order is indices else digit[sort_order]) << index_bits
        packed |= indices
        packed.sort()
        permutation = packed & ((1 << index_bits) - 1)
        sort_order = permutation if sort_order is indices else sort_order[permutation]

    is_first = indices == 0
    for sorted_digit in (
        packed >> index_bits,
        *[digit[sort_order] for digit in digits[:-1]],
    ):
        is_first[1:] |= sorted_digit[1:] != sorted_digit[:-1]
    ranks = np.empty(num_keys, np.int32)
    ranks[sort_order] = is_first.astype(np.int32).cumsum(dtype=np.int32) - 1
    return sort_order[np.flatnonzero(is_first)], ranks


def _to_radix_digits(keys: np.ndarray, digit_bits: int) -> list[np.ndarray]:
    """Bit-pack each key's ids and split the result into digits of `digit_bits` bits, least significant first."""
    digits = [np.zeros(keys.shape[1], np.int64)]
    used_bits = 0
    for ids in keys[::-1]:
        id_bits = _bit_width(ids)
        ids = ids.astype(np.int64)
        while id_bits > (free_bits := digit_bits - used_bits):
            digits[-1] |= (ids & ((1 << free_bits) - 1)) << used_bits
            digits.append(np.zeros_like(ids))
            ids = (ids.view(np.uint64) >> free_bits).view(np.int64)
            id_bits = id_bits - free_bits
            used_bits = 0
        ids <<= used_bits
        digits[-1] |= ids
        used_bits += id_bits
    return digits
