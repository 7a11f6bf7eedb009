"""Running array code on Spark's Arrow batches in slices of bounded size."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

SLICE_BYTES = 2 << 20


def iter_slices(rows: Rows, size: int) -> Iterator[Rows]:
    """Consecutive slices of about `size` bytes. A row is never cut, however large."""
    if len(rows) > 1 and rows.nbytes > 1.25 * size:
        step = -(-len(rows) // -(-rows.nbytes // size))
        for start in range(0, len(rows), step):
            yield from iter_slices(rows.slice(start, step), size)
    elif len(rows):
        yield rows


def sliced_udf(
    compute: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """An Arrow UDF whose working memory follows the size of a slice instead of Spark's batch size."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(compute, iter_slices(batch, SLICE_BYTES))

    run.__name__ = compute.__name__.lstrip("_")
    return arrow_udf(run, result_type)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts in order, and for each word the index of its text."""
    pieces = pc.ascii_split_whitespace(texts)
    words = pieces.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    owners = np.repeat(np.arange(len(texts)), pc.list_value_length(pieces).to_numpy())
    return words.filter(is_word).dictionary_encode(), owners[is_word]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of `range(start, start + length)`, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def stable_argsort(numbers: np.ndarray) -> np.ndarray:
    """The order that sorts natural numbers and keeps equal ones as they are. Small ones sort in linear time."""
    return np.argsort(
        numbers.astype(np.min_scalar_type(numbers.max(initial=0)), copy=False),
        kind="stable",
    )
