"""Build and query partitioned n-gram count tables.

A corpus is split into blocks of whole documents, and tables are partitioned by `key`. Each block deduplicates its
keys before shuffling them for a count or a lookup, so even the most frequent n-gram adds only one record per block
to its partition.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.batches import (
    concatenated_ranges,
    lengths_to_offsets,
    iter_slices,
    split_words,
    stable_argsort,
)
from tillhouse.llm.columns import sanitize_text
from tillhouse.llm.ngram_keys import (
    DistinctKeys,
    distinct,
    find_key_indices,
    get_partition_ids,
)
from tillhouse.llm.packed import (
    PARCEL,
    STORAGE,
    PackedTable,
    Records,
    zip_partitions,
    keep_and_scatter,
    serialize_records,
    scatter,
)
from tillhouse.scratch import temporary

BLOCK_BYTES = 9 << 20
# The id shared by all out-of-vocabulary words.
UNKNOWN = 0

BLOCK_SCHEMA = pa.schema(
    {
        "sequence": pa.int64(),
        "tokens": pa.int64(),
        "arrays": PARCEL.field("arrays").type,
    }
)

# A count table and its lookup responses to the sending partitions. Both are readable until the context exits.
CountsAndResponses = AbstractContextManager[tuple[PackedTable, PackedTable]]


@contextmanager
def word_blocks(
    docs: DataFrame, id_column: str, text_column: str, is_counted: Column
) -> Iterator[tuple[PackedTable, int]]:
    """Tokenize the documents into blocks, and yield the blocks with the total token count.

    Tokens are lowercased words plus one end-of-text token per document. Each block holds the 64-bit hashes of its
    unique `words` and a `stream` of indices into them. The stream begins with an end-of-text token, which marks the
    start of the first document. The remaining arrays have one entry per document.
    """
    counted = coalesce(is_counted, lit(False)).alias("counted")
    texts = docs.select(
        col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
        counted,
    )
    tokenized_df = texts.mapInArrow(
        _split_into_blocks, from_arrow_schema(BLOCK_SCHEMA)
    ).withColumn("task", spark_partition_id())
    with temporary(tokenized_df, "word-blocks", STORAGE) as blocks:
        totals = blocks.agg(
            F.max("task") + 1, F.max("sequence") + 1, F.sum("tokens")
        ).first()
        num_tasks, max_blocks_per_task, num_tokens = totals if totals[0] else (1, 1, 0)
        block_id = col("sequence") * num_tasks + col("task")
        indexed_blocks = blocks.select(
            block_id.alias("part"), block_id.alias("origin"), "arrays"
        )
        yield PackedTable(indexed_blocks, num_tasks * max_blocks_per_task), num_tokens


def count_words(blocks: PackedTable, num_partitions: int) -> PackedTable:
    """Return the `count` and an `id` for each word hash. Frequent words get small ids, which compress well.

    `id % num_partitions` is the word's partition id, so tables keyed by these ids are co-partitioned with this one.
    """

    def count_block(block: Records) -> tuple[np.ndarray, np.ndarray]:
        counts = np.bincount(
            block["stream"][1:][np.repeat(block["counted"], block["lengths"])]
        )
        return block["words"].compress(counts > 0, axis=1), counts[counts > 0]

    def assign_word_ids(part: int, received: Records) -> Mapping[str, np.ndarray]:
        word_counts = _sum_counts(part, received)
        ranks = np.argsort(np.argsort(-word_counts["count"], kind="stable"))
        return {**word_counts, "id": (ranks + 1) * num_partitions + part}

    return zip_partitions(
        [_shuffle_counts(blocks, count_block, num_partitions)], assign_word_ids
    )


def count_ngrams(corpus: PackedTable, order: int, num_partitions: int) -> PackedTable:
    """Count the n-grams of an encoded corpus. An n-gram may begin at its document's start token, but not before it."""

    def count_block(block: Records) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = _count_block_ngrams(block, order)
        return keys.compress(counts > 0, axis=1), counts.compress(counts > 0)

    return zip_partitions(
        [_shuffle_counts(corpus, count_block, num_partitions)], _sum_counts
    )


def count_and_lookup_ngrams(
    corpus: PackedTable, order: int, num_partitions: int
) -> CountsAndResponses:
    """Build the `count_ngrams` table and look up the corpus's own n-grams in the same pass.

    Blocks also send their uncounted n-grams, and each `count` is sent back as soon as it is aggregated. This avoids
    sending or matching any n-gram twice, and avoids shuffling the table to join it with the lookup requests.
    """
    partial_counts = _shuffle_counts(
        corpus, partial(_count_block_ngrams, order=order), num_partitions
    )
    return keep_and_scatter([partial_counts], _sum_and_lookup_counts, corpus.parts)


def count_lower_order_ngrams(
    higher_order: PackedTable, corpus: PackedTable, order: int
) -> CountsAndResponses:
    """Derive the `count_ngrams` table from the next higher order, with lookup responses for that table's `suffixes`.

    Every n-gram occurrence is either the suffix of a longer n-gram or a document prefix. Only the document prefixes
    are counted from the corpus.
    """

    def count_suffixes(table_part: Records) -> tuple[np.ndarray, np.ndarray]:
        keys, inverse = suffixes(table_part)
        return keys, np.bincount(inverse, table_part["count"]).astype(np.int64)

    def count_document_prefixes(block: Records) -> tuple[np.ndarray, np.ndarray]:
        starts = lengths_to_offsets(block["lengths"])[:-1][
            block["counted"] & (block["lengths"] >= order - 1)
        ]
        keys, inverse = distinct(
            block["words"].take(block["stream"][starts + np.arange(order)[:, None]])
        )
        return keys, np.bincount(inverse)

    partial_counts = [_shuffle_counts(higher_order, count_suffixes, higher_order.parts)]
    # A document's start token does not count as a unigram.
    if order > 1:
        partial_counts.append(
            _shuffle_counts(corpus, count_document_prefixes, higher_order.parts)
        )
    return keep_and_scatter(partial_counts, _sum_and_lookup_counts, higher_order.parts)


def suffixes(table_part: Records) -> DistinctKeys:
    """Drop the first word of each n-gram in a partition and deduplicate the resulting suffixes."""
    return distinct(table_part["key"][1:])


def encode(
    blocks: PackedTable, vocabulary: PackedTable, num_replicas: int = 1
) -> PackedTable:
    """Replace each block's `words` with unique vocabulary ids. The `UNKNOWN` id always comes first."""
    request = LookupRequest(
        lambda block: distinct(block["words"]), ("id",), vocabulary.parts
    )

    def encode_block(
        part: int, block: Records, responses: Records
    ) -> Mapping[str, np.ndarray]:
        ids, inverse = distinct(
            np.append(request.answers(block, responses)["id"], UNKNOWN)[None]
        )
        return {**block, "words": ids, "stream": inverse.take(block["stream"])}

    return zip_partitions(
        [blocks, lookup_values(request, blocks, vocabulary, num_replicas)], encode_block
    )


def extract_ngrams(block: Records, order: int) -> list[DistinctKeys]:
    """Return an encoded block's unique n-grams and inverse indices for each length up to `order`.

    The inverse indices give the n-gram ending at each stream position. Each n-gram is an (n-1)-gram plus a word, and
    using block-local indices for both keeps the key narrow regardless of vocabulary size. The stream is left-padded
    with the first (n-1)-gram, which begins with the unknown word.
    """
    words, stream = block["words"], block["stream"]
    ngrams = [(words, stream)]
    for _ in range(1, order):
        context_keys, context_inverse = ngrams[-1]
        (context_indices, word_indices), inverse = distinct(
            np.stack([np.pad(context_inverse[:-1], (1, 0)), stream])
        )
        ngrams.append(
            (
                np.vstack(
                    [
                        context_keys.take(context_indices, axis=1),
                        words.take(word_indices),
                    ]
                ),
                inverse,
            )
        )
    return ngrams


@dataclass(frozen=True)
class LookupRequest:
    """A lookup of `values` in a table with `parts` partitions, for the unique `keys` of each source partition."""

    keys: Callable[[Records], DistinctKeys]
    values: Sequence[str]
    parts: int

    def answers(
        self, source_part: Records, responses: Records
    ) -> Mapping[str, np.ndarray]:
        """Return the values for each key of a source partition, or 0 if missing. Responses need not include the keys."""
        return self.answers_for(self.keys(source_part), responses)

    def answers_for(
        self, requested_keys: DistinctKeys, responses: Records
    ) -> Mapping[str, np.ndarray]:
        """Like `answers`, but take the precomputed result of `keys`."""
        keys, inverse = requested_keys
        response_indices = np.empty(keys.shape[1], np.int64)
        response_indices[stable_argsort(get_partition_ids(keys, self.parts))] = (
            stable_argsort(responses["sender"])
        )
        indices = response_indices.take(inverse)
        return {name: responses[name].take(indices) for name in self.values}


def lookup_values(
    request: LookupRequest,
    source: PackedTable,
    table: PackedTable,
    num_replicas: int = 1,
) -> PackedTable:
    """Return lookup responses co-partitioned with `source`, spreading requests over `num_replicas` copies of `table`."""

    def build_requests(source_part: Records) -> Mapping[str, np.ndarray]:
        keys, _ = request.keys(source_part)
        replica = xxhash.xxh3_64_intdigest(keys[0].tobytes()) % num_replicas
        return {
            "key": keys,
            "to": get_partition_ids(keys, request.parts) + replica * request.parts,
        }

    def build_responses(
        requests: Records, table_part: Records
    ) -> Mapping[str, np.ndarray]:
        indices = find_key_indices(requests["key"], table_part["key"])
        return {
            "to": requests["sender"],
            **{
                name: _take_or_zero(table_part, name, indices)
                for name in request.values
            },
        }

    requests = scatter([source], build_requests, request.parts * num_replicas)
    return scatter(
        [requests, table.repeated(num_replicas)], build_responses, source.parts
    )


def sum_by_key(received: Records, name: str, keys: np.ndarray) -> np.ndarray:
    """Sum each row of `received[name]` by key, returning one column for each of the unique `keys`."""
    indices = find_key_indices(received["key"], keys)
    return np.array(
        [np.bincount(indices, row, keys.shape[1]) for row in received[name]]
    )


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for sequence, docs in enumerate(
        batch_slice
        for batch in batches
        for batch_slice in iter_slices(batch, BLOCK_BYTES)
    ):
        words, doc_indices = split_words(pc.ascii_lower(docs["text"]))
        # The end-of-text token is the empty string, at index 0.
        vocabulary = [
            b"",
            *words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False),
        ]
        stream = np.zeros(1 + len(words) + len(docs), np.int32)
        stream[1 + np.arange(len(words)) + doc_indices] = 1 + words.indices.to_numpy()
        block = {
            "words": np.fromiter(
                map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
            ).view(np.int64)[None],
            "stream": stream,
            "lengths": np.bincount(doc_indices, minlength=len(docs)) + 1,
            "ids": docs["id"].fill_null(0).to_numpy(),
            "has_id": docs["id"].is_valid().to_numpy(zero_copy_only=False),
            "counted": docs["counted"].to_numpy(zero_copy_only=False),
        }
        row = {
            "sequence": sequence,
            "tokens": len(stream) - 1,
            "arrays": serialize_records(block),
        }
        yield pa.RecordBatch.from_pylist([row], BLOCK_SCHEMA)


def _count_block_ngrams(block: Records, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all unique n-grams of a block and their frequencies in the documents flagged as `counted`."""
    lengths = block["lengths"]
    is_counted = np.repeat(block["counted"], lengths)
    is_counted[
        concatenated_ranges(
            lengths_to_offsets(lengths)[:-1], lengths.clip(max=order - 2)
        )
    ] = False
    keys, inverse = extract_ngrams(block, order)[-1]
    return keys, np.bincount(inverse[1:][is_counted], minlength=keys.shape[1])


def _shuffle_counts(
    blocks: PackedTable,
    count_block: Callable[[Records], tuple[np.ndarray, np.ndarray]],
    num_partitions: int,
) -> PackedTable:
    def count_and_partition(block: Records) -> Mapping[str, np.ndarray]:
        keys, counts = count_block(block)
        return {
            "key": keys,
            "count": counts,
            "to": get_partition_ids(keys, num_partitions),
        }

    return scatter([blocks], count_and_partition, num_partitions)


def _sum_counts(part: int, received: Records) -> Mapping[str, np.ndarray]:
    keys, inverse = distinct(received["key"])
    return {
        "key": keys,
        "count": np.bincount(inverse, received["count"]).astype(np.int64),
    }


def _sum_and_lookup_counts(
    asking: Records, *others: Records
) -> Sequence[Mapping[str, np.ndarray]]:
    """Sum counts by key over all inputs. Return the nonzero totals, and a response with the total for each `asking` record."""
    received = [records for records in (asking, *others) if records]
    keys, inverse = distinct(np.hstack([records["key"] for records in received]))
    counts = np.bincount(
        inverse, np.hstack([records["count"] for records in received])
    ).astype(np.int64)
    nonzero_indices = np.flatnonzero(counts > 0)
    totals = (
        {
            "key": keys.take(nonzero_indices, axis=1),
            "count": counts.take(nonzero_indices),
        }
        if len(nonzero_indices)
        else {}
    )
    return totals, {
        "to": asking["sender"],
        "count": counts.take(inverse[: len(asking["sender"])]),
    }


def _take_or_zero(records: Records, name: str, indices: np.ndarray) -> np.ndarray:
    return np.pad(records[name], (0, 1)).take(indices)
