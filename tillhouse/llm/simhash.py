"""Near-duplicate document detection with SimHash (Charikar 2002).

Exact duplicates share a fingerprint, which is looked up only once. Distinct fingerprints are matched by multi-index
hashing, each task reduces its matches to a spanning forest, and the connected components form the groups.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tillhouse.llm.batches import sliced_udf
from tillhouse.llm.columns import document_key, sanitize_text, unique_column_name
from tillhouse.llm.multi_index import FINGERPRINT_BITS, find_near_fingerprints
from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import materialize, temporary
from tillhouse.sizes import fits_driver

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 65_535
MAX_EDGES_IN_MEMORY = 500_000


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a non-null text as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, after ASCII lowercasing.
    A text with fewer than `shingle_words` words forms one shingle, and a text with no words hashes to zero.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _simhash(raw, shingle_words)
                for raw in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return sliced_udf(simhash, "long")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null and empty texts have
    fingerprint zero and are matched like any other. Duplicate rows get the same result. A row with a null id is
    still grouped, and `component_id` is null only if every id in the group is null. Texts are never truncated,
    empty input returns no rows, and other columns are ignored regardless of their names.
    """
    grouped = _with_canonical_keys(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return grouped.select(
        col("doc.id").alias(id_column),
        "fingerprint",
        col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept, nulls last. Ties are broken by text hash, and identical rows are deduplicated.
    """
    key = unique_column_name(docs, "doc")
    grouped = _with_canonical_keys(
        docs, shingle_words, max_distance, id_column, text_column
    )
    duplicates = grouped.where(col("doc") != col("keeper")).select(
        col("doc").alias(key)
    )
    # Match the join key types exactly so that deduplication and the anti join share one shuffle of the texts.
    keyed = docs.withColumn(
        key,
        document_key(id_column, sanitize_text(text_column)).cast(
            duplicates.schema[key].dataType
        ),
    )
    return (
        keyed.dropDuplicates([key])
        .join(duplicates.hint("shuffle_hash"), key, "left_anti")
        .drop(key)
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 3,
    segments: int = 2,
    chunk_size: int = 256,
) -> DataFrame:
    """Return the `component` of each `fingerprint` that matches another. Input fingerprints must be distinct."""
    matches = find_near_fingerprints(fingerprints, max_distance, segments, chunk_size)
    # The edges a task keeps can depend on its row order, so materialize them before any shuffle.
    with temporary(
        matches.mapInArrow(_reduce_to_spanning_edges, "a long, b long"), "links"
    ) as edges:
        return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _with_canonical_keys(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's key (`doc`), its `fingerprint` and the minimum key in its group (`keeper`)."""
    text = sanitize_text(text_column)
    hashed = docs.select(
        document_key(id_column, text).alias("doc"),
        fingerprint(text, shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(hashed, "fingerprints")
    fingerprint_stats = fingerprints.groupBy("fingerprint").agg(
        F.min("doc").alias("first"), count("*").alias("rows")
    )
    with temporary(fingerprint_stats, "distinct-fingerprints") as distinct:
        components = cluster_fingerprints(distinct.select("fingerprint"), max_distance)
        members = lookup_join(
            distinct, components, "fingerprint", broadcast=fits_driver(components)
        )
        with temporary(members, "linked-fingerprints") as clustered:
            min_keys = clustered.groupBy("component").agg(F.min("first").alias("first"))
            with_min_keys = lookup_join(
                clustered.drop("first"),
                min_keys,
                "component",
                broadcast=fits_driver(min_keys),
            )
            near_matches = with_min_keys.select("fingerprint", "first")
            exact_matches = distinct.where(col("rows") > 1).select(
                "fingerprint", "first"
            )
            combined = (
                near_matches.union(exact_matches)
                .groupBy("fingerprint")
                .agg(F.min("first").alias("keeper"))
            )
            canonical_keys = materialize(combined, "keepers")
    grouped = lookup_join(
        fingerprints,
        canonical_keys,
        "fingerprint",
        "left",
        broadcast=fits_driver(canonical_keys),
    )
    return grouped.withColumn("keeper", coalesce("keeper", "doc"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(width)])
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def _reduce_to_spanning_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce a task's matches to about one edge per fingerprint, preserving connectivity."""
    edges = np.empty((2, 0), np.int64)
    for batch in batches:
        near = batch["near"]
        pairs = [
            np.repeat(batch["fingerprint"].to_numpy(), near.value_lengths().to_numpy()),
            near.flatten().to_numpy(),
        ]
        edges = _to_star_edges(np.hstack([edges, pairs]))
        if edges.shape[1] > MAX_EDGES_IN_MEMORY:
            yield pa.record_batch(list(edges), ["a", "b"])
            edges = edges[:, :0]
    yield pa.record_batch(list(edges), ["a", "b"])


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return edges that connect each node directly to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return np.stack([nodes[roots[non_roots]], nodes[non_roots]])
