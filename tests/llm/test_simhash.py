import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    lowercase_ascii,
    generate_zipf_text,
    count_text_shuffles,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support.rows import bag, create_df, collect_rows
from tests.support.session import create_session_with_conf
from tests.support.work import capture_joins
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def compute_reference_simhash(text):
    words = split_on_whitespace(lowercase_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def compute_reference_components(fingerprints, max_distance=3):
    """Return the lowest index in each fingerprint's connected component, using all-pairs Hamming distances."""
    bits = np.array(fingerprints, np.int64).view(np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.arange(len(bits))
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, len(bits)).min(axis=1), labels
    ):
        labels = next_labels
    return labels.tolist()


def test_fingerprints_and_groups_match_all_pairs_reference(spark):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_zipf_text(rng, 70_000),
        "A b C d",
        "a\tB c\n\nD",
    ]
    for _ in range(12):
        words = generate_zipf_text(rng, 400).split()
        for _ in range(8):
            words[rng.randrange(400)] = "edited"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    fingerprints = [compute_reference_simhash(text) for text in texts]
    component_ids = compute_reference_components(fingerprints)
    assert len(set(component_ids)) < len(set(fingerprints)) - 20
    result_df = find_near_duplicate_groups(documents(spark, enumerate(texts)))
    assert sorted(collect_rows(result_df)) == list(
        zip(range(len(texts)), fingerprints, component_ids)
    )


@pytest.mark.parametrize(("max_distance", "segments"), [(3, 2), (6, 3)])
def test_clustering_matches_reference_with_skewed_buckets(
    large_spark, max_distance, segments
):
    rng = random.Random(5)
    fingerprints = {rng.getrandbits(64) for _ in range(20)} | {
        7 << 32 | rng.getrandbits(20) for _ in range(300)
    }
    for _ in range(500):
        flipped_bits = rng.sample(
            range(64), rng.choice([max_distance, max_distance + 1])
        )
        fingerprints.add(
            rng.choice(sorted(fingerprints)) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = [to_signed_int64(bits) for bits in fingerprints]

    def build_clusters(labelled_fingerprints):
        members = defaultdict(set)
        for fingerprint, label in labelled_fingerprints:
            members[label].add(fingerprint)
        return {frozenset(cluster) for cluster in members.values() if len(cluster) > 1}

    fingerprints_df = create_df(large_spark, "fingerprint long", zip(fingerprints))
    clusters_df = cluster_fingerprints(
        fingerprints_df, max_distance, segments, chunk_size=16
    )
    assert build_clusters(collect_rows(clusters_df)) == build_clusters(
        zip(fingerprints, compute_reference_components(fingerprints, max_distance))
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [(n, "the very same text") for n in [None, 3, 3, *range(4, 2_000)]]
    rows += [
        (None, "nobody owns this"),
        (None, "nobody owns this"),
        (1, None),
        (2, ""),
        (2, "a reused id"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert bag(deduped_df, "doc_id", "text") == Counter(
        [rows[1], rows[-4], rows[-3], rows[-1]]
    )
    assert deduped_df.columns == docs_df.columns and preserves_conflicting_columns(
        deduped_df.toArrow()
    )
    assert count_text_shuffles(deduped_df.select("*")) == 1
    assert bag(find_near_duplicate_groups(docs_df), "component_id") == Counter(
        {(3,): 1_999, (None,): 2, (1,): 2, (2,): 1}
    )


def test_groups_are_not_broadcast_when_only_on_disk_size_is_below_threshold(spark):
    session = create_session_with_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "6k"}
    )
    rng, actual = random.Random(6), []
    texts = [
        f"{text} {suffix}"
        for text in [generate_zipf_text(rng, 400) for _ in range(10)]
        for suffix in "aabc"
    ]
    docs_df = documents(session, enumerate(texts))
    joins = capture_joins(
        session,
        lambda: actual.extend(collect_rows(find_near_duplicate_groups(docs_df))),
    )

    # Only the skewed-bucket and hot-key hash lookups are inherently small enough to broadcast.
    unbounded_joins = [
        join for join in joins if "mask#" not in join and "_hash#" not in join
    ]
    assert unbounded_joins and not any("Broadcast" in join for join in unbounded_joins)
    fingerprints = [compute_reference_simhash(text) for text in texts]
    assert sorted(actual) == list(
        zip(range(len(texts)), fingerprints, compute_reference_components(fingerprints))
    )
