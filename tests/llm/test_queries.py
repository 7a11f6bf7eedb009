import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_documents_sql,
    generate_zipf_text,
    read_sample_table,
    save_documents,
    split_on_whitespace,
)
from tests.support.comparison import assert_same_table
from tests.support.rows import bag, collect_rows
from tillhouse.llm import queries, sql

EXPECTED_SCHEMAS = {
    queries.document_pieces: "doc_id bigint, piece_ids array<int>, n_pieces bigint, lossless boolean",
    queries.deduplicated_lines: "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    queries.page_main_text: "page_id bigint, url string, text string, n_chars bigint",
    queries.document_quality: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint",
    queries.near_duplicate_documents: "doc_id bigint, fingerprint string, component_id bigint",
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.document_shards: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint",
    queries.language_model_scores: "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint",
    queries.embedding_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
}


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    rng = random.Random(3)
    lines = [generate_zipf_text(rng, length, vocabulary=30) for length in range(25)] + [
        "  W1 w2 W3 w4\r",
        "w1 w2 w3 w4",
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[
            "\n".join(rng.choices(lines, k=5) + [generate_zipf_text(rng, n)])
            for n in range(120)
        ],
    ]
    rows = [
        (1_000 - n, text, rng.choice(["a", "a", "", None]))
        for n, text in enumerate(texts)
    ]
    return save_documents(tmp_path_factory.mktemp("odd-corpus"), rows)


@pytest.fixture(scope="module")
def empty_corpus(spark, small_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for table_name in ("documents", "pages", "embeddings"):
        spark.read.parquet(f"{small_tables}/{table_name}.parquet").limit(
            0
        ).write.parquet(f"{data_dir}/{table_name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", ["deduplicated_lines", "document_quality"])
@pytest.mark.parametrize(
    ("session", "tables"), [("spark", "medium_tables"), ("large_spark", "odd_corpus")]
)
def test_query_matches_reference_sql(request, name, session, tables):
    spark = request.getfixturevalue(session)
    data_dir = request.getfixturevalue(tables)
    result = getattr(queries, name)(spark, data_dir).toArrow()
    assert_same_table(result, run_documents_sql(getattr(sql, name.upper()), data_dir))


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_expected_schema_and_no_rows(spark, empty_corpus, query):
    result_df = query(spark, empty_corpus)
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(
        EXPECTED_SCHEMAS[query]
    )
    assert result_df.collect() == []


def test_document_shards_reports_byte_size_and_checksum(spark, odd_corpus):
    bytes_by_id = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_sample_table(odd_corpus, "documents").to_pylist()
    }
    assert bag(
        queries.document_shards(spark, odd_corpus), "doc_id", "size", "text_crc32"
    ) == Counter(
        (doc_id, len(text_bytes) + 8, zlib.crc32(text_bytes))
        for doc_id, text_bytes in bytes_by_id.items()
    )


def test_fingerprints_are_sixteen_hex_digits(spark, odd_corpus):
    groups_df = queries.near_duplicate_documents(spark, odd_corpus)
    assert groups_df.where("fingerprint NOT RLIKE '^[0-9a-f]{16}$'").isEmpty()
    assert bag(
        groups_df.where(col("fingerprint") == "0" * 16), "component_id"
    ) == Counter({(989,): 6})


def test_source_mix_approximates_target_size_per_source(spark, medium_tables):
    word_counts = {
        row["doc_id"]: len(split_on_whitespace(row["text"]))
        for row in read_sample_table(medium_tables, "documents").to_pylist()
    }
    mix_df = queries.source_mix(spark, medium_tables)
    assert dict(collect_rows(mix_df, "doc_id", "size")) == word_counts
    _, target_sizes, sampled_sizes = zip(
        *collect_rows(mix_df.groupBy("source", "target").sum("taken"))
    )
    assert sum(target_sizes) == pytest.approx(1.5 * sum(word_counts.values()))
    assert sampled_sizes == pytest.approx(target_sizes, rel=0.02)
