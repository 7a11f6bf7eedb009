"""Test every document query on synthetic rows that combine several edge cases."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.support.rows import bag
from tillhouse.llm import queries

PLAIN_TEXT = " ".join(f"word{i}" for i in range(60))
ROWS = [
    (1, PLAIN_TEXT.replace("word", "item") + " " + "x" * 300_000, "web"),
    (2, "\n" * 300_000, "web"),
    (3, "the same line again\n" * 20_000, None),
    (4, "the same line again\n" * 20_000, None),
    (-(2**63), PLAIN_TEXT, ""),
    (2**63 - 1, PLAIN_TEXT[::-1], ""),
    (2**63 - 1, PLAIN_TEXT[::-1], ""),
    (2**63 - 1, "", "web"),
    (None, PLAIN_TEXT.replace("word", "term"), "web"),
    (None, None, None),
    (None, None, None),
]
# Column names that the operators use in their outputs or internal tables.
RESULT_NAMES = "id size kept n_lines N_WORDS fingerprint keeper shard slot score copies original row piece_ids".split()


@pytest.fixture(scope="module")
def extreme_corpus(tmp_path_factory):
    ids, texts, sources = zip(*ROWS)
    null_columns = {
        "lang": pa.nulls(len(ROWS), pa.string()),
        "n_chars": pa.nulls(len(ROWS), pa.int64()),
    }
    extra_columns = {
        name: [name] * len(ROWS) for name in (*CONFLICTING_COLUMNS, *RESULT_NAMES)
    }
    data_dir = tmp_path_factory.mktemp("extreme-corpus")
    table = pa.table(
        {
            "doc_id": ids,
            "text": texts,
            "source": sources,
            **null_columns,
            **extra_columns,
        }
    )
    pq.write_table(table, data_dir / "documents.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.document_pieces,
        queries.deduplicated_lines,
        queries.document_quality,
        queries.near_duplicate_documents,
        queries.source_mix,
        queries.document_shards,
        queries.language_model_scores,
    ],
)
def test_query_returns_one_row_per_input_row(spark, extreme_corpus, query):
    assert Counter(
        query(spark, extreme_corpus).toArrow()["doc_id"].to_pylist()
    ) == Counter(row[0] for row in ROWS)


def test_pipeline_keeps_only_valid_rows_and_preserves_extra_columns(
    spark, extreme_corpus
):
    tokens = corpus_pipeline.run(spark, extreme_corpus)
    assert bag(tokens.where("source = ''"), "doc_id") == Counter(
        {(-(2**63),): 2, (2**63 - 1,): 2}
    )
    assert tokens.where("source IS NULL OR doc_id = 2 OR n_pieces = 0").isEmpty()
    assert set(bag(tokens, "kept", "original", "row", "lossless")) == {
        ("kept", "original", "row", True)
    }
