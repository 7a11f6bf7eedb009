import os
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_zipf_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support.rows import bag, create_df, collect_rows
from tillhouse.llm.token_counts import apply_edits, count_tokens, load_encoding
from tillhouse.llm.token_tree import LeafCounter, TokenTree

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "'",
    "s",
    "'ll",
    "the",
    "ing",
    "12",
    "!",
    "...",
    "é",
    "汉",
    "，",
    "😀",
]
FRAGMENTS += ["\xa0", "\x1c", "\x85", "_", "²", "\u0301"]


@pytest.fixture(scope="module")
def encoding():
    return load_encoding()


@pytest.mark.parametrize("leaf_chars", [1, 7, 64])
def test_token_count_stays_exact_after_random_edits(encoding, leaf_chars):
    rng = random.Random(leaf_chars)
    counter = LeafCounter(encoding.encode_ordinary, leaf_chars)
    for length in range(0, 200, 2):
        text = "".join(rng.choices(FRAGMENTS, k=length))
        tree = TokenTree.of(text, counter)
        for _ in range(40):
            start = rng.randint(0, len(text))
            delete_length = rng.choice([0, 0, 1, 2, 9, 500])
            replacement = "".join(
                rng.choices(FRAGMENTS, k=rng.choice([0, 1, 1, 3, 200]))
            )
            text = text[:start] + replacement + text[start + delete_length :]
            tree.replace(start, delete_length, replacement, counter)
            assert (tree.text, tree.chars[1], tree.total) == (
                text,
                len(text),
                len(encoding.encode_ordinary(text)),
            )


def test_token_counts_match_full_text_encoding(spark, medium_tables, encoding):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *read_sample_table(medium_tables, "documents")["text"].to_pylist(),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, [(None, text) for text in texts])),
        encoding,
    )
    expected = Counter(
        (text, len(encoding.encode_ordinary(text or ""))) for text in texts
    )
    assert bag(counts_df, "text", "n_tokens") == expected
    assert preserves_conflicting_columns(counts_df.toArrow())


def test_token_counts_match_huggingface_on_long_character_runs(encoding):
    hf_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    lengths = [*range(1_022, 1_029), *range(2_047, 2_052)]
    texts = [
        f"a{space * length}{suffix}"
        for space in (" ", "\n", "\xa0")
        for length in lengths
        for suffix in ("", "b")
    ]
    texts += ["\n" * 1_100_000 + "b", "7" * 1_100_000]
    counter = LeafCounter(encoding.encode_ordinary, 64)
    assert [TokenTree.of(text, counter).total for text in texts] == list(
        map(len, hf_tokenizer.encode_batch(texts))
    )


def test_persisted_token_tree_avoids_full_reencoding(spark, tmp_path, encoding):
    text = generate_zipf_text(random.Random(2), 500_000)
    count_tokens(documents(spark, [(1, text)]), encoding).write.parquet(
        str(tmp_path / "counted")
    )
    edits = expr(
        "array(named_struct('start', 1000000, 'length', 30, 'replacement', 'a correction'))"
    )
    edited_row = apply_edits(
        spark.read.parquet(str(tmp_path / "counted")).withColumn("edits", edits),
        encoding,
    ).first()
    assert edited_row.text == text[:1_000_000] + "a correction" + text[1_000_030:]
    assert edited_row.n_tokens == len(encoding.encode_ordinary(edited_row.text))
    assert edited_row.n_chars_reencoded < 200


def test_apply_edits_handles_nulls_invalid_ranges_and_stale_trees(spark, encoding):
    cases = [
        ("as it was", None, "as it was"),
        ("as it was", [None, (None, 3, "x")], "as it was"),
        ("clipped", [(-2, 4, "sn"), (99, 5, "!"), (2, -4, "-")], "sn-ipped!"),
        ("nulls here", [(0, None, "no "), (8, 5, None)], "no nulls"),
        ("all gone", [(0, 99, "")], ""),
        (None, [(0, 1, "")], None),
        (None, [(5, 1, "new")], "new"),
    ]
    schema = "text string, edits array<struct<start int, length int, replacement string>>, expected string"
    counts_df = count_tokens(
        with_conflicting_columns(create_df(spark, schema, cases)), encoding
    )
    stale_tree = expr("struct(array(0, 1) AS chars, array(0, 1) AS tokens)")
    stale_df = counts_df.withColumn(
        "token_tree", when(F.length("text") > 8, stale_tree)
    )
    for df in (counts_df, stale_df):
        assert collect_rows(apply_edits(df, encoding), "text", "n_tokens") == [
            (expected, len(encoding.encode_ordinary(expected or "")))
            for *_, expected in cases
        ]
