"""Incremental token counting for a corpus, without re-encoding whole documents after edits.

`count_tokens` builds a segment tree for each document and stores it as a regular column. `apply_edits` edits
the texts, re-encodes only the leaves around each edit, and updates their ancestors' sums. Neither shuffles.
"""

import base64
import os
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, struct

from tillhouse.llm.batches import sliced_udf
from tillhouse.llm.columns import sanitize_text, with_struct_fields
from tillhouse.llm.token_tree import LeafCounter, TokenTree

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex for byte-level BPE. Long whitespace runs are consumed in chunks, which gives the same
# matches: the regex engine saves every step for backtracking and fails after a million.
PRE_TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{1024}(?=\s\s))*\s+(?!\S)|\s+"""
LEAF_CHARS = 64

COUNT_COLUMNS = "n_tokens long, token_tree struct<chars array<int>, tokens array<int>>"
TREE_SUMS_TYPE = pa.list_(pa.int32())
COUNT_FIELDS = {
    "n_tokens": pa.int64(),
    "token_tree": pa.struct({"chars": TREE_SUMS_TYPE, "tokens": TREE_SUMS_TYPE}),
}


def load_encoding(path: str | None = None) -> tiktoken.Encoding:
    """Load an encoding from a `.tiktoken` ranks file, defaulting to the one in `TOKENIZER_DIR`."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank)
        for token, _, rank in (line.rpartition(b" ") for line in lines)
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=PRE_TOKEN_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def count_tokens(
    docs: DataFrame,
    encoding: tiktoken.Encoding,
    *,
    leaf_chars: int = LEAF_CHARS,
    text_column: str = "text",
) -> DataFrame:
    """Add `n_tokens`, the exact token count of the full text, and the `token_tree` required by `apply_edits`.

    A leaf is a run of whole pre-tokens of at least `leaf_chars` characters: longer leaves make trees smaller but
    edits more expensive. Null and empty texts have 0 tokens, and special token strings are encoded as ordinary
    text. Duplicate rows get the same count, and empty input returns no rows. Other columns, including their
    nulls, pass through unless they share a name with an output column.
    """
    counter = LeafCounter(encoding.encode_ordinary, leaf_chars)

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _serialize_counts(TokenTree.of(text, counter))
                for text in texts.to_pylist()
            ],
            pa.struct(COUNT_FIELDS),
        )

    return with_struct_fields(
        docs, sliced_udf(count_batch, COUNT_COLUMNS)(sanitize_text(text_column))
    )


def apply_edits(
    docs: DataFrame,
    encoding: tiktoken.Encoding,
    *,
    leaf_chars: int = LEAF_CHARS,
    text_column: str = "text",
    edits_column: str = "edits",
) -> DataFrame:
    """Apply edits to the output of `count_tokens`, update `n_tokens` and `token_tree`, and add `n_chars_reencoded`.

    Each row's edits are an array of (`start`, `length`, `replacement`), with zero-based code point offsets. Edits
    apply sequentially, and spans are clipped to the text. A null array, element or start is a no-op; a null length
    or replacement is treated as empty. A null text stays null unless something is inserted. The tree is rebuilt
    if it is null or its character count does not match the text.
    """
    counter = LeafCounter(encoding.encode_ordinary, leaf_chars)
    result_type = pa.struct(
        {**COUNT_FIELDS, "n_chars_reencoded": pa.int64(), text_column: pa.string()}
    )

    def edit_row(
        text: str | None, token_tree: dict | None, edits: list[dict | None] | None
    ) -> tuple:
        if token_tree and token_tree["chars"][1] == len(text or ""):
            tree = TokenTree(text or "", **token_tree)
            chars_reencoded = 0
        else:
            tree = TokenTree.of(text or "", counter)
            chars_reencoded = len(text or "")
        for edit in edits or ():
            if edit and edit["start"] is not None:
                chars_reencoded += tree.replace(
                    edit["start"],
                    edit["length"] or 0,
                    edit["replacement"] or "",
                    counter,
                )
        return (
            *_serialize_counts(tree),
            chars_reencoded,
            None if text is None and not tree.text else tree.text,
        )

    def edit_batch(rows: pa.Array) -> pa.Array:
        return pa.array([edit_row(**row) for row in rows.to_pylist()], result_type)

    text = make_valid_utf8(col(text_column).cast("string"))
    edit_udf = sliced_udf(
        edit_batch, f"{COUNT_COLUMNS}, n_chars_reencoded long, `{text_column}` string"
    )
    return with_struct_fields(
        docs,
        edit_udf(
            struct(text.alias("text"), "token_tree", col(edits_column).alias("edits"))
        ),
    )


def _serialize_counts(tree: TokenTree) -> tuple:
    return tree.total, {"chars": tree.chars, "tokens": tree.tokens}
