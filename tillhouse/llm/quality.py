"""Document quality rules based on text statistics and on the content left after per-host boilerplate removal."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, countDistinct, length, lit

from tillhouse.llm.batches import sliced_udf, split_words
from tillhouse.llm.columns import (
    document_key,
    null_safe_key,
    sanitize_text,
    with_struct_fields,
    join_results,
)
from tillhouse.llm.lines import (
    explode_hashed_lines,
    find_duplicate_lines,
    remove_lines_at,
)
from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import materialize, temporary

SYMBOLS = b"#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `apply_quality_rules`."""

    min_words: int = 20
    # Maximum percentage of a document's words covered by n-grams that repeat within it.
    max_repeat_percent: int = 30
    window_words: int = 8
    # A line is boilerplate if its document frequency within a host exceeds both of these thresholds.
    max_line_documents: int = 5
    max_line_share: float = 0.005
    # A document is depleted if its length after boilerplate removal is below either of these thresholds.
    min_chars_left: int = 50
    min_share_left: float = 0.3


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Remove boilerplate lines from `docs` and add quality flags. Filter on `kept` to drop failing documents.

    Statistics are computed on the original text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank
    lines that duplicate an earlier one) and `n_repeat_words`. `base_failed` flags too few words or too much
    repetition, `n_boilerplate_lines` counts the removed lines, `depleted` flags too little remaining text, and
    `kept` is true if neither flag is set. Within a host, the document with the smallest id that contains a
    frequent line keeps it, so one copy of a heavily duplicated article is retained.

    No rows are dropped. A null or empty text has no words, fails and is left unchanged. Null hosts form their
    own group. Rows that share an id count as one document; rows with a null id are not counted, but still have
    boilerplate removed. Texts are never truncated, and empty input returns no rows. Other columns pass through
    unless their name collides with an output column.
    """

    def compute_statistics(texts: pa.Array) -> pa.Array:
        return _compute_text_statistics(texts, rules.window_words)

    text = sanitize_text(text_column)
    key = document_key(id_column, text, col(host_column))
    host_docs = docs.select(
        key.alias("doc"), null_safe_key(host_column).alias("host"), text.alias("text")
    )
    stats_udf = sliced_udf(
        compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )

    def build_columns(boilerplate: Column) -> dict[str, Column]:
        chars_left = boilerplate["length"] - boilerplate["chars"] - boilerplate["lines"]
        is_too_short = (chars_left < rules.min_chars_left) | (
            chars_left < rules.min_share_left * boilerplate["length"]
        )
        depleted = coalesce(is_too_short, lit(False))
        return {
            "base_failed": base_failed,
            "n_boilerplate_lines": coalesce(boilerplate["lines"], lit(0)),
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
            text_column: remove_lines_at(text_column, boilerplate["positions"]),
        }

    # Compute statistics before the join, so callers that only select the flags avoid shuffling the text.
    return join_results(
        with_struct_fields(docs, stats_udf(text)),
        key,
        _find_boilerplate_lines(host_docs, rules),
        build_columns,
    )


def _find_boilerplate_lines(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the boilerplate lines to remove from each `doc`, along with its original `length`."""
    host_doc_counts = docs.groupBy("host").agg(
        countDistinct("doc.id").alias("documents")
    )
    with (
        temporary(
            explode_hashed_lines(
                docs.withColumn("length", length("text")), min_length=1
            ),
            "lines",
        ) as lines,
        temporary(
            host_doc_counts.where(col("documents") > rules.max_line_documents), "hosts"
        ) as hosts,
    ):
        line_counts = lines.groupBy("host", "line").agg(
            countDistinct("doc.id").alias("holders"), F.min("doc.id").alias("first")
        )
        with temporary(
            line_counts.where(col("holders") > rules.max_line_documents),
            "frequent-lines",
        ) as frequent:
            flagged = lookup_join(frequent, hosts, "host").where(
                col("holders") > rules.max_line_share * col("documents")
            )
            with temporary(
                flagged.select("host", "line", "first"), "boilerplate"
            ) as boilerplate:
                to_remove = find_duplicate_lines(
                    lines,
                    boilerplate,
                    ["host", "line"],
                    F.max("length").alias("length"),
                )
                return materialize(to_remove, "lost-lines")


def _compute_text_statistics(texts: pa.Array, ngram_size: int) -> pa.StructArray:
    words, doc_indices = split_words(texts)
    word_ids = words.indices.to_numpy()
    word_lengths = pc.utf8_length(words.dictionary).to_numpy()[word_ids]
    is_repeated = _repeated_ngram_mask(
        doc_indices * len(words.dictionary) + word_ids, ngram_size
    )
    text_bytes = texts.cast(pa.binary()).to_pylist()
    columns = [
        np.bincount(doc_indices, minlength=len(texts)),
        np.bincount(doc_indices, word_lengths, minlength=len(texts)).astype(np.int64),
        [len(text) - len(text.translate(None, SYMBOLS)) for text in text_bytes],
        [_count_duplicate_lines(text) for text in text_bytes],
        np.bincount(doc_indices[is_repeated], minlength=len(texts)),
    ]
    return pa.StructArray.from_arrays(
        [pa.array(column, pa.int64()) for column in columns], STATISTICS
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_ngram_mask(word_ids: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a mask of the words in repeated n-grams. Texts never share word ids, so no match spans texts.

    Uses prefix doubling: each n-gram gets a collision-free rank from the ranks of two shorter ones. Only
    repeated n-grams are carried into the next iteration.
    """
    starts = np.arange(len(word_ids))
    keys = word_ids
    prefix_length = 1
    while True:
        _, ranks, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_repeated = counts[ranks] > 1
        starts = starts[is_repeated]
        ranks = ranks[is_repeated]
        if prefix_length == ngram_size:
            break
        step = min(prefix_length, ngram_size - prefix_length)
        rank_by_position = np.full(len(word_ids) + step, -1)
        rank_by_position[starts] = ranks
        next_ranks = rank_by_position[starts + step]
        starts = starts[next_ranks >= 0]
        keys = (ranks * len(counts) + next_ranks)[next_ranks >= 0]
        prefix_length += step

    mask = np.zeros(len(word_ids), bool)
    for offset in range(ngram_size):
        mask[starts + offset] = True
    return mask
