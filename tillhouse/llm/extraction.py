"""Main text extraction for web pages, using gradient-boosted trees over DOM nodes.

The model predicts whether each node contains main text. Applied independently, those predictions could keep a
paragraph inside a dropped comment section, so decoding picks the most likely selection in which every selected
node has a selected parent. Training uses a bounded sample; extraction runs on every page without a shuffle.
"""

from collections.abc import Sequence
from itertools import compress, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, xxhash64

from tillhouse.llm.batches import sliced_udf
from tillhouse.llm.boosting import BoostedTrees
from tillhouse.llm.columns import sanitize_text
from tillhouse.llm.dom import parse
from tillhouse.llm.node_features import NodeTable
from tillhouse.llm.page_examples import (
    BLOCK_BREAK,
    generate_synthetic_pages,
    extract_landmark_text,
)

# Longer pages are excluded from training to bound the sample's size in bytes.
MAX_EXAMPLE_LENGTH = 200_000


def train_extractor(
    pages: DataFrame,
    *,
    sample_size: int = 200,
    composed: int = 800,
    html_column: str = "html",
    label_column: str | None = None,
) -> BoostedTrees:
    """Train on up to `sample_size` distinct pages, sampled by hash, plus `composed` synthetic pages.

    If given, `label_column` holds the ground-truth main text, and only pages with a non-null label are sampled.
    Otherwise, each sampled page is labelled from its <article> landmark, or skipped if it has none.
    """
    label = col(label_column) if label_column else lit("")
    eligible_df = pages.select(
        sanitize_text(html_column).alias("html"), label.alias("label")
    ).where(
        (length("html") <= MAX_EXAMPLE_LENGTH) & (length("label") <= MAX_EXAMPLE_LENGTH)
    )
    row_hash = xxhash64("html", "label")
    sampled_hashes = (
        eligible_df.select(row_hash.alias("ticket"))
        .distinct()
        .orderBy("ticket")
        .limit(sample_size)
        .collect()
    )
    sample = sorted(
        eligible_df.where(row_hash.isin([row.ticket for row in sampled_hashes]))
        .distinct()
        .collect()
    )
    labelled = [
        (row.html, row.label if label_column else extract_landmark_text(row.html))
        for row in sample
    ]
    return fit_extractor(
        [
            *[example for example in labelled if example[1] is not None],
            *generate_synthetic_pages(composed),
        ]
    )


def extract_main_text(
    pages: DataFrame, model: BoostedTrees, *, html_column: str = "html"
) -> DataFrame:
    """Add a `text` column with each page's article blocks, in page order and separated by blank lines.

    Character references are decoded, and whitespace or a line break within a block collapses to one space. Pages
    of any length or depth are parsed in full, including malformed and truncated ones. A null or empty page, or one
    without an article, yields an empty string. Rows are processed independently, so duplicate rows get the same
    result and empty input returns no rows. An existing `text` column is replaced; all others pass through.
    """

    def extract_batch(html: pa.Array) -> pa.Array:
        return pa.array(extract_batch_texts(html.to_pylist(), model), pa.string())

    return pages.withColumn(
        "text", sliced_udf(extract_batch, "string")(sanitize_text(html_column))
    )


def fit_extractor(examples: Sequence[tuple[str, str]]) -> BoostedTrees:
    """Fit the model on one or more (HTML, main text) pairs."""
    pages = [parse(html) for html, _ in examples]
    target_blocks = [set(text.split(BLOCK_BREAK)) - {""} for _, text in examples]
    table = NodeTable(pages)
    has_main_text = (
        table.subtree_sums(
            [
                node.text in blocks
                for page, blocks in zip(pages, target_blocks)
                for node in page
            ]
        )
        > 0
    )
    return BoostedTrees.fit(table.features(), has_main_text)


def extract_batch_texts(pages: Sequence[str], model: BoostedTrees) -> list[str]:
    """Return the main text of each page in a batch."""
    table = NodeTable([parse(html) for html in pages])
    is_selected = select_best_subtree(
        table.parent.tolist(), model.log_odds(table.features()).tolist()
    )
    return [
        BLOCK_BREAK.join(
            node.text
            for node in compress(table.nodes[start:end], is_selected[start:end])
            if node.text
        )
        for start, end in pairwise(table.page_starts)
    ]


def select_best_subtree(
    parents: Sequence[int], log_odds: Sequence[float]
) -> list[bool]:
    """Return the node mask that maximizes total log-odds, where a node can only be selected if its parent is.

    Parents must precede their children, and a root is its own parent.
    """
    gains = list(log_odds)
    for node in reversed(range(len(parents))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    is_selected = []
    for node, parent in enumerate(parents):
        is_selected.append(gains[node] > 0 and (parent == node or is_selected[parent]))
    return is_selected
