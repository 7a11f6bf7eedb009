"""Mixing sources to target weights by balanced sampling.

A source with a sampling rate of 1.3 contributes each document once, plus an extra copy with probability 0.3.
The cube method samples the extra copies so that word and document counts both match their expected values.
Its flight phase runs on blocks of each source, then repeats on blocks of the undecided documents until they
fit in a single block for the landing phase.
"""

import random
from collections.abc import Sequence
from contextlib import ExitStack
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.frames import union_all
from tillhouse.llm.columns import (
    document_key,
    null_safe_key,
    sanitize_text,
    unique_column_name,
    join_results,
    word_count,
)
from tillhouse.llm.cube import LANDING_UNITS, run_flight_phase, run_landing_phase
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import materialize, temporary


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    total: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
    block_size: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute the number of copies of each document in the mix, given `weights` with `source` and `weight` columns.

    A budget of `total` times the corpus word count is split across sources by weight. Each target is capped at
    `max_copies` times its source's word count, and the excess is redistributed to the other sources. The plan has
    one row per document: its key `doc` (with the field `id`), `source`, `size` in words, `rows`, `source_size`,
    `target` and `copies`. It depends on the rows and the seed, not on partitioning. Inclusion probabilities are
    exact except for each source's last ten documents, which are short ones chosen to get closest to the target.

    A null or empty text has size 0, and null is a valid source. A source with no words or no positive weight
    contributes nothing. Rows with the same id, text and source are sampled together as one document, with their
    count in `rows`. A null id is treated like any other id. Documents are never split, so one that dominates its
    source may cause that source to miss its target. Empty input returns an empty plan, and other columns are
    ignored regardless of their names.
    """
    if block_size < 2 * LANDING_UNITS:
        raise ValueError(f"A block must hold at least {2 * LANDING_UNITS} documents.")
    row_sizes_df = docs.select(
        _mix_document_key(id_column, text_column, source_column).alias("doc"),
        null_safe_key(source_column).alias("source"),
        word_count(sanitize_text(text_column)).alias("size"),
    )
    doc_sizes_df = materialize(
        row_sizes_df.groupBy(*row_sizes_df.columns).agg(F.count("*").alias("rows")),
        "document-sizes",
    )
    targets_df = _compute_source_targets(doc_sizes_df, weights, total, max_copies)
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    rates_df = lookup_join(doc_sizes_df, targets_df, "source").withColumns(
        {"sure": floor(rate), "chance": rate - floor(rate)}
    )

    max_source_docs = targets_df.agg(F.max("population")).first()[0] or 0
    sampled_df = _sample_documents(
        rates_df.where(col("chance") > 0), max_source_docs, block_size, seed
    )
    return rates_df.join(sampled_df.withColumn("extra", lit(1)), "doc", "left").select(
        "doc",
        col("source.name").alias("source"),
        "size",
        "rows",
        "source_size",
        "target",
        (col("sure") + coalesce("extra", lit(0))).cast("int").alias("copies"),
    )


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Replicate each row of `docs` by its `copies` in the `plan_mix` output, preserving all columns."""
    copy_column = unique_column_name(docs, "copy")
    join_key = _mix_document_key(id_column, text_column, source_column)
    joined_df = join_results(
        docs,
        join_key,
        plan.select("doc", "copies"),
        lambda result: {copy_column: result["copies"]},
    )
    return joined_df.withColumn(
        copy_column, explode(array_repeat(lit(0), col(copy_column)))
    ).drop(copy_column)


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, ordered by source name with nulls last."""
    names_df = docs.select(col(source_column).cast("string").alias("source")).distinct()
    with temporary(
        names_df.withColumns({"corpus": lit(0), "unnamed": isnull("source")}), "sources"
    ) as sources_df:
        ranked_df = (
            OrderedGroups.of(sources_df, ["corpus"], ["unnamed", "source"])
            .with_sum_before("rank", lit(1))
            .rows
        )
        weight = lit([float(weight) for weight in weight_cycle])[
            (col("rank") % len(weight_cycle)).cast("int")
        ]
        return materialize(
            ranked_df.select("source", weight.alias("weight")), "weights"
        )


def _mix_document_key(id_column: str, text_column: str, source_column: str) -> Column:
    return document_key(id_column, sanitize_text(text_column), col(source_column))


def _compute_source_targets(
    doc_sizes_df: DataFrame, weights: DataFrame, total: float, max_copies: int
) -> DataFrame:
    """Compute each source's word count (`source_size`), document count (`population`) and `target` word count."""
    source_sizes_df = doc_sizes_df.groupBy("source").agg(
        F.sum(col("size") * col("rows")).alias("source_size"),
        F.count("*").alias("population"),
    )
    source_weights_df = weights.groupBy(null_safe_key("source").alias("source")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted_df = source_sizes_df.join(source_weights_df, "source", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    cap = col("source_size") * max_copies

    with temporary(weighted_df, "source-sizes") as sources_df:
        # Capping sources raises the words per unit of weight, which may cap more. This converges in a few passes.
        words_per_weight = 0.0
        while True:
            is_capped = col("weight") * words_per_weight >= cap
            corpus_words, capped_words, uncapped_weight = sources_df.agg(
                F.sum("source_size"),
                F.sum(when(is_capped, cap)),
                F.sum(when(~is_capped, col("weight"))),
            ).first()
            next_estimate = (
                (total * corpus_words - (capped_words or 0)) / uncapped_weight
                if uncapped_weight
                else words_per_weight
            )
            if next_estimate <= words_per_weight:
                break
            words_per_weight = next_estimate
        target = least(col("weight") * words_per_weight, cap.cast("double"))
        return materialize(
            sources_df.withColumn("target", target).drop("weight"), "targets"
        )


def _sample_documents(
    rates_df: DataFrame, max_source_docs: int, block_size: int, seed: int
) -> DataFrame:
    """Sample documents with inclusion probability `chance` and return their `doc` keys."""
    undecided_df = rates_df.select(
        "doc", "source", "size", "rows", "chance", "population"
    )
    sampled_dfs = []
    with ExitStack() as temp_tables:
        for iteration in count():
            doc_hash, num_blocks = xxhash64(lit(seed), lit(iteration), "doc"), ceil(
                col("population") / block_size
            )
            blocks_df = undecided_df.withColumns(
                {
                    "ticket": doc_hash,
                    "blocks": num_blocks,
                    "block": pmod(doc_hash, num_blocks),
                }
            )
            balanced_df = blocks_df.groupBy("source", "block").applyInArrow(
                _balance_block_probabilities, blocks_df.schema.toNullable()
            )
            candidates_df = temp_tables.enter_context(
                temporary(balanced_df.where(col("chance") > 0), "flight")
            )
            sampled_dfs.append(candidates_df.where(col("chance") == 1).select("doc"))
            if max_source_docs <= block_size:
                return materialize(union_all(sampled_dfs), "drawn")
            undecided_df = candidates_df.where(col("chance") < 1).withColumn(
                "population", col("blocks") * LANDING_UNITS
            )
            max_source_docs = -(-max_source_docs // block_size) * LANDING_UNITS


def _balance_block_probabilities(block: pa.Table) -> pa.Table:
    block = block.sort_by("ticket")
    row_counts = block["rows"].to_numpy()
    word_counts = block["size"].to_numpy() * row_counts
    probabilities = run_flight_phase(
        block["chance"].to_numpy(),
        word_counts,
        row_counts,
        random.Random(block["ticket"][0].as_py()),
    )
    if block["blocks"][0].as_py() == 1:
        probabilities = run_landing_phase(probabilities, word_counts, row_counts)
    return block.set_column(
        block.column_names.index("chance"), "chance", pa.array(probabilities)
    )
