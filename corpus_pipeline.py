"""Turn raw documents into the token ids of a filtered, deduplicated and weighted training mix.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
preserve their input columns, regardless of name. Every stage reads the full text, treats null text as an empty
string, and returns empty output for empty input. Rows with a null id or source are processed like any other,
and near-deduplication keeps one copy of duplicate rows. See the operators' docstrings for details.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tillhouse.llm.lines import dedup_lines
from tillhouse.llm.mixing import apply_mix, assign_round_robin_weights, plan_mix
from tillhouse.llm.pieces import PieceModel, encode_pieces
from tillhouse.llm.quality import apply_quality_rules
from tillhouse.llm.queries import SOURCE_WEIGHTS
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.scratch import materialize, short_lived, temporary


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop documents that are too short, repetitive or boilerplate-heavy."""
    return _restore_rows_with_new_text(
        apply_quality_rules(_pack_original_rows(docs)).where("kept")
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each shared line only in the first document that contains it. Documents left empty are retained."""
    return _restore_rows_with_new_text(dedup_lines(_pack_original_rows(docs)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster. Documents with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that per-source word counts follow the source weights."""
    return apply_mix(
        docs,
        plan_mix(
            docs,
            assign_round_robin_weights(docs, SOURCE_WEIGHTS),
            total=1.5,
            max_copies=2,
        ),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids and flag whether they decode back to the original."""
    return encode_pieces(docs, PieceModel.load()).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is materialized in the shared folder and deleted once the next stage's output is written.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with ExitStack() as previous_stack:
        for name, stage in intermediate_stages:
            with short_lived(), ExitStack() as current_stack:
                docs = current_stack.enter_context(
                    temporary(stage(spark, docs, sf_dir), name)
                )
                previous_stack.close()
                previous_stack.enter_context(current_stack.pop_all())
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def _pack_original_rows(docs: DataFrame) -> DataFrame:
    """Select the text operators' inputs and pack each row into a struct to avoid collisions with their outputs."""
    return docs.select("doc_id", "text", "source", struct("*").alias("original"))


def _restore_rows_with_new_text(processed_df: DataFrame) -> DataFrame:
    """Unpack the original rows, updating `text` and `n_chars` from the processed text."""
    row = (
        col("original")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return processed_df.select(row.alias("row")).select("row.*")
