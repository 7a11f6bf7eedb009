"""Queries that run each corpus operator on a full table in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    crc32,
    explode,
    length,
    lit,
    lower,
    lpad,
    sha2,
)

from tillhouse.llm.columns import sanitize_text
from tillhouse.llm.extraction import extract_main_text, train_extractor
from tillhouse.llm.katz import train_and_score
from tillhouse.llm.lines import dedup_lines
from tillhouse.llm.mixing import assign_round_robin_weights, plan_mix
from tillhouse.llm.neighbours import build_index, find_nearest_neighbours
from tillhouse.llm.pieces import PieceModel, encode_pieces
from tillhouse.llm.quality import STATISTICS, apply_quality_rules
from tillhouse.llm.sharding import shuffle_into_shards
from tillhouse.llm.simhash import find_near_duplicate_groups

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 24
# Storage overhead per document, in addition to its text.
ID_BYTES = 8
FOLDS, HELD_OUT_FOLD = 7, 2
QUERY_EVERY = 50


def document_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    encoded = encode_pieces(
        _read_documents(spark, data_dir), PieceModel.load(model_path)
    )
    return encoded.select("doc_id", "piece_ids", "n_pieces", "lossless")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents and return each document's line counts and a hash of its remaining text."""
    kept_sha256 = sha2(sanitize_text("text"), 256).alias("kept_sha256")
    return dedup_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", kept_sha256
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    extracted = extract_main_text(pages, train_extractor(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, count of per-source boilerplate lines and quality flags."""
    annotated = apply_quality_rules(_read_documents(spark, data_dir))
    return annotated.select(
        "doc_id", *STATISTICS, "base_failed", "kept", "n_boilerplate_lines", "depleted"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a mix of 1.5x the corpus size, with at most two copies each."""
    docs = _read_documents(spark, data_dir)
    plan = plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), total=1.5, max_copies=2
    )
    exploded_id = explode(array_repeat("doc.id", col("rows").cast("int")))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        exploded_id.alias("doc_id"),
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents uniformly into shards of equal row count and return each one's position and text checksum."""
    sharded = shuffle_into_shards(
        _read_documents(spark, data_dir).select("doc_id", "text"), SHARDS
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (length(text_bytes).cast("long") + ID_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on the corpus, holding out one of seven folds."""
    model, scores = train_and_score(
        _read_documents(spark, data_dir), learns_from=~_is_held_out()
    )
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.estimates.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th vector, excluding the vector itself."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return find_nearest_neighbours(
        build_index(vectors), vectors.where(col("vec_id") % QUERY_EVERY == 0)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
