"""Approximate nearest neighbour search by cosine similarity, using a random projection forest.

The forest is fitted on a bounded sample, and every vector is assigned to one leaf per tree. Each query selects its
leaves using only the forest and is routed only to the cells (ranges of adjacent leaves) that contain them. The
candidates in those leaves are reranked by exact score, and only the top k are kept. Cells with too many candidates
or queries are split across tasks by partitioning both sides into blocks.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    forall,
    inline,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillhouse.files import Folder
from tillhouse.frames import union_all
from tillhouse.llm.batches import sliced_udf
from tillhouse.llm.forest import RandomProjectionForest
from tillhouse.llm.packed import shuffles_released
from tillhouse.llm.reranking import rerank, normalize_vectors
from tillhouse.operators.latest import find_duplicate_keys, get_top_n_per_key
from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import materialize, temporary

# Minimum number of sampled vectors per leaf when fitting the forest.
SAMPLES_PER_LEAF = 8
# Each tree shuffles a copy of the vectors, so cells are searched in this many passes, each releasing its shuffle data.
WAVES = 3


@dataclass(frozen=True)
class SearchConfig:
    """Result and recall settings for a nearest neighbour search.

    With L leaves per tree, a query probes `effort` * L^(2/3) leaves across the forest. The default gives over
    90% recall even on unstructured vectors; clustered vectors need much less effort. Each task holds about
    `block_size` vectors and as many queries at a time.
    """

    neighbours: int = 5
    effort: float = 5.5
    skip_own_id: bool = True
    block_size: int = 32_768


@dataclass(frozen=True)
class VectorIndex:
    """A fitted forest and `size` indexed rows with `id`, `vector` and `leaves` columns."""

    forest: RandomProjectionForest
    rows: DataFrame
    size: int

    def save(self, path: str) -> None:
        """Save the index to a new directory. The forest is written last, so a partial index cannot be loaded."""
        self.rows.write.parquet(f"{path}/rows")
        arrays = {
            name: (values.tolist(), values.shape)
            for name, values in vars(self.forest).items()
        }
        Folder(self.rows.sparkSession, path).create("forest.json", json.dumps(arrays))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        """Load an index written by `save`."""
        arrays = json.loads(Folder(spark, path).read("forest.json"))
        rows = spark.read.parquet(f"{path}/rows")
        return cls(
            RandomProjectionForest(
                **{name: np.reshape(*stored) for name, stored in arrays.items()}
            ),
            rows,
            rows.count(),
        )


def build_index(
    vectors: DataFrame,
    *,
    trees: int = 8,
    leaf_size: int = 32,
    sample_size: int = 32_768,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> VectorIndex:
    """Fit a forest on a hash-based sample of at most `sample_size` vectors, then index every valid vector.

    Leaves hold about `leaf_size` vectors, or more if the sample is too small to grow the trees that deep.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain null or
    non-finite values. Shorter vectors are treated as zero-padded. Duplicate rows are all indexed.
    Other columns are ignored regardless of their names.
    """
    valid_df = _filter_valid_vectors(vectors, id_column, vector_column)
    num_vectors, dimensions = valid_df.agg(
        count("*"), coalesce(F.max(F.size("vector")), lit(1))
    ).first()
    sample_key = xxhash64(lit(seed), "id") / 2.0**64 + 0.5
    sampled_rows = (
        valid_df.where(sample_key * num_vectors <= sample_size)
        .orderBy(sample_key)
        .limit(sample_size)
        .toArrow()
    )
    sample = np.unique(normalize_vectors(sampled_rows["vector"], dimensions), axis=0)
    depth = min(
        max(num_vectors - 1, 0) // leaf_size, len(sample) // (2 * SAMPLES_PER_LEAF)
    ).bit_length()
    forest = RandomProjectionForest.fit(
        sample, trees, depth, np.random.default_rng(seed)
    )

    def assign_leaves(batch: pa.Array) -> pa.Array:
        leaves = (
            forest.leaves_of(normalize_vectors(batch, dimensions))
            .astype(np.int32)
            .ravel()
        )
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1, dtype=np.int32) * trees, leaves
        )

    indexed_df = valid_df.withColumn(
        "leaves", sliced_udf(assign_leaves, "array<int>")("vector")
    )
    return VectorIndex(forest, materialize(indexed_df, "index"), num_vectors)


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    config: SearchConfig = SearchConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and exact cosine `score`.

    Ties are broken by the smaller id. If the index has too few vectors, all of them are returned. Query rows that
    `build_index` would drop are skipped. Rows sharing an id count as one query, or one neighbour, and take their
    highest score. The result is empty if the index or the queries are empty.
    """

    def rerank_block(candidate_block: pa.Table, query_block: pa.Table) -> pa.Table:
        return rerank(
            candidate_block, query_block, config.neighbours, config.skip_own_id
        )

    leaves_per_cell = max(
        1,
        index.forest.leaves_per_tree
        * config.block_size
        // max(2 * index.size, config.block_size),
    )
    candidates = _limit_duplicate_vectors(index.rows, config.neighbours).select(
        "id", "vector", explode("leaves").alias("leaf")
    )
    candidates = candidates.withColumn("cell", expr(f"int(leaf DIV {leaves_per_cell})"))
    probes = _route_queries(
        _filter_valid_vectors(queries, id_column, vector_column),
        index.forest,
        config.effort,
        leaves_per_cell,
    )

    def count_blocks(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(count("*") / config.block_size).alias(count_column)
        )

    def search_cells(wave_cells: DataFrame) -> DataFrame:
        # Safe to broadcast: there are no more cells than leaves, and the sample size bounds the leaf count.
        block_counts = broadcast(wave_cells)
        row_hash = xxhash64("id", "vector")
        candidate_groups = _group_by_block(
            candidates,
            block_counts,
            pmod(row_hash, "member_blocks"),
            _explode_range("query_blocks"),
        )
        query_groups = _group_by_block(
            probes,
            block_counts,
            _explode_range("member_blocks"),
            pmod(row_hash, "query_blocks"),
        )
        scored_df = candidate_groups.cogroup(query_groups).applyInArrow(
            rerank_block, "query_id long, vec_id long, score double"
        )
        return materialize(scored_df, "matches")

    cell_sizes = count_blocks(candidates, "member_blocks").join(
        count_blocks(probes, "query_blocks"), "cell"
    )
    cells = materialize(cell_sizes, "cells")
    with shuffles_released(queries.sparkSession):
        matches = union_all(
            [
                search_cells(cells.where(col("cell") % WAVES == wave))
                for wave in range(WAVES)
            ]
        )
    unique_matches = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    top_matches = get_top_n_per_key(
        unique_matches, ["query_id"], [desc("score"), col("vec_id")], config.neighbours
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = vectors.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("vector", lambda x: x != 0)
    return df.where(col("id").isNotNull() & is_finite & is_nonzero)


def _limit_duplicate_vectors(df: DataFrame, num_neighbours: int) -> DataFrame:
    """Bound the cost of duplicate vectors by keeping only their smallest ids, as no others can be returned.

    Hashes identify potential duplicates, so only those vectors are shuffled for comparison.
    """
    hashed_df = df.withColumn("digest", xxhash64("vector"))
    with temporary(
        find_duplicate_keys(hashed_df, "digest"), "repeated-vectors"
    ) as duplicate_keys:
        unique_df, duplicate_df = (
            lookup_join(hashed_df, duplicate_keys, "digest", how).drop("digest")
            for how in ("left_anti", "left_semi")
        )
        capped_df = get_top_n_per_key(
            duplicate_df.distinct(), ["vector"], [col("id")], num_neighbours + 1
        ).drop("rank")
        return materialize(union_all([unique_df, capped_df]), "eligible-vectors")


def _route_queries(
    queries: DataFrame,
    forest: RandomProjectionForest,
    effort: float,
    leaves_per_cell: int,
) -> DataFrame:
    """Return one row per query and probed `cell`, with the `leaves` to probe in that cell."""
    num_probes = math.ceil(effort * forest.leaves_per_tree ** (2 / 3))

    def route_query(query: np.ndarray) -> list[dict]:
        leaves_by_cell = groupby(
            sorted(forest.nearest_leaves(query, num_probes)),
            lambda leaf: leaf // leaves_per_cell,
        )
        return [
            {"cell": cell, "leaves": list(leaves)} for cell, leaves in leaves_by_cell
        ]

    def route_batch(batch: pa.Array) -> pa.Array:
        arrow_type = pa.list_(
            pa.struct({"cell": pa.int32(), "leaves": pa.list_(pa.int32())})
        )
        return pa.concat_arrays(
            [
                pa.array([route_query(query)], arrow_type)
                for query in normalize_vectors(batch, forest.dimensions)
            ]
        )

    routes = sliced_udf(route_batch, "array<struct<cell int, leaves array<int>>>")(
        "vector"
    )
    return materialize(queries.withColumn("visits", routes), "routes").select(
        "id", "vector", inline("visits")
    )


def _group_by_block(
    df: DataFrame, block_counts: DataFrame, member_block: Column, query_block: Column
) -> GroupedData:
    joined_df = df.join(block_counts, "cell")
    blocks = joined_df.select(
        *df.columns,
        member_block.alias("member_block"),
        query_block.alias("query_block"),
    )
    return blocks.groupBy("cell", "member_block", "query_block")


def _explode_range(count_column: str) -> Column:
    return explode(sequence(lit(0), col(count_column) - 1))
