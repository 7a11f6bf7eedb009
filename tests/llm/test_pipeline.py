import random
from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    generate_zipf_text,
    save_documents,
    with_conflicting_columns,
)
from tests.support.rows import bag, collect_rows
from tests.support.work import capture_joins
from tillhouse.files import Folder
from tillhouse.llm.pieces import PieceModel, decode_pieces
from tillhouse.scratch import materialize, shared_folder

FOOTER = "All rights reserved by a made-up publisher."


def test_stage_outputs_propagate_downstream(large_spark, tmp_path):
    rng = random.Random(5)
    bodies = {n: generate_zipf_text(rng, 60) for n in range(30)} | {
        30: generate_zipf_text(rng, 100_000),
        None: generate_zipf_text(rng, 60),
    }
    rows = [
        (n, f"{text}\n{FOOTER}", [None, "a", "b"][(n or 0) % 3])
        for n, text in bodies.items()
    ]
    low_quality_rows = [
        (100 + n, text, "a")
        for n, text in enumerate([*EDGE_CASE_TEXTS, "again and " * 50])
    ]
    duplicate_rows = [
        (40, bodies[1], "b"),
        (41, bodies[2], "b"),
        (42, f"{bodies[30]} appended", "b"),
        rows[5],
    ]
    data_dir = save_documents(tmp_path, [*rows, *low_quality_rows, *duplicate_rows])
    docs_df = with_conflicting_columns(
        large_spark.read.parquet(f"{data_dir}/documents.parquet")
    ).withColumn("kept", lit(0))

    stage_dfs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(large_spark, stage_dfs[-1], data_dir), name))
        assert preserves_conflicting_columns(stage_dfs[-1].toArrow())
    _, filtered_df, line_deduped_df, near_deduped_df, mixed_df, encoded_df = stage_dfs
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])

    assert bag(filtered_df, "doc_id") == Counter(
        row[:1] for row in rows + duplicate_rows
    )
    expected_texts = bodies | {0: f"{bodies[0]}\n{FOOTER}", 40: ""}
    assert dict(collect_rows(line_deduped_df, "doc_id", "text")) == expected_texts | {
        41: "",
        42: duplicate_rows[2][1],
    }
    assert bag(near_deduped_df, "doc_id", "text", "n_chars") == Counter(
        (n, text, len(text)) for n, text in expected_texts.items()
    )
    assert (
        set(bag(mixed_df)) <= set(bag(near_deduped_df))
        and max(bag(mixed_df).values()) == 2
    )
    assert bag(decode_pieces(encoded_df, PieceModel.load()), "doc_id", "text") == bag(
        mixed_df, "doc_id", "text"
    )


def test_pipeline_tokenizes_sample_and_cleans_up_intermediate_outputs(
    spark, small_tables
):
    scratch_dir = Folder(spark, f"{shared_folder(spark)}/tillhouse")
    initial_entry_count = len(scratch_dir.names())
    result_df = corpus_pipeline.run(spark, small_tables)
    assert len(scratch_dir.names()) == initial_entry_count + 1
    assert (
        result_df.count() > 200
        and result_df.where("NOT lossless OR n_pieces <> size(piece_ids)").isEmpty()
    )


def test_pipeline_handles_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, save_documents(tmp_path, [])).collect() == []


def test_remove_near_duplicates_does_not_broadcast_index_or_probes(spark, tmp_path):
    rng = random.Random(6)
    data_dir = save_documents(
        tmp_path, [(n, generate_zipf_text(rng, 30), "a") for n in range(20)]
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    joins = capture_joins(
        spark, lambda: corpus_pipeline.remove_near_duplicates(spark, docs_df, data_dir)
    )
    probe_joins = [join for join in joins if "chunk#" in join]
    assert probe_joins and not any("Broadcast" in join for join in probe_joins)
