"""Helpers for inspecting query plans, file scans, shuffle metrics and written row counts."""

import io
import re
import uuid
from collections.abc import Callable
from contextlib import redirect_stdout
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def capture_scans(spark: SparkSession, action: Callable[[], object]) -> list[str]:
    """Return the description of each file scan across all jobs run by `action`, not just the last job."""
    return [
        node.desc()
        for node in _capture_plan_nodes(spark, action)
        if re.match(r"Scan (parquet|binaryFile)", node.name())
    ]


def capture_joins(spark: SparkSession, action: Callable[[], object]) -> list[str]:
    """Return the description of each join across all jobs run by `action`."""
    return [
        node.desc()
        for node in _capture_plan_nodes(spark, action)
        if "Join" in node.name()
    ]


def capture_exchanges(spark: SparkSession, action: Callable[[], object]) -> list[str]:
    """Return the description of each shuffle exchange across all jobs run by `action`."""
    return [
        node.desc()
        for node in _capture_plan_nodes(spark, action)
        if node.name() == "Exchange"
    ]


class ShuffleMetrics(NamedTuple):
    rows: int
    size: int


def measure_shuffle_writes(
    spark: SparkSession, action: Callable[[], object]
) -> ShuffleMetrics:
    """Return the total shuffle records and bytes written across all jobs run by `action`."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()

    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    assert stages
    return ShuffleMetrics(
        sum(s.shuffleWriteRecords() for s in stages),
        sum(s.shuffleWriteBytes() for s in stages),
    )


def _capture_plan_nodes(spark: SparkSession, action: Callable[[], object]) -> list:
    status_store = spark._jsparkSession.sharedState().statusStore()
    job_description = uuid.uuid4().hex
    spark.sparkContext.setJobDescription(job_description)
    try:
        action()
    finally:
        spark.sparkContext.setJobDescription(None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()

    nodes = []
    for execution in _scala_seq_to_list(status_store.executionsList().takeRight(100)):
        if execution.description() == job_description:
            nodes += _scala_seq_to_list(
                status_store.planGraph(execution.executionId()).allNodes()
            )
    return nodes


def count_parquet_rows(directory: str) -> int:
    """Count the rows in all Parquet files under a directory, including files that no release references."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(directory).rglob("*.parquet")
    )


def _scala_seq_to_list(sequence) -> list:
    return [sequence.apply(index) for index in range(sequence.size())]
