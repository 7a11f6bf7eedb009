"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager, nullcontext
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.files import resolve_hadoop_path
from tillhouse.session import with_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Parquet options for multi-megabyte rows. By default, row group size is first checked after 100 rows.
WIDE_ROWS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

# Parquet options for large datasets with hex-encoded hash keys, which the default codec can't compress.
COMPACT = {"compression": "zstd"}

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/tillhouse/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame,
    label: str,
    options: Mapping[str, str] | None = None,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write `rows` to Parquet and read them back to truncate lineage and give Spark accurate size statistics.

    `settings` apply only to this write.
    """
    folder = new_scratch_path(rows.sparkSession, label)
    materialized_df = _write_and_read_back(rows, folder, options, settings)
    if cleanup := _cleanup_stack.get():
        cleanup.callback(_delete_folder, rows.sparkSession, folder)
    return materialized_df


@contextmanager
def short_lived() -> Iterator[None]:
    """On exit, delete everything materialized in the block. Intended for jobs that write their output elsewhere."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


@contextmanager
def temporary(
    rows: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> Iterator[DataFrame]:
    """Materialize `rows` and clean up on exit, so that scheduled jobs and streams don't leak scratch files.

    The write fails if the directory already exists, so cleanup only deletes a directory created by this call.
    """
    folder = new_scratch_path(rows.sparkSession, label)
    materialized_df = _write_and_read_back(rows, folder, options)
    try:
        yield materialized_df
    finally:
        _delete_folder(rows.sparkSession, folder)


def _write_and_read_back(
    rows: DataFrame,
    folder: str,
    options: Mapping[str, str] | None,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    with with_settings(rows, settings) if settings else nullcontext(rows) as output_df:
        output_df.write.mode("errorifexists").options(**options or {}).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _delete_folder(spark: SparkSession, folder: str) -> None:
    fs, path = resolve_hadoop_path(spark, folder)
    fs.delete(path, True)
