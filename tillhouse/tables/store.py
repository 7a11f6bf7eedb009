"""Versioned Parquet tables that follow the write-audit-publish pattern.

Overwriting Parquet in place loses the table if the job is interrupted, and fails if the job reads the
data it overwrites. Instead, Spark writes each result to a new directory, and a small numbered release
manifest then lists the directories that make up the table:

    <table>/data/write_id=<id>/[period=<date>/]*.parquet
    <table>/retired/<id>/*.parquet
    <table>/releases/0000000001.json

`retired` is a small table of tombstones for keys superseded by merges, which readers anti-join. Readers see
the previous release until the new manifest exists. Files are never overwritten or deleted.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.files import Folder
from tillhouse.frames import create_empty_df
from tillhouse.functions.time import period_start
from tillhouse.operators.sieve import should_prefilter, prefilter_by_keys
from tillhouse.scratch import COMPACT, materialize, new_scratch_path
from tillhouse.session import run_concurrently, with_settings
from tillhouse.sizes import is_large
from tillhouse.tables.spec import TableSpec

log = logging.getLogger(__name__)

# Partition columns: the ID of the write that added the row, and the start date of its calendar period.
WRITE, PERIOD = "write_id", "period"
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Grains with few enough partitions that each task in a large load can write its own file to every one.
COARSE_GRAINS = ("month", "quarter", "year")
# Tasks keep one file open per partition to avoid sorting and spilling. Above this limit, Spark sorts the remainder.
CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
# Each open file buffers a row group and its dictionaries in memory.
LOW_MEMORY_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.dictionary.page.size": str(256 << 10),
}


class NotPublished(LookupError):
    """Raised when the requested table has no published release."""


@dataclass(frozen=True)
class Written:
    """Staged or published table files: data in `writes` (write ID to partitions) and tombstones in `retirements`."""

    spark: SparkSession
    path: str
    spec: TableSpec
    writes: Mapping[str, list[str]]
    retirements: list[str]

    @property
    def version(self) -> dict[str, list[str]]:
        """A version token that changes whenever the set of files changes."""
        return {"writes": list(self.writes), "retirements": self.retirements}

    @property
    def is_plain(self) -> bool:
        """Whether there is at most one write and there are no tombstones."""
        return len(self.writes) <= 1 and not self.retirements

    def folders(self) -> list[str]:
        """Return the data directory of each write."""
        return [f"{self.path}/data/{WRITE}={write_id}" for write_id in self.writes]

    def periods(self) -> list[str]:
        """Return the distinct non-null partition dates across all writes, oldest first. Handles five-digit years."""
        partition_dates = {
            period for periods in self.writes.values() for period in periods
        } - {NULL_PARTITION_VALUE}
        return sorted(partition_dates, key=lambda period: (len(period), period))

    def read(self, period_filter: Column | None = None) -> DataFrame:
        """Read the current rows, optionally filtered on `period`. Columns added later are null in older rows."""
        df = self.located()
        join_keys = (WRITE, *self.spec.merge_keys)
        if not (self.retirements and should_prefilter(df, self.retired(), join_keys)):
            return self.current(df, period_filter).drop(WRITE, PERIOD)
        # Scan the files twice to avoid shuffling and sorting every row when only a few are tombstoned.
        predicate = lit(True) if period_filter is None else period_filter
        candidate_df, unmatched_df = prefilter_by_keys(
            df.where(predicate), self.retired().where(predicate), join_keys
        )
        return unmatched_df.union(self.current(candidate_df, period_filter)).drop(
            WRITE, PERIOD
        )

    def read_between(self, since: date | None, until: date | None) -> DataFrame:
        """Read the partitions that overlap `[since, until)`. The result may include rows outside that range."""
        if self.spec.partitioning is None or not (since or until):
            return self.read()
        start_filter = (
            col(PERIOD) >= period_start(lit(since), self.spec.partitioning.grain)
            if since
            else lit(True)
        )
        return self.read(
            start_filter & (col(PERIOD) < lit(until)) if until else start_filter
        )

    def located(self) -> DataFrame:
        """Read all rows, including tombstoned ones, with the partition columns. `period` is null if unpartitioned."""
        schema = f"{self.spec.ddl}, {WRITE} string, {PERIOD} date"
        return self._scan(self.folders(), schema, basePath=f"{self.path}/data")

    def current(self, df: DataFrame, period_filter: Column | None = None) -> DataFrame:
        """Apply the tombstones and an optional `period` filter to rows from `located`."""
        df = df if period_filter is None else df.where(period_filter)
        if not self.retirements:
            return df
        tombstones_df = (
            self.retired()
            if period_filter is None
            else self.retired().where(period_filter)
        )
        join_condition = [
            df[key].eqNullSafe(tombstones_df[key])
            for key in (WRITE, *self.spec.merge_keys)
        ]
        return df.join(tombstones_df, join_condition, "left_anti")

    def retired(self) -> DataFrame:
        """Read the tombstones: each write's superseded merge keys, with their `day` and row count (`rows`)."""
        keys_ddl = ", ".join(
            f"`{key}` {self.spec.types[key]}" for key in self.spec.merge_keys
        )
        paths = [
            f"{self.path}/retired/{retirement_id}" for retirement_id in self.retirements
        ]
        return self._scan(
            paths, f"{keys_ddl}, {WRITE} string, {PERIOD} date, day date, rows bigint"
        )

    def since(self, version: Mapping[str, list[str]]) -> Written | None:
        """Return the writes and tombstones added after `version`, or None if the table has since been replaced."""
        if not all(
            set(ids) <= set(self.version[kind]) for kind, ids in version.items()
        ):
            return None
        writes = {
            write_id: periods
            for write_id, periods in self.writes.items()
            if write_id not in version["writes"]
        }
        return Written(
            self.spark,
            self.path,
            self.spec,
            writes,
            self.retirements[len(version["retirements"]) :],
        )

    def _scan(self, paths: list[str], schema: str, **options: str) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).options(**options).parquet(*paths)


@dataclass(frozen=True)
class Release(Written):
    """A published table snapshot. `notes` holds the metadata that its writer needs to resume from it."""

    number: int
    notes: Mapping

    def for_many_reads(self) -> Release:
        """Return this release optimized for repeated reads, so that each read scans the files only once.

        The second scan in `read` only recovers the false positives of the tombstone prefilter. This method
        materializes them once, so the result must not outlive a `short_lived` block in which it was created.
        """
        df = self.located()
        join_keys = (WRITE, *self.spec.merge_keys)
        if not (self.retirements and should_prefilter(df, self.retired(), join_keys)):
            return self
        candidate_df, unmatched_df = prefilter_by_keys(df, self.retired(), join_keys)
        false_positives_df = materialize(
            self.current(candidate_df), "spared-rows", COMPACT
        )
        return _FilteredRelease(
            **vars(self) | {"current_rows": unmatched_df.union(false_positives_df)}
        )


@dataclass(frozen=True)
class _FilteredRelease(Release):
    current_rows: DataFrame = field(repr=False, compare=False)

    def read(self, period_filter: Column | None = None) -> DataFrame:
        df = (
            self.current_rows
            if period_filter is None
            else self.current_rows.where(period_filter)
        )
        return df.drop(WRITE, PERIOD)


class StoredTable:
    """The write interface for a table. New rows are always validated against the table spec first."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._folder = Folder(spark, path)

    def latest(self) -> Release | None:
        """Return the latest release, or None if nothing has been published."""
        return next(iter(_load_latest_releases(self.spark, self._folder, 1)), None)

    def latest_or_empty(self) -> Release:
        """Return the latest release, publishing an empty one if none exists."""
        return self.latest() or self.publish(
            None, Written(self.spark, self.path, self.spec, {}, []), None
        )

    def replace(
        self,
        df: DataFrame,
        notes: Mapping | None = None,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> Release:
        """Replace the table's contents with `df`. Nothing is published if `audit` raises on the written data.

        Large loads with a coarse partition grain are written without a shuffle by period.
        """
        base = self.latest()
        staged = self._write(df, self.spec)
        if audit:
            audit(staged.read())
        return self.publish(base, staged, notes)

    def append(
        self, base: Release, df: DataFrame, notes: Mapping | None = None
    ) -> Release:
        """Publish a release that appends `df` to `base`."""
        return self.extend(base, self.stage(base, df), notes)

    def stage(
        self, base: Release, df: DataFrame, regroup: bool | None = None
    ) -> Written:
        """Write new rows for `base` without publishing them, so that a job can inspect them first.

        Uses the partitioning of `base`. Pass `regroup=False` to skip rebalancing rows known to span few partitions.
        If `regroup` is None, the choice depends on data size, as in `replace`.
        """
        self.spec.check_extends(base.spec)
        return self._write(
            df, replace(self.spec, partitioning=base.spec.partitioning), regroup
        )

    def retire(self, staged: Written, tombstones_df: DataFrame) -> Written:
        """Write tombstones and return `staged` with them attached. They must match the `Written.retired` schema."""
        retirement_id = uuid.uuid4().hex
        tombstones_df.write.parquet(f"{self.path}/retired/{retirement_id}")
        return replace(staged, retirements=[retirement_id])

    def extend(
        self, base: Release, staged: Written, notes: Mapping | None = None
    ) -> Release:
        """Publish staged changes on top of `base`. Existing files are not rewritten, even if the schema has evolved."""
        writes = {**base.writes, **staged.writes}
        retirements = base.retirements + staged.retirements
        return self.publish(
            base, replace(staged, writes=writes, retirements=retirements), notes
        )

    def annotate(self, base: Release, notes: Mapping) -> Release:
        """Publish a metadata-only release with new `notes`, or return `base` if they are unchanged."""
        return base if notes == base.notes else self.publish(base, base, notes)

    def publish(
        self, base: Release | None, snapshot: Written, notes: Mapping | None
    ) -> Release:
        """Commit `snapshot` as the next release. Fails if another writer has already committed on top of `base`."""
        release_number = base.number + 1 if base else 1
        contents = {"writes": snapshot.writes, "retirements": snapshot.retirements}
        manifest_json = json.dumps(
            {"spec": asdict(snapshot.spec), **contents, "notes": notes or {}}, indent=1
        )
        self._folder.create(f"releases/{release_number:010d}.json", manifest_json)
        log.info("Published release %d of %s", release_number, self.path)
        return _parse_release(self.spark, self.path, release_number, manifest_json)

    def _write(
        self, df: DataFrame, spec: TableSpec, regroup: bool | None = None
    ) -> Written:
        df, write_id = spec.enforce(df), uuid.uuid4().hex
        write_dir = f"data/{WRITE}={write_id}"
        if spec.partitioning is None:
            df.write.options(**COMPACT).parquet(f"{self.path}/{write_dir}")
            return Written(self.spark, self.path, spec, {write_id: []}, [])

        df = df.withColumn(PERIOD, spec.partitioning.period())
        if regroup is None and spec.partitioning.scattered:
            regroup = not (spec.partitioning.grain in COARSE_GRAINS and is_large(df))
        if regroup and spec.partitioning.scattered:
            # Rebalancing produces one file per small partition and splits skewed partitions across tasks.
            df = df.hint("rebalance", PERIOD)
        skip_sort = spec.partitioning.scattered and not regroup and is_large(df)
        options = COMPACT | LOW_MEMORY_PARQUET_OPTIONS if skip_sort else COMPACT
        with (
            with_settings(df, CONCURRENT_WRITER_CONF) if skip_sort else nullcontext(df)
        ) as output_df:
            output_df.write.options(**options).partitionBy(PERIOD).parquet(
                f"{self.path}/{write_dir}"
            )
        periods = [
            partition_dir.removeprefix(f"{PERIOD}=")
            for partition_dir in self._folder.names(write_dir)
        ]
        return Written(
            self.spark, self.path, spec, {write_id: periods} if periods else {}, []
        )


class Warehouse:
    """A directory of tables. Defaults to a new directory in the cluster's shared scratch space."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = str(location or new_scratch_path(spark, "warehouse")).rstrip(
            "/"
        )

    def area(self, name: str) -> Warehouse:
        """Return a warehouse scoped to one domain's subdirectory."""
        return Warehouse(self.spark, f"{self.location}/{name}")

    def table(self, spec: TableSpec) -> StoredTable:
        """Return a writable table that enforces `spec`."""
        return StoredTable(self.spark, f"{self.location}/{spec.name}", spec)

    def replace_all(self, tables: Mapping[TableSpec, DataFrame]) -> list[Release]:
        """Replace several independent tables concurrently."""
        return run_concurrently(
            self.spark,
            [partial(self.table(spec).replace, df) for spec, df in tables.items()],
        )

    def names(self) -> list[str]:
        """List the names of the published tables."""
        folder = Folder(self.spark, self.location)
        return [
            name for name in folder.names() if folder.names(f"{name}/releases", last=1)
        ]

    def release(self, name: str) -> Release:
        """Return a table's latest release, with the spec it was written under."""
        releases = _load_latest_releases(
            self.spark, Folder(self.spark, f"{self.location}/{name}"), 1
        )
        if not releases:
            raise NotPublished(
                f"{name} has not been published in {self.location}; run its build first."
            )
        return releases[0]

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table."""
        return self.release(name).read()

    def expired_paths(self, name: str, releases_to_keep: int = 2) -> list[str]:
        """List expired manifests and directories that no retained release references, for retention cleanup.

        In-progress writes are listed too, so only call this when no job is writing to the table.
        """
        if releases_to_keep < 1:
            raise ValueError("The current release must be kept.")
        folder = Folder(self.spark, f"{self.location}/{name}")
        releases = _load_latest_releases(self.spark, folder, releases_to_keep)
        referenced_ids = {
            dir_id
            for release in releases
            for dir_id in (*release.writes, *release.retirements)
        }
        expired_manifests = [
            f"releases/{filename}"
            for filename in folder.names("releases")[:-releases_to_keep]
        ]
        unreferenced_dirs = [
            f"{parent_dir}/{dir_name}"
            for parent_dir in ("data", "retired")
            for dir_name in folder.names(parent_dir)
            if dir_name.removeprefix(f"{WRITE}=") not in referenced_ids
        ]
        return [
            f"{folder.path}/{relative_path}"
            for relative_path in expired_manifests + unreferenced_dirs
        ]


def _load_latest_releases(
    spark: SparkSession, folder: Folder, count: int
) -> list[Release]:
    return [
        _parse_release(
            spark,
            folder.path,
            int(filename.removesuffix(".json")),
            folder.read(f"releases/{filename}"),
        )
        for filename in reversed(folder.names("releases", last=count))
    ]


def _parse_release(
    spark: SparkSession, path: str, release_number: int, manifest_json: str
) -> Release:
    manifest = json.loads(manifest_json)
    return Release(
        spark,
        path,
        TableSpec.from_dict(manifest.pop("spec")),
        number=release_number,
        **manifest,
    )
