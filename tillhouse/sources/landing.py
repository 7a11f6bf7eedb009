"""Batch and streaming readers for raw tables in a directory or catalog."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from tillhouse.files import resolve_hadoop_path
from tillhouse.frames import create_empty_df, union_all
from tillhouse.functions.time import timestamp_literal
from tillhouse.operators.latest import apply_changes
from tillhouse.sources.schemas import (
    CHANGE_LOGS,
    DELETED,
    LOOSELY_TYPED_COLUMNS,
    SCHEMAS,
    SYNCED_AT,
)


def is_live() -> Column:
    """Return a predicate for rows that are not soft-deleted. The loader leaves the flag null on many live rows."""
    return ~col(DELETED).eqNullSafe(True)


@dataclass(frozen=True)
class Sources:
    """Reader for the raw tables, configured with their location and an optional load time cutoff.

    `location` is a directory containing a `<table>.parquet` file or directory per table or, with
    `in_catalog`, a namespace such as 'catalog.schema'. `landed_names` maps canonical column names to
    the loader's names, such as `{"_synced_at": "loaded_at"}`. Each table's file listing is cached, so
    all DataFrames derived from one `Sources` instance see a consistent snapshot.
    """

    spark: SparkSession
    location: str
    in_catalog: bool = False
    landed_names: Mapping[str, str] = field(default_factory=dict)
    with_changes: bool = False
    as_of: datetime | None = None
    loaded_after: Mapping[str, int] = field(default_factory=dict)
    known_states: Mapping[str, dict] = field(default_factory=dict)
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    def synced(self, as_of: datetime | None = None) -> Sources:
        """Return a copy that applies the change logs, limited to changes loaded before `as_of` if given."""
        return replace(self, with_changes=True, as_of=as_of)

    def knowing(self, states: Mapping[str, dict]) -> Sources:
        """Return a copy with fresh file listings that reuses the given `states` instead of scanning those sources."""
        return replace(self, known_states=states, _opened={})

    def after(self, previous_states: Mapping[str, Mapping]) -> Sources:
        """Return a copy that incrementally reads only the rows loaded since `previous_states`.

        The load time filter is pushed down to the file scan, so earlier loads are skipped. A source
        that has changed other than by appending later loads falls back to a full read.
        """
        watermarks = {
            name: state["max_loaded_at"]
            for name, state in previous_states.items()
            if state["received_rows"]
        }
        recomputed_states = (
            self.states(watermarks, up_to=watermarks) if watermarks else {}
        )
        return replace(
            self,
            loaded_after={
                name: watermarks[name]
                for name in watermarks
                if recomputed_states[name] == previous_states[name]
            },
        )

    def read(self, name: str) -> DataFrame:
        """Read a raw table, including soft-deleted rows."""
        changes = self._changes(name)
        df = (
            self._landed(name)
            if changes is None
            else apply_changes(self._landed(name), changes)
        )
        return (
            df.where(_is_loaded_after(self.loaded_after[name]))
            if name in self.loaded_after
            else df
        )

    def read_if_landed(self, name: str) -> DataFrame:
        """Read an optional raw table, returning an empty DataFrame if it does not exist."""
        if self.in_catalog:
            table_exists = self.spark.catalog.tableExists(f"{self.location}.{name}")
        else:
            fs, path = resolve_hadoop_path(self.spark, self.path(name))
            table_exists = fs.exists(path)
        return (
            self.read(name)
            if table_exists
            else create_empty_df(
                self.spark, ", ".join(map(" ".join, SCHEMAS[name].items()))
            )
        )

    def path(self, name: str) -> str:
        """Return the file or directory path of a raw table that isn't in a catalog."""
        return f"{self.location}/{name}.parquet"

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a raw table as a stream, picking up files as the loader adds them."""
        reader = self.spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if self.in_catalog:
            return self._renamed(reader.table(f"{self.location}.{name}"))
        # The file stream source only accepts a single file when it is matched by a glob pattern.
        glob_pattern = f"{self.location}/{{{name}.parquet}}"
        return self._renamed(
            reader.schema(self._file_schema(name)).parquet(glob_pattern)
        )

    def loads(
        self, names: Iterable[str], up_to: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Return one row per source with its received row count, latest load time and checksum.

        `up_to` maps source names to an inclusive load time cutoff, in epoch microseconds.
        """
        return union_all(
            self._load_summary(name, (up_to or {}).get(name)) for name in names
        )

    def states(
        self, names: Iterable[str], up_to: Mapping[str, int] | None = None
    ) -> dict[str, dict]:
        """Return each source's state: a compact load summary that changes whenever the source receives a row."""
        states = {
            name: None if up_to else self.known_states.get(name) for name in names
        }
        if uncached_names := [name for name, state in states.items() if state is None]:
            load_summaries = self.loads(uncached_names, up_to).withColumn(
                "max_loaded_at", unix_micros("max_loaded_at")
            )
            states |= {
                row.source_table: row.asDict() for row in load_summaries.collect()
            }
        return states

    def listings(self, names: Iterable[str]) -> dict[str, str]:
        """Return a digest of each source's file paths, sizes and modification times, without opening any file.

        An unchanged digest implies an unchanged state. Catalog tables may not be file-based, so they have no digest.
        """
        if self.in_catalog:
            return {}
        file_hashes = union_all(
            self.spark.read.load(
                self.path(table), "binaryFile", recursiveFileLookup=True
            ).select(
                lit(name).alias("source_table"),
                xxhash64("path", "length", "modificationTime").alias("file"),
            )
            for name in names
            for table in {
                name,
                CHANGE_LOGS.get(name, name) if self.with_changes else name,
            }
        )
        digests = file_hashes.groupBy("source_table").agg(bit_xor("file")).collect()
        return {name: f"{digest} as of {self.as_of}" for name, digest in digests}

    def _load_summary(self, name: str, up_to: int | None) -> DataFrame:
        key_col = next(iter(SCHEMAS[name]))
        tables = [
            table
            for table in (self._landed(name), self._changes(name))
            if table is not None
        ]
        received_df = union_all(table.select(key_col, SYNCED_AT) for table in tables)
        if up_to is not None:
            received_df = received_df.where(~_is_loaded_after(up_to))
        return received_df.agg(
            lit(name).alias("source_table"),
            count("*").alias("received_rows"),
            F.max(SYNCED_AT).alias("max_loaded_at"),
            bit_xor(xxhash64(key_col, SYNCED_AT)).alias("checksum"),
        )

    def _changes(self, name: str) -> DataFrame | None:
        if not self.with_changes or name not in CHANGE_LOGS:
            return None
        changes = self._landed(CHANGE_LOGS[name])
        return (
            changes.where(col(SYNCED_AT) < timestamp_literal(self.as_of))
            if self.as_of
            else changes
        )

    def _landed(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise ValueError(
                f"Unknown source {name!r}; choose from {', '.join(SCHEMAS)}."
            )
        if name not in self._opened:
            if self.in_catalog:
                df = self.spark.table(f"{self.location}.{name}")
            else:
                df = self.spark.read.schema(self._file_schema(name)).parquet(
                    self.path(name)
                )
            self._opened.setdefault(name, self._renamed(df))
        return self._opened[name]

    def _file_schema(self, name: str) -> str:
        column_types = dict(SCHEMAS[name])
        columns_to_infer = [
            column for column in LOOSELY_TYPED_COLUMNS if column in column_types
        ]
        if columns_to_infer:
            inferred_types = dict(self.spark.read.parquet(self.path(name)).dtypes)
            column_types |= {
                column: inferred_types.get(self._spelling(column), column_types[column])
                for column in columns_to_infer
            }
        return ", ".join(
            f"`{self._spelling(column)}` {data_type}"
            for column, data_type in column_types.items()
        )

    def _spelling(self, column: str) -> str:
        return self.landed_names.get(column, column)

    def _renamed(self, df: DataFrame) -> DataFrame:
        if not self.landed_names:
            return df
        return df.withColumnsRenamed(
            {
                raw_name: canonical_name
                for canonical_name, raw_name in self.landed_names.items()
            }
        )


def _is_loaded_after(epoch_micros: int) -> Column:
    return col(SYNCED_AT) > timestamp_micros(lit(epoch_micros))
