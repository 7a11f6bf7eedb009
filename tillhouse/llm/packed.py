"""DataFrames whose rows each pack many small numeric records into compressed arrays.

An n-gram carries about four bytes of information, and a shuffled Spark row costs several times that. Records
are therefore shuffled in blocks (`parcels`), one per pair of source and destination partitions. Spark groups the
blocks by logical partition (`part`), and vectorized code processes one bounded-size partition at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.frames import union_all
from tillhouse.llm.batches import lengths_to_offsets, stable_argsort
from tillhouse.scratch import WIDE_ROWS, materialize, temporary

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Maximum destinations per partition in one shuffle. Larger tables use multiple hops, so blocks stay large.
FAN_OUT = 1024
STORAGE = {**WIDE_ROWS, "compression": "none"}

ARRAY = pa.struct(
    {
        "name": pa.string(),
        "type": pa.string(),
        "shape": pa.list_(pa.int64()),
        "planes": pa.list_(pa.binary()),
    }
)
PARCEL = pa.schema(
    {"part": pa.int64(), "origin": pa.int64(), "arrays": pa.list_(ARRAY)}
)


class Records(dict):
    """Named arrays whose last axis indexes records. A missing name returns an empty array."""

    def __missing__(self, name: str) -> np.ndarray:
        return np.empty(0, np.int64)


@dataclass(frozen=True)
class PackedTable:
    """Records in partitions 0 to `parts` - 1. If `gathered`, each partition is one row, readable without a shuffle."""

    parcels: DataFrame
    parts: int
    gathered: bool = True

    def stored(self, label: str) -> PackedTable:
        """Materialize the table in the shared scratch directory."""
        return replace(self, parcels=materialize(self.parcels, label, STORAGE))

    @contextmanager
    def stored_for_now(self, label: str) -> Iterator[PackedTable]:
        """Materialize the table in the shared scratch directory until the context exits."""
        with temporary(self.parcels, label, STORAGE) as blocks:
            yield replace(self, parcels=blocks)

    def only(self, name: str) -> PackedTable:
        """Select a single array by name."""
        selected = F.filter("arrays", lambda array: array["name"] == name)
        return replace(self, parcels=self.parcels.withColumn("arrays", selected))

    def every(self, step: int, offset: int) -> PackedTable:
        """Select every `step`-th partition, starting at `offset`."""
        return replace(self, parcels=self.parcels.where(col("part") % step == offset))

    def repeated(self, n_copies: int) -> PackedTable:
        """Replicate the full sequence of partitions `n_copies` times."""
        replica_id = explode(
            sequence(col("part"), lit(self.parts * n_copies - 1), lit(self.parts))
        )
        return replace(
            self,
            parcels=self.parcels.withColumn("part", replica_id),
            parts=self.parts * n_copies,
        )


def map_partitions_to_df(
    tables: Sequence[PackedTable], step: Callable[..., pa.Table], schema: pa.Schema
) -> DataFrame:
    """Build a DataFrame by calling `step(part, *records)` on each partition, with its records from each table."""
    n_tables = len(tables)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in enumerate(batch["part"].to_pylist()):
                yield from step(
                    part, deserialize_records(batch["arrays"].slice(row, 1))
                ).to_batches()

    def process_group(group: pa.Table) -> pa.Table:
        # Order by source partition so that responses to these records need almost no sorting.
        group = group.sort_by([("table", "ascending"), ("origin", "ascending")])
        bounds = pairwise(np.searchsorted(group["table"], range(n_tables + 1)))
        return step(
            group["part"][0].as_py(),
            *[deserialize_records(group["arrays"][start:end]) for start, end in bounds],
        )

    if n_tables == 1 and tables[0].gathered:
        return tables[0].parcels.mapInArrow(process_batches, from_arrow_schema(schema))
    tagged = union_all(
        table.parcels.withColumn("table", lit(index))
        for index, table in enumerate(tables)
    )
    return tagged.groupBy("part").applyInArrow(process_group, from_arrow_schema(schema))


def zip_partitions(
    tables: Sequence[PackedTable], step: Callable[..., Mapping[str, np.ndarray]]
) -> PackedTable:
    """Apply `step(part, *records)` to each partition and return a table with the same partitioning."""

    def apply_and_serialize(part: int, *records: Records) -> pa.Table:
        return _serialize_partition(step(part, *records), part)

    return PackedTable(
        map_partitions_to_df(tables, apply_and_serialize, PARCEL), tables[0].parts
    )


def scatter(
    tables: Sequence[PackedTable],
    step: Callable[..., Mapping[str, np.ndarray]],
    parts: int,
) -> PackedTable:
    """Shuffle each record returned by `step(*records)` to the partition in its `to` field, tagged with its `sender`.

    Records from the same source partition keep their order.
    """
    plan = _ShufflePlan(parts)
    return plan.deliver(
        map_partitions_to_df(
            tables, lambda part, *records: plan.post(step(*records), part), PARCEL
        )
    )


@contextmanager
def keep_and_scatter(
    tables: Sequence[PackedTable],
    step: Callable[..., Sequence[Mapping[str, np.ndarray]]],
    parts: int,
) -> Iterator[tuple[PackedTable, PackedTable]]:
    """Yield the results of `zip_partitions` and `scatter` from a single pass, valid until the context exits.

    `step(*records)` returns the arrays to keep in the partition, if any, and the arrays to shuffle.
    """
    plan = _ShufflePlan(parts)
    local_flag = pa.field("stays", pa.bool_())

    def process_partition(part: int, *records: Records) -> pa.Table:
        local_records, outgoing_records = step(*records)
        local_blocks = (
            [_serialize_partition(local_records, part)] if local_records else []
        )
        blocks = pa.concat_tables([*local_blocks, plan.post(outgoing_records, part)])
        return blocks.append_column(
            local_flag, pa.array(np.arange(len(blocks)) < len(local_blocks))
        )

    with temporary(
        map_partitions_to_df(tables, process_partition, PARCEL.append(local_flag)),
        "parcels",
        STORAGE,
    ) as df:
        local, outgoing = (
            df.where(col(local_flag.name) == value).drop(local_flag.name)
            for value in (True, False)
        )
        yield PackedTable(local, tables[0].parts), plan.deliver(outgoing)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each job. Every step is materialized, so no files are reused."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def serialize_records(records: Mapping[str, np.ndarray]) -> list[dict]:
    """Serialize records into a single block of compressed arrays."""
    return [
        _split_and_compress(name, values, [0, values.shape[-1]])[0]
        for name, values in records.items()
    ]


def deserialize_records(parcels: pa.Array | pa.ChunkedArray) -> Records:
    """Deserialize and concatenate blocks, promoting each array to the widest dtype that any block needs."""
    decompress = zstandard.ZstdDecompressor().decompress
    arrays = pa.chunked_array(pc.list_flatten(parcels)).combine_chunks()
    names, dtypes, shapes, planes = (
        field.to_numpy(zero_copy_only=False) for field in arrays.flatten()
    )

    records = Records()
    for name in dict.fromkeys(names):
        indices = np.flatnonzero(names == name)
        bounds = lengths_to_offsets([shape[-1] for shape in shapes[indices]]).tolist()
        # All-zero chunks fit any dtype, so exclude them from type promotion.
        required_dtypes = {
            dtypes[index] for index in indices if any(planes[index])
        } or {dtypes[indices[0]]}
        values = records[name] = np.zeros(
            (*shapes[indices[0]][:-1], bounds[-1]), np.result_type(*required_dtypes)
        )
        byte_view = _byte_planes(values)
        for compressed, (start, end) in zip(planes[indices], pairwise(bounds)):
            for plane_index, plane in enumerate(compressed):
                if plane:
                    row, byte = divmod(plane_index, len(compressed) // len(byte_view))
                    byte_view[row, byte, start:end] = np.frombuffer(
                        decompress(plane), np.uint8
                    )
    return records


class _ShufflePlan:
    """A shuffle to `parts` partitions in `hops` rounds, each fanning out to `radix` partition ranges."""

    def __init__(self, parts: int):
        self.parts = parts
        self.hops = max(1, math.ceil(math.log(parts, FAN_OUT)))
        self.radix = math.ceil(parts ** (1 / self.hops))

    def post(self, records: Mapping[str, np.ndarray], sender: int) -> pa.Table:
        """Tag records with their `sender` and serialize them into blocks for the first hop."""
        senders = np.full(len(records["to"]), sender, np.int32)
        return _serialize_by_destination(
            {**records, "sender": senders}, sender, self.radix ** (self.hops - 1)
        )

    def deliver(self, parcels: DataFrame) -> PackedTable:
        """Route first-hop blocks through the remaining hops."""
        for remaining_hops in reversed(range(self.hops - 1)):
            parcels = _merge_and_repartition(
                parcels, self.radix, self.radix**remaining_hops
            )
        return PackedTable(parcels, self.parts, gathered=False)


def _serialize_partition(records: Mapping[str, np.ndarray], part: int) -> pa.Table:
    return pa.Table.from_pylist(
        [{"part": part, "origin": part, "arrays": serialize_records(records)}], PARCEL
    )


def _serialize_by_destination(
    records: Mapping[str, np.ndarray], origin: int, range_size: int
) -> pa.Table:
    """Serialize one block for each range of `range_size` partitions that receives any records."""
    targets = records["to"] // range_size
    order = stable_argsort(targets)
    targets = targets[order]
    starts = np.flatnonzero(np.diff(targets, prepend=-1)).tolist()
    arrays = [
        _split_and_compress(name, values.take(order, axis=-1), [*starts, len(order)])
        for name, values in records.items()
        if name != "to" or range_size > 1
    ]
    return pa.table(
        [targets[starts], [origin] * len(starts), list(zip(*arrays))], schema=PARCEL
    )


def _split_and_compress(
    name: str, values: np.ndarray, bounds: Sequence[int]
) -> list[dict]:
    """Split `values` at `bounds` and compress each chunk's byte planes separately. Unused planes are null."""
    if (
        values.dtype == np.int64
        and 0 <= np.bitwise_or.reduce(values, axis=None) < 2**31
    ):
        values = values.astype(np.int32)
    values = np.ascontiguousarray(values)
    used = np.bitwise_or.reduce(
        np.atleast_2d(values).view(f"u{values.itemsize}"), axis=1
    ).view(np.uint8)
    planes = [
        plane.copy() if is_used else None
        for plane, is_used in zip(chain(*_byte_planes(values)), used)
    ]
    # The savings come from entropy coding, so spend little time on match finding.
    params = zstandard.ZstdCompressionParameters.from_level(1, hash_log=6, min_match=7)
    compress = zstandard.ZstdCompressor(compression_params=params).compress
    return [
        {
            "name": name,
            "type": values.dtype.str,
            "shape": (*values.shape[:-1], end - start),
            "planes": [
                None if plane is None else compress(plane[start:end])
                for plane in planes
            ],
        }
        for start, end in pairwise(bounds)
    ]


def _byte_planes(values: np.ndarray) -> np.ndarray:
    """Return a byte view of an array, indexed by (row, byte position, record)."""
    return np.atleast_2d(values)[..., None].view(np.uint8).transpose(0, 2, 1)


def _merge_and_repartition(
    parcels: DataFrame, radix: int, range_size: int
) -> DataFrame:
    """Merge the blocks from each group of `radix` sources, then split them into narrower partition ranges."""

    def repack(group: pa.Table) -> pa.Table:
        return _serialize_by_destination(
            deserialize_records(group["arrays"]), group["origin"][0].as_py(), range_size
        )

    merged = parcels.withColumn("origin", floor(col("origin") / radix))
    return merged.groupBy("part", "origin").applyInArrow(
        repack, from_arrow_schema(PARCEL)
    )
