"""SCD Type 2 history: create a new version of a record whenever one of its tracked columns changes."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tillhouse.frames import union_all
from tillhouse.functions.time import timestamp_literal
from tillhouse.operators.ordered import OrderedGroups

VALID_FROM = "snapshot_valid_from"
VALID_TO = "snapshot_valid_to"


def create_initial_versions(records: DataFrame, run_at: datetime) -> DataFrame:
    """Return each record as an open version valid from `run_at`."""
    return records.withColumns(
        {VALID_FROM: timestamp_literal(run_at), VALID_TO: lit(None).cast("timestamp")}
    )


def changed_keys(
    open_versions: DataFrame,
    records: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    close_missing: bool = True,
) -> DataFrame:
    """Return the keys for which merging `records` would open or close a version, plus any invalid keys.

    `is_broken` flags keys that are null or duplicated in `records`, which must be rejected. Only keys and 64-bit
    hashes of the tracked columns are shuffled.
    """
    sides = [df.select(key, *tracked_cols) for df in (open_versions, records)]
    tagged = union_all(
        [
            df.withColumn("_is_record", lit(bool(index)))
            for index, df in enumerate(sides)
        ]
    )
    # xxhash64 skips nulls, so the null flags are needed to detect a value moving to an adjacent column.
    digest = xxhash64(*tracked_cols, *map(isnull, tracked_cols))
    is_record = col("_is_record")
    key_digests = tagged.groupBy(key).agg(
        F.max(when(~is_record, digest)).alias("_before"),
        F.max(when(is_record, digest)).alias("_after"),
        ((count_if(is_record) > 1) | isnull(key)).alias("is_broken"),
    )
    is_changed = ~col("_before").eqNullSafe(col("_after")) & (
        isnotnull("_after") | close_missing
    )
    return key_digests.where(is_changed | col("is_broken")).select(key, "is_broken")


def merge_scd2_versions(
    open_versions: DataFrame,
    records: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    run_at: datetime,
    close_missing: bool = True,
) -> DataFrame:
    """Merge `records` into the open SCD Type 2 versions. Both inputs must be unique on `key`.

    A version whose tracked columns are unchanged is kept as is. Otherwise it is closed at `run_at` and
    a new version is opened. A version with no matching record is closed only if `close_missing` is set.
    """
    row_struct = struct(*open_versions.columns)
    old = open_versions.select(key, row_struct.alias("old"))
    new = create_initial_versions(records, run_at).select(key, row_struct.alias("new"))

    has_old = col("old").isNotNull()
    has_new = col("new").isNotNull()
    before, after = (
        struct(*[col(side)[name].alias(name) for name in tracked_cols])
        for side in ("old", "new")
    )
    is_unchanged = has_old & when(has_new, before == after).otherwise(not close_missing)
    old_version = when(is_unchanged, col("old")).otherwise(
        col("old").withField(VALID_TO, timestamp_literal(run_at))
    )
    new_version = when(~is_unchanged, col("new"))

    versions = old.join(new, key, "full_outer").select(
        explode(array(old_version, new_version)).alias("version")
    )
    return versions.where(col("version").isNotNull()).select("version.*")


def build_versions_from_log(
    log: DataFrame,
    key: str,
    sequence_col: str,
    exists_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the change log entries that open a version, with `version_no` and the closing entry as `closed_by`.

    Each key's entries must be unique and are applied in `sequence_col` order, nulls first. An entry
    whose `exists_col` is false is a delete. Entries that change no tracked column are ignored.
    """
    exists = col(exists_col)
    state = struct(
        exists.alias("exists"), when(exists, struct(*tracked_cols)).alias("tracked")
    )
    state_changes = (
        OrderedGroups.of(log, [key], [sequence_col])
        .with_previous("_before", state)
        .where(~state.eqNullSafe(col("_before")))
        .with_sum_before("_earlier_versions", exists.cast("int"))
        .with_next(
            "closed_by",
            struct(*[name for name in log.columns if name not in tracked_cols]),
        )
    )
    version_no = (col("_earlier_versions") + 1).cast("int").alias("version_no")
    return state_changes.rows.where(exists).select(
        *log.columns, version_no, "closed_by"
    )
