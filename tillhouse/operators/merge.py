"""Upsert rows into a stored table by key, at a cost that scales with the change rather than the table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.functions.time import utc_date
from tillhouse.operators.sieve import should_prefilter, prefilter_by_keys
from tillhouse.operators.skew import lookup_join
from tillhouse.sizes import GROWTH_ON_THE_DRIVER
from tillhouse.tables import Release, StoredTable, Written
from tillhouse.tables.store import PERIOD, WRITE


def merge(
    table: StoredTable,
    base: Release,
    incoming: Written,
    key: str,
    *,
    retiring: DataFrame | None = None,
    only_where: Column | None = None,
    notes: Mapping | None = None,
) -> Release:
    """Upsert the staged `incoming` rows into `base`, replacing all rows with matching keys, and publish the result.

    A key may have multiple rows on either side. `retiring` holds all keys whose stored rows should be deleted,
    if these go beyond the incoming keys. Stored rows that don't satisfy `only_where` are preserved.
    The merge is idempotent. The release notes record the number of `replaced_rows`.

    One scan of the stored key columns finds the rows to replace, and only their keys are written, as tombstones.
    No stored file is rewritten, and a row that moves to another date leaves no stale copy.
    """
    if key not in base.spec.merge_keys:
        raise ValueError(
            f"{base.spec.name} can only be merged by {' or '.join(base.spec.merge_keys)}."
        )
    keys = (incoming.read() if retiring is None else retiring).select(key)
    target = base.located() if only_where is None else base.located().where(only_where)
    if use_prefilter := should_prefilter(target, keys, [key], GROWTH_ON_THE_DRIVER):
        target, _ = prefilter_by_keys(target, keys, [key])
    day = (
        utc_date(base.spec.partitioning.column)
        if base.spec.partitioning
        else col(PERIOD)
    )
    # Only incoming keys can match, so detect hot keys among those instead of in the target table.
    matches = base.current(
        lookup_join(
            target,
            keys,
            key,
            "left_semi",
            typical_facts=keys,
            broadcast=not use_prefilter,
        )
    )
    tombstones = matches.groupBy(
        *base.spec.merge_keys, WRITE, PERIOD, day.alias("day")
    ).agg(count("*").alias("rows"))

    merged = table.retire(incoming, tombstones)
    replaced_count = merged.retired().agg(F.sum("rows")).first()[0] or 0
    return table.extend(
        base,
        merged if replaced_count else incoming,
        {**(notes or {}), "replaced_rows": replaced_count},
    )


def fold(table: StoredTable) -> Release:
    """Compact a table into one directory, so that readers have no tombstones to join and few files to list.

    This is the only job that rewrites stored rows. Run it between loads, when the tombstones are
    too large to broadcast or a stream has added many small directories.
    """
    base = table.latest_or_empty()
    return (
        base
        if base.is_plain
        else table.publish(
            base, table.stage(base, base.read(), regroup=True), base.notes
        )
    )
