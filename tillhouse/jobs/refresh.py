"""Incrementally refresh a materialized daily aggregate of the sales fact."""

import logging
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_date, when

from tillhouse.frames import union_all
from tillhouse.functions.time import utc_date
from tillhouse.tables import Release, StoredTable, Written
from tillhouse.tables.store import PERIOD

log = logging.getLogger(__name__)


def refresh_by_day(
    view: StoredTable,
    fact: Release,
    aggregate: Callable[[DataFrame], DataFrame],
    full_refresh: bool = False,
    notes: Mapping | None = None,
) -> Release:
    """Refresh `view` to match `aggregate(fact)`. Each aggregate row must depend on a single `order_date`.

    The view records the fact version it was computed from. Only dates with lines inserted or deleted
    since then are recomputed, each in full because distinct counts aren't additive. A date with no
    remaining lines is therefore removed from the view, however many loads ran since the last refresh.
    """
    notes = {**(notes or {}), "fact_version": fact.version}
    base = view.latest()
    is_comparable = (
        base
        and base.spec == view.spec
        and "fact_version" in base.notes
        and fact.spec.partitioning
    )
    changes = (
        fact.since(base.notes["fact_version"])
        if is_comparable and not full_refresh
        else None
    )
    if changes is None:
        return view.replace(aggregate(fact.read()), notes)

    day = utc_date(fact.spec.partitioning.column)
    changed = _find_changed_days(changes, day)
    log.info(
        "Refreshing %s from %d changed dates of %s", view.path, len(changed), fact.path
    )
    if not changed:
        return view.annotate(base, notes)
    unchanged_df = base.read().where(~_is_in_null_safe(col("order_date"), changed))
    lines = fact.read(_is_in_null_safe(col(PERIOD), set(changed.values()))).where(
        _is_in_null_safe(day, changed)
    )
    return view.replace(union_all([unchanged_df, aggregate(lines)]), notes)


def _find_changed_days(changes: Written, day: Column) -> dict[int | None, int | None]:
    """Map each date with inserted or deleted rows to its partition, both as epoch days.

    The result is safe to collect because its size is bounded by the number of calendar dates.
    """
    inserted_days = changes.located().select(day.alias("day"), PERIOD)
    changed_days = inserted_days.union(changes.retired().select("day", PERIOD))
    return dict(
        changed_days.select(unix_date("day"), unix_date(PERIOD)).distinct().collect()
    )


def _is_in_null_safe(day: Column, epoch_days: Collection[int | None]) -> Column:
    is_listed = unix_date(day).isin(
        [epoch_day for epoch_day in epoch_days if epoch_day is not None]
    )
    return when(day.isNull(), None in epoch_days).otherwise(is_listed)
