"""Incremental loads and upserts for the sales fact table."""

import logging
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from tillhouse.functions.time import MICROS_PER_SECOND, as_utc, timestamp_literal
from tillhouse.operators.latest import (
    contested_keys,
    find_duplicate_keys,
    split_duplicates,
)
from tillhouse.operators.merge import merge
from tillhouse.plans.sales import FCT_SALES, LINE_KEY
from tillhouse.scratch import COMPACT, temporary
from tillhouse.session import run_concurrently
from tillhouse.tables import Field, Release, TableSpec, Warehouse
from tillhouse.tables.store import PERIOD

log = logging.getLogger(__name__)

# Used when the fact table has no lines with an order timestamp.
DEFAULT_HIGH_WATER_MARK = datetime(1900, 1, 1, tzinfo=UTC)

DUPLICATE_LINE_KEYS = TableSpec(
    "repeated_line_keys",
    "Line keys that occurred more than once within a load of the sales fact.",
    (
        Field("fact_release", "int", "The release of the fact that the load made."),
        Field(LINE_KEY, "string", "The repeated key."),
        Field("row_count", "bigint", "How many lines of the load have it."),
    ),
    primary_key=("fact_release", LINE_KEY),
)

QUARANTINED_LINES = TableSpec(
    "surplus_sales_lines",
    "Lines that an upsert set aside because a better line of the same batch has their key.",
    (
        *FCT_SALES.fields,
        Field("line_no", "int", "The line's position in its order, from 1."),
        Field("batch", "string", "The first batch that offered the line."),
    ),
)

SALES_LOAD_LOG = TableSpec(
    "sales_load_log",
    "One row for each finished run of the scheduled sales load.",
    (
        Field("run_at", "timestamp", "The time for which the run was scheduled."),
        Field(
            "watermark",
            "timestamp",
            "The latest stored order time before the run; null for the first.",
        ),
        Field("selected_lines", "bigint", "The lines that the run loaded."),
        Field("replaced_lines", "bigint", "The stored lines that gave way to them."),
        Field("stored_lines", "bigint", "The lines of the fact after the run."),
        Field("stored_revenue", "double", "Their revenue."),
    ),
    primary_key=("run_at",),
)


def reload_sales(
    warehouse: Warehouse,
    lines: DataFrame,
    spec: TableSpec = FCT_SALES,
    notes: Mapping | None = None,
) -> Release:
    """Overwrite the fact table with `lines` and report duplicate line keys."""
    table = warehouse.table(spec)
    return table.replace(
        lines, notes, audit=partial(_report_duplicate_keys, warehouse, table.latest())
    )


def load_sales(
    warehouse: Warehouse,
    lines: DataFrame,
    lookback: timedelta = timedelta(0),
    spec: TableSpec = FCT_SALES,
    notes: Mapping | None = None,
) -> Release:
    """Run a full load the first time; afterwards merge only lines newer than the high-water mark.

    Lines with an order timestamp that is null or at or before the mark are skipped, as are updates and
    deletes of older orders. `lookback` moves the mark back, which is safe because lines are merged by key.
    """
    table = warehouse.table(spec)
    spec.check_columns(lines)
    base = table.latest()
    if base is None:
        return reload_sales(warehouse, lines, spec, notes)

    high_water_mark = get_high_water_mark(base)
    is_new = col("order_datetime") > timestamp_micros(
        lit(high_water_mark - lookback // timedelta(microseconds=1))
    )
    staged = table.stage(base, lines.where(is_new), regroup=False)
    notes = {**(notes or {}), "watermark": high_water_mark}
    if not staged.writes:
        return table.extend(base, staged, {**notes, "selected_rows": 0})

    new_lines = staged.read()
    count, _ = run_concurrently(
        warehouse.spark,
        [new_lines.count, partial(_report_duplicate_keys, warehouse, base, new_lines)],
    )
    log.info("Merging %d lines into %s", count, table.path)
    return merge(table, base, staged, LINE_KEY, notes={**notes, "selected_rows": count})


def get_high_water_mark(fact: Release) -> int:
    """Return the maximum order timestamp in epoch microseconds, reading only the latest non-empty partition."""
    for period in reversed(fact.periods()):
        lines = fact.read(col(PERIOD) == lit(period).cast("date"))
        if (
            high_water_mark := lines.agg(unix_micros(F.max("order_datetime"))).first()[
                0
            ]
        ) is not None:
            return high_water_mark
    return int(DEFAULT_HIGH_WATER_MARK.timestamp()) * MICROS_PER_SECOND


def upsert_sales(
    warehouse: Warehouse, numbered_lines: DataFrame, batch: str
) -> Release:
    """Upsert lines, regardless of order timestamp, into a fact table with unique line keys.

    The batch is deduplicated by line key, keeping the line with the highest quantity, then the highest
    order id, then the lowest `line_no`. The remaining duplicates are quarantined and tagged with `batch`.
    """
    FCT_SALES.check_columns(numbered_lines.drop("line_no"))
    priority = struct(
        "quantity", "sales_order_id", (-col("line_no")).alias("negated_line_no")
    )
    with (
        temporary(numbered_lines, "offered-lines", COMPACT) as incoming_lines,
        temporary(
            contested_keys(incoming_lines, LINE_KEY, priority), "contested-keys"
        ) as duplicate_keys,
    ):
        deduplicated, duplicates = split_duplicates(
            incoming_lines, duplicate_keys, LINE_KEY, priority
        )
        release, _ = run_concurrently(
            warehouse.spark,
            [
                partial(_merge_lines, warehouse, deduplicated.drop("line_no")),
                partial(_quarantine_lines, warehouse, duplicates, batch),
            ],
        )
    return release


def run_scheduled_load(
    warehouse: Warehouse, lines: DataFrame, run_at: datetime
) -> Release:
    """Run the incremental load for a scheduled time unless it has already run, and return the run log.

    Run metrics are stored with the fact table's release, so if a run fails after publishing
    but before logging, the next run backfills its log entry.
    """
    run_at = as_utc(run_at)
    run_log = _log_latest_run(warehouse)
    if (
        "run_at" in run_log.notes
        and datetime.fromisoformat(run_log.notes["run_at"]) >= run_at
    ):
        return run_log
    load_sales(warehouse, lines, notes={"run_at": run_at.isoformat()})
    return _log_latest_run(warehouse)


def _log_latest_run(warehouse: Warehouse) -> Release:
    table = warehouse.table(SALES_LOAD_LOG)
    run_log = table.latest_or_empty()
    fact = warehouse.table(FCT_SALES).latest()
    run_at = fact and fact.notes.get("run_at")
    if not run_at or run_at == run_log.notes.get("run_at"):
        return run_log
    entry = fact.read().agg(
        timestamp_literal(datetime.fromisoformat(run_at)).alias("run_at"),
        timestamp_micros(lit(fact.notes.get("watermark"))).alias("watermark"),
        coalesce(lit(fact.notes.get("selected_rows")), F.count("*")).alias(
            "selected_lines"
        ),
        lit(fact.notes.get("replaced_rows", 0)).cast("bigint").alias("replaced_lines"),
        F.count("*").alias("stored_lines"),
        F.sum("line_revenue").alias("stored_revenue"),
    )
    return table.append(run_log, entry, {"run_at": run_at})


def _merge_lines(warehouse: Warehouse, lines: DataFrame) -> Release:
    table = warehouse.table(FCT_SALES)
    base = table.latest()
    return (
        merge(table, base, table.stage(base, lines), LINE_KEY)
        if base
        else table.replace(lines)
    )


def _quarantine_lines(warehouse: Warehouse, surplus: DataFrame, batch: str) -> None:
    """Append duplicate lines that aren't already quarantined, so that replaying a batch is idempotent."""
    table = warehouse.table(QUARANTINED_LINES)
    previous_release = table.latest_or_empty()
    existing = previous_release.read()
    new_lines = surplus.join(
        existing,
        [surplus[name].eqNullSafe(existing[name]) for name in surplus.columns],
        "left_anti",
    )
    table.append(previous_release, new_lines.withColumn("batch", lit(batch)))


def _report_duplicate_keys(
    warehouse: Warehouse, base: Release | None, lines: DataFrame
) -> None:
    """Record the duplicate keys of the load that builds on `base`, replacing any from a failed attempt at it."""
    table = warehouse.table(DUPLICATE_LINE_KEYS)
    notes = {"fact_release": base.number + 1 if base else 1}
    previous_release = table.latest_or_empty()
    release_col = lit(notes["fact_release"]).alias("fact_release")
    staged = table.stage(
        previous_release, find_duplicate_keys(lines, LINE_KEY).select(release_col, "*")
    )
    if previous_release.notes.get("fact_release") == notes["fact_release"]:
        merge(
            table,
            previous_release,
            staged,
            "fact_release",
            retiring=warehouse.spark.range(1).select(release_col),
            notes=notes,
        )
    else:
        table.extend(previous_release, staged, notes)
