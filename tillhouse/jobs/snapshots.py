"""SCD Type 2 history of customer segments and addresses, updated one snapshot run at a time."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tillhouse.functions.time import as_utc
from tillhouse.operators.history import (
    VALID_FROM,
    VALID_TO,
    merge_scd2_versions,
    changed_keys,
    create_initial_versions,
)
from tillhouse.operators.latest import InvalidKeyError, require_unique
from tillhouse.operators.merge import merge
from tillhouse.scratch import temporary
from tillhouse.sources import is_live
from tillhouse.sources.schemas import CUSTOMERS
from tillhouse.tables import Field, Partitioning, Release, StoredTable, TableSpec
from tillhouse.tables.store import PERIOD

log = logging.getLogger(__name__)

# A change to any of these columns opens a new version of the customer record.
TRACKED_COLUMNS = (
    "loyalty_segment",
    "street",
    "number",
    "unit",
    "city",
    "district",
    "region",
    "state",
    "postcode",
)

CUSTOMER_FIELDS = {
    name: Field(name, CUSTOMERS[name], description)
    for name, description in {
        "id": "The source row whose history this is.",
        "customer_id": "The customer's business key.",
        "customer_name": "The customer's name.",
        "loyalty_segment": "The loyalty segment that the source assigns.",
        "street": "The street of the address.",
        "number": "The house number.",
        "unit": "The flat or suite.",
        "city": "The city of the address.",
        "district": "The district of the address.",
        "region": "The region of the address.",
        "state": "The state of the address.",
        "postcode": "The postcode of the address.",
        "lat": "The latitude of the address.",
        "lon": "The longitude of the address.",
        "ship_to_address": "Where the customer's orders go, in free text.",
        "tax_code": "The customer's tax class.",
        "tax_id": "The customer's tax number.",
        "units_purchased": "Lifetime units by the source's own count.",
        "valid_from": "When the source says that the record became valid.",
        "valid_to": "When the source says that it stopped being valid.",
        "_synced_at": "When the record was loaded.",
        "_deleted": "The loader's soft-delete flag, never true here.",
    }.items()
}

# Partitioned by VALID_TO so that a run reads only the open versions and prunes the closed ones.
CUSTOMERS_SNAPSHOT = TableSpec(
    "customers_snapshot",
    "Each version of each customer record, with all values as they were when the version opened.",
    (
        *CUSTOMER_FIELDS.values(),
        Field(VALID_FROM, "timestamp", "The run that first saw this version."),
        Field(
            VALID_TO,
            "timestamp",
            "The first run that no longer saw it; null while it is open.",
        ),
    ),
    primary_key=("id", VALID_FROM),
    partitioning=Partitioning(VALID_TO),
)


def live_customers(raw: DataFrame) -> DataFrame:
    """Return the non-deleted records to snapshot, bypassing staging so that changes to it don't affect the history."""
    return raw.where(is_live()).selectExpr(
        *[f"CAST({name} AS {data_type})" for name, data_type in CUSTOMERS.items()]
    )


def take_snapshot(
    table: StoredTable,
    records: DataFrame,
    run_at: datetime,
    key: str = "id",
    tracked: Sequence[str] = TRACKED_COLUMNS,
    close_missing: bool = True,
    notes: Mapping | None = None,
) -> Release:
    """Apply one snapshot run to the SCD Type 2 history. This is a no-op unless `run_at` is after the last run.

    Only the key and the tracked columns are compared, and only changed records are written.
    """
    run_at = as_utc(run_at)
    base = table.latest()
    partitioning = (base or table).spec.partitioning
    if partitioning is None or partitioning.column != VALID_TO:
        raise ValueError(f"A snapshot must be partitioned by {VALID_TO}.")
    if base and datetime.fromisoformat(base.notes["run_at"]) >= run_at:
        log.warning(
            "%s already holds the run of %s; nothing to do for %s",
            table.path,
            base.notes["run_at"],
            run_at,
        )
        return base

    notes = {**(notes or {}), "run_at": run_at.isoformat()}
    if base is None:
        return table.replace(
            create_initial_versions(records, run_at),
            notes,
            audit=lambda df: require_unique(df, key),
        )

    is_open = col(PERIOD).isNull()
    open_versions = base.read(is_open)
    with temporary(
        changed_keys(open_versions, records, key, tracked, close_missing),
        "changed-records",
    ) as changes:
        first_change = changes.orderBy(desc("is_broken")).first()
        if first_change is None:
            return table.annotate(base, notes)
        if first_change.is_broken:
            raise InvalidKeyError(
                f"{key} must identify each row, but {first_change[key]!r} doesn't."
            )
        merge_inputs = [
            df.join(changes, df[key].eqNullSafe(changes[key]), "semi")
            for df in (open_versions, records)
        ]
        staged = table.stage(
            base,
            merge_scd2_versions(*merge_inputs, key, tracked, run_at, close_missing),
        )
    return merge(table, base, staged, key, only_where=is_open, notes=notes)
