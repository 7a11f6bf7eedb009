"""Table contracts and atomic writes, so readers never see partial results."""

from tillhouse.tables.spec import ContractViolation, Field, Partitioning, TableSpec
from tillhouse.tables.store import (
    NotPublished,
    Release,
    StoredTable,
    Warehouse,
    Written,
)

__all__ = [
    "ContractViolation",
    "Field",
    "NotPublished",
    "Partitioning",
    "Release",
    "StoredTable",
    "TableSpec",
    "Warehouse",
    "Written",
]
