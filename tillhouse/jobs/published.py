"""Read, publish and document the tables that one domain exposes to the others."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.frames import create_literal_df
from tillhouse.session import run_concurrently
from tillhouse.tables import ContractViolation, Release, TableSpec, Warehouse


class InternalTableError(PermissionError):
    """Raised when a domain requests another domain's non-public table."""


class Published:
    """Reader for a producer's public tables. Each table is pinned to the release first read."""

    def __init__(
        self, producer: Warehouse, stand_ins: Mapping[str, Release] | None = None
    ):
        self.producer = producer
        self._releases = dict(stand_ins or {})

    def release(self, name: str) -> Release:
        """Return the pinned release of a public table. Raises `NotPublished` if the producer hasn't built it yet."""
        release = self._releases.get(name) or self._releases.setdefault(
            name, self.producer.release(name)
        )
        if not release.spec.public:
            raise InternalTableError(
                f"{name} is internal to {self.producer.location}; other domains can't read it."
            )
        return release

    def read(self, name: str) -> DataFrame:
        """Read a public table."""
        return self.release(name).read()

    def states(self, names: Iterable[str]) -> dict[str, object]:
        """Return a version token for each table that changes whenever its files do."""
        return {name: self.release(name).version for name in names}


def publish_candidates(
    warehouse: Warehouse, candidates: Mapping[str, tuple[TableSpec, DataFrame]]
) -> DataFrame:
    """Publish each candidate that satisfies its contract to its own area, and return one result row per candidate.

    A contract violation doesn't block the other candidates. `stored_rows` is each target's row count afterwards.
    """

    def try_publish(name: str, spec: TableSpec, df: DataFrame) -> dict:
        table = warehouse.area(name).table(spec)
        try:
            table.replace(df)
            result = {"accepted": True}
        except ContractViolation as error:
            result = {
                "accepted": False,
                "violation": error.violation,
                "column_name": error.column,
            }
        release = table.latest()
        return {
            "candidate": name,
            **result,
            "stored_rows": release.read().count() if release else 0,
        }

    return create_literal_df(
        warehouse.spark,
        run_concurrently(
            warehouse.spark,
            [partial(try_publish, name, *args) for name, args in candidates.items()],
        ),
        "candidate string, accepted boolean, violation string, column_name string, stored_rows bigint",
    )


def describe_tables(warehouse: Warehouse, public_only: bool = True) -> DataFrame:
    """Return a data dictionary with one row per column, built from the contracts stored with the tables."""
    specs = [warehouse.release(name).spec for name in warehouse.names()]
    columns = [
        {
            "table_name": spec.name,
            "column_name": field.name,
            "ordinal": ordinal,
            "data_type": field.data_type,
            "is_primary_key": field.name in spec.primary_key,
            "is_required": field.required,
            "refers_to": field.refers_to,
            "description": field.description,
            "table_description": spec.description,
        }
        for spec in specs
        if spec.public or not public_only
        for ordinal, field in enumerate(spec.fields, start=1)
    ]
    return create_literal_df(
        warehouse.spark,
        columns,
        "table_name string, column_name string, ordinal int, data_type string, is_primary_key boolean, "
        "is_required boolean, refers_to string, description string, table_description string",
    )
