"""Table contracts: columns, types, not-null constraints, keys and descriptions."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import StructType

from tillhouse.functions.time import period_start, validate_grain, utc_date


class ContractViolation(ValueError):
    """Raised when data violates a contract: 'missing_column', 'extra_column', 'wrong_type' or 'null_value'."""

    def __init__(self, table: str, violation: str, column: str, detail: str):
        super().__init__(f"{table}.{column} {detail} ({violation})")
        self.table = table
        self.violation = violation
        self.column = column


@dataclass(frozen=True)
class Field:
    """A column definition. `required` is enforced; `refers_to` is an informational foreign key ('table.column')."""

    name: str
    data_type: str
    description: str = ""
    required: bool = False
    refers_to: str | None = None


@dataclass(frozen=True)
class Partitioning:
    """Partitioning by the calendar period of a timestamp column, with a separate partition for nulls.

    Set `scattered` if a single write spans many periods. Rows are then shuffled by period first, so
    tasks don't each write a small file to every partition.
    """

    column: str
    grain: str = "month"
    scattered: bool = False

    def __post_init__(self):
        validate_grain(self.grain)

    def period(self) -> Column:
        """Return the start date of each row's period, or null if its timestamp is null."""
        return period_start(utc_date(self.column), self.grain)


@dataclass(frozen=True)
class TableSpec:
    """A table contract. Keys are checked by data tests, not enforced on write. Only `public` tables may be
    read by other domains. A merge key must be a column in `primary_key` or `also_merged_by`.
    """

    name: str
    description: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ()
    public: bool = False
    partitioning: Partitioning | None = None
    also_merged_by: tuple[str, ...] = ()

    @classmethod
    def fitting(cls, name: str, description: str, df: DataFrame) -> TableSpec:
        """Infer the spec of an internal table from the schema of `df`."""
        return cls(
            name,
            description,
            tuple(Field(column, data_type) for column, data_type in df.dtypes),
        )

    @classmethod
    def from_dict(cls, data: dict) -> TableSpec:
        """Deserialize a spec from the output of `dataclasses.asdict`."""
        nested = {
            "fields": tuple(Field(**field) for field in data["fields"]),
            "primary_key": tuple(data["primary_key"]),
            "also_merged_by": tuple(data["also_merged_by"]),
            "partitioning": data["partitioning"]
            and Partitioning(**data["partitioning"]),
        }
        return cls(**(data | nested))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.data_type for field in self.fields}

    @property
    def merge_keys(self) -> tuple[str, ...]:
        """The merge key columns. Rows from one write that match on all of them are always replaced together."""
        return self.primary_key + self.also_merged_by

    @property
    def ddl(self) -> str:
        """The schema as a DDL string, with descriptions as column comments."""
        return ", ".join(
            f"`{f.name}` {f.data_type} COMMENT {sql_text(f.description)}"
            for f in self.fields
        )

    def field(self, name: str) -> Field:
        """Return the field with the given name."""
        return self.fields[self.columns.index(name)]

    def adding(self, *fields: Field) -> TableSpec:
        """Return a copy of this spec with `fields` appended."""
        return replace(self, fields=self.fields + fields)

    def check_columns(self, df: DataFrame) -> None:
        """Raise `ContractViolation` if column names or types differ from the spec. Reads no data."""
        actual_types = dict(df.dtypes)
        for name, expected_type in self.types.items():
            if name not in actual_types:
                raise ContractViolation(
                    self.name, "missing_column", name, "is declared but not offered"
                )
            if actual_types[name] != expected_type:
                detail = f"is declared as {expected_type} but offered as {actual_types[name]}"
                raise ContractViolation(self.name, "wrong_type", name, detail)
        for name in actual_types:
            if name not in self.types:
                raise ContractViolation(
                    self.name, "extra_column", name, "is offered but not declared"
                )

    def enforce(self, df: DataFrame) -> DataFrame:
        """Validate `df` and return it with the declared column order and comments.

        Mismatches raise `ContractViolation`; types are never cast. Required columns are scanned for nulls
        unless the DataFrame's schema already marks them non-nullable.
        """
        self.check_columns(df)
        columns_to_check = [
            f.name for f in self.fields if f.required and df.schema[f.name].nullable
        ]
        if columns_to_check:
            has_null = " OR ".join(f"`{name}` IS NULL" for name in columns_to_check)
            first_null_column = coalesce(
                *[when(col(name).isNull(), name) for name in columns_to_check]
            )
            invalid_column = df.where(has_null).agg(F.min(first_null_column)).first()[0]
            if invalid_column:
                raise ContractViolation(
                    self.name,
                    "null_value",
                    invalid_column,
                    "is required but holds a null",
                )
        return df.to(StructType.fromDDL(self.ddl))

    def check_extends(self, existing_spec: TableSpec) -> None:
        """Validate schema evolution: this spec may only add optional columns to `existing_spec`."""
        for name, data_type in existing_spec.types.items():
            if self.types.get(name) != data_type:
                violation = "wrong_type" if name in self.types else "missing_column"
                raise ContractViolation(
                    self.name,
                    violation,
                    name,
                    f"is stored as {data_type}; reload in full",
                )
        for field in self.fields:
            if field.required and field.name not in existing_spec.types:
                raise ContractViolation(
                    self.name, "null_value", field.name, "is null on all stored rows"
                )


def sql_text(text: str) -> str:
    """Quote and escape `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
