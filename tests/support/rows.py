"""Helpers for building small DataFrames and raw tables. All test data is synthetic."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.schemas import SCHEMAS


def at(text: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


DEFAULT_SYNCED_AT = at("2025-06-30")


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def raw(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(_to_raw_arrow_table(table_name, rows))


def append_raw_file(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append one Parquet file to a raw table to simulate a load."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_raw_arrow_table(table_name, rows),
        table_dir / f"load-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def item(
    product_id: str | None,
    price: float | None = 1.0,
    qty: int | None = 1,
    name: str | None = None,
) -> dict:
    return {"id": product_id, "name": name, "price": price, "qty": qty}


def order(
    order_id: int, order_time: str | None, *items: dict | None, **columns
) -> dict:
    """Build a raw sales order. The order number defaults to 'N' followed by the id."""
    defaults = {
        "id": order_id,
        "order_number": f"N{order_id}",
        "order_datetime": order_time,
        "customer_id": "C1",
    }
    return {**defaults, "ordered_products": list(items), **columns}


def collect_rows(rows: DataFrame, *columns: str | Column) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, with timestamps in UTC."""
    table = (rows.select(*columns) if columns else rows).toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def bag(rows: DataFrame, *columns: str | Column) -> Counter:
    """Collect rows as a multiset, ignoring order but preserving duplicates."""
    return Counter(collect_rows(rows, *columns))


def evaluate(
    spark: SparkSession, data_type: str, values: Iterable, expression: Column
) -> list:
    """Evaluate an expression over a `value` column containing the given values."""
    input_df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(input_df, expression)]


def _to_raw_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in SCHEMAS[table_name].items()
    )
    return _to_arrow_table(
        schema, [{"_synced_at": DEFAULT_SYNCED_AT, **row} for row in rows]
    )


def _to_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)
