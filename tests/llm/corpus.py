"""Small test corpora and helpers. All texts are synthetic, including the malformed ones."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.rows import create_df
from tests.support.work import get_query_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  Ünïcode İstanbul ẞ 😀 no\xa0break wide\u3000gap\x1c\x85 end\n\n",
    "null\x00byte and <s> <|endoftext|> ▁mark",
    "汉字，没有空格。" * 40,
    "x" * 20_000,
]
# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "_doc",
    "_FOUND",
    "_result",
    "_ticket",
    "_range",
    "_copy",
    "line",
    "count",
    "a.b",
    "c`d",
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, source]) tuples. The source defaults to "web"."""
    return create_df(
        spark,
        "doc_id long, text string, source string",
        [(*row, "web")[:3] for row in rows],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def preserves_conflicting_columns(result: pa.Table) -> bool:
    return all(set(result[name].to_pylist()) == {name} for name in CONFLICTING_COLUMNS)


def count_text_shuffles(df: DataFrame) -> int:
    return sum(
        bool(re.search(r"\) Exchange\n.*(text|first)#", node))
        for node in get_query_plan(df).split("\n\n")
    )


def generate_zipf_text(rng: random.Random, length: int, vocabulary: int = 5_000) -> str:
    """Generate text with Zipf-like word frequencies, as in natural language."""
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(length))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def read_sample_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def save_documents(data_dir: Path, rows: Iterable[tuple]) -> str:
    """Write (doc_id, text, source) rows to the `documents` table and return its directory."""
    schema = pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "int64",
        }
    )
    records = [
        dict(
            zip(("doc_id", "text", "source"), row), n_chars=row[1] and len(row[1]) or 0
        )
        for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, schema), data_dir / "documents.parquet"
    )
    return str(data_dir)


def run_documents_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", read_sample_table(data_dir, "documents"))
        return pa.table(connection.sql(sql))
