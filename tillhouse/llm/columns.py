"""Column expressions for text, and helpers for adding result columns to a DataFrame with any schema.

Temporary columns never collide with the caller's. A result column replaces an input column of the same name.
"""

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_count,
    translate,
    when,
    xxhash64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving other characters unchanged. Pure ASCII text uses Spark's much faster `lower`."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def document_key(id_column: str, *content: Column) -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. It sorts by id, nulls last."""
    doc_id = col(id_column)
    return F.struct(
        doc_id.isNull().alias("anonymous"),
        doc_id.alias("id"),
        xxhash64(*content).alias("digest"),
    )


def null_safe_key(column: str) -> Column:
    """Wrap the column in a struct to make a null-safe join key."""
    return F.struct(col(column).cast("string").alias("name"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` to `df` as a top-level column."""
    temp_column = unique_column_name(df, "result")
    struct_df = df.withColumn(temp_column, struct)
    return struct_df.withColumns(
        {
            field: col(temp_column)[field]
            for field in struct_df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def join_results(
    docs: DataFrame,
    key: Column,
    results: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `docs` to `results` on `key == results.doc` and add the columns from `derive_columns`.

    `derive_columns` receives the matching result row as a struct, which is null if there is no match.
    Results grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    key_column = unique_column_name(docs, "doc")
    result_column = unique_column_name(docs, "found")
    keyed = results.select(
        col("doc").alias(key_column),
        F.struct(*results.drop("doc").columns).alias(result_column),
    )
    joined = docs.withColumn(key_column, key).join(
        keyed.hint("shuffle_hash"), key_column, "left"
    )
    return joined.withColumns(dict(derive_columns(col(result_column)))).drop(
        key_column, result_column
    )
