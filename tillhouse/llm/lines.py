"""Line-level deduplication across documents.

Finding duplicates shuffles only hashes and positions. A single join attaches the positions to drop to the texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    countDistinct,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
)

from tillhouse.llm.columns import (
    WHITE_SPACE,
    ascii_lower,
    document_key,
    sanitize_text,
    join_results,
)
from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import materialize, temporary


def dedup_lines(
    docs: DataFrame,
    *,
    min_documents: int = 2,
    min_length: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that occur under at least `min_documents` distinct ids, and add `n_lines` and `n_dropped`.

    Lines are compared after trimming whitespace and lowercasing A-Z. Lines shorter than `min_length` code
    points are always kept, and the document with the smallest id containing a line keeps all its occurrences.

    Every row is returned, even if all its lines are removed. A null text counts as one empty line and stays null.
    Rows that share an id count as one document. A row with a null id has duplicate lines removed, but never
    counts towards `min_documents` or retains them. Texts of any length are processed in full, and empty input
    returns no rows. Other columns pass through unless their names collide with an output column.
    """
    text = sanitize_text(text_column)
    join_key = document_key(id_column, text)
    with temporary(
        explode_hashed_lines(
            docs.select(join_key.alias("doc"), text.alias("text")), min_length
        ),
        "lines",
    ) as lines_df:
        doc_counts_df = lines_df.groupBy("line").agg(
            countDistinct("doc.id").alias("holders"), F.min("doc.id").alias("first")
        )
        with temporary(
            doc_counts_df.where(col("holders") >= min_documents).drop("holders"),
            "shared-lines",
        ) as shared_lines_df:
            duplicates_df = materialize(
                find_duplicate_lines(lines_df, shared_lines_df, ["line"]),
                "dropped-lines",
            )

    def build_output_columns(duplicates: Column) -> dict[str, Column]:
        return {
            "n_lines": size(split(text, "\n")).cast("long"),
            "n_dropped": coalesce(duplicates["lines"], lit(0)),
            text_column: remove_lines_at(text_column, duplicates["positions"]),
        }

    return join_results(docs, join_key, duplicates_df, build_output_columns)


def explode_hashed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Explode `text` into lines that meet `min_length`, each with its `position`, `chars` and 128-bit hash `line`."""
    other_columns = docs.drop("text").columns
    exploded_df = docs.select(
        *other_columns, posexplode(split("text", "\n")).alias("position", "raw")
    )
    stripped_df = exploded_df.withColumn("stripped", btrim("raw", lit(WHITE_SPACE)))
    return stripped_df.where(length("stripped") >= min_length).select(
        *other_columns,
        "position",
        length("raw").alias("chars"),
        unhex(md5(ascii_lower(col("stripped")))).alias("line"),
    )


def find_duplicate_lines(
    lines_df: DataFrame,
    shared_lines_df: DataFrame,
    join_keys: list[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the `positions` and count (`lines`) of shared lines per `doc`, except where its id is the line's `first`."""
    duplicates_df = lookup_join(lines_df, shared_lines_df, join_keys).where(
        ~col("doc.id").eqNullSafe(col("first"))
    )
    # Collect a set because duplicate rows repeat their positions. Its size is bounded by one document's line count.
    grouped_df = duplicates_df.groupBy("doc").agg(
        collect_set(struct("position", "chars")).alias("found"), *extra_aggs
    )
    return grouped_df.withColumns(
        {
            "positions": col("found.position"),
            "lines": size("found").cast("long"),
            "chars": aggregate(
                "found.chars", lit(0).cast("long"), lambda total, chars: total + chars
            ),
        }
    ).drop("found")


def remove_lines_at(text_column: str, positions: Column) -> Column:
    """Remove the lines at `positions` in linear time. The text is unchanged if `positions` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    # The one-element array binds the lines to a lambda variable, so the text is split once rather than per line.
    filtered_text = transform(
        array(split(sanitize_text(text_column), "\n")), join_remaining_lines
    )[0]
    return when(positions.isNull(), col(text_column)).otherwise(filtered_text)
