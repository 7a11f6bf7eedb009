from collections import Counter

from pyspark.sql.functions import lit

from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support.rows import bag, collect_rows
from tillhouse.llm.lines import dedup_lines

SHARED_LINE = "Shared by several"


def test_keeps_duplicate_line_in_document_with_smallest_id(spark):
    rows = [
        (
            5,
            f"own line of five\n \t{SHARED_LINE.upper()}\r\nshort\n",
            "own line of five\nshort\n",
            4,
            1,
        ),
        (
            2,
            f"{SHARED_LINE}\nshort\n{SHARED_LINE}",
            f"{SHARED_LINE}\nshort\n{SHARED_LINE}",
            3,
            0,
        ),
        (9, f"{SHARED_LINE}\n{SHARED_LINE}", "", 2, 2),
        (3, "Élan Vital\n😀😀😀😀😀😀😀😀😀", "Élan Vital\n😀😀😀😀😀😀😀😀😀", 2, 0),
        (
            4,
            "élan vital\nÉlan VITAL\n😀😀😀😀😀😀😀😀😀",
            "élan vital\n😀😀😀😀😀😀😀😀😀",
            3,
            1,
        ),
        (6, None, None, 1, 0),
        (7, "", "", 1, 0),
    ]
    result = dedup_lines(documents(spark, [row[:2] for row in rows]))
    assert bag(result, "doc_id", "text", "n_lines", "n_dropped") == Counter(
        (row[0], *row[2:]) for row in rows
    )


def test_min_documents_threshold_counts_distinct_documents(spark):
    texts = [
        "in three texts\nin two texts",
        "in two texts\nin two texts\nin three texts",
        "in three texts",
    ]
    result = dedup_lines(documents(spark, enumerate(texts, 1)), min_documents=3)
    assert dict(collect_rows(result, "doc_id", "n_dropped")) == {1: 0, 2: 1, 3: 1}


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(large_spark):
    rows = [
        (1, SHARED_LINE),
        (1, SHARED_LINE),
        (2, f"{SHARED_LINE}\na"),
        (2, f"{SHARED_LINE}\na"),
        (2, f"b\n{SHARED_LINE}"),
        (None, SHARED_LINE),
    ]
    result = dedup_lines(
        with_conflicting_columns(documents(large_spark, rows)).withColumn(
            "n_dropped", lit("old")
        )
    )
    assert bag(result, "doc_id", "text", "n_dropped") == Counter(
        [
            (1, SHARED_LINE, 0),
            (1, SHARED_LINE, 0),
            (2, "a", 1),
            (2, "a", 1),
            (2, "b", 1),
            (None, "", 1),
        ]
    )
    assert preserves_conflicting_columns(result.toArrow())


def test_handles_skewed_line_frequency_and_very_long_documents(large_spark):
    lines = [f"line number {n}" for n in range(100_000)]
    rows = [
        (0, "\n".join(lines[::2])),
        (1, "\n".join(lines)),
        *[(n, f"{SHARED_LINE}\n{n}") for n in range(2, 3_000)],
    ]
    texts = dict(
        collect_rows(dedup_lines(documents(large_spark, rows)), "doc_id", "text")
    )
    assert texts == dict(rows[:3]) | {1: "\n".join(lines[1::2])} | {
        n: str(n) for n in range(3, 3_000)
    }
