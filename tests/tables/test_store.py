import re
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, nullif

from tests.support.rows import at, bag, create_df
from tests.support.stops import fail_before_publish
from tests.support.work import get_query_plan, count_parquet_rows
from tillhouse.jobs.published import publish_candidates
from tillhouse.operators.latest import InvalidKeyError, require_unique
from tillhouse.operators.merge import fold, merge
from tillhouse.tables import (
    ContractViolation,
    Field,
    NotPublished,
    Partitioning,
    TableSpec,
    Warehouse,
)
from tillhouse.tables.catalog import register, register_table

VISITS = TableSpec(
    "visits",
    "The shop's visits.",
    (
        Field("id", "bigint", "The visit's key.", required=True),
        Field("seen_at", "timestamp", "When it began.", refers_to="calendar.moment"),
    ),
    primary_key=("id",),
    partitioning=Partitioning("seen_at", scattered=True),
)
NOTE_FIELD = Field("note", "string", "Anything.")


def visits(spark, *rows):
    return create_df(
        spark,
        "id bigint, seen_at timestamp",
        [(key, day and at(day)) for key, day in rows],
    )


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table(VISITS)
    table.replace(
        visits(
            spark, (1, "2025-01-31"), (2, "2025-02-01"), (3, "2025-03-15"), (4, None)
        )
    )
    return table


def test_data_and_metadata_load_from_warehouse_location(spark, warehouse, table):
    release = Warehouse(spark, warehouse.location).release("visits")
    assert release.spec == VISITS
    assert release.periods() == ["2025-01-01", "2025-02-01", "2025-03-01"]
    assert ids(release.read()) == [1, 2, 3, 4]
    assert (
        spark.read.parquet(*release.folders()).schema["id"].metadata["comment"]
        == "The visit's key."
    )


@pytest.mark.parametrize(
    ("spoil", "violation", "column"),
    [
        (lambda df: df.drop("seen_at"), "missing_column", "seen_at"),
        (lambda df: df.withColumn("note", lit("")), "extra_column", "note"),
        (lambda df: df.withColumn("id", col("id").cast("int")), "wrong_type", "id"),
        (lambda df: df.withColumn("id", nullif("id", lit(9))), "null_value", "id"),
    ],
)
def test_contract_violation_reports_column_and_writes_nothing(
    spark, table, spoil, violation, column
):
    files_before = set(Path(table.path).rglob("*"))
    with pytest.raises(ContractViolation, match=f"visits.{column}") as exc_info:
        table.replace(spoil(visits(spark, (8, None), (9, None))))
    assert exc_info.value.violation == violation
    assert set(Path(table.path).rglob("*")) == files_before


def test_rejected_candidate_does_not_block_others(spark, warehouse):
    valid_df = visits(spark, (1, None), (2, "2025-01-01"))
    candidates = {
        "sound": valid_df,
        "narrow": valid_df.drop("seen_at"),
        "unkeyed": visits(spark, (None, None)),
    }
    results_df = publish_candidates(
        warehouse, {name: (VISITS, df) for name, df in candidates.items()}
    )
    assert sorted(bag(results_df)) == [
        ("narrow", False, "missing_column", "seen_at", 0),
        ("sound", True, None, None, 2),
        ("unkeyed", False, "null_value", "id", 0),
    ]


def test_failed_write_or_audit_preserves_previous_release(spark, table):
    previous_release = table.latest()
    with fail_before_publish("visits"):
        table.replace(visits(spark, (9, None)))
    with pytest.raises(InvalidKeyError):
        table.replace(
            visits(spark, (9, None), (9, None)),
            audit=lambda df: require_unique(df, "id"),
        )
    assert table.latest() == previous_release
    assert ids(table.latest().read()) == [1, 2, 3, 4]


def test_replacing_table_from_itself_preserves_reader_snapshot(table):
    snapshot_df = table.latest().read()
    assert ids(table.replace(snapshot_df.where("id > 2")).read()) == [3, 4]
    assert ids(snapshot_df) == [1, 2, 3, 4]


def test_conflicting_write_is_rejected(spark, table):
    base = table.latest()
    table.append(base, visits(spark, (5, None)))
    with pytest.raises(FileExistsError):
        table.append(base, visits(spark, (6, None)))
    assert ids(table.latest().read()) == [1, 2, 3, 4, 5]


def test_schema_evolution_without_rewrite_only_allows_new_nullable_columns(
    spark, warehouse, table
):
    base = table.latest()
    with_note_df = visits(spark, (5, None)).withColumn("note", lit("new"))
    for spec in (
        VISITS.adding(replace(NOTE_FIELD, required=True)),
        replace(VISITS, fields=(VISITS.fields[0], NOTE_FIELD)),
    ):
        with pytest.raises(ContractViolation):
            warehouse.table(spec).append(base, with_note_df.select(spec.columns))
    evolved = warehouse.table(VISITS.adding(NOTE_FIELD)).append(base, with_note_df)
    assert set(base.folders()) < set(evolved.folders())
    assert bag(evolved.read(), "note") == Counter({(None,): 4, ("new",): 1})


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_merge_upserts_rows_without_rewriting_files(request, session, warehouse, table):
    spark = request.getfixturevalue(session)
    table = Warehouse(spark, warehouse.location).table(VISITS)
    base = table.append(table.latest(), visits(spark, (5, None)))
    updates_df = visits(
        spark,
        (1, "2025-03-01"),
        (4, "2025-04-01"),
        (4, "2025-04-02"),
        (6, "2025-02-02"),
    )
    merged = merge(table, base, table.stage(base, updates_df), "id")

    expected = bag(updates_df) + bag(
        visits(spark, (2, "2025-02-01"), (3, "2025-03-15"), (5, None))
    )
    assert bag(merged.read()) == expected
    assert merged.folders()[:-1] == base.folders()
    assert count_parquet_rows(f"{table.path}/data") == 5 + 4
    assert bag(merged.retired(), "id", "day") == Counter(
        [(1, date(2025, 1, 31)), (4, None)]
    )
    assert merged.notes["replaced_rows"] == 2

    remerged = merge(table, merged, table.stage(merged, updates_df), "id")
    assert bag(remerged.read()) == expected
    assert remerged.notes["replaced_rows"] == 4


def test_merge_requires_declared_key(spark, table):
    base = table.latest()
    with pytest.raises(ValueError, match="merged by id"):
        merge(table, base, table.stage(base, visits(spark, (1, None))), "seen_at")


def test_fold_compacts_appends_and_merges_into_one_directory(spark, table):
    for key in (5, 6, 7):
        base = table.append(table.latest(), visits(spark, (key, None)))
    merged = merge(
        table,
        base,
        table.stage(base, visits(spark, (1, None), (6, "2025-05-05"))),
        "id",
        notes={"run": 7},
    )
    compacted = fold(table)
    assert compacted.is_plain and not merged.is_plain
    assert bag(compacted.read()) == bag(merged.read())
    assert ids(compacted.read()) == [1, 2, 3, 4, 5, 6, 7]
    assert compacted.notes == merged.notes
    assert fold(table) == compacted


@pytest.mark.parametrize(
    ("since", "until", "expected"),
    [
        (None, None, [1, 2, 3, 4]),
        (date(2025, 2, 1), date(2025, 3, 1), [2]),
        (date(2025, 1, 31), date(2025, 2, 2), [1, 2]),
        (date(2024, 1, 1), None, [1, 2, 3]),
        (None, date(2025, 1, 1), []),
    ],
)
def test_date_range_read_prunes_partitions(table, since, until, expected):
    df = table.latest().read_between(since, until)
    assert ids(df) == expected
    assert bool(re.search(r"PartitionFilters: .*period", get_query_plan(df))) == bool(
        since or until
    )


def test_expired_paths_are_unreferenced_by_retained_releases(spark, warehouse, table):
    base = table.latest()
    merged = merge(
        table, base, table.stage(base, visits(spark, (1, "2025-01-02"))), "id"
    )
    release_paths = [
        f"{table.path}/releases/000000000{number}.json" for number in (1, 2)
    ]
    assert warehouse.expired_paths("visits", releases_to_keep=1) == release_paths[:1]
    fold(table)
    assert warehouse.expired_paths("visits", releases_to_keep=2) == release_paths[:1]
    retired_path = f"{table.path}/retired/{merged.retirements[0]}"
    assert warehouse.expired_paths("visits", releases_to_keep=1) == [
        *release_paths,
        *sorted(merged.folders()),
        retired_path,
    ]


def test_latest_returns_most_recent_of_many_releases(table):
    for number in range(2, 31):
        table.annotate(table.latest(), {"number": number})
    assert table.latest().notes == {"number": 30}


def test_reading_unpublished_table_raises(warehouse):
    assert warehouse.names() == []
    with pytest.raises(NotPublished, match="visits"):
        warehouse.read("visits")


def test_catalog_view_exposes_registered_release_and_metadata(spark, warehouse, table):
    view = register(table.latest(), "store_test")
    assert bag(spark.table(view).drop("period")) == bag(table.latest().read())
    assert re.search(
        r"PartitionFilters: .*period",
        get_query_plan(spark.table(view).where("period = '2025-02-01'")),
    )
    assert spark.catalog.getTable(view).description == "The shop's visits."
    descriptions = [column.description for column in spark.catalog.listColumns(view)]
    assert (
        descriptions[:-1] == ["The visit's key.", "When it began."] and descriptions[-1]
    )
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {view}").collect())
    assert (
        properties.items()
        >= {"primary_key": "id", "refers_to.seen_at": "calendar.moment"}.items()
    )

    replaced = table.replace(visits(spark, (9, "2025-01-01")))
    assert ids(spark.table(view)) == [1, 2, 3, 4]
    assert ids(spark.table(register(replaced, "store_test"))) == [9]

    with_note_df = visits(spark, (10, None)).withColumn("note", lit("new"))
    register(
        warehouse.table(VISITS.adding(NOTE_FIELD)).append(replaced, with_note_df),
        "store_test",
    )
    assert bag(spark.table(view), "id", "note") == Counter([(9, None), (10, "new")])
    assert spark.table(register(table.replace(visits(spark)), "store_test")).isEmpty()


def test_plain_release_registers_as_table_and_merged_release_as_view(spark, table):
    table_name = register_table(table.latest(), "plain_test")
    assert spark.catalog.getTable(table_name).tableType == "EXTERNAL"
    assert ids(
        spark.table(table_name).where("period IS NULL OR period < '2025-03-01'")
    ) == [1, 2, 4]

    for day in ("2025-06-01", "2025-07-01"):
        merged = merge(
            table,
            table.latest(),
            table.stage(table.latest(), visits(spark, (1, day))),
            "id",
        )
    with pytest.raises(ValueError, match="fold it first"):
        register_table(merged, "plain_test")
    assert bag(spark.table(register(merged, "plain_test")).drop("period")) == bag(
        merged.read()
    )
    assert bag(
        spark.table(register_table(fold(table), "plain_test")).drop("period")
    ) == bag(merged.read())


def test_register_table_does_not_overwrite_managed_table(spark, table):
    spark.sql("CREATE SCHEMA managed_test")
    spark.range(3).write.saveAsTable("managed_test.visits")
    with pytest.raises(ValueError, match="managed"):
        register_table(table.latest(), "managed_test")
    assert ids(spark.table("managed_test.visits")) == [0, 1, 2]
