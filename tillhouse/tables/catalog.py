"""Register stored tables and staging models in the session catalog for SQL users and dashboards.

Descriptions and declared keys become comments and table properties. All operations are metadata-only.
Partitioned tables also expose the `period` partition column, which enables partition pruning.
"""

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.tables.spec import TableSpec, sql_text
from tillhouse.tables.store import PERIOD, WRITE, Release

PERIOD_COMMENT = "The first date of the calendar period that the row is stored under."


def register(release: Release, schema: str) -> str:
    """Create or replace the view `<schema>.<table>` over any release and return its name.

    The view selects the release's directories from an external table that covers all writes. Replacing a
    view is atomic, so SQL readers never see a partial load.
    """
    spark, spec = release.spark, release.spec
    view = _drop_conflicting_entry(spark, schema, spec.name, keeping="VIEW")
    # Each schema version has its own external table, so a contract change needs no migration.
    external_table = f"{view}__files_{hashlib.sha256(repr((release.path, spec.types)).encode()).hexdigest()[:8]}"
    _create_external_table(
        release, external_table, f"{release.path}/data", {WRITE: "string"}
    )

    comments = {field.name: field.description for field in spec.fields} | dict.fromkeys(
        _get_partition_column_ddl(spec), PERIOD_COMMENT
    )
    from_clause = f"{external_table} AS stored"
    if release.retirements:
        join_condition = " AND ".join(
            f"stored.`{name}` <=> retired.`{name}`"
            for name in (WRITE, *spec.merge_keys)
        )
        tombstone_glob = f"{release.path}/retired/{{{','.join(release.retirements)}}}"
        from_clause += (
            f" ANTI JOIN parquet.`{tombstone_glob}` AS retired ON {join_condition}"
        )
    write_filter = (
        f"{WRITE} IN ({', '.join(map(sql_text, release.writes))})"
        if release.writes
        else "false"
    )
    query = f"SELECT * EXCEPT ({WRITE}) FROM {from_clause} WHERE {write_filter}"
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} ({_format_column_comments(comments)}) {_build_metadata_clauses(release)} AS {query}"
    )
    return view


def register_table(release: Release, schema: str) -> str:
    """Register a release as the external Parquet table `<schema>.<table>`, readable by any engine.

    Requires `release.is_plain`, so a table that has been merged into must be compacted first.
    """
    if not release.is_plain:
        raise ValueError(
            f"{release.path} has been merged into; fold it first, or register a view of it."
        )
    table = _drop_conflicting_entry(release.spark, schema, release.spec.name)
    (location,) = release.folders() or [f"{release.path}/empty"]
    _create_external_table(
        release, table, location, {}, _build_metadata_clauses(release)
    )
    return table


def register_view(
    df: DataFrame, schema: str, name: str, description: str, comments: Mapping[str, str]
) -> str:
    """Register a DataFrame as a persistent view. Its plan must be a projection over a filter on one catalog table."""
    plan = df._jdf.queryExecution().analyzed()
    if plan.nodeName() != "Project" or plan.child().nodeName() != "Filter":
        raise ValueError(
            f"{name} must be a selection from the filtered rows of one table to become a view."
        )
    select_list = ", ".join(
        plan.projectList().apply(index).sql() for index in range(len(df.columns))
    )
    source = plan.child().child().identifier().toString()
    condition = plan.child().condition().sql()

    view = _drop_conflicting_entry(df.sparkSession, schema, name, keeping="VIEW")
    columns_ddl = _format_column_comments(
        {column: comments.get(column, "") for column in df.columns}
    )
    df.sparkSession.sql(
        f"CREATE OR REPLACE VIEW {view} ({columns_ddl}) COMMENT {sql_text(description)} "
        f"AS SELECT {select_list} FROM {source} WHERE {condition}"
    )
    return view


def get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a registered table's properties, including its keys, `public` flag and storage location."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def _drop_conflicting_entry(
    spark: SparkSession, schema: str, table: str, keeping: str | None = None
) -> str:
    """Drop the existing catalog entry unless its type is `keeping`, and return the qualified name.

    Creates the schema if needed. Raises for a managed table, since dropping it would delete its data.
    """
    qualified_name = f"{schema}.{table}"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    table_type = (
        spark.catalog.getTable(qualified_name).tableType
        if spark.catalog.tableExists(qualified_name)
        else keeping
    )
    if table_type == "MANAGED":
        raise ValueError(f"{qualified_name} is a managed table; choose another schema.")
    if table_type != keeping:
        spark.sql(
            f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {qualified_name}"
        )
    return qualified_name


def _create_external_table(
    release: Release,
    name: str,
    location: str,
    parent_partitions: Mapping[str, str],
    clauses: str = "",
) -> None:
    partitions = {**parent_partitions, **_get_partition_column_ddl(release.spec)}
    columns_ddl = ", ".join(
        [
            release.spec.ddl,
            *[f"{column} {data_type}" for column, data_type in partitions.items()],
        ]
    )
    partition_clause = f"PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
    release.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet {partition_clause} {clauses} LOCATION {sql_text(location)}"
    )
    if partitions and release.writes:
        release.spark.catalog.recoverPartitions(name)


def _get_partition_column_ddl(spec: TableSpec) -> dict[str, str]:
    return (
        {PERIOD: f"date COMMENT {sql_text(PERIOD_COMMENT)}"}
        if spec.partitioning
        else {}
    )


def _format_column_comments(comments: Mapping[str, str]) -> str:
    return ", ".join(
        f"`{column}` COMMENT {sql_text(comment)}"
        for column, comment in comments.items()
    )


def _build_metadata_clauses(release: Release) -> str:
    spec = release.spec
    properties = {
        "primary_key": ",".join(spec.primary_key),
        **{
            f"refers_to.{field.name}": field.refers_to
            for field in spec.fields
            if field.refers_to
        },
        "public": str(spec.public).lower(),
        "stored_in": release.path,
        "release": str(release.number),
    }
    properties_ddl = ", ".join(
        f"{sql_text(name)} = {sql_text(value)}" for name, value in properties.items()
    )
    return f"COMMENT {sql_text(spec.description)} TBLPROPERTIES ({properties_ddl})"
