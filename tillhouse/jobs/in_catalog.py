"""Build all domains from catalog source tables and register the results as documented views and tables."""

import inspect
from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.frames import union_all
from tillhouse.jobs.build import Domain, Inputs, BuildContext, build, store_whole
from tillhouse.jobs.domains import CONSUMERS, PLATFORM, STAGING
from tillhouse.jobs.published import InternalTableError
from tillhouse.plans.finance import FCT_DAILY_REVENUE
from tillhouse.session import run_concurrently
from tillhouse.sources import Sources
from tillhouse.sources.schemas import CORE_SOURCES, SYNCED_AT
from tillhouse.tables import NotPublished, Warehouse
from tillhouse.tables.catalog import (
    get_table_properties,
    register,
    register_table,
    register_view,
)
from tillhouse.tables.store import PERIOD


class MissingSourceError(ValueError):
    """Raised when a required raw table is missing from the catalog."""


class PublishedCatalogReader:
    """Reader for the public tables that a producer has registered in a catalog schema."""

    def __init__(self, spark: SparkSession, schema: str):
        self.spark = spark
        self.schema = schema

    def read(self, name: str) -> DataFrame:
        """Read a public table."""
        self._properties(name)
        return self.spark.table(f"{self.schema}.{name}").drop(PERIOD)

    def states(self, names: Iterable[str]) -> dict[str, object]:
        """Return a version token for each table that changes with every release."""
        return {name: self._properties(name) for name in names}

    def _properties(self, name: str) -> dict[str, str]:
        if not self.spark.catalog.tableExists(f"{self.schema}.{name}"):
            raise NotPublished(
                f"{name} has not been published in {self.schema}; run its build first."
            )
        properties = get_table_properties(self.spark, f"{self.schema}.{name}")
        if properties.get("public") != "true":
            raise InternalTableError(
                f"{name} is internal to {self.schema}; other domains can't read it."
            )
        return {key: properties[key] for key in ("stored_in", "release")}


def register_sources(sources: Sources, schema: str) -> None:
    """Register the six raw tables of a directory as external tables in `schema`, skipping any that already exist."""
    catalog = sources.spark.catalog
    sources.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for name in CORE_SOURCES:
        if not catalog.tableExists(f"{schema}.{name}"):
            catalog.createTable(
                f"{schema}.{name}",
                sources.path(name),
                "parquet",
                sources.read(name).schema,
            )


def build_in_catalog(
    warehouse: Warehouse,
    source_schema: str,
    target_schemas: Mapping[str, str],
    run_at: datetime,
    catalog: str = "spark_catalog",
) -> None:
    """Build and test each domain, then register it in the schema that `target_schemas` maps its name to.

    Data files are stored in `warehouse`. Staging models become views over the sources. Each table is registered as
    a plain external table, or as a view while it has uncompacted merges.
    """
    spark = warehouse.spark
    sources = Sources(spark, f"{catalog}.{source_schema}", in_catalog=True)
    if missing := [
        name
        for name in CORE_SOURCES
        if not spark.catalog.tableExists(f"{sources.location}.{name}")
    ]:
        raise MissingSourceError(
            f"{sources.location} lacks the source tables {', '.join(missing)}."
        )
    for name in CORE_SOURCES:
        spark.catalog.refreshTable(f"{sources.location}.{name}")
    schemas = {
        domain.name: f"{catalog}.{target_schemas[domain.name]}"
        for domain in (PLATFORM, *CONSUMERS)
    }

    def build_and_register(domain: Domain, inputs: Inputs) -> None:
        for release in build(
            domain, BuildContext(inputs, warehouse.area(domain.name), run_at)
        ).releases.values():
            (register_table if release.is_plain else register)(
                release, schemas[domain.name]
            )

    build_and_register(PLATFORM, sources)
    for view in STAGING:
        df = PLATFORM.relations(sources)(view.name)
        comments = {
            df.columns[0]: "The key of the source row.",
            SYNCED_AT: "When the row was loaded.",
        }
        register_view(
            df,
            schemas[PLATFORM.name],
            view.name,
            inspect.getdoc(view.derive).splitlines()[0],
            comments,
        )

    # The catalog doesn't track which dates of a table have changed, so daily revenue is fully recomputed.
    consumers = [
        domain.changing(FCT_DAILY_REVENUE.name, store=store_whole)
        for domain in CONSUMERS
    ]
    reader = PublishedCatalogReader(spark, schemas[PLATFORM.name])
    run_concurrently(
        spark, [partial(build_and_register, domain, reader) for domain in consumers]
    )


def describe_schema(spark: SparkSession, schema: str) -> DataFrame:
    """Summarize each view and table in a schema: row count, non-partition column count and comments."""

    def describe_relation(
        name: str, table_type: str, description: str | None
    ) -> DataFrame:
        df = spark.table(f"{schema}.{name}").drop(PERIOD)
        return df.agg(
            lit(name).alias("relation_name"),
            lit("view" if table_type == "VIEW" else "table").alias("relation_type"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            lit(sum(bool(field.metadata.get("comment")) for field in df.schema)).alias(
                "described_columns"
            ),
            lit(description).cast("string").alias("description"),
        )

    tables = [
        table for table in spark.catalog.listTables(schema) if not table.isTemporary
    ]
    return union_all(
        describe_relation(table.name, table.tableType, table.description)
        for table in tables
    )
