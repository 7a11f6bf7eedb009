"""Entry points for building a single domain, or all three in dependency order."""

from collections import Counter
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros

from tillhouse.frames import create_literal_df
from tillhouse.functions.time import as_utc
from tillhouse.jobs.build import Domain, Outcome, BuildContext, build, find_stale_tables
from tillhouse.jobs.domains import CONSUMERS, PLATFORM, STAGING
from tillhouse.jobs.published import Published
from tillhouse.quality.freshness import SOURCE_FRESHNESS, freshness
from tillhouse.scratch import short_lived
from tillhouse.session import run_concurrently
from tillhouse.sources import Sources
from tillhouse.sources.schemas import CHANGE_LOGS
from tillhouse.tables import Release, Warehouse

REVENUE_COLUMNS = ("line_revenue", "total_revenue")


def build_platform(
    sources: Sources,
    target: Warehouse,
    run_at: datetime,
    full_refresh: bool = False,
    domain: Domain = PLATFORM,
) -> Outcome:
    """Build the staging views, marts and snapshot from the raw sources, and write test and freshness reports."""
    listings = sources.listings(domain.outside_inputs)
    unchanged = {} if full_refresh else _get_unchanged_source_states(target, listings)
    cdc_inputs = tuple(CHANGE_LOGS) if sources.with_changes else ()
    result = build(
        domain,
        BuildContext(
            sources.knowing(unchanged),
            target,
            run_at,
            full_refresh,
            costly_inputs=cdc_inputs,
        ),
    )
    get_relation = domain.relations(sources)
    for view in STAGING:
        if set(view.inputs) <= result.input_states.keys():
            get_relation(view.name).createOrReplaceTempView(view.name)
    _write_freshness_report(target, result.input_states, listings, run_at)
    return result


def build_consumer(
    domain: Domain,
    producer: Warehouse,
    target: Warehouse,
    run_at: datetime,
    full_refresh: bool = False,
    shared_releases: Mapping[str, Release] | None = None,
) -> Outcome:
    """Build and test the marketing or finance marts using only the producer's published tables.

    `shared_releases` holds releases of those tables that the caller has opened for reuse across builds.
    """
    return build(
        domain,
        BuildContext(
            Published(producer, shared_releases), target, run_at, full_refresh
        ),
    )


@short_lived()
def run_production(
    sources: Sources,
    warehouse: Warehouse,
    run_at: datetime,
    full_refresh: bool = False,
    platform: Domain = PLATFORM,
) -> dict[str, Outcome]:
    """Build the platform and then its consumers, each in its own area. Rerun to resume after an interruption."""
    producer = warehouse.area(platform.name)
    upstream = build_platform(sources, producer, run_at, full_refresh, platform)

    # Resolve each table's merge-on-read state once and share it across all stale marts.
    versions, reader_counts = {
        name: release.version for name, release in upstream.releases.items()
    }, Counter()
    for domain in CONSUMERS:
        context = BuildContext(
            Published(producer), warehouse.area(domain.name), run_at, full_refresh
        )
        reader_counts += domain.readers(find_stale_tables(domain, context, versions))
    shared = {
        name: release.for_many_reads()
        for name, release in upstream.releases.items()
        if reader_counts[name] > 1
    }

    def run_consumer(domain: Domain) -> tuple[str, Outcome]:
        return domain.name, build_consumer(
            domain, producer, warehouse.area(domain.name), run_at, full_refresh, shared
        )

    consumer_results = run_concurrently(
        sources.spark, [partial(run_consumer, domain) for domain in CONSUMERS]
    )
    return {platform.name: upstream, **dict(consumer_results)}


def totals(release: Release) -> DataFrame:
    """Return one row with a stored table's name, `row_count` and `revenue` (null if it has none)."""
    return release.read().agg(
        lit(release.spec.name).alias("table_name"),
        count("*").alias("row_count"),
        F.sum(get_revenue_column(release)).alias("revenue"),
    )


def get_revenue_column(release: Release) -> Column:
    """Return the table's revenue column, or a null literal if it has none."""
    return next(
        (col(name) for name in REVENUE_COLUMNS if name in release.spec.columns),
        lit(None),
    ).cast("double")


def _get_unchanged_source_states(
    target: Warehouse, listings: Mapping[str, str]
) -> dict[str, dict]:
    """Return the states recorded by the previous build for sources whose file listings are unchanged."""
    report = target.table(SOURCE_FRESHNESS).latest()
    previous = report.notes["listings"] if report else {}
    return {
        name: report.notes["loads"][name]
        for name, listing in listings.items()
        if previous.get(name) == listing
    }


def _write_freshness_report(
    target: Warehouse, loads: Mapping, listings: Mapping[str, str], checked_at: datetime
) -> None:
    """Write the source freshness report, reusing the load timestamps already collected by the build."""
    table = target.table(SOURCE_FRESHNESS)
    notes = {
        "checked_at": as_utc(checked_at).isoformat(),
        "loads": loads,
        "listings": listings,
    }
    if (report := table.latest()) is None or report.notes != notes:
        loads_df = create_literal_df(
            target.spark, loads.values(), "source_table string, max_loaded_at bigint"
        )
        loads_df = loads_df.withColumn(
            "max_loaded_at", timestamp_micros("max_loaded_at")
        )
        table.replace(freshness(loads_df, checked_at), notes)
