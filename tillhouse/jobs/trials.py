"""Trial builds of changed models, compared with production by totals or by primary key."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, min_by

from tillhouse.frames import union_all
from tillhouse.jobs.build import Domain, BuildContext, build
from tillhouse.jobs.domains import ALL_MODELS, CONSUMERS, PLATFORM
from tillhouse.jobs.production import get_revenue_column, totals
from tillhouse.jobs.published import Published
from tillhouse.operators.diff import diff_keys
from tillhouse.session import run_concurrently
from tillhouse.sources import Sources
from tillhouse.tables import Release, Warehouse


@dataclass(frozen=True)
class Trial:
    """The result of a trial build: one (production, candidate) release pair per rebuilt table."""

    pairs: Sequence[tuple[Release, Release]]

    def totals(self) -> DataFrame:
        """Return the candidate row count and the production and candidate revenue for each table."""
        release_totals = [
            totals(release).withColumn("is_candidate", lit(release is pair[1]))
            for pair in self.pairs
            for release in pair
        ]
        return (
            union_all(release_totals)
            .groupBy("table_name")
            .agg(
                max_by("row_count", "is_candidate").alias("row_count"),
                min_by("revenue", "is_candidate").alias("production_revenue"),
                max_by("revenue", "is_candidate").alias("candidate_revenue"),
            )
        )

    def differences(self) -> DataFrame:
        """Return the primary keys whose rows differ between production and candidate, even if totals match."""
        diff_tasks = [partial(_diff_releases, *pair) for pair in self.pairs]
        return union_all(run_concurrently(self.pairs[0][0].spark, diff_tasks))


def build_trial(
    changes: Mapping[str, Callable[..., DataFrame]],
    sources: Sources,
    production: Warehouse,
    trial: Warehouse,
    run_at: datetime,
    run_tests: bool = True,
) -> Trial:
    """Build the tables that depend on the changed models in a separate trial warehouse.

    `changes` maps model names to their new logic. Unaffected inputs are read from production, which
    is never written to.
    """
    unknown_models = changes.keys() - ALL_MODELS.models.keys()
    if unknown_models or not changes:
        raise ValueError(
            f"A trial needs changes to known models, not to {sorted(unknown_models)}."
        )
    if trial.location == production.location:
        raise ValueError("A trial must not be built in production's location.")

    def build_candidates(
        domain: Domain, inputs: Sources | Published, affected: set[str]
    ) -> Mapping[str, Release]:
        for name, derive in changes.items():
            domain = domain.changing(name, derive=derive)
        selected = domain.dependants(affected)
        context = BuildContext(
            inputs, trial.area(domain.name), run_at, full_refresh=True
        )
        return (
            build(domain.only(*selected, tested=run_tests), context).releases
            if selected
            else {}
        )

    platform_releases = build_candidates(PLATFORM, sources, set(changes))
    published = Published(production.area(PLATFORM.name), stand_ins=platform_releases)
    consumer_releases = run_concurrently(
        sources.spark,
        [
            partial(build_candidates, domain, published, {*changes, *platform_releases})
            for domain in CONSUMERS
        ],
    )
    return Trial(
        [
            (production.area(domain.name).release(name), candidate)
            for domain, candidates in zip(
                (PLATFORM, *CONSUMERS), (platform_releases, *consumer_releases)
            )
            for name, candidate in candidates.items()
        ]
    )


def _diff_releases(current: Release, candidate: Release) -> DataFrame:
    primary_key = candidate.spec.primary_key
    key_columns = [*map(col, primary_key), *[lit(None)] * (2 - len(primary_key))]
    return diff_keys(
        current.read(), candidate.read(), primary_key, get_revenue_column(candidate)
    ).select(
        lit(candidate.spec.name).alias("table_name"),
        *[
            column.cast("string").alias(f"key_{index}")
            for index, column in enumerate(key_columns, start=1)
        ],
        "change_type",
        "changed_columns",
        col("old_rows").alias("production_rows"),
        col("new_rows").alias("candidate_rows"),
        col("old_amount").alias("production_revenue"),
        col("new_amount").alias("candidate_revenue"),
    )
