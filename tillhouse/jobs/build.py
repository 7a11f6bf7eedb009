"""Build and test a domain's tables, skipping those that are up to date.

Each table is published with the state of the inputs it was built from. A build skips tables whose
inputs are unchanged, so builds are idempotent and an interrupted build resumes where it
left off.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence, Set
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cache, partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.frames import union_all
from tillhouse.quality.rules import DataTest, Relations, Unique, run_tests
from tillhouse.scratch import materialize, short_lived
from tillhouse.session import run_concurrently
from tillhouse.tables import Field, Release, TableSpec, Warehouse

log = logging.getLogger(__name__)

TEST_RESULTS = TableSpec(
    "data_test_results",
    "The latest outcome of each data test of the domain.",
    (
        Field("model", "string", "The view or table under test."),
        Field(
            "column_name", "string", "Its column, or '*' for a rule about whole rows."
        ),
        Field("test_name", "string", "The kind of test."),
        Field(
            "failures",
            "bigint",
            "The offending rows; for a test of uniqueness, the repeated values.",
        ),
        Field("passed", "boolean", "Whether there are none."),
        Field("severity", "string", "What a failure means: 'error' or 'warn'."),
    ),
    primary_key=("model", "column_name", "test_name"),
)


class Inputs(Protocol):
    """A domain's upstream data: raw `Sources` or another domain's `Published` tables."""

    def read(self, name: str) -> DataFrame: ...

    def states(self, names: Iterable[str]) -> Mapping[str, object]: ...


@dataclass(frozen=True)
class BuildContext:
    """Inputs and settings for one build. `full_refresh` rebuilds every table that does not track history.

    `costly_inputs` require more than a scan to read, so each is materialized once and shared across tables.
    """

    inputs: Inputs
    warehouse: Warehouse
    run_at: datetime
    full_refresh: bool = False
    costly_inputs: tuple[str, ...] = ()


def store_whole(
    run: BuildContext, model: Table, rows: DataFrame, notes: Mapping
) -> Release:
    """Overwrite the model's table. This is the default write strategy."""
    return run.warehouse.table(model.spec).replace(rows, notes)


@dataclass(frozen=True)
class View:
    """A non-materialized model, computed by calling `derive` on the DataFrames named in `inputs`."""

    name: str
    derive: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    revision: int = 1

    @property
    def definition(self) -> tuple:
        return (self.revision,)


@dataclass(frozen=True)
class Table:
    """A materialized model. Increment a model's `revision` when its logic changes to trigger a rebuild.

    A table built from raw `Sources` can set `new_loads_only` to read incrementally, provided its `store`
    function ignores previously processed rows.
    """

    spec: TableSpec
    derive: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    store: Callable[[BuildContext, Table, DataFrame, Mapping], Release] = store_whole
    new_loads_only: bool = False
    revision: int = 1

    @property
    def name(self) -> str:
        return self.spec.name

    @property
    def definition(self) -> tuple:
        return (self.revision, self.spec)


@dataclass(frozen=True)
class Domain:
    """The models and tests that one team owns."""

    name: str
    views: tuple[View, ...]
    tables: tuple[Table, ...]
    tests: tuple[DataTest, ...] = ()

    @property
    def models(self) -> dict[str, View | Table]:
        return {model.name: model for model in (*self.views, *self.tables)}

    @property
    def needed(self) -> set[str]:
        """Names of the relations that a build writes or its tests read."""
        return {table.name for table in self.tables} | {
            name for test in self.tests for name in test.reads
        }

    @property
    def outside_inputs(self) -> list[str]:
        """Names of the external inputs that a build reads: sources or another domain's tables."""
        return sorted(set().union(*map(self.lineage, self.needed)) - self.models.keys())

    def lineage(self, name: str) -> set[str]:
        """Return `name` and the names of all its upstream models and external inputs."""
        inputs = self.models[name].inputs if name in self.models else ()
        return {name}.union(*map(self.lineage, inputs))

    def dependants(self, names: Set[str]) -> list[str]:
        """Return the tables that are in `names` or downstream of any of them."""
        return [table.name for table in self.tables if self.lineage(table.name) & names]

    def readers(self, tables: Iterable[Table]) -> Counter[str]:
        """Count how many of `tables` have each model or input in their lineage, which includes the table itself."""
        return Counter(name for table in tables for name in self.lineage(table.name))

    def relations(
        self, inputs: Inputs, precomputed: Mapping[str, DataFrame] | None = None
    ) -> Relations:
        """Return a function that resolves a name to its `precomputed` DataFrame, or derives it from `inputs`."""

        @cache
        def get_relation(name: str) -> DataFrame:
            if precomputed and name in precomputed:
                return precomputed[name]
            model = self.models.get(name)
            return (
                model.derive(*map(get_relation, model.inputs))
                if model
                else inputs.read(name)
            )

        return get_relation

    def only(self, *names: str, tested: bool = True) -> Domain:
        """Return a copy with only the named tables and, if `tested`, the tests that depend only on them."""
        tests = tuple(
            test for test in self.tests if tested and set(test.reads) <= set(names)
        )
        return replace(
            self,
            tables=tuple(table for table in self.tables if table.name in names),
            tests=tests,
        )

    def changing(self, name: str, **overrides) -> Domain:
        """The domain with other attributes, such as `derive` or `spec`, for the model of that name."""
        views, tables = (
            tuple(
                replace(model, **overrides) if model.name == name else model
                for model in models
            )
            for models in (self.views, self.tables)
        )
        return replace(self, views=views, tables=tables)


@dataclass(frozen=True)
class Outcome:
    """The state of a domain after a build, including which models were built and tested."""

    releases: Mapping[str, Release]
    built: frozenset[str]
    tested: frozenset[str]
    input_states: Mapping[str, object]


@short_lived()
def build(domain: Domain, run: BuildContext) -> Outcome:
    """Bring the domain's tables and test results up to date. Failing tests are reported, not raised."""
    input_states = run.inputs.states(domain.outside_inputs)
    provenances = {
        name: _get_provenance(domain, name, input_states) for name in domain.needed
    }

    prev_releases = {
        table.name: run.warehouse.table(table.spec).latest() for table in domain.tables
    }
    stale = find_stale_tables(domain, run, input_states)
    log.info(
        "%s: building %s",
        domain.name,
        ", ".join(table.name for table in stale) or "nothing",
    )

    # Validate public schemas first, so a contract violation fails the build before any table is written.
    derive_relation = domain.relations(run.inputs)
    for table in stale:
        if table.spec.public:
            table.spec.check_columns(derive_relation(table.name))

    ref_counts = domain.readers(table for table in stale if not table.new_loads_only)
    if shared := {
        name: materialize(derive_relation(name), name)
        for name in run.costly_inputs
        if ref_counts[name] > 1
    }:
        derive_relation = domain.relations(run.inputs, shared)

    def write(table: Table) -> tuple[str, Release]:
        previous = prev_releases[table.name]
        provenance = provenances[table.name]
        get_relation = derive_relation
        incremental = (
            not run.full_refresh
            and previous
            and previous.notes.get("definition") == provenance["definition"]
        )
        if table.new_loads_only and incremental:
            get_relation = domain.relations(
                run.inputs.after(previous.notes["input_states"])
            )
        return table.name, table.store(run, table, get_relation(table.name), provenance)

    releases = prev_releases | dict(
        run_concurrently(
            run.warehouse.spark, [partial(write, table) for table in stale]
        )
    )
    built = frozenset(
        name for name, release in releases.items() if release != prev_releases[name]
    )

    # Uniqueness tests scan large tables multiple times.
    multi_scan_models = {
        test.model for test in domain.tests if isinstance(test, Unique)
    }

    @cache
    def read_or_derive(name: str) -> DataFrame:
        if name not in releases:
            return derive_relation(name)
        return (
            releases[name].for_many_reads()
            if name in multi_scan_models
            else releases[name]
        ).read()

    versions = provenances | {
        name: release.version for name, release in releases.items()
    }
    tested = _update_test_results(domain.tests, run.warehouse, read_or_derive, versions)
    return Outcome(releases, built, tested, input_states)


def find_stale_tables(
    domain: Domain, run: BuildContext, input_states: Mapping[str, object]
) -> list[Table]:
    """Return the tables that need to be built, given the states of the domain's external inputs."""
    return [
        table
        for table in domain.tables
        if run.full_refresh
        or not _is_current(
            run.warehouse.table(table.spec).latest(),
            _get_provenance(domain, table.name, input_states),
        )
    ]


def _get_provenance(
    domain: Domain, name: str, input_states: Mapping[str, object]
) -> dict:
    """Return the states of a model's external inputs and a hash of the model definitions in its lineage."""
    lineage = domain.lineage(name)
    definitions = {
        model.name: model.definition
        for model in domain.models.values()
        if model.name in lineage
    }
    return {
        "input_states": {
            source: state for source, state in input_states.items() if source in lineage
        },
        "definition": _hash_json(definitions),
    }


def _is_current(release: Release | None, provenance: Mapping) -> bool:
    return release is not None and all(
        release.notes.get(key) == value for key, value in provenance.items()
    )


def _update_test_results(
    tests: Sequence[DataTest],
    warehouse: Warehouse,
    get_relation: Relations,
    versions: Mapping[str, object],
) -> frozenset[str]:
    """Test the models whose data, referenced relations or tests changed since their results were stored."""
    suites = {
        test.model: [other for other in tests if other.model == test.model]
        for test in tests
    }
    if not suites:
        return frozenset()
    fingerprints = {
        model: _hash_json(
            [(test, [versions[name] for name in test.reads]) for test in suite]
        )
        for model, suite in suites.items()
    }
    table = warehouse.table(TEST_RESULTS)
    previous = table.latest_or_empty()
    stale = [
        model for model in suites if previous.notes.get(model) != fingerprints[model]
    ]
    if previous.notes != fingerprints:
        result_dfs = [
            previous.read().where(
                col("model").isin([model for model in suites if model not in stale])
            )
        ]
        if stale:
            result_dfs.append(
                run_tests(
                    [test for model in stale for test in suites[model]], get_relation
                )
            )
        table.replace(union_all(result_dfs), fingerprints)
    return frozenset(stale)


def _hash_json(value: object) -> str:
    return hashlib.sha256(
        json.dumps(value, sort_keys=True, default=repr).encode()
    ).hexdigest()
