"""Command-line interface for builds, freshness checks, metric queries, documentation and predefined queries."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from importlib import import_module

from pyspark.sql import DataFrame

from tillhouse.frames import union_all
from tillhouse.functions.time import GRAINS
from tillhouse.jobs.build import TEST_RESULTS, Outcome
from tillhouse.jobs.domains import ALL_MODELS, DOMAINS, PLATFORM, configure_platform
from tillhouse.jobs.production import build_consumer, build_platform, run_production
from tillhouse.jobs.published import describe_tables
from tillhouse.metrics import SALES_METRICS, MetricQuestion
from tillhouse.metrics.serving import query_published_metrics
from tillhouse.operators.merge import fold
from tillhouse.quality.freshness import freshness
from tillhouse.session import build_session
from tillhouse.sources import Sources
from tillhouse.sources.schemas import CORE_SOURCES
from tillhouse.tables import NotPublished, Warehouse
from tillhouse.tables.catalog import register

QUERY_PACKAGES = (
    "plans",
    "jobs",
    "quality",
    "metrics",
    "reports",
    "streaming",
    "learning",
)

SUCCESS, CHECK_FAILED, REFUSED = 0, 1, 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. The exit status is 1 if a check fails and 2 if the request is rejected."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        return options.command(options)
    except (ValueError, NotPublished) as error:
        parser.exit(REFUSED, f"{parser.prog}: {error}\n")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"tillhouse.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build(options: argparse.Namespace) -> int:
    """Build stale tables and run data tests. Rerun to resume an interrupted build."""
    warehouse = _open_warehouse(options)
    results = _run_domains(options, warehouse)
    for domain, result in results.items():
        for name, release in result.releases.items():
            print(
                f"{domain}.{name}: {'built' if name in result.built else 'reused'}, release {release.number}"
            )
            if options.register_as:
                register(release, f"{options.register_as}_{domain}")

    failed_df = union_all(
        warehouse.area(domain).read(TEST_RESULTS.name) for domain in results
    ).where("NOT passed")
    failures = failed_df.orderBy(*TEST_RESULTS.primary_key).collect()
    for test in failures:
        print(
            f"{test.severity}: {test.model}.{test.column_name} fails {test.test_name} {test.failures} times"
        )
    return (
        CHECK_FAILED
        if options.strict and any(test.severity == "error" for test in failures)
        else SUCCESS
    )


def _run_domains(
    options: argparse.Namespace, warehouse: Warehouse
) -> dict[str, Outcome]:
    name = options.domain
    run_at = options.run_at
    full_refresh = options.full_refresh
    producer = warehouse.area(PLATFORM.name)
    if name not in (None, PLATFORM.name):
        return {
            name: build_consumer(
                DOMAINS[name], producer, warehouse.area(name), run_at, full_refresh
            )
        }
    if not options.sources:
        raise ValueError("Building the platform needs --sources.")
    platform = configure_platform(
        timedelta(hours=options.lookback_hours), options.sales_grain
    )
    if name:
        return {
            name: build_platform(
                _open_sources(options), producer, run_at, full_refresh, platform
            )
        }
    return run_production(
        _open_sources(options), warehouse, run_at, full_refresh, platform
    )


def _freshness(options: argparse.Namespace) -> int:
    """Show how long ago each source was loaded, and fail if any has freshness status 'error'."""
    results = freshness(
        _open_sources(options).loads(CORE_SOURCES), options.at
    ).collect()
    for source in results:
        age = (
            "never loaded"
            if source.age_seconds is None
            else f"loaded {source.age_seconds / 3600:.1f} hours ago"
        )
        print(f"{source.status}: {source.source_table}, {age}")
    return (
        CHECK_FAILED if any(source.status == "error" for source in results) else SUCCESS
    )


def _metrics(options: argparse.Namespace) -> int:
    """Query metrics from the published tables."""
    filters = {
        name: [value for key, value in options.where if key == name]
        for name, _ in options.where
    }
    query = MetricQuestion(
        options.metric, options.by, options.grain, options.since, options.until, filters
    )
    return _output_result(
        query_published_metrics(_open_warehouse(options).area(PLATFORM.name), query),
        options,
    )


def _docs(options: argparse.Namespace) -> int:
    """List the columns, keys and descriptions of a domain's stored tables."""
    return _output_result(
        describe_tables(
            _open_warehouse(options).area(options.domain), public_only=False
        ),
        options,
    )


def _lineage(options: argparse.Namespace) -> int:
    """Show the upstream dependencies and downstream tables of a model or source."""
    upstream = sorted(ALL_MODELS.lineage(options.name) - {options.name})
    downstream = [
        name for name in ALL_MODELS.dependants({options.name}) if name != options.name
    ]
    if not upstream and not downstream:
        raise ValueError(f"Unknown model or source {options.name!r}.")
    print(
        f"derived from: {', '.join(upstream) or 'nothing'}\nfeeds: {', '.join(downstream) or 'nothing'}"
    )
    return SUCCESS


def _fold(options: argparse.Namespace) -> int:
    """Compact incrementally merged tables into plain directories. Run only while no job is writing to them."""
    for area in map(_open_warehouse(options).area, options.area or DOMAINS):
        for name in area.names():
            if not (release := area.release(name)).is_plain:
                print(
                    f"{release.path}: folded, release {fold(area.table(release.spec)).number}"
                )
    return SUCCESS


def _expired(options: argparse.Namespace) -> int:
    """List the files and directories that the retained releases no longer need, without deleting them."""
    for area in map(_open_warehouse(options).area, DOMAINS):
        for name in area.names():
            for path in area.expired_paths(name, options.keep):
                print(path)
    return SUCCESS


def _list(options: argparse.Namespace) -> int:
    """List the predefined queries, metrics or metric dimensions."""
    entries = {
        "queries": {
            name: inspect.getdoc(query).splitlines()[0]
            for name, query in discover_queries().items()
        },
        "metrics": {
            metric.name: metric.description for metric in SALES_METRICS.metrics
        },
        "dimensions": {
            d.name: d.listing()["dimension_type"] for d in SALES_METRICS.dimensions
        },
    }
    for name, description in entries[options.kind].items():
        print(f"{name:34}{description}")
    return SUCCESS


def _query(options: argparse.Namespace) -> int:
    """Run a predefined query on a directory of raw tables."""
    query = discover_queries().get(options.name)
    if query is None:
        raise ValueError(
            f"Unknown query {options.name!r}; the command 'list' shows them all."
        )
    parameters = inspect.signature(query).parameters
    arguments = {
        name: _parse_argument(parameters, name, text) for name, text in options.set
    }
    if options.target:
        if "target" not in parameters:
            raise ValueError(
                f"{options.name} stores no table; use --output to keep its result."
            )
        arguments["target"] = options.target
    return _output_result(query(build_session(), options.sources, **arguments), options)


def _parse_argument(
    parameters: Mapping[str, inspect.Parameter], name: str, text: str
) -> object:
    """Parse a query argument based on its default's type: ISO date or datetime, hours, string or JSON."""
    if name not in parameters or parameters[name].default is inspect.Parameter.empty:
        raise ValueError(f"The query has no optional parameter {name!r}.")
    default = parameters[name].default
    if isinstance(default, tuple):
        return [_parse_as_type_of(default[0], part) for part in text.split(",")]
    return _parse_as_type_of(default, text)


def _parse_as_type_of(default: object, text: str) -> object:
    if isinstance(default, date):
        return type(default).fromisoformat(text)
    if isinstance(default, timedelta):
        return timedelta(hours=float(text))
    return text if isinstance(default, str) else json.loads(text)


def _open_sources(options: argparse.Namespace) -> Sources:
    sources = Sources(
        build_session(), options.sources, options.in_catalog, dict(options.landed_name)
    )
    return sources.synced() if options.with_changes else sources


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _output_result(df: DataFrame, options: argparse.Namespace) -> int:
    if options.output:
        df.write.mode("errorifexists").parquet(options.output)
    else:
        df.show(options.show, truncate=False)
    return SUCCESS


def _assignment(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, metavar: str, help_text: str
) -> None:
    parser.add_argument(
        flag,
        type=_assignment,
        action="append",
        default=[],
        metavar=metavar,
        help=help_text,
    )


def _add_source_options(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--sources", required=required, help="the folder of the raw tables"
    )
    parser.add_argument(
        "--in-catalog",
        action="store_true",
        help="--sources names a schema of the catalog",
    )
    parser.add_argument(
        "--with-changes", action="store_true", help="apply the sources' change logs"
    )
    _add_key_value_option(
        parser, "--landed-name", "COLUMN=NAME", "the loader's own name for a column"
    )


def _add_warehouse_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="the folder of the stored tables"
    )


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=100,
        metavar="ROWS",
        help="how many rows to print otherwise",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    time_kwargs = {
        "type": datetime.fromisoformat,
        "default": datetime.now(UTC),
        "help": "an ISO time; by default now",
    }

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], int]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    build = add_command("build", _build)
    _add_source_options(build, required=False)
    _add_warehouse_option(build)
    build.add_argument("--domain", choices=DOMAINS, help="build only this domain")
    build.add_argument("--run-at", **time_kwargs)
    build.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild every table that keeps no history",
    )
    build.add_argument(
        "--lookback-hours",
        type=float,
        default=0,
        help="how far the sales load looks back",
    )
    build.add_argument(
        "--sales-grain",
        choices=GRAINS,
        help="the periods of a new sales fact; by default months",
    )
    build.add_argument(
        "--register-as",
        metavar="PREFIX",
        help="offer the tables as PREFIX_<domain>.<table> in SQL",
    )
    build.add_argument(
        "--strict",
        action="store_true",
        help="exit with 1 if a data test of severity 'error' fails",
    )

    freshness_parser = add_command("freshness", _freshness)
    _add_source_options(freshness_parser, required=True)
    freshness_parser.add_argument("--at", **time_kwargs)

    metrics = add_command("metrics", _metrics)
    _add_warehouse_option(metrics)
    metrics.add_argument(
        "--metric",
        action="append",
        default=[],
        help="a metric to answer; by default all",
    )
    metrics.add_argument(
        "--by", action="append", default=[], help="a dimension to group by"
    )
    metrics.add_argument(
        "--grain",
        choices=GRAINS,
        default="day",
        help="the period of the dimension order_date",
    )
    metrics.add_argument(
        "--since", type=date.fromisoformat, help="the first UTC date that counts"
    )
    metrics.add_argument(
        "--until", type=date.fromisoformat, help="the first UTC date that doesn't"
    )
    _add_key_value_option(metrics, "--where", "DIMENSION=VALUE", "a value to keep")
    _add_output_options(metrics)

    docs = add_command("docs", _docs)
    _add_warehouse_option(docs)
    docs.add_argument("--domain", choices=DOMAINS, default=PLATFORM.name)
    _add_output_options(docs)

    add_command("lineage", _lineage).add_argument("name")

    compact = add_command("fold", _fold)
    _add_warehouse_option(compact)
    compact.add_argument(
        "--area",
        action="append",
        help="a folder of the warehouse; by default those of all domains",
    )

    expired = add_command("expired", _expired)
    _add_warehouse_option(expired)
    expired.add_argument(
        "--keep",
        type=int,
        default=2,
        help="how many releases of each table must stay readable",
    )

    kinds = ["queries", "metrics", "dimensions"]
    add_command("list", _list).add_argument(
        "kind", nargs="?", choices=kinds, default=kinds[0]
    )

    query = add_command("query", _query)
    query.add_argument("name")
    query.add_argument("--sources", required=True, help="the folder of the raw tables")
    query.add_argument(
        "--target",
        help="where the query stores its tables; a stream resumes from there",
    )
    _add_key_value_option(
        query,
        "--set",
        "PARAMETER=VALUE",
        "such as today=2025-09-01; commas separate a list",
    )
    _add_output_options(query)
    return parser
