import pytest

from tests.support.comparison import assert_matches_sql
from tillhouse.cli import CHECK_FAILED, REFUSED, SUCCESS, main, discover_queries
from tillhouse.jobs.sql import FCT_SALES_LOOKBACK
from tillhouse.metrics.sql import METRICS_LAST_MONTH
from tillhouse.plans.sql import FCT_DAILY_REVENUE, FCT_ORDERS
from tillhouse.tables import Warehouse


@pytest.fixture
def run(spark, capsys):
    def run_command(line: str) -> tuple[int, str]:
        return main(line.split()), capsys.readouterr().out

    return run_command


def test_build_query_and_rebuild(run, spark, small_tables, tmp_path):
    warehouse_arg = f"--warehouse {tmp_path}/warehouse"
    exit_code, output = run(
        f"build --sources {small_tables} {warehouse_arg} --run-at 2025-07-01 --register-as shop"
    )
    assert exit_code == SUCCESS and "finance.fct_daily_revenue: built" in output
    assert_matches_sql(
        spark.table("shop_finance.fct_daily_revenue"), FCT_DAILY_REVENUE, small_tables
    )

    run(
        f"metrics {warehouse_arg} --by customer__region --since 2025-06-01 --until 2025-07-01 --output {tmp_path}/june"
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/june"), METRICS_LAST_MONTH, small_tables
    )
    assert "The number that the buyer sees." in run(f"docs {warehouse_arg}")[1]

    rebuild_args = "--run-at 2025-10-01 --with-changes --lookback-hours 168 --domain platform --strict --register-as shop"
    exit_code, output = run(
        f"build --sources {small_tables} {warehouse_arg} {rebuild_args}"
    )
    assert exit_code == CHECK_FAILED and "platform.fct_orders: reused" in output
    assert_matches_sql(
        spark.table("shop_platform.fct_sales").drop("period"),
        FCT_SALES_LOOKBACK,
        small_tables,
    )
    assert "/platform/fct_sales: folded" in run(f"fold {warehouse_arg}")[1]
    assert run(f"fold {warehouse_arg}") == (0, "")
    assert (
        "finance.mart_b2b_orders: reused"
        in run(f"build {warehouse_arg} --domain finance")[1]
    )
    assert (
        "/platform/dim_customers/data/" in run(f"expired {warehouse_arg} --keep 1")[1]
    )


def test_query_writes_table_to_target(run, spark, small_tables, tmp_path):
    exit_code, output = run(
        f"query fct_orders --sources {small_tables} --target {tmp_path} --show 3"
    )
    assert exit_code == SUCCESS and "is_cancelled" in output
    assert_matches_sql(
        Warehouse(spark, tmp_path).read("fct_orders"), FCT_ORDERS, small_tables
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        ("source_freshness --set checked_at=2100-01-01T06:00", "|error"),
        (
            'metrics_last_month --set today=2025-03-09 --set where={"customer__region":[null]}',
            "|NULL",
        ),
        ("check_accepted_values --set order_statuses=pending,shipped", "|completed"),
        ("sales_lookback_coverage --set lookback_hours=5,4321", "|4321"),
    ],
)
def test_set_option_overrides_query_parameters(run, small_tables, query, expected):
    assert expected in run(f"query {query} --sources {small_tables}")[1]


def test_stale_sources_fail_freshness_check(run, small_tables):
    assert run(f"freshness --sources {small_tables} --at 2000-01-01")[0] == SUCCESS
    assert run(f"freshness --sources {small_tables} --at 2100-01-01")[0] == CHECK_FAILED


def test_lineage_crosses_domains(run):
    assert (
        run("lineage fct_orders")[1]
        == "derived from: ret_orders, stg_ret_orders\nfeeds: mart_b2b_orders\n"
    )


def test_every_query_is_listed_with_description(run):
    assert all(len(line.split()) > 3 for line in run("list")[1].splitlines())
    assert "avg_basket_value" in run("list metrics")[1]


def test_readme_lists_every_query(pytestconfig):
    readme = (pytestconfig.rootpath / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_queries() if f"`{name}`" not in readme] == []


@pytest.mark.parametrize(
    "line",
    [
        "query nothing --sources {0}",
        "query metrics_total --sources {0} --target {0}",
        "query ticket_backlog --sources {0} --set tomorrow=2025-01-01",
        "query ticket_backlog --sources {0} --set today=soon",
        "lineage nothing",
        "build --warehouse {0}",
        "build --warehouse {0} --domain finance",
        "metrics --warehouse {0} --metric profit",
    ],
)
def test_invalid_commands_exit_with_error_message(run, tmp_path, capsys, line):
    with pytest.raises(SystemExit) as exc_info:
        run(line.format(tmp_path))
    assert exc_info.value.code == REFUSED and "tillhouse: " in capsys.readouterr().err
