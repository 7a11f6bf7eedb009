import os
from pathlib import Path

import pytest

from tests.support import odd_tables as odd
from tests.support.session import (
    LARGE_CLUSTER_CONF,
    LARGE_TABLE_CONF,
    get_local_session,
    create_session_with_conf,
)
from tillhouse.sources.schemas import SCHEMAS
from tillhouse.tables import Warehouse


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1.",
            2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return get_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def large_spark(spark):
    return create_session_with_conf(spark, LARGE_CLUSTER_CONF)


@pytest.fixture(scope="session")
def huge_spark(spark):
    return create_session_with_conf(spark, LARGE_TABLE_CONF)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    return odd.write_raw_tables(tmp_path_factory.mktemp("odd"), odd.odd_tables())


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return odd.write_raw_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in SCHEMAS}
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
