from collections import Counter

import pytest

from tests.support.rows import at, bag, raw
from tests.support.stops import fail_before_publish
from tests.support.work import count_parquet_rows
from tillhouse.jobs.snapshots import CUSTOMERS_SNAPSHOT, live_customers, take_snapshot
from tillhouse.operators.latest import InvalidKeyError

JULY = at("2025-07-01")
AUGUST = at("2025-08-01")
SEPTEMBER = at("2025-09-01")

FIRST_BATCH = [
    {"id": 1, "city": "A", "customer_name": "Old"},
    {"id": 2},
    {"id": 3, "city": "C"},
    {"id": 4, "city": "D"},
]
SECOND_BATCH = [
    {"id": 1, "city": "A", "customer_name": "New"},
    {"id": 2, "city": ""},
    {"id": 3, "city": "C", "_deleted": True},
    {"id": 5, "city": "E"},
]
EXPECTED_AFTER_BOTH_RUNS = Counter(
    [
        (1, "A", "Old", JULY, None),
        (2, None, None, JULY, AUGUST),
        (2, "", None, AUGUST, None),
        (3, "C", None, JULY, AUGUST),
        (4, "D", None, JULY, AUGUST),
        (5, "E", None, AUGUST, None),
    ]
)


@pytest.fixture
def snapshot(spark, warehouse):
    def run_snapshot(records, run_at, **options):
        customers_df = live_customers(raw(spark, "customers", records))
        return take_snapshot(
            warehouse.table(CUSTOMERS_SNAPSHOT), customers_df, run_at, **options
        )

    run_snapshot(FIRST_BATCH, JULY)
    return run_snapshot


def collect_versions(release):
    return bag(
        release.read(),
        "id",
        "city",
        "customer_name",
        "snapshot_valid_from",
        "snapshot_valid_to",
    )


def test_only_tracked_changes_and_deletes_close_versions(snapshot):
    assert collect_versions(snapshot(SECOND_BATCH, AUGUST)) == EXPECTED_AFTER_BOTH_RUNS


def test_detects_change_when_value_moves_between_columns(snapshot):
    release = snapshot([*FIRST_BATCH[:3], {"id": 4, "district": "D"}], AUGUST)
    history = bag(
        release.read().where("id = 4"), "city", "district", "snapshot_valid_to"
    )
    assert history == Counter([("D", None, AUGUST), (None, "D", None)])


def test_reinserted_record_opens_new_version_without_rewriting_closed_versions(
    snapshot,
):
    second = snapshot(SECOND_BATCH, AUGUST)
    third = snapshot([*SECOND_BATCH, FIRST_BATCH[3]], SEPTEMBER)
    assert collect_versions(third) == EXPECTED_AFTER_BOTH_RUNS + Counter(
        [(4, "D", None, SEPTEMBER, None)]
    )
    assert collect_versions(third.since(second.version)) == Counter(
        [(4, "D", None, SEPTEMBER, None)]
    )


def test_run_without_tracked_changes_writes_no_rows(snapshot):
    release = snapshot(
        [{**record, "customer_name": "Renamed"} for record in FIRST_BATCH], AUGUST
    )
    assert release.is_plain and count_parquet_rows(release.path) == len(FIRST_BATCH)


def test_failed_or_repeated_run_does_not_duplicate_versions(snapshot):
    with fail_before_publish("customers_snapshot"):
        snapshot(SECOND_BATCH, AUGUST)
    for run_at in (AUGUST, AUGUST, JULY, SEPTEMBER):
        assert (
            collect_versions(snapshot(SECOND_BATCH, run_at)) == EXPECTED_AFTER_BOTH_RUNS
        )


def test_missing_records_stay_open_when_close_missing_is_false(snapshot):
    assert snapshot([], AUGUST, close_missing=False).read().where(
        "snapshot_valid_to IS NULL"
    ).count() == len(FIRST_BATCH)


@pytest.mark.parametrize(
    "surplus", [SECOND_BATCH[0], {"id": 1, "city": "B"}, {"id": None}]
)
def test_rejects_duplicate_or_null_id(snapshot, warehouse, surplus):
    release_before = warehouse.release("customers_snapshot")
    with pytest.raises(InvalidKeyError):
        snapshot([*SECOND_BATCH, surplus], AUGUST)
    assert warehouse.release("customers_snapshot") == release_before
    assert count_parquet_rows(release_before.path) == len(FIRST_BATCH)
