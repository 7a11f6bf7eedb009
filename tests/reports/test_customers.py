from bisect import bisect_left
from collections import Counter

import pytest

from tests.support.comparison import run_reference_sql
from tests.support.rows import bag, raw
from tillhouse.plans.staging import stg_customers
from tillhouse.reports import queries
from tillhouse.reports.customers import resolve_customer_identities
from tillhouse.reports.sql import MART_CUSTOMER_RFM

RFM_COLUMNS = ["customer_business_key", "recency_days", "frequency", "monetary"]


@pytest.mark.parametrize("tables", ["large_tables", "odd_tables", "empty_tables"])
def test_approx_rfm_scores_are_within_one_percent_of_exact_rank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = (
        queries.approx_rfm_scores(spark, data_dir).toArrow().sort_by(RFM_COLUMNS[0])
    )
    expected = run_reference_sql(
        f"FROM ({MART_CUSTOMER_RFM}) WHERE recency_days IS NOT NULL", data_dir
    ).sort_by(RFM_COLUMNS[0])
    assert (
        actual.select(RFM_COLUMNS).to_pylist()
        == expected.select(RFM_COLUMNS).to_pylist()
    )

    count = len(actual)
    tolerance = 0.01 * len(actual) + 1
    for score_col, measure_col, sign in zip(
        ("r_score", "f_score", "m_score"), RFM_COLUMNS[1:], (-1, 1, 1)
    ):
        values = [sign * value for value in actual[measure_col].to_pylist()]
        sorted_values, value_scores = sorted(values), sorted(
            set(zip(values, actual[score_col].to_pylist()))
        )
        assert len(value_scores) == len(set(values))
        assert [score for _, score in value_scores] == sorted(
            score for _, score in value_scores
        )
        for value, score in value_scores:
            rank = bisect_left(sorted_values, value)
            assert (
                1 + 5 * (rank - tolerance) // count
                <= score
                <= 1 + 5 * (rank + tolerance) // count
            )


def test_identity_resolution_links_old_versions_but_ignores_blanks_and_cross_column_matches(
    spark,
):
    # The tax IDs and addresses are synthetic.
    records = [
        ("b", "T1", None),
        ("c", "T1", None),
        ("c", None, "1 Lane"),
        ("a", " ", "1 Lane"),
    ]
    records += [("x", " ", "T1"), ("y", "", ""), ("z", "", ""), (None, "T1", "T1")]
    rows = [
        {
            "id": row_id,
            "customer_id": business_key,
            "tax_id": tax_id,
            "ship_to_address": address,
        }
        for row_id, (business_key, tax_id, address) in enumerate(records)
    ]
    assert bag(
        resolve_customer_identities(stg_customers(raw(spark, "customers", rows)))
    ) == Counter(
        [
            ("a", "a", 3),
            ("b", "a", 3),
            ("c", "a", 3),
            ("x", "x", 1),
            ("y", "y", 1),
            ("z", "z", 1),
        ]
    )
