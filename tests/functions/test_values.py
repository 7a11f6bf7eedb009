import hashlib
from decimal import Decimal

from pyspark.sql.functions import col, lit

from tests.support.rows import evaluate, create_df, collect_rows
from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.numbers import (
    floor_divide,
    is_finite,
    parse_money,
    parse_whole_number,
    safe_divide,
    to_cents,
)
from tillhouse.functions.payloads import payload_shape
from tillhouse.functions.text import has_content, is_in_ignore_case

NAN, INFINITY = float("nan"), float("inf")


def assert_maps(spark, data_type, function, expected):
    assert (
        dict(
            zip(expected, evaluate(spark, data_type, expected, function(col("value"))))
        )
        == expected
    )


def test_surrogate_key_uses_placeholder_for_nulls(spark):
    df = create_df(spark, "a string, b bigint", [("é", 1), (None, 1), ("1", None)])
    expected = [
        (hashlib.md5(text.encode()).hexdigest(),)
        for text in ("é-1", "_null_-1", "1-_null_")
    ]
    assert collect_rows(df, surrogate_key("a", "b")) == expected


def test_parse_whole_number(spark):
    valid_cases = {"7": 7, " -007\t": -7, "+4": 4, str(2**63 - 1): 2**63 - 1}
    invalid_cases = dict.fromkeys([None, "", "1.0", "A7", "1 000", str(2**63)])
    assert_maps(spark, "string", parse_whole_number, valid_cases | invalid_cases)


def test_parse_money_rounds_half_away_from_zero(spark):
    valid_cases = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        " .5": Decimal("0.50"),
        "5.": Decimal(5),
    }
    invalid_cases = dict.fromkeys([None, "", ".", "$5", "1,50", "9999999999999999.995"])
    assert_maps(spark, "string", parse_money, valid_cases | invalid_cases)


def test_to_cents_and_is_finite_handle_non_finite_values(spark):
    assert_maps(
        spark,
        "double",
        to_cents,
        {0.125: Decimal("0.13"), -0.125: Decimal("-0.13"), NAN: None, 1e99: None},
    )
    assert_maps(
        spark,
        "double",
        is_finite,
        {1e308: True, NAN: False, INFINITY: False, -INFINITY: False},
    )


def test_safe_divide_and_floor_divide(spark):
    assert_maps(
        spark,
        "bigint",
        lambda value: safe_divide(lit(3.0), value),
        {2: 1.5, 0: None, None: None},
    )
    assert_maps(
        spark,
        "bigint",
        lambda value: floor_divide(value, 10),
        {19: 1, -1: -1, 2**62 + 9: (2**62 + 9) // 10},
    )


def test_has_content_trims_only_spaces(spark):
    assert_maps(
        spark,
        "string",
        has_content,
        {None: False, "": False, "   ": False, "\t": True, " x ": True},
    )


def test_is_in_ignore_case_matches_any_case_without_trimming(spark):
    expected = {"CLOSED": True, "closed": True, "closed ": False, None: False}
    assert_maps(
        spark, "string", lambda value: is_in_ignore_case(value, "closed"), expected
    )


def test_payload_shapes(spark):
    valid_cases = {
        None: "missing",
        " ": "missing",
        "null": "missing",
        "[ ]": "empty",
        " [null]": "array",
        "{}": "object",
    }
    # Synthetic, deliberately malformed payloads.
    invalid_cases = dict.fromkeys(
        ['[{"id": "P', "[1] and more", "[1],[2]", "words", "7", '"text"'], "unparsable"
    )
    assert_maps(spark, "string", payload_shape, valid_cases | invalid_cases)
