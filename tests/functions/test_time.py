from datetime import date, datetime

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from tests.support.rows import at, evaluate
from tillhouse.functions.time import normalize_timestamp, period_start, utc_date

NOON = at("2025-03-09 12:00:00")


def normalize_values(spark, data_type, values, epoch_unit="seconds"):
    expression = normalize_timestamp(
        col("value"), DataType.fromDDL(data_type), epoch_unit
    )
    return evaluate(spark, data_type, values, expression)


def test_timestamp_formats_parse_to_same_instant_regardless_of_time_zone(large_spark):
    timestamp_strings = [
        "2025-03-09T12:00:00",
        "2025-03-09 12:00:00",
        "2025-03-09T12:00:00.000Z",
        "2025-03-09T17:30:00+05:30",
        "2025-03-09 05:00:00-07:00",
        "\t2025-03-09T12:00:00 \n",
        " 2025-03-09T12:00:00Z ",
        "1741521600",
        " 1741521600\r\n",
    ]
    assert normalize_values(large_spark, "string", timestamp_strings) == [NOON] * len(
        timestamp_strings
    )


def test_parses_date_as_midnight_and_preserves_fractional_seconds(large_spark):
    timestamps = normalize_values(
        large_spark, "string", ["2024-02-29", "2024-02-29T00:00:00.123456"]
    )
    assert timestamps == [at("2024-02-29"), at("2024-02-29 00:00:00.123456")]


def test_malformed_timestamps_parse_to_null(spark):
    # Synthetic, deliberately malformed timestamps.
    malformed = [
        None,
        "",
        " ",
        "today",
        "12:30",
        "86400",
        "1741521600.5",
        "09/03/2025",
        "2025-02-29",
    ]
    malformed += [
        "2025-03-09T25:00:00",
        "2025-03-09T12:00:00+99:00",
        "9" * 30,
        "\N{FULLWIDTH DIGIT ONE}" * 10,
    ]
    assert normalize_values(spark, "string", malformed) == [None] * len(malformed)


@pytest.mark.parametrize(
    ("data_type", "value", "expected"),
    [
        ("timestamp", NOON, NOON),
        ("timestamp_ntz", datetime(2025, 3, 9, 12), NOON),
        ("date", date(2025, 3, 9), at("2025-03-09")),
        ("int", 1_741_521_600, NOON),
        ("bigint", 1_741_521_600, NOON),
        ("bigint", 2**62, None),
    ],
)
def test_normalizes_non_string_types(large_spark, data_type, value, expected):
    assert normalize_values(large_spark, data_type, [value]) == [expected]


def test_parses_epoch_milliseconds_from_bigint_and_string(spark):
    expected = [at("2025-03-09 12:00:00.250")]
    assert (
        normalize_values(spark, "bigint", [1_741_521_600_250], "milliseconds")
        == expected
    )
    assert (
        normalize_values(spark, "string", ["1741521600250"], "milliseconds") == expected
    )


def test_unsupported_type_raises_type_error(spark):
    with pytest.raises(TypeError, match="boolean"):
        normalize_values(spark, "boolean", [True])


def test_utc_date_handles_timestamps_before_and_after_epoch(large_spark):
    times = [at("2025-03-09 23:59:59.999999"), at("1969-12-31 23:59:59.5"), None]
    assert evaluate(large_spark, "timestamp", times, utc_date("value")) == [
        date(2025, 3, 9),
        date(1969, 12, 31),
        None,
    ]


def test_weeks_start_on_monday(spark):
    week_starts = evaluate(
        spark,
        "date",
        [date(2025, 1, 5), date(2025, 1, 6)],
        period_start(col("value"), "week"),
    )
    assert week_starts == [date(2024, 12, 30), date(2025, 1, 6)]
