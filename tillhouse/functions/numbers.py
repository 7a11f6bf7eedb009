"""Column expressions for numeric and monetary values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, pmod, try_divide, when

from tillhouse.functions.text import matches_pattern, strip

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null if the denominator is zero."""
    return try_divide(numerator, denominator)


def floor_divide(number: Column, divisor: int) -> Column:
    """Floor-divide an integer column, avoiding the precision loss of a cast to double."""
    return call_function("div", number - pmod(number, lit(divisor)), lit(divisor))


def is_finite(number: Column) -> Column:
    """Check whether a double is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def to_cents(amount: Column) -> Column:
    """Cast a double to a two-place decimal, rounding half away from zero; null if non-finite or on overflow."""
    return amount.try_cast(MONEY_TOTAL_TYPE)


def zero_if_null(number: Column | str) -> Column:
    """Replace null with 0 of the same type."""
    return coalesce(number, lit(0))


def parse_whole_number(text: Column) -> Column:
    """Parse an optionally signed integer string as a bigint; null if invalid."""
    return when(matches_pattern(text, r"[+-]?\d+"), strip(text).try_cast("bigint"))


def parse_money(text: Column) -> Column:
    """Parse a plain decimal string as `MONEY_TYPE`, rounding half away from zero; null if invalid."""
    return when(
        matches_pattern(text, r"[+-]?(?:\d++\.?\d*|\.\d+)"),
        strip(text).try_cast(MONEY_TYPE),
    )
