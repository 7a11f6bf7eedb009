"""Column expressions for building array literals and searching sorted arrays."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, lit, try_element_at, when


def literal_array(elements: Iterable, element_type: str) -> Column:
    """Build an array literal from Python values, using dicts for structs.

    The array is passed to Spark as a single JSON string that the optimizer constant-folds, which is much
    faster than creating one literal per element.
    """
    return from_json(
        lit(json.dumps(list(elements), default=str)),
        f"array<{element_type}>",
        {"mode": "FAILFAST"},
    )


def count_at_or_below(value: Column, sorted_array: Column, max_length: int) -> Column:
    """Count elements <= `value` by binary search in an ascending array of at most `max_length` elements."""

    def advance(acc: Column, step: Column) -> Column:
        return when(
            try_element_at(sorted_array, acc + step) <= value, acc + step
        ).otherwise(acc)

    steps = [2**bit for bit in reversed(range(max_length.bit_length()))]
    return aggregate(literal_array(steps, "int"), lit(0), advance)
