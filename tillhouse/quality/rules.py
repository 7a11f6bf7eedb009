"""Declarative data quality tests. Null values pass every test except `NotNull`.

Each test can return its own violations, and `run_tests` counts failures for a batch of tests.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillhouse.frames import create_literal_df, union_all
from tillhouse.operators.grouping import find_duplicate_candidates, repeated_hashes
from tillhouse.operators.latest import find_duplicate_keys
from tillhouse.operators.skew import exceeds_skew_threshold, key_bucket
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sizes import is_large

Relations = Callable[[str], DataFrame]


@dataclass(frozen=True)
class DataTest:
    """Base class for a data test on a model column. `severity` is 'error' or 'warn'."""

    model: str
    column: str
    severity: str = field(default="error", kw_only=True)
    kind: ClassVar[str]

    @property
    def name(self) -> str:
        return self.kind

    @property
    def reads(self) -> tuple[str, ...]:
        """Names of the models this test depends on."""
        return (self.model,)

    def offenders(self, load_model: Relations) -> DataFrame:
        """Return the violations, empty if the test passes. `load_model` maps a model name to its DataFrame."""
        raise NotImplementedError


@dataclass(frozen=True)
class RowTest(DataTest):
    """A test evaluated independently on each row. Violations are the model's failing rows."""

    def is_broken(self) -> Column:
        """Return a predicate that is true for failing rows and false or null otherwise."""
        raise NotImplementedError

    def offenders(self, load_model: Relations) -> DataFrame:
        return load_model(self.model).where(self.is_broken())


@dataclass(frozen=True)
class NotNull(RowTest):
    """Check that the column is not null. Empty strings pass."""

    kind = "not_null"

    def is_broken(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedValues(RowTest):
    """Check that the column exactly matches one of the accepted values."""

    values: tuple
    kind = "accepted_values"

    def is_broken(self) -> Column:
        return col(self.column).isNotNull() & ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class AcceptedRange(RowTest):
    """Check that the column is within a range. Both bounds are optional."""

    low: float | Decimal | None = None
    high: float | Decimal | None = None
    inclusive: bool = True
    kind = "accepted_range"

    def is_broken(self) -> Column:
        value = col(self.column)
        low = lit(self.low)
        high = lit(self.high)
        return (
            (value < low) | (value > high)
            if self.inclusive
            else (value <= low) | (value >= high)
        )


@dataclass(frozen=True)
class BusinessRule(RowTest):
    """Check that no row matches the Spark SQL predicate `broken_when`."""

    title: str
    broken_when: str

    @property
    def name(self) -> str:
        return self.title

    def is_broken(self) -> Column:
        return expr(self.broken_when)


@dataclass(frozen=True)
class Unique(DataTest):
    """Check that the column is unique. Use `together_with` to add columns for a composite key.

    Violations are the duplicate keys with their `row_count`. Each duplicate key counts as one failure.
    """

    together_with: tuple[str, ...] = ()
    kind = "unique"

    def offenders(self, load_model: Relations) -> DataFrame:
        return find_duplicate_keys(
            load_model(self.model), self.column, *self.together_with
        )


@dataclass(frozen=True)
class Relationship(DataTest):
    """Check referential integrity: every value must exist in the parent model's column.

    Violations are the unmatched keys with their `row_count`. Each orphaned row counts as one failure.
    """

    parent: str
    parent_column: str
    kind = "relationships"

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.model, self.parent)

    def offenders(self, load_model: Relations) -> DataFrame:
        child_df = load_model(self.model).where(col(self.column).isNotNull())
        parent_keys = (
            load_model(self.parent)
            .select(col(self.parent_column).alias(self.column))
            .distinct()
        )
        key_counts = child_df.groupBy(self.column).agg(count("*").alias("row_count"))
        return key_counts.join(parent_keys, self.column, "left_anti")


def run_tests(tests: Sequence[DataTest], load_model: Relations) -> DataFrame:
    """Run the tests and return one row per test with its `failures` count, including passing tests.

    Regardless of the number of tests, each model is scanned once and all tests share one large shuffle.
    Keys are partially aggregated before the shuffle, so hot keys add no cost. Only the unique key columns of
    large models are rescanned: once to count their hashes, and again only if there are duplicate hashes.
    """
    unique_tests = {
        test_no: test for test_no, test in enumerate(tests) if isinstance(test, Unique)
    }
    large_tests = {
        test_no: test
        for test_no, test in unique_tests.items()
        if is_large(load_model(test.model))
    }
    failure_counts = _count_failures(
        _build_findings(tests, load_model, large_tests), unique_tests
    )
    if large_tests:
        failure_counts = _add_large_key_failures(
            failure_counts, large_tests, load_model
        )
    test_metadata = create_literal_df(
        failure_counts.sparkSession,
        [
            {
                "test_no": n,
                "model": t.model,
                "column_name": t.column,
                "test_name": t.name,
                "severity": t.severity,
            }
            for n, t in enumerate(tests)
        ],
        "test_no int, model string, column_name string, test_name string, severity string",
    )
    total = coalesce("failures", lit(0))
    # Safe to broadcast: the counts have at most one row per test.
    return test_metadata.join(broadcast(failure_counts), "test_no", "left").select(
        "model",
        "column_name",
        "test_name",
        total.alias("failures"),
        (total == 0).alias("passed"),
        "severity",
    )


def _count_failures(findings: DataFrame, unique_test_nos: Collection[int]) -> DataFrame:
    """Aggregate findings per test into `failures`, `most_rows` (max rows per key) and `all_rows` (total rows)."""
    is_unique_test = col("test_no").isin(list(unique_test_nos))
    failures = when(is_unique_test, when(col("rows") > 1, 1)).when(
        ~col("has_parent"), col("rows")
    )
    return (
        findings.groupBy("test_no", "key")
        .agg(count("*").alias("rows"), bool_or("is_parent").alias("has_parent"))
        .groupBy("test_no")
        .agg(
            F.sum(failures).alias("failures"),
            F.max("rows").alias("most_rows"),
            F.sum("rows").alias("all_rows"),
        )
    )


def _add_large_key_failures(
    counts: DataFrame, large_tests: Mapping[int, Unique], load_model: Relations
) -> DataFrame:
    """Return failure counts for all tests, replacing the bucket-level `counts` of `large_tests` with exact ones."""
    spark = counts.sparkSession
    stats = {row.test_no: row for row in counts.collect()}

    def find_candidates(
        test_no: int, test: Unique
    ) -> tuple[DataFrame, list[Column]] | None:
        key_cols = (test.column, *test.together_with)
        keys_df = (
            load_model(test.model)
            .select([col(name).cast("string") for name in key_cols])
            .dropna()
        )
        may_be_hot = exceeds_skew_threshold(
            spark, stats[test_no].most_rows, stats[test_no].all_rows
        )
        hashes = materialize(
            repeated_hashes(keys_df, *key_cols, may_be_hot=may_be_hot),
            "repeated-hashes",
        )
        if hashes.isEmpty():
            return None
        return find_duplicate_candidates(keys_df, *key_cols, hashes=hashes), [
            _build_key_finding(test_no, *key_cols)
        ]

    other_counts = [
        {"test_no": n, "failures": row.failures}
        for n, row in stats.items()
        if n not in large_tests
    ]
    other_df = create_literal_df(spark, other_counts, "test_no int, failures bigint")
    tasks = [
        partial(find_candidates, n, test)
        for n, test in large_tests.items()
        if n in stats
    ]
    candidates = [result for result in run_concurrently(spark, tasks) if result]
    return (
        union_all([other_df, _count_failures(_union_findings(candidates), large_tests)])
        if candidates
        else other_df
    )


def _build_findings(
    tests: Sequence[DataTest], load_model: Relations, large_test_nos: Collection[int]
) -> DataFrame:
    """Build findings per row and test: the row's key for key-based tests, or an empty key for a failed row test.

    Uniqueness tests in `large_test_nos` emit only the key's hash bucket, which is used to detect possible hot keys.
    """
    by_model = defaultdict(list)
    for test_no, test in enumerate(tests):
        if isinstance(test, RowTest):
            by_model[test.model].append(
                _build_finding(test_no, test.is_broken(), lit(""))
            )
        elif isinstance(test, Unique):
            finding = _build_key_finding(test_no, test.column, *test.together_with)
            if test_no in large_test_nos:
                bucket = key_bucket(
                    load_model(test.model).sparkSession, xxhash64(finding["key"])
                )
                finding = finding.withField("key", bucket.cast("string"))
            by_model[test.model].append(finding)
        elif isinstance(test, Relationship):
            by_model[test.model].append(_build_key_finding(test_no, test.column))
            by_model[test.parent].append(
                _build_key_finding(test_no, test.parent_column, is_parent=True)
            )
        else:
            raise TypeError(f"Can't run a test of the kind {type(test).__name__}.")
    return _union_findings(
        (load_model(model), findings) for model, findings in by_model.items()
    )


def _union_findings(sources: Iterable[tuple[DataFrame, list[Column]]]) -> DataFrame:
    findings_df = union_all(
        df.select(inline(array(*findings))) for df, findings in sources
    )
    return findings_df.where(col("test_no").isNotNull())


def _build_finding(
    test_no: int, condition: Column, key: Column, is_parent: bool = False
) -> Column:
    return struct(
        when(condition, test_no).alias("test_no"),
        key.alias("key"),
        lit(is_parent).alias("is_parent"),
    )


def _build_key_finding(test_no: int, *columns: str, is_parent: bool = False) -> Column:
    parts = [col(name).cast("string") for name in columns]
    all_not_null = expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
    return _build_finding(
        test_no,
        all_not_null,
        parts[0] if len(parts) == 1 else to_json(array(*parts)),
        is_parent,
    )
