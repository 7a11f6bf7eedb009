"""Audits that validate the models' assumptions about the source data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    bool_or,
    col,
    count,
    inline,
    lit,
    nullifzero,
    struct,
    trim,
    when,
    xxhash64,
)

from tillhouse.frames import union_all
from tillhouse.functions.keys import row_hash
from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators.diff import count_row_occurrences
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.operators.sieve import prefilter_by_hash
from tillhouse.plans.customers import BUSINESS_KEY
from tillhouse.plans.sales import LINE_KEY
from tillhouse.scratch import COMPACT, materialize
from tillhouse.sizes import is_large, estimate_partition_count
from tillhouse.sources import is_live


def find_line_count_issues(orders: DataFrame) -> DataFrame:
    """Return staged orders with no line items, or whose declared line count doesn't match their products."""
    product_ids = col("ordered_products.id")
    line_counts = orders.select(
        "sales_order_id",
        col("number_of_line_items").alias("declared_lines"),
        zero_if_null(array_size(product_ids)).cast("bigint").alias("element_count"),
        zero_if_null(array_size(array_except(product_ids, lit([None]))))
        .cast("bigint")
        .alias("distinct_products"),
    )
    issue = (
        when(col("element_count") == 0, "no_lines")
        .when(col("declared_lines").isNull(), "not_declared")
        .when(col("declared_lines") != col("distinct_products"), "count_mismatch")
        .when(col("element_count") > col("distinct_products"), "surplus_elements")
    )
    return line_counts.withColumn("issue", issue).where(col("issue").isNotNull())


def find_version_issues(customers: DataFrame) -> DataFrame:
    """Return staged customer versions with a null `valid_from`, or a tie, overlap or gap with the next version."""
    versions = customers.where(col(BUSINESS_KEY).isNotNull()).select(
        col("customer_id").alias("version_id"), BUSINESS_KEY, "valid_from", "valid_to"
    )
    start = col("valid_from")
    end = col("valid_to")
    next_start = col("next.valid_from")
    ordered = OrderedGroups.of(
        versions.where(start.isNotNull()), [BUSINESS_KEY], ["valid_from", "version_id"]
    )
    version_pairs = ordered.with_next(
        "next", struct("version_id", "valid_from")
    ).rows.where(next_start.isNotNull())
    issue = (
        when(start == next_start, "tie")
        .when(end.isNull() | (end > next_start), "overlap")
        .when(end < next_start, "gap")
    )
    issues = [
        version_pairs.select(
            "version_id",
            BUSINESS_KEY,
            issue.alias("issue"),
            col("next.version_id").alias("next_version_id"),
        ),
        versions.where(start.isNull()).select(
            "version_id", BUSINESS_KEY, lit("undated").alias("issue")
        ),
    ]
    return union_all(issues).where(col("issue").isNotNull())


def classify_time_format(value: Column) -> Column:
    """Classify a raw timestamp, valid or not, as 'missing', 'epoch_seconds', 'epoch_millis', 'iso' or 'other'."""
    text = trim(value.cast("string"))
    return (
        when(text.isNull() | (text == ""), "missing")
        .when(text.rlike(r"^\d{1,11}\z"), "epoch_seconds")
        .when(text.rlike(r"^\d{4}-\d{2}-\d{2}"), "iso")
        .when(text.rlike(r"^\d{12,14}\z"), "epoch_millis")
        .otherwise("other")
    )


def count_formats(
    raw: DataFrame, source_table: str, formats: Mapping[str, Column]
) -> DataFrame:
    """Return the count and minimum id of non-deleted rows per column and format, in a single scan."""
    stacked = array(
        *[
            struct(lit(c).alias("column_name"), fmt.alias("shape"))
            for c, fmt in formats.items()
        ]
    )
    return (
        raw.where(is_live())
        .select(lit(source_table).alias("source_table"), "id", inline(stacked))
        .groupBy("source_table", "column_name", "shape")
        .agg(count("*").alias("row_count"), F.min("id").alias("first_id"))
    )


def detect_sales_drift(incremental: DataFrame, reloaded: DataFrame) -> DataFrame:
    """Return line keys that are 'missing', 'stale' or 'changed' in the incremental fact versus a full reload."""
    if is_large(incremental) or is_large(reloaded):
        incremental, reloaded = _drop_unchanged_keys(
            incremental, materialize(reloaded, "reloaded-lines", COMPACT)
        )
    old_count = col("old_copies")
    new_count = col("new_copies")
    key_totals = (
        count_row_occurrences(incremental, reloaded)
        .groupBy(LINE_KEY)
        .agg(
            bool_or(old_count != new_count).alias("differs"),
            F.sum(old_count).alias("kept_lines"),
            F.sum(new_count).alias("reloaded_lines"),
            F.sum(nullifzero(old_count) * col("line_revenue")).alias("kept_revenue"),
            F.sum(nullifzero(new_count) * col("line_revenue")).alias(
                "reloaded_revenue"
            ),
        )
    )
    drift_type = (
        when(col("kept_lines") == 0, "missing")
        .when(col("reloaded_lines") == 0, "stale")
        .otherwise("changed")
    )
    return key_totals.where("differs").select(
        LINE_KEY,
        drift_type.alias("difference"),
        "kept_lines",
        "reloaded_lines",
        "kept_revenue",
        "reloaded_revenue",
    )


def _drop_unchanged_keys(
    incremental: DataFrame, reloaded: DataFrame
) -> list[DataFrame]:
    """Drop most unchanged line keys from both inputs, shuffling key and row hashes instead of full rows."""
    key_hash = xxhash64(LINE_KEY)
    lines = union_all(
        [incremental.withColumn("_sign", lit(-1)), reloaded.withColumn("_sign", lit(1))]
    )
    hashes = lines.select(
        key_hash.alias("key_hash"),
        row_hash(*incremental.columns).alias("digest"),
        "_sign",
    )
    # Identical lines belong to a single order, so there are no hot keys and map-side aggregation saves nothing.
    grouped = hashes.repartition(
        estimate_partition_count(hashes), "key_hash", "digest"
    ).groupBy("key_hash", "digest")
    unmatched = grouped.agg(F.sum("_sign").alias("balance")).where(col("balance") != 0)
    changed_key_hashes = materialize(unmatched.select("key_hash"), "unequal-lines")
    return [
        prefilter_by_hash(df, key_hash, changed_key_hashes)[0]
        for df in (incremental, reloaded)
    ]
