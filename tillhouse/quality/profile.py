"""Column profiling, for comparing a table's actual data with its column descriptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
)
from pyspark.sql.types import NumericType, StringType, StructField, TimestampType

from tillhouse.functions.sketches import distinct_estimate, distinct_sketch


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with its null count, approximate distinct count and range, in a single scan.

    The range is the min and max value for numeric and timestamp columns, and the min and max length for strings.
    """
    column_stats = array(*map(_column_stats, df.schema.fields))
    summary = df.agg(count("*").alias("row_count"), column_stats.alias("columns"))
    return summary.select(
        lit(table_name).alias("table_name"), "row_count", inline("columns")
    )


def _column_stats(field: StructField) -> Column:
    value = col(field.name)
    stats = {
        "column_name": lit(field.name),
        "null_count": count_if(value.isNull()),
        "approx_distinct": distinct_estimate(distinct_sketch(field.name)),
    }
    for name, input_type, measure, output_type in (
        ("number", NumericType, value, "double"),
        ("time", TimestampType, value, "timestamp"),
        ("length", StringType, length(value), "int"),
    ):
        type_matches = isinstance(field.dataType, input_type)
        for bound, aggregate in (("min", F.min), ("max", F.max)):
            stats[f"{bound}_{name}"] = (
                aggregate(measure) if type_matches else lit(None)
            ).cast(output_type)
    return struct(*[stat.alias(name) for name, stat in stats.items()])
