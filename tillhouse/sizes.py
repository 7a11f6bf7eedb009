"""Estimate DataFrame sizes from query plan statistics, without running the query."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import get_shuffle_partitions

ADVISED_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Compressed files expand to many times their on-disk size, and each task's partition must fit in memory.
SOURCE_BYTES_PER_TASK = 8 << 20
MOST_TASKS_PER_PARTITION = 64
# A broadcast hash table is about 5x the on-disk size, and the driver also holds the rows and a serialized copy.
GROWTH_ON_THE_DRIVER = 16


def fits_broadcast(df: DataFrame, expansion_factor: int = 1) -> bool:
    """Check whether the estimated size of `df` times `expansion_factor` is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        expansion_factor
        * int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def fits_driver(df: DataFrame) -> bool:
    """Check whether `df` plus driver memory overhead fits the broadcast threshold. For jobs with many broadcasts."""
    return fits_broadcast(df, GROWTH_ON_THE_DRIVER)


def is_large(df: DataFrame) -> bool:
    """Check whether the source tables of `df` exceed the session's advisory shuffle partition size."""
    return _estimate_source_bytes(df) > _advisory_partition_bytes(df.sparkSession)


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate a partition count from the source size of `df`, with the session's shuffle partitions as the minimum."""
    min_partitions = get_shuffle_partitions(df.sparkSession)
    return max(
        min_partitions,
        min(
            _estimate_source_bytes(df) // SOURCE_BYTES_PER_TASK,
            min_partitions * MOST_TASKS_PER_PARTITION,
        ),
    )


def scaled_shuffle_settings(df: DataFrame) -> dict[str, str]:
    """Return settings that scale shuffle partition count, rather than partition size, with the source size of `df`."""
    advisory_bytes = min(
        _advisory_partition_bytes(df.sparkSession), SOURCE_BYTES_PER_TASK
    )
    return {
        "spark.sql.shuffle.partitions": str(estimate_partition_count(df)),
        ADVISED_SIZE_SETTING: str(advisory_bytes),
    }


def _advisory_partition_bytes(spark: SparkSession) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(ADVISED_SIZE_SETTING)
    )


def _estimate_source_bytes(df: DataFrame) -> int:
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )
