"""SparkSession helpers for tests."""

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from tillhouse.session import build_session

# Disable auto-broadcast so joins are planned as for large tables, and use a time zone far from UTC.
LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}
# Also lower the AQE target partition size to 1 KB, so that small inputs span multiple tasks.
LARGE_TABLE_CONF = {
    **LARGE_CLUSTER_CONF,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_local_session(base_dir: Path) -> SparkSession:
    """Return the active session, or create a local one that stores its files in `base_dir`."""
    spark = SparkSession.getActiveSession() or build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(base_dir / "shared"))
    return spark


def create_session_with_conf(
    spark: SparkSession, conf: Mapping[str, str]
) -> SparkSession:
    """Create a new session on the same SparkContext with the given config overrides."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session
