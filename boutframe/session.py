"""Spark session defaults tuned for the jobs, and boutframe's own configuration keys."""

from pyspark.sql import SparkSession

SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JIT compiler skips larger methods, which then run several times slower than without code generation.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Loops and successive jobs generate identical classes; these settings let Spark reuse them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Pages and names compress well but are expensive per row, so small shuffles should still use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_GROUP_ROWS = "spark.boutframe.maxGroupRows"
"""Window partitions with at most this many rows are never split."""
MAX_BLOCK_PAIRS = "spark.boutframe.maxBlockPairs"
"""The fuzzy join splits oversized blocks until they produce at most this many candidate pairs in total."""
MAX_BROADCAST_KEYS = "spark.boutframe.maxBroadcastKeys"
"""Maximum number of lookup keys to broadcast."""
MAX_BROADCAST_BYTES = "spark.boutframe.maxBroadcastBytes"
"""Broadcast threshold, in bytes of memory, for tables with variable-size rows."""

TABLE_VERSION = "spark.boutframe.tableVersion"
"""Table version to read when an input folder has both: ``delivered`` (source data) or ``stored`` (job output)."""

_DEFAULT_LIMITS = {
    MAX_GROUP_ROWS: 25_000,
    MAX_BLOCK_PAIRS: 50_000_000,
    MAX_BROADCAST_KEYS: 500_000,
    MAX_BROADCAST_BYTES: 32 << 20,
}


def build_session(
    app_name: str = "boutframe", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and resources are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SPARK_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def get_size_limit(spark: SparkSession, config_key: str) -> int:
    """Return a size limit from the session config, or its default. Limits affect query plans, never results."""
    return int(spark.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive execution coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
