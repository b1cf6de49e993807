"""Spark session configuration and concurrent execution of independent steps."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SQL_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One course can dominate the data, so split skewed partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with a hot key compress well, so their size in bytes understates their processing cost.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

# Local mode processes less data and needs smaller partitions to keep all cores busy.
LOCAL_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
}

# These only reduce planning time, and must be set at session startup.
STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
INITIAL_PARTITION_NUM = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Compressed text grows about fivefold in memory.
STORED_BYTES_PER_PARTITION = 32 << 20
MAX_PARTITIONS = 200_000
MAX_THREADS = 16


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.conf.get("spark.master", "").startswith("local")


def apply_session_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's defaults without overriding explicitly configured settings."""
    settings = dict(SQL_SETTINGS)
    if is_local(spark):
        cores = spark.sparkContext.defaultParallelism
        settings |= LOCAL_SETTINGS
        settings["spark.sql.shuffle.partitions"] = str(2 * cores)
        settings["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(
            cores
        )
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Build a tuned session. The master and resources come from ``settings`` or spark-submit."""
    defaults = {
        "spark.app.name": "peerlake",
        "spark.ui.enabled": "false",
        **STARTUP_SETTINGS,
    }
    return apply_session_defaults(
        SparkSession.builder.config(map=defaults | (settings or {})).getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return int(spark.conf.get(INITIAL_PARTITION_NUM, None) or default_partitions)


def scale_shuffle_partitions(spark: SparkSession, stored_bytes: int) -> None:
    """Increase the initial shuffle partition count if it is too low for a table of this size."""
    required_partitions = min(
        stored_bytes // STORED_BYTES_PER_PARTITION, MAX_PARTITIONS
    )
    if required_partitions > get_shuffle_partitions(spark):
        spark.conf.set(INITIAL_PARTITION_NUM, required_partitions)


def limit_arrow_batch_size(spark: SparkSession, max_bytes: int) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless a limit is already set."""
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, max_bytes)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
