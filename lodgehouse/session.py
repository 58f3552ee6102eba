"""SparkSession configuration and helpers for running independent jobs concurrently."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Required for correctness: timestamp strings have no time zone, and all days and months are UTC.
REQUIRED_SETTINGS = {"spark.sql.session.timeZone": "UTC"}

# Tuning defaults, applied only where the cluster has not configured a value.
DEFAULT_SETTINGS = {
    # INT96, Spark's default, has no usable statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split a skewed join partition once it is twice the median size and justifies a second task.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Avoid sorting wide booking rows: use a shuffled hash join if build-side partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
    # Avoid shuffling a table bucketed by id when the join keys are the id plus another column.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Avoid writing a small cached batch as one tiny file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Static settings, which can only be set before the session starts.
STARTUP_SETTINGS = {
    # Beyond 2,000 shuffle partitions Spark averages block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # A single run needs more generated classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Warns of a header/schema mismatch for every CSV file. The mismatch is intended; see ``csv_files``.
_HEADER_LOGGER = "org.apache.spark.sql.catalyst.csv.CSVHeaderChecker"


def build_session(app_name: str = "lodgehouse") -> SparkSession:
    """Start or reuse a session. Master, memory and parallelism come from ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    log_configurator = getattr(
        spark._jvm, "org.apache.logging.log4j.core.config.Configurator"
    )
    log_configurator.setLevel(_HEADER_LOGGER, "ERROR")
    return configure(spark)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to a running session, plus defaults for any unset options."""
    # Spark would otherwise start one task per path just to list a batch of small files.
    discovery_parallelism = max(spark.sparkContext.defaultParallelism, 16)
    discovery_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": discovery_parallelism
    }
    for key, value in (DEFAULT_SETTINGS | discovery_settings).items():
        set_default(spark, key, value)
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def set_default(spark: SparkSession, key: str, value: str | int) -> None:
    """Set a config value unless it is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def with_default(spark: SparkSession, key: str, value: str | int) -> SparkSession:
    """Clone the session and apply an extra default, leaving the original session unchanged."""
    # Clone via the JVM: a builder can add settings to a running session that ``conf.set`` rejects.
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    set_default(cloned_session, key, value)
    return cloned_session


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive execution coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 3,
) -> list[Result]:
    """Run ``job`` for each item on up to ``at_once`` threads and return the results in order.

    If a job fails, the others still run to completion before its exception is raised.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run all jobs concurrently and return their results in order."""
    return map_concurrently(spark, operator.call, jobs, at_once=len(jobs))
