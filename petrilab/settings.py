"""Context managers that tune the Spark session configuration for individual steps.

Each setting applies only within its ``with`` block and never overrides a user-configured value.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap file listing at two tasks per core, since a task per directory is mostly overhead."""
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    return _temporary_conf_default(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", num_tasks
    )


def adaptive_caching(spark: SparkSession) -> AbstractContextManager[None]:
    """Let AQE coalesce the partitions of cached results to avoid writing many small files."""
    return _temporary_conf_default(
        spark, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", True
    )


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files when a query finishes. Use for queries whose result is persisted."""
    return _temporary_conf_default(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
    )


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, setting: str, value: int | bool
) -> Iterator[None]:
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)
