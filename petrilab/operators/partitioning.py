"""Repartitioning and skew handling to balance work across the cluster."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Maximum number of rows of one key to process in a single task.
ROWS_PER_TASK = 500_000
# Caps the broadcast list of hot keys. Any key past the cap has under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000

_MIN_SPLIT_BYTES = 4 * 2**20
_MAX_SPLIT_BYTES = 128 * 2**20
# Estimated cost of opening a file, expressed in bytes read.
_FILE_OPEN_COST_BYTES = 2**16


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    A scan large enough to provide splits for at least half the cores is returned unchanged, so
    large inputs are never shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores)
        if 2 * _scan_size_bytes(df) < n_cores * _MIN_SPLIT_BYTES
        else df
    )


def repartition_by_size(df: DataFrame, size_col: str = "size_bytes") -> DataFrame:
    """Distribute narrow rows round-robin, largest first, by the bytes to read in ``size_col``.

    Every core gets a task, and each task gets about one standard split or a single larger row.
    ``df`` is evaluated twice, so materialize it first if it is expensive to compute.
    """
    n_rows, n_bytes = df.agg(
        count("*"), F.sum(col(size_col) + _FILE_OPEN_COST_BYTES)
    ).first()
    if not n_rows:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_rows, max(n_cores, math.ceil(n_bytes / _MAX_SPLIT_BYTES)))
    round_robin_index = monotonically_increasing_id() + F.hash(spark_partition_id())
    return (
        df.sortWithinPartitions(desc(size_col), *df.columns)
        .withColumn("_task", pmod(round_robin_index, lit(n_tasks)).cast("int"))
        .repartitionById(n_tasks, "_task")
        .drop("_task")
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    key_counts: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join a skewed ``df`` to a ``lookup`` of any size with few rows per key, avoiding stragglers.

    A lookup within the session's broadcast threshold uses a plain join. Otherwise, hot keys are
    salted with a hash of ``spread_by``, and only their lookup rows are replicated for each salt.
    Rows with a null join key never match and are also spread across partitions.

    ``how`` must be ``inner`` or ``left``. ``key_counts`` holds the join keys and their ``count``
    in ``df``; pass it when available to avoid an extra scan.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    keys = list(keys)
    if _is_broadcastable(lookup):
        return df.join(lookup, keys, how)
    if key_counts is None:
        key_counts = df.groupBy(*keys).count()
    hot_keys = broadcast(
        key_counts.filter(col("count") > rows_per_task)
        .orderBy(desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, ceil(col("count") / rows_per_task).alias("_splits"))
    )
    n_salts = coalesce("_splits", lit(1))
    row_hash = xxhash64(spread_by)
    has_null_key = reduce(or_, (col(key).isNull() for key in keys))
    salt = when(has_null_key, row_hash).otherwise(pmod(row_hash, n_salts))
    all_salts = explode(sequence(lit(0), n_salts - 1))

    salted = df.join(hot_keys, keys, "left").withColumn("_salt", salt).drop("_splits")
    replicated = (
        lookup.join(hot_keys, keys, "left")
        .withColumn("_salt", all_salts)
        .drop("_splits")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _plan_size_bytes(df._jdf.queryExecution().optimizedPlan()) <= threshold


def _scan_size_bytes(df: DataFrame) -> int:
    """Return the total size of a scan's input files, based on Spark's file listing."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_plan_size_bytes(sources.apply(i)) for i in range(sources.size()))


def _plan_size_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))
