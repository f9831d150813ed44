"""Mergeable quantile sketches stored as DataFrames (DDSketch; Masson, Rim and Lee, 2019).

A sketch counts non-negative values in buckets of geometrically increasing width. It has at most a
few thousand rows regardless of input size, sketches merge by summing their counts, and quantile
estimates are within 1% relative error. There is no sampling, so results are deterministic.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, ln, when

RELATIVE_ERROR = 0.01

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Bucket for zero and all values below roughly 1e-9.
_ZERO_BUCKET = -1024


def build_quantile_sketch(
    df: DataFrame, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Build a sketch (``bucket``, ``count``) of the non-null ``value_col`` values per group."""
    bucket = greatest(ceil(ln(value_col) / math.log(_GAMMA)), lit(_ZERO_BUCKET))
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*by, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge the sketches of finer-grained groups or multiple batches into one per group."""
    return sketches.groupBy(*by, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``count`` and one named estimate column per entry in ``quantiles``."""
    window = Window.partitionBy(*by)
    bucket = col("bucket")
    bucket_value = when(
        bucket > _ZERO_BUCKET, 2 * F.pow(_GAMMA, bucket) / (_GAMMA + 1)
    ).otherwise(0.0)
    quantile_exprs = {
        name: F.min(when(col("so_far") >= quantile * col("total"), bucket_value)).alias(
            name
        )
        for name, quantile in quantiles.items()
    }
    return (
        sketches.withColumn("so_far", F.sum("count").over(window.orderBy("bucket")))
        .withColumn("total", F.sum("count").over(window))
        .groupBy(*by)
        .agg(F.sum("count").alias("count"), *quantile_exprs.values())
    )
