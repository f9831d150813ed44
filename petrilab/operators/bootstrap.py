"""Bootstrap confidence intervals of group means, for the error bars of a bar chart."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    get,
    lit,
    percentile,
    pmod,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from petrilab.functions.numbers import finite, total
from petrilab.operators.partitioning import salted_join
from petrilab.workspace import materialize

# Approximate number of a group's distinct values that are resampled together in one task.
VALUES_PER_SLICE = 2048


def bootstrap_mean_intervals(
    df: DataFrame,
    group_col: str,
    measure_col: str,
    confidence: float = 0.95,
    resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return ``n``, ``mean``, ``ci_low`` and ``ci_high`` of each non-null group's finite values.

    Every resample draws exactly ``n`` values with replacement. Values are pre-aggregated to counts,
    and each group's distinct values are hashed into slices so that no task holds a whole group. A
    multinomial draw allocates the ``n`` draws across the slices, which are then sampled separately.
    Seeding by group and slice makes the bounds independent of row order and cluster size. The
    bounds are null for groups with fewer than two values.
    """
    value_counts = materialize(
        df.filter(col(group_col).isNotNull())
        .groupBy(group_col, finite(measure_col).alias("value"))
        .count()
    )
    n = total(when(col("value").isNotNull(), col("count")))
    group_stats = value_counts.groupBy(group_col).agg(
        n.alias("n"),
        try_divide(F.sum(col("value") * col("count")), n).alias("mean"),
        ceil(count("value") / VALUES_PER_SLICE).alias("slices"),
    )
    slices = materialize(
        salted_join(
            value_counts.dropna(),
            group_stats.filter(col("n") > 1),
            [group_col],
            spread_by="value",
        )
        .groupBy(group_col, pmod(xxhash64("value"), col("slices")).alias("slice"))
        .agg(
            F.sum("count").alias("size"),
            sort_array(collect_list(struct("value", "count"))).alias("values"),
        )
        .withColumn("seed", xxhash64(group_col, "slice", lit(seed)))
    )
    tail_prob = (1 - confidence) / 2
    bounds = (
        _compute_resample_means(slices, group_col, resamples)
        .groupBy(group_col)
        .agg(percentile("resampled_mean", [tail_prob, 1 - tail_prob]).alias("bounds"))
    )
    return group_stats.join(bounds, group_col, "left").select(
        group_col,
        "n",
        "mean",
        get("bounds", 0).alias("ci_low"),
        get("bounds", 1).alias("ci_high"),
    )


def _compute_resample_means(
    slices: DataFrame, group_col: str, resamples: int
) -> DataFrame:
    """Return one mean per group and resample, aggregated from the per-slice partial sums."""

    @arrow_udf("array<double>")
    def resample_sums(
        values: pa.Array, allocations: pa.Array, seeds: pa.Array
    ) -> pa.Array:
        sums = []
        for value_counts, n_draws, seed in zip(values, allocations, seeds):
            distinct_values, counts = (
                field.to_numpy() for field in value_counts.values.flatten()
            )
            draws = _make_rng(seed, 1).multinomial(
                n_draws.values.to_numpy(), counts / counts.sum()
            )
            sums.append((draws * distinct_values).sum(axis=1))
        return pa.array(sums, pa.list_(pa.float64()))

    # Slices are small but CPU-intensive, so set the partition count explicitly, not by data size.
    n_partitions = slices.sparkSession.sparkContext.defaultParallelism
    return (
        slices.repartition(n_partitions, group_col, "slice")
        .join(_allocate_draws(slices, group_col, resamples), [group_col, "slice"])
        .withColumn("sums", resample_sums("values", "shares", "seed"))
        .select(
            group_col,
            posexplode(arrays_zip("sums", "shares")).alias("resample", "drawn"),
        )
        .groupBy(group_col, "resample")
        .agg((F.sum("drawn.sums") / F.sum("drawn.shares")).alias("resampled_mean"))
    )


def _allocate_draws(slices: DataFrame, group_col: str, resamples: int) -> DataFrame:
    """Allocate each resample's draws to slices, sampling a multinomial as conditional binomials."""

    def allocate_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group_slices = pa.Table.from_batches(batches).sort_by("slice")
        rng = _make_rng(group_slices["seed"][0], 0)
        sizes = group_slices["size"].to_numpy()
        remaining_draws = np.full(resamples, sizes.sum())
        for i, probability in enumerate(sizes / np.cumsum(sizes[::-1])[::-1]):
            n_draws = rng.binomial(remaining_draws, probability)
            remaining_draws -= n_draws
            slice_key = group_slices.select([group_col, "slice"]).slice(i, 1)
            yield from slice_key.append_column(
                "shares", pa.array([n_draws])
            ).to_batches()

    schema = StructType([*slices.select(group_col, "slice").schema])
    schema.add("shares", ArrayType(LongType()))
    return slices.drop("values").groupBy(group_col).applyInArrow(allocate_group, schema)


def _make_rng(seed: pa.Scalar, stream_id: int) -> np.random.Generator:
    return np.random.default_rng([seed.as_py() % 2**64, stream_id])
