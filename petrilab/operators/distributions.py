"""Density estimates and pairwise correlations. Null, NaN and infinite values count as missing."""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    exp,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    signum,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from petrilab.functions.numbers import finite
from petrilab.operators.ordering import add_running_totals
from petrilab.operators.partitioning import salted_join
from petrilab.sources.literals import create_literal_df
from petrilab.workspace import materialize


def compute_density_curves(
    df: DataFrame, group_col: str, measure_col: str, steps: int = 100
) -> DataFrame:
    """Estimate each non-null group's Gaussian kernel ``density`` at ``steps`` evenly spaced ``x``.

    The ``bandwidth`` follows Scott's rule, and the curve extends three bandwidths beyond the data.
    Groups with fewer than two distinct values are omitted. The kernel is evaluated once per
    distinct value and weighted by its count.
    """
    value = col("value")
    bandwidth = col("bandwidth")
    values_df = df.select(group_col, finite(measure_col).alias("value")).dropna()
    group_stats = materialize(
        values_df.groupBy(group_col)
        .agg(
            count("*").alias("n"),
            (stddev_samp(value) * F.pow(count("*"), -0.2)).alias("bandwidth"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
        .filter(col("least") < col("greatest"))
    )
    start = col("least") - 3 * bandwidth
    stop = col("greatest") + 3 * bandwidth
    z = try_divide(col("x") - value, bandwidth)
    kernel_sum = F.sum(col("count") * exp(-z * z / 2))
    return (
        salted_join(
            values_df.groupBy(group_col, "value").count(),
            group_stats,
            [group_col],
            spread_by="value",
        )
        .withColumn("step", explode(sequence(lit(0), lit(steps - 1))))
        .withColumn("x", start + (stop - start) * col("step") / (steps - 1))
        .groupBy(group_col, "step", "n", "bandwidth", "x")
        .agg(
            try_divide(kernel_sum, col("n") * bandwidth * math.sqrt(math.tau)).alias(
                "density"
            )
        )
    )


def compute_correlations(df: DataFrame, measure_cols: Sequence[str]) -> DataFrame:
    """Return ``n``, ``pearson`` and ``spearman`` for every ``measure_x`` and ``measure_y``.

    Each pair uses its pairwise-complete rows. Ranks are exact within those rows, and ties get their
    average rank. The correlations are null if either measure has zero variance.
    """
    values_df = df.select(array(*map(finite, measure_cols)).alias("values"))
    ranks = _pairwise_ranks(values_df, len(measure_cols))
    for i in range(len(measure_cols)):
        measure_ranks = ranks.filter(col("measure") == i)
        values_df = salted_join(
            values_df.withColumn("value", col("values")[i]),
            measure_ranks.select("value", col("ranks").alias(f"ranks_{i}")),
            ["value"],
            spread_by="values",
            how="left",
            key_counts=measure_ranks,
        )

    def observation(x: int, y: int) -> Column:
        return struct(
            lit(sorted([measure_cols[x], measure_cols[y]])).alias("pair"),
            col("values")[x].alias("x"),
            col("values")[y].alias("y"),
            col(f"ranks_{x}")[y].alias("rank_x"),
            col(f"ranks_{y}")[x].alias("rank_y"),
        )

    def correlation(x: str, y: str) -> Column:
        corr = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        return when(has_variance, when(F.abs(corr) > 1, signum(corr)).otherwise(corr))

    pairs = combinations_with_replacement(range(len(measure_cols)), 2)
    correlations = (
        values_df.select(inline(array(*[observation(x, y) for x, y in pairs])))
        .dropna()
        .groupBy("pair")
        .agg(
            count("*").alias("n"),
            correlation("x", "y").alias("pearson"),
            correlation("rank_x", "rank_y").alias("spearman"),
        )
    )
    pair_rows = [(x, y, sorted([x, y])) for x, y in product(measure_cols, repeat=2)]
    schema = "measure_x string, measure_y string, pair array<string>"
    all_pairs = create_literal_df(df.sparkSession, pair_rows, schema)
    return all_pairs.join(correlations, "pair", "left").fillna({"n": 0}).drop("pair")


def _pairwise_ranks(values_df: DataFrame, n_measures: int) -> DataFrame:
    """Return each distinct ``value`` per ``measure``, with its average ``ranks`` in each pair."""
    count_cols = [f"with_{i}" for i in range(n_measures)]
    non_null_counts = [
        count(col("values")[i]).alias(name) for i, name in enumerate(count_cols)
    ]
    value_counts = (
        values_df.select("values", posexplode("values").alias("measure", "value"))
        .dropna(subset="value")
        .groupBy("measure", "value")
        .agg(count("*").alias("count"), *non_null_counts)
    )
    totals = {f"through_{name}": name for name in count_cols}
    ranks = array(
        *[
            col(total_col) - (col(count_col) - 1) / 2
            for total_col, count_col in totals.items()
        ]
    )
    cumulative_df = add_running_totals(value_counts, totals, ["value"], by=["measure"])
    return materialize(
        cumulative_df.select("measure", "value", "count", ranks.alias("ranks"))
    )
