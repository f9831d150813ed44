"""Exact quantiles for groups of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from petrilab.functions.numbers import finite, total
from petrilab.operators.ordering import add_running_totals
from petrilab.operators.partitioning import salted_join
from petrilab.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def compute_box_plot_stats(
    df: DataFrame, group_col: str, value_col: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute ``n``, interpolated quartiles, whiskers and ``n_outliers`` per non-null group.

    Whiskers extend to the most extreme values within ``iqr_multiplier`` times the interquartile
    range (IQR) of the box. Spark's exact ``percentile`` collects each group in one task, so this
    ranks the distinct values across tasks instead.
    """
    value = col("value")
    counts = materialize(
        df.groupBy(group_col, finite(value_col).alias("value")).count().dropna()
    )
    group_sizes = counts.groupBy(group_col).agg(
        F.sum("count").alias("n"), count("*").alias("count")
    )
    cumulative_counts = add_running_totals(
        counts, {"through": "count"}, ["value"], by=[group_col]
    )

    def interpolate_quantile(probability: float) -> Column:
        rank = probability * (col("n") - 1)
        lower = F.min(when(col("through") > floor(rank), value))
        upper = F.min(when(col("through") > ceil(rank), value))
        return lower + (upper - lower) * (rank - floor(rank))

    quartiles = (
        salted_join(
            cumulative_counts,
            group_sizes.drop("count"),
            [group_col],
            "value",
            key_counts=group_sizes,
        )
        .groupBy(group_col, "n")
        .agg(
            *[
                interpolate_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ]
        )
    )
    # The tolerance stops floating-point error from flagging a value on the boundary as an outlier.
    margin = (iqr_multiplier + 1e-9) * (col("q3") - col("q1"))
    is_inlier = value.between(col("q1") - margin, col("q3") + margin)
    return (
        salted_join(counts, quartiles, [group_col], "value", key_counts=group_sizes)
        .groupBy(group_col, "n", *QUARTILES)
        .agg(
            F.min(when(is_inlier, value)).alias("whisker_low"),
            F.max(when(is_inlier, value)).alias("whisker_high"),
            total(when(~is_inlier, col("count"))).alias("n_outliers"),
        )
    )
