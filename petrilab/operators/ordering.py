"""Distributed window operations for ordered data that is too large for one task.

An unpartitioned window moves the whole table to a single task. These operators range-partition
the table instead, process the partitions in parallel, and use one summary row per partition to
carry over state from the preceding ones. ``order_by`` must be unique within a series.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from petrilab.functions.expressions import ColumnOrName
from petrilab.functions.windows import running_sum, trailing_mean
from petrilab.workspace import materialize

_BLOCK_ROWS = 4096


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive global row numbers as ``output_col``, beginning at ``start``."""
    sorted_df = _assign_range_partitions(df, order_by).sortWithinPartitions(*order_by)
    partitioned_df = materialize(
        sorted_df.withColumn("_row", monotonically_increasing_id())
    )
    sizes = partitioned_df.groupBy("_series", "_range").agg(
        count("*").alias("size"), F.min("_row").alias("first_row")
    )
    rows_before = running_sum("size", _range_window()) - col("size")
    offsets = sizes.select(
        "_range", (rows_before - col("first_row") + start).alias("_shift")
    )
    return partitioned_df.join(broadcast(offsets), "_range").select(
        *df.columns, (col("_row") + col("_shift")).alias(output_col)
    )


def add_running_totals(
    df: DataFrame,
    totals: Mapping[str, str],
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add cumulative sums over the whole table, or per ``by`` series of any size.

    ``totals`` maps each output column to its source column. Nulls are ignored.
    """
    partitioned_df = materialize(_assign_range_partitions(df, order_by, by))
    subtotals = partitioned_df.groupBy("_series", "_range").agg(
        *[F.sum(source).alias(name) for name, source in totals.items()]
    )
    preceding = _range_window().rowsBetween(Window.unboundedPreceding, -1)
    # Only a partition's first series can continue from an earlier partition, so this has at most
    # one row per partition.
    carryover = (
        subtotals.select(
            "_series",
            "_range",
            struct(*[F.sum(name).over(preceding).alias(name) for name in totals]).alias(
                "_carry"
            ),
            count("*").over(preceding).alias("earlier_ranges"),
        )
        .filter(col("earlier_ranges") > 0)
        .drop("earlier_ranges")
    )
    partition_window = Window.partitionBy("_range", "_series").orderBy(*order_by)
    sums = {
        name: _null_safe_add(col("_carry")[name], running_sum(source, partition_window))
        for name, source in totals.items()
    }
    return (
        partitioned_df.join(broadcast(carryover), ["_series", "_range"], "left")
        .withColumns(sums)
        .drop("_series", "_range", "_carry")
    )


def add_moving_averages(
    df: DataFrame,
    means: Mapping[str, str],
    order_by: Sequence[ColumnOrName],
    n: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add trailing ``n``-row averages over the whole table, or per ``by`` series of any size.

    ``means`` maps each output column to its source column. Rows are split into fixed-size
    blocks, each of which overlaps the last ``n - 1`` rows of the previous block.
    """
    block_size = max(_BLOCK_ROWS, 16 * n)
    block_id = expr(f"_position div {block_size}")
    is_overlap = col("_position") % block_size > block_size - n
    blocks = when(is_overlap, array(block_id, block_id + 1)).otherwise(array(block_id))
    window = Window.partitionBy("_block", *by).orderBy("_position")
    return (
        add_row_numbers(df, [*by, *order_by], "_position")
        .withColumn("_block", explode(blocks))
        .withColumns(
            {name: trailing_mean(source, window, n) for name, source in means.items()}
        )
        .filter(col("_block") == block_id)
        .drop("_position", "_block")
    )


def _assign_range_partitions(
    df: DataFrame, order_by: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Range-partition without sorting, adding the ``_series`` key and ``_range`` partition ID.

    There is one range per shuffle partition, which bounds the size of the broadcast summaries.
    Materialize the result: range boundaries are sampled and can differ between evaluations.
    """
    helper_cols = {
        "_series": struct(*by) if by else lit(0),
        "_range": spark_partition_id(),
    }
    return df.repartitionByRange(*by, *order_by).withColumns(helper_cols)


def _range_window() -> WindowSpec:
    return Window.partitionBy("_series").orderBy("_range")


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)
