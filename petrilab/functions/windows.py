"""Series calculations over a partitioned, ordered window.

Each window partition is processed by a single task, so use these only on series of bounded length,
such as one row per day. :mod:`petrilab.operators.ordering` handles series of any length.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, first, when

from petrilab.functions.expressions import ColumnOrName, column

DAYS_PER_WEEK = 7


def running_sum(value: ColumnOrName, series: WindowSpec) -> Column:
    """Return the cumulative sum, ignoring nulls; null until the first non-null value."""
    return F.sum(value).over(
        series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def trailing_mean(
    value: ColumnOrName, series: WindowSpec, n: int = DAYS_PER_WEEK
) -> Column:
    """Return the moving average of the last ``n`` rows; null unless all ``n`` are non-null."""
    if n < 1:
        raise ValueError("a trailing mean needs at least one row")
    frame = series.rowsBetween(1 - n, Window.currentRow)
    return when(count(value).over(frame) == n, F.sum(value).over(frame) / n)


def rebased(value: ColumnOrName, series: WindowSpec) -> Column:
    """Subtract the first value in the series from ``value``, so every series starts at zero."""
    frame = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return column(value) - first(value).over(frame)
