"""Date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_add,
    date_sub,
    hour,
    lit,
    make_dt_interval,
    sequence,
    weekday,
    when,
)

from petrilab.functions.expressions import ColumnOrName, column


def date_range(start: ColumnOrName, periods: ColumnOrName) -> Column:
    """Return ``periods`` consecutive dates from ``start``; empty unless ``periods`` is positive."""
    dates = sequence(start, date_add(start, column(periods) - 1))
    return when(column(periods) > 0, dates).otherwise(array().cast("array<date>"))


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before ``date``."""
    return date_sub(date, weekday(date))


def hour_start(moment: ColumnOrName) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    midnight = column(moment).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(moment))
