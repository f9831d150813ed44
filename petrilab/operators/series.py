"""Gap filling and array collection for daily time series.

Inputs have one row per series and day, so the date range bounds the length of each series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    date_add,
    datediff,
    explode,
    flatten,
    get,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from petrilab.functions.dates import date_range
from petrilab.workspace import materialize


def fill_missing_dates(
    daily_df: DataFrame, by: Sequence[str], date_col: str = "day"
) -> DataFrame:
    """Fill every series with a row for each day between the table's minimum and maximum dates.

    All other columns are treated as measures and set to 0 on added days. ``step`` is the 0-based
    offset from the minimum date. Each row generates the missing dates that follow it, which avoids
    joining a date spine and leaves the result partitioned by series for downstream windows.
    """
    daily_df = materialize(daily_df)
    measures = [name for name in daily_df.columns if name not in (*by, date_col)]
    date_bounds = daily_df.agg(
        struct(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    ).scalar()
    window = Window.partitionBy(*by).orderBy(date_col)
    start = when(lag(date_col).over(window).isNull(), col("_calendar.first")).otherwise(
        col(date_col)
    )
    stop = coalesce(lead(date_col).over(window), date_add("_calendar.last", 1))
    is_observed = col("_day") == col(date_col)
    return (
        daily_df.withColumn("_calendar", date_bounds)
        .withColumns({"_start": start, "_stop": stop})
        .withColumn("_day", explode(date_range("_start", datediff("_stop", "_start"))))
        .select(
            *by,
            col("_day").alias(date_col),
            datediff("_day", "_calendar.first").alias("step"),
            *[
                when(is_observed, col(name)).otherwise(0).alias(name)
                for name in measures
            ],
        )
    )


def collect_daily_series(
    daily_df: DataFrame, by: Sequence[str], value_col: str, date_col: str = "day"
) -> DataFrame:
    """Return one row per series with its ``last_day`` and a ``history`` array.

    ``history`` has one double per day from the series' first date to its last; missing days are 0.
    """
    points = col("points")

    def zero_fill_gap(point: Column, index: Column) -> Column:
        gap = coalesce(
            datediff(point["day"], get(points, index - 1)["day"]) - 1, lit(0)
        )
        return concat(array_repeat(lit(0.0), gap), array(point["value"]))

    point = struct(
        col(date_col).alias("day"), col(value_col).cast("double").alias("value")
    )
    return (
        daily_df.groupBy(*by)
        .agg(
            sort_array(collect_list(point)).alias("points"),
            F.max(date_col).alias("last_day"),
        )
        .select(
            *by, "last_day", flatten(transform(points, zero_fill_gap)).alias("history")
        )
    )
