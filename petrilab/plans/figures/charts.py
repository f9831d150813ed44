"""Data preparation for line, scatter, bar and faceted charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, desc_nulls_last, lit, size, zeroifnull

from petrilab.functions.numbers import finite
from petrilab.functions.windows import (
    DAYS_PER_WEEK,
    rebased,
    running_sum,
    trailing_mean,
)
from petrilab.operators.bootstrap import bootstrap_mean_intervals
from petrilab.operators.distributions import (
    compute_correlations,
    compute_density_curves,
)
from petrilab.operators.encodings import (
    add_category_indexes,
    assign_facet_panels,
    ranked_bars,
    scatter_table,
)
from petrilab.operators.ordering import (
    add_row_numbers,
    add_running_totals,
    add_moving_averages,
)
from petrilab.operators.quantiles import compute_box_plot_stats
from petrilab.operators.reshape import array_to_columns, array_to_rows, wide_to_long
from petrilab.operators.series import fill_missing_dates
from petrilab.plans.datasets import load_dataset

CAR_MEASURES = (
    "model_year",
    "displacement",
    "horsepower",
    "weight",
    "acceleration",
    "mpg",
)
LINES = ("A", "B", "C", "D")
# The date corresponding to ``day_no`` 0 in ``daily_changes``.
FIRST_DAY = "2016-01-01"


def nation_seven_day_events(spark: SparkSession, root: str) -> DataFrame:
    """Compute each nation's daily event count and seven-day mean, filling missing dates."""
    customers = load_dataset(spark, root, "customer")
    nations = load_dataset(spark, root, "nation")
    # Pre-aggregate by user so that a very active user does not skew the join.
    daily = (
        load_dataset(spark, root, "events")
        .filter(col("ts").isNotNull())
        .groupBy("user_id", col("ts").cast("date").alias("day"))
        .count()
        .join(customers, col("user_id") == col("c_custkey"))
        .join(nations, col("c_nationkey") == col("n_nationkey"))
        .groupBy("n_nationkey", "n_name", "day")
        .agg(F.sum("count").alias("n_events"))
    )
    nation_cols = ["n_nationkey", "n_name"]
    mean_7d = trailing_mean("n_events", Window.partitionBy(*nation_cols).orderBy("day"))
    return fill_missing_dates(daily, nation_cols).select(
        *nation_cols, "day", "n_events", F.round(mean_7d, 6).alias("mean_7d")
    )


def daily_smoothed_lines(
    spark: SparkSession, root: str, days_per_task: int = 50_000
) -> DataFrame:
    """Compute the running total (``level``) and its moving average (``smoothed``) for each line.

    Each series has four lines. The average is over seven rows; missing days are not filled. If a
    series could be longer than ``days_per_task``, the series are split across multiple tasks.
    """
    daily_changes = load_dataset(spark, root, "daily_changes")
    changes = (
        array_to_columns(daily_changes, "changes", LINES)
        .groupBy("series_id", "day_no")
        .agg(*[F.max(finite(line)).alias(line) for line in LINES])
    )
    level_cols = {f"level_{line}": line for line in LINES}
    mean_cols = {f"smoothed_{line}": f"level_{line}" for line in LINES}
    span_days = (
        daily_changes.agg(F.max("day_no").cast("long") - F.min("day_no")).first()[0]
        or 0
    )
    if span_days < days_per_task:
        window = Window.partitionBy("series_id").orderBy("day_no")
        wide_df = changes.withColumns(
            {name: running_sum(source, window) for name, source in level_cols.items()}
        )
        wide_df = wide_df.withColumns(
            {name: trailing_mean(source, window) for name, source in mean_cols.items()}
        )
    else:
        wide_df = add_running_totals(changes, level_cols, ["day_no"], by=["series_id"])
        wide_df = add_moving_averages(
            wide_df, mean_cols, ["day_no"], DAYS_PER_WEEK, by=["series_id"]
        )
    dated_df = wide_df.withColumn("day", date_add(lit(FIRST_DAY), "day_no"))
    return wide_to_long(
        dated_df, ["series_id", "day"], "line", LINES, ["level", "smoothed"]
    )


def walk_facet_panels(spark: SparkSession, root: str, wrap: int = 4) -> DataFrame:
    """Convert each walk to positions starting at zero and assign it its own facet panel."""
    walks = load_dataset(spark, root, "walks").filter(size("increments") > 0)
    # Repartition before exploding walks into steps so that the windows need no further shuffle.
    panels = assign_facet_panels(walks, ["walk_id"], wrap).repartition("walk_id")
    walk_window = Window.partitionBy("walk_id").orderBy("step")
    return (
        array_to_rows(panels, "increments", "step", "increment")
        .withColumn("distance", running_sum(zeroifnull("increment"), walk_window))
        .withColumn("position", rebased("distance", walk_window))
        .select("walk_id", "step", "position", "panel_row", "panel_col")
    )


def car_scatter_chart(spark: SparkSession, root: str) -> DataFrame:
    """Build scatter plot data of mpg against horsepower, coloured by origin and sized by weight."""
    cars = load_dataset(spark, root, "cars")
    return scatter_table(
        cars, "car_id", x="horsepower", y="mpg", hue="origin", size="weight"
    )


def car_measure_correlations(
    spark: SparkSession, root: str, measures: Sequence[str] = CAR_MEASURES
) -> DataFrame:
    """Compute pairwise linear and rank correlations of the car ``measures`` for a heat map."""
    return compute_correlations(load_dataset(spark, root, "cars"), measures)


def mpg_density_curves(spark: SparkSession, root: str, steps: int = 100) -> DataFrame:
    """Estimate the density of fuel economy for each origin, for density and violin charts."""
    return compute_density_curves(
        load_dataset(spark, root, "cars"), "origin", "mpg", steps
    )


def car_model_palette_index(spark: SparkSession, root: str) -> DataFrame:
    """Assign stable colour indexes to car models (by first appearance) and years (sorted)."""
    cars = load_dataset(spark, root, "cars").select(
        "car_id", "model_name", "model_year"
    )
    index_cols = {"model_index": "model_name", "year_index": "model_year"}
    return add_category_indexes(cars, "car_id", index_cols).select(
        "car_id", *index_cols
    )


def crash_rates_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Assign each road section a ``position`` by descending collision rate, nulls last."""
    sections = load_dataset(spark, root, "crash_rates").select(
        "record_id", "abbrev", finite("total").alias("total")
    )
    ranked = add_row_numbers(
        sections, [desc_nulls_last("total"), "record_id"], "position", start=1
    )
    return ranked.select("record_id", "position", "abbrev", "total")


def crash_ranked_bars(spark: SparkSession, root: str) -> DataFrame:
    """Compute each state's mean total and alcohol-involved collision rates as ranked bars.

    Bars are ordered by the state's highest road section rate, not by its mean.
    """
    sections = load_dataset(spark, root, "crash_rates")
    return ranked_bars(sections, "record_id", "abbrev", ["total", "alcohol"])


def crash_mean_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Compute each state's mean collision rate with a 95% bootstrap confidence interval."""
    intervals = bootstrap_mean_intervals(
        load_dataset(spark, root, "crash_rates"), "abbrev", "total"
    )
    return intervals.withColumnRenamed("mean", "mean_total")


def crash_box_plots(spark: SparkSession, root: str) -> DataFrame:
    """Compute box plot statistics per state to show the spread of collision rates."""
    return compute_box_plot_stats(
        load_dataset(spark, root, "crash_rates"), "abbrev", "total"
    )
