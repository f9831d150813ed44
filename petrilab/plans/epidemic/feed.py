"""Feed-wide statistics for case reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    percentile_approx,
    posexplode,
    when,
)

from petrilab.functions.dates import date_range, week_start
from petrilab.functions.windows import DAYS_PER_WEEK, running_sum
from petrilab.operators.ordering import add_running_totals, add_moving_averages
from petrilab.plans.datasets import load_dataset
from petrilab.plans.epidemic.reports import COUNT_COLUMNS, VERSION_KEY, current_reports

# HyperLogLog sketches with 2^14 registers have a standard error below 1%.
SKETCH_PRECISION_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def feed_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Compute running totals of tests, cases and deaths over current reports, in issue order."""
    total_cols = {f"total_{col_name}": col_name for col_name in COUNT_COLUMNS}
    reports = current_reports(spark, root, *COUNT_COLUMNS)
    return add_running_totals(reports, total_cols, ["issued_at", "report_id"]).select(
        *VERSION_KEY, *total_cols
    )


def feed_rolling_mean(spark: SparkSession, root: str, n: int = 7) -> DataFrame:
    """Average tests and cases over each report and the ``n - 1`` issued before it, across sites."""
    mean_cols = {"mean_tests": "tests", "mean_cases": "cases"}
    reports = current_reports(spark, root, *mean_cols.values())
    return add_moving_averages(
        reports, mean_cols, ["issued_at", "report_id"], n
    ).select("report_id", *mean_cols)


def case_reporting_delays(spark: SparkSession, root: str) -> DataFrame:
    """Compute reporting delays per testing week, to show how complete recent figures are.

    ``delay_days`` is the time from the test date to a report's first version. ``share_in`` is the
    cumulative fraction of the week's reports received within that delay.
    """
    week_window = Window.partitionBy("week_start")
    delay = datediff(col("first_issued_at").cast("date"), "report_date")
    cumulative_reports = running_sum("n_reports", week_window.orderBy("delay_days"))
    return (
        load_dataset(spark, root, "case_reports")
        .groupBy("report_id")
        .agg(
            F.min("issued_at").alias("first_issued_at"),
            max_by("report_date", "issued_at").alias("report_date"),
        )
        .dropna(subset="report_date")
        .groupBy(
            week_start("report_date").alias("week_start"), delay.alias("delay_days")
        )
        .agg(count("*").alias("n_reports"))
        .withColumn(
            "share_in", cumulative_reports / F.sum("n_reports").over(week_window)
        )
    )


def approx_reporting_sites(spark: SparkSession, root: str) -> DataFrame:
    """Estimate distinct reports and sites per day, and distinct sites per trailing week.

    Superseded versions are included. Only daily HyperLogLog sketches are shuffled, and weekly
    estimates come from the union of those sketches.
    """
    daily_sketches = (
        load_dataset(spark, root, "case_reports")
        .filter(col("report_date").isNotNull())
        .groupBy("report_date")
        .agg(
            hll_sketch_agg("report_id", SKETCH_PRECISION_BITS).alias("reports"),
            hll_sketch_agg("site_id", SKETCH_PRECISION_BITS).alias("sites"),
        )
    )
    window_end_dates = posexplode(date_range("report_date", lit(DAYS_PER_WEEK)))

    def estimate_daily_count(sketch_col: str) -> Column:
        return F.max(when(col("age") == 0, hll_sketch_estimate(sketch_col)))

    return (
        daily_sketches.select(
            "reports", "sites", window_end_dates.alias("age", "report_date")
        )
        .groupBy("report_date")
        .agg(
            estimate_daily_count("reports").alias("reports_day"),
            estimate_daily_count("sites").alias("sites_day"),
            hll_sketch_estimate(hll_union_agg("sites")).alias("sites_7d"),
        )
        .dropna(subset="reports_day")
    )


def approx_positivity_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Compute the weekly min, max and approximate quartiles of positivity as map class breaks."""
    has_valid_counts = (col("tests") > 0) & col("cases").between(0, col("tests"))
    positivity = col("cases") / col("tests")
    quartiles = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    return (
        current_reports(spark, root, "report_date", "tests", "cases")
        .filter(col("report_date").isNotNull() & has_valid_counts)
        .groupBy(week_start("report_date").alias("week_start"))
        .agg(
            count("*").alias("n"),
            F.min(positivity).alias("lowest"),
            percentile_approx(
                positivity, [*quartiles.values()], QUANTILE_ACCURACY
            ).alias("q"),
            F.max(positivity).alias("highest"),
        )
        .withColumns({name: col("q")[index] for index, name in enumerate(quartiles)})
        .select("week_start", "n", "lowest", *quartiles, "highest")
    )
