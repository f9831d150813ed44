"""Epidemic curves by county, state, site and age group."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when

from petrilab.functions.numbers import per_100k
from petrilab.functions.windows import rebased, running_sum, trailing_mean
from petrilab.operators.encodings import assign_facet_panels
from petrilab.operators.reshape import long_to_wide
from petrilab.operators.series import fill_missing_dates
from petrilab.plans.epidemic.reports import (
    load_counties,
    current_reports,
    load_daily_cases,
)
from petrilab.workspace import materialize

AGE_COLUMNS = {
    "age_0_17": "0-17",
    "age_18_44": "18-44",
    "age_45_64": "45-64",
    "age_65_up": "65+",
}


def county_epidemic_curves(spark: SparkSession, root: str) -> DataFrame:
    """Compute daily, cumulative and seven-day mean cases for each reporting county.

    All counties share one date range. ``rate_7d`` is the seven-day mean per 100,000 people.
    """
    populations = load_counties(spark, root).select("county_id", "population")
    daily = load_daily_cases(spark, root, "county_id").drop("n_reports")
    county_window = Window.partitionBy("county_id").orderBy("day")
    return (
        fill_missing_dates(
            daily.join(populations, "county_id").drop("population"), ["county_id"]
        )
        .withColumn("total_cases", running_sum("cases", county_window))
        .withColumn("mean_7d", trailing_mean("cases", county_window))
        .join(populations, "county_id")
        .withColumn("rate_7d", per_100k("mean_7d", "population"))
        .select("county_id", "day", "cases", "total_cases", "mean_7d", "rate_7d")
    )


def state_outbreak_facets(
    spark: SparkSession, root: str, threshold: int = 100
) -> DataFrame:
    """Compute each state's case ``growth`` since reaching ``threshold``, for a faceted chart.

    Aligning the curves on that day makes outbreaks that began weeks apart comparable. Panels are
    ordered by the date each state reached the threshold.
    """
    daily = (
        load_daily_cases(spark, root, "county_id")
        .join(load_counties(spark, root).dropna(subset="state_code"), "county_id")
        .groupBy("state_code", "day")
        .agg(F.sum("cases").alias("cases"))
    )
    state_window = Window.partitionBy("state_code").orderBy("day")
    outbreaks = materialize(
        fill_missing_dates(daily, ["state_code"])
        .withColumn("total", running_sum("cases", state_window))
        .withColumn(
            "start",
            F.min(when(col("total") >= threshold, col("day"))).over(state_window),
        )
        .dropna(subset="start")
        .select(
            "state_code",
            datediff("day", "start").alias("step"),
            "day",
            rebased("total", state_window).alias("growth"),
        )
    )
    panels = assign_facet_panels(
        outbreaks.filter(col("step") == 0), ["day", "state_code"]
    ).select("state_code", col("panel_row").cast("int"), "panel_col")
    return outbreaks.join(panels, "state_code")


def site_calendar_grid(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per site and day in the feed's date range, zero-filling missing days."""
    return fill_missing_dates(load_daily_cases(spark, root, "site_id"), ["site_id"])


def cases_by_age_wide(spark: SparkSession, root: str) -> DataFrame:
    """Pivot daily county cases by age group, with unrecognised groups in ``age_other``."""
    group_cols = ["county_id", "report_date"]
    reports = current_reports(spark, root, *group_cols, "age_group", "cases")
    return long_to_wide(
        reports, group_cols, "age_group", "cases", AGE_COLUMNS, "age_other"
    )
