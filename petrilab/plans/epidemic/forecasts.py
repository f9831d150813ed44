"""Trends and forecasts of daily cases."""

from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from petrilab.operators.apply import map_groups
from petrilab.operators.forecasting import backtest, fit_smoothing, forecast
from petrilab.operators.series import collect_daily_series
from petrilab.plans.epidemic.reports import current_reports, load_daily_cases

TREND_LINE_SCHEMA = "first_day date, n_points bigint, slope double, intercept double"


def site_case_forecasts(spark: SparkSession, root: str, horizon: int = 14) -> DataFrame:
    """Forecast each site's daily cases ``horizon`` days past its last report, by three methods."""
    return forecast(_load_case_histories(spark, root, "site_id"), horizon)


def forecast_backtest(spark: SparkSession, root: str, horizon: int = 7) -> DataFrame:
    """Compute each method's forecast error per county, using every past day as an origin."""
    return backtest(_load_case_histories(spark, root, "county_id"), horizon)


def site_fitted_smoothing(spark: SparkSession, root: str) -> DataFrame:
    """Fit an exponential smoothing weight per site and forecast the next day."""
    return fit_smoothing(_load_case_histories(spark, root, "site_id"))


def fit_trend_line(reports: pd.DataFrame) -> list[dict]:
    """Fit a least-squares line of cases per report against days since the site's first report."""
    dates = reports["report_date"].tolist()
    first_day = min(dates)
    x = np.array([(day - first_day).days for day in dates], float)
    weights = reports["n_reports"].to_numpy()
    y = reports["cases"].to_numpy(float)
    n_points = int(weights.sum())
    trend = {"first_day": first_day, "n_points": n_points}
    if x.any():
        mean_x = weights @ x / n_points
        mean_y = weights @ y / n_points
        trend["slope"] = (
            weights @ ((x - mean_x) * (y - mean_y)) / (weights @ (x - mean_x) ** 2)
        )
        trend["intercept"] = mean_y - trend["slope"] * mean_x
    return [trend]


def site_trend_lines(
    spark: SparkSession,
    root: str,
    function: Callable[[pd.DataFrame], pd.DataFrame | Iterable[dict]] = fit_trend_line,
    result_schema: str = TREND_LINE_SCHEMA,
) -> DataFrame:
    """Apply a user-defined ``function`` to each site's reports; by default, fit a trend line.

    The function receives report-level ``report_date`` and ``cases``. Reports that match on both
    are pre-aggregated into one row with a count, ``n_reports``, to keep even the largest group small.
    """
    group_cols = ["site_id", "report_date", "cases"]
    reports = (
        current_reports(spark, root, *group_cols)
        .dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg(count("*").alias("n_reports"))
    )
    return map_groups(reports, ["site_id"], function, result_schema)


def _load_case_histories(spark: SparkSession, root: str, group_col: str) -> DataFrame:
    return collect_daily_series(
        load_daily_cases(spark, root, group_col), [group_col], "cases"
    )
