"""Refresh the published snapshot of case reports and report changes since a previous refresh."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from petrilab.plans.datasets import load_dataset
from petrilab.plans.epidemic.reports import PUBLISHED_REPORTS_TABLE, get_latest_versions
from petrilab.sources.collection import resolve_job_output


def refresh_case_reports(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Overwrite the ``current_reports`` dataset with the latest version of every report.

    This is the single entry point for both hourly (``petrilab refresh_case_reports --every
    3600``) and on-demand runs. Readers see the old snapshot until the new one is complete, so
    a failed run can simply be retried. Returns the new snapshot, read back from storage.
    """
    reports = get_latest_versions(load_dataset(spark, root, "case_reports"))
    return resolve_job_output(spark, output, "refresh").publish(
        PUBLISHED_REPORTS_TABLE, reports
    )


def dataset_refresh_changes(
    spark: SparkSession,
    root: str,
    last_refresh: datetime.datetime = datetime.datetime(2020, 5, 1),
) -> DataFrame:
    """Return the county-day case totals ``added``, ``removed`` or ``revised`` since a refresh.

    Both snapshots are computed in a single scan of the feed: the old one from versions issued
    before ``last_refresh``, and the new one from all versions.
    """
    issued_at = col("issued_at")
    is_before_refresh = issued_at < lit(last_refresh.isoformat()).cast("timestamp_ntz")

    def latest_version(snapshot: str, order_col: Column) -> Column:
        cases = zeroifnull("cases").alias("cases")
        report = struct(
            lit(snapshot).alias("edition"), "county_id", "report_date", cases
        )
        return max_by(report, order_col)

    def sum_cases(snapshot: str) -> Column:
        return F.sum(when(col("edition") == snapshot, col("cases")))

    old_cases = col("old_cases")
    new_cases = col("new_cases")
    change_type = (
        when(old_cases.isNull(), "added")
        .when(new_cases.isNull(), "removed")
        .otherwise("revised")
    )
    versions = array(
        latest_version("old", when(is_before_refresh, issued_at)),
        latest_version("new", issued_at),
    )
    return (
        load_dataset(spark, root, "case_reports")
        .groupBy("report_id")
        .agg(versions.alias("versions"))
        .select(inline("versions"))
        .dropna(subset=["county_id", "report_date"])
        .groupBy("county_id", "report_date")
        .agg(sum_cases("old").alias("old_cases"), sum_cases("new").alias("new_cases"))
        .filter(~old_cases.eqNullSafe(new_cases))
        .select(
            "county_id",
            "report_date",
            change_type.alias("change"),
            old_cases,
            new_cases,
        )
    )
