"""Base views of ``case_reports`` shared by the epidemic jobs.

The feed contains every delivered version of a report. A version with a later ``issued_at``
supersedes the whole report, and a version may be delivered more than once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from petrilab.functions.numbers import total
from petrilab.operators.selection import latest_per_key
from petrilab.plans.datasets import load_dataset

PUBLISHED_REPORTS_TABLE = "current_reports"
VERSION_KEY = ["report_id", "issued_at"]
COUNT_COLUMNS = ["tests", "cases", "deaths"]
# All report columns except the coordinates and the free-text remark.
REPORT_COLUMNS = [
    *VERSION_KEY,
    "report_date",
    "county_id",
    "site_id",
    "age_group",
    *COUNT_COLUMNS,
]


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate by ``report_id``, keeping the latest version of each report."""
    return latest_per_key(versions, ["report_id"], "issued_at")


def current_reports(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Load ``report_id``, ``issued_at`` and ``columns`` from each report's latest version."""
    return get_latest_versions(
        load_dataset(spark, root, "case_reports").select(*VERSION_KEY, *columns)
    )


def load_daily_cases(spark: SparkSession, root: str, group_col: str) -> DataFrame:
    """Aggregate ``n_reports`` and ``cases`` by ``group_col`` and ``day``, dropping null keys."""
    return (
        current_reports(spark, root, group_col, "report_date", "cases")
        .dropna(subset=[group_col, "report_date"])
        .groupBy(group_col, col("report_date").alias("day"))
        .agg(count("*").alias("n_reports"), total("cases").alias("cases"))
    )


def load_counties(spark: SparkSession, root: str) -> DataFrame:
    """Load the counties from ``region_shapes``, renaming ``feature_id`` to ``county_id``."""
    shapes = load_dataset(spark, root, "region_shapes").filter(
        col("region_kind") == "county"
    )
    return shapes.withColumnRenamed("feature_id", "county_id")
