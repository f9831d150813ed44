"""Ad hoc SQL over the shared catalog, plus three predefined queries for recurring analyses."""

from pyspark.sql import DataFrame, SparkSession

from petrilab.plans.epidemic.reports import PUBLISHED_REPORTS_TABLE, get_latest_versions
from petrilab.sources.collection import DatasetCatalog

# Pre-aggregate by site so that ROLLUP, which triples its input, expands only a few rows.
CASE_ROLLUP_SQL = """
WITH sites AS (
    SELECT county_id, site_id, count(*) AS n_reports,
           sum(tests) AS tests, sum(cases) AS cases, sum(deaths) AS deaths
    FROM current_reports
    GROUP BY county_id, site_id
)
SELECT 2 - grouping(state_code) - grouping(county_id) AS depth, state_code, county_id,
       sum(n_reports) AS n_reports, count(DISTINCT site_id) AS n_sites,
       coalesce(sum(tests), 0) AS tests, coalesce(sum(cases), 0) AS cases,
       coalesce(sum(deaths), 0) AS deaths
FROM sites LEFT JOIN region_shapes ON feature_id = county_id AND region_kind = 'county'
GROUP BY ROLLUP (state_code, county_id)
UNION ALL
SELECT 0, NULL, NULL, 0, 0, 0, 0, 0 WHERE NOT EXISTS (SELECT 1 FROM case_reports)
"""

TOP_COUNTIES_PER_STATE_SQL = """
WITH weekly AS (
    SELECT county_id, trunc(report_date, 'week') AS week_start, coalesce(sum(cases), 0) AS cases
    FROM current_reports
    WHERE report_date IS NOT NULL
    GROUP BY ALL
), rated AS (
    SELECT state_code, week_start, county_id, cases, 100000 * cases / population AS rate
    FROM weekly JOIN region_shapes ON feature_id = county_id
    WHERE region_kind = 'county' AND state_code IS NOT NULL AND population > 0
), placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY state_code, week_start ORDER BY rate DESC, county_id
    ) AS place
    FROM rated
)
SELECT state_code, week_start, place, county_id, cases, rate FROM placed WHERE place <= 3
"""

# Each site-week is exploded into its own week and the next. The weekly counts, at most one row per
# calendar week, are then collected into a map and looked up for every week in the date range.
SITE_TURNOVER_SQL = """
WITH site_weeks AS (
    SELECT DISTINCT site_id, trunc(report_date, 'week') AS week
    FROM current_reports
    WHERE site_id IS NOT NULL AND report_date IS NOT NULL
), presence AS (
    SELECT site_id, date_add(week, shift) AS week,
           bool_or(shift = 0) AS is_active, bool_or(shift = 7) AS was_active
    FROM site_weeks LATERAL VIEW explode(array(0, 7)) AS shift
    GROUP BY ALL
), weeks AS (
    SELECT week, bool_or(is_active) AS has_reports,
           count_if(is_active AND was_active) AS n_kept,
           count_if(NOT was_active) AS n_began, count_if(NOT is_active) AS n_stopped
    FROM presence
    GROUP BY week
), calendar AS (
    SELECT sequence(min(week), max(week) FILTER (WHERE has_reports), INTERVAL 7 DAYS) AS starts,
           map_from_entries(collect_list((week, (n_kept, n_began, n_stopped)))) AS turnover
    FROM weeks
)
SELECT week_start,
       coalesce(turnover[week_start].n_kept, 0) AS n_kept,
       coalesce(turnover[week_start].n_began, 0) AS n_began,
       coalesce(turnover[week_start].n_stopped, 0) AS n_stopped
FROM calendar LATERAL VIEW explode(starts) AS week_start
"""


def ask(spark: SparkSession, root: str, question: str) -> DataFrame:
    """Run the Spark SQL query ``question``, exposing the catalog's datasets as tables.

    If the catalog has no published ``current_reports``, that name resolves to the latest
    version of each report in ``case_reports``.
    """
    catalog = DatasetCatalog(spark, root)
    if (
        PUBLISHED_REPORTS_TABLE not in question.lower()
        or PUBLISHED_REPORTS_TABLE in catalog.names()
    ):
        return catalog.sql(question)
    return _query_current_feed(spark, root, question)


def sql_case_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Return totals by county (``depth`` 2), subtotals by state (1) and the grand total (0)."""
    return _query_current_feed(spark, root, CASE_ROLLUP_SQL)


def sql_top_counties_per_state(spark: SparkSession, root: str) -> DataFrame:
    """Return the top three counties by cases per 100,000 people for each state and week."""
    return _query_current_feed(spark, root, TOP_COUNTIES_PER_STATE_SQL)


def sql_site_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Count the sites that continued, started and stopped reporting in each week."""
    return _query_current_feed(spark, root, SITE_TURNOVER_SQL)


def _query_current_feed(spark: SparkSession, root: str, question: str) -> DataFrame:
    """Run a query against the current feed, ignoring any previously published snapshot."""
    catalog = DatasetCatalog(spark, root)
    reports = get_latest_versions(catalog.load("case_reports"))
    return catalog.sql(question, current_reports=reports)
