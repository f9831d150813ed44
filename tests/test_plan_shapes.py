"""Physical plan tests: column pruning, few shuffles and no Python UDFs in relational jobs."""

import re

import pytest

from petrilab.jobs import DATASET_JOBS
from petrilab.plans.figures.charts import daily_smoothed_lines
from tests.support import assert_rows, get_physical_plan, collect_tuples


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("decode_object_text", 0),
        ("parse_article_metadata", 0),
        ("seeded_random_columns", 0),
        ("bucket_summary", 1),
        ("latest_rate_per_region", 1),
        ("infer_csv_column_types", 1),
        ("cases_by_age_wide", 2),
        ("case_location_hexbins", 2),
        ("dataset_refresh_changes", 2),
        ("daily_smoothed_lines", 2),
    ],
)
def test_plan_has_single_scan_and_expected_shuffle_count(spark, sample, name, shuffles):
    plan = get_physical_plan(DATASET_JOBS[name](spark, sample))
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|InArrow|InPandas", plan)


def test_scan_prunes_unused_columns(spark, sample):
    plan = get_physical_plan(DATASET_JOBS["sql_site_turnover"](spark, sample))
    columns = re.findall(r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan)[1])
    assert columns == ["report_id", "issued_at", "report_date", "site_id"]


def test_superseded_versions_are_dropped_before_shuffle(spark, sample):
    plan = get_physical_plan(DATASET_JOBS["cases_by_age_wide"](spark, sample))
    assert re.search(
        r"Exchange hashpartitioning\(report_id.*\n.*WindowGroupLimit.*Partial", plan
    )


@pytest.mark.parametrize(
    ("name", "step"),
    [
        ("parse_article_metadata", "from_json"),
        ("word_monthly_trends", "regexp_extract_all"),
    ],
)
def test_expensive_parsing_is_evaluated_once(spark, sample, name, step):
    assert get_physical_plan(DATASET_JOBS[name](spark, sample)).count(step) == 1


def test_partitioning_long_series_does_not_change_smoothed_lines(spark, awkward):
    expected = collect_tuples(daily_smoothed_lines(spark, awkward))
    assert_rows(daily_smoothed_lines(spark, awkward, days_per_task=10), expected)
