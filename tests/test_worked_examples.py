"""Tests for ties, nulls and other edge cases on small inputs with hand-computed results."""

from datetime import date, datetime
from math import nan

import pytest
from pyspark.sql.types import StructType

from petrilab.jobs import DATASET_JOBS
from petrilab.plans.datasets import SCHEMAS
from petrilab.sources.collection import DatasetCatalog
from petrilab.sources.literals import create_literal_df
from tests.support import assert_rows

MAY_FIRST = date(2020, 5, 1)
EARLY = datetime(2020, 5, 1)
LATE = datetime(2020, 5, 2)


@pytest.fixture
def given(spark, tmp_path):
    """Publish a raw dataset with values for the named columns and nulls for all others."""

    def publish(name, columns, rows):
        field_names = StructType.fromDDL(SCHEMAS[name]).names
        full_rows = [
            [dict(zip(columns.split(), row)).get(column) for column in field_names]
            for row in rows
        ]
        DatasetCatalog(spark, tmp_path).publish(
            name, create_literal_df(spark, full_rows, SCHEMAS[name])
        )

    return publish


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **options: DATASET_JOBS[job_name](
        spark, str(tmp_path), **options
    )


def test_latest_rate_uses_last_line_even_if_value_is_missing(given, run):
    rows = [
        (1, "A", MAY_FIRST, 4.0),
        (2, "A", MAY_FIRST, nan),
        (3, "A ", MAY_FIRST, 5.0),
        (4, None, MAY_FIRST, 6.0),
    ]
    given("unemployment_rates", "line_no region_id rate_month unemployment", rows)
    assert_rows(
        run("latest_rate_per_region"),
        [("A", MAY_FIRST, 2, None, 2), ("A ", MAY_FIRST, 3, 5.0, 1)],
    )


def test_rate_ties_break_by_id_and_bars_rank_by_max_rate(given, run):
    rows = [
        (1, "A", nan, 1.0),
        (2, "B", 9.0, None),
        (3, "A", 9.0, 3.0),
        (4, "B", 1.0, None),
    ]
    given(
        "crash_rates", "record_id abbrev total alcohol", [*rows, (5, None, 20.0, 0.0)]
    )
    positions_df = run("crash_rates_sorted").select("record_id", "position")
    assert_rows(positions_df, [(5, 1), (2, 2), (3, 3), (4, 4), (1, 5)])
    assert_rows(
        run("crash_ranked_bars"), [("B", 1, 2, 5.0, None), ("A", 2, 2, 9.0, 2.0)]
    )


def test_running_totals_order_by_latest_version_and_ignore_nulls(given, run):
    rows = [
        (1, EARLY, 100, 100),
        (1, LATE, 5, None),
        (2, LATE, None, -2),
        (3, EARLY, 1, None),
    ]
    given("case_reports", "report_id issued_at tests cases", [*rows, rows[1]])
    expected = [
        (3, EARLY, 1, None, None),
        (1, LATE, 6, None, None),
        (2, LATE, 6, -2, None),
    ]
    assert_rows(run("feed_running_totals"), expected)


def test_pivot_cell_without_values_is_null(given, run):
    rows = [
        (1, "0-17", 2),
        (2, "0-17", -2),
        (3, "65+", None),
        (4, "65+ ", 3),
        (5, None, 4),
    ]
    given(
        "case_reports",
        "report_id age_group cases issued_at",
        [(*x, EARLY) for x in rows],
    )
    assert_rows(run("cases_by_age_wide"), [(None, None, 0, None, None, None, 7)])


def test_categories_are_indexed_by_first_appearance_or_by_value(given, run):
    cars = [(1, None, 80), (2, "b", 70), (3, "", None), (4, "b", 80), (5, "B", 75)]
    given("cars", "car_id model_name model_year", cars)
    expected = [(1, None, 2), (2, 0, 0), (3, 1, None), (4, 0, 2), (5, 2, 1)]
    assert_rows(run("car_model_palette_index"), expected)


def test_spearman_averages_tied_ranks_over_pairwise_complete_rows(given, run):
    cars = [(1, 1, 10.0), (2, 2, 10.0), (3, 3, nan), (4, 100, 11.0)]
    given("cars", "car_id weight mpg", cars)
    correlations_df = run("car_measure_correlations").filter(
        "measure_x = 'mpg' AND measure_y >= 'model'"
    )
    expected = [("model_year", 0, None), ("mpg", 3, 1.0), ("weight", 3, 3**0.5 / 2)]
    assert_rows(correlations_df.select("measure_y", "n", "spearman"), expected)


def test_sql_jobs_read_current_feed_instead_of_stale_snapshot(given, run, tmp_path):
    county = ("1", "county", "S", 1)
    given("region_shapes", "feature_id region_kind state_code population", [county])
    columns = "report_id issued_at report_date county_id site_id cases"
    given("case_reports", columns, [(1, EARLY, MAY_FIRST, "1", 1, 5)])
    run("refresh_case_reports", output=str(tmp_path))
    given(
        "case_reports",
        columns,
        [(1, EARLY, MAY_FIRST, "1", 1, 5), (2, LATE, MAY_FIRST, "1", 2, 100)],
    )
    assert_rows(
        run("sql_case_rollup").select("depth", "cases"), [(0, 105), (1, 105), (2, 105)]
    )
    assert run("sql_top_counties_per_state").first().cases == 105
    assert run("sql_site_turnover").first().n_began == 2


def test_json_validation_rejects_closing_bracket_injection(given, run):
    # All but the first of these are deliberately malformed.
    texts = [
        ' {"license":"x"}\n',
        '{"license":"x"}],"x":[1',
        '{"license":"x"}],"sealed":true} junk',
        '{"license":"x"}]}',
        '{"license":"x"},{}',
        '{"license":"x"},null]} junk',
    ]
    given("articles", "article_id metadata", enumerate(texts))
    statuses_df = run("parse_article_metadata").select("article_id", "status")
    assert_rows(
        statuses_df, [(i, "malformed" if i else "ok") for i in range(len(texts))]
    )
