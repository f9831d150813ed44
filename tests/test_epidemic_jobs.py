"""Test that case report estimates and fitted models stay within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from petrilab.plans.epidemic import feed, forecasts, locations, questions
from tests import brute_force
from tests.support import assert_rows, read_table_rows, collect_tuples


def current_reports(root):
    return brute_force.current_reports(read_table_rows(root, "case_reports"))


def test_distinct_counts_are_within_five_percent(spark, root):
    reports_by_day = defaultdict(set)
    sites_by_day = defaultdict(set)
    for row in read_table_rows(root, "case_reports"):
        reports_by_day[row["report_date"]].add(row["report_id"])
        sites_by_day[row["report_date"]] |= {row["site_id"]} - {None}

    rows = collect_tuples(feed.approx_reporting_sites(spark, root))
    assert sorted(row[0] for row in rows) == sorted(reports_by_day.keys() - {None})
    for day, *estimates in rows:
        trailing_week_sites = set().union(
            *(sites_by_day[day - timedelta(lag)] for lag in range(7))
        )
        exact_counts = [
            len(reports_by_day[day]),
            len(sites_by_day[day]),
            len(trailing_week_sites),
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_quartile_rank_error_is_within_one_percent(spark, root):
    positivity_by_week = defaultdict(list)
    for row in current_reports(root):
        day = row["report_date"]
        tests = row["tests"]
        cases = row["cases"]
        if None not in (day, tests, cases) and tests > 0 and 0 <= cases <= tests:
            positivity_by_week[day - timedelta(day.weekday())].append(cases / tests)

    rows = collect_tuples(feed.approx_positivity_breaks(spark, root))
    assert sorted(row[0] for row in rows) == sorted(positivity_by_week)
    for week, n, minimum, *quartiles, maximum in rows:
        values = sorted(positivity_by_week[week])
        assert (n, minimum, maximum) == (len(values), values[0], values[-1])
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            min_rank = int((quantile - 0.01) * n)
            max_rank = int(np.ceil((quantile + 0.01) * n))
            assert estimate in values[max(min_rank - 1, 0) : max_rank]


def test_fitted_smoothing_minimizes_squared_error(spark, root):
    def smooth(history, alpha):
        level, error = history[0], 0.0
        for value in history[1:]:
            error += (value - level) ** 2
            level = alpha * value + (1 - alpha) * level
        return error, level

    daily_cases = defaultdict(Counter)
    for row in current_reports(root):
        if row["site_id"] is not None and row["report_date"]:
            daily_cases[row["site_id"]][row["report_date"].toordinal()] += (
                row["cases"] or 0
            )
    histories = {
        s: [days[d] for d in range(min(days), max(days) + 1)]
        for s, days in daily_cases.items()
    }

    rows = collect_tuples(forecasts.site_fitted_smoothing(spark, root))
    assert sorted(row[:2] for row in rows) == sorted(
        (site, len(history)) for site, history in histories.items() if len(history) >= 7
    )
    for site, _, alpha, sse, forecast in rows:
        assert (sse, forecast) == pytest.approx(
            smooth(histories[site], alpha), abs=1e-9
        )
        min_sse = min(smooth(histories[site], step / 100)[0] for step in range(1, 100))
        assert sse == pytest.approx(min_sse)


def test_applies_custom_function_per_site(spark, awkward):
    def summarize(reports):
        cases = np.repeat(reports["cases"], reports["n_reports"])
        return [{"most": cases.max(), "median": cases.median()}]

    cases_by_site = defaultdict(list)
    for row in current_reports(awkward):
        if None not in (row["site_id"], row["report_date"], row["cases"]):
            cases_by_site[row["site_id"]].append(row["cases"])
    result_df = forecasts.site_trend_lines(
        spark, awkward, summarize, "most int, median double"
    )
    assert_rows(
        result_df,
        [
            (site, max(counts), float(np.median(counts)))
            for site, counts in cases_by_site.items()
        ],
    )


def test_location_clusters_are_compact(spark, root):
    positions = {
        row["report_id"]: (row["longitude"], row["latitude"])
        for row in brute_force.get_geolocated_reports(
            read_table_rows(root, "case_reports")
        )
    }
    rows = collect_tuples(locations.case_location_clusters(spark, root))
    assert sorted(row[0] for row in rows) == sorted(positions)
    if not rows:
        return

    points = np.array([positions[row[0]] for row in rows])
    clusters = np.array([row[1] for row in rows])
    centroids = np.array(
        [centroid for _, *centroid in sorted({row[1:] for row in rows})]
    )
    assert len(centroids) == len(set(clusters)) == 12
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), clusters]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9).all()
    means = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(12)]
    )
    assert np.linalg.norm(means - centroids, axis=1).max() <= 0.1
    assert assigned_sq_distances.sum() <= 1.2 * min(
        lloyd_cost(points, 12, seed) for seed in range(10)
    )


def lloyd_cost(points, k, seed):
    rng = np.random.default_rng(seed)
    centroids = [rng.choice(points)]
    while len(centroids) < k:
        min_sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
        centroids.append(
            rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
        )
    for _ in range(25):
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = sq_distances.argmin(axis=1)
        centroids = [
            points[nearest == cluster].mean(axis=0) for cluster in np.unique(nearest)
        ]
    return sq_distances.min(axis=1).sum()


def test_runs_ad_hoc_sql_query(spark, awkward):
    query = """
        WITH ids AS (SELECT report_id FROM Current_Reports WHERE '{x}' RLIKE 'x{1}') -- a comment
        SELECT report_id, (SELECT count(*) FROM nation) FROM ids ORDER BY report_id DESC;
    """
    ids = sorted((row["report_id"] for row in current_reports(awkward)), reverse=True)
    assert collect_tuples(questions.ask(spark, awkward, query)) == [
        (key, 4) for key in ids
    ]
    assert not spark.catalog.listTables()
