"""Check that streaming jobs match batch results regardless of arrival order or restarts."""

import json
import random
from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, count, lit

from petrilab.functions.numbers import total
from petrilab.plans.epidemic.reports import (
    COUNT_COLUMNS,
    current_reports,
    get_latest_versions,
)
from petrilab.sources import tables
from petrilab.sources.collection import DatasetCatalog
from petrilab.sources.editions import VersionLog
from petrilab.sources.files import FileTree
from petrilab.sources.literals import create_literal_df
from petrilab.streaming import case_feed
from petrilab.streaming.corpus import track_vocabulary
from petrilab.streaming.deliveries import IncrementalAggregate
from petrilab.streaming.store import track_store_usage
from tests.support import (
    assert_rows,
    read_table_rows,
    make_tar_gz,
    collect_tuples,
    write_files,
)


@pytest.fixture
def target(spark, tmp_path):
    return DatasetCatalog(spark, tmp_path / "target")


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def run_with_crashes(monkeypatch):
    """Run a job with a crash injected after every commit, restarting it until it succeeds."""
    original_publish = VersionLog.publish

    def publish_and_crash(self, description, after):
        original_publish(self, description, after)
        raise ConnectionError("crashed on purpose")

    def run(job):
        with monkeypatch.context() as patch:
            patch.setattr(VersionLog, "publish", publish_and_crash)
            for _ in range(10):
                try:
                    return job()
                except (ConnectionError, StreamingQueryException) as error:
                    assert "crashed on purpose" in str(error)
        pytest.fail("the job never got through")

    return run


@pytest.fixture
def feed_through(awkward, landing, run_with_crashes):
    """Land a table in three random batches, running a job after each and again at the end."""

    def ingest_in_batches(table_name, job):
        table = pq.read_table(f"{awkward}/{table_name}.parquet")
        shuffled_indices = random.Random(1).sample(range(len(table)), len(table))
        for batch_index in range(3):
            pq.write_table(
                table.take(shuffled_indices[batch_index::3]),
                landing / f"{batch_index}.parquet",
            )
            run_with_crashes(job)
        job()

    return ingest_in_batches


def test_each_version_is_ingested_exactly_once(
    spark, awkward, landing, target, feed_through
):
    feed_through(
        "case_reports",
        lambda: case_feed.ingest_versions(spark, str(landing), target.root),
    )
    expected = DatasetCatalog(spark, awkward).load("case_reports").distinct()
    assert_rows(target.load("report_versions"), collect_tuples(expected))


def test_upserts_converge_to_latest_versions(
    spark, awkward, landing, target, feed_through
):
    feed_through(
        "case_reports",
        lambda: case_feed.upsert_reports(spark, str(landing), target.root),
    )
    expected = get_latest_versions(DatasetCatalog(spark, awkward).load("case_reports"))
    assert_rows(target.load("live_reports"), collect_tuples(expected))


def test_county_totals_retract_superseded_versions(
    spark, awkward, landing, target, feed_through
):
    feed_through(
        "case_reports",
        lambda: case_feed.track_county_totals(spark, str(landing), target.root),
    )
    keys = ["county_id", "report_date"]
    reports_df = current_reports(spark, awkward, *keys, *COUNT_COLUMNS).dropna(
        subset=keys
    )
    expected = reports_df.groupBy(*keys).agg(count("*"), *map(total, COUNT_COLUMNS))
    assert_rows(target.load("county_daily_totals"), collect_tuples(expected))


def test_hourly_counts_distinguish_duplicates_from_versions(
    spark, awkward, landing, target, feed_through
):
    feed_through(
        "case_reports", lambda: case_feed.watch_feed(spark, str(landing), target.root)
    )
    rows = [
        (r["report_id"], r["issued_at"], r["report_date"])
        for r in read_table_rows(awkward, "case_reports")
    ]
    late_rows = {
        row for row in rows if row[2] and row[1].date() - row[2] > timedelta(7)
    }
    counters = [
        Counter(row[1].replace(minute=0) for row in subset)
        for subset in (rows, set(rows), late_rows)
    ]
    expected = [
        (hour, *(counter[hour] for counter in counters)) for hour in counters[0]
    ]
    assert_rows(target.load("hourly_feed_counts"), expected)


def test_vocabulary_updates_incrementally_per_archive(
    spark, landing, target, run_with_crashes
):
    article = json.dumps({"body": [{"text": "Virus host"}, {"text": "virus"}]}).encode()
    # The truncated article and the HTML error page are synthetic bad inputs.
    archive = make_tar_gz(("a.json", article), ("cut.json", article[:-1]))
    for batch_files in (
        {"1.tar.gz": archive},
        {"2.tar.gz": archive, "3.tar.gz": b"<html>"},
    ):
        tree = FileTree(spark, write_files(landing, batch_files))
        run_with_crashes(lambda tree=tree: track_vocabulary(tree, target.root))
    assert_rows(target.load("corpus_vocabulary"), [("virus", 4, 2), ("host", 2, 2)])
    problems_df = target.load("landing_problems").select("archive_path", "member_name")
    assert_rows(
        problems_df,
        [("1.tar.gz", "cut.json"), ("2.tar.gz", "cut.json"), ("3.tar.gz", None)],
    )


def test_archive_skipped_by_file_source_is_reported_once(spark, landing, target):
    tree = FileTree(spark, write_files(landing, {"first.tar.gz": b""}))
    track_vocabulary(tree, target.root)
    query = track_vocabulary(tree, target.root, every="100 milliseconds", sweep_every=1)
    try:
        write_files(landing, {"_third.tar.gz": b"x", "second.tar.gz": b""})
        query.processAllAvailable()
    finally:
        query.stop()
    problems_df = target.load("landing_problems").select("archive_path")
    assert_rows(
        problems_df, [("first.tar.gz",), ("second.tar.gz",), ("_third.tar.gz",)]
    )


@pytest.mark.parametrize("days_apart", [0, 10])
def test_folders_read_per_batch_do_not_grow_with_table_history(
    spark, landing, target, monkeypatch, days_apart
):
    folder_counts = []
    original_load = tables.VersionedTable._load

    def load_spy(self, version, folders, schema):
        folder_counts.append(len(folders))
        return original_load(self, version, folders, schema)

    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    monkeypatch.setattr(tables.VersionedTable, "_load", load_spy)
    for i in range(8):
        timestamps = [
            datetime(2020, 1, 1) + timedelta(days_apart * report_id)
            for report_id in (0, i)
        ]
        pq.write_table(
            pa.table({"report_id": [0, i], "issued_at": timestamps}),
            landing / f"{i}.pq",
        )
    case_feed.ingest_versions(spark, str(landing), target.root, files_per_batch=1)
    assert max(folder_counts) == (1 if days_apart else 3)
    assert_rows(target.load("report_versions").select("report_id"), zip(range(8)))


def test_incremental_aggregate_writes_only_changed_keys(spark, target):
    aggregate = IncrementalAggregate(
        target.table("sums"), "id bigint", ["n"], keep=col("n") > 0
    )
    aggregate.add(spark.range(1000).withColumn("n", lit(1)), batch_id=0)
    aggregate.add(
        create_literal_df(spark, [(1, 2), (1, 3), (2, -1)], "id bigint, n bigint"),
        batch_id=1,
    )
    version_log = aggregate.table.editions
    assert (
        spark.read.parquet(
            version_log.address(version_log.current()["folders"][-1])
        ).count()
        == 2
    )
    assert_rows(target.load("sums").filter("id < 4"), [(0, 1), (1, 6), (3, 1)])


def test_processing_time_trigger_picks_up_new_files(spark, awkward, landing, target):
    query = case_feed.ingest_versions(
        spark, str(landing), target.root, every="100 milliseconds"
    )
    try:
        reports_df = DatasetCatalog(spark, awkward).load("case_reports")
        reports_df.write.parquet(str(landing / "later"))
        query.processAllAvailable()
        assert query.isActive
        assert target.load("report_versions").count() == reports_df.distinct().count()
    finally:
        query.stop()
