"""Tests for versioned tables, dataset catalogs, file trees and downloads."""

import io
import random
from datetime import date, datetime
from pathlib import Path
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from petrilab import workspace
from petrilab.filesystem import ExecutorFileSystem
from petrilab.sources import fetch, tables
from petrilab.sources.collection import DatasetCatalog, UnknownDatasetError
from petrilab.sources.files import FileTree
from petrilab.sources.formats import scan_table
from petrilab.sources.literals import create_literal_df
from petrilab.sources.tables import VersionedTable
from tests.support import assert_rows, collect_tuples, write_files


def pairs(spark, mapping):
    return create_literal_df(spark, mapping.items(), "key int, value string")


@pytest.mark.parametrize(("split_by", "n_parts"), [(None, 1), ("key DIV 2 - 1", 3)])
def test_table_applies_random_appends_upserts_and_deletes(
    spark, tmp_path, monkeypatch, split_by, n_parts
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    rng, expected, table = random.Random(0), {}, VersionedTable(spark, tmp_path)
    table.create_if_absent(pairs(spark, {}).schema, ["key"], split_by)
    for step in range(10):
        first_key, second_key, deleted_key = rng.sample(range(6), 3)
        updates = {first_key: f"v{step}", second_key: None}
        if step % 3:
            table.merge(
                pairs(spark, updates),
                deletes=pairs(spark, {deleted_key: None}).select("key"),
            )
            expected.pop(deleted_key, None)
        else:
            updates = {
                key: value for key, value in updates.items() if key not in expected
            }
            table.append(pairs(spark, updates))
        expected |= updates
        assert_rows(table.read(), expected.items())
        assert (
            len(VersionedTable(spark, tmp_path).editions.current()["folders"])
            <= 2 * n_parts
        )
    keys_df = pairs(spark, {first_key: "", deleted_key: ""})
    assert_rows(
        table.read(matching=keys_df),
        [p for p in expected.items() if p[0] in (first_key, deleted_key)],
    )


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(pairs(spark, {1: "a", 2: "b"}), partition_by=["value"])
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("key = 1"), partition_by=["value"])
    assert_rows(table.read(), [(1, "a")])
    assert_rows(snapshot_df, [(1, "a"), (2, "b")])
    assert len(table.editions.unused_folders()) == 1


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(spark.range(3))
    failing_col = when(col("id") == 7, raise_error("disk full")).otherwise(col("id"))
    with pytest.raises(Exception, match="disk full"):
        table.replace(spark.range(8, numPartitions=8).select(failing_col.alias("id")))
    assert_rows(table.read(), [(0,), (1,), (2,)])


def test_replayed_batch_is_skipped_after_compaction(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(pairs(spark, {1: "a"}), keys=["key"], batch_id=0)
    table.compact()
    table.append(pairs(spark, {2: "b"}), batch_id=0)
    table.merge(pairs(spark, {1: "c"}), batch_id=0)
    table.replace(pairs(spark, {}), batch_id=0)
    assert_rows(table.read(), [(1, "a")])


def test_rejects_batch_id_reset_after_lost_checkpoint(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(pairs(spark, {1: "a"}), batch_id=5)
    with pytest.raises(ValueError, match="checkpoint lost"):
        table.append(pairs(spark, {2: "b"}), batch_id=0)


def test_rejects_concurrent_writer_and_merge_without_keys(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(spark.range(1))
    with pytest.raises(FileExistsError, match="another writer"):
        table.editions.publish({}, after=None)
    with pytest.raises(ValueError, match="no keys"):
        table.merge(spark.range(1))


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet", "orc"])
def test_publish_and_load_round_trip(spark, tmp_path, file_format):
    texts = [
        None,
        "",
        " a ",
        '"',
        "a,b",
        "\n",
        "a\r\nb",
        "\r",
        "\\",
        '\\"',
        "\\N",
        "null",
        "#é",
        "007",
    ]
    numbers = [
        None,
        float("nan"),
        float("inf"),
        -float("inf"),
        0.1 + 0.2,
        5e-324,
        1e300,
    ] * 2
    timestamp = datetime(2020, 3, 8, 2, 30, 0, 1)
    rows = [
        (text, number, 2**62, date(2020, 2, 29), timestamp)
        for text, number in zip(texts, numbers)
    ]
    rows.append((None,) * 5)
    original_df = create_literal_df(
        spark, rows, "t string, n double, i bigint, d date, m timestamp_ntz"
    )
    DatasetCatalog(spark, tmp_path).publish("things", original_df, file_format)
    loaded_df = DatasetCatalog(spark, tmp_path).load("things")
    assert loaded_df.schema == original_df.schema
    assert_rows(loaded_df, rows)


def test_catalog_loads_plain_files_by_name_and_rejects_unknown_names(spark, tmp_path):
    files = {
        "rates.csv": b'State,Rate\r\n"A\nB",1.5\r\n',
        "notes.json": b'{"n": 1}\n{"n": 2}\n',
    }
    catalog = DatasetCatalog(spark, write_files(tmp_path, files | {"readme.txt": b""}))
    assert_rows(catalog.load("rates"), [("A\nB", 1.5)])
    assert_rows(catalog.sql("SELECT sum(n) FROM notes"), [(3,)])
    with pytest.raises(UnknownDatasetError, match="'cars' .* holds notes, rates$"):
        catalog.load("cars")
    with pytest.raises(ValueError, match="no dataset name"):
        catalog.load("../rates")


def test_large_csv_without_multiline_records_is_read_in_splits(spark, tmp_path):
    content = b"n,note\r\n" + b'1,"a, ""b"" and some more words"\r\n' * 300_000
    df = DatasetCatalog(spark, write_files(tmp_path, {"notes.csv": content})).load(
        "notes"
    )
    assert_rows(
        df.groupBy("n", "note").count(), [(1, 'a, "b" and some more words', 300_000)]
    )
    assert df.select(spark_partition_id()).distinct().count() > 1


def test_infers_schema_for_nested_json(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.json": b'{\n"publisher": {"name": "n"},\n"tags": [1]\n}'}
    )
    documents_df = scan_table(spark, folder, "json", multiLine=True)
    assert_rows(documents_df.select("publisher.name", "tags"), [("n", [1])])


def test_file_tree_preserves_paths_and_can_include_empty_files(spark, tmp_path):
    files = {"a b/é+%20:1.txt": b"x\ny", "a b/empty.txt": b"", "k=v/other.bin": b"z"}
    folder = write_files(
        tmp_path / "the %25 root", files | {"_m.txt": b"m", "_a=b/c": b"m"}
    )
    tree = FileTree(spark, folder, skips_markers=True)
    assert_rows(tree.files(include_empty=True).select("path", "content"), files.items())
    assert_rows(tree.files("*.txt").select("path"), [("a b/é+%20:1.txt",)])
    assert_rows(tree.lines("*.txt").select("line"), [("x",), ("y",)])
    assert_rows(
        FileTree(spark, f"{tree.root}/k=v/other.bin").lines(), [("other.bin", "z")]
    )


def test_file_tree_write_rejects_path_traversal(spark, tmp_path):
    files_df = create_literal_df(
        spark, [("../outside", b"x")], "path string, content binary"
    )
    with pytest.raises(Exception, match="not a path inside the tree"):
        FileTree(spark, str(tmp_path / "tree")).write(files_df)
    assert not (tmp_path / "outside").exists()


def test_failed_downloads_do_not_abort_other_downloads(spark, tmp_path):
    write_files(tmp_path, {"a b.gz": b"raw"})
    urls = [
        (tmp_path / "a b.gz").as_uri(),
        (tmp_path / "gone").as_uri(),
        "odd://x",
        "",
        None,
    ]
    fetched_df = fetch.fetch(create_literal_df(spark, zip(urls), "url string"), "url")
    result_df = fetched_df.select("content", F.length("error") > 0)
    assert_rows(result_df, [(b"raw", None)] + [(None, True)] * 4)


@pytest.mark.parametrize(
    ("statuses", "content", "unused"),
    [([503, 429, 200], b"ok", 0), ([404, 200], None, 1), ([500] * 4, None, 1)],
)
def test_retries_only_transient_http_errors(monkeypatch, statuses, content, unused):
    def fake_urlopen(url, timeout):
        if (status := statuses.pop(0)) != 200:
            raise HTTPError(url, status, "made up for the test", None, None)
        return io.BytesIO(b"ok")

    monkeypatch.setattr(fetch, "urlopen", fake_urlopen)
    monkeypatch.setattr(fetch, "_FIRST_PAUSE_SECONDS", 0)
    body, error = fetch.DownloadClient().download(
        "https://atlas.example/a", ExecutorFileSystem(), b"".join
    )
    assert (body, error is None, len(statuses)) == (
        content,
        content is not None,
        unused,
    )


def test_truncated_response_returns_error(monkeypatch):
    class TruncatedResponse(io.BytesIO):
        length = 5

    monkeypatch.setattr(
        fetch, "urlopen", lambda url, timeout: TruncatedResponse(b"half")
    )
    body, error = fetch.DownloadClient(attempts=1).download(
        "https://a.example", ExecutorFileSystem(), b"".join
    )
    assert body is None and "IncompleteRead" in error


def test_fetch_repartitions_urls_from_single_large_row_group(spark, tmp_path):
    padding = "array_join(transform(sequence(1, 30), n -> sha2(string(id * 30 + n), 256)), '')"
    urls_df = spark.range(9000, numPartitions=1).selectExpr(
        f"concat('odd://x/', {padding}) AS url"
    )
    urls_df.write.parquet(str(tmp_path / "urls"))
    fetched_df = fetch.fetch(spark.read.parquet(str(tmp_path / "urls")), "url")
    partition_sizes = [
        n for _, n in collect_tuples(fetched_df.groupBy(spark_partition_id()).count())
    ]
    assert (
        len(partition_sizes) == 5 and max(partition_sizes) <= fetch.DOWNLOADS_PER_TASK
    )


def test_scratch_tables_are_written_to_shared_folder(spark):
    shared_uri = Path(spark.conf.get(workspace.SHARED_FOLDER_SETTING)).as_uri()
    assert all(
        file.startswith(shared_uri)
        for file in workspace.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_folders(spark):
    def create_folder():
        return Path(
            workspace.create_scratch_folder(spark, "test").removeprefix("file:")
        )

    outer_folder = create_folder()
    with workspace.scratch_scope():
        scoped_folder = create_folder()
        assert scoped_folder.exists()
    assert (
        outer_folder.exists(),
        scoped_folder.exists(),
        create_folder().exists(),
    ) == (True, False, True)


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.unset.dir")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors can reach"):
        workspace.get_shared_folder(spark)
