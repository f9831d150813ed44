"""Test listing and reading files on executors: unusual names, sizes and session storage config."""

import gzip
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from petrilab import filesystem
from petrilab.filesystem import ExecutorFileSystem
from petrilab.operators.archives import extract_archives
from petrilab.plans.literature import corpus
from petrilab.sources import files, listing
from petrilab.sources.fetch import fetch
from petrilab.sources.files import FileTree
from tests import brute_force
from tests.support import assert_rows, collect_tuples, write_files

MARKER_LIKE_PATHS = [
    "_done.txt",
    ".n.txt",
    "_old/county-1.csv",
    "a._COPYING_",
    "d._COPYING_/x.txt",
]


@pytest.fixture
def settings(spark):
    """Yield a function that sets Hadoop options on the session for the duration of one test."""
    overrides = {}

    def set_options(options):
        overrides.update(options)
        for name, value in options.items():
            spark.conf.set(name, value)

    yield set_options
    for name in overrides:
        spark.conf.unset(name)


def test_distributed_listing_finds_each_file_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "TASK_SECONDS", 0)
    paths = [f"{i % 3}/{i % 7}/{i}" for i in range(60)] + ["top", "0/middle"]
    tree = FileTree(spark, write_files(tmp_path, dict.fromkeys(paths, b"")))
    assert_rows(tree.sources().select("path"), zip(paths))
    with pytest.raises(FileNotFoundError, match="no file or folder"):
        FileTree(spark, str(tmp_path / "missing")).files()


def test_large_archives_get_separate_partitions_among_small_files(spark, tmp_path):
    write_files(tmp_path, {f"small/{i}.tar.gz": b"x" for i in range(100)})
    for i in range(16):
        with open(tmp_path / f"large-{i}.tar.gz", "wb") as sparse_file:
            sparse_file.truncate(130 * 2**20)
    archives_df = corpus.read_archives(FileTree(spark, str(tmp_path)))
    assignments = collect_tuples(
        archives_df.select("archive_path", spark_partition_id())
    )
    assert (
        len(
            {
                partition_id
                for path, partition_id in assignments
                if path.startswith("large")
            }
        )
        == 16
    )


@pytest.mark.parametrize("split_bytes", [1, 37, 10**6])
def test_lines_are_independent_of_split_boundaries(
    spark, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr(files, "SPLIT_BYTES", split_bytes)
    fragments = [b"a", "é".encode(), "\ufeff".encode(), b"\xff", b"\n", b"\r", b"\r\n"]
    text = b"".join([fragments[2], *random.Random(0).choices(fragments, k=400)])
    tree = FileTree(
        spark, write_files(tmp_path, {"a.txt": text, "b.gz": gzip.compress(text)})
    )
    expected = [
        (name, line) for name in ("a.txt", "b.gz") for line in brute_force.lines(text)
    ]
    assert_rows(tree.lines(), expected)


def test_executors_use_session_s3_endpoint_and_credentials(
    spark, settings, monkeypatch
):
    # These are dummy credentials for the test.
    settings(
        {
            "fs.s3a.endpoint": "store.example:9000",
            "fs.s3a.access.key": "made-up-id",
            "fs.s3a.secret.key": "made-up-key",
            "fs.s3a.bucket.lab.secret.key": "made-up-bucket-key",
            "fs.s3a.connection.ssl.enabled": "false",
        }
    )
    monkeypatch.setattr(filesystem.fs, "S3FileSystem", dict)
    assert ExecutorFileSystem.of(spark).locate("s3a://lab/a%20b") == (
        {
            "endpoint_override": "store.example:9000",
            "access_key": "made-up-id",
            "secret_key": "made-up-bucket-key",
            "scheme": "http",
        },
        "lab/a b",
    )
