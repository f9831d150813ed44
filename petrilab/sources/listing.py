"""Recursive file listing, distributed across the executors."""

import re
import time
from collections import deque
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from petrilab.filesystem import ExecutorFileSystem
from petrilab.sources.literals import create_literal_df
from petrilab.workspace import materialize

# Time budget after which a task returns the unvisited directories it found for redistribution.
TASK_SECONDS = 2.0

_LISTING_SCHEMA = (
    "path string, address string, size_bytes bigint, modified_at timestamp_ntz"
)


def list_files(spark: SparkSession, uri: str, pattern: str | None = None) -> DataFrame:
    """List every file at or under ``uri`` whose base name matches the glob ``pattern``.

    Returns the relative ``path``, ``address``, ``size_bytes`` and ``modified_at`` (UTC). Hidden and
    empty files are included. Small trees are listed in one task; large ones fan out across tasks.
    """
    storage = ExecutorFileSystem.of(spark)
    globs = _expand_glob_braces(pattern or "*")

    def walk_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = storage.locate(uri)
        root_info = filesystem.get_file_info(root)
        if root_info.is_file:
            yield _describe([root_info], "", uri.rpartition("/")[0], globs)
            return
        pending_dirs = deque(
            path for batch in batches for path in batch["path"].to_pylist()
        )
        num_assigned = len(pending_dirs)
        deadline = time.monotonic() + TASK_SECONDS
        while pending_dirs and (num_assigned > 0 or time.monotonic() < deadline):
            directory, num_assigned = pending_dirs.popleft(), num_assigned - 1
            entries = filesystem.get_file_info(
                fs.FileSelector(f"{root.rstrip('/')}/{directory}")
            )
            subdirs = [
                entry.base_name
                for entry in entries
                if entry.type == fs.FileType.Directory
            ]
            pending_dirs += [f"{directory}{name}/" for name in subdirs]
            yield _describe(entries, directory, uri.rstrip("/"), globs)
        yield _to_record_batch(
            [(directory, None, None, None) for directory in pending_dirs]
        )

    is_file = col("address").isNotNull()
    pending_df = create_literal_df(spark, [("",)], "path string").coalesce(1)
    listings = []
    while True:
        pending_metrics = Observation()
        entries_df = pending_df.mapInArrow(walk_directories, _LISTING_SCHEMA).observe(
            pending_metrics, count_if(~is_file).alias("n")
        )
        listings.append(materialize(entries_df))
        if not pending_metrics.get["n"]:
            return reduce(DataFrame.union, listings).filter(is_file)
        num_tasks = min(
            pending_metrics.get["n"], 2 * spark.sparkContext.defaultParallelism
        )
        pending_df = listings[-1].filter(~is_file).select("path").repartition(num_tasks)


def _describe(
    entries: list[fs.FileInfo], directory: str, uri: str, globs: list[str]
) -> pa.RecordBatch:
    rows = []
    for entry in entries:
        if entry.is_file and any(fnmatchcase(entry.base_name, glob) for glob in globs):
            path = directory + entry.base_name
            rows.append(
                (path, f"{uri}/{quote(path)}", entry.size, entry.mtime_ns // 1000)
            )
    return _to_record_batch(rows)


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    string_fields = dict.fromkeys(["path", "address"], pa.string())
    entry_type = pa.struct(
        {**string_fields, "size_bytes": pa.int64(), "modified_at": pa.timestamp("us")}
    )
    return pa.RecordBatch.from_struct_array(pa.array(rows, entry_type))


def _expand_glob_braces(pattern: str) -> list[str]:
    """Expand a Hadoop glob with alternations such as ``{csv,json}`` into ``fnmatch`` patterns."""
    match = re.search(r"\{([^{}]*)\}", pattern)
    if not match:
        return [pattern.replace("[^", "[!")]
    prefix = pattern[: match.start()]
    suffix = pattern[match.end() :]
    return [
        glob
        for option in match[1].split(",")
        for glob in _expand_glob_braces(prefix + option + suffix)
    ]
