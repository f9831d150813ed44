"""Read and write raw files in a shared storage directory as DataFrames."""

import io
import logging
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    least,
    length,
    lit,
    raise_error,
    replace,
    sequence,
    split,
    struct,
    substr,
    substring_index,
    timestamp_add,
    unix_micros,
    url_encode,
    when,
)

from petrilab.filesystem import HadoopPath, ExecutorFileSystem
from petrilab.functions.expressions import ColumnOrName, column
from petrilab.functions.paths import (
    escape_path,
    is_file_path,
    percent_decode,
    unescape_path,
)
from petrilab.functions.text import decode_utf8
from petrilab.operators.apply import expand_documents
from petrilab.operators.contents import iter_line_chunks, with_content
from petrilab.operators.partitioning import repartition_by_size
from petrilab.settings import batched_listing
from petrilab.sources.listing import list_files

logger = logging.getLogger(__name__)

SPLIT_BYTES = 64 * 2**20
MARKER_PATTERN = r"(\A|/)[_.]"
# By default, a file stream skips files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"

_COMPRESSED_PATTERN = r"\.(gz|bz2|zst)\z"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Hadoop's checksummed local filesystem cannot open files whose names contain a colon.
_RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class FileTree:
    """A recursive view of the files under ``root``, each identified by its relative ``path``.

    ``root`` is any URI that Spark can read. A ``pattern`` is a glob on the file's base name.
    With ``skips_markers``, files and directories starting with ``_`` or ``.`` are excluded.

    Local mounts, S3 and HDFS are listed and read directly by the executors, which see every file
    and can stream files of any size. Other stores, such as Alluxio, use Spark's built-in readers.
    Those skip empty and marker files, which is logged, and cannot load whole files above 2 GiB.

    With ``escaped``, file names are encoded on disk so that any string is a valid path. Use it
    to export object keys or URLs losslessly. Patterns then match the encoded names, in which
    ASCII letters, digits, dots, hyphens and underscores are unchanged.
    """

    spark: SparkSession
    root: str
    escaped: bool = False
    skips_markers: bool = False

    def sources(
        self, pattern: str | None = None, details: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per file, partitioned by size, for the ``operators.contents`` readers.

        Columns are ``path``, ``modified_at`` (UTC), ``size_bytes``, and ``address`` or ``content``.
        ``details`` is left-joined on ``path`` before any file is read.
        """
        has_direct_access = self._is_reached_by_tasks()
        files_df = (
            self._listing(pattern)
            if has_direct_access
            else self._describe(self._scan(pattern))
        )
        if details is not None:
            files_df = files_df.join(details, "path", "left")
        return repartition_by_size(files_df) if has_direct_access else files_df

    def files(
        self, pattern: str | None = None, include_empty: bool = False
    ) -> DataFrame:
        """Read each file as one row: ``path``, ``modified_at``, ``size_bytes`` and ``content``."""
        files_df = self.sources(pattern)
        return with_content(
            files_df if include_empty else files_df.filter(col("size_bytes") > 0)
        )

    def arrivals(
        self, pattern: str | None = None, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream :meth:`sources`, emitting each file once and skipping empty and marker files."""
        reader = self.spark.readStream.options(**self._options(pattern))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        reader = reader.option("maxFileAge", UNLIMITED_FILE_AGE)
        files_df = self._describe(
            reader.load(self.root, "binaryFile", _BINARY_FILE_SCHEMA)
        )
        if self._is_reached_by_tasks():
            return files_df.drop("content").withColumn("address", self.address("path"))
        return files_df

    def lines(self, pattern: str | None = None) -> DataFrame:
        """Read text files as one row per ``line``, with its ``path``; large files are split.

        Lines end at LF, CRLF or CR. A leading byte-order mark is dropped and invalid UTF-8 bytes
        are replaced with U+FFFD. Files are decompressed according to their extension.
        """
        return self.line_runs(pattern).select("path", explode("lines").alias("line"))

    def line_runs(self, pattern: str | None = None) -> DataFrame:
        """Return :meth:`lines` batched into arrays, to avoid repeating per-file work per line."""
        if not self._is_reached_by_tasks():
            lines = array(decode_utf8("value", errors="replace")).alias("lines")
            return self._with_paths(self._scan(pattern, "text")).select("path", lines)

        size, start = col("size_bytes"), col("start")
        split_size = when(col("address").rlike(_COMPRESSED_PATTERN), size).otherwise(
            SPLIT_BYTES
        )
        splits_df = repartition_by_size(
            self._listing(pattern)
            .filter(size > 0)
            .withColumn("start", explode(sequence(lit(0), size - 1, split_size)))
            .withColumn("size_bytes", least(split_size, size - start))
        ).select("path", struct("address", "start", "size_bytes").alias("split"))
        storage = ExecutorFileSystem.of(self.spark)
        chunks_df = expand_documents(
            splits_df, "split", lambda x: _read(storage, **x), "lines string"
        )
        return chunks_df.withColumn("lines", split("lines", "\n"))

    def write(self, files_df: DataFrame) -> None:
        """Write each row's ``content`` to its ``path``, in parallel. Paths must be unique.

        Task retries are idempotent, since they write the same bytes to the same path. A path
        outside ``root`` fails the job.
        """
        root = HadoopPath(self.spark, self.root)
        root.make_folder()
        uri = root.uri
        storage = ExecutorFileSystem.of(self.spark)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root_path = storage.locate(uri)
            for batch in batches:
                paths = [f"{root_path}/{path}" for path in batch["path"].to_pylist()]
                for parent in {path.rpartition("/")[0] for path in paths}:
                    filesystem.create_dir(parent)
                for path, content in zip(paths, batch["content"]):
                    with filesystem.open_output_stream(path, compression=None) as file:
                        file.write(content.as_buffer())
                yield batch.select(["path"])

        output_df = files_df.select(self._name_on_disk("path").alias("path"), "content")
        output_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
            "append"
        ).save()

    def address(self, path: ColumnOrName) -> Column:
        """Return the URI of the file at the relative ``path``."""
        encoded = url_encode(self._name_on_disk(path))
        encoded = replace(replace(encoded, lit("%2F"), lit("/")), lit("+"), lit("%20"))
        return concat(lit(f"{HadoopPath(self.spark, self.root).uri}/"), encoded)

    def _is_reached_by_tasks(self) -> bool:
        return ExecutorFileSystem.of(self.spark).reaches(
            HadoopPath(self.spark, self.root).uri
        )

    def _listing(self, pattern: str | None) -> DataFrame:
        root = HadoopPath(self.spark, self.root)
        if not root.exists():
            raise FileNotFoundError(f"there is no file or folder {root}")
        listing_df = self._named(list_files(self.spark, root.uri, pattern), col("path"))
        return listing_df.select("path", "modified_at", "size_bytes", "address")

    def _scan(self, pattern: str | None, file_format: str = "binaryFile") -> DataFrame:
        with batched_listing(self.spark):
            visible_df = self.spark.read.load(
                str(self.root), "binaryFile", **self._options(None)
            )
            scan_df = self.spark.read.load(
                str(self.root), file_format, **self._options(pattern)
            )
        if (
            num_skipped := HadoopPath(self.spark, self.root).count_files()
            - visible_df.count()
        ):
            logger.warning(
                "Spark skips %d empty or marker files in %s", num_skipped, self.root
            )
        return scan_df

    def _options(self, pattern: str | None) -> dict[str, str]:
        glob_options = {"pathGlobFilter": pattern} if pattern else {}
        return {"recursiveFileLookup": "true", **glob_options, **_RAW_LOCAL_FS_OPTIONS}

    def _describe(self, scan_df: DataFrame) -> DataFrame:
        epoch = lit("1970-01-01").cast("timestamp_ntz")
        modified_at = timestamp_add(
            "MICROSECOND", unix_micros("modificationTime"), epoch
        )
        return self._with_paths(scan_df).select(
            "path",
            modified_at.alias("modified_at"),
            col("length").alias("size_bytes"),
            "content",
        )

    def _with_paths(self, df: DataFrame) -> DataFrame:
        """Derive the relative ``path`` column from the metadata of a built-in Spark file scan."""
        uri = col("_metadata.file_path")
        root = HadoopPath(self.spark, self.root)
        base_dir = root.parent if root.is_file() else root
        depth = str(base_dir).rstrip("/").count("/") + 1
        relative_path = substr(uri, length(substring_index(uri, "/", depth)) + 2)
        return self._named(df, percent_decode(relative_path))

    def _named(self, df: DataFrame, stored_path: Column) -> DataFrame:
        paths_df = df.withColumn(
            "path", unescape_path(stored_path) if self.escaped else stored_path
        )
        return (
            paths_df.filter(~col("path").rlike(MARKER_PATTERN))
            if self.skips_markers
            else paths_df
        )

    def _name_on_disk(self, path: ColumnOrName) -> Column:
        if self.escaped:
            return escape_path(path)
        invalid_path_error = raise_error(
            concat(lit("not a path inside the tree: "), path)
        )
        return when(is_file_path(path), column(path)).otherwise(invalid_path_error)


def _read(
    storage: ExecutorFileSystem, address: str, start: int, size_bytes: int
) -> Iterator[tuple[str]]:
    """Yield a split's lines in chunks. A line crossing a boundary belongs to the earlier split."""
    filesystem, path = storage.locate(address)
    with filesystem.open_input_file(path) as file:
        if size_bytes == file.size():
            stream = filesystem.open_input_stream(path)
        else:
            begin, end = (
                _next_line_offset(file, offset)
                for offset in (start, start + size_bytes)
            )
            stream = file.get_stream(begin, end - begin)
        yield from zip(iter_line_chunks(stream, is_start=start == 0))


def _next_line_offset(file: pa.NativeFile, offset: int) -> int:
    if not 0 < offset < file.size():
        return offset
    stream = file.get_stream(offset, file.size() - offset)
    with io.TextIOWrapper(stream, "latin-1", newline="") as reader:
        return offset + len(reader.readline())
