"""Extract gzipped tar archives and text, read from ``content`` or streamed from an ``address``.

The gzip checksum is at the end of the stream, so every input is read in full before its first row
is emitted: a corrupt file never produces partial output. Nothing is written to disk.
"""

import gzip
import hashlib
import io
import tarfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer, split

from petrilab.operators.apply import estimate_row_bytes
from petrilab.operators.contents import FileOpener, expand_files, iter_line_chunks

# Output up to this size is buffered during the validation pass; larger output is extracted again.
KEPT_BYTES = 64 * 2**20
MAX_VALUE_BYTES = 2**31 - 2**25
TOO_LARGE_ERROR = "too large for a single Spark value"

_CHUNK_BYTES = 2**20
# Storage I/O errors are not treated as corruption: they fail the task, which Spark then retries.
_CORRUPTION_ERRORS = (
    gzip.BadGzipFile,
    EOFError,
    ValueError,
    zlib.error,
    tarfile.TarError,
)
_ENTRY_SCHEMA = "member_index int, member_name string, kind string"
_CORRUPT_ENTRY = (-1, None, "damaged")


def extract_archives(
    archives_df: DataFrame, max_members: int | None = None
) -> DataFrame:
    """Return one row per archive entry, optionally limited to each archive's first ``max_members``.

    Adds ``member_index`` (0-based), ``member_name`` and ``kind``, which is ``file``,
    ``directory``, ``link`` or ``other``; ``content`` holds the bytes of a regular file. A file of
    about 2 GiB or more gets a row with null ``content`` and an error in ``problem``. A corrupt
    archive produces one row with index -1, kind ``damaged`` and the error in ``problem``.
    """

    def read_entries(open_file: FileOpener) -> Iterator[tuple]:
        for entry, size, file in _iter_tar_entries(open_file):
            if max_members is None or entry[0] < max_members:
                within_limit = size <= MAX_VALUE_BYTES
                yield *entry, file.read() if file and within_limit else None, (
                    None if within_limit else TOO_LARGE_ERROR
                )

    def safe_read_entries(open_file: FileOpener) -> Iterable[tuple]:
        try:
            return _validate_then_read(lambda: read_entries(open_file))
        except _CORRUPTION_ERRORS as error:
            return [(*_CORRUPT_ENTRY, None, f"damaged archive: {error}")]

    return expand_files(
        archives_df,
        safe_read_entries,
        f"{_ENTRY_SCHEMA}, content binary, problem string",
    )


def list_archives(archives_df: DataFrame) -> DataFrame:
    """List the same entries as :func:`extract_archives`, without their contents.

    Regular files of any size get ``size_bytes`` and ``content_md5``.
    """

    def read_entries(open_file: FileOpener) -> Iterator[tuple]:
        for entry, size, file in _iter_tar_entries(open_file):
            digest = hashlib.md5()
            while file and (chunk := file.read(min(size, _CHUNK_BYTES))):
                digest.update(chunk)
            yield (*entry, size, digest.hexdigest()) if file else (*entry, None, None)

    def safe_read_entries(open_file: FileOpener) -> Iterable[tuple]:
        try:
            return _validate_then_read(lambda: read_entries(open_file))
        except _CORRUPTION_ERRORS:
            return [(*_CORRUPT_ENTRY, None, None)]

    return expand_files(
        archives_df,
        safe_read_entries,
        f"{_ENTRY_SCHEMA}, size_bytes bigint, content_md5 string",
    )


def archive_texts(archives_df: DataFrame) -> DataFrame:
    """Return one row per archive with the ``texts`` of its regular files, in archive order.

    ``status`` is ``ok``, or else ``damaged``, ``not_utf8`` or ``too_large`` with an error in
    ``problem`` and null ``texts``. An archive's texts share one row and must total less than
    2 GiB, so prefer :func:`extract_archives` for large archives.
    """
    result_schema = "status string, texts array<string>, problem string"
    return expand_files(
        archives_df, lambda open_file: [_decode_files(open_file)], result_schema
    )


def read_gzip_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per ``line`` of each gzip file, or a single ``problem`` row if it is corrupt.

    Lines end at LF, CRLF or CR. A leading byte-order mark is dropped and invalid UTF-8 bytes are
    replaced with U+FFFD. Concatenated gzip members are read as one text.
    """

    def read_chunks(open_file: FileOpener) -> Iterator[tuple]:
        with _open_gzip(open_file) as stream:
            yield from ((chunk, None) for chunk in iter_line_chunks(stream))

    def safe_read_chunks(open_file: FileOpener) -> Iterable[tuple]:
        try:
            return _validate_then_read(lambda: read_chunks(open_file))
        except _CORRUPTION_ERRORS as error:
            return [(None, f"damaged gzip: {error}")]

    chunks_df = expand_files(files_df, safe_read_chunks, "lines string, problem string")
    return chunks_df.withColumn("line", explode_outer(split("lines", "\n"))).drop(
        "lines"
    )


def _validate_then_read(read_rows: Callable[[], Iterator[tuple]]) -> Iterable[tuple]:
    """Return the rows of ``read_rows()`` only after a full pass has completed without error."""
    buffer, total_bytes = [], 0
    for row in read_rows():
        total_bytes += estimate_row_bytes(row)
        if total_bytes <= KEPT_BYTES:
            buffer.append(row)
    return buffer if total_bytes <= KEPT_BYTES else read_rows()


@contextmanager
def _open_gzip(open_file: FileOpener) -> Iterator[gzip.GzipFile]:
    with open_file() as file:
        if file.size() == 0:
            raise EOFError("the file is empty")
        buffered = io.BufferedReader(file, min(file.size(), _CHUNK_BYTES))
        with gzip.GzipFile(fileobj=buffered, mode="rb") as stream:
            yield stream


def _iter_tar_entries(
    open_file: FileOpener,
) -> Iterator[tuple[tuple[int, str, str], int, BinaryIO | None]]:
    """Yield ``((index, name, kind), size, stream)``; non-file entries get size 0 and no stream."""
    with (
        _open_gzip(open_file) as stream,
        tarfile.open(
            fileobj=stream, mode="r:", encoding="utf-8", errors="replace"
        ) as archive,
    ):
        for index, member in enumerate(archive):
            name = member.name.rstrip("/")
            if member.isfile():
                yield (index, name, "file"), member.size, archive.extractfile(member)
            elif member.issym() or member.islnk():
                yield (index, name, "link"), 0, None
            else:
                yield (index, name, "directory" if member.isdir() else "other"), 0, None
        # tarfile silently treats a corrupt header as the end of the archive.
        stream.seek(archive.offset)
        if any(stream.read(tarfile.BLOCKSIZE)):
            raise tarfile.ReadError("an entry has an unreadable header")
        while stream.read(_CHUNK_BYTES):
            pass


def _decode_files(open_file: FileOpener) -> tuple[str, list[str] | None, str | None]:
    texts, total_bytes, error_row = [], 0, None
    try:
        for (_, name, _), size, file in _iter_tar_entries(open_file):
            total_bytes += size
            if total_bytes > MAX_VALUE_BYTES:
                error_row = error_row or (
                    "too_large",
                    None,
                    f"the texts are {TOO_LARGE_ERROR}",
                )
            if file and not error_row:
                try:
                    texts.append(file.read().decode())
                except UnicodeDecodeError:
                    error_row = "not_utf8", None, f"{name} is not UTF-8"
    except _CORRUPTION_ERRORS as error:
        return "damaged", None, f"damaged archive: {error}"
    return error_row or ("ok", texts, None)
