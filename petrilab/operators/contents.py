"""Read files on executors in chunks of bounded size.

Each row represents a file, either as inline bytes in ``content`` or, failing that, as an
``address`` in shared storage. Files read by address are streamed, so they can be of any size and
never pass through the JVM.
"""

import io
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct

from petrilab.filesystem import ExecutorFileSystem
from petrilab.functions.csv_text import header_length, complete_records_length
from petrilab.functions.text import BYTE_ORDER_MARK
from petrilab.operators.apply import expand_documents

PIECE_BYTES = 2**20

FileOpener = Callable[[], pa.NativeFile]


def expand_files(
    files: DataFrame,
    reader: Callable[[FileOpener], Iterable[tuple]],
    result_schema: str,
) -> DataFrame:
    """Flat-map each file to the rows yielded by ``reader``, which is passed a file opener."""
    fs = ExecutorFileSystem.of(files.sparkSession)

    def open_file(source: dict) -> pa.NativeFile:
        if source.get("content") is None:
            return fs.open(source["address"])
        return pa.BufferReader(source["content"])

    source_cols = [name for name in ("content", "address") if name in files.columns]
    sources = files.withColumn("source", struct(*source_cols)).drop(*source_cols)
    return expand_documents(
        sources, "source", lambda x: reader(partial(open_file, x)), result_schema
    )


def with_content(files: DataFrame) -> DataFrame:
    """Replace ``address``, if present, with the file's full ``content``, read only if used."""
    if "address" not in files.columns:
        return files
    fs = ExecutorFileSystem.of(files.sparkSession)

    @arrow_udf("binary")
    def read_content(addresses: pa.Array) -> pa.Array:
        return pa.array(map(fs.read, addresses.to_pylist()), pa.binary())

    return files.withColumn("content", read_content("address")).drop("address")


def split_csv_files(files: DataFrame) -> DataFrame:
    """Split CSV files into chunks at record boundaries and rebalance them across partitions.

    ``piece`` is the zero-based chunk index. Each chunk's ``content`` starts with its file's header.
    """

    def iter_chunks(open_file: FileOpener) -> Iterator[tuple[int, bytes]]:
        chunk_index, header, buffer = 0, b"", b""
        with open_file() as file:
            # Read at least the current buffer size so that very long records take linear time.
            while block := file.read(min(max(PIECE_BYTES, len(buffer)), file.size())):
                buffer += block
                if file.tell() < file.size() and (
                    length := complete_records_length(header + buffer)
                ):
                    chunk, buffer = (header + buffer)[:length], buffer[
                        length - len(header) :
                    ]
                    if header := chunk[: header_length(chunk)]:
                        yield chunk_index, chunk
                        chunk_index += 1
        yield chunk_index, header + buffer

    return expand_files(files, iter_chunks, "piece int, content binary").hint(
        "rebalance"
    )


def read_raw_lines(files: DataFrame) -> DataFrame:
    """Return one row per line, with its ``line_index`` and undecoded ``content``.

    Lines end at LF or CRLF. The output is rebalanced across partitions.
    """

    def iter_lines(open_file: FileOpener) -> Iterator[tuple[int, bytes]]:
        with io.BufferedReader(open_file()) as file:
            for index, line in enumerate(file):
                yield index, line.removesuffix(b"\r\n").removesuffix(b"\n")

    return expand_files(files, iter_lines, "line_index bigint, content binary").hint(
        "rebalance"
    )


def iter_line_chunks(stream: BinaryIO, is_start: bool = True) -> Iterator[str]:
    """Yield text in chunks of whole lines, joined by LF with the final line terminator removed.

    Input lines end at LF, CRLF or CR, and invalid UTF-8 bytes are replaced with U+FFFD. A leading
    byte-order mark is stripped if ``is_start`` is true, meaning the stream starts the text.
    """
    with io.TextIOWrapper(stream, "utf-8", "replace") as text_stream:
        chunk = text_stream.read(PIECE_BYTES).removeprefix(
            BYTE_ORDER_MARK if is_start else ""
        )
        while chunk:
            yield (chunk + text_stream.readline()).removesuffix("\n")
            chunk = text_stream.read(PIECE_BYTES)
