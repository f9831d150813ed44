"""Distributed downloads of the URLs in a DataFrame.

Both web URLs and shared storage URIs are supported. The input is partitioned by row count, since
its size in bytes does not reflect the download cost. Each task downloads concurrently and retries
transient failures. Every action repeats the downloads, so persist a result before reusing it.
"""

import hashlib
import math
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException, IncompleteRead
from typing import TypeVar
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StringType, StructType

from petrilab.filesystem import HadoopPath, ExecutorFileSystem

DOWNLOADS_PER_TASK = 2000

_WEB_SCHEMES = ("http", "https", "ftp")
_FIRST_PAUSE_SECONDS = 0.5
_CHUNK_BYTES = 2**18

Kept = TypeVar("Kept")


class _DownloadError(Exception):
    """Raised when a URI cannot be read. Unlike a write error, this does not fail the task."""


@dataclass(frozen=True)
class DownloadClient:
    """A download client with a timeout, retries and a limit on ``connections`` per task."""

    timeout: float = 30.0
    attempts: int = 3
    connections: int = 8

    def download(
        self,
        uri: str | None,
        storage: ExecutorFileSystem,
        keep: Callable[[Iterator[bytes]], Kept],
    ) -> tuple[Kept | None, str | None]:
        """Download ``uri`` and return ``(keep(chunks), None)``, or ``(None, last_error)``."""
        if not uri:
            return None, "no address"
        attempt = 1
        while True:
            try:
                return keep(self._chunks(uri, storage)), None
            except _DownloadError as exc:
                error = exc.__cause__
                if attempt >= self.attempts or not _is_retryable(error):
                    return None, f"{type(error).__name__}: {error}"
            time.sleep(_FIRST_PAUSE_SECONDS * 2 ** (attempt - 1))
            attempt += 1

    def _chunks(self, uri: str, storage: ExecutorFileSystem) -> Iterator[bytes]:
        try:
            is_web = urlsplit(uri).scheme in _WEB_SCHEMES
            with (
                urlopen(uri, timeout=self.timeout) if is_web else storage.open(uri)
            ) as source:
                while chunk := source.read(_CHUNK_BYTES):
                    yield chunk
                # Reading in chunks does not raise on a truncated response, so check explicitly.
                if missing_bytes := getattr(source, "length", None):
                    raise IncompleteRead(b"", missing_bytes)
        except (OSError, ValueError, HTTPException, pa.ArrowException) as error:
            raise _DownloadError from error


def fetch(
    df: DataFrame, url_col: str, client: DownloadClient = DownloadClient()
) -> DataFrame:
    """Download each URL in ``url_col`` into a ``content`` column, setting ``error`` on failure."""
    return _download_all(df, url_col, client, b"".join, "content", "binary")


def fetch_to_files(
    df: DataFrame,
    url_col: str,
    output_dir: str,
    client: DownloadClient = DownloadClient(),
) -> DataFrame:
    """Stream each URL in ``url_col`` to a file in ``output_dir``, with no size limit.

    Adds a ``file`` struct (``address``, ``size_bytes``), or an ``error`` on failure. Files are
    named by SHA-256 and written atomically, so retries and unchanged downloads are idempotent.
    """
    output_path = HadoopPath(df.sparkSession, output_dir)
    output_path.make_folder()
    uri = output_path.uri
    storage = ExecutorFileSystem.of(df.sparkSession)

    def write_file(chunks: Iterator[bytes]) -> tuple[str, int]:
        filesystem, path = storage.locate(uri)
        temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
        digest = hashlib.sha256()
        try:
            with filesystem.open_output_stream(temp_path, compression=None) as file:
                for chunk in chunks:
                    file.write(chunk)
                    digest.update(chunk)
                size = file.tell()
        except _DownloadError:
            filesystem.delete_file(temp_path)
            raise
        filesystem.move(temp_path, f"{path}/{digest.hexdigest()}")
        return f"{uri}/{digest.hexdigest()}", size

    return _download_all(
        df, url_col, client, write_file, "file", "address string, size_bytes bigint"
    )


def _download_all(
    df: DataFrame,
    url_col: str,
    client: DownloadClient,
    keep: Callable,
    name: str,
    result_ddl: str,
) -> DataFrame:
    spark = df.sparkSession
    data_type = DataType.fromDDL(result_ddl)
    storage = ExecutorFileSystem.of(spark)
    arrow_type = to_arrow_type(data_type)

    def download_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(client.connections) as pool:
            for batch in batches:
                # Yield small sub-batches, since a full batch of responses may be large.
                for start in range(0, len(batch), 4 * client.connections):
                    sub_batch = batch.slice(start, 4 * client.connections)
                    uris = sub_batch[url_col].to_pylist()
                    results, errors = zip(
                        *pool.map(lambda x: client.download(x, storage, keep), uris)
                    )
                    sub_batch = sub_batch.append_column(
                        name, pa.array(results, arrow_type)
                    )
                    yield sub_batch.append_column(
                        "error", pa.array(errors, pa.string())
                    )

    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = max(num_cores, math.ceil(df.count() / DOWNLOADS_PER_TASK))
    schema = StructType([*df.schema]).add(name, data_type).add("error", StringType())
    return df.repartition(num_tasks).mapInArrow(download_partition, schema)


def _is_retryable(error: BaseException) -> bool:
    if isinstance(error, HTTPError):
        is_rate_limited = error.code == HTTPStatus.TOO_MANY_REQUESTS
        return is_rate_limited or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
    return not isinstance(error, FileNotFoundError | PermissionError | ValueError)
