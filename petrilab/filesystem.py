"""Direct access to shared storage, using Hadoop on the driver and Arrow on executors."""

from __future__ import annotations

import copy
import string
import uuid
from collections.abc import Mapping
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession

_S3_SCHEMES = ("s3", "s3a", "s3n")
# S3A settings needed on executors, keyed by the equivalent Arrow S3 client option.
_S3_SETTINGS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "role_arn": "assumed.role.arn",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}
_S3_SSL_ENABLED_KEY = "connection.ssl.enabled"


class HadoopPath:
    """A file or directory on a Hadoop file system, such as ``/mnt/lab`` or ``s3a://lab/data``."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        jvm_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = jvm_path.getFileSystem(_get_hadoop_conf(spark))
        self._path = self._system.makeQualified(jvm_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return self._moved_to(self._path.suffix(f"/{name}"))

    @property
    def parent(self) -> HadoopPath:
        return self._moved_to(self._path.getParent())

    @property
    def uri(self) -> str:
        """The path as a URI, with spaces and reserved characters percent-encoded."""
        return self._path.toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or ``[]`` if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def count_files(self) -> int:
        return self._system.getContentSummary(self._path).getFileCount()

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def create_text(self, text: str) -> None:
        """Create this file atomically, so readers see either all of ``text`` or no file."""
        tmp_path = self.parent / f".draft-{uuid.uuid4().hex}"
        stream = self._system.create(tmp_path._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._system.rename(tmp_path._path, self._path):
            raise FileExistsError(f"{self} was created by another writer")

    def _moved_to(self, jvm_path: JavaObject) -> HadoopPath:
        clone = copy.copy(self)
        clone._path = jvm_path
        return clone


class TemporaryDirectory(HadoopPath):
    """A new, uniquely named directory in ``parent``, deleted on application exit at the latest."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()
        self._made = self._path
        self._system.deleteOnExit(self._made)

    def discard(self) -> None:
        self._system.delete(self._made, True)
        self._system.cancelDeleteOnExit(self._made)


class ExecutorFileSystem:
    """Opens URIs on executors using the session's S3A endpoints, credentials and mount tables.

    A ViewFS mount table applies to its host regardless of scheme, so it can point executors to a
    mount of a store that Arrow has no client for:
    ``fs.viewfs.mounttable.HOST.linkFallback=file:///mnt/store``.
    """

    def __init__(self, settings: Mapping[str, str] | None = None):
        self._settings = dict(settings or {})
        self._buckets: dict[str, fs.FileSystem] = {}

    @classmethod
    def of(cls, spark: SparkSession) -> ExecutorFileSystem:
        s3_keys = "|".join([*_S3_SETTINGS.values(), _S3_SSL_ENABLED_KEY])
        key_pattern = rf"^fs\.(s3a\.(bucket\..+\.)?({s3_keys})$|viewfs\.mounttable\.)"
        return cls(_get_hadoop_conf(spark).getValByRegex(key_pattern))

    def reaches(self, uri: str) -> bool:
        """Check whether executors can open ``uri`` directly; if not, only Spark's readers can."""
        scheme = urlsplit(self._unmounted(uri)).scheme
        if scheme != "hdfs":
            return scheme in ("file", *_S3_SCHEMES)
        try:
            self.locate(uri)
        except OSError:
            return False
        return True

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a URI to an Arrow file system and a path within it."""
        uri = self._unmounted(uri)
        scheme, host, path, _, _ = urlsplit(uri)
        if scheme == "file":
            return fs.LocalFileSystem(), unquote(path)
        if scheme in _S3_SCHEMES:
            if host not in self._buckets:
                self._buckets[host] = fs.S3FileSystem(**self._s3_options(host))
            return self._buckets[host], host + unquote(path)
        try:
            return fs.FileSystem.from_uri(quote(uri, safe=string.punctuation))
        except pa.ArrowInvalid as error:
            raise FileNotFoundError(f"cannot stream {uri}: {error}") from error

    def open(self, uri: str) -> pa.NativeFile:
        filesystem, path = self.locate(uri)
        return filesystem.open_input_file(path)

    def read(self, uri: str) -> bytes:
        with self.open(uri) as file:
            return file.read()

    def _s3_options(self, bucket: str) -> dict[str, str]:
        def get_conf(key: str) -> str | None:
            default = self._settings.get(f"fs.s3a.{key}")
            return self._settings.get(f"fs.s3a.bucket.{bucket}.{key}", default)

        options = {
            option: get_conf(key)
            for option, key in _S3_SETTINGS.items()
            if get_conf(key)
        }
        return options | {
            "scheme": "http" if get_conf(_S3_SSL_ENABLED_KEY) == "false" else "https"
        }

    def _unmounted(self, uri: str) -> str:
        scheme, host, path, _, _ = urlsplit(uri)
        mount_table = host.partition(":")[0] or (
            "default" if scheme == "viewfs" else None
        )
        if not mount_table:
            return uri
        prefix = f"fs.viewfs.mounttable.{mount_table}.link"
        mount = path
        while mount and f"{prefix}.{unquote(mount)}" not in self._settings:
            mount = mount.rpartition("/")[0]
        target = self._settings.get(
            f"{prefix}.{unquote(mount)}" if mount else f"{prefix}Fallback"
        )
        return target.rstrip("/") + path[len(mount) :] if target else uri


def _get_hadoop_conf(spark: SparkSession) -> JavaObject:
    return spark._jsparkSession.sessionState().newHadoopConf()
