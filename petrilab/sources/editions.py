"""Atomic, versioned replacement of shared data.

Data is written to a new directory under ``data/`` and then committed by creating the next numbered
manifest under ``editions/``. Readers use the highest version, so they are unaffected by failed or
interrupted writes. No data is renamed, overwritten or deleted, which makes this safe on object
stores and for jobs still reading an older version. Only one writer at a time is supported.
"""

import json
import uuid

from pyspark.sql import SparkSession

from petrilab.filesystem import HadoopPath


class VersionLog:
    """A log of numbered manifests, one for each version published under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._descriptions = HadoopPath(spark, f"{self.root}/editions")
        self._data = HadoopPath(spark, f"{self.root}/data")
        self._last_seen = 0

    def latest(self) -> dict | None:
        """Return the latest manifest, with its version ``number``, or None if there is none.

        Versions are contiguous, so an exponential search finds it without a directory listing.
        """
        version, step = self._last_seen, 1
        while self._description(version + step).exists():
            version, step = version + step, 2 * step
        while step := step // 2:
            if self._description(version + step).exists():
                version += step
        self._last_seen = version
        return json.loads(self._description(version).read_text()) if version else None

    def current(self) -> dict:
        """Return the latest manifest, raising ``FileNotFoundError`` if there is none."""
        manifest = self.latest()
        if manifest is None:
            raise FileNotFoundError(f"nothing has been published at {self.root}")
        return manifest

    def publish(self, manifest: dict, after: dict | None) -> None:
        """Make ``description`` the edition that follows ``after``; fails if another writer has."""
        version = after["number"] + 1 if after else 1
        manifest_json = json.dumps({**manifest, "number": version}, indent=2)
        self._description(version).create_text(manifest_json)

    def new_folder(self) -> str:
        """Generate a unique name for a data directory."""
        return uuid.uuid4().hex

    def address(self, data_dir: str) -> str:
        return f"{self._data}/{data_dir}"

    def unused_folders(self) -> list[str]:
        """List the directories of superseded versions and failed writes, for retention cleanup."""
        active_dirs = set((self.latest() or {}).get("folders", []))
        partitioned_dirs = {
            data_dir.partition("/")[0] for data_dir in active_dirs if "/" in data_dir
        }
        data_dirs = [
            data_dir
            for name in self._data.names()
            for data_dir in (
                self.partitions(name) if name in partitioned_dirs else [name]
            )
        ]
        return [
            self.address(data_dir)
            for data_dir in data_dirs
            if data_dir not in active_dirs
        ]

    def partitions(self, data_dir: str) -> list[str]:
        """List the partition directories under ``data_dir``."""
        return [
            f"{data_dir}/{name}"
            for name in (self._data / data_dir).names()
            if "=" in name
        ]

    def _description(self, version: int) -> HadoopPath:
        return self._descriptions / f"{version:010}.json"
