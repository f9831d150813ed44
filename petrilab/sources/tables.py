"""A versioned table that supports overwrites, appends and merges alongside concurrent reads."""

from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from petrilab.functions.expressions import quoted
from petrilab.operators.selection import latest_per_key
from petrilab.settings import batched_listing
from petrilab.sources.editions import VersionLog
from petrilab.sources.formats import LOSSLESS_READ_OPTIONS, LOSSLESS_WRITE_OPTIONS

# A partition is compacted into one folder once it accumulates this many.
MAX_FOLDERS = 12


class VersionedTable:
    """A table stored under ``root``, where every write atomically commits a new version.

    :meth:`append` and :meth:`merge` write only the changed rows, so their cost scales with the
    change rather than the table. ``split_by`` partitions a table by an integer SQL expression of
    its keys, such as their week, so lookups and compactions touch only the affected partitions.
    ``partition_by`` columns are nested within each of these partitions. A table without
    ``split_by`` is treated as a single partition.

    Streaming jobs pass their ``batch_id`` to each write. An already committed batch is skipped,
    which makes a replay after a crash idempotent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.editions = VersionLog(spark, root)

    def exists(self) -> bool:
        return "schema" in (self.editions.latest() or {})

    def read(
        self, matching: DataFrame | None = None, on: Sequence[str] = ()
    ) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later writes.

        If ``matching`` is given, semi-join with it on the table's keys, or on the subset ``on``,
        and scan only the affected partitions. Spark broadcasts the join keys if there are few,
        so a small batch does not shuffle the table.
        """
        version = self.editions.current()
        if matching is None:
            return self._read(version, version["folders"])
        partitions = _get_affected_partitions(version, matching)
        folders = [
            folder for folder in version["folders"] if _part(folder) in partitions
        ]
        return self._read(
            version, folders, matching.select(*(on or version["keys"])).distinct()
        )

    def replace(
        self,
        df: DataFrame,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        batch_id: int | None = None,
        split_by: str | None = None,
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from the current version.

        Declare unique, non-null ``keys`` to enable merges.
        """
        previous_version = self.editions.latest()
        if _is_batch_committed(previous_version, batch_id):
            return
        version = {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "keys": list(keys),
            "partition_by": list(partition_by),
            "split_by": split_by,
            "pending": [],
        }
        self._publish(
            {**version, "folders": self._write(version, df)}, previous_version, batch_id
        )

    def replace_parts(self, df: DataFrame, holding: DataFrame) -> None:
        """Overwrite the partitions that the rows of ``holding`` map to with ``df``."""
        version = self.editions.current()
        self._rewrite(version, _get_affected_partitions(version, holding), df)

    def create_if_absent(
        self, schema: StructType, keys: Sequence[str] = (), split_by: str | None = None
    ) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            layout = {
                "format": "parquet",
                "schema": schema.jsonValue(),
                "partition_by": [],
            }
            contents = {
                "keys": list(keys),
                "split_by": split_by,
                "folders": [],
                "pending": [],
            }
            self._publish(layout | contents, None, None)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df``. If the table has keys, ``df`` must not contain any existing key."""
        version = self.editions.current()
        if version["pending"]:
            self.merge(upserts=df, batch_id=batch_id)
        elif not _is_batch_committed(version, batch_id):
            folders = version["folders"] + self._write(
                version, _conform_to_schema(df, _get_version_schema(version))
            )
            self._publish({**version, "folders": folders}, version, batch_id)
            self.compact(MAX_FOLDERS)

    def merge(
        self,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Apply ``upserts`` and ``deletes`` by key. Each key may appear at most once."""
        version = self.editions.current()
        if not version["keys"]:
            raise ValueError(
                f"the table at {self.editions.root} has no keys to merge on"
            )
        schema = _get_version_schema(version)
        change_dfs = []
        if upserts is not None:
            change_dfs.append(
                _conform_to_schema(upserts, schema).withColumn("_deleted", lit(False))
            )
        if deletes is not None:
            tombstones_df = deletes.select(*version["keys"]).to(schema)
            change_dfs.append(tombstones_df.withColumn("_deleted", lit(True)))
        if not change_dfs or _is_batch_committed(version, batch_id):
            return

        version_col = lit(version["number"] + 1).cast("long").alias("_edition")
        folders = self._write(
            version, reduce(DataFrame.union, change_dfs).select("*", version_col)
        )
        folder_lists = {
            name: version[name] + folders for name in ("folders", "pending")
        }
        self._publish({**version, **folder_lists}, version, batch_id)
        self.compact(MAX_FOLDERS)

    def compact(self, min_folders: int = 1) -> None:
        """Compact partitions with at least ``min_folders`` folders, applying pending merges."""
        version = self.editions.current()
        folder_counts = Counter(map(_part, version["folders"]))
        if partitions := {
            key for key, count in folder_counts.items() if count >= min_folders
        }:
            folders = [
                folder for folder in version["folders"] if _part(folder) in partitions
            ]
            self._rewrite(version, partitions, self._read(version, folders))

    def _read(
        self, version: dict, folders: list[str], lookup_df: DataFrame | None = None
    ) -> DataFrame:
        schema = _get_version_schema(version)
        keys = version["keys"]
        pending_folders = sorted(set(folders).intersection(version["pending"]))

        def load_matching(
            source_folders: list[str], read_schema: StructType
        ) -> DataFrame:
            df = self._load(version, source_folders, read_schema)
            return (
                df
                if lookup_df is None
                else df.join(lookup_df, lookup_df.columns, "left_semi")
            )

        df = load_matching(sorted(set(folders).difference(pending_folders)), schema)
        if pending_folders:
            change_schema = (
                StructType([*schema]).add("_edition", "long").add("_deleted", "boolean")
            )
            changes_df = load_matching(pending_folders, change_schema)
            keys_are_unique = len(set(map(_part, pending_folders))) == len(
                pending_folders
            )
            latest_df = (
                changes_df
                if keys_are_unique
                else latest_per_key(changes_df, keys, "_edition")
            )
            df = df.join(changes_df.select(*keys), keys, "left_anti").unionByName(
                latest_df.filter("NOT _deleted").drop("_edition", "_deleted")
            )
        return df.select(*map(quoted, schema.names))

    def _rewrite(self, version: dict, partitions: set[str], df: DataFrame) -> None:
        folder_lists = {
            name: [
                folder for folder in version[name] if _part(folder) not in partitions
            ]
            for name in ("folders", "pending")
        }
        folder_lists["folders"] += self._write(
            version, _conform_to_schema(df, _get_version_schema(version))
        )
        self._publish({**version, **folder_lists}, version, None)

    def _write(self, version: dict, df: DataFrame) -> list[str]:
        """Write ``df`` to a new folder and return the folder written for each partition."""
        folder = self.editions.new_folder()
        partition_by = version["partition_by"]
        if split_by := version.get("split_by"):
            df = df.withColumn("_part", expr(split_by))
            partition_by = ["_part", *partition_by]
        if partition_by:
            # Rebalance to avoid small files while still splitting large partitions.
            df = df.hint("rebalance", *partition_by)
        df.write.save(
            self.editions.address(folder),
            version["format"],
            partitionBy=partition_by or None,
            **LOSSLESS_WRITE_OPTIONS[version["format"]],
        )
        return self.editions.partitions(folder) if split_by else [folder]

    def _load(self, version: dict, folders: list[str], schema: StructType) -> DataFrame:
        def load_paths(paths: list[str]) -> DataFrame:
            options = LOSSLESS_READ_OPTIONS[version["format"]]
            return self.spark.read.load(paths, version["format"], schema, **options)

        paths = [self.editions.address(folder) for folder in folders]
        if not paths:
            return load_paths([]).limit(0)
        if not version["partition_by"]:
            return load_paths(paths)
        # Spark's partition discovery supports only one root path at a time.
        with batched_listing(self.spark):
            return reduce(DataFrame.union, (load_paths([path]) for path in paths))

    def _publish(
        self, version: dict, previous_version: dict | None, batch_id: int | None
    ) -> None:
        if batch_id is None and previous_version:
            batch_id = previous_version["batch_id"]
        self.editions.publish({**version, "batch_id": batch_id}, after=previous_version)


def _part(folder: str) -> str:
    return folder.partition("=")[2]


def _get_affected_partitions(version: dict, df: DataFrame) -> set[str]:
    """Return the partitions ``df`` maps to. Safe to collect: there is at most one per folder."""
    if not version.get("split_by") or not version["folders"]:
        return {""}
    return {
        str(row[0]) for row in df.selectExpr(version["split_by"]).distinct().collect()
    }


def _is_batch_committed(version: dict | None, batch_id: int | None) -> bool:
    last_batch = version["batch_id"] if version else None
    if last_batch is None or batch_id is None:
        return False
    if batch_id < last_batch:
        raise ValueError(
            f"batch {batch_id} after batch {last_batch}: was the checkpoint lost?"
        )
    return batch_id == last_batch


def _get_version_schema(version: dict) -> StructType:
    return StructType.fromJson(version["schema"]).toNullable()


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*map(quoted, schema.names)).to(schema)
