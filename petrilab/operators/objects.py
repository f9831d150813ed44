"""Queries over an object storage table with ``bucket_name``, ``object_key`` and ``size_bytes``.

A bucket exists only if it contains at least one object.
"""

from collections.abc import Sequence
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    length,
    lit,
    md5,
    octet_length,
    posexplode,
    struct,
    substr,
    substring_index,
    when,
)

from petrilab.functions.paths import enclosing_folders, folder_name, is_file_path

OBJECT_KEY = ["bucket_name", "object_key"]


class ListingSpec(NamedTuple):
    """A listing of the keys under ``prefix``. Non-recursive listings group nested keys by folder."""

    prefix: str = ""
    is_recursive: bool = False


def with_size_bytes(objects: DataFrame) -> DataFrame:
    """Derive ``size_bytes`` from ``content`` if the column is missing."""
    if "size_bytes" in objects.columns:
        return objects
    return objects.withColumn("size_bytes", octet_length("content").cast("long"))


def compute_checksums(objects: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each object's bucket, key, size and ``content_md5``, for verifying copies."""
    return with_size_bytes(objects).select(
        *OBJECT_KEY, "size_bytes", md5("content").alias("content_md5"), *extra_cols
    )


def list_buckets(objects: DataFrame) -> DataFrame:
    """Return each bucket's object count, total and largest size, and last modification time."""
    return objects.groupBy("bucket_name").agg(
        count("*").alias("n_objects"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("size_bytes").alias("largest_bytes"),
        F.max("modified_at").alias("last_modified"),
    )


def flag_existing_buckets(df: DataFrame, objects: DataFrame) -> DataFrame:
    """Add a ``bucket_exists`` flag to a DataFrame with a ``bucket_name`` column."""
    buckets = objects.select("bucket_name", lit(True).alias("bucket_exists")).distinct()
    return df.join(buckets, "bucket_name", "left").fillna({"bucket_exists": False})


def list_objects(objects: DataFrame, listings: Sequence[ListingSpec]) -> DataFrame:
    """Evaluate multiple listings against every bucket in a single scan.

    Folder entries end in ``/``, are deduplicated and have a null size.
    """
    key, prefix = col("object_key"), col("prefix")
    listing_structs = [
        struct(lit(key_prefix).alias("prefix"), lit(is_recursive).alias("is_recursive"))
        for key_prefix, is_recursive in listings
    ]
    relative_key = substr(key, length(prefix) + 1)
    is_folder = ~col("is_recursive") & relative_key.contains("/")
    folder = concat(prefix, substring_index(relative_key, "/", 1), lit("/"))
    return (
        objects.filter(
            key.startswith(commonprefix([listing.prefix for listing in listings]))
        )
        .select(*OBJECT_KEY, "size_bytes", inline(array(*listing_structs)))
        .filter(key.startswith(prefix))
        .withColumns(
            {
                "entry_name": when(is_folder, folder).otherwise(key),
                "is_folder": is_folder,
            }
        )
        .groupBy("bucket_name", "prefix", "is_recursive", "entry_name", "is_folder")
        .agg(F.max(when(~col("is_folder"), col("size_bytes"))).alias("size_bytes"))
    )


def compute_folder_usage(objects: DataFrame) -> DataFrame:
    """Return recursive object and byte totals per ``folder``; ``n_direct`` excludes subfolders."""
    direct_usage = objects.groupBy(
        "bucket_name", folder_name("object_key").alias("own")
    ).agg(count("*").alias("n"), F.sum("size_bytes").alias("bytes"))
    is_direct = col("folder") == col("own")
    return (
        direct_usage.select(
            "*", posexplode(enclosing_folders("own")).alias("depth", "folder")
        )
        .groupBy("bucket_name", "folder", "depth")
        .agg(
            F.sum("n").alias("n_objects"),
            F.sum(when(is_direct, col("n")).otherwise(0)).alias("n_direct"),
            F.sum("bytes").alias("total_bytes"),
        )
    )


def map_objects_to_paths(objects: DataFrame) -> DataFrame:
    """Return the objects whose bucket and key form a valid file path, adding it as ``path``.

    An object is dropped if its bucket name contains a slash, its path has an invalid segment,
    or its path collides with a parent folder of another object.
    """
    with_paths = objects.withColumn("path", concat_ws("/", *OBJECT_KEY))
    folders = with_paths.select(
        explode(enclosing_folders("path")).alias("folder")
    ).distinct()
    return with_paths.filter(
        ~col("bucket_name").contains("/") & is_file_path("path")
    ).join(folders, concat("path", lit("/")) == col("folder"), "left_anti")
