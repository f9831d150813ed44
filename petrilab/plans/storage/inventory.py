"""Object store inventory reports, built from ``stored_objects`` and ``object_requests``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, length

from petrilab.functions.text import decode_utf8, is_utf8
from petrilab.operators.documents import infer_column_types
from petrilab.operators.objects import (
    OBJECT_KEY,
    ListingSpec,
    flag_existing_buckets,
    compute_folder_usage,
    list_buckets,
    list_objects,
    with_size_bytes,
)
from petrilab.operators.requests import already_stored
from petrilab.plans.datasets import load_dataset

REPORT_LISTINGS = (
    ListingSpec(""),
    ListingSpec("reports/"),
    ListingSpec("reports", is_recursive=True),
)


def stored_objects(spark: SparkSession, root: str) -> DataFrame:
    """Load the ``stored_objects`` dataset and add each object's ``size_bytes``."""
    return with_size_bytes(load_dataset(spark, root, "stored_objects"))


def bucket_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summarize each bucket's object count, object sizes and last modification time."""
    return list_buckets(stored_objects(spark, root))


def buckets_exist(spark: SparkSession, root: str) -> DataFrame:
    """Return each requested bucket with an existence flag and its distinct request count."""
    request_counts = (
        load_dataset(spark, root, "object_requests")
        .groupBy("bucket_name")
        .agg(count_distinct("request_id").alias("n_requests"))
    )
    flagged = flag_existing_buckets(request_counts, stored_objects(spark, root))
    return flagged.select("bucket_name", "bucket_exists", "n_requests")


def list_bucket_objects(
    spark: SparkSession, root: str, listings: Sequence[ListingSpec] = REPORT_LISTINGS
) -> DataFrame:
    """List each bucket: by default its top level, ``reports/``, and ``reports`` recursively."""
    return list_objects(stored_objects(spark, root), listings)


def store_folder_usage(spark: SparkSession, root: str) -> DataFrame:
    """Compute the object count and total bytes under each folder of each bucket."""
    return compute_folder_usage(stored_objects(spark, root))


def objects_already_stored(spark: SparkSession, root: str) -> DataFrame:
    """Return the uploads whose target object already exists, and whether the content matches."""
    return already_stored(
        load_dataset(spark, root, "object_requests"), stored_objects(spark, root)
    )


def decode_object_text(
    spark: SparkSession, root: str, strict: bool = False
) -> DataFrame:
    """Decode each object as UTF-8, replacing invalid bytes with U+FFFD or failing if ``strict``."""
    text = decode_utf8("content", errors="strict" if strict else "replace")
    return (
        stored_objects(spark, root)
        .select(*OBJECT_KEY, is_utf8("content").alias("is_utf8"), text.alias("text"))
        .withColumn("n_chars", length("text").cast("long"))
    )


def infer_csv_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Infer the column types of each stored UTF-8 CSV file independently."""
    is_csv = col("object_key").endswith(".csv") & is_utf8("content")
    return infer_column_types(
        stored_objects(spark, root).filter(is_csv).select(*OBJECT_KEY, "content")
    )
