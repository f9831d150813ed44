"""Readers that load shared ``bucket/key`` files and downloaded content into DataFrames."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length, when

from petrilab.functions.paths import base_name
from petrilab.functions.text import decode_utf8, is_utf8
from petrilab.operators.archives import read_gzip_lines
from petrilab.operators.contents import split_csv_files, with_content
from petrilab.operators.documents import (
    NOT_UTF8_ERROR,
    parse_csv_rows,
    parse_json_documents,
)
from petrilab.operators.objects import OBJECT_KEY
from petrilab.operators.profiles import profile_columns
from petrilab.sources.buckets import BucketTree
from petrilab.sources.collection import DatasetCatalog, resolve_job_output
from petrilab.sources.fetch import fetch
from petrilab.sources.files import FileTree

REPORT_SCHEMA = (
    "county_id string, report_date date, cases int, positivity double, note string"
)
DESCRIPTION_SCHEMA = """
    dataset string,
    version bigint,
    publisher struct<name: string, state: string>,
    tags array<string>
"""


def find_files(tree: FileTree, pattern: str = "*") -> DataFrame:
    """Recursively find non-empty files whose base name matches a glob, and read their content."""
    files_df = BucketTree(tree).objects(pattern)
    return files_df.select(
        *OBJECT_KEY, base_name("object_key").alias("base_name"), "size_bytes", "content"
    )


def read_text_lines(tree: FileTree, pattern: str = "*.txt") -> DataFrame:
    """Read text files as one row per line, along with the key of the source object."""
    return BucketTree(tree).lines(pattern)


def read_gzip_logs(
    tree: FileTree, output: str | None = None, pattern: str = "*.log.gz"
) -> DataFrame:
    """Read gzip logs as one row per line, quarantining truncated files in ``damaged_logs``."""
    catalog = resolve_job_output(tree.spark, output, "gzip-logs")
    lines_df = read_gzip_lines(BucketTree(tree).sources(pattern))
    return catalog.quarantine("damaged_logs", lines_df, OBJECT_KEY)


def read_csv_reports(
    tree: FileTree,
    output: str | None = None,
    pattern: str = "*.csv",
    schema: str = REPORT_SCHEMA,
) -> DataFrame:
    """Parse CSV reports with ``schema`` and publish the records as ``report_records``.

    Malformed records are retained with ``is_valid`` set to false and null values. Their raw text
    and parse error are published to ``invalid_records``.
    """
    catalog = resolve_job_output(tree.spark, output, "csv-reports")
    is_valid = col("problem").isNull()
    parsed_df = parse_csv_rows(
        split_csv_files(BucketTree(tree).sources(pattern)).drop("piece"), schema
    )
    records_df = catalog.publish(
        "report_records", parsed_df.withColumn("record", when(~is_valid, col("record")))
    )
    catalog.report_problems("invalid_records", records_df, [*OBJECT_KEY, "record"])
    value_cols = records_df.drop(*OBJECT_KEY, "record", "problem").columns
    return records_df.select(*OBJECT_KEY, is_valid.alias("is_valid"), *value_cols)


def read_dataset_descriptions(tree: FileTree, pattern: str = "*.json") -> DataFrame:
    """Parse JSON dataset metadata into one row per file, with null values for invalid files."""
    files_df = with_content(BucketTree(tree).sources(pattern))
    return parse_json_documents(files_df, DESCRIPTION_SCHEMA).select(
        *OBJECT_KEY,
        col("problem").isNull().alias("is_valid"),
        "document.dataset",
        "document.version",
        col("document.publisher.name").alias("publisher_name"),
        col("document.publisher.state").alias("publisher_state"),
        "document.tags",
    )


def fetch_texts(
    resources_df: DataFrame, output: str | None = None, url_col: str = "url"
) -> DataFrame:
    """Download each ``url``, or its mirror in ``url_col``, and publish ``fetched_texts``.

    ``status`` is ``ok``, ``not_utf8`` or ``unreachable``; the last two also set ``error``.
    """
    is_text = is_utf8("content")
    status = when(col("content").isNull(), "unreachable").when(is_text, "ok")
    texts_df = fetch(resources_df, url_col).select(
        "url",
        status.otherwise("not_utf8").alias("status"),
        octet_length("content").cast("long").alias("size_bytes"),
        decode_utf8("content", errors="null").alias("text"),
        coalesce("error", when(~is_text, NOT_UTF8_ERROR)).alias("error"),
    )
    return resolve_job_output(resources_df.sparkSession, output, "fetch").publish(
        "fetched_texts", texts_df
    )


def describe_datasets(
    spark: SparkSession, root: str, names: Sequence[str] = ()
) -> DataFrame:
    """Return row, null and distinct counts per column for the named datasets (default: all).

    Compare the profiles of a catalog and its copy to check for data loss.
    """
    catalog = DatasetCatalog(spark, root)
    profiles = (
        profile_columns(catalog.load(name)).select(lit(name).alias("dataset"), "*")
        for name in names or catalog.names()
    )
    return reduce(DataFrame.union, profiles)
