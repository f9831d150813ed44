"""Hourly job that rebuilds the lab's shared corpus from its upstream sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, desc, length, lit, when

from petrilab.operators.contents import read_raw_lines
from petrilab.operators.documents import parse_json_documents
from petrilab.operators.partitioning import repartition_by_size
from petrilab.operators.selection import first_per_key
from petrilab.plans.datasets import load_dataset
from petrilab.plans.literature.corpus import get_latest_papers, extract_paper_versions
from petrilab.sources.collection import DatasetCatalog, resolve_job_output
from petrilab.sources.fetch import fetch_to_files
from petrilab.workspace import materialize

PAPERS_ENDING = ".tar.gz"
REPORTS_ENDING = ".jsonl"
REPORT_SCHEMA = """
    report_id bigint, issued_at string, report_date string, county_id string, site_id bigint,
    age_group string, tests bigint, cases bigint, deaths bigint
"""

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"


def update_from_upstream(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Fetch the ``upstream_sources`` and rebuild the datasets that they feed."""
    return update_datasets(load_dataset(spark, root, "upstream_sources"), output)


def update_datasets(
    sources: DataFrame, output: str | None = None, address_col: str = "url"
) -> DataFrame:
    """Fetch each source from its URL or mirror in ``address_col`` and rebuild changed datasets.

    Each source has a unique ``url``, a ``released_at`` timestamp and a ``dataset`` name.
    ``.tar.gz`` sources contain papers and ``.jsonl`` sources contain case reports.
    ``upstream_papers`` and ``upstream_reports`` hold the latest version of each record per
    ``dataset``, and ``upstream_problems`` lists the rejected records.

    The last good copy of each source is cached as a file, so an upstream outage never removes data.
    Fetch failures are written to ``unreachable_sources``, and a dataset is rebuilt only if its
    sources have changed. Returns each dataset's ``n_sources``, ``n_unreachable``, ``was_rebuilt``
    and ``n_rows``.
    """
    catalog = resolve_job_output(sources.sparkSession, output, "upstream-update")
    fetch_results = materialize(
        fetch_to_files(sources, address_col, f"{catalog.root}/_upstream_files")
    )
    failures = fetch_results.withColumnRenamed("error", "problem")
    catalog.report_problems("unreachable_sources", failures, ["url", "dataset"])

    fetched_files = fetch_results.dropna(subset="file").select(
        "url", "dataset", "released_at", "file.*"
    )
    manifest_table = catalog.table("upstream_mirror")
    manifest_table.create_if_absent(fetched_files.schema)
    cached_files = manifest_table.read().drop("dataset")
    fallback_files = (
        fetch_results.dropna(subset="error")
        .select("url", "dataset")
        .join(cached_files, "url")
    )
    manifest = materialize(fetched_files.unionByName(fallback_files))

    changed_files = (
        manifest.union(manifest_table.read())
        .groupBy(*manifest.columns)
        .count()
        .filter("count = 1")
    )
    stale_datasets = materialize(changed_files.select("dataset").distinct())
    if not stale_datasets.isEmpty() or not catalog.table("upstream_problems").exists():
        _rebuild_stale_datasets(
            manifest.join(stale_datasets, "dataset", "left_semi"),
            stale_datasets,
            catalog,
        )
    # Commit the manifest last so that the next run retries an interrupted rebuild.
    manifest_table.replace(manifest)
    return _summarize_update(fetch_results, stale_datasets, catalog)


def _rebuild_stale_datasets(
    files: DataFrame, stale_datasets: DataFrame, catalog: DatasetCatalog
) -> None:
    def filter_by_suffix(suffix: str) -> DataFrame:
        matching_files = repartition_by_size(files.filter(col("url").endswith(suffix)))
        return matching_files.select("dataset", "url", "released_at", "address")

    archives = filter_by_suffix(PAPERS_ENDING).toDF(
        "dataset", "archive_path", "modified_at", "address"
    )
    papers = materialize(extract_paper_versions(archives))
    reports = materialize(_parse_report_versions(filter_by_suffix(REPORTS_ENDING)))

    is_valid = col("problem").isNull()
    recency_order = [
        desc(name) for name in ("issued_at", "released_at", "url", "line_index")
    ]
    latest_reports = first_per_key(
        reports.filter(is_valid), ["dataset", "report_id"], recency_order
    )
    problems = reports.select(
        "dataset", "url", col("line_index").alias("position"), "problem"
    )
    problems = problems.union(
        papers.select("dataset", "archive_path", "member_index", "problem")
    )
    outputs = {
        "upstream_papers": get_latest_papers(papers.filter(is_valid), by=["dataset"]),
        "upstream_reports": latest_reports.drop("released_at", "line_index", "problem"),
        "upstream_problems": problems.filter(~is_valid),
    }
    for table_name, df in outputs.items():
        table = catalog.table(table_name)
        table.create_if_absent(df.schema, split_by="xxhash64(dataset)")
        table.replace_parts(df, holding=stale_datasets)


def _parse_report_versions(files: DataFrame) -> DataFrame:
    lines = read_raw_lines(files).filter(length("content") > 0)
    raw_issued_at = col("issued_at")
    issued_at = when(
        raw_issued_at.rlike(_TIMESTAMP_PATTERN), raw_issued_at.try_cast("timestamp_ntz")
    )
    has_null_key = col("report_id").isNull() | col("issued_at").isNull()
    return (
        parse_json_documents(lines, REPORT_SCHEMA)
        .select("dataset", "document.*", "url", "released_at", "line_index", "problem")
        .withColumn("issued_at", issued_at)
        .withColumn("problem", coalesce("problem", when(has_null_key, "no id or time")))
    )


def _summarize_update(
    fetch_results: DataFrame, stale_datasets: DataFrame, catalog: DatasetCatalog
) -> DataFrame:
    papers = catalog.load("upstream_papers").select("dataset")
    reports = catalog.load("upstream_reports").select("dataset")
    return (
        fetch_results.groupBy("dataset")
        .agg(count("*").alias("n_sources"), count("error").alias("n_unreachable"))
        .join(stale_datasets.withColumn("was_rebuilt", lit(True)), "dataset", "full")
        .join(papers.union(reports).groupBy("dataset").count(), "dataset", "left")
        .withColumnRenamed("count", "n_rows")
        .fillna(0)
        .fillna(False)
    )
