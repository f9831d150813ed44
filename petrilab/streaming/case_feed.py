"""Streaming jobs for case reports that arrive as Parquet files.

Each job reads from ``landing`` and writes its tables to the catalog at ``target``. ``every`` is a
trigger interval such as ``"1 hour"``; if omitted, the job processes available data and returns.

Tables are partitioned by time or by report ID range, so a micro-batch reads only the affected
partitions, regardless of how much history is stored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit, struct, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from petrilab.functions.dates import hour_start
from petrilab.plans.datasets import SCHEMAS
from petrilab.plans.epidemic.reports import (
    COUNT_COLUMNS,
    VERSION_KEY,
    get_latest_versions,
)
from petrilab.sources.collection import DatasetCatalog
from petrilab.streaming.deliveries import (
    IncrementalAggregate,
    run_foreach_batch,
    ingest_new_rows,
    date_partition_expr,
    read_landing_stream,
)
from petrilab.workspace import cached

# A version counts as delayed if it is issued more than this many days after its report date.
DELAY_DAYS = 7
DAYS_PER_PARTITION = 7

# Co-locate IDs assigned around the same time, and cap the partition count at 1,024.
_ID_RANGE_PARTITION_EXPR = "pmod(report_id DIV 1000000, 1024)"


def ingest_versions(
    spark: SparkSession,
    landing: str,
    target: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    days_per_part: int = DAYS_PER_PARTITION,
) -> StreamingQuery:
    """Append new report versions to ``report_versions``, skipping duplicates."""
    stream_df = read_landing_stream(
        spark, landing, SCHEMAS["case_reports"], files_per_batch
    )
    catalog = DatasetCatalog(spark, target)
    partition_expr = date_partition_expr("issued_at", days_per_part)
    return ingest_new_rows(
        stream_df, catalog, "report_versions", VERSION_KEY, every, partition_expr
    )


def upsert_reports(
    spark: SparkSession,
    landing: str,
    target: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Upsert the latest version of each report into ``live_reports``."""
    catalog = DatasetCatalog(spark, target)
    stream_df = read_landing_stream(
        spark, landing, SCHEMAS["case_reports"], files_per_batch
    )
    reports_table = catalog.table("live_reports")
    reports_table.create_if_absent(
        stream_df.schema, ["report_id"], _ID_RANGE_PARTITION_EXPR
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upserts_df = _find_upserts(
            batch_df, reports_table.read(matching=batch_df).select(*VERSION_KEY)
        )
        reports_table.merge(upserts=upserts_df, batch_id=batch_id)

    return run_foreach_batch(stream_df, catalog, "upsert_reports", process_batch, every)


def track_county_totals(
    spark: SparkSession,
    landing: str,
    target: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Incrementally update ``county_daily_totals``, retracting counts superseded by corrections.

    ``counted_reports`` stores each report's current contribution to the totals.
    """
    catalog = DatasetCatalog(spark, target)
    group_keys = ["county_id", "report_date"]
    stream_df = read_landing_stream(
        spark, landing, SCHEMAS["case_reports"], files_per_batch
    )
    stream_df = stream_df.select(*VERSION_KEY, *group_keys, *COUNT_COLUMNS)
    state_table = catalog.table("counted_reports")
    state_table.create_if_absent(
        stream_df.schema, ["report_id"], _ID_RANGE_PARTITION_EXPR
    )
    totals = IncrementalAggregate(
        catalog.table("county_daily_totals"),
        "county_id string, report_date date",
        ["n_reports", *COUNT_COLUMNS],
        keep=col("n_reports") > 0,
        split_by=date_partition_expr("report_date", 91),
    )

    def to_deltas(reports_df: DataFrame, sign: int) -> DataFrame:
        counts = [
            (sign * zeroifnull(name).cast("long")).alias(name) for name in COUNT_COLUMNS
        ]
        return reports_df.dropna(subset=group_keys).select(
            *group_keys, lit(sign).alias("n_reports"), *counts
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            _find_upserts(batch_df, state_table.read(matching=batch_df))
        ) as upserts_df:
            # Commit the totals first: a replay needs the previous reports to compute retractions.
            retractions_df = to_deltas(upserts_df.select("replaced.*"), -1)
            totals.add(to_deltas(upserts_df, 1).union(retractions_df), batch_id)
            state_table.merge(upserts=upserts_df, batch_id=batch_id)

    return run_foreach_batch(
        stream_df, catalog, "track_county_totals", process_batch, every
    )


def watch_feed(
    spark: SparkSession,
    landing: str,
    target: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    days_per_part: int = DAYS_PER_PARTITION,
) -> StreamingQuery:
    """Count rows, distinct versions and delayed versions per issue hour in ``hourly_feed_counts``.

    ``seen_versions`` stores the versions already counted, for deduplication across batches.
    """
    catalog = DatasetCatalog(spark, target)
    stream_df = read_landing_stream(
        spark, landing, SCHEMAS["case_reports"], files_per_batch
    )
    state_table = catalog.table("seen_versions")
    partition_expr = date_partition_expr("issued_at", days_per_part)
    state_table.create_if_absent(
        stream_df.select(*VERSION_KEY).schema, VERSION_KEY, partition_expr
    )
    hourly_counts = IncrementalAggregate(
        catalog.table("hourly_feed_counts"),
        "hour_start timestamp_ntz",
        ["n_rows", "n_versions", "n_delayed"],
        split_by=date_partition_expr("hour_start", 364),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_df = state_table.read(matching=batch_df).withColumn("is_known", lit(True))
        row_counts_df = batch_df.groupBy(*VERSION_KEY, "report_date").count()
        is_new = col("is_known").isNull()
        is_delayed = datediff(col("issued_at").cast("date"), "report_date") > DELAY_DAYS
        with cached(row_counts_df.join(seen_df, VERSION_KEY, "left")) as versions_df:
            deltas_df = versions_df.select(
                hour_start("issued_at").alias("hour_start"),
                col("count").alias("n_rows"),
                is_new.cast("long").alias("n_versions"),
                when(is_new & is_delayed, 1).otherwise(0).alias("n_delayed"),
            )
            # Commit the counts first: a replay must still treat these versions as new.
            hourly_counts.add(deltas_df, batch_id)
            state_table.append(versions_df.filter(is_new), batch_id)

    return run_foreach_batch(
        stream_df.select(*VERSION_KEY, "report_date"),
        catalog,
        "watch_feed",
        process_batch,
        every,
    )


def _find_upserts(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the batch's new or updated reports, with the previous row in ``replaced``."""
    previous_df = stored_df.select(
        "report_id", struct(*stored_df.columns).alias("replaced")
    )
    return (
        get_latest_versions(batch_df)
        .join(previous_df, "report_id", "left")
        .filter(
            col("replaced").isNull() | (col("issued_at") > col("replaced.issued_at"))
        )
    )
