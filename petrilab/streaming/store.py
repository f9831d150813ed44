"""Streaming job for object store requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit
from pyspark.sql.streaming import StreamingQuery

from petrilab.operators.objects import OBJECT_KEY, with_size_bytes
from petrilab.operators.requests import (
    PUT,
    REMOVE,
    REQUEST_ORDER,
    deciding_requests,
    live_requests,
    usable_requests,
)
from petrilab.plans.datasets import SCHEMAS
from petrilab.plans.storage.inventory import stored_objects
from petrilab.sources.collection import DatasetCatalog
from petrilab.streaming.deliveries import (
    IncrementalAggregate,
    run_foreach_batch,
    read_landing_stream,
)

_OBJECTS_PER_PARTITION = 1_000_000
_USAGE_COLUMNS = ["n_objects", "total_bytes"]
_LOG_COLUMNS = [*OBJECT_KEY, *REQUEST_ORDER, "verb", "size_bytes"]


def track_store_usage(
    spark: SparkSession,
    root: str,
    landing: str,
    target: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    prune_every: int = 24,
) -> StreamingQuery:
    """Initialize ``bucket_usage`` from ``stored_objects`` and update it from incoming requests.

    Requests are applied in event-time order, however late they arrive. A late remove can make a
    previously rejected add succeed, so ``request_log`` retains requests without their payloads.
    Obsolete requests are pruned every ``prune_every`` batches. ``every`` is a trigger interval
    such as ``"1 hour"``; if omitted, the job processes available data and returns.
    """
    catalog = DatasetCatalog(spark, target)
    log_table = catalog.table("request_log")
    usage_table = catalog.table("bucket_usage")
    if not log_table.exists():
        initial_puts_df = _to_initial_puts(stored_objects(spark, root))
        log_table.replace(
            initial_puts_df, split_by=_key_hash_partition_expr(initial_puts_df.count())
        )
    if not usage_table.exists():
        agg_exprs = count("*").alias("n_objects"), F.sum("size_bytes").alias(
            "total_bytes"
        )
        usage_table.replace(
            log_table.read().groupBy("bucket_name").agg(*agg_exprs), ["bucket_name"]
        )
    usage = IncrementalAggregate(
        usage_table, "bucket_name string", _USAGE_COLUMNS, keep=col("n_objects") > 0
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Commit the usage first: a replay needs the previous log to compute the deltas.
        usage.add(
            _compute_usage_deltas(
                log_table.read(matching=batch_df, on=OBJECT_KEY), batch_df
            ),
            batch_id,
        )
        if (batch_id + 1) % prune_every:
            log_table.append(batch_df, batch_id)
        else:
            pruned_df = live_requests(batch_df.unionByName(log_table.read()))
            log_table.replace(
                pruned_df,
                batch_id=batch_id,
                split_by=_key_hash_partition_expr(log_table.read().count()),
            )

    stream_df = read_landing_stream(
        spark, landing, SCHEMAS["object_requests"], files_per_batch
    )
    log_entries_df = with_size_bytes(usable_requests(stream_df)).select(*_LOG_COLUMNS)
    return run_foreach_batch(
        log_entries_df, catalog, "track_store_usage", process_batch, every
    )


def _key_hash_partition_expr(n_rows: int) -> str:
    """Return a SQL expression that hashes ``n_rows`` rows into partitions of roughly fixed size."""
    return f"pmod(xxhash64(bucket_name, object_key), {1 + n_rows // _OBJECTS_PER_PARTITION})"


def _to_initial_puts(objects_df: DataFrame) -> DataFrame:
    """Convert stored objects to puts with null timestamps, which sort before all real requests."""
    request_columns = {
        "requested_at": lit(None).cast("timestamp_ntz"),
        "request_id": lit(None).cast("long"),
        "verb": lit(PUT),
    }
    return objects_df.withColumns(request_columns).select(*_LOG_COLUMNS)


def _compute_usage_deltas(history_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return signed usage rows for affected objects: +1 after the batch and -1 before it."""
    signed_requests_df = batch_df.withColumn("sign", lit(1)).unionByName(
        history_df.withColumn("sign", explode(lit([1, -1])))
    )
    return (
        deciding_requests(signed_requests_df, [*OBJECT_KEY, "sign"])
        .filter(col("verb") != REMOVE)
        .withColumns(
            {"n_objects": col("sign"), "total_bytes": col("sign") * col("size_bytes")}
        )
    )
