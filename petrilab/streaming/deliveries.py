"""Shared streaming utilities: landing folder reads, triggers and incremental aggregates."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from petrilab.operators.selection import first_per_key
from petrilab.settings import adaptive_caching, batched_listing
from petrilab.sources.collection import DatasetCatalog
from petrilab.sources.files import UNLIMITED_FILE_AGE
from petrilab.sources.tables import VersionedTable
from petrilab.workspace import cached


def date_partition_expr(column: str, days: int) -> str:
    """Return a SQL expression that partitions a date or timestamp into ``days``-day ranges."""
    return f"unix_date(CAST({column} AS DATE)) DIV {days}"


def read_landing_stream(
    spark: SparkSession, landing: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files under ``landing`` recursively as a stream."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def run_foreach_batch(
    stream_df: DataFrame,
    catalog: DatasetCatalog,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, resuming from the checkpoint for ``job_name``.

    With a ``trigger_interval`` such as ``"1 hour"``, return the running query. Otherwise, block
    until all available data is processed. The checkpoint is stored with the tables in
    ``catalog`` because their batch IDs must stay in sync.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    # A query retains the session configuration it was started with.
    with batched_listing(stream_df.sparkSession), adaptive_caching(
        stream_df.sparkSession
    ):
        query = writer.start(
            checkpointLocation=f"{catalog.root}/_checkpoints/{job_name}"
        )
    if not trigger_interval:
        query.awaitTermination()
    return query


def ingest_new_rows(
    stream_df: DataFrame,
    catalog: DatasetCatalog,
    table_name: str,
    keys: Sequence[str],
    trigger_interval: str | None = None,
    split_by: str | None = None,
) -> StreamingQuery:
    """Deduplicate the stream on non-null ``keys`` and append rows not yet in ``table_name``.

    With ``split_by``, each micro-batch is compared only against the affected partitions.
    """
    table = catalog.table(table_name)
    table.create_if_absent(stream_df.schema, keys, split_by)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = first_per_key(batch_df, keys, keys)
        stored_df = table.read(batch_df, on=keys)
        table.append(deduped_df.join(stored_df, list(keys), "left_anti"), batch_id)

    return run_foreach_batch(
        stream_df, catalog, table_name, process_batch, trigger_interval
    )


class IncrementalAggregate:
    """A table of running sums by key, updated exactly once per micro-batch."""

    def __init__(
        self,
        table: VersionedTable,
        key_schema: str,
        sum_columns: Sequence[str],
        keep: Column | None = None,
        split_by: str | None = None,
    ):
        """Keys must be non-null. Rows that fail ``keep``, such as a count of 0, are deleted."""
        schema = StructType.fromDDL(key_schema)
        self.table = table
        self.keys = [*schema.names]
        self.sums = list(sum_columns)
        self.keep = keep
        for name in sum_columns:
            schema.add(name, "long")
        table.create_if_absent(schema, self.keys, split_by)

    def add(self, deltas_df: DataFrame, batch_id: int) -> None:
        """Add deltas to the sums. A key may have multiple rows; negative values are retractions.

        Only the affected keys are written.
        """
        with cached(self._summed(deltas_df)) as net_deltas_df:
            totals_df = self._summed(
                net_deltas_df.unionByName(self.table.read(matching=net_deltas_df))
            )
            if self.keep is None:
                self.table.merge(totals_df, batch_id=batch_id)
            else:
                self.table.merge(
                    totals_df.filter(self.keep), totals_df.filter(~self.keep), batch_id
                )

    def _summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *[F.sum(name).alias(name) for name in self.sums]
        )
