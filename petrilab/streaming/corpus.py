"""Streaming job for incoming article archives."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from petrilab.functions.text import words
from petrilab.operators.terms import vocabulary
from petrilab.plans.literature.corpus import FILE_KEY, parse_article_files, body_texts
from petrilab.sources.collection import DatasetCatalog
from petrilab.sources.files import MARKER_PATTERN, FileTree
from petrilab.sources.tables import VersionedTable
from petrilab.streaming.deliveries import IncrementalAggregate, run_foreach_batch
from petrilab.workspace import cached

_PROBLEM_SCHEMA = (
    "archive_path string, member_index int, member_name string, problem string"
)
_WORD_HASH_PARTITION_EXPR = "pmod(xxhash64(word), 8)"


def track_vocabulary(
    landing: FileTree,
    target: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    sweep_every: int = 24,
) -> StreamingQuery:
    """Incrementally update each word's ``occurrences`` and ``n_files`` in ``corpus_vocabulary``.

    Corrupt archives and invalid files are logged to ``landing_problems`` without failing the job.
    The job also scans for files that the stream skips, at startup and every ``sweep_every``
    batches. ``every`` is a trigger interval such as ``"1 hour"``; if omitted, the job processes
    available data and returns.
    """
    catalog = DatasetCatalog(landing.spark, target)
    sum_columns = ["occurrences", "n_files"]
    word_counts = IncrementalAggregate(
        catalog.table("corpus_vocabulary"),
        "word string",
        sum_columns,
        split_by=_WORD_HASH_PARTITION_EXPR,
    )
    problems_table = catalog.table("landing_problems")
    problems_table.create_if_absent(StructType.fromDDL(_PROBLEM_SCHEMA))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        text = array_join(body_texts(), "\n").alias("text")
        with cached(
            parse_article_files(batch_df).select(*FILE_KEY, "problem", text)
        ) as files_df:
            vocabulary_df = vocabulary(files_df.select(words("text").alias("words")))
            word_counts.add(vocabulary_df.withColumnRenamed("df", "n_files"), batch_id)
            problems_table.append(files_df.filter(col("problem").isNotNull()), batch_id)
        if every and (batch_id + 1) % sweep_every == 0:
            _report_skipped_files(landing, problems_table)

    _report_skipped_files(landing, problems_table)
    stream_df = landing.arrivals(files_per_batch=files_per_batch).drop(
        "modified_at", "size_bytes"
    )
    archives_df = stream_df.withColumnRenamed("path", "archive_path")
    return run_foreach_batch(
        archives_df, catalog, "track_vocabulary", process_batch, every
    )


def _report_skipped_files(landing: FileTree, problems_table: VersionedTable) -> None:
    """Record files that a file stream skips: empty files and those named as in-progress uploads."""
    is_in_progress = col("path").rlike(rf"{MARKER_PATTERN}|\._COPYING_(/|\z)")
    problem = when(is_in_progress, "not read under a marker's name").when(
        col("size_bytes") == 0, "damaged archive: the file is empty"
    )
    unreported_df = (
        landing.sources()
        .select("path", lit(-1), lit(None).cast("string"), problem)
        .toDF(*FILE_KEY, "problem")
        .dropna(subset="problem")
        .join(problems_table.read(), "archive_path", "left_anti")
    )
    if not unreported_df.isEmpty():
        problems_table.append(unreported_df)
