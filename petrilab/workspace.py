"""Scratch storage that is shared by all executors and survives executor failures."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from petrilab.filesystem import TemporaryDirectory

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# By default, Parquet first checks its buffer size after 100 rows, which is too late when each row
# holds a whole file.
PARQUET_OPTIONS = {"parquet.page.size.row.check.min": "1"}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    A local session without one is given a temporary folder. A cluster must name its own, since
    its executors cannot see each other's disks.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="petrilab-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder in shared storage and return its path.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    folder = TemporaryDirectory(spark, get_shared_folder(spark), f"petrilab-{label}")
    if scope := _scope.get():
        scope.callback(folder.discard)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit. Consume their data before then."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back.

    This truncates the lineage, enables column pruning in later passes, and gives Spark accurate
    size statistics, so it broadcasts the table only if it is small.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
