"""Row identity helpers that handle null or duplicate ids and arbitrary extra columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from petrilab.functions.expressions import ColumnOrName
from petrilab.operators.ordering import add_row_numbers
from petrilab.workspace import materialize

DOC_KEY = ["doc", "digest"]

_MAX_DOC_ID = 2**63 - 1


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Return the documents as ``doc``, ``digest`` and ``row`` columns.

    ``doc`` is the id, with nulls mapped to the maximum id. ``digest`` is a hash of the text, so
    rows share a ``DOC_KEY`` only if both id and text match. ``row`` nests the input columns in a
    struct to avoid name collisions with an operator's own columns.
    """
    return docs.select(
        coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)).alias("doc"),
        xxhash64("text").alias("digest"),
        struct("*").alias("row"),
    )


def join_on_doc_key(keyed_docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join per-document ``results`` to the full documents on ``DOC_KEY``.

    Results grow with the corpus, so they are never broadcast and the plan is the same at any scale.
    They are much smaller than the texts, so a shuffle hash join is used to avoid sorting the texts.
    """
    return keyed_docs.join(materialize(results).hint("shuffle_hash"), DOC_KEY, how)


def exclude_by_doc_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``DOC_KEY`` is not in ``keys``, with their original columns."""
    return join_on_doc_key(
        with_doc_key(docs), keys.select(*DOC_KEY), "left_anti"
    ).select("row.*")


def add_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a zero-based row number, tolerating any number of ties in ``order_by``.

    ``df`` is evaluated once. A materialized unique id breaks ties, so tied rows can be spread
    across multiple tasks.
    """
    materialized_df = materialize(
        df.withColumn("_serial", monotonically_increasing_id())
    )
    return add_row_numbers(materialized_df, [*order_by, "_serial"], output_col).drop(
        "_serial"
    )
