"""Top-k selection and deduplication by key.

Every operator here prunes rows before the shuffle, so a hot key or a heavily duplicated row sends
only a few rows per input partition to its final task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from petrilab.functions.expressions import ColumnOrName

_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows per key in the given order, with a 1-based ``rank_col``."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key in the given order."""
    return top_k_per_key(df, keys, order_by, 1, "_place").drop("_place")


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest version per key; nulls are not filled from older versions.

    ``version_col`` must not be null, and rows that tie on it must be exact duplicates. Select only
    the columns you need first: if all are fixed-width, a hash aggregate replaces the sort.
    """
    value_fields = [field for field in df.schema if field.name not in keys]
    if not all(
        isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in value_fields
    ):
        return first_per_key(df, keys, [desc(version_col)])
    latest_values = [
        max_by(field.name, version_col).alias(field.name) for field in value_fields
    ]
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)


def preview(df: DataFrame, order_by: Sequence[str], n: int = 25) -> DataFrame:
    """Return the first ``n`` rows by ascending ``order_by``, with a 1-based ``position``."""
    entry = struct(struct(*order_by).alias("key"), struct(*df.columns).alias("row"))
    head = (
        df.orderBy(*order_by)
        .limit(n)
        .agg(sort_array(collect_list(entry)).alias("head"))
    )
    return head.select(posexplode("head")).select(
        (col("pos") + 1).alias("position"), "col.row.*"
    )
