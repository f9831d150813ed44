"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no lookup table is needed.
Growing from n to n + 1 shards moves 1 / (n + 1) of the keys, all to the new shard.

Keys are hashed with XXH64, so the key type must not change between runs. Rows with equal keys go
to the same shard, as do all rows with a null key.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct, xxhash64

from petrilab.functions.expressions import ColumnOrName
from petrilab.llm.rows import add_row_number
from petrilab.sources.tables import VersionedTable
from petrilab.workspace import materialize

# Multiplier of the linear congruential generator used in the paper.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard of each unsigned 64-bit key: its last jump target below ``n_shards``."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * _LCG_MULTIPLIER + np.uint64(1)
        next_shards = np.floor(
            (shards[active_indices] + 1.0) * (2.0**31 / ((keys >> 33) + 1.0))
        )
        in_range = next_shards < n_shards
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        shards[active_indices] = next_shards[in_range]
    return shards


def shard_for_key(key: ColumnOrName, n_shards: int) -> Column:
    """Return the shard id of ``key``, in the range ``[0, n_shards)``."""
    if not 0 < n_shards < 2**31:
        raise ValueError(f"cannot have {n_shards} shards")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), n_shards))

    return jump_hash_udf(xxhash64(key))


def assign_shards(
    df: DataFrame, n_shards: int, key: str = "doc_id", tie_break: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard`` and ``slot`` (position within the shard), overwriting any existing columns.

    Slots are consecutive from 0 and ordered by key hash, which gives each shard a pseudorandom row
    order. ``tie_break`` orders rows with the same key. Numbering is distributed across tasks
    regardless of shard size.
    """
    sharded_df = df.select(
        struct("*").alias("row"),
        shard_for_key(key, n_shards).alias("shard"),
        xxhash64(key).alias("hash"),
    )
    tie_break_cols = [col("row")[name] for name in tie_break]
    numbered_df = add_row_number(
        sharded_df, ["shard", "hash", *tie_break_cols], "number"
    )
    shard_offsets = materialize(
        numbered_df.groupBy("shard").agg(F.min("number").alias("first"))
    )
    slot = col("number") - col("first")
    row = col("row").withField("shard", col("shard")).withField("slot", slot)
    return (
        numbered_df.join(shard_offsets, "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(
    df: DataFrame, table: VersionedTable, n_shards: int, key: str = "doc_id"
) -> None:
    """Overwrite ``table`` with ``df``, partitioned by ``shard``."""
    table.replace(
        df.withColumn("shard", shard_for_key(key, n_shards)), split_by="shard"
    )


def append_shards(
    table: VersionedTable, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> None:
    """Reshard a table from ``n_shards`` up to ``new_n_shards``, writing only the rows that move.

    Existing shards are not modified, so readers can use the old shard count until they switch.
    """
    resharded_df = read_shards(table, n_shards, key).withColumn(
        "shard", shard_for_key(key, new_n_shards)
    )
    new_shards = table.spark.range(n_shards, new_n_shards).toDF("shard")
    table.replace_parts(
        resharded_df.filter(col("shard") >= n_shards), holding=new_shards
    )


def read_shards(table: VersionedTable, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Read each row exactly once, from the ``shard`` its key maps to for ``n_shards``."""
    return table.read().filter(col("shard") == shard_for_key(key, n_shards))
