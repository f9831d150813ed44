"""Test jump consistent hashing against the published algorithm, plus balance and data movement."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from petrilab.llm.sharding import (
    append_shards,
    assign_shards,
    jump_hash,
    read_shards,
    shard_for_key,
    write_shards,
)
from petrilab.sources.tables import VersionedTable
from tests.support import assert_rows, collect_tuples


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("n_shards", [1, 2, 40, 1000, 2**31 - 1])
def test_jump_hash_matches_scalar_reference(n_shards):
    keys = [
        0,
        1,
        2**64 - 1,
        *np.random.default_rng(0).integers(0, 2**64, 500, np.uint64).tolist(),
    ]
    expected = [reference_jump_hash(key, n_shards) for key in keys]
    assert jump_hash(np.array(keys, np.uint64), n_shards).tolist() == expected


def test_shards_are_balanced_and_append_writes_only_reassigned_rows(spark, tmp_path):
    df = spark.range(40_000).toDF("doc_id")
    table = VersionedTable(spark, str(tmp_path))
    write_shards(df, table, 8)
    old_folders = table.editions.current()["folders"]
    for _ in range(2):
        append_shards(table, 8, 10)

    assert table.editions.current()["folders"][:8] == old_folders
    sizes = [
        size
        for _, size in sorted(collect_tuples(table.read().groupBy("shard").count()))
    ]
    assert sizes == pytest.approx([5000] * 8 + [4000] * 2, rel=0.06)
    for n_shards in (8, 10):
        expected = collect_tuples(
            df.withColumn("shard", shard_for_key("doc_id", n_shards))
        )
        assert_rows(read_shards(table, n_shards), expected)


def test_slots_are_independent_of_partitioning_and_unique_for_hot_key(
    spark, as_if_large
):
    df = spark.range(3000).select(when(col("id") % 3 > 0, col("id")).alias("doc_id"))
    assignments = collect_tuples(assign_shards(df, 5))
    assert len({(shard, slot) for _, shard, slot in assignments}) == 3000
    assert_rows(assign_shards(df.repartition(7), 5), assignments)


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="0 shards"):
        shard_for_key("doc_id", 0)
