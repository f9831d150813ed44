"""Near-duplicate detection with SimHash (Charikar, 2002), using exact tiled comparison.

Identical fingerprints are deduplicated first. The distinct ones are grouped into tiles by the
popcounts of their two halves. The popcount differences give a lower bound on Hamming distance, so
only tiles whose popcounts are within the radius are compared. NumPy compares two tiles with XOR and
popcount, and each task reduces its matches to a forest, so the full pair list is never built.

Tiling alone is quadratic, so in a large corpus fingerprints are first bucketed by blocks of bits,
chosen so that any two matching fingerprints share a bucket (Manku, Jain and Das Sarma, 2007). This
keeps the bucket size constant without missing any match.

Null, empty and whitespace-only texts have fingerprint zero and are matched like any other text.
Rows with a null or duplicate id are grouped by text only.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from petrilab.llm.components import (
    EDGE_SCHEMA,
    Edges,
    contract_to_stars,
    connected_components,
)
from petrilab.llm.rows import DOC_KEY, join_on_doc_key, with_doc_key
from petrilab.operators.partitioning import salted_join, repartition_small_scan
from petrilab.workspace import materialize

_CELL_COLUMNS = ["bucket", "high", "low"]
_SHINGLE_BATCH_SIZE = 2**15
_PAIR_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash fingerprinting and matching.

    Shingles of ``shingle_words`` words are hashed with ``seed``. Fingerprints match if their
    Hamming distance is at most ``radius``. ``tile_rows`` and ``bucket_rows`` only tune performance
    and do not affect the result.
    """

    shingle_words: int = 4
    radius: int = 4
    seed: int = 42
    tile_rows: int = 8192
    bucket_rows: int = 65_536

    def fingerprint(self, text: bytes) -> int:
        """Return the SimHash of ``text`` as a signed 64-bit integer.

        A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split
        on ASCII whitespace and only A-Z is lowercased. A text with fewer than ``shingle_words``
        words forms a single shingle.
        """
        words = text.lower().split()
        shingle_size = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(self.seed))
        bit_votes = np.zeros(64, np.int64)
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
            bit_counts = (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            bit_votes += 2 * bit_counts.astype(np.int64) - len(batch)
        return int(np.packbits(bit_votes > 0).view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    ``component_id`` is the smallest id in the row's connected component, or null if all ids in the
    component are null.
    """
    fingerprints, members = _group_fingerprints(docs, config)
    components = materialize(
        members.groupBy("root").agg(F.min("first.doc_id").alias("component_id"))
    )
    labelled_members = salted_join(members, components, ["root"], "fingerprint")
    return salted_join(
        fingerprints.select("doc_id", "fingerprint"),
        materialize(labelled_members.select("fingerprint", "component_id")),
        ["fingerprint"],
        "doc_id",
        key_counts=members,
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing one with the smallest ``doc_id``."""
    _, members = _group_fingerprints(docs, config)
    representatives = (
        members.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    )
    retained_docs = join_on_doc_key(
        with_doc_key(docs), representatives.select(*DOC_KEY), "left_semi"
    )
    return retained_docs.dropDuplicates(DOC_KEY).select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges connecting exactly the distinct ``fingerprint`` values that match transitively."""
    radius = config.radius

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return contract_to_stars(
            edges
            for batch in batches
            for left, right in zip(batch["visitors"], batch["tile"])
            for edges in _find_hamming_matches(
                left.values.to_numpy(), right.values.to_numpy(), radius
            )
        )

    # A retried task may emit different but equivalent edges, so materialize before any shuffle.
    return materialize(
        _build_tile_pairs(fingerprints, config).mapInArrow(compare_tiles, EDGE_SCHEMA)
    )


def _group_fingerprints(
    docs: DataFrame, config: SimHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each fingerprint's ``count``, ``first`` row and ``root``."""

    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [config.fingerprint(text.as_py() or b"") for text in texts], pa.int64()
        )

    fingerprint_col = fingerprint_udf(col("row.text").cast("binary")).alias(
        "fingerprint"
    )
    fingerprints = materialize(
        with_doc_key(repartition_small_scan(docs)).select(
            *DOC_KEY, "row.doc_id", fingerprint_col
        )
    )
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(
            count("*").alias("count"), F.min(struct(*DOC_KEY, "doc_id")).alias("first")
        )
    )
    roots = connected_components(find_near_duplicate_edges(distinct_df, config))
    members = distinct_df.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return fingerprints, materialize(
        members.withColumn("root", coalesce("root", "fingerprint"))
    )


def _build_tile_pairs(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return the candidate tile pairs (``visitors``, ``tile``) left after popcount pruning."""
    bucketed_df = fingerprints.select(
        "fingerprint",
        explode(_buckets(fingerprints.count(), config)).alias("bucket"),
        bit_count(shiftrightunsigned("fingerprint", 32)).alias("high"),
        bit_count(shiftleft("fingerprint", 32)).alias("low"),
    )
    cell_counts = materialize(bucketed_df.groupBy(*_CELL_COLUMNS).count())
    n_parts = ceil(col("count") / config.tile_rows)
    tiles = materialize(
        salted_join(
            bucketed_df,
            cell_counts,
            _CELL_COLUMNS,
            "fingerprint",
            key_counts=cell_counts,
        )
        .groupBy(*_CELL_COLUMNS, pmod(xxhash64("fingerprint"), n_parts).alias("part"))
        .agg(collect_list("fingerprint").alias("tile"))
    )

    deltas = range(-config.radius, config.radius + 1)
    neighbour_offsets = [
        struct(lit(high_delta).alias("up"), lit(low_delta).alias("down"))
        for high_delta in deltas
        for low_delta in deltas
        if abs(high_delta) + abs(low_delta) <= config.radius
        and (high_delta, low_delta) >= (0, 0)
    ]
    is_same_cell = (col("up") == 0) & (col("down") == 0)
    probe_tiles = (
        tiles.select("*", inline(array(*neighbour_offsets)))
        .select(
            "bucket",
            (col("high") + col("up")).alias("high"),
            (col("low") + col("down")).alias("low"),
            when(is_same_cell, col("part")).otherwise(0).alias("first_part"),
            col("tile").alias("visitors"),
        )
        .join(cell_counts, _CELL_COLUMNS)
        .withColumn("part", explode(sequence("first_part", n_parts - 1)))
    )
    # Cost scales with pairs rather than bytes, so AQE must not coalesce these small partitions.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    join_keys = [*_CELL_COLUMNS, "part"]
    return (
        probe_tiles.repartition(n_partitions, *join_keys)
        .join(tiles, join_keys)
        .select("visitors", "tile")
    )


def _buckets(n_fingerprints: int, config: SimHashConfig) -> Column:
    """Return the bucket ids of ``fingerprint``; any two within the radius share at least one.

    By the pigeonhole principle, such fingerprints agree on at least ``n_matching`` of
    ``radius + n_matching`` disjoint bit blocks.
    """
    bucket_bits = math.ceil(math.log2(max(n_fingerprints / config.bucket_rows, 1)))
    for n_matching in (1, 2, 3):
        n_blocks = config.radius + n_matching
        block_width = min(math.ceil(bucket_bits / n_matching), 63 // n_blocks)
        if block_width * n_matching >= bucket_bits:
            break
    block_masks = [(2**block_width - 1) << (i * block_width) for i in range(n_blocks)]
    masks = [sum(subset) for subset in combinations(block_masks, n_matching)]
    if len(masks) >= 2 ** (block_width * n_matching):
        masks = [0]
    return array(
        *[xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks]
    )


def _find_hamming_matches(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[Edges]:
    batch_size = max(1, _PAIR_BATCH_SIZE // len(right))
    for start in range(0, len(left), batch_size):
        diff_bits = (left[start : start + batch_size, None] ^ right).view(np.uint64)
        matches = np.flatnonzero(np.bitwise_count(diff_bits) <= radius)
        if len(matches):
            yield left[start + matches // len(right)], right[matches % len(right)]
