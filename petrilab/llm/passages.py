"""Co-locate the passages of a corpus that may contain identical byte sequences.

Each fixed-length window has an anchor: the minimum hash over its substrings of half that length,
i.e. a minimizer (Roberts et al., 2004). Identical windows have the same anchor, and adjacent windows
usually do too. Only the anchors are counted across the corpus, and windows whose anchor occurs in a
single document are filtered out. Every other anchor is assigned a route (a partition key) derived
from one of its occurrences, so the windows of a duplicated passage are shuffled as one piece of text.

To limit skew, more frequent anchors get finer-grained routes: one per 64 KiB block of text, per 2 KiB
block, per anchor, and finally, if the anchor also occurs in many distinct contexts, per window. This
caps each route at roughly 4 MiB of distinct passages without dropping any data.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from petrilab.llm.batches import positions_in_runs, find_run_starts

SHARD_BYTES = 8 * 2**20
ROUTE_BYTES = 4 * 2**20

_SECTION_BYTES = 2**20
_BUNDLE_BYTES = 2**15
_LARGE_BLOCK_BYTES = 2**16
_BLOCK_BYTES = 2**11
_ANCHOR_BYTES = 2**6
_ROUTE_BY_WINDOW = -1
_ROUTE_UNSHARED = -2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SECTION_SCHEMA = "doc bigint, digest bigint, start bigint, data binary"
_ANCHOR_SCHEMA = (
    "bucket int, tag array<int>, block array<int>, count array<int>, shared array<boolean>, "
    "varied array<boolean>, shard int"
)
_ROUTE_SCHEMA = "shard int, anchor array<bigint>, route array<bigint>"


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. ``surroundings`` hashes the anchor's context.

    Long runs are split, and ``is_sequel`` is set on every part except the first.
    """

    section: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    surroundings: np.ndarray
    is_sequel: np.ndarray


def find_candidate_passages(
    texts: DataFrame,
    window_size: int,
    shard_bytes: int,
    route_bytes: int,
    cuts_periodic: bool,
) -> DataFrame:
    """Extract the passages of ``texts`` (``doc``, ``digest``, ``data``) that may share a window.

    The result has the same columns, plus each passage's ``start`` offset and ``route``. If a window
    appears in two documents, each occurrence falls in one passage, and those passages share a route.
    With ``cuts_periodic``, text with a short period is split into a few distinct short passages.
    """
    n_bytes = texts.agg(F.sum(length("data"))).first()[0] or 0
    n_tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(
        math.ceil(n_bytes / shard_bytes),
        min(n_tasks, 1 + n_bytes // _LARGE_BLOCK_BYTES),
    )

    def group_by_partition_id(df: DataFrame, id_col: str) -> GroupedData:
        return df.repartitionById(n_shards, id_col).groupBy(id_col)

    sections = texts.mapInArrow(
        lambda batches: _split_sections(batches, window_size), _SECTION_SCHEMA
    )
    shard_id = pmod(xxhash64("doc", "digest", "start"), lit(n_shards)).cast("int")
    shards = group_by_partition_id(sections.withColumn("shard", shard_id), "shard")
    anchors = shards.applyInArrow(
        lambda shard: _count_anchors(shard, window_size, n_shards, route_bytes),
        _ANCHOR_SCHEMA,
    )
    buckets = group_by_partition_id(anchors, "bucket")
    routes = buckets.applyInArrow(
        lambda bucket: _route_anchors(bucket, route_bytes), _ROUTE_SCHEMA
    )
    passages = shards.cogroup(group_by_partition_id(routes, "shard")).applyInArrow(
        lambda shard, route_table: _extract_passages(
            shard, route_table, window_size, n_shards, cuts_periodic
        ),
        f"{_SECTION_SCHEMA}, route bigint",
    )
    is_split = col("route") == _ROUTE_BY_WINDOW
    offset = col("step")
    offsets = sequence(
        lit(0), when(is_split, length("data") - window_size).otherwise(0)
    )
    window_data = substring("data", offset + 1, window_size)
    return passages.withColumn("step", explode(offsets)).select(
        "doc",
        "digest",
        (col("start") + offset).alias("start"),
        when(is_split, window_data).otherwise(col("data")).alias("data"),
        when(is_split, xxhash64(window_data)).otherwise(col("route")).alias("route"),
    )


def _split_sections(
    batches: Iterable[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    """Split long texts into sections overlapping by ``window_size - 1`` bytes, skipping duplicate rows."""
    seen = set()
    for batch in batches:
        rows, starts, sections = [], [], []
        for row, key in enumerate(
            zip(batch["doc"].to_pylist(), batch["digest"].to_pylist())
        ):
            data = b"" if key in seen else batch["data"][row].as_py()
            seen.add(key)
            for start in range(0, len(data) - window_size + 1, _SECTION_BYTES):
                rows.append(row)
                starts.append(start)
                sections.append(data[start : start + _SECTION_BYTES + window_size - 1])
        if rows:
            keys = batch.select(["doc", "digest"]).take(rows)
            yield keys.append_column("start", starts).append_column("data", sections)


def _count_anchors(
    shard: pa.Table, window_size: int, n_buckets: int, route_bytes: int
) -> pa.Table:
    """Count each distinct anchor in a shard, returning one row of list columns per bucket.

    An anchor is flagged ``varied`` if its minimum context hash is small enough to suggest about a
    full route of distinct contexts. This cardinality estimate takes one bit and merges across shards.
    """
    shard = _sort_shard(shard)
    runs = _find_anchor_runs(shard, window_size, n_buckets)
    order = np.argsort(runs.anchor)
    group_starts = find_run_starts(runs.anchor[order])
    first = np.minimum.reduceat(order, group_starts)
    last = np.maximum.reduceat(order, group_starts)
    doc_ids = shard["doc"].to_numpy()[runs.section]
    block = (runs.section[first] * _SECTION_BYTES + runs.start[first]) // _BLOCK_BYTES
    min_context_hash = (
        np.minimum.reduceat(runs.surroundings[order], group_starts) / 2.0**64
    )
    anchor_stats = _group_into_lists(
        "bucket",
        runs.anchor[first] >> 32,
        tag=runs.anchor[first].astype(np.int32),
        block=block.astype(np.int32),
        count=np.diff(group_starts, append=len(order)).astype(np.int32),
        shared=doc_ids[first] != doc_ids[last],
        varied=min_context_hash * route_bytes < 2 * _ANCHOR_BYTES,
    )
    return anchor_stats.append_column(
        "shard", pa.repeat(shard["shard"][0], len(anchor_stats))
    )


def _route_anchors(bucket: pa.Table, route_bytes: int) -> pa.Table:
    """Assign routes to a bucket's shared anchors, returning one row of lists per shard that has any."""
    tags, blocks, counts = _flatten_list_columns(bucket, "tag", "block", "count")
    shared, varied = _flatten_list_columns(bucket, "shared", "varied")
    shards = np.repeat(
        bucket["shard"].to_numpy(), pc.list_value_length(bucket["tag"]).to_numpy()
    )
    anchors = bucket["bucket"][0].as_py() << 32 | tags.view(np.uint32).astype(np.int64)
    distinct, group = np.unique(anchors, return_inverse=True)

    total = np.bincount(group, counts)
    first_block = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(first_block, group, shards.astype(np.int64) << 31 | blocks)
    widths = (_LARGE_BLOCK_BYTES, _BLOCK_BYTES, _ANCHOR_BYTES)
    route_keys = (
        first_block // (_LARGE_BLOCK_BYTES // _BLOCK_BYTES),
        first_block,
        distinct,
    )
    fits = [total * width <= route_bytes for width in widths]
    fits[-1] |= np.bincount(group, varied) == 0
    routes = np.select(
        fits,
        [key << 2 | level for level, key in enumerate(route_keys)],
        _ROUTE_BY_WINDOW,
    )

    shared_idx = np.flatnonzero(shared | (np.bincount(group)[group] > 1))
    shared_idx = shared_idx[np.argsort(shards[shared_idx], kind="stable")]
    return _group_into_lists(
        "shard",
        shards[shared_idx],
        anchor=anchors[shared_idx],
        route=routes[group[shared_idx]],
    )


def _extract_passages(
    shard: pa.Table,
    route_table: pa.Table,
    window_size: int,
    n_buckets: int,
    cuts_periodic: bool,
) -> pa.Table:
    """Merge consecutive windows with the same route into passages, within each section."""
    shard = _sort_shard(shard)
    runs = _find_anchor_runs(shard, window_size, n_buckets)
    anchors, routes = _flatten_list_columns(route_table, "anchor", "route")
    route_idx = pc.index_in(runs.anchor, pa.array(anchors)).fill_null(-1).to_numpy()
    route = np.append(routes, _ROUTE_UNSHARED)[route_idx]

    is_boundary = (
        (runs.start == 0)
        | (runs.is_sequel & cuts_periodic)
        | (route == _ROUTE_BY_WINDOW)
    )
    first = np.flatnonzero(is_boundary | (route != np.roll(route, 1)))
    last = np.append(first[1:], len(route)) - 1
    first, last = (
        first[route[first] != _ROUTE_UNSHARED],
        last[route[first] != _ROUTE_UNSHARED],
    )

    section = runs.section[first]
    start = runs.start[first]
    stop = runs.stop[last]
    data = shard["data"].to_pylist()
    spans = zip(section.tolist(), start.tolist(), (stop + window_size - 1).tolist())
    return pa.table(
        {
            "doc": shard["doc"].take(section),
            "digest": shard["digest"].take(section),
            "start": shard["start"].to_numpy()[section] + start,
            "data": pa.array(
                [data[i][begin:end] for i, begin, end in spans], pa.binary()
            ),
            "route": route[first],
        }
    )


def _find_anchor_runs(shard: pa.Table, window_size: int, n_buckets: int) -> _AnchorRuns:
    """Find the anchor runs of all sections, hashing them in bundles that fit in the CPU cache."""
    sizes = pc.binary_length(shard["data"]).to_numpy()
    bundles = pairwise(
        [*find_run_starts(np.cumsum(sizes) // _BUNDLE_BYTES), len(shard)]
    )
    runs = [
        _find_bundle_runs(shard["data"][a:b].to_pylist(), a, window_size, n_buckets)
        for a, b in bundles
    ]
    return _AnchorRuns(*map(np.concatenate, zip(*runs)))


def _find_bundle_runs(
    sections: list[bytes], first_section: int, window_size: int, n_buckets: int
) -> _AnchorRuns:
    """Find a bundle's anchor runs. Anchor ids pack the bucket (high 32 bits) and a tag (low 32 bits)."""
    ngram_size = (window_size + 1) // 2
    hashes = _hash_ngrams(b"".join(sections), ngram_size)
    minimizers = _sliding_reduce(hashes, window_size - ngram_size + 1, np.minimum)
    ends = np.cumsum([len(data) for data in sections])
    begins = np.append(0, ends[:-1])
    is_start = np.append(True, minimizers[1:] != minimizers[:-1])
    is_start[begins] = True
    start = np.flatnonzero(is_start)
    n_runs = np.diff(np.searchsorted(start, begins), append=len(start))
    section = np.repeat(np.arange(len(sections)), n_runs)
    # Exclude windows that cross into the next section, which may leave some runs empty.
    stop = np.clip(
        ends[section] - window_size + 1, start, np.append(start[1:], len(minimizers))
    )

    mixed = _mix_hashes(minimizers[start])
    anchor = (((mixed >> 32) % n_buckets) << 32 | mixed & 0xFFFFFFFF).view(np.int64)
    context_hash = _mix_hashes(
        hashes[start] * _HASH_MULTIPLIER + hashes[stop - 1 + window_size - ngram_size]
    )
    # Only periodic text produces long runs. Split them so their length counts toward the route's load.
    run_idx, start, stop = _split_ranges(
        start - begins[section], stop - begins[section], 2 * window_size
    )
    section = first_section + section[run_idx]
    is_continuation = np.diff(run_idx, prepend=-1) == 0
    return _AnchorRuns(
        section, start, stop, anchor[run_idx], context_hash[run_idx], is_continuation
    )


def _hash_ngrams(data: bytes, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` bytes, reading up to eight bytes at a time."""
    width = min(ngram_size, 8)
    words = np.ndarray(len(data) - width + 1, "<u8", data + bytes(8), strides=1).copy()
    words &= np.uint64(256**width - 1)
    words *= _HASH_MULTIPLIER
    return _sliding_reduce(
        _mix_hashes(words),
        ngram_size,
        lambda head, tail: _mix_hashes(head) + tail,
        width,
    )


def _sliding_reduce(
    values: np.ndarray, width: int, combine: Callable, current_width: int = 1
) -> np.ndarray:
    """Reduce over sliding windows of ``width`` positions by repeatedly doubling ``current_width``."""
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    mixed = values >> 29
    mixed ^= values
    mixed *= _HASH_MULTIPLIER
    return mixed


def _split_ranges(
    start: np.ndarray, stop: np.ndarray, max_size: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Split ranges into parts of at most ``max_size``. Return each part's range index, start and stop."""
    max_size = np.broadcast_to(max_size, start.shape)
    n_parts = -((start - stop) // max_size)
    range_idx = np.repeat(np.arange(len(start)), n_parts)
    part_start = start[range_idx] + positions_in_runs(n_parts) * max_size[range_idx]
    return (
        range_idx,
        part_start,
        np.minimum(part_start + max_size[range_idx], stop[range_idx]),
    )


def _sort_shard(shard: pa.Table) -> pa.Table:
    """Sort a shard deterministically: routes derive from its positions, which task retries must reproduce."""
    return shard.sort_by([(name, "ascending") for name in ("doc", "digest", "start")])


def _group_into_lists(
    key_name: str, keys: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    starts = find_run_starts(keys)
    offsets = np.append(starts, len(keys)).astype(np.int32)
    lists = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }
    return pa.table({key_name: keys[starts].astype(np.int32), **lists})


def _flatten_list_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [pc.list_flatten(table[name]).to_numpy() for name in names]
