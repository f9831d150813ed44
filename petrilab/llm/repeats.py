"""Exact substring deduplication across documents using suffix arrays.

The ``passages`` module assigns all occurrences of a potentially shared substring to the same route
(partition key). Passages are deduplicated, then each task builds enhanced suffix arrays over its
routes and traverses their interval trees to find the maximal repeats and all their occurrences. The
results are joined back to every occurrence of each passage, so even a passage that appears in a third
of the corpus is indexed only once.

Texts are processed as UTF-8 bytes, a null text is treated as empty, and matches never cross document
boundaries. "Earlier" means a smaller ``doc_id``: null ids sort last, and rows with the same id are
never deduplicated against each other. Duplicate rows get identical results.
"""

import hashlib
import math
from collections.abc import Callable
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    lit,
    lower,
    md5,
    min_by,
    pmod,
    struct,
    unhex,
    when,
    xxhash64,
)

from petrilab.llm.passages import ROUTE_BYTES, SHARD_BYTES, find_candidate_passages
from petrilab.llm.rows import DOC_KEY, join_on_doc_key, with_doc_key
from petrilab.llm.suffix_arrays import EnhancedSuffixArray
from petrilab.operators.partitioning import salted_join
from petrilab.settings import shuffle_cleanup
from petrilab.workspace import materialize

_INDEX_BYTES = 2**17
_INDEXES_PER_TASK = 24
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Search settings. ``min_length`` is the minimum repeat length in bytes; the rest only affect task size."""

    min_length: int = 50
    shard_bytes: int = SHARD_BYTES
    route_bytes: int = ROUTE_BYTES


def remove_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes for every row.

    A byte is removed if it is part of a repeat that occurs in an earlier input document. Spans are
    maximal and have a ``start`` and an exclusive ``end``. They may split a multi-byte character.
    """
    passages = _materialize_passages(docs, config, cuts_periodic=True)
    duplicates = _search_passages(
        passages,
        config,
        _find_duplicate_spans,
        f"first_doc bigint, spans {_SPANS_SCHEMA}",
    )
    full_span = array(
        struct(lit(0).cast("long").alias("start"), col("length").alias("end"))
    )
    spans = when(col("doc") > col("first_doc"), full_span).otherwise(col("spans"))
    start, end = (col("span")[field] + col("start") for field in ("start", "end"))
    removals = (
        salted_join(passages.drop("data", "route"), duplicates, ["passage"], "doc")
        .select(*DOC_KEY, "start", explode(spans).alias("span"))
        # Spans starting in the same min_length bin overlap; merging them bounds the span count per text.
        .groupBy(*DOC_KEY, floor(start / config.min_length))
        .agg(struct(F.min(start).alias("start"), F.max(end).alias("end")).alias("span"))
        .groupBy(*DOC_KEY)
        .agg(collect_list("span").alias("spans"))
    )

    @arrow_udf(f"struct<removed: {_SPANS_SCHEMA}, kept: binary>")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = [
            _remove_spans(text.as_py(), text_spans.values)
            for text, text_spans in zip(texts, spans)
        ]
        return pa.array(
            results, pa.struct({"removed": _SPANS_ARROW_TYPE, "kept": pa.binary()})
        )

    return (
        join_on_doc_key(
            with_doc_key(docs).select(*DOC_KEY, "row.doc_id", _text_bytes()),
            removals,
            "left",
        )
        .withColumn("result", remove_spans_udf("data", "spans"))
        .select("doc_id", F.length("data").cast("long").alias("n_bytes"), "result.*")
    )


def find_repeat_groups(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return every occurrence (``doc_id``, ``start``) of each repeat (``group_id``, ``length``).

    Repeats occur in multiple documents and are maximal: they cannot be extended in either direction
    across all occurrences. A repeat may be reported in parts in only two cases: it overlaps a more
    frequent passage, or an occurrence crosses a 1 MiB boundary in its text. In the first case, that
    passage and the adjacent segments are each listed with all their own occurrences. A null id is
    reported as the maximum 64-bit integer.
    """
    passages = _materialize_passages(docs, config, cuts_periodic=False)
    matches = _search_passages(
        passages, config, _find_occurrences, "part binary, offset bigint, length bigint"
    )
    locations = passages.drop("data", "route").withColumnRenamed("length", "size")
    occurrences = materialize(
        salted_join(locations, matches, ["passage"], "doc")
        .select(
            "part", "length", *DOC_KEY, (col("start") + col("offset")).alias("start")
        )
        .union(locations.select("passage", "size", *DOC_KEY, "start"))
        .distinct()
    )
    groups = materialize(_merge_split_repeats(occurrences))
    return salted_join(occurrences.drop("length"), groups, ["part"], "doc").select(
        lower(F.hex("part")).alias("group_id"),
        "length",
        col("doc").alias("doc_id"),
        "start",
    )


def _text_bytes() -> Column:
    return coalesce("row.text", lit("")).cast("binary").alias("data")


def _materialize_passages(
    docs: DataFrame, config: RepeatSearchConfig, cuts_periodic: bool
) -> DataFrame:
    """Materialize the candidate passages, each keyed by its content hash in ``passage``."""
    texts = with_doc_key(docs).select(*DOC_KEY, _text_bytes())
    passages = find_candidate_passages(texts, *astuple(config), cuts_periodic)
    derived_cols = {
        "passage": unhex(md5("data")),
        "length": F.length("data").cast("long"),
    }
    with shuffle_cleanup(docs.sparkSession):
        return materialize(passages.withColumns(derived_cols))


def _search_passages(
    passages: DataFrame,
    config: RepeatSearchConfig,
    search_fn: Callable[[pa.Table, EnhancedSuffixArray], pa.Table],
    result_schema: str,
) -> DataFrame:
    """Index distinct passages, several complete routes at a time, and materialize ``search_fn``'s output."""

    def index_and_search(group: pa.Table) -> pa.Table:
        texts = group["data"].to_pylist()
        doc_ids = group["first_doc"].to_numpy()
        return search_fn(group, EnhancedSuffixArray(texts, doc_ids, config.min_length))

    n_bytes = passages.agg(F.sum("length")).first()[0] or 1
    n_indexes = math.ceil(n_bytes / min(_INDEX_BYTES, config.route_bytes))
    n_cores = passages.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_indexes, max(n_cores, n_indexes // _INDEXES_PER_TASK))
    with shuffle_cleanup(passages.sparkSession):
        return materialize(
            passages.groupBy("route", "passage", "data")
            .agg(F.min("doc").alias("first_doc"))
            .withColumn("index", pmod(xxhash64("route"), lit(n_indexes)))
            .repartition(n_tasks, "index")
            .groupBy("index")
            .applyInArrow(index_and_search, f"passage binary, {result_schema}")
        )


def _find_duplicate_spans(passages: pa.Table, index: EnhancedSuffixArray) -> pa.Table:
    """Find the spans of each passage that occur in a document earlier than its ``first_doc``."""
    match_lengths = np.zeros(len(index.offsets), np.int64)
    for repeat in index.maximal_repeats():
        for suffix in repeat.copies:
            match_lengths[suffix] = repeat.length
    duplicate_idx = np.flatnonzero(match_lengths)
    # Pack the passage index into the high bits to merge the spans of all passages in one pass.
    starts = index.passages[duplicate_idx] << 32 | index.offsets[duplicate_idx]
    starts, ends = _merge_spans(starts, starts + match_lengths[duplicate_idx])
    offsets = np.searchsorted(starts >> 32, np.arange(len(passages) + 1)).astype(
        np.int32
    )
    spans = pa.StructArray.from_arrays([starts % 2**32, ends % 2**32], ["start", "end"])
    span_lists = pa.ListArray.from_arrays(offsets, spans)
    return passages.select(["passage", "first_doc"]).append_column("spans", span_lists)


def _find_occurrences(passages: pa.Table, index: EnhancedSuffixArray) -> pa.Table:
    """List each maximal repeat's occurrences in the passages, keyed by its content hash in ``part``."""
    texts = passages["data"].to_pylist()
    suffixes, hashes, lengths = [], [], []
    for length, first, stop, _ in index.maximal_repeats():
        text = texts[index.passages[first]]
        offset = index.offsets[first]
        suffixes += range(first, stop)
        hashes += [hashlib.md5(text[offset : offset + length]).digest()] * (
            stop - first
        )
        lengths += [length] * (stop - first)
    return pa.table(
        {
            "passage": passages["passage"].take(index.passages[suffixes]),
            "part": pa.array(hashes, pa.binary()),
            "offset": index.offsets[suffixes],
            "length": pa.array(lengths, pa.int64()),
        }
    )


def _merge_split_repeats(occurrences: DataFrame) -> DataFrame:
    """Merge repeats split by routing: adjacent or overlapping parts with the same occurrence spacing.

    Returns the first ``part`` and total ``length`` of each repeat that occurs in multiple documents.
    """
    shared_parts = materialize(
        occurrences.groupBy("part")
        .agg(
            F.min("start").alias("begin"),
            (F.min("doc") < F.max("doc")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    spacing_hash = bit_xor(xxhash64(*DOC_KEY, col("start") - col("begin")))
    window_spec = Window.partitionBy("spacing").orderBy("begin", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        salted_join(occurrences, shared_parts, ["part"], "doc")
        .groupBy("part", "begin", (col("begin") + col("length")).alias("end"))
        .agg(spacing_hash.alias("spacing"))
        .withColumn("is_apart", coalesce(prev_max_end < col("begin"), lit(True)))
        .withColumn("repeat", count_if("is_apart").over(window_spec))
        .groupBy("spacing", "repeat")
        .agg(
            min_by("part", struct("begin", "end")).alias("part"),
            (F.max("end") - F.min("begin")).alias("length"),
        )
        .select("part", "length")
    )


def _remove_spans(
    text: bytes, spans: pa.StructArray | None
) -> tuple[list[tuple[int, int]], bytes]:
    if spans is None:
        return [], text
    merged = _merge_spans(*(field.to_numpy() for field in spans.flatten()))
    starts, ends = (bounds.tolist() for bounds in merged)
    remaining = b"".join(
        text[begin:end] for begin, end in zip([0, *ends], [*starts, len(text)])
    )
    return list(zip(starts, ends)), remaining


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans into disjoint intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])
